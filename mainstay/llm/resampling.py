"""Sample documents that resemble a target corpus with importance resampling (Xie, Santurkar, Ma and Liang, 2023).

Both corpora are modelled as bags of hashed word n-grams. A document's weight is its target-to-corpus log-likelihood
ratio. Adding Gumbel noise and taking the top scores gives a sample without replacement. Log values are stored as
integer thousandths, so sums are independent of summation order.

Texts are scanned twice and never shuffled: the first pass emits one histogram per task, and the second one narrow row
per text. Only rows near or above the sampling cutoff are sorted.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mainstay.errors import InputError
from mainstay.llm.arrays import (
    to_binary_array,
    to_byte_buffer,
    lengths_to_offsets,
    apply_text_udf,
    concat_ranges,
    chunk_text_batches,
)
from mainstay.llm.crc import crc32_of_cells
from mainstay.llm.words import Words, is_alphanumeric, split_words
from mainstay.operators.frames import aggregate, collect_bounded, derive, literal_table
from mainstay.operators.ordering import with_rank
from mainstay.sources.storage import scratch_table

# Each task holds one counter per bucket, using at most 32 MB.
MAX_BUCKETS = 1 << 22
_LOG_WEIGHT_SCALE = 1_000
# Score histogram bins are about 1% wide, so roughly 8,000 bins cover all 64-bit scores.
_BANDS_PER_DOUBLING = 64
_MODEL_SCHEMA = "shortest_run int, longest_run int, gains array<long>"


@dataclass(frozen=True)
class ResamplingSettings:
    """Importance resampling settings.

    Features are n-grams of `shortest_run` to `longest_run` words. `percent` is the percentage to sample from the
    documents with at least `min_words` words.
    """

    shortest_run: int = 1
    longest_run: int = 2
    buckets: int = 10_000
    min_words: int = 20
    percent: float = 10.0
    seed: int = 2024

    def __post_init__(self):
        if not (
            1 <= self.shortest_run <= self.longest_run
            and 1 <= self.buckets <= MAX_BUCKETS
        ):
            raise InputError(
                f"runs need at least one word, and buckets must lie in 1..{MAX_BUCKETS}: {self}"
            )
        if not 0 <= self.percent <= 100:
            raise InputError(
                f"the percentage must lie between 0 and 100, not {self.percent}"
            )


def _feature_buckets(
    words: Words, settings: ResamplingSettings
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the hash bucket of every n-gram and the per-text offsets, for each n-gram size.

    N-grams are dictionary-encoded so that each distinct value is hashed only once.
    """
    tokens = to_binary_array(
        words.data[is_alphanumeric(words.data)],
        lengths_to_offsets(words.ends - words.starts),
    )
    for n in range(settings.shortest_run, settings.longest_run + 1):
        ngrams = tokens
        counts = np.maximum(np.diff(words.offsets) - n + 1, 0)
        if n > 1:
            starts = concat_ranges(words.offsets[:-1], counts)
            ngrams = pc.binary_join_element_wise(
                *(tokens.take(starts + i) for i in range(n)), b" "
            )
        encoded = ngrams.dictionary_encode()
        buckets = crc32_of_cells(*to_byte_buffer(encoded.dictionary)) % settings.buckets
        yield buckets.astype(np.intp).take(
            encoded.indices.to_numpy()
        ), lengths_to_offsets(counts)


def bucket_counts(
    texts: DataFrame, settings: ResamplingSettings = ResamplingSettings()
) -> np.ndarray:
    """Count n-gram occurrences per hash bucket across all texts, without truncation or deduplication."""

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(settings.buckets, np.int64)
        for chunk in chunk_text_batches(batches, max_bytes=2 << 20, max_rows=1 << 16):
            for buckets, _ in _feature_buckets(
                split_words(chunk["text"], is_alphanumeric), settings
            ):
                counts += np.bincount(buckets, minlength=settings.buckets)
        yield pa.record_batch(
            {"bucket": np.flatnonzero(counts), "n": counts[counts > 0]}
        )

    partial_counts_df = texts.selectExpr("make_valid_utf8(text) AS text").mapInArrow(
        count_partition, "bucket long, n long"
    )
    totals = aggregate(partial_counts_df, ["bucket"], n="sum(n)").toArrow()
    counts = np.zeros(settings.buckets, np.int64)
    counts[totals["bucket"].to_numpy()] = totals["n"].to_numpy()
    return counts


@dataclass(frozen=True)
class ImportanceModel:
    """Hashed n-gram model. `gains` holds each bucket's smoothed target-to-corpus log probability ratio."""

    gains: np.ndarray
    settings: ResamplingSettings

    def _weigh(self, texts: pa.Array) -> pa.Array:
        words = split_words(texts, is_alphanumeric)
        feature_counts = 0
        weights = 0
        for buckets, offsets in _feature_buckets(words, self.settings):
            feature_counts += np.diff(offsets)
            weights += np.diff(lengths_to_offsets(self.gains.take(buckets))[offsets])
        fields = {
            "n_words": np.diff(words.offsets),
            "n_features": feature_counts,
            "weight": weights,
        }
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))

    def scored(self, docs: DataFrame, *passthrough_cols: Column) -> DataFrame:
        """Return `doc_id`, `n_words`, `n_features`, `weight` and `score` (weight plus Gumbel noise seeded by id)."""
        digest_expr = (
            f"sha2('{self.settings.seed}:' || coalesce(string(doc_id), ''), 256)"
        )
        uniform_expr = (
            f"(bigint(conv(left({digest_expr}, 8), 16, 10)) + 0.5D) / {2**32}D"
        )
        weight_struct = apply_text_udf(
            self._weigh,
            "n_words long, n_features long, weight long",
            F.col("text"),
            2 << 20,
            1 << 16,
        )
        weighted_df = docs.select(
            "doc_id", weight_struct.alias("weighed"), *passthrough_cols
        ).selectExpr("* EXCEPT (weighed)", "weighed.*")
        return derive(
            weighted_df,
            score=f"weight + floor(-{_LOG_WEIGHT_SCALE}D * ln(-ln({uniform_expr})))",
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Serialize the model to a single-row DataFrame. Reusing it saves one corpus scan and the target scan."""
        row = (
            self.settings.shortest_run,
            self.settings.longest_run,
            self.gains.tolist(),
        )
        return literal_table(spark, [row], _MODEL_SCHEMA)

    @classmethod
    def from_table(
        cls, table: DataFrame, settings: ResamplingSettings = ResamplingSettings()
    ) -> "ImportanceModel":
        """Load the stored feature settings and `gains`, taking `min_words`, `percent` and `seed` from `settings`."""
        rows = collect_bounded(
            table.select("shortest_run", "longest_run", "gains"),
            "an importance model",
            1,
        )
        if not rows or None in rows[0].values() or None in rows[0]["gains"]:
            raise InputError("an importance model is one row without nulls")
        log_ratios = np.array(rows[0].pop("gains"), np.int64)
        return cls(log_ratios, replace(settings, buckets=len(log_ratios), **rows[0]))


def fit_importance_model(
    docs: DataFrame,
    target: DataFrame,
    settings: ResamplingSettings = ResamplingSettings(),
) -> ImportanceModel:
    """Fit the model on all texts in both tables. Add-one smoothing gives an empty table a uniform distribution."""
    corpus_counts, target_counts = (
        (bucket_counts(texts, settings) + 1).astype(np.float64)
        for texts in (docs, target)
    )
    ratios = target_counts * corpus_counts.sum() / (corpus_counts * target_counts.sum())
    return ImportanceModel(
        np.array([math.floor(_LOG_WEIGHT_SCALE * math.log(ratio)) for ratio in ratios]),
        settings,
    )


def _sample_size_and_filter(
    candidates: DataFrame, percent: float
) -> tuple[int, Column]:
    """Return the sample size and a score predicate that keeps every sampled row and few others."""
    bin_expr = (
        f"signum(score) * floor({_BANDS_PER_DOUBLING} * log2(1 + abs(double(score))))"
    )
    histogram_df = aggregate(candidates, [bin_expr], lowest="min(score)", n="count(*)")
    bins = histogram_df.toArrow().sort_by([("lowest", "descending")])
    cumulative_counts = lengths_to_offsets(bins["n"].to_numpy())
    sample_size = int(cumulative_counts[-1]) * Fraction(str(percent)) // 100
    if not sample_size:
        return 0, F.lit(False)
    return (
        sample_size,
        F.col("score")
        >= bins["lowest"][np.searchsorted(cumulative_counts, sample_size) - 1].as_py(),
    )


def importance_ranks(docs: DataFrame, model: ImportanceModel) -> DataFrame:
    """Return each row's `doc_id`, `n_features`, `weight`, `score`, `rank` (null unless sampled) and `n_words`.

    The sample is the top `percent` by score, rounded down, of the rows with at least `min_words` words. Ties go to the
    smaller id. Null or empty texts have no features and weight 0, and long texts are not truncated. A null id gets the
    same noise as an empty id and sorts last in ties. Duplicate rows are kept and get consecutive ranks. Other columns
    are ignored. Empty input produces an empty result.
    """
    scored_df = scratch_table(model.scored(docs), "importance-scores")
    settings = model.settings
    has_min_words = F.col("n_words") >= settings.min_words
    sample_size, meets_cutoff = _sample_size_and_filter(
        scored_df.filter(has_min_words), settings.percent
    )
    sort_order = [F.desc("score"), F.asc_nulls_last("doc_id"), "n_features"]
    is_candidate = has_min_words & meets_cutoff
    ranked_df = with_rank(scored_df.filter(is_candidate), sort_order).unionByName(
        scored_df.filter(~is_candidate), allowMissingColumns=True
    )
    rank_expr = f"IF(rank <= {sample_size}, rank, NULL) AS rank"
    return ranked_df.selectExpr(
        "doc_id", "n_features", "weight", "score", rank_expr, "n_words"
    )


def resample_documents(docs: DataFrame, model: ImportanceModel) -> DataFrame:
    """Return the sampled rows with all their columns, including any duplicates of the last sampled row.

    Each text is rescored and compared with that cutoff row, which is cheaper than shuffling texts to join their ranks.
    """
    cutoff_row = (
        importance_ranks(docs, model)
        .selectExpr("max_by(struct(score, doc_id, n_features), rank)")
        .first()[0]
    )
    if cutoff_row is None:
        return docs.limit(0)

    def sort_key(score: Column, doc_id: Column, n_features: Column) -> Column:
        return F.array(
            *(
                column.cast("long")
                for column in (-score, doc_id.isNull(), doc_id, n_features)
            )
        )

    scored_df = model.scored(docs, F.struct("*").alias("row")).filter(
        F.col("n_words") >= model.settings.min_words
    )
    return scored_df.filter(
        sort_key(*map(F.col, cutoff_row.asDict())) <= sort_key(*map(F.lit, cutoff_row))
    ).select("row.*")
