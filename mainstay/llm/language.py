"""Language identification by kernel ridge regression on a string kernel (Ionescu, Popescu and Cahill, 2014).

The blended-spectrum presence kernel counts the distinct byte n-grams (one to four bytes) shared by two texts,
normalised to 1 for identical texts. The Nystroem approximation represents each text by its kernel values against a
few landmark texts, and a one-vs-rest ridge regression is fitted for each language.

A very long text contains nearly every n-gram of every language it quotes, which saturates the hash buckets.
Long texts are therefore split into evenly sized segments, and kernel values are averaged over the segments.
"""

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mainstay.errors import InputError
from mainstay.llm.arrays import (
    to_binary_array,
    to_byte_buffer,
    lengths_to_offsets,
    apply_text_udf,
    concat_ranges,
    rows_to_binary_array,
)
from mainstay.operators.frames import aggregate, collect_bounded, literal_table
from mainstay.sources.storage import scratch_table

UNDETERMINED = "und"
# Each language needs its own landmarks, and the regression is quadratic in the number of landmarks.
MAX_LANGUAGES = 1_000
_MAX_NGRAM_LENGTH = 4
_HASH_BITS = 15
_SEGMENT_BYTES = 1 << 14
_CHUNK_LIMITS = {"max_bytes": 1 << 18, "max_rows": 64}


@dataclass(frozen=True)
class LanguageSettings:
    """Training settings for the language classifier.

    Training uses at most `max_examples` labelled texts, of which `landmarks` serve as landmarks. Both are split
    evenly across languages.
    """

    max_examples: int = 8_000
    landmarks: int = 256
    ridge: float = 0.01
    seed: int = 42


def ngram_presence(texts: pa.Array) -> np.ndarray:
    """Return a boolean matrix of the hashed n-grams present in each lowercased text.

    The kernel is the cosine similarity of two rows.
    """
    padding = _MAX_NGRAM_LENGTH - 1
    data, offsets = to_byte_buffer(
        pc.binary_join_element_wise(
            pc.utf8_lower(texts.fill_null("")), "", " " * padding
        )
    )
    ngrams = np.ndarray(
        len(data), "<u4", np.append(data, np.zeros(padding, np.uint8)), strides=(1,)
    ).copy()
    # Zero out n-grams that start in the padding, since they would extend into the next text.
    ngrams[offsets[1:, None] - np.arange(1, padding + 1)] = 0
    row_starts = np.repeat(np.arange(len(texts)) << _HASH_BITS, np.diff(offsets))
    presence = np.zeros(len(texts) << _HASH_BITS, bool)
    for ngram_length in range(1, _MAX_NGRAM_LENGTH + 1):
        hashes = (ngrams & np.uint32(256**ngram_length - 1)) * np.uint32(
            0x9E3779B1
        ) >> (32 - _HASH_BITS)
        presence[row_starts + hashes] = True
    return presence.reshape(len(texts), -1)


def _normalise_rows(presence: np.ndarray) -> np.ndarray:
    return presence / np.sqrt(presence.sum(axis=1, keepdims=True))


def split_into_segments(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts at UTF-8 character boundaries into evenly sized segments of bounded length.

    Returns the segments and the number of segments per text.
    """
    data, offsets = to_byte_buffer(texts)
    counts = np.maximum(-(-np.diff(offsets) // _SEGMENT_BYTES), 1)
    row_indices = np.repeat(np.arange(len(texts)), counts)
    starts = (
        offsets[row_indices]
        + np.diff(offsets)[row_indices]
        * concat_ranges(np.zeros_like(counts), counts)
        // counts[row_indices]
    )
    to_align = np.flatnonzero(starts > offsets[row_indices])
    while (to_align := to_align[data[starts[to_align]] >> 6 == 0b10]).size:
        starts[to_align] -= 1
    return to_binary_array(data, np.append(starts, len(data))).cast(pa.string()), counts


def _project_texts(texts: pa.Array, projection: np.ndarray) -> np.ndarray:
    """Multiply each segment's L2-normalised presence vector by `projection` and average the results per text.

    `projection` must contain small integers so that the dot products are exact in any summation order.
    """
    (segments, counts), products = split_into_segments(texts), []
    for start in range(0, len(segments), _CHUNK_LIMITS["max_rows"]):
        presence = ngram_presence(segments.slice(start, _CHUNK_LIMITS["max_rows"]))
        ngram_counts = np.bitwise_count(presence.view(np.uint64)).sum(
            axis=1, keepdims=True
        )
        products.append(
            presence.astype(np.float32) @ projection / np.sqrt(ngram_counts)
        )
    return (
        np.add.reduceat(np.vstack(products), lengths_to_offsets(counts)[:-1])
        / counts[:, None]
    )


@dataclass(frozen=True)
class _Landmarks:
    """Landmark presence vectors, serialised as packed bits and unpacked once per task."""

    bits: np.ndarray

    @cached_property
    def _columns(self) -> np.ndarray:
        return np.unpackbits(self.bits, axis=1).T.astype(np.float32)

    def kernel(self, texts: pa.Array) -> np.ndarray:
        return _project_texts(texts, self._columns) / np.sqrt(
            np.bitwise_count(self.bits).sum(axis=1)
        )


def _has_letter(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language classifier.

    The kernel is linear in the presence vectors, so the landmarks and coefficients reduce to per-n-gram `weights`.
    """

    languages: list[str]
    weights: np.ndarray

    def predict(self, text: Column) -> Column:
        """Return a struct of the predicted `lang` for the whole text and its regression `score`, clipped to [0, 1].

        Returns `und` with score 0 if the text is null or has no letters, or if the model has no languages.
        Scores for long texts are averaged over all segments. Ties go to the language that sorts first.
        """
        if not self.languages:
            return F.struct(
                F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score")
            )
        scale = np.abs(self.weights).sum(axis=0).max() / 2**23
        quantised_weights = np.rint(self.weights / scale).astype(np.float32)
        labels = pa.array(self.languages)

        def classify(texts: pa.Array) -> pa.Array:
            scores = _project_texts(texts, quantised_weights) * scale
            is_valid = texts.is_valid()
            predicted_lang = pc.if_else(
                is_valid, labels.take(scores.argmax(axis=1)), UNDETERMINED
            )
            score = pc.if_else(is_valid, scores.max(axis=1).clip(0, 1), 0.0)
            return pa.StructArray.from_arrays(
                [predicted_lang, score], ["lang", "score"]
            )

        return apply_text_udf(
            classify,
            "lang string, score double",
            F.when(_has_letter(text), text),
            **_CHUNK_LIMITS,
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Serialise the model to a DataFrame with one row of hashed n-gram weights per language."""
        return literal_table(
            spark,
            zip(self.languages, self.weights.T),
            "lang string, weights array<double>",
        )

    @classmethod
    def from_table(cls, table: DataFrame) -> "LanguageModel":
        rows = (
            table.select("lang", "weights")
            .limit(MAX_LANGUAGES + 1)
            .toArrow()
            .sort_by("lang")
        )
        weights = pc.list_flatten(rows["weights"]).to_numpy()
        if len(rows) > MAX_LANGUAGES or len(weights) != len(rows) << _HASH_BITS:
            raise InputError(
                f"a language model has at most {MAX_LANGUAGES:,} rows of {1 << _HASH_BITS:,} weights"
            )
        return cls(
            rows["lang"].to_pylist(),
            weights.reshape(len(rows), 1 << _HASH_BITS).T.copy(),
        )


def _examples(
    labelled: DataFrame, counts: dict[str, int], settings: LanguageSettings
) -> DataFrame:
    """Return a seeded sample of distinct texts, stratified by language and numbered from 1 within each language."""
    quota = max(settings.max_examples // len(counts), 1)
    fractions = [
        (lang, min(1.0, 1.25 * (quota + 16) / count)) for lang, count in counts.items()
    ]
    fraction_lookup = F.broadcast(
        literal_table(labelled.sparkSession, fractions, "lang string, share double")
    )
    sample_key = F.pmod(
        F.xxhash64(F.lit(settings.seed), "text"), F.lit(1 << 53)
    ) / float(1 << 53)
    sampled = (
        labelled.join(fraction_lookup, "lang")
        .filter(sample_key < F.col("share"))
        .select("lang", "text")
        .distinct()
    )
    ranked = sampled.withColumn(
        "number",
        F.row_number().over(Window.partitionBy("lang").orderBy(sample_key, "text")),
    )
    num_partitions = labelled.sparkSession.sparkContext.defaultParallelism
    return scratch_table(
        ranked.filter(F.col("number") <= quota).repartition(num_partitions),
        "language-examples",
    )


def fit_language_classifier(
    docs: DataFrame, settings: LanguageSettings = LanguageSettings()
) -> LanguageModel:
    """Train a classifier that predicts `lang` from `text`.

    Rows are skipped if either column is null or the text has no letters. Duplicate rows count once, and other
    columns are ignored. If there are no usable rows, the model always predicts `und`.
    """
    labelled = docs.select("lang", "text").filter(
        F.isnotnull("lang") & _has_letter(F.col("text"))
    )
    # Count distinct texts so that duplicates do not lower a language's sampling fraction.
    distinct_counts = aggregate(
        labelled, ["lang"], n="greatest(approx_count_distinct(text), 1)"
    )
    counts = {
        row["lang"]: row["n"]
        for row in collect_bounded(
            distinct_counts, "the list of languages", MAX_LANGUAGES
        )
    }
    if not counts:
        return LanguageModel([], np.empty((1 << _HASH_BITS, 0)))
    examples = _examples(labelled, counts, settings)

    def collect_features(
        df: DataFrame, feature_fn, dtype: type
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute text features on the executors, and collect the language labels and feature matrix to the driver."""
        features = apply_text_udf(
            lambda texts: rows_to_binary_array(feature_fn(texts)),
            "binary",
            F.col("text"),
            **_CHUNK_LIMITS,
        )
        table = df.select("lang", "number", features.alias("row")).toArrow()
        table = table.sort_by([("lang", "ascending"), ("number", "ascending")])
        return table["lang"].to_numpy(), to_byte_buffer(table["row"])[0].view(
            dtype
        ).reshape(len(table), -1)

    landmark_examples = examples.filter(
        F.col("number") <= math.ceil(settings.landmarks / len(counts))
    )
    _, landmark_bits = collect_features(
        landmark_examples,
        lambda texts: np.packbits(ngram_presence(texts), axis=1),
        np.uint8,
    )
    labels, kernel = collect_features(
        examples, _Landmarks(landmark_bits).kernel, np.float64
    )
    landmarks = _normalise_rows(np.unpackbits(landmark_bits, axis=1))
    languages = sorted(set(labels))
    normal_matrix = kernel.T @ kernel + settings.ridge * (landmarks @ landmarks.T)
    coefficients = np.linalg.lstsq(
        normal_matrix,
        kernel.T @ (labels[:, None] == np.array(languages, object)),
        rcond=1e-12,
    )[0]
    return LanguageModel(languages, landmarks.T @ coefficients)
