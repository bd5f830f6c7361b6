"""Toxicity scoring with a factorization machine over hashed terms.

The model learns a weight per term plus pairwise interactions, such as an insult combined with the name of a group.
Terms are words, stems, repeated stems and punctuation runs, which can signal shouting or a masked slur. Features are
binary, so a single slur is not diluted in a long document. The hash space has 2**48 buckets, which makes a collision
with a slur negligible even in book-length texts. Every term in the labelled sample is used for training.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mainstay.llm.arrays import (
    to_binary_array,
    apply_text_udf,
    release_memory,
    run_offsets,
)
from mainstay.llm.classifiers import (
    HashedMachine,
    SampleSettings,
    sample_labelled_documents,
    index_features,
)
from mainstay.llm.factorization import SparseRows, fit_factorization_machine
from mainstay.llm.words import Words, is_alphanumeric, is_punctuation, split_words

_STEM_BYTES = 5
# Term hashes are truncated to 48 bits so that the text index fits in the same 64-bit sort key.
_TERM_BITS = 48
_NEAR_DUPLICATE_THRESHOLD = 0.8
# About one term in two million reaches this G statistic by chance.
_G_STATISTIC_THRESHOLD = 25


@dataclass(frozen=True)
class ToxicitySettings(SampleSettings):
    """Training settings. Each term's L1 penalty is scaled by the standard deviation of its presence indicator.

    `penalty` applies to the `frequent_terms` most frequent terms and to those whose G statistic against the label is
    at least `min_evidence`. All other terms can only matter through interactions and use `strict_penalty`.
    """

    rank: int = 8
    frequent_terms: int = 256
    min_evidence: float = 15.0
    penalty: float = 0.1
    strict_penalty: float = 1.0


def _hash_with_text_index(words: Words, prefix_bytes: int | None = None) -> np.ndarray:
    text_index_bits = np.arange(len(words.offsets) - 1, dtype=np.uint64) << _TERM_BITS
    return np.repeat(text_index_bits, np.diff(words.offsets)) | words.hashes(
        prefix_bytes
    ) >> (64 - _TERM_BITS)


def hashed_terms(texts: pa.Array) -> SparseRows:
    """Return each text's distinct term hashes in ascending order. Supports at most 65,536 texts per call."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7F\pL\pM\pN\pS]", " "
    )
    words = split_words(normalized, is_alphanumeric)
    stems = np.sort(_hash_with_text_index(words, _STEM_BYTES))
    repeated_stems = stems[1:][stems[1:] == stems[:-1]] ^ np.uint64(1)
    punctuation = _hash_with_text_index(split_words(normalized, is_punctuation))
    term_keys = np.sort(
        np.concatenate(
            [_hash_with_text_index(words), stems, repeated_stems, punctuation]
        )
    )
    term_keys = term_keys[run_offsets(term_keys)[:-1]]
    offsets = np.searchsorted(
        term_keys >> _TERM_BITS, np.arange(len(texts) + 1, dtype=np.uint64)
    )
    return SparseRows.of_ones(offsets, term_keys & np.uint64((1 << _TERM_BITS) - 1))


@dataclass(frozen=True)
class ToxicityModel:
    terms: HashedMachine

    def score(self, text: Column) -> Column:
        """Return the probability that the full text is toxic. Null or empty texts are scored by the bias alone."""
        return apply_text_udf(
            lambda texts: self.terms.probabilities(hashed_terms(texts)), "double", text
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        return self.terms.to_table(spark)

    @classmethod
    def from_table(cls, model_df: DataFrame) -> "ToxicityModel":
        return cls(HashedMachine.from_table(model_df))


def _encode_examples(texts: pa.Array) -> pa.Array:
    """Return each text's terms and the MinHash of its five-word shingles, which near-duplicates usually share."""
    (shingles, offsets), terms = split_words(texts).shingles(5), hashed_terms(texts)
    minhashes = np.minimum.reduceat(
        np.append(shingles, np.uint64(2**64 - 1)), offsets[:-1]
    ) * (np.diff(offsets) > 0)
    fields = {
        "terms": to_binary_array(terms.columns, terms.offsets),
        "least": pa.array(minhashes.view(np.int64)),
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def build_toxicity_examples(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> pa.Table:
    """Build the training examples for `fit_toxicity_model`, one per distinct text and label in the sample."""

    def encode(inputs: Column) -> Column:
        return apply_text_udf(
            _encode_examples, "terms binary, least long", inputs["text"]
        )

    return sample_labelled_documents(docs, labels, "toxic", ["text"], encode, settings)


def _deduplication_mask(
    rows: SparseRows, is_toxic: np.ndarray, minhashes: np.ndarray
) -> np.ndarray:
    """Return a mask that is False for verified near-duplicates of the first row with the same MinHash and label."""
    terms = np.split(rows.columns, rows.offsets[1:-1])
    first_row_by_key = {}
    keep_mask = np.ones(len(is_toxic), bool)
    for row, key in enumerate(zip(minhashes.tolist(), is_toxic.tolist())):
        if (first_row := first_row_by_key.setdefault(key, row)) != row:
            overlap = len(
                np.intersect1d(terms[row], terms[first_row], assume_unique=True)
            )
            keep_mask[row] = overlap < _NEAR_DUPLICATE_THRESHOLD * (
                len(terms[row]) + len(terms[first_row]) - overlap
            )
    return keep_mask


def _log_likelihood(negatives: np.ndarray, positives: np.ndarray) -> np.ndarray:
    """Return the Bernoulli log-likelihood of the class counts at their empirical rate."""
    return sum(
        n * np.log(np.maximum(n, 1) / np.maximum(negatives + positives, 1))
        for n in (negatives, positives)
    )


def _term_priors(
    rows: SparseRows,
    is_toxic: np.ndarray,
    keep_mask: np.ndarray,
    num_terms: int,
    settings: ToxicitySettings,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each term's L1 penalty and prior weight. A group of near-duplicates counts as one observation.

    Slurs tend to co-occur, so each would otherwise learn only part of the weight needed. To let a single slur flag a
    new text, clearly toxic terms are regularized towards their own log odds ratio instead of zero.
    """

    def count_docs_per_term(row_mask: np.ndarray) -> np.ndarray:
        return np.bincount(
            rows.columns[np.repeat(row_mask, rows.sizes)], minlength=num_terms
        )

    class_counts = np.bincount(is_toxic[keep_mask], minlength=2)
    with_term = np.stack(
        [
            count_docs_per_term(keep_mask & ~is_toxic),
            count_docs_per_term(keep_mask & is_toxic),
        ]
    )
    without_term = class_counts[:, None] - with_term
    g_statistic = 2 * (
        _log_likelihood(*with_term)
        + _log_likelihood(*without_term)
        - _log_likelihood(*class_counts)
    )
    non_toxic_log_odds, toxic_log_odds = np.log(
        (with_term + 0.5) / (without_term + 0.5)
    )
    is_toxic_term = (g_statistic >= _G_STATISTIC_THRESHOLD) & (
        with_term[1] > 4 * with_term[0]
    )
    use_base_penalty = g_statistic >= settings.min_evidence
    doc_frequency = with_term.sum(axis=0)
    use_base_penalty[
        np.argsort(-doc_frequency, kind="stable")[: settings.frequent_terms]
    ] = True
    penalty_scale = np.sqrt(doc_frequency + count_docs_per_term(~keep_mask) + 1)
    penalties = (
        np.where(use_base_penalty, settings.penalty, settings.strict_penalty)
        * penalty_scale
    )
    return penalties, is_toxic_term * (toxic_log_odds - non_toxic_log_odds)


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> ToxicityModel:
    """Train on the documents that `labels` marks with `toxic` 1 or 0, using only their full, untruncated text.

    Null ids and null labels are skipped, and conflicting labels resolve to toxic. Duplicate rows and exact duplicate
    texts count once; every other text is a separate example. If only one class is present, the model predicts the
    base rate for every text, or 0.1 if there are no examples. Other columns are ignored.
    """
    examples = build_toxicity_examples(docs, labels, settings)
    is_toxic, minhashes = (
        examples[name].to_numpy().copy() for name in ("label", "least")
    )
    terms, rows = index_features(examples["terms"], np.uint64)
    del examples
    release_memory()
    penalties, priors = _term_priors(
        rows,
        is_toxic,
        _deduplication_mask(rows, is_toxic, minhashes),
        len(terms),
        settings,
    )
    fm_model = fit_factorization_machine(
        rows, is_toxic, penalties, settings.rank, settings.seed, priors
    )
    return ToxicityModel(HashedMachine.without_zeros(terms, fm_model))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep rows that score below the threshold, preserving all columns. Each row is scored on its own text."""
    return docs.filter(model.score(F.col("text")) < threshold)
