"""Scores documents for quality with a factorization machine over their words, structure and metadata.

A sign of low quality in one kind of document is normal in another, such as short lines in a poem or symbols in code.
To model these interactions, each feature has a few latent factors in addition to its weight, and each feature pair
contributes the dot product of its factors. Scoring needs no shuffle and is linear in the number of features per
document. Three fields share one feature space:

* hashed words and punctuation runs, each weighted by the square root of its relative frequency in the text;
* structure statistics, each interpolated between the two nearest knots of a fixed grid to allow nonlinear effects;
* hashed metadata values; numbers are first rounded to half powers of two.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from mainstay.errors import InputError
from mainstay.functions.sql import identifier
from mainstay.llm.arrays import (
    to_binary_array,
    to_byte_buffer,
    release_memory,
    run_offsets,
    chunk_text_batches,
)
from mainstay.llm.classifiers import (
    HashedMachine,
    SampleSettings,
    sample_labelled_documents,
    index_features,
)
from mainstay.llm.factorization import SparseRows, fit_factorization_machine
from mainstay.llm.structure import MAGNITUDE_STATISTICS, structure_statistics
from mainstay.llm.words import is_alphanumeric, is_punctuation, split_words

_HASH_BITS = 22
_FIRST_METADATA = 1 << _HASH_BITS
_FIRST_STATISTIC = 2 << _HASH_BITS
# Magnitudes have a knot at each doubling. Ratios have knots at the squares of 0, 1/8, 2/8 and so on.
_KNOTS = 24
_RATIO_STEPS = 8

# Sparse features of a batch of texts in coordinate (COO) format: row indices, feature indices and values.
SparseEntries = tuple[np.ndarray, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class QualitySettings(SampleSettings):
    """`metadata` lists the input columns other than the text. `penalty` is the L1 penalty on standardised features."""

    metadata: Sequence[str] = ()
    rank: int = 8
    penalty: float = 0.2


def _word_entries(texts: pa.Array) -> SparseEntries:
    keys, token_counts = [], 0
    for char_class in (is_alphanumeric, is_punctuation):
        tokens = split_words(texts, char_class)
        row_ids = np.repeat(
            np.arange(len(texts)) << _HASH_BITS, np.diff(tokens.offsets)
        )
        keys.append(row_ids | (tokens.hashes() >> (64 - _HASH_BITS)).view(np.int64))
        token_counts += np.diff(tokens.offsets)
    sorted_keys = np.sort(np.concatenate(keys))
    offsets = run_offsets(sorted_keys)
    row_ids, features = np.divmod(sorted_keys[offsets[:-1]], 1 << _HASH_BITS)
    return row_ids, features, np.sqrt(np.diff(offsets) / token_counts[row_ids])


def _structure_entries(texts: pa.Array) -> SparseEntries:
    grid_positions = np.column_stack(
        [
            (
                np.minimum(np.log2(1 + values), _KNOTS - 2)
                if name in MAGNITUDE_STATISTICS
                else np.sqrt(values) * _RATIO_STEPS
            )
            for name, values in structure_statistics(texts).items()
        ]
    )
    fractions, knots = np.modf(grid_positions)
    lower_features = (
        _FIRST_STATISTIC
        + _KNOTS * np.arange(grid_positions.shape[1])
        + knots.astype(np.int64)
    )
    row_ids = np.repeat(np.arange(len(texts)), 2 * grid_positions.shape[1])
    return (
        row_ids,
        np.hstack([lower_features, lower_features + 1]).ravel(),
        np.hstack([1 - fractions, fractions]).ravel(),
    )


def _metadata_entries(hashes: pa.Array) -> SparseEntries:
    row_ids = np.repeat(np.arange(len(hashes)), hashes.value_lengths())
    return (
        row_ids,
        _FIRST_METADATA + hashes.flatten().to_numpy() % (1 << _HASH_BITS),
        np.ones(len(row_ids)),
    )


def quality_features(texts: pa.Array, metadata_hashes: pa.Array) -> SparseRows:
    """Extract sparse features from full texts, each with a list of hashed metadata values."""
    fields = (
        _word_entries(texts),
        _metadata_entries(metadata_hashes),
        _structure_entries(texts),
    )
    row_ids, features, values = map(np.concatenate, zip(*fields))
    order = np.argsort(row_ids, kind="stable")
    order = order[values[order] > 0]
    offsets = np.searchsorted(row_ids[order], np.arange(len(texts) + 1))
    return SparseRows(
        offsets, features[order].astype(np.uint32), values[order].astype(np.float32)
    )


def _apply_feature_udf(
    compute: Callable[[SparseRows], pa.Array],
    return_type: str,
    docs: DataFrame,
    metadata: Sequence[str],
    inputs: Column,
) -> Column:
    """Apply `compute` to the features of a struct of text and metadata, producing a column of SQL type `return_type`."""

    def hash_metadata(name: str) -> Column:
        value = inputs[name]
        if isinstance(docs.schema[name].dataType, NumericType):
            value = F.rint(2 * F.log2(1 + F.abs(value.cast("double")))) * F.signum(
                value
            )
        return F.xxhash64(F.lit(name), value.cast("string"))

    @F.arrow_udf(return_type)
    def compute_in_chunks(texts: pa.Array, hashes: pa.Array) -> pa.Array:
        chunks = chunk_text_batches(
            [pa.record_batch({"text": texts, "hashes": hashes})],
            max_bytes=1 << 20,
            max_rows=1 << 10,
        )
        features = (
            quality_features(chunk["text"].cast(pa.string()), chunk["hashes"])
            for chunk in chunks
        )
        return pa.concat_arrays(list(map(compute, features)))

    return compute_in_chunks(
        F.make_valid_utf8(inputs["text"]),
        F.array(*map(hash_metadata, metadata)).cast("array<long>"),
    )


def _input_columns(docs: DataFrame, metadata: Sequence[str]) -> list[str]:
    names = ["text", *metadata]
    if len(set(names)) < len(names) or not set(names) <= set(docs.columns):
        raise InputError(
            f"the inputs must be distinct columns of the documents: {names}"
        )
    return names


@dataclass(frozen=True)
class QualityModel:
    features: HashedMachine
    metadata: Sequence[str] = ()

    def score(self, docs: DataFrame) -> Column:
        """Return the probability that each row of `docs` is of good quality, based on its full text and metadata.

        Null text is scored as empty text, and null metadata is treated as an ordinary value. Identical inputs get
        identical scores.
        """
        inputs = F.struct(*map(identifier, _input_columns(docs, self.metadata)))
        probabilities = self.features.probabilities
        return _apply_feature_udf(
            lambda rows: pa.array(probabilities(rows)),
            "double",
            docs,
            self.metadata,
            inputs,
        )

    def explain(self, docs: DataFrame) -> Column:
        """Return a struct of the log-odds contributions of `bias`, `vocabulary`, `metadata` and each statistic.

        These are exact Shapley values, so they sum to the log-odds of `score`. Like `score`, this runs in linear time,
        and it handles input the same way.
        """
        names = [
            "bias",
            "vocabulary",
            "metadata",
            *structure_statistics(pa.array([""])),
        ]
        features = self.features

        def sum_contributions(rows: SparseRows) -> pa.Array:
            field, field_offset = np.divmod(
                rows.columns.astype(np.int64), 1 << _HASH_BITS
            )
            group_ids = (
                1
                + field
                + (rows.columns >= _FIRST_STATISTIC) * (field_offset // _KNOTS)
            )
            sums = np.zeros((len(names), len(rows.sizes)))
            np.add.at(
                sums,
                (group_ids, np.repeat(np.arange(len(rows.sizes)), rows.sizes)),
                features.contributions(rows),
            )
            sums[0] = features.machine.bias
            return pa.StructArray.from_arrays(list(sums), names)

        inputs = F.struct(*map(identifier, _input_columns(docs, self.metadata)))
        return_type = ", ".join(f"{name} double" for name in names)
        return _apply_feature_udf(
            sum_contributions, return_type, docs, self.metadata, inputs
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        names = F.array(*map(F.lit, self.metadata)).cast("array<string>")
        return self.features.to_table(spark).withColumn("metadata", names)

    @classmethod
    def from_table(cls, table: DataFrame) -> "QualityModel":
        return cls(
            HashedMachine.from_table(table), tuple(table.select("metadata").first()[0])
        )


def _to_struct_array(rows: SparseRows) -> pa.Array:
    arrays = [
        to_binary_array(buffer, rows.offsets) for buffer in (rows.columns, rows.values)
    ]
    return pa.StructArray.from_arrays(arrays, ["features", "amounts"])


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, settings: QualitySettings = QualitySettings()
) -> QualityModel:
    """Train a model on the untruncated documents that `labels` marks with `quality` 1 (good) or 0.

    Null ids and null labels are ignored, and a document with conflicting labels is treated as good. Duplicate rows,
    and documents with identical inputs, count once. If only one class is present, every document scores the base
    rate, or 0.1 if there are no examples. Columns that are not named in the settings are ignored.
    """

    def encode(inputs: Column) -> Column:
        return _apply_feature_udf(
            _to_struct_array,
            "features binary, amounts binary",
            docs,
            settings.metadata,
            inputs,
        )

    examples = sample_labelled_documents(
        docs,
        labels,
        "quality",
        _input_columns(docs, settings.metadata),
        encode,
        settings,
    )
    features, rows = index_features(examples["features"], np.uint32)
    rows = rows._replace(values=to_byte_buffer(examples["amounts"])[0].view(np.float32))
    targets = examples["label"].to_numpy()
    del examples
    release_memory()
    penalties = settings.penalty * np.sqrt(
        np.bincount(rows.columns, rows.values**2, len(features)) + 1
    )
    machine = fit_factorization_machine(
        rows, targets, penalties, settings.rank, settings.seed
    )
    return QualityModel(
        HashedMachine.without_zeros(features, machine), tuple(settings.metadata)
    )


def drop_poor(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep the rows that score at least `threshold`, preserving all columns. Empty input gives an empty result."""
    return docs.filter(model.score(docs) >= threshold)
