"""Shared utilities for hashed-feature classifiers: bounded training samples and a serializable factorization machine."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mainstay.errors import InputError
from mainstay.functions.sql import identifier
from mainstay.llm.arrays import to_byte_buffer, lengths_to_offsets
from mainstay.llm.factorization import FactorizationMachine, SparseRows
from mainstay.operators.frames import aggregate, collect_bounded, literal_table
from mainstay.sources.storage import scratch_table

# Every task holds the whole model: 80 MB at this size and rank 8.
MAX_MODEL_FEATURES = 1_000_000
_FILTER_BITS = 20


@dataclass(frozen=True)
class SampleSettings:
    """Settings for the seeded sample of labelled documents used to train a classifier.

    Sampling stops at `max_examples` documents, or once their features reach `max_sample_bytes`. The document that
    reaches the byte limit is included in full.
    """

    max_examples: int = 30_000
    max_sample_bytes: int = 48 << 20
    seed: int = 42

    def __post_init__(self):
        if min(self.max_examples, self.max_sample_bytes) < 1:
            raise InputError("max_examples and max_sample_bytes must be positive")


def sample_labelled_documents(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str,
    inputs: Sequence[str],
    encode: Callable[[Column], Column],
    settings: SampleSettings,
) -> pa.Table:
    """Collect a sample with `label` and the fields that `encode` computes on executors from a struct of `inputs`.

    Documents are deduplicated by inputs and label. Null ids and null labels are dropped, and an id with
    conflicting labels gets label 1. Row order depends only on the seed.
    """
    valid_labels = labels.selectExpr(
        "doc_id", f"CAST({identifier(label_column)} AS INT) = 1 AS label"
    ).dropna()
    sampled_labels = aggregate(valid_labels, ["doc_id"], label="max(label)")
    sampled_labels = sampled_labels.orderBy(
        F.xxhash64(F.lit(settings.seed), "doc_id")
    ).limit(settings.max_examples)
    doc_inputs = docs.select(
        "doc_id", F.struct(*map(identifier, inputs)).alias("inputs")
    )
    sampled_docs = doc_inputs.join(F.broadcast(sampled_labels), "doc_id")
    sample_key = F.xxhash64(F.lit(settings.seed), "inputs", "label").alias("draw")
    encoded = sampled_docs.select(
        sample_key, "label", encode(F.col("inputs")).alias("row")
    ).select("draw", "label", "row.*")
    examples = scratch_table(
        encoded.dropDuplicates(["draw"]), f"{label_column}-examples"
    )

    size_expr = " + ".join(
        f"octet_length({name})" for name, dtype in examples.dtypes if dtype == "binary"
    )
    sizes = (
        examples.selectExpr("draw", f"{size_expr} AS size")
        .orderBy("draw")
        .limit(settings.max_examples)
        .toArrow()
    )
    selected_keys = sizes["draw"].to_numpy()[
        lengths_to_offsets(sizes["size"].to_numpy())[:-1] < settings.max_sample_bytes
    ]
    return (
        examples.filter(
            F.col("draw") <= int(selected_keys[-1]) if len(selected_keys) else "false"
        )
        .orderBy("draw")
        .toArrow()
    )


def index_features(
    packed_hashes: pa.ChunkedArray, dtype: type
) -> tuple[np.ndarray, SparseRows]:
    """Return the sorted distinct hashes in a binary column, and a sparse multi-hot encoding of each row over them."""
    hashes = pa.chunked_array(
        [to_byte_buffer(chunk)[0].view(dtype) for chunk in packed_hashes.chunks],
        pa.from_numpy_dtype(dtype),
    )
    distinct = hashes.unique().sort()
    offsets = lengths_to_offsets(
        pc.binary_length(packed_hashes).to_numpy() // np.dtype(dtype).itemsize
    )
    return distinct.to_numpy().astype(np.uint64), SparseRows.of_ones(
        offsets, pc.index_in(hashes, distinct).to_numpy()
    )


@dataclass(frozen=True)
class HashedMachine:
    """A factorization machine whose columns map to the sorted hashes in `features`. Unknown hashes are ignored."""

    features: np.ndarray
    machine: FactorizationMachine

    @classmethod
    def without_zeros(
        cls, features: np.ndarray, model: FactorizationMachine
    ) -> "HashedMachine":
        is_nonzero = model.parameters.any(axis=0)
        return cls(
            features[is_nonzero],
            FactorizationMachine(
                model.bias, model.only(is_nonzero).parameters.astype(np.float64)
            ),
        )

    @cached_property
    def _may_be_known(self) -> np.ndarray:
        flags = np.zeros(1 << _FILTER_BITS, bool)
        flags[self.features % len(flags)] = True
        return flags

    def _known(self, rows: SparseRows) -> tuple[np.ndarray, SparseRows]:
        """Return the indices of entries with known hashes, and rows of only those entries remapped to model columns."""
        hashes = rows.columns.astype(np.uint64, copy=False)
        candidates = np.flatnonzero(
            self._may_be_known[hashes.view(np.int64) & ((1 << _FILTER_BITS) - 1)]
        )
        columns = np.searchsorted(self.features[:-1], hashes[candidates])
        is_known = self.features[columns] == hashes[candidates]
        known_indices = candidates[is_known]
        offsets = np.searchsorted(known_indices, rows.offsets)
        return known_indices, SparseRows(
            offsets, columns[is_known], rows.values[known_indices]
        )

    def probabilities(self, rows: SparseRows) -> np.ndarray:
        """Predict probabilities for sparse rows whose columns are feature hashes."""
        return self.machine.probabilities(self._known(rows)[1])

    def contributions(self, rows: SparseRows) -> np.ndarray:
        """Return each entry's contribution to the log-odds, for sparse rows whose columns are feature hashes."""
        (known_indices, known_rows), result = self._known(rows), np.zeros(
            len(rows.columns)
        )
        result[known_indices] = self.machine.contributions(known_rows)
        return result

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Serialize the model as a weight and factors per hashed `term`. The bias is the weight of the null term."""
        terms = zip(
            *(
                array.tolist()
                for array in (self.features, self.machine.weights, self.machine.factors)
            )
        )
        bias = (None, self.machine.bias, [0.0] * self.machine.factors.shape[1])
        return literal_table(
            spark, [bias, *terms], "term long, weight double, factors array<double>"
        )

    @classmethod
    def from_table(cls, table: DataFrame) -> "HashedMachine":
        rows = collect_bounded(
            table.select("term", "weight", "factors"), "the model", MAX_MODEL_FEATURES
        )
        if sum(row["term"] is None for row in rows) != 1:
            raise InputError("a model has exactly one row without a term")
        rows.sort(key=lambda row: -1 if row["term"] is None else row["term"])
        terms, weights, factors = zip(*(row.values() for row in rows))
        parameters = np.column_stack([weights, factors])[1:].T.copy()
        return cls(
            np.array(terms[1:], np.uint64), FactorizationMachine(weights[0], parameters)
        )
