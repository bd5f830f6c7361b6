"""Compress embeddings to one byte per subvector with product quantization (Jégou, Douze and Schmid, 2011).

Codebooks are trained on all vectors with k-means (Lloyd's algorithm) in integer arithmetic, so they are independent of
partitioning. Vectors are materialized once, along with each subvector's distances to a few fixed pivots. Each iteration
scans that table, prunes the nearest-centroid search with bounds from those distances, and shuffles only one table of
partial sums per task. The vectors themselves are never shuffled.
"""

import hashlib
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mainstay.errors import InputError
from mainstay.functions.sql import identifier
from mainstay.llm.arrays import (
    ArrowColumn,
    to_byte_buffer,
    to_list_array,
    rows_to_binary_array,
)
from mainstay.llm.pivots import (
    NearestResult,
    find_nearest_entries,
    pivot_distances,
    select_farthest_pivots,
)
from mainstay.llm.vectors import to_padded_matrix
from mainstay.operators.frames import aggregate, collect_bounded, literal_table
from mainstay.operators.joins import lookup_join, spread
from mainstay.sources.storage import scratch_table

MAX_CENTROIDS = 256
# Spark sorts NaN above infinity, so one comparison rules out both.
_FINITE = "coalesce(forall(embedding, x -> abs(x) < double('Infinity')), false)"


@dataclass(frozen=True)
class QuantizerSettings:
    """Product quantization settings.

    Each component x is converted to floor(`scale` * x). `pivots` affects only pruning efficiency, never the result.
    """

    parts: int = 4
    entries: int = MAX_CENTROIDS
    rounds: int = 4
    scale: int = 1024
    pivots: int = 16

    def __post_init__(self):
        if (
            min(self.parts, self.entries, self.scale, self.pivots, self.rounds + 1) < 1
            or self.entries > MAX_CENTROIDS
        ):
            raise InputError(
                f"the settings must be positive, with at most {MAX_CENTROIDS} entries: {self}"
            )


def _to_integer_subvectors(
    embeddings: ArrowColumn, num_subvectors: int, subvector_dim: int, scale: int
) -> np.ndarray:
    """Scale and zero-pad embeddings into an integer array of shape (rows, num_subvectors, subvector_dim)."""
    matrix = np.floor(to_padded_matrix(embeddings).astype(np.float64) * scale).astype(
        np.int64
    )
    return np.pad(
        matrix, ((0, 0), (0, num_subvectors * subvector_dim - matrix.shape[1]))
    ).reshape(-1, num_subvectors, subvector_dim)


@dataclass(frozen=True)
class Codebooks:
    """Integer centroids (`entries`) and `pivots`, both of shape (num_subvectors, count, subvector_dim)."""

    entries: np.ndarray
    pivots: np.ndarray
    scale: int

    @property
    def sha256(self) -> str:
        """SHA-256 digest of all centroid components, formatted as comma-separated decimals."""
        return hashlib.sha256(
            ",".join(map(str, self.entries.ravel().tolist())).encode()
        ).hexdigest()

    def prepare(self, embeddings: pa.Array) -> pa.Array:
        """Serialize each vector to binary: every subvector's integer components, followed by its pivot distances."""
        subvectors = _to_integer_subvectors(
            embeddings, len(self.entries), self.entries.shape[2], self.scale
        )
        distances = np.stack(
            list(map(pivot_distances, subvectors.swapaxes(0, 1), self.pivots)), axis=1
        )
        return rows_to_binary_array(
            np.concatenate([subvectors, distances], axis=2)
            .astype(np.int32)
            .reshape(len(subvectors), -1)
        )

    def assign(self, prepared: pa.Array) -> Iterator[tuple[np.ndarray, NearestResult]]:
        """Yield the subvectors and their nearest centroids for each subspace of the prepared vectors."""
        unpacked = (
            to_byte_buffer(prepared)[0]
            .view(np.int32)
            .reshape(len(prepared), len(self.entries), -1)
        )
        for subspace, centroids, pivots in zip(
            unpacked.swapaxes(0, 1), self.entries, self.pivots
        ):
            subvectors, pivot_dists = np.split(
                subspace.astype(np.int64), [centroids.shape[1]], axis=1
            )
            yield subvectors, find_nearest_entries(
                subvectors, pivot_dists, centroids, pivots
            )

    def decode(self, code: Column) -> Column:
        """Reconstruct a vector from its code, in the original embedding units. Return null for a null code."""

        @F.arrow_udf("array<double>")
        def decoded(codes: pa.Array) -> pa.Array:
            centroid_ids = to_byte_buffer(codes.drop_null())[0].reshape(
                -1, len(self.entries)
            )
            components = (
                self.entries[np.arange(len(self.entries)), centroid_ids].ravel() + 0.5
            ) / self.scale
            vectors = to_list_array(
                components,
                np.linspace(0, len(components), len(centroid_ids) + 1)
                .round()
                .astype(int),
            )
            is_valid = codes.is_valid().to_numpy(zero_copy_only=False)
            return vectors.take(pa.array(np.cumsum(is_valid) - 1, mask=~is_valid))

        return decoded(code)

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Serialize the codebooks to a DataFrame with one row per subspace."""
        rows = [
            (part, *codebook, self.scale)
            for part, codebook in enumerate(
                zip(self.entries.tolist(), self.pivots.tolist())
            )
        ]
        return literal_table(
            spark,
            rows,
            "part int, entries array<array<long>>, pivots array<array<long>>, scale long",
        )

    @classmethod
    def from_table(cls, table: DataFrame) -> "Codebooks":
        rows = collect_bounded(table.orderBy("part"), "the codebooks")
        if (
            not rows
            or not rows[0]["entries"]
            or [row["part"] for row in rows] != list(range(len(rows)))
        ):
            raise InputError(
                "stored codebooks need entries, and one row for each part from 0"
            )
        return cls(
            *(np.array([row[name] for row in rows]) for name in ("entries", "pivots")),
            rows[0]["scale"],
        )


def _filter_valid_embeddings(embeddings: DataFrame, group: str | None) -> DataFrame:
    """Keep non-null, finite embeddings, and wrap the group in a struct to make it a null-safe join key."""
    group_key = F.struct(
        (F.col(identifier(group)) if group else F.lit(0)).alias("value")
    ).alias("group")
    return spread(embeddings.select("vec_id", "embedding", group_key), "vec_id").filter(
        _FINITE
    )


def _validated_dimension(valid_df: DataFrame, scale: int) -> int:
    """Return the maximum vector dimension. Raise `InputError` if squared distances could overflow."""
    max_abs_expr = (
        "max(greatest(double(array_max(embedding)), -double(array_min(embedding))))"
    )
    dimension, max_abs = valid_df.selectExpr(
        "coalesce(max(size(embedding)), 0)", f"coalesce({max_abs_expr}, 0)"
    ).first()
    if 2 * (max_abs * scale + 1) * math.sqrt(dimension) >= 2**31:
        raise InputError(
            f"components as large as {max_abs} are too large for the scale {scale}"
        )
    return dimension


def _init_codebooks(valid_df: DataFrame, settings: QuantizerSettings) -> Codebooks:
    subvector_dim = max(
        1, math.ceil(_validated_dimension(valid_df, settings.scale) / settings.parts)
    )
    seed_vectors = (
        valid_df.orderBy(F.asc_nulls_last("vec_id"), "embedding")
        .limit(settings.entries)
        .toArrow()["embedding"]
    )
    centroids = (
        _to_integer_subvectors(
            seed_vectors, settings.parts, subvector_dim, settings.scale
        )
        .swapaxes(0, 1)
        .copy()
    )
    pivots = (
        np.array(
            [
                select_farthest_pivots(codebook, settings.pivots)
                for codebook in centroids
            ]
        )
        if len(seed_vectors)
        else centroids
    )
    return Codebooks(centroids, pivots, settings.scale)


def _prepare_vectors(valid_df: DataFrame, codebooks: Codebooks) -> DataFrame:
    prepare_udf = F.arrow_udf(
        lambda embeddings: codebooks.prepare(embeddings), "binary"
    )
    return valid_df.select(
        "vec_id", "group", prepare_udf("embedding").alias("prepared")
    )


def _update_codebooks(codebooks: Codebooks, prepared_df: DataFrame) -> Codebooks:
    """Run one k-means iteration, moving each centroid to the floored mean of its assigned subvectors.

    Centroids of empty clusters are left unchanged.
    """
    shape = (*codebooks.entries.shape[:2], codebooks.entries.shape[2] + 1)

    def compute_partial_sums(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape, np.int64)
        for batch in batches:
            for subspace_sums, (subvectors, nearest) in zip(
                sums, codebooks.assign(batch["prepared"])
            ):
                np.add.at(
                    subspace_sums,
                    nearest.entries,
                    np.pad(subvectors, ((0, 0), (0, 1)), constant_values=1),
                )
        yield pa.record_batch({"cell": np.flatnonzero(sums), "total": sums[sums != 0]})

    partial_sums_df = prepared_df.select("prepared").mapInArrow(
        compute_partial_sums, "cell long, total long"
    )
    totals = aggregate(partial_sums_df, ["cell"], total="sum(total)").toArrow()
    sums = np.zeros(shape, np.int64)
    sums.flat[totals["cell"].to_numpy()] = totals["total"].to_numpy()
    counts = sums[..., -1:]
    return replace(
        codebooks,
        entries=np.where(
            counts > 0, sums[..., :-1] // np.maximum(counts, 1), codebooks.entries
        ),
    )


def _assign_codes(prepared_df: DataFrame, codebooks: Codebooks) -> DataFrame:
    @F.arrow_udf("code binary, error long")
    def encode(prepared: pa.Array) -> pa.Array:
        centroid_ids, errors, _ = zip(
            *(nearest for _, nearest in codebooks.assign(prepared))
        )
        codes = rows_to_binary_array(np.column_stack(centroid_ids).astype(np.uint8))
        return pa.StructArray.from_arrays(
            [codes, pa.array(sum(errors))], ["code", "error"]
        )

    encoded_df = prepared_df.select(
        "vec_id", "group", encode("prepared").alias("coded")
    ).select("vec_id", "group", "coded.*")
    codes_df = scratch_table(encoded_df, "vector-codes")
    group_errors_df = aggregate(codes_df, ["group"], group_error="sum(error)")
    return lookup_join(codes_df, group_errors_df, ["group"], "inner", "vec_id").select(
        "vec_id", "code", "error", "group_error"
    )


def _run_kmeans(
    valid_df: DataFrame, codebooks: Codebooks, iterations: int
) -> tuple[DataFrame, Codebooks]:
    """Run k-means and return the prepared vectors and updated codebooks. Stop early once the centroids converge."""
    prepared_df = scratch_table(
        _prepare_vectors(valid_df, codebooks), "prepared-vectors"
    )
    for _ in range(iterations):
        previous = codebooks
        codebooks = _update_codebooks(codebooks, prepared_df)
        if np.array_equal(previous.entries, codebooks.entries):
            break
    return prepared_df, codebooks


def _train_quantizer(
    embeddings: DataFrame, settings: QuantizerSettings, group: str | None
) -> tuple[DataFrame, Codebooks]:
    valid_df = _filter_valid_embeddings(embeddings, group)
    return _run_kmeans(valid_df, _init_codebooks(valid_df, settings), settings.rounds)


def _validate_embeddings(
    embeddings: DataFrame, codebooks: Codebooks, group: str | None
) -> DataFrame:
    """Return the valid embeddings. Raise `InputError` if the codebooks are empty or have too few dimensions."""
    valid_df, (num_subvectors, num_centroids, subvector_dim) = (
        _filter_valid_embeddings(embeddings, group),
        codebooks.entries.shape,
    )
    if (
        not num_centroids
        or _validated_dimension(valid_df, codebooks.scale)
        > num_subvectors * subvector_dim
    ):
        raise InputError(
            f"these codebooks have {num_centroids} entries for vectors of at most {num_subvectors * subvector_dim} components"
        )
    return valid_df


def refine_codebooks(
    embeddings: DataFrame, codebooks: Codebooks, iterations: int
) -> Codebooks:
    """Run more k-means iterations on existing codebooks, to resume training or adapt to drift in new vectors.

    Resuming on the same vectors gives the same centroids as a single fit with the total number of iterations. Input is
    handled as in `compress_vectors`, and empty input leaves the centroids unchanged. Previously generated codes are
    not compatible with the refined codebooks.
    """
    if iterations < 0:
        raise InputError(f"the number of rounds cannot be {iterations}")
    return _run_kmeans(
        _validate_embeddings(embeddings, codebooks, None), codebooks, iterations
    )[1]


def fit_codebooks(
    embeddings: DataFrame, settings: QuantizerSettings = QuantizerSettings()
) -> Codebooks:
    """Train codebooks as in `compress_vectors`, without encoding the vectors."""
    return _train_quantizer(embeddings, settings, None)[1]


def compress_vectors(
    embeddings: DataFrame,
    settings: QuantizerSettings = QuantizerSettings(),
    group: str | None = None,
) -> tuple[DataFrame, Codebooks]:
    """Train codebooks on all vectors and compute each vector's `code` (one byte per subvector) and squared `error`.

    `group_error` is the total error per value of the `group` column, with nulls forming one group, or over all rows if
    no column is given. Centroids are initialized from the vectors with the smallest ids (nulls last), so there are at
    most as many centroids as vectors. Distance ties go to the first centroid.

    Null vectors and vectors with null or non-finite components are dropped. Zero and empty vectors are kept. All
    vectors are zero-padded to a common dimension divisible by the number of subvectors. Duplicate rows are each used
    for training and encoded. Other columns are ignored. Empty input produces no codes and empty codebooks.
    """
    prepared_df, codebooks = _train_quantizer(embeddings, settings, group)
    return _assign_codes(prepared_df, codebooks), codebooks


def encode_vectors(
    embeddings: DataFrame, codebooks: Codebooks, group: str | None = None
) -> DataFrame:
    """Encode vectors as in `compress_vectors`, using pretrained codebooks.

    Raise `InputError` if a vector has more dimensions than the codebooks.
    """
    return _assign_codes(
        _prepare_vectors(_validate_embeddings(embeddings, codebooks, group), codebooks),
        codebooks,
    )
