"""Maximum inner product search on randomly rotated one-bit codes (RaBitQ; Gao and Long, 2024).

Each vector's residual from its block centroid is randomly rotated and quantised to its sign bits. Two scalars turn the
inner product with that code into an unbiased estimate and bound the estimate's error. Only vectors whose upper bound
reaches a query's k-th best exact score are reranked at full precision.

Both the index and the queries are hash-partitioned into blocks by id, so similar vectors cause no skew. Scans read only
the packed codes and their scalars. The first scan picks each query's top estimates, whose exact scores set its pruning
threshold; the second builds a bitmap of the codes that may reach it. Full-precision vectors are never replicated: the
bitmaps are shuffled to their block instead.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import asdict, dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mainstay.errors import InputError
from mainstay.llm.arrays import (
    to_byte_buffer,
    concat_ranges,
    rows_to_binary_array,
    run_offsets,
)
from mainstay.llm.vectors import IS_VALID_EMBEDDING, normalize_vectors, to_padded_matrix
from mainstay.operators.frames import aggregate, derive
from mainstay.sources.storage import checkpoint

_BLOCK_KEY = ("dimension", "block")
_BLOCK_COLUMNS = ("ids", "centre", "codes", "scales", "errors", "vectors")
_QUERY_KEY_SCHEMA = "dimension int, block int, query_id long"
_QUERY_BATCH_SIZE = 64
_CODE_BATCH_SIZE = 1_024
_RERANK_BATCH_VALUES = 1 << 18
_BYTE_TO_SIGNS = (
    np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.float32)
    * 2
    - 1
)

# Takes a stored block and returns the handler that processes query batches against it.
BlockHandlerFactory = Callable[[dict], Callable[[pa.RecordBatch], pa.RecordBatch]]


@dataclass(frozen=True)
class IndexSettings:
    """Quantisation settings. Vectors are rotated into at least `min_code_bits` dimensions, encoded as one bit each.

    A block holds about `block_values` vector components. The error bound is `confidence` standard deviations wide.
    """

    min_code_bits: int = 256
    block_values: int = 1 << 20
    confidence: float = 2.5
    seed: int = 42

    def rotation(self, dimension: int) -> np.ndarray:
        """Return a random matrix with orthonormal rows that maps into code space, preserving inner products."""
        code_bits = 8 * math.ceil(max(dimension, self.min_code_bits) / 8)
        q, r = np.linalg.qr(
            np.random.default_rng([self.seed, dimension]).normal(
                size=(code_bits, dimension)
            )
        )
        return (q * np.sign(np.diag(r))).T


def _assign_blocks(
    vectors: DataFrame, block_values: int, min_blocks: int = 1
) -> tuple[DataFrame, int]:
    """Return the valid vectors, deduplicated by id and with `dimension` and `block` added, and the block count."""
    valid_df = vectors.filter(f"vec_id IS NOT NULL AND {IS_VALID_EMBEDDING}")
    total_values = valid_df.selectExpr("coalesce(sum(size(embedding)), 0)").first()[0]
    n_blocks = max(min_blocks, math.ceil(total_values / block_values))
    deduped_df = aggregate(
        valid_df, ["CAST(vec_id AS BIGINT) AS vec_id"], embedding="min(embedding)"
    )
    return (
        derive(
            deduped_df,
            dimension="size(embedding)",
            block=f"int(pmod(xxhash64(vec_id), {n_blocks}))",
        ),
        n_blocks,
    )


def _encode_block(settings: IndexSettings, rows: pa.Table) -> pa.Table:
    rows = rows.sort_by("vec_id")
    vectors = to_padded_matrix(rows["embedding"])
    vectors = vectors if vectors.dtype == np.float32 else vectors.astype(np.float64)
    centroid = (vectors / np.float64(len(vectors))).sum(axis=0)
    unit_residuals, norms = normalize_vectors(vectors - centroid)
    rotated = unit_residuals @ settings.rotation(vectors.shape[1])
    code_bits = rotated.shape[1]
    # Cosine similarity between each rotated residual and its code; typically about 0.8.
    cosines = np.where(norms > 0, np.abs(rotated).sum(axis=1) / math.sqrt(code_bits), 1)
    scales = norms / (cosines * math.sqrt(code_bits))
    errors = norms * np.sqrt(np.maximum(1 - cosines**2, 0) / (code_bits - 1)) / cosines
    arrays = (
        rows["vec_id"].to_numpy(),
        centroid,
        np.packbits(rotated > 0, axis=1),
        scales,
        errors,
        vectors,
    )
    keys = {name: rows[name].slice(0, 1) for name in ("dimension", "block")}
    return pa.table(
        keys | {name: [array.tobytes()] for name, array in zip(_BLOCK_COLUMNS, arrays)}
    )


class QuantisedBlock:
    """The binary codes, scale factors and error margins of one block. Codes stay bit-packed in memory."""

    def __init__(self, settings: IndexSettings, stored: dict):
        self.ids = np.frombuffer(stored["ids"], np.int64)
        self.centre, self.scales, errors = (
            np.frombuffer(stored[name]) for name in ("centre", "scales", "errors")
        )
        self.margins = settings.confidence * errors
        self.codes = np.frombuffer(stored["codes"], np.uint8).reshape(len(self.ids), -1)
        self.rotation = settings.rotation(len(self.centre))

    def _along_codes(self, rotated: np.ndarray) -> np.ndarray:
        """Compute inner products with all codes, using a 256-entry lookup table per query and code byte."""
        lookup_tables = _BYTE_TO_SIGNS @ rotated.T.astype(
            np.float32, order="C"
        ).reshape(-1, 8, len(rotated))
        sums = np.zeros((len(self.codes), len(rotated)), np.float32)
        for start in range(0, len(sums), _CODE_BATCH_SIZE):
            batch_sums = sums[start : start + _CODE_BATCH_SIZE]
            for table, code_bytes in zip(
                lookup_tables, self.codes[start : start + _CODE_BATCH_SIZE].T
            ):
                batch_sums += table.take(code_bytes, axis=0)
        return np.ascontiguousarray(sums.T)

    def estimates(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the estimated inner product and its upper bound for every query-vector pair."""
        unit_queries, norms = normalize_vectors(queries)
        code_products = self._along_codes(unit_queries @ self.rotation)
        estimates = norms[:, None] * (
            code_products * self.scales + (unit_queries @ self.centre)[:, None]
        )
        return estimates, estimates + np.outer(norms, self.margins)

    def _others(self, queries: pa.RecordBatch) -> np.ndarray:
        return queries["query_id"].to_numpy()[:, None] != self.ids

    def best_estimates(self, queries: pa.RecordBatch, count: int) -> pa.RecordBatch:
        """Return each query's top `count` estimates and their positions in the block, excluding self-matches."""
        not_self = self._others(queries)
        count = min(count, len(self.ids))
        estimates = np.where(
            not_self, self.estimates(to_padded_matrix(queries["embedding"]))[0], -np.inf
        )
        row = np.repeat(np.arange(len(queries)), count)
        col = np.argpartition(estimates, -count)[:, -count:].ravel()
        row, col = row[not_self[row, col]], col[not_self[row, col]]
        query_rows = queries.select([*_BLOCK_KEY, "query_id"]).take(row)
        return query_rows.append_column("place", pa.array(col)).append_column(
            "estimate", pa.array(estimates[row, col])
        )

    def survivors(self, queries: pa.RecordBatch) -> pa.RecordBatch:
        """Return a bitmap per query of the vectors whose upper bound reaches its `floor`; omit queries with none."""
        upper_bounds = self.estimates(to_padded_matrix(queries["embedding"]))[1]
        is_candidate = ~(
            upper_bounds < queries["floor"].to_numpy()[:, None]
        ) & self._others(queries)
        rows = np.flatnonzero(is_candidate.any(axis=1))
        query_rows = queries.select([*_BLOCK_KEY, "query_id", "embedding"]).take(rows)
        return query_rows.append_column(
            "flags", rows_to_binary_array(np.packbits(is_candidate[rows], axis=1))
        )


def _rerank(k: int, stored: dict, requests: pa.RecordBatch) -> pa.RecordBatch:
    """Return the top k exact scores per request. `flags` is a bitmap of the block's vectors, starting at `place`."""
    ids = np.frombuffer(stored["ids"], np.int64)
    queries = to_padded_matrix(requests["embedding"]).astype(np.float64)
    value_bytes = len(stored["vectors"]) // (len(ids) * stored["dimension"])
    vectors = np.frombuffer(stored["vectors"], f"f{value_bytes}").reshape(len(ids), -1)
    flags, byte_offsets = to_byte_buffer(requests["flags"])
    set_bits = np.flatnonzero(np.unpackbits(flags))
    query_idx = np.searchsorted(8 * byte_offsets, set_bits, "right") - 1
    vector_idx = (
        requests["place"].to_numpy()[query_idx] + set_bits - 8 * byte_offsets[query_idx]
    )
    n_batches = max(1, len(query_idx) * queries.shape[1] // _RERANK_BATCH_VALUES)
    batches = zip(
        np.array_split(query_idx, n_batches), np.array_split(vector_idx, n_batches)
    )
    scores = np.concatenate(
        [(queries[q_idx] * vectors[v_idx]).sum(axis=1) for q_idx, v_idx in batches]
    )
    offsets = run_offsets(query_idx)
    top_k = np.lexsort((-scores, query_idx))[
        concat_ranges(offsets[:-1], np.minimum(np.diff(offsets), k))
    ]
    query_ids = requests["query_id"].to_numpy()[query_idx[top_k]]
    return pa.record_batch(
        {
            "query_id": query_ids,
            "vec_id": ids[vector_idx[top_k]],
            "score": scores[top_k],
        }
    )


def _map_queries_by_block(
    blocks: DataFrame,
    queries: DataFrame,
    make_handler: BlockHandlerFactory,
    schema: str,
) -> DataFrame:
    """Co-partition blocks and queries on their shared columns and apply each block's handler to its queries.

    Queries are streamed in batches, so a task only needs to keep the current block in memory.
    """
    keys = [name for name in blocks.columns if name in queries.columns]

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        block_key = handler = None
        for batch in batches:
            key_columns = [batch[name].to_numpy() for name in keys]
            for start, end in pairwise(run_offsets(*key_columns).tolist()):
                key = [column[start] for column in key_columns]
                if batch["ids"][start].is_valid:
                    block_key, handler, start = (
                        key,
                        make_handler(batch.slice(start, 1).to_pylist()[0]),
                        start + 1,
                    )
                if key == block_key:
                    for offset in range(start, end, _QUERY_BATCH_SIZE):
                        yield handler(
                            batch.slice(offset, min(_QUERY_BATCH_SIZE, end - offset))
                        )

    combined_df = blocks.unionByName(queries, allowMissingColumns=True).repartition(
        *keys
    )
    return combined_df.sortWithinPartitions(
        *keys, F.asc_nulls_first("query_id")
    ).mapInArrow(process_partition, schema)


def _top_k_per_query(df: DataFrame, count: int, order_by: str) -> DataFrame:
    """Add a dense `rank` within each query and keep the rows in the top `count` ranks."""
    return derive(
        df, rank=f"dense_rank() OVER (PARTITION BY query_id ORDER BY {order_by})"
    ).filter(f"rank <= {count}")


@dataclass(frozen=True)
class BitIndex:
    """A materialised index with one row per block, reusable across searches."""

    blocks: DataFrame
    block_count: int
    settings: IndexSettings

    def to_table(self) -> DataFrame:
        """Return the blocks for storage, with the metadata a later search needs to rotate and route its queries."""
        settings = F.struct(
            *(F.lit(value).alias(name) for name, value in asdict(self.settings).items())
        )
        return self.blocks.withColumns(
            {"block_count": F.lit(self.block_count), "settings": settings}
        )

    @classmethod
    def from_table(cls, table: DataFrame) -> "BitIndex":
        metadata = table.select("block_count", "settings").distinct().take(2)
        if len(metadata) > 1:
            raise InputError("the table holds blocks of different indexes")
        n_blocks, settings = (
            (metadata[0].block_count, metadata[0].settings.asDict())
            if metadata
            else (1, {})
        )
        return cls(
            table.drop("block_count", "settings"), n_blocks, IndexSettings(**settings)
        )

    def _scan(
        self, queries: DataFrame, n_query_blocks: int, handler: Callable, schema: str
    ) -> DataFrame:
        """Apply `handler` to every pair of `QuantisedBlock` and query batch with the same dimension."""
        settings = self.settings
        codes_df = derive(
            self.blocks.drop("vectors"),
            query_block=f"explode(sequence(0, {n_query_blocks - 1}))",
        )
        replicated_df = derive(
            queries,
            query_block="block",
            block=f"explode(sequence(0, {self.block_count - 1}))",
        )
        return _map_queries_by_block(
            codes_df,
            replicated_df,
            lambda stored: partial(handler, QuantisedBlock(settings, stored)),
            f"{_QUERY_KEY_SCHEMA}, {schema}",
        )

    def _exact(self, requests: DataFrame, k: int) -> DataFrame:
        vectors_df = self.blocks.select(*_BLOCK_KEY, "ids", "vectors")
        schema = "query_id long, vec_id long, score double"
        return _map_queries_by_block(
            vectors_df, requests, lambda stored: partial(_rerank, k, stored), schema
        )

    def search(
        self, queries: DataFrame, k: int = 20, query_block_values: int = 1 << 20
    ) -> DataFrame:
        """Return up to k neighbours by largest inner product for each `vec_id` and `embedding`, excluding self-matches.

        `score` is exact, in double precision; `rank` starts at 1, and ties go to the smaller id. Queries are filtered
        and deduplicated as in `build_index`, and are compared only with vectors of the same dimension.
        """
        if k < 1:
            raise InputError("k must be positive")
        # Each scan shuffles the codes once per query block, so use the fewest blocks that fit and keep all cores busy.
        parallelism = queries.sparkSession.sparkContext.defaultParallelism
        query_df, n_query_blocks = _assign_blocks(
            queries, query_block_values, max(1, parallelism // self.block_count)
        )
        query_df = checkpoint(query_df.withColumnRenamed("vec_id", "query_id"))

        get_top_estimates = partial(QuantisedBlock.best_estimates, count=2 * k)
        estimates_df = self._scan(
            query_df, n_query_blocks, get_top_estimates, "place long, estimate double"
        )
        shortlist_df = _top_k_per_query(
            estimates_df, 2 * k, "estimate DESC, block, place"
        ).select("query_id", "block", "place")
        requests = derive(
            shortlist_df.join(query_df.drop("block").hint("merge"), "query_id"),
            flags="X'80'",
        )
        initial_top_k_df = checkpoint(
            _top_k_per_query(self._exact(requests, k), k, "score DESC, vec_id")
        )

        thresholds_df = initial_top_k_df.filter(f"rank = {k}").select(
            "query_id", "score"
        )
        with_threshold_df = query_df.join(
            thresholds_df.hint("merge"), "query_id", "left"
        )
        with_threshold_df = with_threshold_df.selectExpr(
            *query_df.columns, "coalesce(score, double('-Infinity')) AS floor"
        )
        candidate_schema = (
            f"embedding {dict(query_df.dtypes)['embedding']}, flags binary"
        )
        candidates_df = derive(
            self._scan(
                with_threshold_df,
                n_query_blocks,
                QuantisedBlock.survivors,
                candidate_schema,
            ),
            place="0L",
        )
        scored_df = self._exact(candidates_df, k).unionByName(
            initial_top_k_df.drop("rank")
        )
        return (
            _top_k_per_query(scored_df, k, "score DESC, vec_id")
            .select("query_id", "rank", "vec_id", "score")
            .distinct()
        )


def build_index(
    vectors: DataFrame, settings: IndexSettings = IndexSettings()
) -> BitIndex:
    """Build an index from the `vec_id` and `embedding` columns. No sampling or training is needed.

    Rows with a null id are dropped, as are vectors that are null, empty, zero or contain a null or non-finite value.
    Duplicate ids keep the smallest vector in Spark's sort order. Other columns are ignored, and searching an empty
    index returns no rows.
    """
    assigned_df, n_blocks = _assign_blocks(vectors, settings.block_values)
    schema = "dimension int, block int, " + ", ".join(
        f"{name} binary" for name in _BLOCK_COLUMNS
    )
    blocks = assigned_df.groupBy("dimension", "block").applyInArrow(
        lambda rows: _encode_block(settings, rows), schema
    )
    return BitIndex(checkpoint(blocks), n_blocks, settings)
