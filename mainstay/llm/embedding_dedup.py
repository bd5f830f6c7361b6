"""Cluster near-duplicate embeddings using cross-polytope LSH and exact cosine similarity checks.

Identical vectors are deduplicated before LSH. Bucket sizes are computed from IDs alone, so embeddings are shuffled
only to buckets with multiple members, and large buckets are split into cells of bounded size. Pairs are never
shuffled: the task that verifies them emits a link count and a representative for each vector. Each pair is counted
only in its first shared bucket.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mainstay.errors import InputError
from mainstay.llm.arrays import to_list_array, run_offsets, rebatch_by_group
from mainstay.llm.components import (
    connected_components,
    local_connected_components,
    with_component_minimum,
)
from mainstay.llm.cross_polytope import first_shared_bucket, probe_buckets
from mainstay.llm.vectors import IS_VALID_EMBEDDING, normalize_vectors, to_padded_matrix
from mainstay.operators.frames import aggregate, derive
from mainstay.operators.joins import lookup_join
from mainstay.sources.storage import scratch_table

_CELL_KEYS = ("bucket", "low_part", "high_part")
_FINGERPRINT_COLUMNS = ["hash_a", "hash_b"]
_HASH_BATCH_SIZE = 1 << 10
_PAIR_BATCH_SIZE = 1 << 18


@dataclass(frozen=True)
class EmbeddingDedupSettings:
    """Similarity threshold and LSH parameters for embedding deduplication.

    Each of the `tables` hash tables combines `functions` hash functions. A vector probes `probes` buckets per table,
    including its primary bucket.

    In 64 dimensions, the defaults miss about one pair in ten thousand at cosine similarity 0.98. A lower `threshold`
    needs fewer functions or more tables. `part_vectors` limits how much of a bucket one task processes and does not
    affect the results.
    """

    threshold: float = 0.98
    tables: int = 8
    functions: int = 4
    probes: int = 4
    part_vectors: int = 512
    seed: int = 42

    def __post_init__(self):
        if not (
            -1 <= self.threshold <= 1
            and 1 <= self.probes <= 2**self.functions
            and self.tables > 0
        ):
            raise InputError(
                "the threshold must be a cosine, and tables and probes at least 1 and feasible"
            )


def _with_buckets(
    distinct_vectors: DataFrame, settings: EmbeddingDedupSettings
) -> DataFrame:
    lsh_params = (settings.tables, settings.functions, settings.probes, settings.seed)

    @F.arrow_udf("array<long>")
    def compute_buckets(embedding: pa.Array, scope: pa.Array) -> pa.Array:
        dims = embedding.value_lengths().to_numpy()
        dim_order = np.argsort(dims)
        bucket_ids = np.empty((len(dims), settings.tables, settings.probes), np.int64)
        for start, end in pairwise(
            run_offsets(dims[dim_order], np.arange(len(dims)) // _HASH_BATCH_SIZE)
        ):
            rows = dim_order[start:end]
            bucket_ids[rows] = probe_buckets(
                normalize_vectors(to_padded_matrix(embedding.take(rows)))[0],
                scope.to_numpy()[rows],
                *lsh_params,
            )
        return to_list_array(
            bucket_ids.ravel(),
            settings.tables * settings.probes * np.arange(len(bucket_ids) + 1),
        )

    return distinct_vectors.withColumn("buckets", compute_buckets("embedding", "scope"))


def _partition_by_cell(
    distinct_vectors: DataFrame, settings: EmbeddingDedupSettings
) -> DataFrame:
    """Repartition and sort vectors by cell, skipping buckets with no candidate pairs.

    Large buckets are salted into parts, with one cell for each pair of parts, including each part with itself.
    """
    probes = distinct_vectors.selectExpr(
        "node", "posexplode(buckets) AS (probe, bucket)"
    )
    probes = probes.selectExpr(
        "node", "bucket", f"probe % {settings.probes} = 0 AS at_home"
    )
    bucket_sizes = aggregate(
        probes, ["bucket"], n="count(*)", inhabited="bool_or(at_home)"
    ).filter("n > 1 AND inhabited")
    part_counts = scratch_table(
        bucket_sizes.selectExpr(
            "bucket", f"int(ceil(n / {settings.part_vectors})) AS parts"
        ),
        "buckets",
    )
    members = lookup_join(probes, part_counts, ["bucket"], "inner", "node")
    members = members.join(
        distinct_vectors.select("node", "copies", "embedding", "buckets").hint("merge"),
        "node",
    )
    salted = derive(
        members,
        part="int(pmod(xxhash64(node), parts))",
        partner="explode(sequence(0, parts - 1))",
    )
    cells = derive(
        salted, low_part="least(part, partner)", high_part="greatest(part, partner)"
    ).drop("parts", "partner")
    return cells.repartition(*_CELL_KEYS).sortWithinPartitions(*_CELL_KEYS, "node")


def _find_similar_pairs(cells: pa.Table, threshold: float) -> Iterator[np.ndarray]:
    """Yield batches of within-cell candidate pairs that meet the similarity threshold, lower row index first."""
    unit_vectors = normalize_vectors(to_padded_matrix(cells["embedding"]))[0]
    is_primary = cells["at_home"].to_numpy()
    part = cells["part"].to_numpy()
    bucket, low_part, high_part = (cells[name].to_numpy() for name in _CELL_KEYS)
    pair_buffer, num_pairs = [], 0
    for start, end in pairwise(run_offsets(bucket, low_part, high_part).tolist()):
        rows = np.arange(start, end)
        primary_rows = rows[is_primary[start:end]]
        is_match = (
            unit_vectors[primary_rows] @ unit_vectors[start:end].T >= threshold
        ) & (~is_primary[start:end] | (rows > primary_rows[:, None]))
        if low_part[start] != high_part[start]:
            is_match &= part[primary_rows, None] != part[start:end]
        primary_indices, query_indices = np.nonzero(is_match)
        pair_buffer.append(
            np.stack([primary_rows[primary_indices], start + query_indices])
        )
        num_pairs += len(primary_indices)
        if num_pairs >= _PAIR_BATCH_SIZE or end == len(cells):
            pairs = np.hstack(pair_buffer)
            pair_buffer = []
            num_pairs = 0
            yield np.stack([pairs.min(axis=0), pairs.max(axis=0)])


def _build_edges(
    settings: EmbeddingDedupSettings, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for cells in rebatch_by_group(batches, *_CELL_KEYS):
        buckets = to_padded_matrix(cells["buckets"]).reshape(
            len(cells), settings.tables, settings.probes
        )
        node, copies, bucket = (
            cells[name].to_numpy() for name in ("node", "copies", "bucket")
        )
        for pairs in _find_similar_pairs(cells, settings.threshold):
            pairs = pairs[:, first_shared_bucket(buckets, *pairs) == bucket[pairs[0]]]
            rows, roots = local_connected_components(*pairs)
            link_counts = np.bincount(
                pairs.ravel(), copies[pairs[::-1].ravel()], len(cells)
            ).astype(np.int64)
            yield pa.record_batch(
                {"node": node[rows], "root": node[roots], "links": link_counts[rows]}
            )


def embedding_components(
    vectors: DataFrame,
    within: str | None = None,
    settings: EmbeddingDedupSettings = EmbeddingDedupSettings(),
) -> DataFrame:
    """Return each row's `vec_id`, `n_links`, `component_id` (the smallest `vec_id` in its component) and `kept` flag.

    Two rows are linked when the double-precision cosine similarity of their `embedding` values meets the threshold
    and they match on the `within` column, if given. Pairs below the threshold are never linked, and identical vectors
    always are.

    A row has no links if its `within` value is null, or if its vector is null, empty, all zeros or contains a null or
    non-finite value. Vectors of different dimensions are never linked. Duplicate rows count as separate vectors and
    get the same result. A row with a null ID can be linked but is never kept. Other columns are ignored, and empty
    input produces empty output.
    """
    group_key = F.col(within) if within else F.lit(0)
    df = vectors.select(
        F.col("vec_id").cast("long"),
        "embedding",
        (F.expr(IS_VALID_EMBEDDING) & group_key.isNotNull()).alias("usable"),
        F.xxhash64(group_key, F.size("embedding")).alias("scope"),
    )
    # Fingerprint vectors with two 64-bit hashes. Invalid rows get hashes that match nothing, salted to avoid skew.
    hash_inputs = "usable, scope, embedding, IF(usable, NULL, vec_id)"
    df = derive(
        df,
        **{name: f"xxhash64('{name}', {hash_inputs})" for name in _FINGERPRINT_COLUMNS},
    )
    first_value_aggs = {"scope": "first(scope)", "embedding": "first(embedding)"}
    distinct_vectors = aggregate(
        df.filter("usable"),
        _FINGERPRINT_COLUMNS,
        component_id="min(vec_id)",
        copies="count(*)",
        **first_value_aggs,
    )
    distinct_vectors = derive(
        _with_buckets(distinct_vectors, settings), node="monotonically_increasing_id()"
    )
    distinct_vectors = scratch_table(distinct_vectors, "distinct-vectors")

    edges = _partition_by_cell(distinct_vectors, settings).mapInArrow(
        partial(_build_edges, settings), "node long, root long, links long"
    )
    edges = scratch_table(
        aggregate(edges, ["node", "root"], links="sum(links)"), "vector-links"
    )
    nodes = distinct_vectors.select(
        "node", *_FINGERPRINT_COLUMNS, "copies", "component_id"
    )
    nodes = with_component_minimum(
        nodes, connected_components(edges.select("node", "root")), "component_id"
    )
    nodes = nodes.join(aggregate(edges, ["node"], links="sum(links)"), "node", "left")
    labeled = lookup_join(
        df.select("vec_id", *_FINGERPRINT_COLUMNS),
        nodes,
        _FINGERPRINT_COLUMNS,
        "left",
        "vec_id",
    ).selectExpr(
        "vec_id",
        "coalesce(copies - 1, 0) + coalesce(links, 0) AS n_links",
        "coalesce(component_id, vec_id) AS component_id",
    )
    return derive(labeled, kept="coalesce(vec_id = component_id, false)")
