"""Connected components of a graph stored as an edge list."""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from mainstay.operators.frames import aggregate, derive
from mainstay.operators.joins import lookup_join
from mainstay.sources.storage import scratch_table

EDGES_PER_TASK = 500_000


def local_connected_components(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct nodes of an in-memory edge list and the smallest node in each one's component."""
    nodes, node_indices = np.unique(np.concatenate([src, dst]), return_inverse=True)
    edges = node_indices.reshape(2, -1)
    parent = np.arange(len(nodes))
    while edges.size:
        np.minimum.at(parent, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        edges = parent[edges]
        edges = edges[:, edges[0] != edges[1]]
    return nodes, nodes[parent]


def _contract_to_stars(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if edges := [
        np.stack([column.to_numpy() for column in batch.columns]) for batch in batches
    ]:
        yield pa.record_batch(
            list(local_connected_components(*np.hstack(edges))), ["node", "component"]
        )


def relabel(
    df: DataFrame, column: str, components: DataFrame, row_id: str
) -> DataFrame:
    """Replace each node ID in `column` with its component ID, leaving unmatched nodes unchanged."""
    labels = components.selectExpr(f"node AS {column}", "component AS _label")
    joined = lookup_join(df, labels, [column], "left", row_id)
    return derive(joined, **{column: f"coalesce(_label, {column})"}).select(df.columns)


def _find_roots(parents: DataFrame) -> DataFrame:
    """Find each node's root by pointer jumping, which halves the path length on every iteration."""
    parents = scratch_table(parents, "parents")
    while True:
        updated = scratch_table(
            relabel(derive(parents, before="component"), "component", parents, "node"),
            "parents",
        )
        parents = updated.drop("before")
        if updated.filter("component <> before").isEmpty():
            return parents


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each `node` to its `component`, identified by the smallest node in that component.

    `edges` must have two long columns. Self-loops are ignored.

    Edges are partitioned evenly, so a high-degree node is spread across many tasks. Each task contracts its
    partition, each node takes the smallest root assigned by any task as its parent, and the remaining edges between
    the resulting trees are processed recursively. The node count at least halves every two recursion levels.
    """
    edges = scratch_table(edges.toDF("node", "other").filter("node <> other"), "links")
    num_tasks = max(1, math.ceil(edges.count() / edges_per_task))
    stars = scratch_table(
        edges.repartition(num_tasks).mapInArrow(
            _contract_to_stars, "node long, component long"
        ),
        "stars",
    )
    if num_tasks == 1:
        return stars
    roots = _find_roots(aggregate(stars, ["node"], component="min(component)"))
    star_edges = stars.selectExpr("node", "node AS one", "component AS other")
    root_edges = (
        relabel(relabel(star_edges, "one", roots, "node"), "other", roots, "node")
        .select("one", "other")
        .distinct()
    )
    return scratch_table(
        relabel(
            roots, "component", connected_components(root_edges, edges_per_task), "node"
        ),
        "stars",
    )


def with_component_minimum(
    nodes: DataFrame, components: DataFrame, column: str
) -> DataFrame:
    """Replace `column` with its minimum value within each node's component."""
    labeled = relabel(derive(nodes, component="node"), "component", components, "node")
    minima = scratch_table(
        aggregate(labeled, ["component"], **{column: f"min({column})"}),
        "component-minima",
    )
    return lookup_join(
        labeled.drop(column), minima, ["component"], "inner", "node"
    ).select(nodes.columns)
