"""Pivot-based search for the nearest codebook entry of integer points (LAESA: Micó, Oncina and Vidal, 1994).

By the triangle inequality, the distance between a point and an entry is at least the difference of their distances to
any pivot. Entries are evaluated in order of this lower bound, and pruned once it exceeds the best distance so far.
"""

from typing import NamedTuple

import numpy as np

# Pruning tolerance: pivot distances and square roots are rounded to integers, so a lower bound can be too high.
_SLACK = 2
_INITIAL_BATCH_SIZE = 4
_BATCH_GROWTH_FACTOR = 4
# Approximate size of a search block (points x dimensions x entries), which bounds the memory used per batch.
_BLOCK_CELLS = 1 << 22


class NearestResult(NamedTuple):
    """The nearest entry and squared distance for each point, and the total number of distance evaluations."""

    entries: np.ndarray
    errors: np.ndarray
    evaluations: int


def _squared_norms(differences: np.ndarray) -> np.ndarray:
    return np.einsum("...d,...d->...", differences, differences)


def select_farthest_pivots(candidates: np.ndarray, count: int) -> np.ndarray:
    """Select `count` pivots by farthest-first traversal, using the first candidate as the initial reference point."""
    min_distances = _squared_norms(candidates - candidates[0])
    pivots = []
    for _ in range(count):
        pivots.append(candidates[min_distances.argmax()])
        min_distances = np.minimum(
            min_distances, _squared_norms(candidates - pivots[-1])
        )
    return np.array(pivots)


def pivot_distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Return the Euclidean distance from every point to every pivot, rounded down."""
    return np.sqrt(
        np.column_stack([_squared_norms(points - pivot) for pivot in pivots])
    ).astype(np.int64)


def _build_candidate_queues(
    point_to_pivots: np.ndarray, entry_to_pivots: np.ndarray, index_bits: int
) -> np.ndarray:
    """Return all entries for each point in ascending order of lower bound, packed as `bound << index_bits | index`."""
    max_distance = int(max(point_to_pivots.max(), entry_to_pivots.max()))
    bound_dtype = np.min_scalar_type(-max_distance - 1)
    bounds = np.zeros((len(point_to_pivots), len(entry_to_pivots)), bound_dtype)
    for point_distances, entry_distances in zip(
        point_to_pivots.T.astype(bound_dtype),
        entry_to_pivots.T.astype(bound_dtype, order="C"),
    ):
        np.maximum(
            bounds, np.abs(point_distances[:, None] - entry_distances), out=bounds
        )
    packed_dtype = np.int32 if max_distance.bit_length() + index_bits < 32 else np.int64
    return np.sort(
        bounds.astype(packed_dtype) << index_bits
        | np.arange(len(entry_to_pivots), dtype=packed_dtype)
    )


def _search(
    points: np.ndarray,
    point_to_pivots: np.ndarray,
    entries: np.ndarray,
    entry_to_pivots: np.ndarray,
) -> NearestResult:
    """Scan the candidate queues of all points together, in batches that grow as the best distances converge."""
    index_bits = len(entries).bit_length()
    queues = _build_candidate_queues(point_to_pivots, entry_to_pivots, index_bits)
    initial_error = np.iinfo(np.int64).max
    nearest = np.zeros(len(points), np.int64)
    errors = np.full(len(points), initial_error)
    evaluations = 0
    start, end = 0, _INITIAL_BATCH_SIZE
    while start < len(entries):
        batch = queues[:, start:end]
        within_bound = (
            batch >> index_bits <= np.sqrt(errors).astype(np.int64)[:, None] + _SLACK
        )
        counts = within_bound.sum(axis=1)
        candidates = batch[within_bound] & ((1 << index_bits) - 1)
        if not len(candidates):
            break
        distances = _squared_norms(
            np.repeat(points, counts, axis=0) - entries.take(candidates, axis=0)
        )
        rows = np.flatnonzero(counts)
        offsets = (np.cumsum(counts) - counts)[rows]
        min_distances = np.minimum.reduceat(distances, offsets)
        tied_entries = np.where(
            distances == np.repeat(min_distances, counts[rows]),
            candidates,
            len(entries),
        )
        best_entries = np.minimum.reduceat(tied_entries, offsets)
        improved = (min_distances < errors[rows]) | (min_distances == errors[rows]) & (
            best_entries < nearest[rows]
        )
        nearest[rows[improved]], errors[rows[improved]] = (
            best_entries[improved],
            min_distances[improved],
        )
        start = end
        end = end * _BATCH_GROWTH_FACTOR
        evaluations = evaluations + len(candidates)
    return NearestResult(nearest, errors, evaluations)


def find_nearest_entries(
    points: np.ndarray,
    point_to_pivots: np.ndarray,
    entries: np.ndarray,
    pivots: np.ndarray,
) -> NearestResult:
    """Find the exact nearest entry for each point, given its `pivot_distances`. Ties go to the lower index."""
    entry_to_pivots = pivot_distances(entries, pivots)
    block_size = max(1, _BLOCK_CELLS // entries.size)
    max_difference = int(np.abs(points).max()) + int(np.abs(entries).max())
    if points.shape[1] * max_difference**2 < 2**31:
        points, entries = points.astype(np.int32), entries.astype(np.int32)
    blocks = (
        slice(start, start + block_size) for start in range(0, len(points), block_size)
    )
    nearest, errors, counts = zip(
        *(
            _search(points[block], point_to_pivots[block], entries, entry_to_pivots)
            for block in blocks
        )
    )
    return NearestResult(np.concatenate(nearest), np.concatenate(errors), sum(counts))
