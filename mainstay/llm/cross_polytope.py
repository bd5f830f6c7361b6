"""Multiprobe cross-polytope LSH (Andoni, Indyk, Laarhoven, Razenshteyn and Schmidt, 2015).

Each hash function rotates a vector and returns the nearest cross-polytope vertex: the index and sign of the
largest-magnitude coordinate. Three rounds of random sign flips and a Hadamard transform approximate a random rotation
in O(d log d) time.
"""

from itertools import product

import numpy as np

from mainstay.llm.arrays import splitmix64

_ROTATION_ROUNDS = 3
_MIN_DIMENSION = 64


def hadamard_transform(columns: np.ndarray) -> np.ndarray:
    """Apply the norm-preserving fast Walsh-Hadamard transform to each column. Column length must be a power of two."""
    dim = len(columns)
    result = np.array(columns, order="C")
    for level in range(dim.bit_length() - 1):
        halves = result.reshape(1 << level, 2, -1)
        halves[:, 0], halves[:, 1] = (
            halves[:, 0] + halves[:, 1],
            halves[:, 0] - halves[:, 1],
        )
    return result * dim**-0.5


def _nearest_vertices(
    columns: np.ndarray, signs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each rotated vector's two nearest vertices and the squared gap between those coordinates' magnitudes."""
    for round_signs in signs:
        columns = hadamard_transform(columns * round_signs[:, None])
    rotated = np.ascontiguousarray(columns.T)
    magnitudes = np.abs(rotated)
    rows = np.arange(len(rotated))
    nearest_axis = magnitudes.argmax(axis=1)
    magnitudes[rows, nearest_axis] = -1
    axes = np.stack([nearest_axis, magnitudes.argmax(axis=1)], axis=1)
    coordinates = np.take_along_axis(rotated, axes, axis=1)
    return (2 * axes + (coordinates > 0)).astype(np.uint64), np.diff(
        np.abs(coordinates), axis=1
    ) ** 2


def probe_buckets(
    unit_vectors: np.ndarray,
    scopes: np.ndarray,
    num_tables: int,
    num_functions: int,
    num_probes: int,
    seed: int,
) -> np.ndarray:
    """Return the buckets to probe for each unit vector and hash table, starting with the primary bucket.

    The remaining probes are the buckets most likely to hold a near neighbour. They use the second-nearest vertex for
    the hash functions with the smallest gaps. Vectors in different scopes do not share buckets.
    """
    dim = max(_MIN_DIMENSION, 1 << (unit_vectors.shape[1] - 1).bit_length())
    columns = np.zeros((dim, len(unit_vectors)), np.float32)
    columns[: unit_vectors.shape[1]] = unit_vectors.T
    signs = np.random.default_rng([seed, dim]).choice(
        np.float32([-1, 1]), (num_tables, num_functions, _ROTATION_ROUNDS, dim)
    )
    perturbations = np.array(list(product((0, 1), repeat=num_functions))).T
    buckets = np.empty((len(unit_vectors), num_tables, num_probes), np.uint64)
    for table in range(num_tables):
        keys = splitmix64(scopes.view(np.uint64) + np.uint64(table))[:, None]
        costs = 0
        for function_signs, use_second in zip(signs[table], perturbations):
            vertices, gap = _nearest_vertices(columns, function_signs)
            keys = splitmix64(keys + vertices[:, use_second])
            costs = costs + gap * use_second
        buckets[:, table] = np.take_along_axis(
            keys, np.argsort(costs, axis=1, kind="stable")[:, :num_probes], axis=1
        )
    return buckets.view(np.int64)


def first_shared_bucket(
    buckets: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """For each pair of rows, return the first primary bucket of either row that the other row probes."""
    shared = np.zeros(len(left), np.int64)
    pending = np.arange(len(left))
    for table, (indexed_rows, query_rows) in product(
        range(buckets.shape[1]), ((left, right), (right, left))
    ):
        primary = buckets[indexed_rows[pending], table, 0]
        matched = (buckets[query_rows[pending], table] == primary[:, None]).any(axis=1)
        shared[pending[matched]] = primary[matched]
        pending = pending[~matched]
    return shared
