"""Computes MinHash signatures for all sliding windows of a text without enumerating them (Peng, Wang and Deng, 2023).

In the Cartesian tree of a hash sequence, the root is the minimum hash and its subtrees cover the elements to its
left and right. Every window that contains a node and lies within its subtree has that node's hash as its MinHash.
About 2n / width nodes, called compact windows, therefore represent all n windows of a given width.
"""

from typing import NamedTuple

import numpy as np

from mainstay.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
    splitmix64,
)

# Trees are built over this many window starts at a time, which bounds their depth on repetitive text.
_STARTS_PER_TREE = 256
# Typical text produces few nodes below this depth, but repeated hashes form a chain with one level per occurrence.
_LEVELS = 6


class Intervals(NamedTuple):
    """Half-open ranges [`first`, `end`) of window starts that share a MinHash or signature, anchored at token `center`."""

    first: np.ndarray
    end: np.ndarray
    center: np.ndarray


def _range_minima(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the minimum of each range, given ascending bounds. Uses one scan, or a gather if the ranges are sparse."""
    lengths = bounds[:, 1] - bounds[:, 0]
    if 16 * lengths.sum() > len(values):
        return np.minimum.reduceat(values, bounds.ravel())[::2]
    return np.minimum.reduceat(
        values[concat_ranges(bounds[:, 0], lengths)], lengths_to_offsets(lengths)[:-1]
    )


def _place(packed_keys: np.ndarray) -> np.ndarray:
    return (packed_keys & np.uint64(0xFFFFFFFF)).view(np.int64)


def _expand_subtrees(
    packed_keys: np.ndarray, subtrees: np.ndarray, width: int
) -> np.ndarray:
    """Compute all nodes of the given subtrees at once. Each node is a run of windows with the same minimum."""
    left = subtrees[:, 0]
    lengths = subtrees[:, 1] - subtrees[:, 0]
    minima = packed_keys[concat_ranges(left, lengths)]
    current_width = 1
    window_counts = lengths - width + 1
    while step := min(current_width, width - current_width):
        minima = np.minimum(minima[:-step], minima[step:])
        current_width += step
    starts = concat_ranges(left, window_counts)
    center = _place(
        minima[concat_ranges(lengths_to_offsets(lengths)[:-1], window_counts)]
    )
    runs = run_offsets(center, np.repeat(left, window_counts))
    return np.stack([starts[runs[:-1]], starts[runs[1:] - 1] + 1, center[runs[:-1]]])


def compact_windows(hashes: np.ndarray, offsets: np.ndarray, width: int) -> Intervals:
    """Return the nodes whose subtrees contain a full window, in text order, for the texts delimited by `offsets`.

    All trees are traversed together, level by level, and any deeper subtrees are expanded in one final step. Hashes
    are compared by their high 32 bits, with ties broken by position.
    """
    packed_keys = np.append(
        hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64), np.uint64(0)
    )
    tree_counts = (
        np.maximum(np.diff(offsets) - width + _STARTS_PER_TREE, 0) // _STARTS_PER_TREE
    )
    left = np.repeat(offsets[:-1], tree_counts) + _STARTS_PER_TREE * concat_ranges(
        np.zeros_like(tree_counts), tree_counts
    )
    right = np.minimum(
        left + _STARTS_PER_TREE + width - 1, np.repeat(offsets[1:], tree_counts)
    )
    subtrees = np.stack([left, right], axis=1)
    nodes = []
    while len(subtrees) and len(nodes) < _LEVELS:
        left, right = subtrees.T
        center = _place(_range_minima(packed_keys, subtrees))
        nodes.append(
            np.stack(
                [
                    np.maximum(left, center - width + 1),
                    np.minimum(center, right - width) + 1,
                    center,
                ]
            )
        )
        children = np.stack([left, center, center + 1, right], axis=1).reshape(-1, 2)
        subtrees = children[children[:, 1] - children[:, 0] >= width]
    all_nodes = np.hstack([*nodes, _expand_subtrees(packed_keys, subtrees, width)])
    return Intervals(*all_nodes[:, np.argsort(all_nodes[0], kind="stable")])


def band_signatures(
    tokens: np.ndarray, offsets: np.ndarray, width: int, num_bands: int
) -> tuple[np.ndarray, Intervals]:
    """Compute a signature for each interval of windows that share both MinHash values of an LSH band.

    The compact windows of each hash function partition the same window starts, so joining them merges their boundaries.
    """
    signatures, intervals = [], []
    for band, multipliers in enumerate(
        (splitmix64(np.arange(1, 2 * num_bands + 1, dtype=np.uint64)) | 1).reshape(
            -1, 2
        )
    ):
        left, right = (
            compact_windows(tokens * multiplier, offsets, width)
            for multiplier in multipliers
        )
        is_boundary = np.zeros(len(tokens), bool)
        is_boundary[left.first] = is_boundary[right.first] = True
        starts = np.flatnonzero(is_boundary)
        left_indices, right_indices = (
            np.searchsorted(side.first, starts, "right") - 1 for side in (left, right)
        )
        center = left.center[left_indices]
        signatures.append(
            splitmix64(
                splitmix64(tokens[center] + np.uint64(band))
                + tokens[right.center[right_indices]]
            )
        )
        intervals.append(
            np.stack(
                [
                    starts,
                    np.minimum(left.end[left_indices], right.end[right_indices]),
                    center,
                ]
            )
        )
    return np.concatenate(signatures), Intervals(*np.hstack(intervals))


def count_distinct_per_window(sequences: np.ndarray, width: int) -> np.ndarray:
    """Count the distinct tokens in the window at each start position, across one or more sequences stored as columns."""
    tokens, length = sequences.ravel(), len(sequences)
    order = np.argsort(tokens, kind="stable")
    tokens = tokens[order]
    positions = order // sequences.shape[1]
    # Count a token only in windows that contain it but not its previous occurrence.
    first_window = np.maximum(positions - width + 1, 0)
    first_window[1:] = np.maximum(
        first_window[1:], (positions[:-1] + 1) * (tokens[1:] == tokens[:-1])
    )
    deltas = np.bincount(first_window, minlength=length + 1) - np.bincount(
        positions + 1, minlength=length + 1
    )
    return np.cumsum(deltas[:-1])


def window_jaccard(left: np.ndarray, right: np.ndarray, width: int) -> np.ndarray:
    """Compute the exact Jaccard similarity of each pair of aligned windows in two equal-length sequences."""
    stacked = np.stack([left, right], axis=1)
    union_size = count_distinct_per_window(stacked, width)
    return (
        count_distinct_per_window(stacked[:, :1], width)
        + count_distinct_per_window(stacked[:, 1:], width)
        - union_size
    ) / union_size
