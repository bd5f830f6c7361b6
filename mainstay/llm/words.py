"""Vectorized word splitting and 64-bit hashing of words and word shingles."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow.compute as pc
import xxhash

from mainstay.llm.arrays import (
    ArrowColumn,
    to_byte_buffer,
    lengths_to_offsets,
    concat_ranges,
    splitmix64,
    find_true_runs,
)

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)
# Hashing is vectorized, eight bytes per step. The few words longer than this are hashed individually.
_LONG_WORD_BYTES = 48


def not_white_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of bytes that are not ASCII whitespace (space, or tab through carriage return)."""
    return (data != 0x20) & ((data < 0x09) | (data > 0x0D))


def is_alphanumeric(data: np.ndarray) -> np.ndarray:
    """Return a mask of digits, lowercase letters and all non-ASCII bytes."""
    return (
        (data >= 0x80)
        | (data - np.uint8(ord("a")) < 26)
        | (data - np.uint8(ord("0")) < 10)
    )


def is_punctuation(data: np.ndarray) -> np.ndarray:
    """Return a mask of bytes that are neither alphanumeric nor whitespace. Expects lowercased text."""
    return not_white_space(data) & ~is_alphanumeric(data)


class Words(NamedTuple):
    """Word i is `data[starts[i]:ends[i]]`, and text j has the words from `offsets[j]` to `offsets[j + 1]`."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def hashes(self, prefix_bytes: int | None = None) -> np.ndarray:
        """Hash each word, or only its first `prefix_bytes` bytes if given."""
        lengths = self.ends - self.starts
        if prefix_bytes:
            lengths = np.minimum(lengths, prefix_bytes)
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_windows = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        first_chunk = (
            uint64_windows[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        )
        hashes = splitmix64(first_chunk + lengths.view(np.uint64) * _HASH_MULTIPLIER)
        pending = np.flatnonzero(lengths > 8)
        for byte_offset in range(8, _LONG_WORD_BYTES, 8):
            remaining_bytes = lengths[pending] - byte_offset
            chunk = (
                uint64_windows[self.starts[pending] + byte_offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
            )
            hashes[pending] = splitmix64(hashes[pending] ^ chunk)
            pending = pending[remaining_bytes > 8]
        for index in pending:
            hashes[index] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[index] : self.ends[index]]
            )
        return hashes

    def shingles(self, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash of each window of `shingle_size` consecutive words, in order, and per-text offsets.

        A shorter text yields a single shingle of all its words; a text with no words yields none.
        """
        hashes = self.hashes()
        word_counts = np.diff(self.offsets)
        short_texts = np.flatnonzero((word_counts > 0) & (word_counts < shingle_size))
        rolling_hashes = hashes.copy()
        for step in range(1, min(shingle_size, len(hashes))):
            completed = self.offsets[short_texts[word_counts[short_texts] <= step]]
            completed_hashes = rolling_hashes[completed]
            rolling_hashes *= _HASH_MULTIPLIER
            rolling_hashes[:-step] += hashes[step:]
            rolling_hashes[completed] = completed_hashes
        shingle_counts = np.where(
            word_counts > 0, np.maximum(word_counts - shingle_size + 1, 1), 0
        )
        return splitmix64(
            rolling_hashes[concat_ranges(self.offsets[:-1], shingle_counts)]
        ), lengths_to_offsets(shingle_counts)


def split_words(
    texts: ArrowColumn,
    is_word_byte: Callable[[np.ndarray], np.ndarray] = not_white_space,
) -> Words:
    """Lowercase ASCII letters and split texts into runs of bytes matching `is_word_byte`. Null texts have no words."""
    data, offsets = to_byte_buffer(
        pc.binary_join_element_wise(texts.cast("binary"), b"", b" ")
    )
    data = data | (data - np.uint8(ord("A")) < 26) * np.uint8(0x20)
    starts, ends = find_true_runs(is_word_byte(data))
    return Words(data, starts, ends, np.searchsorted(starts, offsets))
