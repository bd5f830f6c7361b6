"""Compares word windows by similarity and merges matching windows into spans."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame

from mainstay.errors import InputError
from mainstay.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
    find_true_runs,
)
from mainstay.llm.blocks import BLOCK_BYTES
from mainstay.llm.compact_windows import window_jaccard
from mainstay.operators.frames import aggregate, derive

_VERIFY_BATCH_SIZE = 1 << 19


@dataclass(frozen=True)
class PassageSettings:
    """Settings for repeated passage detection.

    Two windows of `min_words` words match when the Jaccard similarity of their shingle sets is at least `similarity`.
    `block_bytes`, `slice_pieces` and `leaders` control how work is partitioned and do not affect which words count as
    repeated.
    """

    min_words: int = 50
    shingle_words: int = 5
    similarity: float = 0.8
    bands: int = 4
    block_bytes: int = BLOCK_BYTES
    slice_pieces: int = 2_048
    leaders: int = 64

    def __post_init__(self):
        if not (
            0 < self.similarity <= 1
            and 0 < self.shingle_words <= self.min_words
            and self.bands > 0
        ):
            raise InputError(
                "the similarity must lie in (0, 1], a window must hold a shingle, and a band is needed"
            )
        if min(self.slice_pieces, self.leaders) < 1:
            raise InputError("a slice must hold a piece, and a crowd needs a leader")

    @property
    def width(self) -> int:
        """The number of shingles in a window."""
        return self.min_words - self.shingle_words + 1


def assign_group_ids(*keys: np.ndarray) -> np.ndarray:
    sizes = np.diff(run_offsets(*keys))
    return np.repeat(np.arange(len(sizes)), sizes)


def window_sums(
    flags: np.ndarray, starts: np.ndarray, width: int | np.ndarray
) -> np.ndarray:
    prefix_sums = lengths_to_offsets(flags)
    return prefix_sums[starts + width] - prefix_sums[starts]


def batch_slices(shingle_counts: np.ndarray) -> Iterator[slice]:
    """Split consecutive items into batches, limiting the number of shingles compared per batch."""
    return (
        slice(*bounds)
        for bounds in pairwise(
            run_offsets(lengths_to_offsets(shingle_counts)[:-1] // _VERIFY_BATCH_SIZE)
        )
    )


class WindowComparison:
    """Compares aligned runs of windows (stretches), each given as a start, a source start and a window count."""

    def __init__(
        self,
        settings: PassageSettings,
        tokens: np.ndarray,
        source_tokens: np.ndarray,
        stretches: np.ndarray,
    ):
        (start, source_start, n_windows), width = stretches, settings.width
        self.settings = settings
        self.here = concat_ranges(start, n_windows + width - 1)
        self.there = concat_ranges(source_start, n_windows + width - 1)
        self.own, self.theirs = tokens[self.here], source_tokens[self.there]
        self.similarity = window_jaccard(self.own, self.theirs, width)
        self.starts = concat_ranges(
            lengths_to_offsets(n_windows + width - 1)[:-1], n_windows
        )
        self.matches = np.zeros(len(self.own), bool)
        self.matches[self.starts] = self.similarity[self.starts] >= settings.similarity

    def _steps_to_shared(self, window: np.ndarray) -> np.ndarray:
        return (
            (self.own[window][:, :, None] == self.theirs[window][:, None, :])
            .any(axis=2)
            .argmax(axis=1)
        )

    def runs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, word count, source start and minimum similarity of each run of matching windows.

        Each run is trimmed at both ends to shingles that also occur in the source.
        """
        width, (start, end) = self.settings.width, find_true_runs(self.matches)
        min_similarity = np.minimum.reduceat(
            np.where(self.matches, self.similarity, 1.0), start
        )
        last = end + width - 2
        last -= self._steps_to_shared(last[:, None] - np.arange(width))
        start = start + self._steps_to_shared(start[:, None] + np.arange(width))
        return (
            self.here[start],
            last - start + self.settings.shingle_words,
            self.there[start],
            min_similarity,
        )


def merge_spans(
    spans: DataFrame, text_keys: list[str], **aggregations: str
) -> DataFrame:
    """Merge overlapping or adjacent (`start_word`, `n_words`) spans per text into (`start_word`, `end_word`) spans."""
    spans = aggregate(
        spans,
        [*text_keys, "start_word"],
        end_word="max(start_word + n_words)",
        **aggregations,
    )
    window_spec = f"PARTITION BY {', '.join(text_keys)} ORDER BY start_word"
    previous_end_expr = f"max(end_word) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    numbered = derive(
        derive(spans, opens=f"start_word > {previous_end_expr}"),
        passage=f"count_if(opens) OVER ({window_spec})",
    )
    return aggregate(
        numbered,
        [*text_keys, "passage"],
        start_word="min(start_word)",
        end_word="max(end_word)",
        **aggregations,
    )
