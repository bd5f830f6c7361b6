"""Topic-independent text structure statistics: lengths, character class ratios and repetition."""

import numpy as np
import pyarrow as pa

from mainstay.llm.arrays import to_byte_buffer, run_offsets
from mainstay.llm.words import is_punctuation, split_words

# Statistics that are counts or lengths. All others are ratios between 0 and 1.
MAGNITUDE_STATISTICS = (
    "words",
    "bytes_per_word",
    "words_per_line",
    "words_per_sentence",
)
_SHORT_WORD_BYTES = 3
_PHRASE_WORDS = 3
_TEXT_BITS = 16


def _count_per_text(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(np.searchsorted(np.flatnonzero(mask), offsets))


def _ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)


def _repetition_ratios(
    hashes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's fraction of items that duplicate an earlier one, and its top item's relative frequency."""
    item_counts = np.diff(offsets)
    text_prefixes = np.arange(len(item_counts), dtype=np.uint64) << (64 - _TEXT_BITS)
    run_boundaries = run_offsets(
        np.sort(np.repeat(text_prefixes, item_counts) | hashes >> _TEXT_BITS)
    )
    text_run_offsets = np.searchsorted(run_boundaries, offsets)
    max_counts = np.maximum.reduceat(
        np.append(np.diff(run_boundaries), 0), text_run_offsets[:-1]
    ) * (item_counts > 0)
    return _ratio(item_counts - np.diff(text_run_offsets), item_counts), _ratio(
        max_counts, item_counts
    )


def structure_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute structure statistics for up to 65,536 full texts. All statistics are 0 for a text with no words.

    Words are whitespace-delimited, and character ratios are relative to the total bytes in words. Lines with no words
    are ignored, and lines with the same words count as duplicates.
    """
    (data, text_offsets), words = to_byte_buffer(texts), split_words(texts)
    word_lengths = words.ends - words.starts
    word_counts = np.diff(words.offsets)
    hashes = words.hashes()
    total_word_bytes = np.diff(np.append(0, np.cumsum(word_lengths))[words.offsets])
    is_sentence_end = np.isin(words.data[words.ends - 1], list(b".!?"))

    is_line_start = np.zeros(len(hashes) + 1, bool)
    is_line_start[
        np.searchsorted(words.starts, np.flatnonzero(words.data == ord("\n")))
    ] = True
    is_line_start[words.offsets] = True
    line_boundaries = np.flatnonzero(is_line_start)
    line_offsets = np.searchsorted(line_boundaries, words.offsets)
    repeated_word_ratio, top_word_ratio = _repetition_ratios(hashes, words.offsets)
    # Shift the offsets to account for the space after each non-null text in `words.data`.
    padded_offsets = text_offsets + np.append(
        0, np.cumsum(texts.is_valid().to_numpy(zero_copy_only=False))
    )
    return {
        "words": word_counts,
        "bytes_per_word": _ratio(total_word_bytes, word_counts),
        "words_per_line": _ratio(word_counts, np.diff(line_offsets)),
        "words_per_sentence": _ratio(
            word_counts, _count_per_text(is_sentence_end, words.offsets)
        ),
        "capitals": _ratio(
            _count_per_text(data - np.uint8(ord("A")) < 26, text_offsets),
            total_word_bytes,
        ),
        "digits": _ratio(
            _count_per_text(data - np.uint8(ord("0")) < 10, text_offsets),
            total_word_bytes,
        ),
        "punctuation": _ratio(
            _count_per_text(is_punctuation(words.data), padded_offsets),
            total_word_bytes,
        ),
        "short_words": _ratio(
            _count_per_text(word_lengths <= _SHORT_WORD_BYTES, words.offsets),
            word_counts,
        ),
        "closed_lines": _ratio(
            _count_per_text(is_sentence_end[line_boundaries[1:] - 1], line_offsets),
            np.diff(line_offsets),
        ),
        "commonest_word": top_word_ratio,
        "repeated_words": repeated_word_ratio,
        "repeated_phrases": _repetition_ratios(*words.shingles(_PHRASE_WORDS))[0],
        "repeated_lines": _repetition_ratios(
            np.add.reduceat(hashes, line_boundaries[:-1]), line_offsets
        )[0],
    }
