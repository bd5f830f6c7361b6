"""Finds and removes exact and near-duplicate passages across documents.

Every window of `min_words` words has one MinHash signature per band, stored as compact windows. Each signature is
paired only with its first occurrence in the corpus, so a passage in a million documents yields a million candidates
rather than a trillion. Window intervals that point to the same document at the same shift are merged into aligned
runs (stretches), and each window in a stretch is verified by its exact Jaccard similarity.

A window can fail to match the first occurrence in every band and still be repeated elsewhere. Such windows are
matched with each other by exact fingerprint, so no exact duplicate is ever missed. Those that could still mark another
word as repeated are then verified against the other variants of their signature (see `passage_variants`), so a chain
of edited copies is detected however far it diverges from the original. A single window at similarity 0.8 shares a
signature with probability 0.98 under four bands, and a longer passage has many windows that can match.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mainstay.llm.arrays import (
    to_byte_buffer,
    to_list_array,
    concat_ranges,
    run_offsets,
    splitmix64,
    slices_to_binary_array,
    chunk_text_batches,
    find_true_runs,
)
from mainstay.llm.blocks import BLOCK_BYTES, TextBlocks
from mainstay.llm.compact_windows import band_signatures
from mainstay.llm.corpus import with_updated_text
from mainstay.llm.expressions import let
from mainstay.llm.passage_variants import find_variant_matches
from mainstay.llm.passage_windows import (
    WindowComparison,
    PassageSettings,
    assign_group_ids,
    batch_slices,
    merge_spans,
    window_sums,
)
from mainstay.llm.words import split_words
from mainstay.operators.frames import aggregate, derive
from mainstay.operators.joins import lookup_join, salted_join
from mainstay.sources.storage import scratch_table

# The location of a signature. Positions are 1-based, so an all-zero response can mean "same as the request".
_OCCURRENCE_DTYPE = np.dtype([("doc_id", "<i8"), ("place", "<i4")])
_EXCERPT_SCHEMA = (
    "doc_id long, text_hash long, source_id long, start_word long, text binary, contested binary, "
    "stretches array<struct<first: long, windows: long, source_first: long>>"
)
_MATCH_SCHEMA = (
    "doc_id long, text_hash long, source_id long, source_hash long, start_word long, "
    "n_words long, source_start_word long, similarity double, fingerprint long, text binary"
)
# Longer runs of windows are split into several variants to keep each row's text short.
_VARIANT_WINDOWS = 1 << 10


def _find_first_occurrences(
    keys: np.ndarray, occurrences: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the unique keys, the first occurrence of each, and each input key's index into the unique keys."""
    unique_keys, inverse = np.unique(keys, return_inverse=True)
    doc_id = np.full(len(unique_keys), np.iinfo("i8").max)
    position = np.full(len(unique_keys), np.iinfo("i4").max, "i4")
    np.minimum.at(doc_id, inverse, occurrences["doc_id"].copy())
    in_first_doc = occurrences["doc_id"] == doc_id[inverse]
    np.minimum.at(position, inverse[in_first_doc], occurrences["place"][in_first_doc])
    return unique_keys, _pack_occurrences(doc_id, position), inverse


def _pack_occurrences(doc_id: np.ndarray, position: np.ndarray) -> np.ndarray:
    return np.asarray(np.rec.fromarrays([doc_id, position], _OCCURRENCE_DTYPE))


def _merge_intervals(
    start: np.ndarray, end: np.ndarray, group: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent intervals, which must be sorted by group and start.

    Return the input offsets that delimit the merged intervals, and the end of each.
    """
    running_end = np.maximum.accumulate(end + (group << 32))
    offsets = np.flatnonzero(
        np.append(start + (group << 32), np.iinfo("i8").max)
        > np.append(-1, running_end)
    )
    return offsets, running_end[offsets[1:] - 1] & 0xFFFFFFFF


class _BlockSignatures:
    """A block's window intervals, with the first occurrence of each signature within the block."""

    def __init__(self, settings: PassageSettings, block: pa.Table):
        self.settings = settings
        self.block = block
        self.words = split_words(block["text"])
        tokens, offsets = self.words.shingles(settings.shingle_words)
        signatures, intervals = band_signatures(
            tokens, offsets, settings.width, settings.bands
        )
        self.row = np.searchsorted(offsets, intervals.first, "right") - 1
        self.first, self.end, center = (
            positions - offsets[self.row] for positions in intervals
        )
        self.own = _pack_occurrences(block["doc_id"].to_numpy()[self.row], center + 1)
        self.signatures, self.firsts, self.signature_of = _find_first_occurrences(
            signatures, self.own
        )

    def _contested(self, has_earlier: np.ndarray) -> np.ndarray:
        """Return a mask of the words that start a window with an earlier occurrence in every band."""
        size = len(self.words.starts) + 1
        base = self.words.offsets[self.row[has_earlier]]
        start_counts, end_counts = (
            np.bincount(base + positions[has_earlier], minlength=size)
            for positions in (self.first, self.end)
        )
        return np.cumsum(start_counts - end_counts) == self.settings.bands

    def _stretches(self, first_occurrences: np.ndarray) -> np.ndarray:
        """Return (row, source, shift, start, end) per run of windows whose first occurrences share a source and shift."""
        shift = (first_occurrences["place"] - self.own["place"]) * (
            first_occurrences["doc_id"] != self.own["doc_id"]
        )
        intervals = np.stack(
            [self.row, first_occurrences["doc_id"], shift, self.first, self.end]
        )[:, first_occurrences != self.own]
        intervals = intervals[:, np.lexsort(intervals[3::-1])]
        offsets, ends = _merge_intervals(
            intervals[3], intervals[4], assign_group_ids(*intervals[:3])
        )
        return np.vstack([intervals[:4, offsets[:-1]], ends])

    def excerpts(self, answers: np.ndarray) -> pa.Table:
        """Build candidate excerpts. Overlapping stretches from one source share a row, so their text is stored once."""
        first_occurrences = np.where(answers["place"] > 0, answers, self.firsts)[
            self.signature_of
        ]
        stretches = self._stretches(first_occurrences)
        row, source, shift, start, end = stretches[:, np.lexsort(stretches[[3, 1, 0]])]
        offsets, end_word = _merge_intervals(
            start, end + self.settings.min_words - 1, assign_group_ids(row, source)
        )
        row = row[offsets[:-1]]
        source = source[offsets[:-1]]
        start_word = start[offsets[:-1]]
        start_in_block = self.words.offsets[row] + start_word
        end_in_block = self.words.offsets[row] + end_word
        start_in_excerpt = start - np.repeat(start_word, np.diff(offsets))
        seen_in_all_bands = self._contested(first_occurrences != self.own)
        fields = {
            "first": start_in_excerpt,
            "windows": end - start,
            "source_first": start + shift,
        }
        return pa.table(
            {
                "doc_id": self.block["doc_id"].take(row),
                "text_hash": self.block["text_hash"].take(row),
                "source_id": source,
                "start_word": start_word,
                "text": slices_to_binary_array(
                    self.words.data,
                    self.words.starts[start_in_block],
                    self.words.ends[end_in_block - 1],
                ),
                "contested": slices_to_binary_array(
                    seen_in_all_bands,
                    start_in_block,
                    end_in_block - self.settings.shingle_words + 1,
                ),
                "stretches": to_list_array(
                    pa.record_batch(fields).to_struct_array(), offsets
                ),
            }
        )


def _emit_block_signatures(
    settings: PassageSettings, block: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    block_signatures = _BlockSignatures(settings, block)
    return block_signatures.signatures, block_signatures.firsts


def _resolve_first_occurrences(keys: np.ndarray, occurrences: np.ndarray) -> np.ndarray:
    _, first_occurrences, inverse = _find_first_occurrences(keys, occurrences)
    answers = first_occurrences[inverse]
    answers[answers == occurrences] = 0
    return answers


def _extract_excerpts(
    settings: PassageSettings, block: pa.Table, answers: np.ndarray
) -> pa.Table:
    return _BlockSignatures(settings, block).excerpts(answers)


class _ExcerptVerifier:
    """Verifies a batch of excerpts against their source texts."""

    def __init__(self, settings: PassageSettings, excerpts: pa.RecordBatch):
        self.settings = settings
        self.excerpts = excerpts
        self.words = split_words(excerpts["text"])
        self.tokens, self.offsets = self.words.shingles(settings.shingle_words)
        sources = excerpts["source_text"].fill_null("").dictionary_encode()
        self.source_tokens, source_offsets = split_words(sources.dictionary).shingles(
            settings.shingle_words
        )
        self.source_start, self.source_end = (
            source_offsets[sources.indices.to_numpy() + step] for step in (0, 1)
        )
        self.unresolved, self.differing = np.zeros((2, len(self.tokens)), bool)

    def _rows(
        self,
        start: np.ndarray,
        n_words,
        source_start,
        similarity,
        **overrides: pa.Array,
    ) -> pa.RecordBatch:
        row = np.searchsorted(self.offsets, start, "right") - 1
        excerpt_rows = self.excerpts.select(
            ["doc_id", "text_hash", "source_id", "source_hash", "start_word"]
        ).take(row)
        match_columns = {
            "start_word": excerpt_rows["start_word"].to_numpy()
            + start
            - self.offsets[row],
            "n_words": n_words,
            "source_start_word": source_start - self.source_start[row],
            "similarity": similarity,
            "fingerprint": pa.nulls(len(start), pa.int64()),
            "text": pa.nulls(len(start), pa.binary()),
        }
        return pa.record_batch(
            dict(zip(excerpt_rows.column_names, excerpt_rows.columns))
            | match_columns
            | overrides
        )

    def _verified(self, stretches: np.ndarray) -> pa.RecordBatch:
        width = self.settings.width
        comparison = WindowComparison(
            self.settings, self.tokens, self.source_tokens, stretches
        )
        # A window whose first or last shingle differs may be trimmed, so it stays eligible for an exact match elsewhere.
        is_equal = comparison.own == comparison.theirs
        self.unresolved[
            comparison.here[
                comparison.matches & is_equal & np.roll(is_equal, 1 - width)
            ]
        ] = False
        self.differing[
            comparison.here[
                comparison.starts[
                    window_sums(is_equal, comparison.starts, width) == width
                ]
            ]
        ] = False
        return self._rows(*comparison.runs())

    def _variants(self) -> pa.RecordBatch:
        start, end = find_true_runs(self.differing)
        n_chunks = -((start - end) // _VARIANT_WINDOWS)
        start = np.repeat(start, n_chunks) + _VARIANT_WINDOWS * concat_ranges(
            np.zeros_like(n_chunks), n_chunks
        )
        end = np.minimum(np.repeat(end, n_chunks), start + _VARIANT_WINDOWS)
        row = np.searchsorted(self.offsets, start, "right") - 1
        n_words = end - start + self.settings.min_words - 1
        first_word = start - self.offsets[row] + self.words.offsets[row]
        text = slices_to_binary_array(
            self.words.data,
            self.words.starts[first_word],
            self.words.ends[first_word + n_words - 1],
        )
        return self._rows(
            start, n_words, self.source_start[row], np.zeros(len(start)), text=text
        )

    def _fingerprinted(self) -> pa.RecordBatch:
        settings = self.settings
        starts = np.flatnonzero(
            self.unresolved & to_byte_buffer(self.excerpts["contested"])[0]
        )
        fingerprint = np.zeros(len(starts), np.uint64)
        for offset in [
            *range(0, settings.width, settings.shingle_words),
            settings.width - 1,
        ]:
            fingerprint = splitmix64(fingerprint + self.tokens[starts + offset])
        ones = np.ones(len(starts), np.int64)
        return self._rows(
            starts,
            settings.min_words * ones,
            0 * ones,
            1.0 * ones,
            fingerprint=fingerprint.view(np.int64),
        )

    def results(self) -> Iterator[pa.RecordBatch]:
        """Yield verified passages, fingerprints of unresolved windows flagged as `contested`, and variant texts."""
        stretches = self.excerpts["stretches"]
        row = np.repeat(np.arange(len(stretches)), stretches.value_lengths())
        first, n_windows, source_first = (
            field.to_numpy() for field in stretches.flatten().flatten()
        )
        first = first + self.offsets[row]
        source_first = source_first + self.source_start[row]
        self.unresolved[concat_ranges(first, n_windows)] = True
        self.differing |= self.unresolved
        n_skipped = np.maximum(self.source_start[row] - source_first, 0)
        n_windows = (
            np.minimum(
                n_windows, self.source_end[row] - self.settings.width + 1 - source_first
            )
            - n_skipped
        )
        clipped = np.stack([first + n_skipped, source_first + n_skipped, n_windows])[
            :, n_windows > 0
        ]
        for batch_slice in batch_slices(clipped[2] + self.settings.width):
            yield self._verified(clipped[:, batch_slice])
        yield self._fingerprinted()
        yield self._variants()


def _verify_excerpts(
    settings: PassageSettings, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for excerpts in chunk_text_batches(
        batches, BLOCK_BYTES, 10_000, ["text", "source_text"]
    ):
        yield from _ExcerptVerifier(settings, excerpts).results()


def _find_matches(docs: DataFrame, settings: PassageSettings) -> DataFrame:
    """Return repeated word spans, each paired with its source span in an earlier document. Spans may overlap."""
    docs = docs.filter("doc_id IS NOT NULL")
    blocks = TextBlocks(docs, settings.block_bytes)
    excerpts = blocks.consult(
        partial(_emit_block_signatures, settings),
        _resolve_first_occurrences,
        partial(_extract_excerpts, settings),
        _OCCURRENCE_DTYPE,
        _EXCERPT_SCHEMA,
    )
    excerpts = scratch_table(excerpts, "excerpts")
    texts = docs.selectExpr(
        "CAST(doc_id AS BIGINT) AS source_id", "text AS source_text"
    )
    sources = lookup_join(
        texts,
        excerpts.select("source_id").distinct(),
        ["source_id"],
        "semi",
        "source_id",
    ).distinct()
    candidate_pairs = derive(
        salted_join(excerpts, sources, ["source_id"], "inner", "doc_id"),
        source_hash="xxhash64(source_text)",
        source_text="IF(source_id = doc_id, NULL, source_text)",
    )
    checked = scratch_table(
        candidate_pairs.mapInArrow(partial(_verify_excerpts, settings), _MATCH_SCHEMA),
        "checked-windows",
    )

    unresolved = checked.filter("fingerprint IS NOT NULL").drop(
        "source_id", "source_hash", "source_start_word", "text"
    )
    origin_expr = "min(struct(doc_id AS source_id, text_hash AS source_hash, start_word AS source_start_word))"
    origins = aggregate(
        unresolved, ["fingerprint"], origin=origin_expr, last_id="max(doc_id)"
    )
    origins = scratch_table(
        origins.filter("origin.source_id < last_id").select("fingerprint", "origin.*"),
        "origins",
    )
    exact_matches = lookup_join(
        unresolved, origins, ["fingerprint"], "inner", "doc_id"
    ).filter("source_id < doc_id")
    matches = (
        checked.filter("fingerprint IS NULL AND text IS NULL")
        .drop("text")
        .unionByName(exact_matches)
        .drop("fingerprint")
    )
    variants = checked.filter("text IS NOT NULL").select(
        "doc_id", "text_hash", "start_word", "n_words", "text"
    )
    return matches.unionByName(find_variant_matches(variants, matches, settings))


def find_repeated_passages(
    docs: DataFrame, settings: PassageSettings = PassageSettings()
) -> DataFrame:
    """Return one row per occurrence of a repeated passage, as the 0-based word range [`start_word`, `end_word`).

    `is_repeat` is true if the passage also occurs in a document with a lower id; `source_id` is the lowest such id
    found. The original occurrence is also returned, as its own source, unless it lies inside a repeat. Overlapping or
    adjacent occurrences with the same `is_repeat` are merged, and `similarity` is the minimum over their windows.
    Documents with no shared passages produce no rows.

    Words are split on ASCII whitespace, with A to Z lowercased. Null texts, texts shorter than a window and rows
    with a null id are skipped. Repeats within a document are not reported. Rows that share an id count as one
    document, and `text_hash` distinguishes their texts. A long text is searched in full by a single task. Other
    columns are ignored, and empty input gives an empty result.
    """
    occurrences = _find_matches(docs, settings).selectExpr(
        "source_id",
        "similarity",
        "n_words",
        """stack(2, doc_id, text_hash, true, start_word, source_id, source_hash, false, source_start_word)
           AS (doc_id, text_hash, is_repeat, start_word)""",
    )
    group_keys = ["doc_id", "text_hash", "is_repeat"]
    merged = merge_spans(
        occurrences,
        group_keys,
        source_id="min(source_id)",
        similarity="min(similarity)",
    )
    repeat_end_expr = "max(IF(is_repeat, end_word, 0)) OVER (PARTITION BY doc_id, text_hash ORDER BY start_word)"
    passages = derive(merged, repeated_to=repeat_end_expr).filter(
        "is_repeat OR end_word > repeated_to"
    )
    return passages.select(
        "doc_id",
        "start_word",
        "end_word",
        "is_repeat",
        "source_id",
        "similarity",
        "text_hash",
    )


def remove_repeated_passages(
    docs: DataFrame, settings: PassageSettings = PassageSettings()
) -> DataFrame:
    """Remove repeated passages from `text`, keeping first occurrences. All rows and columns are preserved.

    Input is handled as in `find_repeated_passages`. If an `n_chars` column exists, it is updated for shortened texts.
    """
    repeats = find_repeated_passages(docs, settings).filter("is_repeat")
    boundaries_expr = (
        "sort_array(flatten(collect_list(array(int(start_word), int(end_word)))))"
    )
    boundaries = aggregate(repeats, ["doc_id", "text_hash"], cuts=boundaries_expr)
    keyed_docs = docs.selectExpr(
        "struct(*) AS row",
        "CAST(doc_id AS BIGINT) AS doc_id",
        "xxhash64(text) AS text_hash",
    )

    def remove_spans(words):
        starts = F.array_prepend("cuts", 0)
        ends = F.array_append("cuts", F.size(words))
        segments = F.zip_with(
            starts,
            ends,
            lambda start, end: F.array_join(F.slice(words, start + 1, end - start), ""),
        )
        return F.array_join(F.filter(segments, lambda _, index: index % 2 == 0), "")

    deduplicated_text = let(
        F.regexp_extract_all("row.text", F.lit(r"\s*\S+\s*"), 0), remove_spans
    )
    text = F.when(F.isnull("cuts"), F.col("row.text")).otherwise(deduplicated_text)
    return with_updated_text(
        lookup_join(
            keyed_docs, boundaries, ["doc_id", "text_hash"], "left", "text_hash"
        ),
        text,
    )
