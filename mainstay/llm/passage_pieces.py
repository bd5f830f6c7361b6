"""Executor-side logic for `passage_variants`: split variants into pieces, verify matches per cell, and reroute probes.

A probe ("seeker") is a piece that is compared with the members of its bucket to find matches in earlier documents.
All pruning bounds are exact: they skip only comparisons that cannot add a word to a repeated passage.
"""

from collections.abc import Iterable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa

from mainstay.llm.arrays import (
    to_binary_array,
    to_byte_buffer,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
    splitmix64,
    slices_to_binary_array,
    chunk_text_batches,
    combine_chunks,
    rebatch_by_group,
)
from mainstay.llm.compact_windows import band_signatures
from mainstay.llm.passage_windows import (
    WindowComparison,
    PassageSettings,
    assign_group_ids,
    batch_slices,
    window_sums,
)
from mainstay.llm.words import split_words

# Holder stats: the minimum document id and minimum distinct shingle count over the windows that contain a shingle.
HOLDER_DTYPE = np.dtype([("doc_id", "<i8"), ("size", "u1")])
_NO_HOLDER = np.array((np.iinfo("i8").max, np.iinfo("u1").max), HOLDER_DTYPE)
# Per probe word: whether a repeat covers it, and its shingle's holder `size` (0 if no matching window can contain it).
_COVERAGE_DTYPE = np.dtype([("covered", "?"), ("partner_size", "u1")])
# Offsets of the 6-bit fields of a key. Each field selects one bit to set in the key's Bloom filter word.
BLOOM_SHIFTS = (40, 46, 52, 58)


def _build_schema(int_columns: str) -> pa.Schema:
    binary_fields = [("text", pa.binary()), ("marks", pa.binary())]
    return pa.schema(
        [(name, pa.int64()) for name in int_columns.split()] + binary_fields
    )


# Probes carry their text. Members store only a byte range within a variant, since few of their texts will be needed.
PIECE_SCHEMA = _build_schema(
    "bucket doc_id text_hash start_word center variant first_byte n_bytes"
)
# Matches populate the source columns. Rerouted probes carry their text and next bucket.
OUTCOME_SCHEMA = (
    _build_schema(
        "bucket doc_id text_hash start_word center parent source_id source_hash source_start_word n_words"
    )
    .append(pa.field("similarity", pa.float64()))
    .append(pa.field("exhaustive", pa.bool_()))
)


def _build_record_batch(schema: pa.Schema, **columns) -> pa.RecordBatch:
    """Build a record batch from `columns`, filling the remaining schema fields with nulls."""
    nulls = {
        field.name: pa.nulls(len(columns["doc_id"]), field.type) for field in schema
    }
    return pa.record_batch(nulls | columns, schema=schema)


def _pooled(keys: np.ndarray, holders: np.ndarray) -> np.ndarray:
    """Return the minimum of each holder field per key. Keys are zero-based indices."""
    aggregated = np.empty(keys.max(initial=-1) + 1, HOLDER_DTYPE)
    for field in HOLDER_DTYPE.names:
        minimums = np.full(len(aggregated), _NO_HOLDER[field])
        np.minimum.at(minimums, keys, holders[field].copy())
        aggregated[field] = minimums
    return aggregated


def _distances_to_previous(keys: np.ndarray, max_distance: int) -> np.ndarray:
    """Return the distance to each key's previous occurrence, capped at and defaulting to `max_distance`."""
    sorted_pairs = np.sort(keys << 32 | np.arange(len(keys)))
    distances = np.full(len(keys), max_distance, np.int32)
    deltas = np.diff(sorted_pairs)
    distances[sorted_pairs[1:][deltas < max_distance] & 0xFFFFFFFF] = deltas[
        deltas < max_distance
    ]
    return distances


def _sub_bucket_key(bucket: np.ndarray, shingle: np.ndarray) -> np.ndarray:
    """Return the sub-bucket key for the members of `bucket` that contain `shingle`. Shingle 0 selects all members."""
    return (splitmix64(bucket.view(np.uint64)) + shingle).view(np.int64)


def _filter_uncovered_candidates(
    candidates: np.ndarray, covered: np.ndarray
) -> np.ndarray:
    return candidates[
        :, window_sums(covered, candidates[1], candidates[2]) < candidates[2]
    ]


class _Fragments:
    """Document fragments, each at least one window long. `starts` holds the shingle positions where windows begin.

    `shingle_of` maps each position to a distinct shingle id. Rows in different `groups` get separate ids.
    """

    def __init__(
        self,
        settings: PassageSettings,
        rows: pa.Table,
        groups: np.ndarray,
        text_hash: str = "text_hash",
    ):
        self.settings = settings
        self.rows = rows
        self.words = split_words(rows["text"])
        self.doc_id = rows["doc_id"].to_numpy()
        self.start_word = rows["start_word"].to_numpy()
        self.text_hash = rows[text_hash].to_numpy()
        self.tokens, self.offsets = self.words.shingles(settings.shingle_words)
        self.windows = np.diff(self.offsets) - settings.width + 1
        self.starts = concat_ranges(self.offsets[:-1], self.windows)
        self.row = np.repeat(np.arange(len(rows)), np.diff(self.offsets))
        self.shingles, self.shingle_of = np.unique(
            self.tokens + groups[self.row].view(np.uint64), return_inverse=True
        )
        self.gaps = _distances_to_previous(self.shingle_of, settings.width)
        self.sizes = self._distinct(np.arange(len(self.tokens)))

    def _distinct(self, positions: np.ndarray) -> np.ndarray:
        """Count the distinct shingles at `positions` per window. Only the first occurrence in a window counts."""
        bounds = (np.maximum(positions - self.gaps[positions] + 1, 0), positions + 1)
        entering, leaving = (
            np.bincount(bound, minlength=len(self.tokens) + 1) for bound in bounds
        )
        return np.cumsum(entering - leaving)

    def word_of(self, positions: np.ndarray) -> np.ndarray:
        return positions + self.row[positions] * (self.settings.shingle_words - 1)

    def located(self, positions: np.ndarray) -> dict[str, np.ndarray]:
        """Return the document id, text hash and word offset in the document for each shingle position."""
        row = self.row[positions]
        start_word = self.start_word[row] + positions - self.offsets[row]
        return {
            "doc_id": self.doc_id[row],
            "text_hash": self.text_hash[row],
            "start_word": start_word,
        }

    def holders(self) -> np.ndarray:
        """Return each shingle's document id and the minimum distinct shingle count of the windows containing it."""
        min_sizes = np.full(len(self.tokens), _NO_HOLDER["size"])
        span = 1
        min_sizes[self.starts] = np.minimum(self.sizes[self.starts], _NO_HOLDER["size"])
        while step := min(span, self.settings.width - span):
            min_sizes[step:] = np.minimum(min_sizes[step:], min_sizes[:-step])
            span += step
        return np.asarray(
            np.rec.fromarrays([self.doc_id[self.row], min_sizes], HOLDER_DTYPE)
        )

    def _needed(self, starts: np.ndarray, partner_size: np.ndarray) -> np.ndarray:
        """Return the minimum shingle overlap each window needs to match, or 0 if it cannot match.

        A matching window that shares n shingles is at least as large as the n-th smallest of their partner sizes.
        """
        width = self.settings.width
        min_overlap = np.zeros(len(starts), np.int64)
        overlap = np.arange(1, width + 1)
        partner_size = np.where(partner_size > 0, partner_size, np.float32("inf"))
        for batch in batch_slices(np.full(len(starts), width)):
            positions = starts[batch, None] + np.arange(width)
            min_sizes = np.sort(
                np.where(
                    self.gaps[positions] > np.arange(width),
                    partner_size[positions],
                    np.inf,
                )
            )
            unshared = np.maximum(min_sizes - overlap, 0)
            meets_threshold = (
                overlap / (self.sizes[starts[batch], None] + unshared)
                >= self.settings.similarity
            )
            min_overlap[batch] = meets_threshold.any(axis=1) * (
                meets_threshold.argmax(axis=1) + 1
            )
        return min_overlap

    def prospects(self, partner_size: np.ndarray, covered: np.ndarray) -> np.ndarray:
        """Return the candidate windows that could match and cover a new word.

        Each column holds a window's start, first coverable word, number of coverable words and minimum overlap.
        """
        width = self.settings.width
        shared = np.flatnonzero(partner_size)
        starts = self.starts[
            self._distinct(shared)[self.starts] / self.sizes[self.starts]
            >= self.settings.similarity
        ]
        first = shared[np.searchsorted(shared, starts)]
        last = shared[np.searchsorted(shared, starts + width) - 1]
        candidates = _filter_uncovered_candidates(
            np.stack(
                [
                    starts,
                    self.word_of(first),
                    last - first + self.settings.shingle_words,
                ]
            ),
            covered,
        )
        min_overlap = self._needed(candidates[0], partner_size)
        return np.vstack([candidates, min_overlap])[:, min_overlap > 0]


class _VariantBlock(_Fragments):
    """A block of variants. A piece is a run of consecutive windows in a variant that share a band signature."""

    def __init__(self, settings: PassageSettings, block: pa.Table):
        super().__init__(settings, block, np.zeros(len(block), np.int64), "holder_hash")
        self.pooled = _pooled(self.shingle_of, self.holders())

    @cached_property
    def _intervals(self) -> np.ndarray:
        signatures, intervals = band_signatures(
            self.tokens, self.offsets, self.settings.width, self.settings.bands
        )
        return np.stack([signatures.view(np.int64), *intervals])

    def _covered(self) -> np.ndarray:
        repeats = combine_chunks(self.rows["repeats"])
        covered = np.zeros(len(self.words.starts), bool)
        start, end = (field.to_numpy() for field in repeats.flatten().flatten())
        covered[
            concat_ranges(
                np.repeat(self.words.offsets[:-1], repeats.value_lengths()) + start,
                end - start,
            )
        ] = True
        return covered

    def seekers(self, answers: np.ndarray) -> pa.RecordBatch:
        """Return the probes: pieces that could match an earlier variant, trimmed to their candidate windows."""
        holders = np.where(answers["size"] > 0, answers, self.pooled)
        in_earlier_doc = holders["doc_id"][self.shingle_of] < self.doc_id[self.row]
        partner_size = holders["size"][self.shingle_of] * in_earlier_doc
        coverage = np.zeros(len(self.words.starts), _COVERAGE_DTYPE)
        coverage["covered"] = self._covered()
        coverage["partner_size"][
            self.word_of(np.arange(len(self.tokens)))
        ] = partner_size
        starts = self.prospects(partner_size, coverage["covered"])[0]
        low, high = np.searchsorted(starts, self._intervals[1:3])
        signature, _, _, center = self._intervals[:, low < high]
        first = starts[low[low < high]]
        last = starts[high[low < high] - 1]
        start_word = self.word_of(first)
        end_word = self.word_of(last) + self.settings.min_words
        return _build_record_batch(
            PIECE_SCHEMA,
            **self.located(first),
            bucket=signature,
            center=center - first,
            text=slices_to_binary_array(
                self.words.data,
                self.words.starts[start_word],
                self.words.ends[end_word - 1],
            ),
            marks=slices_to_binary_array(coverage.view("u2"), start_word, end_word),
        )

    def members(self) -> pa.RecordBatch:
        signature, first, end, center = self._intervals
        row = self.row[first]
        first_byte = self.words.starts[self.word_of(first)]
        return _build_record_batch(
            PIECE_SCHEMA,
            **self.located(first),
            bucket=signature,
            center=center - first,
            variant=self.rows["text_hash"].to_numpy()[row],
            first_byte=first_byte - self.words.starts[self.words.offsets[row]],
            n_bytes=self.words.ends[self.word_of(end - 1) + self.settings.min_words - 1]
            - first_byte,
        )


def ask_holders(
    settings: PassageSettings, block: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    variants = _VariantBlock(settings, block)
    return variants.shingles, variants.pooled


def answer_holders(keys: np.ndarray, holders: np.ndarray) -> np.ndarray:
    _, key_idx = np.unique(keys, return_inverse=True)
    answers = _pooled(key_idx, holders)[key_idx]
    answers[answers == holders] = 0
    return answers


def cut_pieces(
    settings: PassageSettings, block: pa.Table, answers: np.ndarray
) -> pa.Table:
    variants = _VariantBlock(settings, block)
    return pa.Table.from_batches([variants.seekers(answers), variants.members()])


def _bloom_might_contain(keys: np.ndarray, bloom_filter: np.ndarray) -> np.ndarray:
    words = bloom_filter[keys % len(bloom_filter)]
    return np.logical_and.reduce(
        [(words >> ((keys >> shift) & 63)) & 1 for shift in BLOOM_SHIFTS]
    )


def with_sub_buckets(
    settings: PassageSettings,
    bloom_filter: np.ndarray,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Add a `sub_buckets` column of each member's keys that pass `bloom_filter`, dropping members with none."""
    for members in chunk_text_batches(batches, 1 << 20, 10_000):
        tokens, offsets = split_words(members["text"]).shingles(settings.shingle_words)
        tokens = np.insert(tokens, offsets[:-1], 0)
        offsets = offsets + np.arange(len(offsets))
        keys = _sub_bucket_key(
            np.repeat(members["bucket"].to_numpy(), np.diff(offsets)), tokens
        )
        is_hit = _bloom_might_contain(keys, bloom_filter)
        offsets = lengths_to_offsets(is_hit)[offsets]
        yield members.append_column(
            "sub_buckets", to_list_array(keys[is_hit], offsets)
        ).filter(np.diff(offsets) > 0)


class _BucketMatcher(_Fragments):
    """Matches pieces within cells. A cell holds pieces from one bucket: members by ascending id, then probes."""

    def __init__(self, settings: PassageSettings, rows: pa.Table):
        self.cell = assign_group_ids(rows["cell"].to_numpy())
        self.center = rows["center"].to_numpy()
        super().__init__(settings, rows, self.cell)
        self.cell_start = run_offsets(self.cell)[self.cell]
        self.seeks = rows["seeks"].to_numpy()
        self.members = np.bincount(self.cell[~self.seeks], minlength=len(self.cell))[
            self.cell
        ]
        self.marks = np.zeros(len(self.words.starts), _COVERAGE_DTYPE)
        self.marks[np.repeat(self.seeks, np.diff(self.words.offsets))] = to_byte_buffer(
            rows["marks"]
        )[0].view(_COVERAGE_DTYPE)
        self.covered = self.marks["covered"]
        self.partner_size = self.marks["partner_size"][
            self.word_of(np.arange(len(self.tokens)))
        ]
        holders = self.holders()
        holders[self.seeks[self.row]] = _NO_HOLDER
        self.offered = _pooled(self.shingle_of, holders)

    def _verified(self, probe: np.ndarray, member: np.ndarray) -> pa.RecordBatch:
        shift = self.center[member] - self.center[probe]
        first = np.maximum(-shift, 0)
        n_windows = (
            np.minimum(self.windows[probe], self.windows[member] - shift) - first
        )
        spans = np.stack(
            [
                self.offsets[probe] + first,
                self.offsets[member] + first + shift,
                n_windows,
            ]
        )
        spans = spans[:, (n_windows > 0) & (self.doc_id[member] < self.doc_id[probe])]
        start, n_words, source_start, min_similarity = WindowComparison(
            self.settings, self.tokens, self.tokens, spans
        ).runs()
        self.covered[concat_ranges(self.word_of(start), n_words)] = True
        source = dict(
            zip(
                ["source_id", "source_hash", "source_start_word"],
                self.located(source_start).values(),
            )
        )
        return _build_record_batch(
            OUTCOME_SCHEMA,
            **self.located(start),
            **source,
            n_words=n_words,
            similarity=min_similarity,
        )

    def matches(self) -> Iterator[pa.RecordBatch]:
        """Match each probe against members in doubling batches, until no members or coverable words remain."""
        in_earlier_doc = (
            self.offered["doc_id"][self.shingle_of] < self.doc_id[self.row]
        ) & (self.partner_size > 0)
        candidates = self.prospects(
            self.offered["size"][self.shingle_of] * in_earlier_doc, self.covered
        )
        n_compared = 0
        while candidates.size:
            probes = np.unique(self.row[candidates[0]])
            counts = np.minimum(self.members[probes] - n_compared, n_compared + 1)
            for batch in batch_slices(
                counts * (self.windows[probes] + self.settings.width)
            ):
                members = concat_ranges(
                    self.cell_start[probes[batch]] + n_compared, counts[batch]
                )
                yield self._verified(np.repeat(probes[batch], counts[batch]), members)
            n_compared += n_compared + 1
            candidates = _filter_uncovered_candidates(
                candidates[:, self.members[self.row[candidates[0]]] > n_compared],
                self.covered,
            )

    def _outer(
        self, start: np.ndarray, first_word: np.ndarray, n_words: np.ndarray
    ) -> np.ndarray:
        """Return a mask per window of the shingles from each newly coverable word to the nearer window edge."""
        settings = self.settings
        word_offsets = np.arange(self.settings.min_words)
        words = self.word_of(start) + word_offsets
        in_first_half = word_offsets < settings.min_words // 2
        shingle_offsets = word_offsets[: settings.width]
        coverable = (
            ~self.covered[words]
            & (words >= first_word)
            & (words < first_word + n_words)
        )
        left = np.where(coverable & in_first_half, word_offsets, -1).max(
            axis=1, keepdims=True
        )
        right = np.where(
            coverable & ~in_first_half, word_offsets, settings.min_words
        ).min(axis=1, keepdims=True)
        return (shingle_offsets <= left) | (
            shingle_offsets + settings.shingle_words > right
        )

    def _anchors(self, candidates: np.ndarray, frequencies: np.ndarray) -> np.ndarray:
        """Select distinct anchor shingles per probe, such that any match covering a new word contains at least one.

        Each window has two valid anchor sets and uses whichever is less frequent among the bucket's leading members:
        its rarest shingles, one more than a match may lack (prefix filtering); or its outer shingles, since a match
        ends at a shared shingle.
        """
        width = self.settings.width
        is_anchor = np.zeros(len(self.tokens), bool)
        for batch in batch_slices(np.full(candidates.shape[1], width)):
            start, first_word, n_words, min_overlap = candidates[:, batch, None]
            positions = start + np.arange(width)
            is_shared = self.partner_size[positions] > 0
            cost = frequencies[positions] + 1
            is_distinct = is_shared & (self.gaps[positions] > np.arange(width))
            rank = np.where(is_distinct, cost, np.inf).argsort(kind="stable").argsort()
            rarest = rank <= is_distinct.sum(axis=1)[:, None] - min_overlap
            outer = is_shared & self._outer(start, first_word, n_words)
            outer_is_rarer = (cost * outer).sum(axis=1) <= (cost * rarest).sum(axis=1)
            is_anchor[positions[np.where(outer_is_rarer[:, None], outer, rarest)]] = (
                True
            )
        anchors = np.flatnonzero(is_anchor)
        return anchors[
            np.unique(
                self.row[anchors] << 32 | self.shingle_of[anchors], return_index=True
            )[1]
        ]

    def _sent_on(
        self, anchors: np.ndarray, exhaustive: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        """Emit one probe copy per anchor, masking out earlier anchors since their own copies handle those matches."""
        rank = np.full(len(self.marks), len(anchors))
        rank[self.word_of(anchors)] = np.arange(len(anchors))
        for batch in batch_slices(np.diff(self.words.offsets)[self.row[anchors]]):
            anchor = anchors[batch]
            row = self.row[anchors[batch]]
            lengths = np.diff(self.words.offsets)[row]
            parent = self.rows["bucket"].to_numpy()[row]
            words = concat_ranges(self.words.offsets[row], lengths)
            coverage = self.marks[words]
            coverage["partner_size"][
                rank[words] < np.repeat(rank[self.word_of(anchor)], lengths)
            ] = 0
            yield _build_record_batch(
                OUTCOME_SCHEMA,
                **self.located(self.offsets[row]),
                bucket=_sub_bucket_key(parent, self.tokens[anchor] * ~exhaustive[row]),
                parent=parent,
                center=self.center[row],
                text=combine_chunks(self.rows["text"].take(row)),
                marks=to_binary_array(coverage, lengths_to_offsets(lengths)),
                exhaustive=exhaustive[row],
            )

    def unsettled(self) -> Iterator[pa.RecordBatch]:
        """Reroute unresolved probes from oversized buckets to the sub-buckets of their anchors.

        A probe is unresolved if it was compared only with the leading members and can still cover a new word. If its
        anchors would not even halve the bucket, it is marked `exhaustive` and routed to all members.
        """
        is_oversized = self.rows["crowded"].to_numpy()
        if is_oversized.any():
            frequencies = np.bincount(
                self.shingle_of[~self.seeks[self.row]], minlength=len(self.offered)
            )[self.shingle_of]
            anchors = self._anchors(
                self.prospects(
                    self.partner_size * is_oversized[self.row], self.covered
                ),
                frequencies,
            )
            row = self.row[anchors]
            exhaustive = (
                2 * np.bincount(row, frequencies[anchors], len(self.rows))
                >= self.members
            )
            midpoint_distance = np.abs(
                2 * anchors - self.offsets[row] - self.offsets[row + 1]
            )
            anchors = anchors[
                np.lexsort([-midpoint_distance, frequencies[anchors], row])
            ]
            yield from self._sent_on(
                anchors[~exhaustive[row] | (np.diff(row, prepend=-1) > 0)], exhaustive
            )


def meet(
    settings: PassageSettings, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield matches and rerouted probes as `OUTCOME_SCHEMA` batches. Input pieces must be sorted by cell."""
    for cells in rebatch_by_group(chunk_text_batches(batches, 1 << 20, 10_000), "cell"):
        matcher = _BucketMatcher(settings, cells)
        yield from matcher.matches()
        yield from matcher.unsettled()
