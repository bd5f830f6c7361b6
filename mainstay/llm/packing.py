"""Pack documents into fixed-length training sequences, in id order or in shuffled epochs.

The corpus is split into shards of a few megabytes using a running byte total in that order, so the result does not
depend on input partitioning. Texts are shuffled once, by shard. Within each shard, dynamic programming
chooses the split points that minimise padding plus a penalty for each split inside a document.
"""

from collections import deque
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mainstay.errors import InputError
from mainstay.llm.arrays import to_binary_array, concat_ranges, release_memory
from mainstay.llm.tokens import TextEncoder
from mainstay.operators.frames import aggregate
from mainstay.operators.ordering import with_running_sums

PIECE_SCHEMA = "doc_id long, doc_index long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
# Only shard boundaries are collected and broadcast: 8 MB at most. Beyond this limit, shards grow instead.
MAX_SHARDS = 1 << 20
_SHARD_SHIFT = 42
_EPOCH_SHIFT = 44
_SENTENCE_TERMINATORS = (".", "!", "?", "…")
_UNSPACED_TERMINATORS = ("\n", "。", "！", "？")


@dataclass(frozen=True)
class PackingSettings:
    """Packing settings. Penalties are in padding tokens. A sentence may be split every `hard_cut_step` tokens.

    When `shuffle_seed` is set, the n-th copy of a document is assigned to the n-th epoch, and each epoch is shuffled
    independently. This keeps copies of an upsampled document from being packed into the same sequence.
    """

    length: int = 1024
    end_id: int = 0
    sentence_penalty: int = 8
    hard_cut_penalty: int = 48
    hard_cut_step: int = 32
    shard_bytes: int = 4 << 20
    shuffle_seed: int | None = None

    def __post_init__(self):
        if min(self.length, self.hard_cut_step, self.shard_bytes) < 1:
            raise InputError("length, hard_cut_step and shard_bytes must be positive")


def find_optimal_splits(
    positions: list[int], penalties: list[int], length: int
) -> list[int]:
    """Return the split positions, including both ends and at most `length` apart, that minimise padding plus penalties.

    Total padding is `sequences * length - tokens`, so each sequence costs `length` plus the penalty at its end.
    A monotonic queue in ascending order of cost keeps the cheapest reachable start at its head.
    """
    predecessors = [0] * len(positions)
    queue = deque([(0, positions[0], 0)])
    for index in range(1, len(positions)):
        position = positions[index]
        while position - queue[0][1] > length:
            queue.popleft()
        cost, _, predecessors[index] = queue[0]
        cost += length + penalties[index]
        while queue[-1][0] >= cost:
            queue.pop()
        queue.append((cost, position, index))
    path = [len(positions) - 1]
    while path[-1]:
        path.append(predecessors[path[-1]])
    return [positions[index] for index in reversed(path)]


class _Packer:
    """Tokenises and packs one run of consecutive documents."""

    def __init__(self, encoder: TextEncoder, settings: PackingSettings):
        self.encoder, self.settings = encoder, settings
        vocab = encoder.token_texts()
        vocab += [""] * (settings.end_id + 1 - len(vocab))
        self.closes = np.array(
            [
                text.rstrip("\"')]”»").endswith(
                    _SENTENCE_TERMINATORS + _UNSPACED_TERMINATORS
                )
                for text in vocab
            ]
        )
        self.needs_no_space = np.array(
            [text.endswith(_UNSPACED_TERMINATORS) for text in vocab]
        )
        self.opens_with_space = np.array([text.startswith(" ") for text in vocab])

    def _allowed_cuts(
        self, ids: np.ndarray, doc_offsets: np.ndarray
    ) -> tuple[list[int], list[int]]:
        settings = self.settings
        step = min(self.settings.hard_cut_step, self.settings.length)
        terminators = np.flatnonzero(self.closes[ids[:-1]])
        sentence_ends = (
            terminators[
                self.needs_no_space[ids[terminators]]
                | self.opens_with_space[ids[terminators + 1]]
            ]
            + 1
        )
        penalties = np.full(len(ids) + 1, -1, np.int32)
        penalties[sentence_ends] = settings.sentence_penalty
        penalties[doc_offsets] = 0
        boundaries = np.flatnonzero(penalties >= 0)
        n_hard_splits = (np.diff(boundaries) - 1) // step
        hard_splits = np.repeat(boundaries[:-1], n_hard_splits) + step * concat_ranges(
            np.ones_like(n_hard_splits), n_hard_splits
        )
        penalties[hard_splits] = settings.hard_cut_penalty
        positions = np.flatnonzero(penalties >= 0)
        return positions.tolist(), penalties[positions].tolist()

    def pieces(self, docs: pa.Table) -> pa.Table:
        docs = docs.sort_by("doc_index")
        ids, offsets = self.encoder.encode(docs["text"])
        release_memory()
        ids = np.insert(ids, offsets[1:], self.settings.end_id).astype(
            "<u4", copy=False
        )
        doc_offsets = offsets + np.arange(len(offsets))
        splits = np.array(
            find_optimal_splits(
                *self._allowed_cuts(ids, doc_offsets), self.settings.length
            )
        )
        piece_offsets = np.union1d(splits, doc_offsets)
        doc_row, seq_idx = (
            np.searchsorted(starts, piece_offsets[:-1], "right") - 1
            for starts in (doc_offsets, splits)
        )
        return pa.table(
            {
                "doc_id": docs["doc_id"].take(doc_row),
                "doc_index": docs["doc_index"].take(doc_row),
                "start": piece_offsets[:-1] - doc_offsets[doc_row],
                "length": np.diff(piece_offsets),
                "doc_tokens": np.diff(doc_offsets)[doc_row],
                # A run has no more sequences than bytes, so these ids stay below the next run's first `doc_index`.
                "sequence_id": docs["doc_index"][0].as_py() + seq_idx,
                "offset": piece_offsets[:-1] - splits[seq_idx],
                "ids": to_binary_array(ids, piece_offsets),
            }
        )


def _assign_shard(df: DataFrame, shard_bytes: int) -> Column:
    """Return each row's shard id, range-partitioned by `place`. A key spanning several shards is split by text hash."""
    running_sums_df = with_running_sums(
        aggregate(df, ["place"], bytes="sum(bytes)"), ["place"], [], ["bytes"]
    )
    size_expr = f"greatest({shard_bytes}, total_bytes DIV {MAX_SHARDS} + 1)"
    new_shards_expr = f"CAST(running_bytes DIV {size_expr} - (running_bytes - bytes) DIV {size_expr} AS INT)"
    boundaries = running_sums_df.selectExpr(
        f"explode(array_repeat(place, {new_shards_expr})) AS place"
    ).toArrow()["place"]
    boundaries_bc = df.sparkSession.sparkContext.broadcast(
        np.sort(boundaries.to_numpy())
    )

    @F.arrow_udf("long")
    def lookup_shard(sort_key: pa.Array, text_hash: pa.Array) -> pa.Array:
        lower, upper = (
            np.searchsorted(boundaries_bc.value, sort_key.to_numpy(), side)
            for side in ("left", "right")
        )
        return pa.array(upper - text_hash.to_numpy() % np.maximum(upper - lower, 1))

    return lookup_shard("place", F.xxhash64("text"))


def _place(shuffle_seed: int | None) -> str:
    """Return the SQL expression for the document sort key."""
    if shuffle_seed is None:
        return "coalesce(doc_id, xxhash64(text))"
    epoch_expr = "bigint(row_number() OVER (PARTITION BY identity ORDER BY identity))"
    hash_expr = f"xxhash64({shuffle_seed}L, {epoch_expr}, identity)"
    return f"shiftleft({epoch_expr}, {_EPOCH_SHIFT}) | shiftrightunsigned({hash_expr}, {64 - _EPOCH_SHIFT})"


def pack_documents(
    docs: DataFrame,
    settings: PackingSettings = PackingSettings(),
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Tokenise and pack documents, returning one row per document piece with token ids as little-endian uint32.

    Each document is encoded as its token ids followed by `end_id`; every token belongs to exactly one piece. `start`
    is the piece's token offset in its document, and `offset` is its token offset in its sequence. `sequence_id` and
    `doc_index` increase in packing order but are not consecutive.

    A null or empty text is encoded as just `end_id`, and a long text spans multiple sequences. Rows with duplicate ids
    are all packed and can be distinguished by `doc_index`. Rows with a null id are ordered by a
    hash of their text. Other columns are ignored, and empty input produces empty output.
    """
    keyed_df = docs.selectExpr(
        "doc_id", "text", "xxhash64(doc_id, text) AS identity"
    ).selectExpr(
        "CAST(doc_id AS BIGINT) AS doc_id",
        "make_valid_utf8(text) AS text",
        f"{_place(settings.shuffle_seed)} AS place",
        "coalesce(octet_length(text), 0) + 1L AS bytes",
    )
    running_window = (
        Window.partitionBy("shard")
        .orderBy("place", "text")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    runs_df = (
        keyed_df.withColumn("shard", _assign_shard(keyed_df, settings.shard_bytes))
        .withColumn("before", F.sum("bytes").over(running_window) - F.col("bytes"))
        .selectExpr(
            "shard",
            f"before DIV {2 * settings.shard_bytes} AS run",
            f"shiftleft(shard, {_SHARD_SHIFT}) + before AS doc_index",
            "doc_id",
            "text",
        )
    )
    packer = _Packer(TextEncoder(docs.sparkSession, tokenizer_path), settings)
    return runs_df.groupBy("shard", "run").applyInArrow(
        lambda run: packer.pieces(run), PIECE_SCHEMA
    )


def assemble_sequences(
    pieces: DataFrame, length: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Concatenate pieces into one row per sequence, with `n_tokens`, `piece_offsets` and `ids`.

    `ids` is padded to `length` unless `n_tokens` is a power of two. A task holds one sequence at a time, regardless of
    document length. Other columns are ignored, and empty input produces empty output.
    """
    sequences_df = aggregate(
        pieces,
        ["sequence_id"],
        n_tokens="sum(length)",
        piece_offsets="sort_array(collect_list(offset))",
        ids="listagg(ids) WITHIN GROUP (ORDER BY offset)",
    )
    padded_ids = F.rpad("ids", 4 * length, F.lit(pad_id.to_bytes(4, "little")))
    return sequences_df.withColumn(
        "ids", F.when(F.bit_count("n_tokens") == 1, F.col("ids")).otherwise(padded_ids)
    )
