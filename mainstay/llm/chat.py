"""Formats conversations as training windows that fit within a token budget.

Windows begin and end on turn boundaries. Each repeats the system turn and recent history for context, and the
loss covers every assistant response exactly once, in the window where it first appears. Conversations are
partitioned into fixed-size segments and a task holds one window at a time, so they can be arbitrarily long.
"""

import hashlib
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, batched, groupby, islice
from operator import attrgetter, itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from mainstay.errors import InputError
from mainstay.llm.arrays import chunk_text_batches
from mainstay.llm.chat_template import BOS_MARKER, parse_turns, render_turn, unescape
from mainstay.llm.tokens import TextEncoder
from mainstay.operators.frames import aggregate, derive, union_all
from mainstay.operators.joins import lookup_join
from mainstay.sources.storage import scratch_table

_WINDOW_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "segment": pa.int64(),
        "window": pa.int64(),
        "text": pa.string(),
        "n_tokens": pa.int64(),
        "repeated_turns": pa.int64(),
        "loss_spans": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
    }
)
_DIGEST_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
        "n_windows": pa.int64(),
    }
)
_ROWS_PER_BATCH = 1_000


@dataclass(frozen=True)
class WindowSettings:
    """Window limits: at most `budget` tokens in total, with history capped by `history_turns` and `history_tokens`."""

    budget: int = 2_048
    history_turns: int = 2
    history_tokens: int = 512
    segment_turns: int = 1_024

    def __post_init__(self):
        if not (
            self.budget > 0
            and self.history_tokens >= 0
            and 0 <= self.history_turns < self.segment_turns - 1
        ):
            raise InputError(
                "the budget must be positive, and the history shorter than a segment"
            )


class _Turn(NamedTuple):
    """A rendered turn. `borrowed` marks a context-only turn copied from an earlier segment."""

    conv_id: int | None
    segment: int
    borrowed: bool
    role: str
    text: str
    said_from: int
    said_to: int
    tokens: int


def _with_turn_positions(turns: DataFrame, bucket_size: int) -> DataFrame:
    """Add each turn's zero-based `position` in its conversation: its rank in a turn-number bucket plus the bucket's offset."""
    bucketed = derive(
        turns, turn_range=f"coalesce(turn DIV {bucket_size}, {2**63 - 1})"
    )
    keys = ["conversation", "turn_range"]
    offset_expr = "sum(n) OVER (PARTITION BY conversation ORDER BY turn_range) - n"
    offsets = derive(aggregate(bucketed, keys, n="count(*)"), before=offset_expr)
    rank_expr = "row_number() OVER (PARTITION BY conversation, turn_range ORDER BY turn, role, text)"
    return bucketed.join(offsets.hint("merge"), keys).selectExpr(
        *turns.columns, f"before + {rank_expr} - 1 AS position"
    )


def _partition_by_segment(turns: DataFrame, settings: WindowSettings) -> DataFrame:
    """Partition and sort turns by segment, adding the system turn and the previous segment's last turns as context."""
    segment_size = settings.segment_turns
    rows = turns.selectExpr(
        "named_struct('id', CAST(conv_id AS BIGINT)) AS conversation",
        "turn",
        "make_valid_utf8(coalesce(role, '')) AS role",
        "make_valid_utf8(coalesce(text, '')) AS text",
        "false AS borrowed",
    )
    turn_counts = aggregate(rows, ["conversation"], n="count(*)")
    long_convs = scratch_table(
        turn_counts.where(f"n > {segment_size}").select("conversation"),
        "long-conversations",
    )
    if long_convs.isEmpty():
        segmented = derive(rows, segment="0L")
    else:
        short_conv_turns, long_conv_turns = (
            lookup_join(rows, long_convs, ["conversation"], how, "turn")
            for how in ("anti", "semi")
        )
        segmented = derive(short_conv_turns, segment="0L").unionByName(
            _assign_segments(long_conv_turns, settings)
        )
    sort_keys = [
        "conversation",
        "segment",
        F.desc("borrowed"),
        F.asc_nulls_last("turn"),
        "role",
        "text",
    ]
    ordered = segmented.repartition("conversation", "segment").sortWithinPartitions(
        sort_keys
    )
    return ordered.selectExpr(
        "conversation.id AS conv_id", "segment", "borrowed", "role", "text"
    )


def _assign_segments(turns: DataFrame, settings: WindowSettings) -> DataFrame:
    """Assign turns to segments and add context turns. Segments are split by position because turn numbers may have gaps."""
    segment_size = settings.segment_turns
    segmented = derive(
        _with_turn_positions(turns, segment_size),
        segment=f"position DIV {segment_size}",
    )
    system_turns = segmented.where("role = 'system'")
    first_system = aggregate(
        system_turns,
        ["conversation"],
        system="min(struct(position, segment, turn, role, text))",
    )
    trailing_turns = segmented.where(
        f"position % {segment_size} >= {segment_size - settings.history_turns}"
    ).join(first_system, "conversation", "left")
    trailing_turns = trailing_turns.where(
        "position IS DISTINCT FROM system.position"
    ).drop("system")
    history = derive(trailing_turns, segment="segment + 1", borrowed="true")
    segments = segmented.where(f"position % {segment_size} = 0").select(
        "conversation", "segment"
    )
    later_segments = segments.join(first_system, "conversation").where(
        "segment > system.segment"
    )
    system_context = later_segments.select(
        "conversation",
        "segment",
        "system.position",
        "system.turn",
        "system.role",
        "system.text",
    )
    return union_all(
        [segmented, history, derive(system_context, borrowed="true")]
    ).drop("position")


def _render_turns(
    encoder: TextEncoder, batches: Iterable[pa.RecordBatch]
) -> Iterator[_Turn]:
    for chunk in chunk_text_batches(batches, 4 << 20, 10_000):
        *keys, roles, texts = (column.to_pylist() for column in chunk.columns)
        lines, starts, ends = zip(*map(render_turn, roles, texts))
        token_counts = np.diff(encoder.encode(pa.array(lines))[1]).tolist()
        yield from map(_Turn, *keys, roles, lines, starts, ends, token_counts)


def _split_into_windows(
    turns: Iterable[_Turn], max_tokens: int, settings: WindowSettings
) -> Iterator[tuple[list[_Turn], list[_Turn]]]:
    """Yield (context turns, new turns) for each window. `prefix_sums` holds the cumulative token counts of `buffer`."""
    system, header, buffer, prefix_sums, num_context = [], [], [], [0], 0
    for turn in turns:
        header_tokens = sum(t.tokens for t in header)
        if (
            len(buffer) > num_context
            and header_tokens + prefix_sums[-1] - prefix_sums[0] + turn.tokens
            > max_tokens
        ):
            yield header + buffer[:num_context], buffer[num_context:]
            num_context = len(buffer)
        if len(buffer) == num_context and not turn.borrowed:
            history_budget = min(
                settings.history_tokens,
                max_tokens - turn.tokens - sum(t.tokens for t in system),
            )
            after_system = next(
                (i + 1 for i, t in enumerate(buffer) if system and t is system[0]), 0
            )
            min_start = max(len(buffer) - settings.history_turns, after_system)
            start = bisect_left(
                prefix_sums, prefix_sums[-1] - max(history_budget, 0), min_start
            )
            header, buffer, prefix_sums, num_context = (
                system,
                buffer[start:],
                prefix_sums[start:],
                len(buffer) - start,
            )
        buffer.append(turn)
        prefix_sums.append(prefix_sums[-1] + turn.tokens)
        num_context += turn.borrowed
        if turn.role == "system" and not system:
            system = [turn]
    if len(buffer) > num_context:
        yield header + buffer[:num_context], buffer[num_context:]


def _build_window_rows(
    encoder: TextEncoder, settings: WindowSettings, batches: Iterable[pa.RecordBatch]
) -> Iterator[tuple]:
    bos_tokens = len(encoder.encode(pa.array([BOS_MARKER]))[0])
    for key, turns in groupby(
        _render_turns(encoder, batches), attrgetter("conv_id", "segment")
    ):
        for window_index, (context_turns, new_turns) in enumerate(
            _split_into_windows(turns, settings.budget - bos_tokens, settings)
        ):
            context = BOS_MARKER + "".join(turn.text for turn in context_turns)
            starts = accumulate(
                (len(turn.text) for turn in new_turns), initial=len(context)
            )
            assistant_turns = (
                (turn, start)
                for turn, start in zip(new_turns, starts)
                if turn.role == "assistant"
            )
            loss_spans = [
                (start + turn.said_from, start + turn.said_to)
                for turn, start in assistant_turns
            ]
            n_tokens = bos_tokens + sum(
                turn.tokens for turn in context_turns + new_turns
            )
            yield *key, window_index, context + "".join(
                turn.text for turn in new_turns
            ), n_tokens, len(context_turns), loss_spans


def _map_rows(df: DataFrame, partition_fn, schema: pa.Schema) -> DataFrame:
    """Apply `partition_fn` to each partition's Arrow batches and return the tuples it yields as a DataFrame."""

    def map_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batched(partition_fn(batches), _ROWS_PER_BATCH):
            yield pa.record_batch(list(map(list, zip(*rows))), schema=schema)

    return df.mapInArrow(map_partition, from_arrow_schema(schema))


def format_conversations(
    turns: DataFrame,
    settings: WindowSettings = WindowSettings(),
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Return one row per training window, ordered within a conversation by `segment` and `window`.

    `text` starts with `repeated_turns` context turns: the conversation's first system turn and the history.
    `loss_spans` locate the new assistant responses, in code points with exclusive ends. Turns are never split, so
    a turn that does not fit alongside the system turn gets its own window, flagged `over_budget`.

    Input rows are sorted by `turn` (nulls last), then role, then text. Duplicate rows are kept as separate turns.
    A null role or text is treated as an empty string, and rows with a null `conv_id` form one conversation. Other
    columns are ignored, and empty input produces no windows.
    """
    encoder = TextEncoder(turns.sparkSession, tokenizer_path)
    windows = _map_rows(
        _partition_by_segment(turns, settings),
        partial(_build_window_rows, encoder, settings),
        _WINDOW_SCHEMA,
    )
    return derive(windows, over_budget=f"n_tokens > {settings.budget}")


def _compute_digests(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for conv_id, windows in groupby(
        (row for batch in batches for row in batch.to_pylist()), itemgetter("conv_id")
    ):
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        n_turns = loss_chars = formatted_chars = n_windows = 0
        for window in windows:
            for role, text in islice(
                parse_turns(window["text"]), window["repeated_turns"], None
            ):
                turns_hash.update(f"{role}\n{text}\n".encode())
                n_turns += 1
            loss_text = "".join(
                unescape(window["text"][span["start"] : span["end"]])
                for span in window["loss_spans"]
            )
            loss_hash.update(loss_text.encode())
            loss_chars += len(loss_text)
            formatted_chars += len(window["text"])
            n_windows += 1
        yield conv_id, n_turns, turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest(), formatted_chars, n_windows


def _digests_per_partition(windows: DataFrame) -> DataFrame:
    return _map_rows(
        windows.sortWithinPartitions("conv_id", "segment", "window"),
        _compute_digests,
        _DIGEST_SCHEMA,
    )


def conversation_digests(windows: DataFrame) -> DataFrame:
    """Parse windows and return SHA-256 digests of each conversation's turns and loss-span text, for auditing.

    The turns digest covers role, newline, text, newline for each turn. Windows are hashed in their current
    partitions. Hashing is sequential, so a conversation that spans partitions is shuffled to a single task, which
    streams its windows. Empty input produces no rows.
    """
    with_conversation_key = partial(derive, conversation="struct(conv_id)")
    partition_digests = with_conversation_key(
        scratch_table(_digests_per_partition(windows), "digests")
    )
    split_convs = aggregate(
        partition_digests, ["conversation"], parts="count(*)"
    ).where("parts > 1")
    if split_convs.isEmpty():
        return partition_digests.drop("conversation")
    colocated_windows = lookup_join(
        with_conversation_key(windows), split_convs, ["conversation"], "semi", "segment"
    ).repartition("conv_id")
    complete_digests = partition_digests.join(split_convs, "conversation", "anti").drop(
        "conversation"
    )
    return complete_digests.unionByName(_digests_per_partition(colocated_windows))
