"""Parse raw CSV bytes into numbered records and cells.

The dialect is comma-separated UTF-8 with an optional BOM and LF or CRLF line endings. A cell that starts with
a double quote may contain commas, line breaks and doubled quotes; any other quote is a literal character.
Spark's CSV reader silently repairs problems that must be reported here (duplicate headers, empty lines,
unclosed quotes, invalid bytes), and parses a file with quoted line breaks in a single task.

This parser splits a file's chunks into records in parallel. A first pass summarizes each chunk for both possible
start states, outside and inside quotes. Running sums over the summaries then determine each chunk's actual
start state and first record number.
"""

from codecs import BOM_UTF8
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from mainstay.functions.sql import literal
from mainstay.operators.frames import aggregate, derive, union_all
from mainstay.operators.joins import lookup_join, spread
from mainstay.sources.file_pieces import is_chunked
from mainstay.sources.storage import checkpoint

RECORDS_PER_BLOCK = 500
BYTES_PER_BATCH = 8 << 20

_QUOTE, _COMMA, _LINE_FEED, _RETURN = b'",\n\r'
_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_NEXT_CELL = literal(rf'\G((?:"{_QUOTED_TEXT}")?+[^,]*+),')
_QUOTED_CELL = literal(rf'(?s)\A"({_QUOTED_TEXT})"(.*)')
_BLOCK_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "source_table": pa.string(),
        "header": pa.string(),
        "first_number": pa.int64(),
        "part": pa.int64(),
        "records": pa.list_(pa.string()),
    }
)
_SUMMARY_SCHEMA = "file_path string, position long, valid boolean, ends_inside array<long>, finished array<long>"


def _find_record_ends(
    text: np.ndarray, starts_in_quotes: int = 0
) -> tuple[np.ndarray, int]:
    """Return the offsets of unquoted line feeds and the final quote state (1 if inside quotes, else 0).

    Only odd-length runs of quotes affect the state. After a comma or a line feed, such a run toggles the state.
    Anywhere else it either closes a cell or is literal text, so it resets the state to unquoted.
    """
    quote_offsets = np.flatnonzero(text == _QUOTE)
    run_starts = np.flatnonzero(np.diff(quote_offsets, prepend=-2) > 1)
    odd_runs = quote_offsets[
        run_starts[np.diff(run_starts, append=len(quote_offsets)) % 2 == 1]
    ]
    is_toggle = (
        (odd_runs == 0)
        | (text[odd_runs - 1] == _COMMA)
        | (text[odd_runs - 1] == _LINE_FEED)
    )
    toggle_count = starts_in_quotes + np.cumsum(is_toggle)
    in_quotes = np.append(
        starts_in_quotes,
        (toggle_count - np.maximum.accumulate(toggle_count * ~is_toggle)) % 2,
    )
    line_feeds = np.flatnonzero(text == _LINE_FEED)
    return line_feeds[in_quotes[np.searchsorted(odd_runs, line_feeds)] == 0], int(
        in_quotes[-1]
    )


def _records(text: np.ndarray, record_ends: np.ndarray) -> pa.Array | None:
    """Split `text` into records, including any unterminated final record. Return None for invalid UTF-8."""
    content_ends = record_ends - (
        (record_ends > 0) & (text[record_ends - 1] == _RETURN)
    )
    offsets = np.concatenate(
        [[0], np.column_stack([content_ends, record_ends + 1]).ravel(), [len(text)]]
    )
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(text)]
    records_and_terminators = pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, buffers
    )
    record_count = len(record_ends) + (offsets[-2] < len(text))
    try:
        return records_and_terminators.take(2 * np.arange(record_count)).cast(
            pa.string()
        )
    except pa.ArrowInvalid:
        return None


def _split_into_blocks(records: pa.Array, first_number: int) -> Iterator[dict]:
    for start in range(0, len(records), RECORDS_PER_BLOCK):
        yield {
            "first_number": first_number + start,
            "records": records[start : start + RECORDS_PER_BLOCK],
        }


def _split_file_into_blocks(text: np.ndarray, file: dict) -> Iterator[dict]:
    record_ends, ends_in_quotes = _find_record_ends(
        text := text[len(BOM_UTF8) * (text[: len(BOM_UTF8)].tobytes() == BOM_UTF8) :]
    )
    records = (None if ends_in_quotes else _records(text, record_ends)) or pa.nulls(
        1, pa.string()
    )
    return (
        block | {"header": records[0].as_py()}
        for block in _split_into_blocks(records, 1)
    )


def _split_chunk_into_blocks(text: np.ndarray, piece: dict) -> Iterator[dict]:
    """Yield blocks of a chunk's complete records, plus a `part` for each fragment of a record that spans chunks."""
    record_ends, ends_in_quotes = _find_record_ends(text, piece["starts_inside"])
    records = _records(text, record_ends)
    start = piece["starts_inside"]
    yield from _split_into_blocks(
        records[start : len(records) - ends_in_quotes], piece["first_number"] + start
    )
    for index in {*[0] * start, *[len(records) - 1] * ends_in_quotes}:
        fragment = records.slice(index, 1)
        yield {
            "first_number": piece["first_number"] + index,
            "part": piece["position"],
            "records": fragment,
        }


def _iter_file_contents(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, dict]]:
    contents = (
        np.frombuffer(value.as_buffer(), np.uint8) for value in batch["file_bytes"]
    )
    return zip(contents, batch.drop_columns("file_bytes").to_pylist())


def _map_to_blocks(
    files_df: DataFrame, split_fn: Callable[[np.ndarray, dict], Iterator[dict]]
) -> DataFrame:
    def to_record_batch(blocks: list[dict]) -> pa.RecordBatch:
        records = [block.pop("records") for block in blocks]
        record_lists = pa.ListArray.from_arrays(
            np.cumsum([0, *map(len, records)]), pa.concat_arrays(records)
        )
        return pa.RecordBatch.from_pylist(blocks, _BLOCK_SCHEMA).set_column(
            len(_BLOCK_SCHEMA) - 1, "records", record_lists
        )

    def split_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks, batch_bytes = [], 0
        for text, row in (
            item for batch in batches for item in _iter_file_contents(batch)
        ):
            row_blocks = [row | block for block in split_fn(text, row)]
            for block in row_blocks:
                blocks.append(block)
                if (
                    batch_bytes := batch_bytes + len(text) / len(row_blocks)
                ) > BYTES_PER_BATCH:
                    yield to_record_batch(blocks)
                    blocks, batch_bytes = [], 0
        if blocks:
            yield to_record_batch(blocks)

    return files_df.mapInArrow(split_partition, from_arrow_schema(_BLOCK_SCHEMA))


def _summarize_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def summarize(text: np.ndarray, piece: dict) -> dict:
        scans = [_find_record_ends(text, in_quotes) for in_quotes in (0, 1)]
        is_unterminated = bool((text[-1:] != _LINE_FEED).any())
        return piece | {
            "valid": _records(text, np.empty(0, np.int64)) is not None,
            "ends_inside": [in_quotes for _, in_quotes in scans],
            "finished": [
                len(record_ends) + (is_unterminated and not in_quotes)
                for record_ends, in_quotes in scans
            ],
        }

    return (
        pa.RecordBatch.from_pylist(
            [summarize(*item) for item in _iter_file_contents(batch)]
        )
        for batch in batches
    )


def _compute_chunk_states(chunks_df: DataFrame) -> DataFrame:
    """Compute each chunk's initial quote state (`starts_inside`), `first_number` and file-level `readable` flag."""
    summaries_df = chunks_df.select("file_path", "position", "file_bytes").mapInArrow(
        _summarize_chunks, _SUMMARY_SCHEMA
    )
    file_window = "OVER (PARTITION BY file_path)"
    running_window = "OVER (PARTITION BY file_path ORDER BY position)"
    # A chunk preserves, toggles or resets the quote state. Only toggles since the last reset count.
    toggle_counts_df = derive(
        summaries_df, switches=f"sum(ends_inside[0]) {running_window}"
    )
    toggles_before_reset = f"max(IF(ends_inside[0] = ends_inside[1], switches - ends_inside[0], 0)) {running_window}"
    end_states_df = derive(
        toggle_counts_df, after=f"(switches - {toggles_before_reset}) % 2"
    )
    states_df = derive(
        end_states_df, starts_inside=f"int(lag(after, 1, 0) {running_window})"
    )
    return states_df.selectExpr(
        "file_path",
        "position",
        "starts_inside",
        f"1 + sum(finished[starts_inside]) {running_window} - finished[starts_inside] AS first_number",
        f"bool_and(valid) {file_window} AND max_by(after, position) {file_window} = 0 AS readable",
    )


def _split_chunked_files(files_df: DataFrame) -> DataFrame:
    chunks_df = files_df.where("position >= 0")
    file_keys = ["file_path", "source_table"]
    with_state_df = lookup_join(
        chunks_df,
        _compute_chunk_states(chunks_df).where("readable"),
        ["file_path", "position"],
        "inner",
        "position",
    )
    split_df = checkpoint(
        _map_to_blocks(with_state_df, _split_chunk_into_blocks).drop("header")
    )
    concat_parts_sql = "array(listagg(records[0]) WITHIN GROUP (ORDER BY part))"
    reassembled_df = aggregate(
        split_df.where("part IS NOT NULL"),
        [*file_keys, "first_number"],
        records=concat_parts_sql,
    )
    blocks_df = split_df.where("part IS NULL").drop("part").unionByName(reassembled_df)
    headers_df = checkpoint(
        blocks_df.where("first_number = 1").selectExpr(
            "file_path", "records[0] AS header"
        )
    )
    unreadable_df = files_df.where("position < 0").join(headers_df, "file_path", "anti")
    null_block_exprs = (
        "string(NULL) AS header",
        "1L AS first_number",
        "array(string(NULL)) AS records",
    )
    readable_df = lookup_join(
        blocks_df, headers_df, ["file_path"], "inner", "first_number"
    )
    return union_all(
        [unreadable_df.selectExpr(*file_keys, *null_block_exprs), readable_df]
    )


def build_record_blocks(files_df: DataFrame) -> DataFrame:
    """Split files that have a `source_table` into evenly distributed blocks of `records`, each with its `header`.

    `first_number` is 1-based and counts the header. An unreadable file produces a single null record.
    An unchunked file must be read by a single task, which only locates the record boundaries.
    """
    source_files_df = files_df.where("source_table IS NOT NULL")
    if is_chunked(source_files_df):
        return _split_chunked_files(
            source_files_df.select(
                "file_path", "source_table", "position", "file_bytes"
            )
        )
    whole_files_df = spread(
        source_files_df.select("file_path", "source_table", "file_bytes"), "file_path"
    )
    return (
        _map_to_blocks(whole_files_df, _split_file_into_blocks)
        .drop("part")
        .repartition("file_path", "first_number")
    )


def split_cells(record: str) -> str:
    """Return a Spark SQL expression that splits a record into cells and unquotes them."""
    quoted_text, trailing_text = (
        f"regexp_extract(cell, {_QUOTED_CELL}, {group})" for group in (1, 2)
    )
    unquote_sql = f"""cell -> IF(startswith(cell, '"'), replace({quoted_text}, '""', '"') || {trailing_text}, cell)"""
    quoted_split_sql = f"transform(regexp_extract_all({record} || ',', {_NEXT_CELL}, 1), {unquote_sql})"
    return f"""IF(contains({record}, '"'), {quoted_split_sql}, split({record}, ','))"""
