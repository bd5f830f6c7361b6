"""Moves between Arrow columns and flat NumPy arrays, for the work done inside a task."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

ArrowColumn = pa.Array | pa.ChunkedArray


def combine_chunks(column: ArrowColumn) -> pa.Array:
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where consecutive runs of these lengths start, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions `start, start + 1, ...` of many ranges, one range after the other."""
    offsets = lengths_to_offsets(lengths)
    positions = np.repeat(starts - offsets[:-1], lengths)
    positions += np.arange(offsets[-1], dtype=np.min_scalar_type(-offsets[-1] - 1))
    return positions


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """The offsets of the runs of rows that are equal in all columns."""
    begins = np.ones(len(columns[0]) + 1, bool)
    begins[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(begins)


def find_true_runs(flags: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The starts and exclusive ends of the runs of true flags."""
    edges = np.flatnonzero(np.diff(flags, prepend=False, append=False))
    return edges[::2], edges[1::2]


def splitmix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one mix of 64-bit numbers: the output function of the SplitMix64 generator."""
    mixed = values ^ (values >> 30)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> 27
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> 31
    return mixed


def to_byte_buffer(cells: ArrowColumn) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of text or binary cells end to end, and the offsets of the cells. Null counts as empty."""
    cells = combine_chunks(cells).cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = cells.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        cells.offset : cells.offset + len(cells) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Runs of a flat array as binary cells, without copying the values."""
    buffers = [
        None,
        pa.py_buffer((offsets * values.itemsize).astype(np.int64)),
        pa.py_buffer(values.view(np.uint8)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def slices_to_binary_array(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Slices of a flat array, which may overlap, as binary cells."""
    return pa.array(
        (values[start:end].tobytes() for start, end in zip(starts, ends)),
        pa.binary(),
        size=len(starts),
    )


def rows_to_binary_array(matrix: np.ndarray) -> pa.Array:
    return to_binary_array(matrix.ravel(), matrix.shape[1] * np.arange(len(matrix) + 1))


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def release_memory() -> None:
    """Workers outlive their tasks. Without this, Arrow's pool would keep its peak beside that of the next operator."""
    pa.default_memory_pool().release_unused()


def chunk_text_batches(
    batches: Iterable[pa.RecordBatch],
    max_bytes: int,
    max_rows: int,
    columns: Sequence[str] = ("text",),
) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the text of each stays near a size, which bounds the memory spent on it."""
    for batch in batches:
        before = lengths_to_offsets(
            sum(
                pc.binary_length(batch[name]).fill_null(0).to_numpy()
                for name in columns
            )
        )[:-1]
        for start, end in pairwise(
            run_offsets(before // max_bytes, np.arange(len(batch)) // max_rows)
        ):
            yield batch.slice(start, end - start)
        release_memory()


def apply_text_udf(
    compute: Callable,
    kind: str,
    text: Column,
    max_bytes: int = 1 << 20,
    max_rows: int = 1 << 10,
) -> Column:
    """The column, of SQL type `kind`, that `compute` makes from an Arrow array of texts, chunk by chunk."""

    @F.arrow_udf(kind)
    def in_chunks(texts: pa.Array) -> pa.Array:
        chunks = chunk_text_batches(
            [pa.record_batch({"text": texts})], max_bytes, max_rows
        )
        return pa.concat_arrays(
            [pa.array(compute(chunk["text"].cast(pa.string()))) for chunk in chunks]
        )

    return in_chunks(F.make_valid_utf8(text))


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], *keys: str
) -> Iterator[pa.Table]:
    """Recut batches that are sorted by numeric keys, so that no group is split. Groups must be of bounded size."""
    open_group = []
    for batch in batches:
        rows = pa.Table.from_batches([*open_group, batch])
        if len(rows):
            last = run_offsets(*(rows[key].to_numpy() for key in keys))[-2]
            open_group = rows.slice(last).to_batches()
            if last:
                yield rows.slice(0, last)
    if open_group:
        yield pa.Table.from_batches(open_group)
