"""Vectorized CRC-32 for batches of byte strings.

Strings of equal length are stacked as matrix rows, and their CRC registers are updated together, one column at a time.
"""

from functools import reduce
from itertools import pairwise

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from mainstay.llm.arrays import run_offsets

# The bit-reversed IEEE 802.3 polynomial, as used by zlib and Spark's crc32.
_POLYNOMIAL = np.uint32(0xEDB88320)
# Longer rows are split into chunks of this size, so very long strings need few iterations.
_MAX_COLUMNS = 64


def _build_crc_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = (table >> 1) ^ (table & 1) * _POLYNOMIAL
    return table


_CRC_TABLE = _build_crc_table()


def _update_registers(registers: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    for column in np.ascontiguousarray(matrix.T):
        registers = _CRC_TABLE.take(registers.astype(np.uint8) ^ column) ^ (
            registers >> 8
        )
    return registers


def _advance_over_zeros(tables: np.ndarray, registers: np.ndarray) -> np.ndarray:
    """Advance registers over a run of zero bytes. The operation is linear, so one table per register byte suffices."""
    return reduce(
        np.bitwise_xor,
        (table.take(registers >> 8 * i & 0xFF) for i, table in enumerate(tables)),
    )


_SINGLE_BYTES = (
    np.arange(256, dtype=np.uint32) << 8 * np.arange(4, dtype=np.uint32)[:, None]
)
_SKIP_ONE_ROW = _update_registers(_SINGLE_BYTES, np.zeros((1, _MAX_COLUMNS), np.uint8))


def _fold_registers(matrix: np.ndarray) -> np.ndarray:
    """Split each row into chunks, process each from a zeroed register, and merge pairwise into one register per row.

    Leading zeros do not affect a zeroed register, and initializing to all ones equals inverting the first four bytes.
    """
    padding = -matrix.shape[1] % _MAX_COLUMNS
    padded = np.pad(matrix, ((0, 0), (padding, 0)))
    padded[:, padding : padding + 4] ^= 0xFF
    chunks = padded.reshape(-1, _MAX_COLUMNS)
    tables = _SKIP_ONE_ROW
    registers = _update_registers(np.zeros(len(chunks), np.uint32), chunks).reshape(
        len(matrix), -1
    )
    while registers.shape[1] > 1:
        registers = np.pad(registers, ((0, 0), (registers.shape[1] % 2, 0)))
        registers = _advance_over_zeros(tables, registers[:, ::2]) ^ registers[:, 1::2]
        tables = _advance_over_zeros(tables, tables)
    return registers[:, 0]


def crc32_of_rows(matrix: np.ndarray) -> np.ndarray:
    """Return the CRC-32 of each row of a byte matrix."""
    if matrix.shape[1] > _MAX_COLUMNS:
        return ~_fold_registers(matrix)
    return ~_update_registers(np.full(len(matrix), 0xFFFFFFFF, np.uint32), matrix)


def crc32_of_cells(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the CRC-32 of each slice `data[offsets[i]:offsets[i + 1]]`."""
    lengths = np.diff(offsets)
    length_order = np.argsort(lengths, kind="stable")
    checksums = np.zeros(len(lengths), np.uint32)
    for start, end in pairwise(run_offsets(lengths[length_order])):
        indices = length_order[start:end]
        checksums[indices] = crc32_of_rows(
            sliding_window_view(data, lengths[indices[0]])[offsets[indices]]
        )
    return checksums
