"""Efficient array expressions for higher-order functions, where Spark does not eliminate common subexpressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_BLOCK_SIZE = 256


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `body`, which can reference it without recomputing it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def running_sums(values: Column) -> Column:
    """Return the cumulative sums of a non-empty integer array.

    Appending to an array copies it, so sums are computed per block and offset by the total of the preceding blocks.
    """

    def scan(items: Column, initial: Column) -> Column:
        return F.reduce(
            items,
            F.array(initial),
            lambda acc, x: F.array_append(acc, F.element_at(acc, -1) + x),
        )

    def scan_blocks(blocks: Column) -> Column:
        block_offsets = scan(
            F.transform(blocks, lambda block: total(block).cast("int")), F.lit(0)
        )
        return let(
            block_offsets,
            lambda offsets: F.transform(
                blocks,
                lambda block, i: F.slice(scan(block, offsets[i]), 2, _BLOCK_SIZE),
            ),
        )

    start_indices = F.sequence(F.lit(1), F.size(values), F.lit(_BLOCK_SIZE))
    return F.flatten(
        let(
            F.transform(
                start_indices, lambda start: F.slice(values, start, _BLOCK_SIZE)
            ),
            scan_blocks,
        )
    )
