"""Skew-resistant lookup joins for tables dominated by a hot key, such as a placeholder pipe or a blank id.

Four Spark settings control the thresholds: `spark.mainstay.smallInputBytes`, `spark.mainstay.broadcastBytes`,
`spark.mainstay.rowsPerKey` and `spark.mainstay.taskBytes`. They affect only the query plan, never the result.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from mainstay.functions.sql import array, identifier, literal_list, total
from mainstay.operators.frames import aggregate, derive
from mainstay.schemas import RECORD_NUMBER
from mainstay.sources.storage import checkpoint

DEFAULT_LIMITS = {
    "smallInputBytes": 16 << 20,
    "broadcastBytes": 16 << 20,
    "rowsPerKey": 100_000,
    "taskBytes": 8 << 20,
}
MIN_TASK_BYTES = 128 << 10
SPLIT_BYTES = 32 << 20
# The size Spark reports for a table that has no size statistics.
_UNKNOWN_BYTES = 2**63 - 1
MAX_SALTED_KEYS = 1_000
MAX_SALTS = 10_000
SAMPLED_ROWS_PER_TASK = 100
# Salts are hash-partitioned. Using several per task's worth of rows evens out hash collisions.
SALTS_PER_TASK = 8
# Maximum Bloom filter size in 64-bit words (12 MB as a table), enough for about four million keys.
BLOOM_WORDS = 1 << 19
# Longer value lists would match most data pages anyway, so they use a join instead of predicate pushdown.
MAX_PUSHDOWN_VALUES = 2_000


def _get_limit(rows: DataFrame, name: str) -> int:
    return int(
        rows.sparkSession.conf.get(f"spark.mainstay.{name}", str(DEFAULT_LIMITS[name]))
    )


def _source_table_stats(rows: DataFrame) -> list[tuple[str, int]]:
    """Return each source table's plan node name and size in bytes from the file listing. Does not trigger a job."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    return [
        (leaf.nodeName(), int(str(leaf.stats().sizeInBytes())))
        for leaf in map(leaves.apply, range(leaves.size()))
    ]


def _max_input_bytes(rows: DataFrame) -> int:
    return max(size for _, size in _source_table_stats(rows))


def spread(rows: DataFrame, *row_id: str) -> DataFrame:
    """Repartition a mid-sized input across cores before expensive per-row work. Large inputs have enough splits.

    An export often comes as one Parquet row group, which would otherwise be parsed by a single task.
    """
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    input_bytes = _max_input_bytes(rows)
    num_partitions = min(parallelism, input_bytes // MIN_TASK_BYTES)
    if (
        num_partitions < 2
        or input_bytes > parallelism * SPLIT_BYTES
        or len(rows.inputFiles()) >= num_partitions
    ):
        return rows
    return rows.repartition(num_partitions, *row_id)


def repartition_by_size(
    keys: Sequence[str], rows: DataFrame, *others: DataFrame, growth: float = 1
) -> list[DataFrame]:
    """Co-partition `rows` and any tables to be joined to it by `keys`, so each task sorts a bounded amount of data.

    Spark sizes tasks by compressed bytes, up to a fixed number of partitions, and cannot anticipate that the data will
    expand by the factor `growth`. This shuffle replaces that of a downstream join or aggregation on the keys. Inputs
    that are not file-based, or are too small to use all cores, are returned unchanged.
    """
    source_sizes = (
        size
        for node, size in _source_table_stats(rows)
        if node == "LogicalRelation" and size < _UNKNOWN_BYTES
    )
    num_partitions = math.ceil(
        max(source_sizes, default=0) * growth / _get_limit(rows, "taskBytes")
    )
    if num_partitions <= rows.sparkSession.sparkContext.defaultParallelism:
        return [rows, *others]
    return [df.repartition(num_partitions, *keys) for df in (rows, *others)]


def _byte_size_sql(expr: str, kind: DataType) -> str:
    """Return SQL that estimates a value's size in bytes within a row."""
    if isinstance(kind, StructType):
        return total(
            [
                "16L",
                *(
                    _byte_size_sql(f"{expr}.{identifier(field.name)}", field.dataType)
                    for field in kind
                ),
            ]
        )
    if isinstance(kind, StringType | BinaryType):
        return f"(8L + coalesce(octet_length({expr}), 0))"
    if isinstance(kind, ArrayType | MapType):
        return f"(24L + coalesce(8L * octet_length(to_json({expr})), 0))"
    return "8L"


def _fits_broadcast(table: DataFrame) -> bool:
    """Scan a table and return whether its estimated size is within the broadcast threshold."""
    row_bytes = total(
        [
            "8L",
            *(
                _byte_size_sql(identifier(field.name), field.dataType)
                for field in table.schema
            ),
        ]
    )
    return table.selectExpr(f"coalesce(sum({row_bytes}), 0)").first()[0] <= _get_limit(
        table, "broadcastBytes"
    )


def is_small_input(rows: DataFrame) -> bool:
    """Return whether every source table is within the small-input threshold. Does not trigger a job."""
    return _max_input_bytes(rows) <= _get_limit(rows, "smallInputBytes")


def _key_hash(key: Sequence[str]) -> str:
    return f"xxhash64({', '.join(key)})"


@dataclass(frozen=True)
class HotKeys:
    """A sketch of a source's hot keys, shared by all its lookup joins. Each of `keys` is a list of SQL expressions.

    It is computed lazily from a single sample for all keys. A missed hot key affects performance, not correctness.
    """

    source: DataFrame
    keys: Sequence[Sequence[str]]
    row_id: str = RECORD_NUMBER

    @cached_property
    def salts(self) -> dict[int, int]:
        """The number of salts needed for each hot key, by key hash."""
        rows_per_key = _get_limit(self.source, "rowsPerKey")
        fraction = min(1.0, SAMPLED_ROWS_PER_TASK / rows_per_key)
        # Unlike DataFrame.sample, hash-based sampling is pushed down to the scan, ahead of parsing and upstream joins.
        sample = self.source.filter(
            f"xxhash64('draw', {self.row_id}) <= {int(fraction * 2**64) - 2**63 - 1}L"
        )
        hashes = sample.selectExpr(
            f"explode({array(map(_key_hash, self.keys))}) AS hash"
        )
        tasks_per_key = aggregate(
            hashes, ["hash"], tasks=f"count(*) / {fraction * rows_per_key}D"
        )
        hot_keys = (
            tasks_per_key.filter("tasks > 1")
            .orderBy(F.desc("tasks"))
            .limit(MAX_SALTED_KEYS)
            .collect()
        )
        return {
            row.hash: min(math.ceil(SALTS_PER_TASK * row.tasks), MAX_SALTS)
            for row in hot_keys
        }

    def join(
        self, rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str
    ) -> DataFrame:
        """Join source rows to a table of any size that has one row per join key, salting the hot keys."""
        if not self.salts:
            return rows.join(table.hint("merge"), list(keys), how)
        key_hash = _key_hash(keys)
        map_entries = ", ".join(f"{key}L, {count}" for key, count in self.salts.items())
        num_salts = f"IF({key_hash} IN ({literal_list(self.salts)}), map({map_entries})[{key_hash}], 1)"
        salted = derive(
            rows, _salt=f"CAST(pmod(xxhash64({self.row_id}), {num_salts}) AS INT)"
        )
        replicated = derive(table, _salt=f"explode(sequence(0, {num_salts} - 1))")
        return salted.join(replicated.hint("merge"), [*keys, "_salt"], how).drop(
            "_salt"
        )


def salted_join(
    rows: DataFrame, table: DataFrame, keys: list[str], how: str, row_id: str
) -> DataFrame:
    """Detect hot keys and run `HotKeys.join`, for a source that has no existing sketch."""
    return HotKeys(rows, [keys], row_id).join(rows, table, keys, how)


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    row_id: str = RECORD_NUMBER,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join rows to a lookup table that has at most one row per join key; `how` is left, inner, semi or anti.

    Small inputs are left to the optimizer. If the source's `hot` keys are provided, large inputs are salted and the
    lookup triggers no job of its own. Otherwise the table's size is measured. It is broadcast if it fits, which avoids
    shuffling `rows`; if not, `rows` is sampled and its hot keys are salted by `row_id`.
    """
    keys = list(keys)
    if is_small_input(rows):
        return rows.join(table, keys, how)
    if hot:
        return hot.join(rows, table, keys, how)
    table = checkpoint(table)
    if _fits_broadcast(table):
        return rows.join(F.broadcast(table), keys, how)
    return salted_join(rows, table, keys, how, row_id)


def bloom_filter_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], hot: HotKeys
) -> DataFrame:
    """Left join like `lookup_join`, optimized for a low match rate. Only candidate matches are shuffled.

    A Bloom filter on the table's keys identifies the candidates. It is built within the query as a table of non-zero
    words, and its size is bounded regardless of table size. `rows` is scanned twice: for candidates and for the rest.
    """
    if is_small_input(rows):
        return rows.join(table, list(keys), "left")
    table = table.filter(" AND ".join(f"{key} IS NOT NULL" for key in keys))
    key_hash = _key_hash(keys)
    word_index = f"pmod({key_hash}, {BLOOM_WORDS})"
    mask = " | ".join(
        f"shiftleft(1L, int(shiftright({key_hash}, {offset}) & 63))"
        for offset in (40, 46, 52, 58)
    )
    bloom_filter = aggregate(table, [f"{word_index} AS _word"], _bits=f"bit_or({mask})")
    probed = rows.join(
        F.broadcast(bloom_filter), F.expr(f"{word_index} <=> _word"), "left"
    )
    candidates, unmatched = (
        probed.filter(f"(~_bits & ({mask}) = 0) IS {outcome}").drop("_word", "_bits")
        for outcome in ("TRUE", "NOT TRUE")
    )
    return hot.join(candidates, table, keys, "left").unionByName(
        unmatched, allowMissingColumns=True
    )


def filter_by_values(
    table: DataFrame, column: str, values: DataFrame, row_id: str = RECORD_NUMBER
) -> DataFrame:
    """Keep rows whose `column` is in the single-column `values` table. Small value sets are pushed down to the scan."""
    distinct_values = values.toDF(column).dropna().distinct()
    if (
        len(collected := distinct_values.limit(MAX_PUSHDOWN_VALUES + 1).collect())
        > MAX_PUSHDOWN_VALUES
    ):
        return lookup_join(table, distinct_values, [column], "semi", row_id).select(
            table.columns
        )
    return table.filter(
        f"{column} IN ({literal_list(row[0] for row in collected) or 'NULL'})"
    )


def with_key_count(
    rows: DataFrame, key: str, name: str, hot: HotKeys | None = None
) -> DataFrame:
    """Add the number of records that share each record's `key`, a SQL expression. Null keys get a null count.

    Only duplicate keys are joined back. `hot` is a hot-key sketch of the source that covers `key`.
    """
    keyed = derive(rows, _key=key)
    duplicate_keys = aggregate(keyed, ["_key"], _copies="count(_key)").filter(
        "_copies > 1"
    )
    joined = bloom_filter_join(
        keyed, duplicate_keys, ["_key"], hot or HotKeys(rows, [[key]])
    )
    return joined.selectExpr(
        *rows.columns, f"IF(_key IS NULL, NULL, coalesce(_copies, 1)) AS {name}"
    )
