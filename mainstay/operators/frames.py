"""Helpers for transforming, caching and collecting DataFrames."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import partial, reduce

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from mainstay.errors import InputError
from mainstay.functions.sql import identifier, literal, explode_records

MAX_REPORT_ROWS = 100_000


def derive(rows: DataFrame, /, **expressions: str) -> DataFrame:
    """Add or replace columns using Spark SQL expressions, each evaluated against the original input columns."""
    return rows.withColumns(
        {name: F.expr(expression) for name, expression in expressions.items()}
    )


def aggregate(
    rows: DataFrame, /, by: Sequence[str] = (), **expressions: str
) -> DataFrame:
    """Group by columns or aliased expressions and compute named Spark SQL aggregates."""
    agg_cols = [
        F.expr(f"{expression} AS {identifier(name)}")
        for name, expression in expressions.items()
    ]
    return rows.groupBy(*map(F.expr, by)).agg(*agg_cols)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def literal_table(
    spark: SparkSession, records: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame of settings or fitted parameters that is embedded in the plan and needs no Python worker."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    row_dicts = [
        dict(zip(struct_type.names, record, strict=True)) for record in records
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, to_arrow_schema(struct_type)), struct_type
    )


def count_aggregates(conditions: Mapping[str, str]) -> dict[str, str]:
    """Return an expression counting the rows that meet each named condition, to observe during a write."""
    # Avoid count_if: in an observation, each one would add a temporary column to every row.
    return {
        name: f"count(IF({condition}, 1, NULL))"
        for name, condition in conditions.items()
    }


def count_where(
    rows: DataFrame,
    conditions: Mapping[str, str],
    label: str,
    count: str = "n",
    measured: Mapping | None = None,
) -> DataFrame:
    """Count matching rows in a single pass, returning one row per named condition, including zero counts.

    If `measured` holds the `count_aggregates` metrics observed during the write, the input is not scanned again.
    """
    if measured:
        observed_counts = [(name, measured[name]) for name in conditions]
        return literal_table(
            rows.sparkSession, observed_counts, f"{label} string, {count} bigint"
        )
    count_exprs = (
        {label: literal(name), count: f"count_if({condition})"}
        for name, condition in conditions.items()
    )
    return rows.selectExpr(explode_records(count_exprs))


def fill_missing_groups(
    expected: DataFrame, actual: DataFrame, zero_fill_cols: Sequence[str]
) -> DataFrame:
    """Return a row for every expected group. Missing groups get 0 in `zero_fill_cols` and null elsewhere."""
    join_keys = [name for name in expected.columns if name in actual.columns]
    return expected.join(actual, join_keys, "left").fillna(0, list(zero_fill_cols))


def collect_bounded(
    rows: DataFrame, description: str, limit: int = MAX_REPORT_ROWS
) -> list[dict]:
    """Collect a report or model parameters to the driver. Above `limit` rows, raise instead of truncating."""
    arrow_table = rows.limit(limit + 1).toArrow()
    if arrow_table.num_rows > limit:
        raise InputError(f"{description} has more than {limit:,} rows")
    return arrow_table.to_pylist()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse within the context. Lost blocks are recomputed from lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently to use cores that would otherwise be idle."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def map_concurrently(spark: SparkSession, action: Callable, items: Mapping) -> dict:
    """Apply an action to every value concurrently and return the results under the same keys."""
    return dict(
        zip(
            items,
            run_concurrently(
                spark, *(partial(action, value) for value in items.values())
            ),
        )
    )
