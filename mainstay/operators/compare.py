"""Table comparisons that ignore row order and partitioning."""

import hashlib
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from mainstay.errors import InputError
from mainstay.functions.sql import array, case_when, identifier, literal, literal_list
from mainstay.operators.frames import aggregate, derive, union_all
from mainstay.operators.joins import HotKeys, repartition_by_size, bloom_filter_join
from mainstay.sources.storage import checkpoint

DOUBLE_TOLERANCE = 1e-11
CHECKSUM_BUCKETS = 1_024


def row_hash(columns: Sequence[str]) -> str:
    """Return SQL for a 64-bit row hash. Spark's hash skips nulls, so a null indicator per column is hashed too."""
    return f"xxhash64({', '.join(f'{name}, {name} IS NULL' for name in map(identifier, columns))})"


def summary_aggregates(df: DataFrame, count_nulls: bool = False) -> dict[str, str]:
    """Return the aggregate expressions for `table_summary`, to compute in a scan or observe during a write."""
    agg_exprs = {
        "rows": "count(*)",
        "hashes": f"sum(CAST({row_hash(df.columns)} AS DECIMAL(38, 0)))",
    }
    non_null_counts = array(f"count({identifier(name)})" for name in df.columns)
    return agg_exprs | {"filled": non_null_counts} if count_nulls else agg_exprs


def table_summary(df: DataFrame, metrics: Mapping) -> dict:
    checksum = hashlib.sha256(
        f"{df.dtypes} {metrics['rows']} {metrics['hashes']}".encode()
    ).hexdigest()
    summary = {"rows": metrics["rows"], "fingerprint": checksum}
    if "filled" in metrics:
        summary["nulls"] = {
            name: metrics["rows"] - n for name, n in zip(df.columns, metrics["filled"])
        }
    return summary


def fingerprint(df: DataFrame) -> dict:
    """Return a table's row count and a checksum of its schema and contents."""
    return table_summary(df, aggregate(df, **summary_aggregates(df)).first().asDict())


def compare_counts(
    expected: Mapping[str, int], actual: Mapping[str, int]
) -> list[dict]:
    """Return a PASS or FAIL result for each expected count. Raise `InputError` if one is missing from `actual`."""
    if unknown := sorted(expected.keys() - actual.keys()):
        raise InputError(
            f"there are no measures named {unknown}; there are {list(actual)}"
        )
    results = (
        {
            "measure": name,
            "expected": n,
            "actual": actual[name],
            "difference": actual[name] - n,
        }
        for name, n in expected.items()
    )
    return [
        result | {"status": "FAIL" if result["difference"] else "PASS"}
        for result in results
    ]


def filter_mismatched_buckets(
    first: DataFrame, second: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Filter two stored tables with the same schema to the hash buckets in which they differ.

    Rows are bucketed by key, and only each bucket's count and checksum are shuffled. This lets nearly identical
    tables be compared row by row without a full shuffle.
    """
    if dict(first.dtypes) != dict(second.dtypes):
        return first, second
    bucket_expr = f"pmod({row_hash(keys)}, {CHECKSUM_BUCKETS})"
    agg_exprs = summary_aggregates(first)
    first_stats, second_stats = (
        aggregate(df, [f"{bucket_expr} AS part"], **agg_exprs) for df in (first, second)
    )
    unmatched = aggregate(
        first_stats.unionByName(second_stats), first_stats.columns, sides="count(*)"
    ).filter("sides = 1")
    mismatched_buckets = sorted({row.part for row in unmatched.collect()})
    predicate = (
        f"{bucket_expr} IN ({literal_list(mismatched_buckets)})"
        if mismatched_buckets
        else "false"
    )
    return first.filter(predicate), second.filter(predicate)


def filter_mismatched_groups(
    first: DataFrame, second: DataFrame, key: str, row_id: str
) -> tuple[DataFrame, DataFrame]:
    """Filter two stored tables with the same schema to the `key` groups in which they differ, if that saves work.

    Unlike `filter_mismatched_buckets`, this stays selective with thousands of differences. Only each group's count and
    checksum and the rows of mismatched groups are shuffled. `row_id` identifies a row within its group.

    The tables are returned unfiltered if any key is null, since null join keys never match, or if most rows would
    remain, since the comparison would shuffle them a second time.
    """
    if dict(first.dtypes) != dict(second.dtypes):
        return first, second
    checksum = f"CAST({row_hash(first.columns)} AS DECIMAL(20, 0)) AS _hash"
    hashes = union_all(
        df.selectExpr(key, checksum, f"{sign} AS _sign")
        for df, sign in ((first, 1), (second, -1))
    )
    groups = checkpoint(
        aggregate(
            hashes,
            [key],
            _rows="count(*)",
            _unequal="sum(_sign) <> 0 OR sum(_sign * _hash) <> 0",
        )
    )
    if groups.selectExpr(
        f"bool_or({key} IS NULL) OR 2 * sum(IF(_unequal, _rows, 0)) > sum(_rows)"
    ).first()[0]:
        return first, second
    mismatched = groups.filter("_unequal").drop("_rows")
    hot = HotKeys(first, [[key]], row_id)
    first_subset, second_subset = (
        bloom_filter_join(df, mismatched, [key], hot).filter("_unequal")
        for df in (first, second)
    )
    return first_subset.select(first.columns), second_subset.select(second.columns)


def diff_rows(first: DataFrame, second: DataFrame) -> DataFrame:
    """Return rows whose occurrence counts differ between two stored tables, with `first_copies` and `second_copies`."""
    first, second = filter_mismatched_buckets(first, second, first.columns)
    combined = derive(first, _in_first="true").unionByName(
        derive(second, _in_first="false")
    )
    counts = {
        "first_copies": "count_if(_in_first)",
        "second_copies": "count_if(NOT _in_first)",
    }
    return aggregate(combined, list(map(identifier, first.columns)), **counts).filter(
        "first_copies <> second_copies"
    )


def change_counts(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return one row with the row counts of two table versions and the number of rows removed and added.

    A changed row counts as both, and duplicates count individually. Only row hashes are shuffled, regardless of table
    width. Hashes rarely repeat within a version, so large inputs are split into bounded partitions before aggregation.
    """
    old_hashes, new_hashes = (
        df.selectExpr(f"{row_hash(df.columns)} AS row") for df in (old_df, new_df)
    )
    combined = derive(old_hashes, is_new="false").unionByName(
        derive(new_hashes, is_new="true")
    )
    (repartitioned,) = repartition_by_size(["row"], combined, growth=2)
    counts = aggregate(
        repartitioned, ["row"], had="count_if(NOT is_new)", has="count_if(is_new)"
    )
    metric_exprs = {
        "before": "had",
        "now": "has",
        "gone": "greatest(had - has, 0)",
        "new": "greatest(has - had, 0)",
    }
    return aggregate(
        counts,
        **{
            f"rows_{name}": f"coalesce(sum({expr}), 0)"
            for name, expr in metric_exprs.items()
        },
    )


def diff_by_key(
    sides: dict[str, DataFrame],
    keys: Sequence[str],
    tolerance: float = DOUBLE_TOLERANCE,
) -> DataFrame:
    """Return the keys at which two named table versions differ, with both sides' values as `<side>_<column>`.

    `difference` is `only_<side>` or `changed`, and `changed_columns` lists the columns that differ.
    Comparisons are null-safe, and doubles are considered equal within `tolerance`.
    """
    (left, left_df), (right, _) = sides.items()
    value_types = {
        name: dtype for name, dtype in sorted(left_df.dtypes) if name not in keys
    }

    def build_equality_sql(name: str) -> str:
        tolerance_clause = (
            f" OR abs({left}_{name} - {right}_{name}) <= {literal(tolerance)}"
        )
        return f"{left}_{name} <=> {right}_{name}" + (
            tolerance_clause if value_types[name] == "double" else ""
        )

    left_prefixed, right_prefixed = (
        df.selectExpr(
            *keys,
            f"true AS _in_{side}",
            *(f"{name} AS {side}_{name}" for name in value_types),
        )
        for side, df in sides.items()
    )
    changed_cols_sql = ", ".join(
        f"IF({build_equality_sql(name)}, NULL, {literal(name)})" for name in value_types
    )
    unmatched_conditions = {
        f"only_{left}": f"_in_{right} IS NULL",
        f"only_{right}": f"_in_{left} IS NULL",
    }
    compared = derive(
        left_prefixed.join(right_prefixed, list(keys), "full"),
        difference=case_when(unmatched_conditions, "changed"),
        changed_columns=f"IF(_in_{left} AND _in_{right}, concat_ws(',', {changed_cols_sql}), '')",
    )
    return compared.filter("difference <> 'changed' OR changed_columns <> ''").drop(
        f"_in_{left}", f"_in_{right}"
    )
