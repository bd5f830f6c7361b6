"""Exact row numbers and running sums over groups too large for one task.

A window that is unpartitioned, or partitioned by year, sends a whole cohort to a single task. This module
range-partitions on the full sort key instead, so large groups and frequent ties are split evenly. Each
partition computes local results and offsets them by the totals of the preceding partitions. Range bounds
are sampled, so the partitions are checkpointed to keep them stable across later stages and retries.
Sampling reads the input a second time, so checkpoint any input that is expensive to compute.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mainstay.operators.frames import aggregate
from mainstay.sources.storage import checkpoint


def _range_partition(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    sorted_df = df.repartitionByRange(*group_by, *order_by).sortWithinPartitions(
        *group_by, *order_by
    )
    id_exprs = [
        "spark_partition_id() AS _slice",
        "monotonically_increasing_id() AS _position",
    ]
    if not group_by:
        return checkpoint(sorted_df.selectExpr("*", *id_exprs, "0 AS _group"))
    # Wrap the grouping columns in a struct to make the join key null-safe.
    return checkpoint(sorted_df.selectExpr("*", *id_exprs)).selectExpr(
        "*", f"struct({', '.join(group_by)}) AS _group"
    )


def _partition_totals(partitioned: DataFrame, value_exprs: dict[str, str]) -> DataFrame:
    """For each partition and group, sum each expression over the preceding partitions and over the whole group.

    Groups are contiguous in sort order, so the result has fewer rows than the number of partitions plus groups.
    """
    sum_exprs = {f"_own_{name}": f"sum({expr})" for name, expr in value_exprs.items()}
    subtotals = aggregate(
        partitioned, ["_group", "_slice"], _first="min(_position)", **sum_exprs
    )
    return subtotals.selectExpr(
        "_group",
        "_slice",
        "_first",
        *(
            f"sum(_own_{name}) OVER (PARTITION BY _group) AS _total_{name}"
            for name in value_exprs
        ),
        *(
            f"sum(_own_{name}) OVER (PARTITION BY _group ORDER BY _slice) - _own_{name} AS _before_{name}"
            for name in value_exprs
        ),
    )


def with_rank(
    df: DataFrame,
    order_by: Sequence[Column | str],
    group_by: Sequence[str] = (),
    rank_column: str = "rank",
    size_column: str = "group_size",
    many_groups: bool = False,
) -> DataFrame:
    """Add a 1-based row number within each group and the group size. `order_by` must end in a unique key.

    Grouping columns are assumed to have low cardinality (e.g. year or model), so their totals are broadcast.
    Set `many_groups` when the number of groups grows with the data.
    """
    partitioned = _range_partition(df, group_by, order_by)
    totals = _partition_totals(partitioned, {"rows": "1"})
    joined = partitioned.join(
        totals if many_groups else F.broadcast(totals), ["_group", "_slice"]
    )
    rank_expr = "_before_rows + _position - _first + 1"
    return joined.selectExpr(
        *df.columns, f"{rank_expr} AS {rank_column}", f"_total_rows AS {size_column}"
    )


def with_running_sums(
    df: DataFrame,
    order_by: Sequence[Column | str],
    group_by: Sequence[str],
    value_columns: Sequence[str],
) -> DataFrame:
    """Add `running_<column>` (including the current row) and `total_<column>` per group. Assumes few groups."""
    partitioned = _range_partition(df, group_by, order_by)
    totals = _partition_totals(partitioned, {name: name for name in value_columns})
    window = (
        Window.partitionBy("_slice", *group_by)
        .orderBy("_position")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    local_sums = partitioned.withColumns(
        {f"_local_{name}": F.sum(name).over(window) for name in value_columns}
    )
    return local_sums.join(F.broadcast(totals), ["_group", "_slice"]).selectExpr(
        *df.columns,
        *(
            f"_before_{name} + _local_{name} AS running_{name}"
            for name in value_columns
        ),
        *(f"_total_{name} AS total_{name}" for name in value_columns),
    )
