"""Kaplan-Meier (1958) estimates of cumulative break probability from right-censored survival data.

A simple proportion would treat a pipe observed for a month as having survived a year. Here a row is at risk only during
its follow-up. The estimate is exact: tied durations are aggregated before the shuffle, and the at-risk count is a
running sum over range partitions, so no single task has to hold an entire group.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mainstay.errors import InputError
from mainstay.functions.sql import identifier, literal_list
from mainstay.operators.frames import aggregate, derive
from mainstay.operators.ordering import with_running_sums

CURVE_DAYS = (30, 90, 182, 365, 730, 1_095, 1_826)


def break_curves(
    survival: DataFrame,
    group_cols: Sequence[str] = (),
    days: Sequence[int] = CURVE_DAYS,
) -> DataFrame:
    """Estimate `break_probability` and its `standard_error` at each horizon in `days`, for a small number of groups.

    `break_count` counts breaks observed by the horizon, and `at_risk` counts rows with follow-up beyond it. Once no
    rows are at risk, the estimate stays at its last value. A row censored at the time of a break is in that break's
    risk set. Null keys form their own group, and rows with a null duration are excluded. The standard error uses
    Greenwood's formula, which underestimates it when one pipe contributes many rows.
    """
    if min(days, default=0) < 1 or len(set(days)) < len(days):
        raise InputError(f"the days must be positive and distinct: {list(days)}")
    if missing := [
        name
        for name in (*group_cols, "duration_days", "event_observed")
        if name not in survival.columns
    ]:
        raise InputError(f"the survival rows lack the columns {missing}")
    group_aliases = {
        f"group_{index}": identifier(name) for index, name in enumerate(group_cols)
    }
    event_table = aggregate(
        survival.filter("duration_days IS NOT NULL"),
        [
            *(f"{name} AS {alias}" for alias, name in group_aliases.items()),
            "duration_days",
        ],
        leaving="count(*)",
        breaks="count_if(event_observed)",
    )
    risk_table = with_running_sums(
        event_table, [F.desc("duration_days")], list(group_aliases), ["leaving"]
    )
    has_survivors = "duration_days <= days AND breaks < running_leaving"
    horizon_totals = aggregate(
        derive(risk_table, days=f"explode(array({literal_list(days)}))"),
        [*group_aliases, "days"],
        row_count="sum(leaving)",
        break_count="sum(IF(duration_days <= days, breaks, 0))",
        at_risk="sum(IF(duration_days <= days, 0, leaving))",
        all_broke="bool_or(duration_days <= days AND breaks = running_leaving)",
        log_sound=f"sum(IF({has_survivors}, log1p(-breaks / running_leaving), 0))",
        variance=f"sum(IF({has_survivors}, breaks / running_leaving / (running_leaving - breaks), 0))",
    )
    return horizon_totals.selectExpr(
        *(f"{alias} AS {name}" for alias, name in group_aliases.items()),
        *("days", "row_count", "break_count", "at_risk"),
        "IF(all_broke, 1, abs(expm1(log_sound))) AS break_probability",
        "IF(all_broke, 0, exp(log_sound) * sqrt(variance)) AS standard_error",
    )
