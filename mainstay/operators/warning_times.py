"""Compute the warning lead time that the published rankings gave for each break.

A hit rate shows whether a pipe was flagged when it broke. Planners also need to know for how long, since a renewal
takes years to fund. Breaks are matched to rankings with an as-of join, which spreads a skewed key (such as a pipe with
a third of all breaks) across tasks and supports arbitrary publication dates.
"""

from pyspark.sql import DataFrame

from mainstay.errors import InputError
from mainstay.functions.durations import add_months, days_between
from mainstay.operators.asof import asof_join
from mainstay.operators.budgets import require_valid_budgets, within_budget
from mainstay.operators.frames import derive
from mainstay.sources.storage import checkpoint

_ASSET_HISTORY_WINDOW = "OVER (PARTITION BY asset_id ORDER BY as_of_date)"


def add_flagged_since(
    rankings: DataFrame, budget_pct: float = 5, valid_months: int = 12
) -> DataFrame:
    """Return each ranking entry with `flagged_since`, the date since which the pipe has been continuously within budget.

    `rankings` has one row per `asset_id` and `as_of_date`, with a `risk_rank` among `annual_asset_count` pipes. An entry
    is valid until the pipe's next entry or `valid_until`, whichever is earlier. A gap in validity resets the streak.
    """
    require_valid_budgets([budget_pct])
    if valid_months < 1:
        raise InputError(
            f"a ranking must hold for at least a month, not {valid_months}"
        )
    entries = rankings.selectExpr(
        "asset_id",
        "as_of_date",
        "risk_rank",
        f"{add_months('as_of_date', valid_months)} AS valid_until",
        f"({within_budget('risk_rank', 'annual_asset_count', budget_pct)}) IS TRUE AS flagged",
    )
    with_streak_flag = derive(
        entries,
        goes_on=f"lag(IF(flagged, valid_until, NULL)) {_ASSET_HISTORY_WINDOW} >= as_of_date",
    )
    streak_start = (
        f"IF(flagged, max(IF(goes_on, NULL, as_of_date)) {_ASSET_HISTORY_WINDOW}, NULL)"
    )
    return derive(with_streak_flag, flagged_since=streak_start).drop(
        "flagged", "goes_on"
    )


def warning_times(
    breaks: DataFrame,
    rankings: DataFrame,
    budget_pct: float = 5,
    valid_months: int = 12,
) -> DataFrame:
    """Return each break with its pipe's rank at the time and `warning_days`, how long the pipe had been within budget.

    A ranking is valid from its `as_of_date`, inclusive. Breaks with no valid ranking are kept, with null ranking columns.
    """
    ranking_history = checkpoint(add_flagged_since(rankings, budget_pct, valid_months))
    events = checkpoint(breaks.select("event_id", "asset_id", "incident_date"))
    joined = asof_join(
        events,
        ranking_history,
        "asset_id",
        "incident_date",
        "as_of_date",
        inclusive=True,
    )
    return derive(
        joined,
        entry="IF(incident_date < previous_event.valid_until, previous_event, NULL)",
    ).selectExpr(
        *events.columns,
        "entry.as_of_date AS ranked_on",
        "entry.risk_rank",
        "entry.flagged_since",
        f"{days_between('entry.flagged_since', 'incident_date')} AS warning_days",
    )
