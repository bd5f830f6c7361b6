"""Reports for maintenance planners: work lists, summaries, pipe details and evaluation against new breaks."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mainstay.functions import cells
from mainstay.functions.sql import literal, literal_list, translate, explode_records
from mainstay.operators.budgets import within_budget
from mainstay.operators.frames import aggregate, derive
from mainstay.operators.ordering import with_rank
from mainstay.operators.priority import BANDS, prioritize_top
from mainstay.schemas import DRIVER_RANKS, HORIZON_MONTHS
from mainstay.sources.storage import checkpoint

# Display labels for the model features.
INPUT_LABELS = {
    "past_break_count": "Past breaks",
    "breaks_last_3y": "Breaks in last 3 years",
    "years_since_last_break": "Years since last break",
    "had_prior_break": "Has broken before",
    "age_years": "Age (years)",
    "material": "Material",
    "pipe_size": "Diameter (mm)",
    "length_m": "Length (m)",
    "pressure_zone": "Pressure zone",
}
# Histogram bin label -> inclusive lower bound of 12-month risk.
RISK_BINS = {
    "<0.1%": 0.0,
    "0.1%-1%": 0.001,
    "1%-5%": 0.01,
    "5%-10%": 0.05,
    "10%-25%": 0.10,
    ">=25%": 0.25,
}
FACETS = ("material", "pressure_zone")
# Each ranking uses two sort keys, descending with nulls last, so all three can share one sort.
RANKINGS = {
    "priority": {"major": "priority_score", "minor": "risk_12m"},
    "risk": {"major": "risk_12m", "minor": "0D"},
    "condition": {"major": "-condition_score", "minor": "0D"},
}


@dataclass(frozen=True)
class WorkListFilter:
    """Filter on priority band, material and pressure zone. An empty list disables that field's filter."""

    bands: Sequence[str] = ("IMMEDIATE", "HIGH")
    materials: Sequence[str] = ()
    zones: Sequence[str] = ()

    def apply(self, priority_df: DataFrame) -> DataFrame:
        allowed_values = {
            "priority_band": self.bands,
            "material": self.materials,
            "pressure_zone": self.zones,
        }
        conditions = [
            f"{column} IN ({literal_list(values)})"
            for column, values in allowed_values.items()
            if values
        ]
        return priority_df.filter(" AND ".join(conditions) or "true")


class WorkList(NamedTuple):
    """Work list entries and the number of pipes that matched the filter before the limit was applied."""

    entries: DataFrame
    matching: int


def _driver_text(rank: int) -> str:
    feature, value, direction = (
        f"driver_{rank}_{suffix}" for suffix in ("feature", "value", "direction")
    )
    label = f"coalesce({translate(feature, INPUT_LABELS)}, {feature})"
    display_value = f"coalesce(format_number({cells.number(value)}, 0), {value})"
    return f"coalesce({label} || ': ' || {display_value} || ' (' || {direction} || ')', '')"


def format_work_list_entries(explained_df: DataFrame) -> DataFrame:
    """Format prioritised pipes as work list entries, with driver text such as 'Past breaks: 12 (raises risk)'."""
    ranks = [
        rank for rank in DRIVER_RANKS if f"driver_{rank}_value" in explained_df.columns
    ]
    return explained_df.selectExpr(
        "priority_rank",
        "asset_id",
        "priority_band",
        "bround(100 * risk_12m, 1) AS risk_12m_pct",
        "recommended_action",
        *(f"{_driver_text(rank)} AS driver_{rank}" for rank in ranks),
        "material",
        "string(int(rint(criticality_used))) || IF(criticality_was_imputed, ' (estimated)', '') AS criticality_shown",
    )


def work_list(
    priority_df: DataFrame,
    filters: WorkListFilter = WorkListFilter(),
    limit: int = 500,
    explain: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> WorkList:
    """Return the top-priority pipes matching `filters`. Use `explain` to add missing drivers to only those pipes."""
    filtered = filters.apply(priority_df)
    top_pipes = checkpoint(filtered.orderBy("priority_rank").limit(limit))
    return WorkList(format_work_list_entries(explain(top_pipes)), filtered.count())


def urgent_work_list(
    scored_df: DataFrame,
    explain: Callable[[DataFrame], DataFrame],
    num_bands: int = 2,
    limit: int = 500,
) -> WorkList:
    """Build the `work_list` for the top `num_bands` priority bands without ranking the whole network."""
    filters = WorkListFilter([band.name for band in BANDS[:num_bands]])
    entries = format_work_list_entries(
        explain(filters.apply(prioritize_top(scored_df, limit)))
    )
    return WorkList(entries, scored_df.count() * BANDS[num_bands - 1].top_pct // 100)


def format_summary_entries(explained_df: DataFrame) -> DataFrame:
    """Summarise prioritised pipes, with their driver names in one comma-separated column."""
    drivers = ", ".join(f"driver_{rank}_feature" for rank in DRIVER_RANKS)
    columns = (
        "priority_rank",
        "asset_id",
        "risk_12m",
        "predicted_median_months",
        "priority_score",
        "priority_band",
    )
    return explained_df.selectExpr(*columns, f"concat_ws(', ', {drivers}) AS drivers")


def band_counts(priority_df: DataFrame) -> DataFrame:
    """Return the pipe count and score range for each priority band, including empty bands."""

    def build_aggs(order: int, name: str) -> dict[str, str]:
        in_band = f"priority_band = {literal(name)}"
        return {
            "priority_band": literal(name),
            "band_order": str(order),
            "pipes": f"count_if({in_band})",
            "cumulative_pipes": f"count_if(priority_band IN ({literal_list(band.name for band in BANDS[:order])}))",
            "share": f"try_divide(count_if({in_band}), count(*))",
            "min_priority_score": f"min(IF({in_band}, priority_score, NULL))",
            "max_priority_score": f"max(IF({in_band}, priority_score, NULL))",
        }

    return priority_df.selectExpr(
        explode_records(
            build_aggs(order, band.name) for order, band in enumerate(BANDS, 1)
        )
    )


def _risk_bin(risk_column: str) -> str:
    return " + ".join(
        f"int(coalesce({risk_column}, 0) >= {literal(edge)})"
        for edge in RISK_BINS.values()
    )


def calibration_curve(
    scores: DataFrame, score_column: str, label_column: str, group_by: Sequence[str]
) -> DataFrame:
    """Compute the mean predicted risk and observed positive rate for each group and non-empty risk bin."""
    return aggregate(
        derive(scores, bin_order=_risk_bin(score_column)),
        [
            *group_by,
            "bin_order",
            f"{translate('bin_order', dict(enumerate(RISK_BINS, 1)))} AS risk_bin",
        ],
        sample_count="count(*)",
        positive_count=f"count_if({label_column} = 1)",
        mean_risk=f"avg({score_column})",
        positive_rate=f"count_if({label_column} = 1) / count(*)",
    )


def risk_histogram(risks: DataFrame) -> DataFrame:
    """Count pipes per 12-month risk bin. Lower bounds are inclusive, and a null risk is treated as 0."""
    bins = (
        {
            "bin_order": str(order),
            "risk_bin": literal(label),
            "pipes": f"count_if(reached = {order})",
        }
        for order, label in enumerate(RISK_BINS, 1)
    )
    return risks.selectExpr(f"{_risk_bin('risk_12m')} AS reached").selectExpr(
        explode_records(bins)
    )


def filter_facets(pipes: DataFrame) -> DataFrame:
    """Return the material and zone filter values with their pipe counts and alphabetical sort order."""
    values = pipes.selectExpr(
        explode_records(
            {"facet": literal(name), "facet_value": name} for name in FACETS
        )
    )
    counts = aggregate(
        values.filter("facet_value IS NOT NULL"), values.columns, pipes="count(*)"
    )
    return with_rank(counts, ["facet_value"], ["facet"]).selectExpr(
        *counts.columns, "int(rank) AS sort_order"
    )


def risk_profiles(explained_df: DataFrame, breaks: DataFrame) -> DataFrame:
    """Return each pipe's rank, recommended action, risk by horizon, drivers and break history."""
    history = aggregate(
        breaks,
        ["asset_id"],
        recorded_breaks="count(*)",
        last_break_date="max(incident_date)",
    )
    return explained_df.join(history, "asset_id", "left").selectExpr(
        "asset_id",
        "priority_rank",
        "priority_band",
        "recommended_action",
        *(f"risk_{months}m" for months in HORIZON_MONTHS),
        *(
            f"driver_{rank}_{suffix}"
            for rank in DRIVER_RANKS
            for suffix in ("feature", "contribution")
        ),
        "coalesce(recorded_breaks, 0) AS recorded_breaks",
        "last_break_date",
    )


def _with_outcome(pipes: DataFrame, breaks: DataFrame, since: datetime) -> DataFrame:
    latest_breaks = aggregate(breaks, ["asset_id"], _latest="max(incident_date)")
    return derive(
        pipes.join(latest_breaks, "asset_id", "left"),
        broken=f"(_latest >= {literal(since)}) IS TRUE",
    )


def forward_capture_metrics(
    priority_df: DataFrame, breaks: DataFrame, since: datetime
) -> DataFrame:
    """Count pipes that broke since the scoring date, overall and in the top 5% and 10% of the published ranking."""
    hit_exprs = {
        f"caught_top_{pct}pct": f"count_if(broken AND priority_percentile >= {100 - pct})"
        for pct in (5, 10)
    }
    outcomes = _with_outcome(priority_df, breaks, since)
    return aggregate(
        outcomes, pipes_scored="count(*)", pipes_broken="count_if(broken)", **hit_exprs
    )


def ranking_benchmark(
    scored_df: DataFrame,
    breaks: DataFrame,
    since: datetime,
    budget_pcts: Sequence[int] = (1, 2, 5, 10),
) -> DataFrame:
    """Compare recall on new breaks at each budget when ranking by priority, risk alone or `condition_score`."""
    rankings_expr = explode_records(
        {"ranking": literal(name), **sort_keys} for name, sort_keys in RANKINGS.items()
    )
    exploded = _with_outcome(scored_df, breaks, since).selectExpr(
        "asset_id", "broken", rankings_expr
    )
    ranked = with_rank(
        exploded, [F.desc("major"), F.desc("minor"), "asset_id"], ["ranking"]
    )

    def build_aggs(name: str, pct: int) -> dict[str, str]:
        in_budget = (
            f"ranking = {literal(name)} AND {within_budget('rank', 'group_size', pct)}"
        )
        return {
            "ranking": literal(name),
            "budget_pct": str(pct),
            "inspected": f"count_if({in_budget})",
            "hits": f"count_if({in_budget} AND broken)",
            "pipes_broken": f"count_if(ranking = {literal(name)} AND broken)",
        }

    counts = ranked.selectExpr(
        explode_records(
            build_aggs(name, pct) for name in RANKINGS for pct in budget_pcts
        )
    )
    return derive(counts, recall="hits / greatest(pipes_broken, 1)")
