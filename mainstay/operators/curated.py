"""The curated layer: the pipe dimension, the failure fact table and the reports derived directly from them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mainstay.functions.sql import explode_records
from mainstay.operators.frames import aggregate, derive
from mainstay.operators.joins import HotKeys, with_key_count
from mainstay.operators.matching import ELIGIBLE, match_events
from mainstay.operators.ordering import with_rank
from mainstay.operators.standardize import (
    flag_eligible,
    flag_invalid_keys,
    nullify_sentinels,
)

_FACT_ATTRIBUTES = (
    "source_object_id",
    "event_id",
    "related_asset_id",
    "incident_date",
    "asset_type",
    "break_status",
    "material_at_break",
    "estimated_repair_hours",
    "estimated_units_impacted",
    "break_nature",
    "break_cause",
    "street",
    "x",
    "y",
)


def dim_asset(staged_assets: DataFrame) -> DataFrame:
    """Build the dimension from all staged pipes, nulling sentinel values and flagging model eligibility."""
    assets = derive(
        staged_assets,
        pipe_size="pipe_size_mm",
        installation_date="CAST(install_date AS TIMESTAMP_NTZ)",
    )
    return flag_eligible(
        nullify_sentinels(flag_invalid_keys(assets, "asset_id"))
    ).selectExpr(
        "source_object_id",
        "asset_id",
        "installation_date",
        "material",
        "material_group",
        "pipe_size",
        "length_m",
        "pressure_zone",
        "criticality",
        "benchmark_condition_score",
        "status",
        "NOT invalid_primary_key AS asset_id_unique",
        "model_asset_eligible",
    )


def fact_failure(staged_events: DataFrame, dimension: DataFrame) -> DataFrame:
    """Build the fact table: exactly one row per staged break, matched to the dimension and assigned a disposition."""
    hot = HotKeys(staged_events, [["event_id"], ["related_asset_id"]])
    events = with_key_count(
        staged_events.selectExpr(*_FACT_ATTRIBUTES), "event_id", "event_id_count", hot
    )
    matched = match_events(
        derive(events, invalid_primary_key="event_id_count IS DISTINCT FROM 1"),
        dimension,
        hot=hot,
    )
    return matched.selectExpr(
        *_FACT_ATTRIBUTES,
        "event_id_count",
        "IF(unmatched_asset, NULL, related_asset_id) AS matched_asset_id",
        "IF(unmatched_asset, NULL, matched_asset) AS asset_id_unique",
        "matched_installation_date",
        "event_disposition",
        "reliable_event",
    )


def with_match_flags(fact: DataFrame) -> DataFrame:
    """Add the match flags to the fact table, deriving them from its existing columns."""
    return derive(
        fact,
        eligible_event=ELIGIBLE,
        matched_asset="asset_id_unique IS TRUE",
        ambiguous_asset="asset_id_unique IS FALSE",
        unmatched_asset="matched_asset_id IS NULL",
        event_before_install="(incident_date < matched_installation_date) IS TRUE",
    )


def break_history(fact: DataFrame) -> DataFrame:
    """Rank each pipe's reliable breaks, most recent first. Long histories are split across tasks to avoid skew."""
    reliable = fact.filter("reliable_event").selectExpr(
        "event_id",
        "matched_asset_id AS asset_id",
        "incident_date",
        "break_nature",
        "break_cause",
        "estimated_repair_hours",
    )
    recency_order = [F.desc("incident_date"), "event_id"]
    return with_rank(
        reliable,
        recency_order,
        ["asset_id"],
        "recency_rank",
        "recorded_breaks",
        many_groups=True,
    )


def material_break_rates(dimension: DataFrame, breaks: DataFrame) -> DataFrame:
    """Compute break and repeat-break counts and rates for the eligible pipes in each material group."""
    breaks_per_pipe = aggregate(breaks, ["asset_id"], n="count(*)")
    return aggregate(
        dimension.filter("model_asset_eligible").join(
            breaks_per_pipe, "asset_id", "left"
        ),
        ["material_group"],
        pipes="count(*)",
        breaks="coalesce(sum(n), 0)",
        broken_pipes="count(n)",
        repeat_pipes="count_if(n > 1)",
        share_broken="count(n) / count(*)",
        share_repeating="try_divide(count_if(n > 1), count(n))",
    )


def seasonal_break_counts(breaks: DataFrame) -> DataFrame:
    """Return the break count, distinct broken pipe count and share of all breaks for all twelve calendar months."""
    pipe_month_counts = aggregate(
        breaks, ["asset_id", "month(incident_date) AS month"], n="count(*)"
    )
    monthly_exprs = (
        {
            "calendar_month": str(month),
            "breaks": f"coalesce(sum(IF(month = {month}, n, 0)), 0)",
            "broken_pipes": f"count_if(month = {month})",
            "share_of_breaks": f"sum(IF(month = {month}, n, 0)) / sum(n)",
        }
        for month in range(1, 13)
    )
    return pipe_month_counts.selectExpr(explode_records(monthly_exprs))
