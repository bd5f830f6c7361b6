"""Match each break to its pipe and determine which breaks are reliable enough for model training."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from mainstay.functions.sql import case_when, literal, explode_records
from mainstay.operators.frames import aggregate, count_aggregates, derive, literal_table
from mainstay.operators.joins import HotKeys, lookup_join

PLACEHOLDER_ASSET_ID = "0"
NOT_MAIN = "asset_type IS DISTINCT FROM 'MAIN'"
NOT_COMPLETED = "break_status IS DISTINCT FROM 'REPAIR COMPLETED'"
ELIGIBLE = f"NOT ({NOT_MAIN} OR {NOT_COMPLETED})"

# Reasons to reject a break as unreliable. The first matching rule determines its disposition.
REJECTION_RULES = {
    "not_main": NOT_MAIN,
    "repair_not_completed": NOT_COMPLETED,
    "invalid_event_id": "invalid_primary_key",
    "invalid_event_date": "incident_date IS NULL",
    "ambiguous_asset": "ambiguous_asset",
    "unmatched_asset": "unmatched_asset",
    "invalid_installation_date": "matched_installation_date IS NULL",
    "event_before_install": "event_before_install",
}
RELIABLE = "reliable_event"
DISPOSITIONS = (*REJECTION_RULES, RELIABLE)

# Input columns that matching reads from the break log, and output columns that it adds.
MATCH_FIELDS = (
    "source_object_id",
    "event_id",
    "related_asset_id",
    "incident_date",
    "asset_type",
    "break_status",
)
MATCH_COLUMNS = (
    "eligible_event",
    "matched_asset",
    "ambiguous_asset",
    "unmatched_asset",
    "placeholder_related_asset_id",
    "matched_installation_date",
    "event_before_install",
    "event_disposition",
    "reliable_event",
)
SAME_DAY_COLUMNS = (
    "incident_day",
    "same_pipe_day_event_count",
    "same_pipe_day_multiple_events",
    "eligible_same_pipe_day_event_count",
    "eligible_same_pipe_day_multiple_events",
)
_PIPE_DAY = ("related_asset_id", "incident_day")
_HAS_PIPE_DAY = "related_asset_id IS NOT NULL AND incident_day IS NOT NULL"


def match_events(
    events: DataFrame,
    assets: DataFrame,
    asset_cols: Sequence[str] = (),
    hot: HotKeys | None = None,
) -> DataFrame:
    """Add the match flags and exactly one disposition to every standardised break.

    The asset register is first aggregated to one row per id, so duplicate pipe ids cannot fan out the join.
    A unique match adds the pipe's installation date and `asset_cols` as `matched_<column>`.
    `hot` is a hot-key sketch of the break log that covers its pipe ids.
    """
    asset_exprs = {
        f"matched_{name}": f"IF(count(*) = 1, max({name}), NULL)"
        for name in ("installation_date", *asset_cols)
    }
    asset_lookup = aggregate(
        assets, ["asset_id AS related_asset_id"], _records="count(*)", **asset_exprs
    )
    flagged = lookup_join(
        events, asset_lookup, ["related_asset_id"], hot=hot
    ).selectExpr(
        *events.columns,
        f"{ELIGIBLE} AS eligible_event",
        "_records <=> 1 AS matched_asset",
        "(_records > 1) IS TRUE AS ambiguous_asset",
        "_records IS NULL AS unmatched_asset",
        f"related_asset_id <=> {literal(PLACEHOLDER_ASSET_ID)} AS placeholder_related_asset_id",
        *asset_exprs,
        "(incident_date < matched_installation_date) IS TRUE AS event_before_install",
    )
    classified = derive(flagged, event_disposition=case_when(REJECTION_RULES, RELIABLE))
    return derive(classified, reliable_event=f"event_disposition = {literal(RELIABLE)}")


def reliable_breaks(matched: DataFrame) -> DataFrame:
    """Select the event id, asset id and incident date of reliable breaks, the only columns features and labels need."""
    return matched.filter("reliable_event").selectExpr(
        "event_id", "related_asset_id AS asset_id", "incident_date"
    )


def disposition_aggregates() -> dict[str, str]:
    """Return the aggregate expressions for `disposition_counts`, to observe while writing matched breaks."""
    return count_aggregates(
        {name: f"event_disposition = {literal(name)}" for name in DISPOSITIONS}
    )


def disposition_counts(matched: DataFrame, metrics: Mapping | None = None) -> DataFrame:
    """Count records per disposition, omitting zero counts. The counts sum to the break log's row count.

    If `metrics` holds the `disposition_aggregates` values observed during the write, the input is not scanned again.
    """
    if metrics:
        observed_counts = [
            (name, metrics[name]) for name in DISPOSITIONS if metrics[name]
        ]
        return literal_table(
            matched.sparkSession, observed_counts, "event_disposition string, n bigint"
        ).coalesce(1)
    return aggregate(matched, ["event_disposition"], n="count(*)")


def with_same_day_counts(events: DataFrame, hot: HotKeys | None = None) -> DataFrame:
    """Add distinct incident counts for each record's pipe and day, over all records and over eligible records."""
    dated = derive(
        events, incident_day="CAST(incident_date AS DATE)", _eligible=ELIGIBLE
    )
    incidents = aggregate(
        dated,
        [*_PIPE_DAY, "event_id"],
        records="count(*)",
        eligible="bool_or(_eligible)",
    )
    pipe_day_counts = aggregate(
        incidents,
        _PIPE_DAY,
        _records="sum(records)",
        _all_ids="count(event_id)",
        _eligible_ids="count_if(eligible AND event_id IS NOT NULL)",
    )
    # Join only pipe-days with multiple records. For a single record, the count follows from its own event id.
    default_count = "IF(event_id IS NULL, 0, 1)"
    with_counts = derive(
        lookup_join(dated, pipe_day_counts.filter("_records > 1"), _PIPE_DAY, hot=hot),
        same_pipe_day_event_count=f"IF({_HAS_PIPE_DAY}, coalesce(_all_ids, {default_count}), 0)",
        eligible_same_pipe_day_event_count=(
            f"IF({_HAS_PIPE_DAY} AND _eligible, coalesce(_eligible_ids, {default_count}), 0)"
        ),
    )
    flagged = derive(
        with_counts,
        same_pipe_day_multiple_events="same_pipe_day_event_count > 1",
        eligible_same_pipe_day_multiple_events="eligible_same_pipe_day_event_count > 1",
    )
    return flagged.selectExpr(*events.columns, *SAME_DAY_COLUMNS)


def same_day_groups(matched: DataFrame) -> DataFrame:
    """Return the pipe-days with multiple distinct incidents in each scope: all, eligible and reliable breaks."""
    scopes = {"all": "true", "eligible": "eligible_event", "reliable": "reliable_event"}
    dated = derive(matched, incident_day="CAST(incident_date AS DATE)")
    count_exprs = {
        f"_{scope}": f"count_if({_HAS_PIPE_DAY} AND {condition})"
        for scope, condition in scopes.items()
    }
    incidents = aggregate(dated, [*_PIPE_DAY, "event_id"], **count_exprs).filter(
        "_all > 0"
    )
    # collect_list is expensive, so filter first to the few pipe-days that have multiple incidents.
    multi_incident_days = aggregate(incidents, _PIPE_DAY, ids="count(event_id)").filter(
        "ids > 1"
    )
    scoped = lookup_join(
        incidents, multi_incident_days, _PIPE_DAY, "semi", row_id="event_id"
    ).selectExpr(
        "*",
        explode_records(
            {"scope": literal(scope), "records": f"_{scope}"} for scope in scopes
        ),
    )
    groups = aggregate(
        scoped.filter("records > 0"),
        ["scope", *_PIPE_DAY],
        event_count="count(event_id)",
        record_count="sum(records)",
        event_ids="sort_array(collect_list(event_id))",
    )
    return groups.filter("event_count > 1")
