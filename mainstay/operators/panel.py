"""Point-in-time features and labels for each pipe and prediction date.

Individual breaks are never joined to pipe-years. A single aggregation reduces each pipe's history to a few
values per date before the shuffle, which avoids skew even if one pipe has a third of all breaks.
When each row has its own date, a sort-based as-of join is used instead.
"""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from mainstay.errors import InputError
from mainstay.functions.durations import add_months, days_between, years_between
from mainstay.functions.sql import (
    array,
    identifier,
    literal,
    literal_list,
    explode_records,
)
from mainstay.operators.asof import asof_join
from mainstay.operators.frames import (
    aggregate,
    count_aggregates,
    derive,
    fill_missing_groups,
    literal_table,
)
from mainstay.operators.joins import repartition_by_size, lookup_join
from mainstay.schemas import HORIZON_MONTHS, MODEL_INPUTS, PANEL_COLUMNS, PANEL_KEY
from mainstay.sources.storage import checkpoint
from mainstay.timeline import Timeline

RECENT_MONTHS = 36
LABEL_MONTHS = 12
# Clamp durations to at least one minute to avoid log(0) for a break exactly on the prediction date.
MIN_DURATION_DAYS = 1 / 1440
# Approximate size of a stored panel row relative to its asset record.
PANEL_ROW_SHARE = 0.5

SURVIVAL_COLUMNS = (
    "next_break_date",
    "event_observed",
    "event_at_reference_time",
    "duration_days",
    "followup_days",
)


def _date_array(dates: Sequence[datetime]) -> str:
    return f"CAST(array({literal_list(dates)}) AS ARRAY<TIMESTAMP_NTZ>)"


def _history_by_date(breaks: DataFrame, dates: Sequence[datetime]) -> DataFrame:
    """Aggregate breaks to one row per pipe, with array columns holding one element per date."""
    before_date = [f"incident_date < {literal(date)}" for date in dates]
    before_lookback = [
        f"incident_date < {add_months(literal(date), -RECENT_MONTHS)}" for date in dates
    ]

    def build_array_expr(
        template: str, conditions: list[str], element_type: str
    ) -> str:
        return f"CAST({array(template.format(condition) for condition in conditions)} AS ARRAY<{element_type}>)"

    return aggregate(
        breaks,
        ["asset_id"],
        _past=build_array_expr("count_if({})", before_date, "BIGINT"),
        _distant=build_array_expr("count_if({})", before_lookback, "BIGINT"),
        _last=build_array_expr(
            "max(IF({}, incident_date, NULL))", before_date, "TIMESTAMP_NTZ"
        ),
        _next=build_array_expr(
            "min(IF({}, NULL, incident_date))", before_date, "TIMESTAMP_NTZ"
        ),
    )


def _explode_active_dates(pipes: DataFrame, dates: Sequence[datetime]) -> DataFrame:
    """Explode eligible pipes to one row per date after installation. `_at` is the index into `dates`."""
    eligible = pipes.filter("model_asset_eligible")
    exploded = eligible.selectExpr(
        "*", f"posexplode({_date_array(dates)}) AS (_at, as_of_date)"
    )
    # IS TRUE stops Spark from inferring a not-null filter and pushing it, with the parsing, down to the scan.
    return exploded.filter("(installation_date < as_of_date) IS TRUE")


def _with_time_varying_inputs(
    df: DataFrame, past_count: str, older_count: str, last_break: str, next_break: str
) -> DataFrame:
    """Add the time-varying features. `older_count` is the number of breaks before the lookback window."""
    return derive(
        df,
        age_years=years_between("installation_date", "as_of_date"),
        past_break_count=f"coalesce({past_count}, 0)",
        breaks_last_3y=f"coalesce({past_count} - {older_count}, 0)",
        years_since_last_break=years_between(last_break, "as_of_date"),
        had_prior_break=f"IF({past_count} > 0, 1, 0)",
        next_break_date=next_break,
    )


def _inputs_as_of(
    assets: DataFrame, breaks: DataFrame, dates: Sequence[datetime]
) -> DataFrame:
    """Compute each eligible pipe's features and next break as of each date after its installation."""
    growth_factor = len(dates) * PANEL_ROW_SHARE
    pipes, history = repartition_by_size(
        ["asset_id"], assets, _history_by_date(breaks, dates), growth=growth_factor
    )
    exploded = _explode_active_dates(pipes.join(history, "asset_id", "left"), dates)
    return _with_time_varying_inputs(
        exploded, "_past[_at]", "_distant[_at]", "_last[_at]", "_next[_at]"
    )


def _build_labelled_panel(
    assets: DataFrame, breaks: DataFrame, timeline: Timeline
) -> DataFrame:
    labelled = derive(
        _inputs_as_of(assets, breaks, timeline.landmarks),
        break_next_12m=broke_within(LABEL_MONTHS),
        split=timeline.split_sql("as_of_date"),
    )
    return labelled.selectExpr(*PANEL_COLUMNS, "next_break_date")


def broke_within(months: int) -> str:
    """Return a SQL expression that is 1 if the next break is strictly before the end of the window, else 0."""
    return f"IF(next_break_date < {add_months('as_of_date', months)}, 1, 0)"


def window_complete(months: int, cutoff: datetime) -> str:
    """Return a SQL predicate for whether the window ends by `cutoff`. An early break does not complete a window."""
    return f"{add_months('as_of_date', months)} <= {literal(cutoff)}"


def _with_uniqueness_check(
    df: DataFrame, key: str, not_null_columns: Sequence[str], description: str
) -> DataFrame:
    """Add a lazy check that raises on a null or duplicate key, or a null in any of `not_null_columns`.

    Only the keys are shuffled for the check. The input keeps its partitioning, so a pipe's breaks stay co-located.
    """
    not_null = " AND ".join(f"{name} IS NOT NULL" for name in (key, *not_null_columns))
    invalid_keys = aggregate(
        df, [key], sound=f"count(*) = 1 AND bool_and({not_null})"
    ).filter("NOT sound")
    error_expr = f"{literal(f'{description} must be dated and have a unique {key}; see ')} || coalesce({key}, 'null')"
    checked = df.withColumn(
        "_fault", invalid_keys.selectExpr(f"min({error_expr})").scalar()
    )
    return checked.filter("IF(_fault IS NULL, true, raise_error(_fault))").drop(
        "_fault"
    )


def feature_panel(
    assets: DataFrame,
    breaks: DataFrame,
    timeline: Timeline = Timeline(),
    check_keys: bool = True,
) -> DataFrame:
    """Build one row per pipe and prediction date with the features, the 12-month label and the split.

    `assets` is a standardised register or the pipe dimension; `breaks` are its reliable breaks. A
    break exactly on a prediction date counts towards that date's label, not its history.

    The query fails if an eligible pipe or a break has a null date, or a null or duplicate id. Disabling
    `check_keys` saves a shuffle, but is safe only if the same plan has already flagged such records.
    """
    if check_keys:
        eligible = assets.filter("model_asset_eligible")
        assets = _with_uniqueness_check(
            eligible, "asset_id", ["installation_date"], "eligible pipes"
        )
        breaks = _with_uniqueness_check(
            breaks, "event_id", ["incident_date", "asset_id"], "reliable breaks"
        )
    return _build_labelled_panel(assets, breaks, timeline).drop("next_break_date")


def expected_keys(assets: DataFrame, timeline: Timeline = Timeline()) -> DataFrame:
    """Return the keys that a feature panel built from `assets` must contain."""
    return _explode_active_dates(assets, timeline.landmarks).selectExpr(*PANEL_KEY)


def survival_panel(
    assets: DataFrame, breaks: DataFrame, timeline: Timeline = Timeline()
) -> DataFrame:
    """Build the feature panel with survival labels in a single pass over the breaks."""
    return censor_at(_build_labelled_panel(assets, breaks, timeline), timeline.cutoff)


def scoring_snapshot(
    assets: DataFrame,
    breaks: DataFrame,
    scoring_date: datetime,
    passthrough_columns: Sequence[str] = ("criticality",),
) -> DataFrame:
    """Return the features and `passthrough_columns` of each eligible pipe installed before `scoring_date`."""
    return _inputs_as_of(assets, breaks, [scoring_date]).selectExpr(
        *PANEL_KEY, *MODEL_INPUTS, *passthrough_columns
    )


def survival_rows_at(
    keys_df: DataFrame, assets: DataFrame, breaks: DataFrame, cutoff: datetime
) -> DataFrame:
    """Compute the panel's features and survival labels for arbitrary (`asset_id`, `as_of_date`) pairs.

    Each pair is computed independently. As in the panel, pipes that are ineligible or not yet installed are excluded.
    """
    history = checkpoint(breaks.select("asset_id", "incident_date"))
    window_start = add_months("as_of_date", -RECENT_MONTHS)
    at_window_start = asof_join(
        keys_df.select(*PANEL_KEY), history, "asset_id", window_start, "incident_date"
    )
    older_counts = at_window_start.selectExpr(*PANEL_KEY, "events_before AS _distant")
    joined = asof_join(older_counts, history, "asset_id", "as_of_date", "incident_date")
    static_features = (name for name in MODEL_INPUTS if name in assets.columns)
    pipes = assets.filter("model_asset_eligible").select(
        "asset_id", "installation_date", *static_features
    )
    installed = lookup_join(
        joined, pipes, ["asset_id"], "inner", ", ".join(PANEL_KEY)
    ).filter("installation_date < as_of_date")
    features = _with_time_varying_inputs(
        installed,
        "events_before",
        "_distant",
        "previous_event.incident_date",
        "next_event.incident_date",
    )
    return censor_at(features, cutoff).select(
        *PANEL_KEY, *MODEL_INPUTS, *SURVIVAL_COLUMNS
    )


def repair_sign_offs(matched_events: DataFrame, cutoff: datetime) -> DataFrame:
    """Return distinct (pipe, sign-off time) pairs for reliable breaks signed off between installation and `cutoff`."""
    in_range = f"status_updated_date > matched_installation_date AND status_updated_date < {literal(cutoff)}"
    signed_off = matched_events.filter(f"IF(reliable_event, {in_range}, false)")
    return signed_off.selectExpr(
        "related_asset_id AS asset_id", "status_updated_date AS as_of_date"
    ).distinct()


def with_survival_labels(
    panel: DataFrame, breaks: DataFrame, timeline: Timeline
) -> DataFrame:
    """Add the censored time to the next break to a stored panel with arbitrary dates.

    If every date is a prediction date in `timeline`, a single aggregation replaces the sort-based as-of join.
    """
    date_position = f"array_position({_date_array(timeline.landmarks)}, as_of_date)"
    if panel.filter(f"{date_position} = 0").isEmpty():
        next_breaks = _history_by_date(breaks, timeline.landmarks).select(
            "asset_id", "_next"
        )
        repartitioned, next_breaks = repartition_by_size(
            ["asset_id"], panel, next_breaks
        )
        joined = repartitioned.join(next_breaks, "asset_id", "left")
        next_break_expr = f"_next[{date_position} - 1]"
    else:
        history = breaks.select("asset_id", "incident_date")
        joined = asof_join(panel, history, "asset_id", "as_of_date", "incident_date")
        next_break_expr = "next_event.incident_date"
    passthrough_columns = map(identifier, panel.drop("next_break_date").columns)
    return censor_at(
        joined.selectExpr(
            *passthrough_columns, f"{next_break_expr} AS next_break_date"
        ),
        timeline.cutoff,
    )


def censor_at(df: DataFrame, cutoff: datetime) -> DataFrame:
    """Derive the survival labels from `next_break_date`, right-censored at `cutoff`."""
    cutoff_sql = literal(cutoff)
    censored = derive(
        df, next_break_date=f"IF(next_break_date < {cutoff_sql}, next_break_date, NULL)"
    )
    duration = days_between("as_of_date", f"coalesce(next_break_date, {cutoff_sql})")
    return derive(
        censored,
        event_observed="next_break_date IS NOT NULL",
        event_at_reference_time="next_break_date <=> as_of_date",
        duration_days=f"greatest({duration}, {literal(MIN_DURATION_DAYS)})",
        followup_days=days_between("as_of_date", cutoff_sql),
    )


def with_label_bounds(survival_df: DataFrame) -> DataFrame:
    """Add lower and upper bounds on the time to the next break. The upper bound is infinite for censored rows."""
    upper_bound = "IF(event_observed, duration_days, double('Infinity'))"
    return derive(
        survival_df, label_lower_bound="duration_days", label_upper_bound=upper_bound
    )


def require_valid_keys(panel: DataFrame, **extra_checks: str) -> None:
    """Raise `InputError` if any panel key is null, is duplicated or matches a predicate in `extra_checks`."""
    checks = {
        "null keys": "asset_id IS NULL OR as_of_date IS NULL",
        "repeated keys": "n > 1",
        **extra_checks,
    }
    (repartitioned,) = repartition_by_size(PANEL_KEY, panel.select(*PANEL_KEY))
    key_counts = aggregate(repartitioned, PANEL_KEY, n="count(*)")
    counts = aggregate(
        key_counts,
        **{name: f"count_if({condition})" for name, condition in checks.items()},
    ).first()
    if violations := [
        f"{count} {name}" for name, count in counts.asDict().items() if count
    ]:
        raise InputError(f"the panel has {', '.join(violations)}")


def require_labelable(panel: DataFrame, cutoff: datetime) -> None:
    """Raise `InputError` if the panel has null or duplicate keys, or dates with no follow-up before `cutoff`."""
    require_valid_keys(
        panel, **{"dates not before the cutoff": f"as_of_date >= {literal(cutoff)}"}
    )


def horizon_outcomes(
    survival_df: DataFrame, cutoff: datetime, **column_templates: str
) -> DataFrame:
    """Explode to one row per horizon with the outcome (`broke`) and whether the window is fully observed (`known`).

    Each keyword adds a column from a SQL template in which `{}` is the horizon in months, e.g. `score="risk_{}m"`.
    """
    horizons = (
        {
            "horizon_months": str(months),
            "broke": broke_within(months),
            "known": window_complete(months, cutoff),
            **{
                name: template.format(months)
                for name, template in column_templates.items()
            },
        }
        for months in HORIZON_MONTHS
    )
    return survival_df.selectExpr("*", explode_records(horizons))


def annual_aggregates(timeline: Timeline = Timeline()) -> dict[str, str]:
    """Return the count expressions for `annual_summary`, to be collected while the panel is written."""
    samples = {
        f"samples:{year}": f"year(as_of_date) = {year}" for year in timeline.years
    }
    positives = {
        f"positives:{year}": f"break_next_12m = 1 AND year(as_of_date) = {year}"
        for year in timeline.years
    }
    return count_aggregates(samples | positives)


def annual_summary(
    panel: DataFrame, timeline: Timeline = Timeline(), metrics: Mapping | None = None
) -> DataFrame:
    """Return the sample count, positive count and positive rate per prediction year, including empty years.

    Pass the `annual_aggregates` values collected during the write as `metrics` to avoid rescanning the panel.
    """
    year_splits = [(year, timeline.split_of(year)) for year in timeline.years]
    expected_years = literal_table(
        panel.sparkSession, year_splits, "snapshot_year int, split string"
    )
    if metrics:
        count_rows = [
            (year, metrics[f"samples:{year}"], metrics[f"positives:{year}"])
            for year in timeline.years
        ]
        schema = "snapshot_year int, sample_count bigint, positive_count bigint"
        counts = literal_table(panel.sparkSession, count_rows, schema)
    else:
        counts = aggregate(
            panel,
            ["year(as_of_date) AS snapshot_year"],
            sample_count="count(*)",
            positive_count="count_if(break_next_12m = 1)",
        )
    summary = derive(counts, positive_rate="try_divide(positive_count, sample_count)")
    return fill_missing_groups(
        expected_years, summary, ["sample_count", "positive_count"]
    )


def label_leakage(survival_df: DataFrame, timeline: Timeline = Timeline()) -> DataFrame:
    """For each train and validation year, count the survival labels whose break falls in a later split's period."""
    validation_start = literal(timeline.validation_start)
    test_start = literal(timeline.test_start)
    counts = aggregate(
        survival_df.filter("split IN ('train', 'validation')"),
        ["year(as_of_date) AS snapshot_year", "split"],
        row_count="count(*)",
        observed_count="count_if(event_observed)",
        labels_in_validation=f"count_if(next_break_date >= {validation_start} AND next_break_date < {test_start})",
        labels_in_test=f"count_if(next_break_date >= {test_start})",
    )
    leaked_count = "labels_in_test + IF(split = 'train', labels_in_validation, 0)"
    return derive(counts, leaked_share=f"try_divide({leaked_count}, observed_count)")
