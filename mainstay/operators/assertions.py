"""Data quality tests for the staging and curated layers. Each test returns its failing rows and passes if empty."""

from datetime import datetime

from pyspark.sql import DataFrame

from mainstay.functions.sql import array, case_when, literal, literal_list
from mainstay.operators.frames import (
    aggregate,
    derive,
    fill_missing_groups,
    literal_table,
    union_all,
)
from mainstay.operators.joins import lookup_join
from mainstay.operators.matching import RELIABLE
from mainstay.operators.panel import expected_keys
from mainstay.operators.staging import MATERIAL_GROUPS
from mainstay.schemas import PANEL_KEY
from mainstay.timeline import Timeline

# Test ID -> (severity, description).
TESTS = {
    "T01": ("error", "Pipe ids are present and unique"),
    "T02": ("error", "Pipes were installed between 1850 and today"),
    "T03": ("error", "Materials are known codes"),
    "T04": ("error", "Lengths are positive"),
    "T05": ("error", "Incident ids are present and unique"),
    "T06": ("error", "Breaks are dated, and not in the future"),
    "T07": (
        "error",
        "A valid break on a pipe that still exists finds it in the register",
    ),
    "T08": ("error", "Staging keeps every raw row"),
    "T09": ("warn", "A valid break reports the material that the register holds"),
    "T10": ("error", "Panel keys are unique"),
    "T11": ("error", "No pipe is in the panel before its installation"),
    "T12": ("error", "The history columns agree with each other"),
    "T13": ("error", "The split follows the year"),
    "T14": ("error", "The reliable flag agrees with the disposition"),
}
ACCEPTED_MATERIALS = (
    *(code for codes in MATERIAL_GROUPS.values() for code in codes),
    "UNKNOWN",
)
EARLIEST_INSTALLATION = "DATE'1850-01-01'"
_NULL_ID = "CAST(NULL AS STRING)"


def _explode_failures(rows: DataFrame, **conditions: str) -> DataFrame:
    """Return each row once per test it fails, tagged with `test_id`."""
    failed_tests = array(
        f"IF({condition}, {literal(test_id)}, NULL)"
        for test_id, condition in conditions.items()
    )
    return rows.selectExpr(f"explode({failed_tests}) AS test_id", "*").filter(
        "test_id IS NOT NULL"
    )


def _select_failure_columns(
    failures_df: DataFrame,
    event_id: str = _NULL_ID,
    asset_id: str = _NULL_ID,
    n: str = "1L",
) -> DataFrame:
    return failures_df.selectExpr(
        "test_id", f"{event_id} AS event_id", f"{asset_id} AS asset_id", f"{n} AS n"
    )


def _key_failures(rows: DataFrame, key: str, test_id: str) -> DataFrame:
    invalid_keys_df = _explode_failures(
        aggregate(rows, [key], n="count(*)"), **{test_id: f"{key} IS NULL OR n > 1"}
    )
    return _select_failure_columns(invalid_keys_df, n="n", **{key: key})


def _break_failures(
    events_df: DataFrame, assets_df: DataFrame, now: datetime
) -> DataFrame:
    """Return failures for T06, T07 and T09. Assets are pre-aggregated so duplicate IDs cannot fan out the join."""
    join_keys = ["related_asset_id", "material_at_break"]
    material_counts_df = aggregate(
        assets_df.select("asset_id", "material").toDF(*join_keys),
        join_keys,
        _alike="count(*)",
    )
    asset_counts_df = aggregate(
        material_counts_df, ["related_asset_id"], _registered="sum(_alike)"
    )
    joined_df = lookup_join(
        lookup_join(events_df, asset_counts_df, ["related_asset_id"]),
        material_counts_df,
        join_keys,
    )
    failures_df = _explode_failures(
        derive(joined_df, _unlike="_registered - coalesce(_alike, 0)"),
        T06=f"incident_date IS NULL OR incident_date > {literal(now)}",
        T07="is_valid_break AND asset_still_exists AND _registered IS NULL",
        T09="is_valid_break AND material_at_break <> 'UNKNOWN' AND _unlike > 0",
    )
    exploded_df = derive(
        failures_df, _copy="explode(sequence(1, IF(test_id = 'T09', _unlike, 1)))"
    )
    return _select_failure_columns(exploded_df, "event_id", "related_asset_id")


def staging_failures(
    assets_df: DataFrame, events_df: DataFrame, now: datetime
) -> DataFrame:
    """Return the staged keys and records that fail T01 to T07 or T09."""
    asset_failures_df = _explode_failures(
        assets_df,
        T02=f"(install_date BETWEEN {EARLIEST_INSTALLATION} AND {literal(now.date())}) IS NOT TRUE",
        T03=f"material NOT IN ({literal_list(ACCEPTED_MATERIALS)})",
        T04="(length_m > 0) IS NOT TRUE",
    )
    return union_all(
        [
            _key_failures(assets_df, "asset_id", "T01"),
            _select_failure_columns(asset_failures_df, asset_id="asset_id"),
            _key_failures(events_df, "event_id", "T05"),
            _break_failures(events_df, assets_df, now),
        ]
    )


def row_count_failures(
    raw_and_staged: dict[str, tuple[DataFrame, DataFrame]],
) -> DataFrame:
    """Return the tables whose raw and staged row counts differ (T08)."""
    counts_df = union_all(
        rows.selectExpr(
            f"{literal(name)} AS table_name", f"{is_raw} AS is_raw", "count(*) AS n"
        )
        for name, (raw_df, staged_df) in raw_and_staged.items()
        for is_raw, rows in ((True, raw_df), (False, staged_df))
    )
    totals_df = aggregate(
        counts_df,
        ["table_name"],
        raw_rows="sum(IF(is_raw, n, 0))",
        staged_rows="sum(IF(is_raw, 0, n))",
    )
    return _explode_failures(totals_df, T08="raw_rows <> staged_rows")


def panel_failures(
    panel_df: DataFrame, dimension_df: DataFrame, timeline: Timeline = Timeline()
) -> DataFrame:
    """Return the panel keys that fail T10 to T13, or are flagged as `missing_key` or `extra_key`.

    `n` is the row count for the key. `failures` is the number of rows that violate the rule, or 1 for key-level rules.
    """
    inconsistent_history = (
        "breaks_last_3y > past_break_count OR had_prior_break <> IF(past_break_count > 0, 1, 0) "
        "OR (past_break_count = 0 AND years_since_last_break IS NOT NULL)"
    )
    actual_df = panel_df.selectExpr(
        *PANEL_KEY,
        "true AS present",
        f"{inconsistent_history} AS inconsistent",
        f"split IS DISTINCT FROM {timeline.split_sql('as_of_date')} AS misfiled",
    )
    key_stats_df = aggregate(
        actual_df.unionByName(
            expected_keys(dimension_df, timeline), allowMissingColumns=True
        ),
        PANEL_KEY,
        n="count(present)",
        expected="bool_or(present IS NULL)",
        inconsistent="count_if(inconsistent)",
        misfiled="count_if(misfiled)",
    )
    # Expected keys are dated after installation by definition, so only invalid keys need the installation date.
    invalid_keys_df = key_stats_df.filter(
        "n <> 1 OR NOT expected OR inconsistent + misfiled > 0"
    )
    install_dates_df = aggregate(
        dimension_df, ["asset_id"], installed="max(installation_date)"
    )
    failures_df = _explode_failures(
        lookup_join(
            invalid_keys_df, install_dates_df, ["asset_id"], row_id="as_of_date"
        ),
        T10="n > 1",
        T11="installed >= as_of_date",
        T12="inconsistent > 0",
        T13="misfiled > 0",
        missing_key="n = 0",
        extra_key="NOT expected",
    )
    count_expr = "CASE test_id WHEN 'T11' THEN n WHEN 'T12' THEN inconsistent WHEN 'T13' THEN misfiled ELSE 1 END"
    return failures_df.selectExpr(
        "test_id", *PANEL_KEY, "n", f"{count_expr} AS failures"
    )


def fact_failures(fact_df: DataFrame) -> DataFrame:
    """Return the break events whose `reliable_event` flag is inconsistent with their disposition (T14)."""
    failures_df = _explode_failures(
        fact_df,
        T14=f"reliable_event IS DISTINCT FROM (event_disposition = {literal(RELIABLE)})",
    )
    return _select_failure_columns(failures_df, "event_id", "related_asset_id")


def verdicts(*failure_dfs: DataFrame) -> DataFrame:
    """Aggregate failures into a PASS, WARNING or FAIL status for each test.

    Each row counts as one failure unless a `failures` column provides the count.
    """
    normalized_dfs = (
        rows if "failures" in rows.columns else derive(rows, failures="1L")
        for rows in failure_dfs
    )
    combined_df = union_all(
        rows.selectExpr("test_id", "failures AS n") for rows in normalized_dfs
    )
    severities = [(test_id, severity) for test_id, (severity, _) in TESTS.items()]
    tests_df = literal_table(
        combined_df.sparkSession, severities, "test_id string, severity string"
    )
    counts_df = fill_missing_groups(
        tests_df,
        aggregate(combined_df, ["test_id"], failing_rows="sum(n)"),
        ["failing_rows"],
    )
    return derive(
        counts_df,
        status=case_when(
            {"PASS": "failing_rows = 0", "WARNING": "severity = 'warn'"}, "FAIL"
        ),
    )
