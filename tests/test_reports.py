"""Tests for staging, audits, profiles and usage reports, using small synthetic inputs with hand-computed results."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.types import StructType

from mainstay.operators import curated, ledger, panel, usage
from mainstay.operators.frames import derive, literal_table
from mainstay.plans.dataset import extract_exceptions
from mainstay.schemas import TABLE_SCHEMAS
from tests.support import format_source_timestamp, make_network, pipe, report, values

NOW = datetime(2026, 9, 30, 18)


@pytest.fixture(scope="module")
def network(spark):
    pipes = [
        pipe("p", "2010-01-15 12:00", material=" ci "),
        pipe("q", material="PVCO", pipe_size="0", criticality="-1", length_m="-2"),
        pipe("twice", material="XXX", pipe_size=None),
        pipe("twice", material="CLAY", condition_score="-1"),
        pipe(" ", installation_date="13/1/2010 1:00:00 AM"),
    ]
    reports = [
        report("a", "p", "2022-01-01", asset_size_reported="100"),
        report(
            "b",
            "p",
            "2024-02-20 08:00",
            asset_size_reported="10",
            update_date=format_source_timestamp("2024-02-19"),
        ),
        report(
            "c",
            "p",
            "2024-02-20 09:00",
            update_date=format_source_timestamp("2024-02-20"),
        ),
        report("early", "p", "2010-01-15 06:00"),
        report("d", "0"),
        report("e", "twice"),
        report(None, "q"),
        report(
            "f",
            None,
            asset_type="SERVICE",
            update_date=format_source_timestamp("2001-01-01"),
        ),
    ]
    return make_network(spark, pipes, reports)


def collect_nonzero_counts(counts_df) -> dict:
    return {name: n for name, n in counts_df.collect() if n}


def usage_report(spark, view, *records: dict) -> list[tuple]:
    schema = StructType.fromDDL(TABLE_SCHEMAS[view.log])
    log_df = literal_table(
        spark, [list(map(record.get, schema.names)) for record in records], schema
    )
    return list(map(tuple, view.over(log_df, NOW).collect()))


def test_staging_nulls_sentinel_values_preserves_invalid_lengths_and_groups_materials(
    network,
):
    cols = (
        "material",
        "material_group",
        "pipe_size_mm",
        "length_m",
        "dq_criticality_unknown",
        "install_date",
    )
    assert values(network.staged_assets, *cols)[:4] == [
        ("CI", "CAST IRON", 100, 50, False, date(2010, 1, 15)),
        ("PVCO", "PVC", None, -2, True, date(2010, 1, 1)),
        ("UNKNOWN", "UNKNOWN", None, 50, False, date(2010, 1, 1)),
        ("CLAY", "UNKNOWN", 100, 50, False, date(2010, 1, 1)),
    ]


def test_exception_extracts_contain_full_source_records(spark, network, tmp_path):
    index_df = extract_exceptions(network, str(tmp_path))
    assert values(index_df, "record_id", by="extract_name source_object_id") == [
        "early",
        "q",
        "b",
        "c",
        "d",
        "f",
    ]
    assert (
        spark.read.csv(f"{tmp_path}/invalid_pipe_size.csv", header=True)
        .first()
        .raw__pipe_size
        == "0"
    )


def test_issue_summary_aggregates_by_rule_and_field(network):
    summary_df = ledger.issue_summary(
        ledger.asset_issues(network.audited_assets)
    ).filter("severity = 'error'")
    assert values(
        summary_df, "issue_code", "field", "affected_records", by="issue_code"
    ) == [
        ("date_parse_failed", "installation_date", 1),
        ("duplicate_primary_key", "asset_id", 2),
        ("missing_primary_key", "asset_id", 1),
    ]


def test_curated_history_and_aggregates_include_break_on_installation_date(network):
    assert values(
        curated.break_history(network.fact), "event_id", by="recency_rank"
    ) == ["c", "b", "a", "early"]
    snapshot_df, outcomes_df = network.snapshot_and_outcomes()
    assert (
        values(snapshot_df, "past_break_count", by="asset_id"),
        outcomes_df.count(),
    ) == ([3, 0], 4)
    rates = sorted(
        curated.material_break_rates(
            network.dimension, network.curated_breaks
        ).collect()
    )
    assert rates == [("CAST IRON", 1, 4, 1, 1, 1, 1), ("PVC", 1, 0, 0, 0, 0, None)]
    monthly_counts = sorted(
        curated.seasonal_break_counts(network.curated_breaks).collect()
    )
    assert (
        monthly_counts[:3] == [(1, 2, 1, 0.5), (2, 2, 1, 0.5), (3, 0, 0, 0)]
        and len(monthly_counts) == 12
    )


def test_label_leakage_counts_labels_from_later_splits(network):
    cols = ("row_count", "labels_in_validation", "labels_in_test", "leaked_share")
    leakage = values(
        panel.label_leakage(network.survival_panel), *cols, by="snapshot_year"
    )
    assert leakage == [(2, 1, 0, 1)] * 7 + [(2, 1, 0, 0), (2, 0, 1, 1)]


@pytest.mark.parametrize(
    ("damage", "complaint"),
    [
        (lambda pipes, breaks: (pipes.union(pipes), breaks), "unique asset_id"),
        (
            lambda pipes, breaks: (
                derive(pipes, asset_id="nullif(asset_id, 'q')"),
                breaks,
            ),
            "asset_id; see null",
        ),
        (lambda pipes, breaks: (pipes, breaks.union(breaks)), "unique event_id"),
        (
            lambda pipes, breaks: (
                pipes,
                derive(breaks, incident_date="nullif(incident_date, incident_date)"),
            ),
            "dated",
        ),
    ],
)
def test_feature_panel_rejects_duplicate_keys_null_keys_and_null_dates(
    network, damage, complaint
):
    with pytest.raises(SparkRuntimeException, match=complaint):
        panel.feature_panel(*damage(network.assets, network.breaks)).collect()


def test_daily_credits_start_at_midnight_thirty_days_ago_and_round_half_up(spark):
    start_times = (
        datetime(2026, 8, 30, 23, 59),
        datetime(2026, 8, 31),
        datetime(2026, 8, 31, 23),
    )
    charges = [
        {"start_time": ts, "credits_used": Decimal("1.000025")} for ts in start_times
    ]
    expected = (date(2026, 8, 31), None, None, None, Decimal("2.0001"))
    assert usage_report(spark, usage.WAREHOUSE_CREDITS_DAILY, *charges) == [expected]
    tagged_times = zip(start_times, ("", "", None))
    queries = [
        {"start_time": ts, "query_tag": tag, "credits_attributed_compute": 2}
        for ts, tag in tagged_times
    ]
    assert usage_report(spark, usage.CREDITS_BY_TAG, *queries) == [
        (date(2026, 8, 31), "untagged", None, 2, 4)
    ]


def test_service_credits_and_summary_use_same_date_range(spark):
    rows = [
        (date(2026, 8, 30), "AI_SERVICES", 100),
        (date(2026, 8, 31), "AI_SERVICES", 3),
        (NOW.date(), "OTHER", 4),
    ]
    charges = [
        dict(
            zip(("usage_date", "service_type", "credits_used"), row), credits_billed=-1
        )
        for row in rows
    ]
    assert sorted(usage_report(spark, usage.SERVICE_CREDITS_DAILY, *charges)) == [
        (*row, -1) for row in rows[1:]
    ]
    assert usage_report(spark, usage.CREDIT_SUMMARY, *charges) == [(7, 3, 4)]


def test_slow_queries_and_failed_tasks_use_exact_seven_day_lookback(spark):
    window_start = datetime(2026, 9, 23, 18)
    before_window = datetime(2026, 9, 23, 17, 59, 59)
    base_query = {
        "warehouse_name": "W",
        "start_time": window_start,
        "total_elapsed_time": 1_250,
        "bytes_scanned": 3 << 29,
    }
    queries = [
        base_query | {"query_id": f"{i:02}", "query_text": "😀" * 300}
        for i in range(60)
    ]
    slow_query = base_query | {"total_elapsed_time": 9_000}
    queries += [
        slow_query | {"start_time": before_window},
        slow_query | {"warehouse_name": None},
    ]
    slowest_queries = usage_report(spark, usage.SLOWEST_QUERIES, *queries)
    assert [row[0] for row in slowest_queries] == [f"{i:02}" for i in range(50)]
    assert slowest_queries[0][5:8] == ("😀" * 200, Decimal("1.3"), 1.5)
    runs = [
        ("FAILED", window_start),
        ("FAILED", before_window),
        ("failed", NOW),
        ("FAILED_AND_SUSPENDED", NOW),
    ]
    tasks = [{"task_state": state, "scheduled_time": ts} for state, ts in runs]
    failed_tasks = usage_report(spark, usage.TASK_FAILURES, *tasks)
    assert [(row[3], row[5]) for row in failed_tasks] == runs[:1]
