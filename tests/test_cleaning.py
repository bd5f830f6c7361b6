"""Tests for standardisation, matching and the issue ledger. All records are synthetic, some deliberately corrupt."""

from datetime import date, datetime
from decimal import Decimal

from mainstay.operators import ledger
from mainstay.operators.matching import DISPOSITIONS, same_day_groups
from mainstay.operators.staging import staging_summary
from tests.support import make_network, pipe, report, values


def get_issues(network):
    return ledger.asset_issues(network.audited_assets).unionByName(
        ledger.event_issues(network.audited_events)
    )


def test_nulls_sentinels_but_preserves_row_and_raw_values(spark):
    sentinel_pipe = pipe(
        "a",
        pipe_size=" 0",
        length_m="-3",
        criticality="-1",
        condition_score="-1.0",
        material="n/a",
    )
    assets_df = make_network(
        spark, [sentinel_pipe, pipe("b", criticality="-2", material=" pvc ")]
    ).audited_assets
    attribute_cols = (
        "pipe_size",
        "length_m",
        "criticality",
        "condition_score",
        "material",
    )
    assert values(assets_df, *attribute_cols) == [
        (None,) * 5,
        (100, 50, -2, None, "PVC"),
    ]
    audit_cols = ("raw__pipe_size", "invalid_pipe_size", "model_asset_eligible")
    assert values(assets_df, *audit_cols) == [(" 0", True, True), ("100", False, True)]


def test_flags_all_rows_with_duplicate_or_missing_primary_key(spark):
    assets_df = make_network(
        spark, map(pipe, ["7", " 7\t", "07", "7.0", None, " "])
    ).assets
    assert values(assets_df, "invalid_primary_key") == [
        True,
        True,
        False,
        False,
        True,
        True,
    ]


def test_assigns_first_matching_disposition_to_each_break(spark):
    pipes = [
        pipe("p"),
        pipe("twice"),
        pipe("twice"),
        pipe("undated", installation_date="2/30/2010 12:00:00 AM"),
    ]
    reports = [
        report("same", "nowhere", asset_type=None, break_status="CANCELLED"),
        report("b", "p", break_status=None),
        report("same", "nowhere", incident_date="never"),
        report("d", "twice", incident_date="never"),
        report("e", "twice"),
        report("f", None),
        report("g", "undated"),
        report("h", "p", "2009-12-31 23:59:59"),
        report("i", " p ", "2010-01-01", asset_type="main"),
    ]
    matched_df = make_network(spark, pipes, reports).matched()
    assert values(matched_df, "event_disposition") == list(DISPOSITIONS)
    assert values(matched_df, "reliable_event") == [False] * 8 + [True]
    assert set(
        values(
            matched_df,
            "int(matched_asset) + int(ambiguous_asset) + int(unmatched_asset)",
        )
    ) == {1}


def test_row_id_is_not_a_join_key_and_placeholder_id_can_match(spark):
    matched_df = make_network(
        spark, [pipe("0")], [report("a", "1"), report("b", "0")]
    ).matched()
    assert values(matched_df, "matched_asset", "placeholder_related_asset_id") == [
        (False, False),
        (True, True),
    ]


def test_curated_disposition_differs_only_on_installation_day(spark):
    network = make_network(
        spark, [pipe("p", "2010-05-05 14:00")], [report("a", "p", "2010-05-05 09:00")]
    )
    assert values(network.matched(), "event_disposition") == ["event_before_install"]
    assert values(network.fact, "event_disposition") == ["reliable_event"]
    assert values(network.dimension, "installation_date") == [datetime(2010, 5, 5)]


def test_same_day_counts_use_distinct_event_ids(spark):
    reports = [
        report("a", "p", "2020-06-01 00:00"),
        report("a", "p", "2020-06-01 01:00"),
        report("b", "p", "2020-06-01 23:59", break_status="CANCELLED"),
        report(None, "p"),
        report("c", "p", "2020-06-02"),
        report(None, "p", "2020-06-03"),
        report("d", None),
        report("e", None),
    ]
    network = make_network(spark, [pipe("p")], reports)
    assert values(network.audited_events, "same_pipe_day_event_count") == [
        2,
        2,
        2,
        2,
        1,
        0,
        0,
        0,
    ]
    assert values(network.audited_events, "eligible_same_pipe_day_event_count") == [
        1,
        1,
        0,
        1,
        1,
        0,
        0,
        0,
    ]
    assert same_day_groups(network.matched()).collect() == [
        ("all", "p", date(2020, 6, 1), 2, 4, ["a", "b"])
    ]


def test_ledger_covers_all_issue_types_with_sequential_ids(spark):
    early_ts = "1/1/2000 1:00:00 AM"
    pipes = [
        pipe(
            "p",
            pipe_size="0",
            length_m="0",
            criticality="-1",
            material=" xxx",
            lined="YES",
        ),
        pipe(None, installation_date="soon", pipe_size="150mm"),
        pipe("twice", lined="yes"),
        pipe("twice"),
    ]
    reports = [
        report(
            "a",
            "p",
            "2005-01-01",
            asset_size_reported="15",
            normal_service_date=early_ts,
            status_updated_date=early_ts,
        ),
        report("b", "p", "2005-01-01"),
        report("c", "0"),
        report("d", "twice"),
    ]
    issues = (
        ledger.issue_ledger(get_issues(make_network(spark, pipes, reports)))
        .orderBy("issue_id")
        .collect()
    )
    assert {issue.issue_code for issue in issues} == set(ledger.ISSUE_TYPES)
    assert [issue.issue_id for issue in issues] == [
        f"DQ{i:06}" for i in range(1, len(issues) + 1)
    ]
    assert [(issue.issue_code, issue.raw_value) for issue in issues[:5]] == [
        ("default_minus_one", "-1"),
        ("invalid_length", "0"),
        ("invalid_pipe_size", "0"),
        ("lined_date_missing", ""),
        ("unknown_material", " xxx"),
    ]


def test_pct_valid_rounds_half_up_and_is_null_without_breaks(spark):
    def get_pct_valid(reports):
        network = make_network(spark, [pipe("p")], reports)
        return (
            staging_summary(network.staged_assets, network.staged_events)
            .first()
            .pct_valid
        )

    assert get_pct_valid([report("a", "p"), *[report("b", "0")] * 15]) == Decimal("6.3")
    assert get_pct_valid([]) is None
