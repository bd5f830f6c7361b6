"""Tests for the time window boundaries used to compute features and labels."""

from datetime import datetime

import pytest

from mainstay.errors import InputError
from mainstay.operators import panel
from mainstay.operators.frames import derive
from mainstay.schemas import PANEL_COLUMNS, TARGET
from mainstay.timeline import Timeline
from tests.support import assert_same_rows, make_network, pipe, report, values

SECONDS_PER_YEAR = 365.2425 * 86_400


def make_single_pipe_network(
    spark, *break_times, installed="2010-01-01", **timeline_kwargs
):
    reports = [
        report(str(i), "p", break_time) for i, break_time in enumerate(break_times)
    ]
    return make_network(
        spark, [pipe("p", installed)], reports, Timeline(**timeline_kwargs)
    )


def collect_by_year(df):
    return {row.as_of_date.year: row for row in df.collect()}


def test_as_of_date_is_inclusive_for_labels_and_exclusive_for_history(spark):
    rows_by_year = collect_by_year(
        make_single_pipe_network(spark, "2025-01-01", "2019-12-31 23:59:59").panel
    )
    assert [rows_by_year[year].break_next_12m for year in (2019, 2020, 2024, 2025)] == [
        1,
        0,
        0,
        1,
    ]
    assert [rows_by_year[year].past_break_count for year in (2019, 2020, 2025)] == [
        0,
        1,
        1,
    ]
    assert rows_by_year[2020].years_since_last_break == 1 / SECONDS_PER_YEAR


def test_lookback_window_start_is_inclusive(spark):
    row = collect_by_year(
        make_single_pipe_network(
            spark,
            "2019-12-31 23:59:59",
            "2020-01-01",
            "2022-12-31 23:59:59",
            "2023-01-01",
        ).panel
    )[2023]
    assert (row.past_break_count, row.breaks_last_3y) == (3, 2)


def test_durations_in_years_use_exact_elapsed_time(spark):
    row = collect_by_year(
        make_single_pipe_network(
            spark, "2020-02-29", "2020-02-29", installed="2016-01-01"
        ).panel
    )[2021]
    assert row.age_years == 1_827 * 86_400 / SECONDS_PER_YEAR
    assert row.years_since_last_break == 307 * 86_400 / SECONDS_PER_YEAR
    assert row.past_break_count == 2


def test_pipe_is_included_strictly_after_installation_with_empty_history(spark):
    rows_by_year = collect_by_year(
        make_single_pipe_network(spark, installed="2020-01-01").panel
    )
    assert [rows_by_year[year].split for year in sorted(rows_by_year)] == [
        "train",
        "validation",
        "validation",
        "test",
        "test",
    ]
    assert rows_by_year[2021][7:12] == (0, 0, None, 0, 0)


def test_future_break_does_not_leak_into_features(spark):
    before_df = make_single_pipe_network(spark, "2018-03-01").panel
    after_df = make_single_pipe_network(spark, "2018-03-01", "2025-06-01").panel
    assert_same_rows(before_df.drop(TARGET), after_df.drop(TARGET))


def test_excludes_year_when_label_window_exceeds_cutoff(spark):
    network = make_single_pipe_network(
        spark, "2020-01-05", years=(2025,), cutoff=datetime(2025, 12, 31, 23, 59, 59)
    )
    assert network.panel.count() == 0
    assert tuple(network.panel.columns) == PANEL_COLUMNS
    assert panel.annual_summary(network.panel, network.timeline).collect() == [
        (2025, "test", 0, 0, None)
    ]


def test_rejects_invalid_timelines_and_scoring_dates_after_cutoff():
    with pytest.raises(InputError, match="repeated"):
        Timeline(years=(2020, 2020))
    with pytest.raises(InputError, match="must follow"):
        Timeline(last_train_year=2023)
    with pytest.raises(InputError, match="after the cutoff"):
        Timeline().scoring_date(datetime(2026, 1, 2))


def test_snapshot_supports_arbitrary_timestamps(spark):
    network = make_single_pipe_network(
        spark, "2021-06-15 11:59:59", "2021-06-15 12:00", "2024-06-15 12:00"
    )
    row = network.snapshot(scoring_date=datetime(2024, 6, 15, 12)).first()
    assert (row.past_break_count, row.breaks_last_3y, row.criticality) == (2, 1, 5)


def test_survival_labels_are_censored_at_the_cutoff(spark):
    rows_by_year = collect_by_year(
        panel.with_label_bounds(
            make_single_pipe_network(spark, "2020-01-01", "2026-01-01").survival_panel
        )
    )
    assert (rows_by_year[2019].duration_days, rows_by_year[2019].label_upper_bound) == (
        365,
        365,
    )
    assert (
        rows_by_year[2020].event_at_reference_time,
        rows_by_year[2020].duration_days,
    ) == (True, 1 / 1_440)
    assert (rows_by_year[2025].next_break_date, rows_by_year[2025].duration_days) == (
        None,
        365,
    )
    assert rows_by_year[2025].label_upper_bound == float("inf")


def test_incomplete_horizon_is_unknown_despite_observed_break(spark):
    network = make_single_pipe_network(spark, "2025-06-01", years=(2025,))
    outcomes_df = panel.horizon_outcomes(
        network.survival_panel, network.timeline.cutoff
    )
    assert values(outcomes_df, "broke", "known", by="horizon_months") == [
        (1, True),
        (1, False),
        (1, False),
    ]


@pytest.mark.parametrize(
    "damage, complaint",
    [
        ({"asset_id": "string(NULL)"}, "null keys"),
        ({"as_of_date": "TIMESTAMP_NTZ'2020-01-01'"}, "repeated keys"),
        ({"as_of_date": "as_of_date + INTERVAL 1 YEAR"}, "not before the cutoff"),
    ],
)
def test_survival_labelling_rejects_invalid_panel(spark, damage, complaint):
    with pytest.raises(InputError, match=complaint):
        panel.require_labelable(
            derive(make_single_pipe_network(spark).panel, **damage), Timeline.cutoff
        )
