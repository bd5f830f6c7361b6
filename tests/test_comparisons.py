"""Tests for ranking comparisons, planner views and forecasts, using synthetic rows with hand-computed ranks."""

import math
from datetime import datetime
from statistics import NormalDist

import pytest

from mainstay.errors import InputError
from mainstay.models.bundle import SurvivalModel, save_model
from mainstay.models.calibration import Calibrator
from mainstay.models.encoding import INTERCEPT, Feature
from mainstay.models.forecast import break_forecast
from mainstay.models.trees import Forest, Node
from mainstay.operators import agreement, planner
from mainstay.operators.frames import derive, literal_table
from mainstay.plans.outputs import Output, Results
from mainstay.plans.priority_history import PriorityHistory
from mainstay.plans.ranking_contest import compare_rankings
from mainstay.queries import evaluation, planning, rules
from mainstay.sources.storage import checkpoint
from tests.support import data_dir, make_network, pipe, report, values

CUTOFF = datetime(2026, 1, 1)


def make_stump(
    feature_name: str, threshold: float, left: float, right: float, gain: float
) -> dict:
    leaves = {
        side: Node(True, leaf_value=value, cover=1.0)
        for side, value in zip("LR", (left, right))
    }
    return {"": Node(False, feature_name, threshold, cover=2.0, gain=gain), **leaves}


# Median survival time is 365 days for a pipe with a prior break and 365 * e^2 days for a pipe without one.
MODEL = SurvivalModel(
    Forest(
        [
            INTERCEPT,
            *(
                Feature(name, name, "number")
                for name in ("past_break_count", "age_years")
            ),
        ],
        [
            make_stump(
                "past_break_count", 0.5, math.log(365) + 2, math.log(365), gain=6.0
            ),
            make_stump("past_break_count", 9.0, 0.0, 0.0, gain=2.0),
        ],
    ),
    dict.fromkeys((12, 24, 36), Calibrator(1.0, 0.0)),
)


@pytest.fixture(scope="module")
def network(spark):
    """Twenty pipes plus one installed in 2025. Pipe 05 broke in 2012, 07 in 2025 and 19 on the cutoff date."""
    pipes = [
        pipe(f"{n:02}", criticality="9" if n == 7 else "5", condition_score=str(20 - n))
        for n in range(20)
    ]
    reports = [
        report("a", "05", "2012-01-01"),
        report("b", "07", "2025-01-01"),
        report("c", "19", "2026-01-01"),
    ]
    return make_network(
        spark, [*pipes, pipe("new", "2025-06-01", material=None)], reports
    )


@pytest.fixture
def paired(spark):
    rows = [
        ("a", 1, 0.8, 1, 0.6, 2),
        ("b", 0, 0.6, 2, 0.4, 3),
        ("c", 1, 0.4, 3, 0.8, 1),
        ("d", 0, 0.2, 4, 0.2, 4),
    ]
    score_schema = (
        "model_score double, annual_rank long, risk_12m double, risk_rank long"
    )
    df = literal_table(
        spark, rows, f"asset_id string, break_next_12m int, {score_schema}"
    )
    return derive(
        df,
        as_of_date="TIMESTAMP_NTZ'2024-01-01'",
        annual_asset_count="4L",
        split="'test'",
    )


def test_rankings_are_compared_per_year_against_first_ranking(paired, tmp_path):
    yearly_df = derive(
        paired, as_of_date="explode(array(as_of_date, as_of_date + INTERVAL 1 YEAR))"
    )
    rank_exprs = {
        "rule": "annual_rank",
        "better": "risk_rank",
        "worse": "5 - risk_rank",
    }
    rankings = {
        name: derive(yearly_df, annual_rank=rank_expr)
        for name, rank_expr in rank_exprs.items()
    }
    comparison_df = compare_rankings(rankings, str(tmp_path), (25, 26))
    assert sorted(comparison_df.collect())[:3] == [
        ("test", 25, 8, 4, 2, 2, 2, 0, 0.5, 0.5, 0, False, False),
        ("test", 26, 8, 4, 4, 2, 4, 0, 0.5, 1, 0, True, False),
        ("validation", 25, 0, 0, 0, 0, 0, 0, 0, 0, 0, False, False),
    ]
    for mismatched_df in (yearly_df.limit(7), derive(yearly_df, break_next_12m="0")):
        with pytest.raises(InputError, match="rankings differ"):
            compare_rankings({"rule": yearly_df, "other": mismatched_df}, str(tmp_path))


def test_ranking_comparison_matches_individual_reports_on_sample_data(spark):
    input_dir = data_dir("sf0.001")
    actual = (
        evaluation.ranking_comparison(spark, input_dir)
        .filter("split = 'test' AND budget_pct = 5")
        .first()
    )
    rule_df = (
        rules.rule_score_backtest(spark, input_dir)
        .filter("snapshot_year > 2023")
        .selectExpr("sum(hits_top_5pct)")
    )
    predicate = (
        "split = 'test' AND period = 'all' AND budget_pct = 5 AND horizon_months = 12"
    )
    model_hits = values(
        evaluation.inspection_budget(spark, input_dir).filter(predicate),
        "hits",
        by="model",
    )
    assert [actual.rule_hits, actual.baseline_hits, actual.survival_hits] == [
        *rule_df.first(),
        *model_hits,
    ]


def test_budget_overlap_and_metric_comparison_of_two_models(paired):
    assert agreement.budget_overlap(paired, [50]).first() == (
        50,
        2,
        1,
        2,
        1,
        1,
        3,
        1 / 3,
        0,
        1,
    )
    metrics = {
        row.metric: row[1:5] for row in agreement.metric_comparison(paired).collect()
    }
    assert metrics["roc_auc"] == pytest.approx((0.75, 1, 0.25, 1 / 3))
    assert metrics["brier_score"] == pytest.approx((0.2, 0.1, -0.1, 0.5))


def test_calibration_curve_assigns_boundary_score_to_upper_bin(spark):
    df = literal_table(
        spark, [(0.0, 0), (0.25, 0), (0.75, 1), (0.2499, 1)], "score double, broke int"
    )
    assert sorted(planner.calibration_curve(df, "score", "broke", []).collect()) == [
        (1, "<0.1%", 1, 0, 0, 0),
        (5, "10%-25%", 1, 1, 0.2499, 1),
        (6, ">=25%", 2, 1, 0.5, 0.5),
    ]


def test_forecast_sums_risks_for_custom_horizon_and_scale(network):
    def expected_breaks(days: int, unbroken_count: int, broken_count: int) -> float:
        unbroken_risk, broken_risk = (
            NormalDist(math.log(365) + offset, 2).cdf(math.log(days))
            for offset in (2, 0)
        )
        return unbroken_count * unbroken_risk + broken_count * broken_risk

    forecast_df = break_forecast(
        network.snapshot(), MODEL, ["material"], [12, 6], scale=2
    ).orderBy(1, 2)
    assert list(map(tuple, forecast_df.collect())) == [
        pytest.approx((None, 6, 1, expected_breaks(181, 1, 0), None)),
        pytest.approx(
            (None, 12, 1, expected_breaks(365, 1, 0), expected_breaks(365, 1, 0))
        ),
        pytest.approx(("CI", 6, 20, expected_breaks(181, 18, 2), None)),
        pytest.approx(
            ("CI", 12, 20, expected_breaks(365, 18, 2), expected_breaks(365, 18, 2))
        ),
    ]
    with pytest.raises(InputError, match="scale must be positive"):
        break_forecast(network.snapshot(), MODEL, scale=0)


def test_forecast_and_history_match_priority_list_on_sample_data(spark):
    input_dir = data_dir("sf0.001")
    priorities_df = planning.score_and_prioritize(spark, input_dir)
    forecast_df = planning.zone_break_forecast(spark, input_dir).filter(
        "horizon_months = 24"
    )
    totals = forecast_df.selectExpr(
        "sum(pipes)", "sum(calibrated_expected_pipes)"
    ).first()
    assert tuple(totals) == pytest.approx(
        tuple(priorities_df.selectExpr("count(*)", "sum(risk_24m)").first())
    )
    changes_df = planning.priority_history_refresh(spark, input_dir)
    assert values(changes_df, "asset_id", by="priority_rank") == values(
        priorities_df, "asset_id", by="priority_rank"
    )


def test_priority_history_compares_with_latest_completed_earlier_snapshot(
    spark, network, tmp_path
):
    save_model(spark, bundle_path := f"{tmp_path}/bundle", MODEL)
    history = PriorityHistory(network.assets, network.breaks, f"{tmp_path}/history")
    assert history.add(bundle_path, CUTOFF).select(
        "band_change", "new_breaks"
    ).distinct().collect() == [("new", 0)]
    history.add(bundle_path, datetime(2025, 1, 1), drivers=5)
    Output(spark, f"{history.folder}/scored-20250701T000000.000000", "priorities")
    changes_df = history.add(bundle_path, CUTOFF).filter(
        "band_change <> 'unchanged' OR new_breaks > 0"
    )
    columns = (
        "asset_id",
        "previous_priority_rank",
        "priority_rank",
        "band_change",
        "new_breaks",
    )
    assert values(changes_df, *columns, by="asset_id") == [
        ("05", 1, 2, "lowered", 0),
        ("07", 2, 1, "raised", 1),
        ("new", None, 21, "new", 0),
    ]
    assert (
        Results.open(spark, f"{history.folder}/scored-20250101T000000.000000")
        .table("drivers")
        .count()
        == 100
    )
    with pytest.raises(InputError, match="after the cutoff"):
        history.add(bundle_path, datetime(2026, 1, 2))
