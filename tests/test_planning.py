"""Tests for the repair policy, rule-based score and planner views."""

import math

import pytest

from mainstay.errors import InputError
from mainstay.operators import planner
from mainstay.operators.frames import literal_table
from mainstay.operators.rule_score import POINT_INPUTS, PointScales
from mainstay.plans.network import Network
from mainstay.queries import rules
from tests.support import data_dir, roc_auc, values

RISK_SCHEMA = "asset_id string, criticality double, risk_12m double, risk_24m double, risk_36m double"


def scored_network(spark, num_rows, score_expr="double(id)"):
    return spark.range(num_rows).selectExpr(
        "string(id) AS asset_id", f"{score_expr} AS priority_score", "0D AS risk_12m"
    )


def test_risk_histogram_assigns_boundary_values_to_upper_bin(spark):
    risks_df = literal_table(
        spark, [(None,), (0.001,), (0.0999,), (0.25,), (1.0,)], "risk_12m double"
    )
    assert values(planner.risk_histogram(risks_df), "pipes", by="bin_order") == [
        1,
        1,
        0,
        1,
        0,
        2,
    ]


def test_rule_score_sums_points_reports_top_drivers_and_matches_backtest(spark):
    input_dir = data_dir("sf0.01")
    panel_df = Network.open(spark, input_dir).panel.drop("break_next_12m")
    pdf = (
        rules.rule_based_score(spark, input_dir)
        .join(panel_df, ["asset_id", "as_of_date"])
        .toPandas()
    )
    points = pdf[list(POINT_INPUTS)].rename(columns=POINT_INPUTS)
    assert points.sum(axis=1).eq(pdf.risk_score).all() and points.ge(0).all(axis=None)
    expected_drivers = [
        sorted(record, key=record.get, reverse=True)[:3]
        for record in points.to_dict("records")
    ]
    assert (
        pdf[["driver_1", "driver_2", "driver_3"]].to_numpy().tolist()
        == expected_drivers
    )
    for name in ("past_break_count", "age_years", "length_m"):
        assert points[name].groupby(pdf[name]).max().is_monotonic_increasing
    sorted_pdf = pdf.sort_values(["risk_score", "asset_id"], ascending=[False, True])
    assert sorted_pdf.annual_rank.eq(
        sorted_pdf.groupby("as_of_date").cumcount() + 1
    ).all()
    assert roc_auc(pdf.risk_score, pdf.break_next_12m) > roc_auc(
        pdf.past_break_count, pdf.break_next_12m
    )

    for result in rules.rule_score_backtest(spark, input_dir).collect():
        labels = sorted_pdf[
            sorted_pdf.as_of_date.dt.year == result.snapshot_year
        ].break_next_12m
        assert result.inspected_top_5pct == math.ceil(len(labels) / 20)
        assert (
            result.recall_top_10pct
            == labels.head(math.ceil(len(labels) / 10)).sum() / labels.sum()
        )


@pytest.mark.parametrize(
    "scale", [{"age_years": ((10, 5), (20, 2))}, {"material": {"CI": -1}}]
)
def test_rejects_invalid_point_scales(scale):
    with pytest.raises(InputError):
        PointScales(**scale)
