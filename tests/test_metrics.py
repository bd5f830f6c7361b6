"""Tests for evaluation metrics against brute-force pairwise reference implementations."""

from datetime import datetime

import numpy as np
import pandas as pd
import pytest
from hypothesis import settings

from mainstay.errors import InputError
from mainstay.operators import agreement, budgets
from mainstay.operators.frames import derive, literal_table
from mainstay.operators.monitoring import approx_ranking_metrics
from mainstay.plans.network import Network
from mainstay.queries import profiles
from tests.support import average_precision, data_dir, roc_auc, values

SCORED_SCHEMA = (
    "asset_id string, as_of_date timestamp_ntz, break_next_12m int, model_score double"
)


def brute_force_pair_counts(durations, predictions, observed):
    counts = np.zeros(3, int)
    for event_duration, event_prediction in zip(
        durations[observed], predictions[observed]
    ):
        comparable = predictions[durations > event_duration]
        counts += (
            len(comparable),
            (comparable > event_prediction).sum(),
            (comparable == event_prediction).sum(),
        )
    return tuple(counts)


def brute_force_concordance(pdf):
    columns = (
        pdf[name].to_numpy()
        for name in ("duration_days", "predicted_median_days", "event_observed")
    )
    comparable, concordant, tied = brute_force_pair_counts(*columns)
    return (concordant + tied / 2) / comparable if comparable else None


def test_budgets_are_applied_per_year_then_aggregated(spark):
    rows = [
        (
            str(rank),
            datetime(year, 1, 1),
            int(rank == 0 and year != 2023),
            max_score - rank / 1_000,
        )
        for year, max_score in ((2023, 0.5), (2024, 0.9), (2025, 0.2))
        for rank in range(100)
    ]
    yield_df = budgets.budget_yield(
        literal_table(spark, rows, SCORED_SCHEMA),
        "model_score",
        "break_next_12m",
        [],
        [1, 7],
    )
    actual = {row[:2]: row[2:] for row in yield_df.collect()}
    assert actual["all", 1] == (3, 2, 2, 2 / 3, 1.0, pytest.approx(100))
    assert actual["2023", 7] == (7, 0, 0, 0.0, 0.0, None)


def test_score_ties_are_broken_lexicographically_by_asset_id(spark):
    df = literal_table(
        spark,
        [
            (asset_id, datetime(2024, 1, 1), 0, 0.5)
            for asset_id in ("9", "10", "é", "Z")
        ],
        SCORED_SCHEMA,
    )
    ranked_df = budgets.prediction_table(df, [0.5])
    assert values(ranked_df, "asset_id", by="annual_rank") == ["10", "9", "Z", "é"]
    assert values(ranked_df, "is_top_0_5pct", by="annual_rank") == [
        True,
        False,
        False,
        False,
    ]


@pytest.mark.parametrize("pcts", [[], [0], [100], [5, 5]])
def test_invalid_budgets_are_rejected(pcts):
    with pytest.raises(InputError):
        budgets.require_valid_budgets(pcts)


@pytest.fixture
def two_models(spark):
    rows = [(asset_id, datetime(2024, 1, 1), 0, 0.5) for asset_id in "abc"]
    baseline_df = budgets.prediction_table(literal_table(spark, rows, SCORED_SCHEMA))
    null_date = "CAST(NULL AS TIMESTAMP_NTZ)"
    return baseline_df, derive(
        baseline_df,
        risk_12m="0.25D",
        risk_rank="4 - annual_rank",
        next_break_date=null_date,
    )


def test_score_correlation_is_null_for_constant_scores(two_models):
    paired_df = agreement.require_aligned(agreement.pair_predictions(*two_models))
    assert agreement.model_agreement(paired_df).first() == (
        3,
        0,
        pytest.approx(-1),
        None,
        0.25,
    )


@pytest.mark.parametrize(
    "damage, complaint",
    [
        (lambda df: df.where("asset_id <> 'a'"), "1 keys"),
        (lambda df: df.union(df), "3 keys"),
        (lambda df: derive(df, next_break_date="as_of_date"), "labels"),
        (lambda df: derive(df, annual_asset_count="4"), "cohort sizes"),
    ],
)
def test_misaligned_predictions_are_rejected(two_models, damage, complaint):
    baseline_df, survival_df = two_models
    with pytest.raises(InputError, match=complaint):
        agreement.require_aligned(
            agreement.pair_predictions(baseline_df, damage(survival_df))
        )


def assert_estimates_within_tolerance(estimates, pdf):
    assert len(estimates) == pdf.as_of_date.nunique()
    for estimate in estimates:
        year_pdf = pdf[pdf.as_of_date.dt.year == estimate.snapshot_year]
        scores = year_pdf.risk_12m.to_numpy()
        labels = year_pdf.break_next_12m.to_numpy()
        assert (estimate.sample_count, estimate.positive_count) == (
            len(year_pdf),
            labels.sum(),
        )
        expected = [
            roc_auc(scores, labels),
            average_precision(scores, labels),
            brute_force_concordance(year_pdf),
        ]
        assert [estimate.roc_auc, estimate.pr_auc, estimate.c_index] == pytest.approx(
            expected, abs=0.005
        )


def test_approx_metrics_are_within_tolerance_for_large_tied_small_and_zero_event_cohorts(
    spark,
):
    rng = np.random.default_rng(3)

    def make_cohort(year, margin, followup_days=1_000):
        days_to_break = np.exp(margin + rng.normal(size=len(margin)))
        return pd.DataFrame(
            {
                "as_of_date": datetime(year, 6, 1),
                "break_next_12m": (days_to_break < min(365, followup_days)).astype(int),
                "event_observed": days_to_break < followup_days,
                "duration_days": days_to_break.clip(max=followup_days),
                "predicted_median_days": np.exp(margin),
                "risk_12m": 1 / margin,
            }
        )

    large = rng.normal(6.5, 1, 30_000)
    tied = rng.choice([5.0, 8.0, 8.0], 3_000)
    pdf = pd.concat(
        [
            make_cohort(2020, large),
            make_cohort(2021, tied),
            make_cohort(2022, large[:5]),
            make_cohort(2023, large[:50], 1e-6),
        ]
    )
    assert_estimates_within_tolerance(
        approx_ranking_metrics(spark.createDataFrame(pdf)).collect(), pdf
    )


def test_approx_input_profile_is_within_error_bounds(spark):
    panel_pdf = Network.open(spark, data_dir("sf0.01")).panel.toPandas()
    profile_rows = profiles.approx_input_profile(spark, data_dir("sf0.01")).collect()
    assert len(profile_rows) == 11 * 7
    for row in profile_rows:
        column = panel_pdf[panel_pdf.as_of_date.dt.year == row.snapshot_year][
            row.input_name
        ]
        non_null = column.dropna()
        assert (row.row_count, row.null_count) == (
            len(column),
            len(column) - len(non_null),
        )
        assert row.distinct_count == pytest.approx(non_null.nunique(), rel=0.05, abs=2)
        for quantile, value in ((0.25, row.p25), (0.5, row.p50), (0.75, row.p75)):
            tolerance = 0.001 * len(non_null) + 1
            assert (
                (non_null < value).sum() + 1 - tolerance
                <= quantile * len(non_null)
                <= (non_null <= value).sum() + tolerance
            )
            assert (non_null == value).any()
