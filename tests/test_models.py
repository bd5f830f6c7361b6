"""Tests for model fitting and explanation, using synthetic data with a known ground truth."""

import math
from dataclasses import replace
from datetime import datetime
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from mainstay.errors import ContractError, InputError
from mainstay.models import bundle
from mainstay.models.calibration import (
    Calibrator,
    fit_calibrators,
    with_calibrated_risks,
)
from mainstay.models.contract import ModelContract, require_valid_panel, validate_panel
from mainstay.models.encoding import Feature, fit_encoding
from mainstay.models.logistic import (
    LogisticSettings,
    coefficient_table,
    fit_logistic,
    with_model_score,
)
from mainstay.models.losses import DISTRIBUTIONS, SurvivalLoss
from mainstay.models.trees import Forest, Node, with_raw_risks
from mainstay.operators.frames import derive, literal_table
from mainstay.plans.network import Network
from mainstay.sources.storage import checkpoint
from tests.support import data_dir, roc_auc, values

INPUTS = ("age_years", "material", "pipe_size")
AGE = Feature("age_years", "age_years", "number")


@pytest.fixture(scope="module")
def sample():
    """Generate pipes that break sooner if old, cast iron or missing a size, right-censored at 2,000 days."""
    rng, num_rows = np.random.default_rng(7), 4_000
    pdf = pd.DataFrame(
        {
            "asset_id": [f"{i:04}" for i in range(num_rows)],
            "as_of_date": pd.Series(
                [datetime(2020, 1, 1)] * num_rows, dtype="datetime64[us]"
            ),
            "age_years": rng.integers(1, 60, num_rows).astype(float),
            "material": rng.choice(["CI", "PVC", "PVC", "it's", None], num_rows),
            "pipe_size": rng.choice([100, 150, 300, np.nan], num_rows),
        }
    )
    margin = 9 - pdf.age_years / 30 - (pdf.material == "CI") - pdf.pipe_size.isna() / 2
    days = np.exp(margin + rng.normal(size=num_rows))
    labels = {
        "event_observed": days < 2_000,
        "break_next_12m": (days < 365).astype("int32"),
    }
    return pdf.assign(duration_days=days.clip(upper=2_000), **labels)


@pytest.fixture(scope="module")
def rows(spark, sample):
    return checkpoint(spark.createDataFrame(pa.Table.from_pandas(sample)).coalesce(2))


def age_stump(threshold, left_value, right_value):
    leaves = {
        "L": Node(True, leaf_value=left_value),
        "R": Node(True, leaf_value=right_value),
    }
    return {"": Node(False, AGE.feature_name, threshold), **leaves}


def design_matrix(rows, features):
    return np.array(values(rows, *(feature.sql for feature in features), by="asset_id"))


def mean_loss(rows, forest):
    scored_pdf = with_raw_risks(rows, forest).toPandas()
    return forest.loss(
        np.log(scored_pdf.duration_days), scored_pdf.event_observed, scored_pdf.margin
    )[0].mean()


def test_encoding_handles_ties_constants_and_all_null_columns(spark):
    records = [
        (1.0, "b", 0.1, None, None),
        (2.0, "a", 0.1, None, None),
        (3.0, None, None, None, None),
    ]
    schema = "age_years double, material string, pipe_size double, length_m double, pressure_zone string"
    df = literal_table(spark, [*records, (10.0, None, 0.1, None, None)], schema)
    features = {
        feature.feature_name: feature
        for feature in fit_encoding(df, df.columns).features
    }
    assert list(features) == [
        "age_years",
        "pipe_size",
        "pipe_size:missing",
        "material=a",
        "material=b",
    ]
    assert (features["age_years"].fill_number, features["age_years"].center) == (
        2.5,
        4.0,
    )
    assert (features["pipe_size"].spread, features["pipe_size:missing"].center) == (
        1.0,
        0.25,
    )
    assert features["material=b"].fill_text == "a"


def test_sql_and_arrow_encodings_match(rows):
    features = fit_encoding(
        rows.where("material IS DISTINCT FROM 'CI'"), INPUTS
    ).features
    table = rows.orderBy("asset_id").toArrow()
    encoded = [
        feature.encode(table[feature.source_feature].combine_chunks())
        for feature in features
    ]
    np.testing.assert_array_equal(
        np.column_stack(encoded), design_matrix(rows, features)
    )


@pytest.mark.parametrize(
    "settings", [LogisticSettings(), LogisticSettings(c=0.01, balanced=True)]
)
def test_logistic_fit_converges_to_zero_gradient(spark, rows, sample, settings):
    model = fit_logistic(rows, INPUTS, settings)
    labels = sample.break_next_12m.to_numpy()
    scores = np.array(
        values(with_model_score(rows, model), "model_score", by="asset_id")
    )
    weights = (
        0.5 / np.where(labels, labels.mean(), 1 - labels.mean())
        if settings.balanced
        else 1
    )
    penalty = (
        np.array([0, *(feature.logit_weight for feature in model[1:])]) / settings.c
    )
    np.testing.assert_allclose(
        (weights * (scores - labels)) @ design_matrix(rows, model) + penalty,
        0,
        atol=1e-6,
    )
    assert roc_auc(scores, labels) > 0.75
    intercept, *magnitudes = values(
        coefficient_table(spark, model), "absolute_coefficient", by="coefficient_rank"
    )
    assert intercept == abs(model[0].logit_weight) and magnitudes == sorted(
        magnitudes, reverse=True
    )


def test_logistic_fit_requires_both_classes(rows):
    with pytest.raises(InputError, match="both classes"):
        fit_logistic(rows.where("break_next_12m = 0"), INPUTS)


@pytest.mark.parametrize("observed", [True, False])
@pytest.mark.parametrize(
    "loss",
    [SurvivalLoss(), SurvivalLoss("logistic", 0.7), SurvivalLoss("extreme", 4)],
    ids=str,
)
def test_survival_derivatives_match_finite_differences(loss, observed):
    margin, step = np.linspace(-30, 30, 601), 1e-4
    backward, center, forward = (
        loss(3.0, observed, margin + offset) for offset in (-step, 0, step)
    )
    np.testing.assert_allclose(
        center[1], (forward[0] - backward[0]) / (2 * step), atol=1e-6
    )
    np.testing.assert_allclose(
        center[2], (forward[1] - backward[1]) / (2 * step), atol=1e-6
    )


@pytest.mark.parametrize("distribution", DISTRIBUTIONS)
def test_survival_loss_matches_negative_log_likelihood(distribution):
    loss = SurvivalLoss(distribution, 1.5)
    days = np.geomspace(1, 3_000, 30)
    risk, next_risk = (
        loss.risk(np.log(time), 6.0) for time in (days, days * (1 + 1e-7))
    )
    np.testing.assert_allclose(np.exp(-loss(np.log(days), False, 6.0)[0]), 1 - risk)
    np.testing.assert_allclose(
        np.exp(-loss(np.log(days), True, 6.0)[0]),
        (next_risk - risk) / (days * 1e-7),
        rtol=1e-4,
    )
    assert loss.risk(6 + loss.median_error, 6.0) == pytest.approx(0.5)
    assert np.isfinite(
        loss(3.0, np.repeat([True, False], 2), np.tile([-1e4, 1e4], 2))
    ).all()


@pytest.mark.parametrize(
    "terms", [("gamma", 1), ("normal", 0), ("logistic", -1), ("normal", math.nan)]
)
def test_rejects_unknown_distributions_and_invalid_scales(terms):
    with pytest.raises(InputError):
        SurvivalLoss(*terms)


def test_risks_use_calendar_days_and_are_monotonic_across_horizons(spark):
    records = [(datetime(2024, 1, 1), 0.0), (datetime(2025, 1, 1), 2.0)]
    forest = Forest([AGE], [age_stump(1.0, math.log(366), 30.0)])
    raw_df = with_raw_risks(
        literal_table(spark, records, "as_of_date timestamp_ntz, age_years double"),
        forest,
    )
    high_risk, low_risk = with_calibrated_risks(
        raw_df, {12: Calibrator(1.0, 1.0), 24: Calibrator(1.0, -5.0)}
    ).collect()
    assert high_risk.raw_risk_12m == pytest.approx(0.5, abs=1e-13)
    assert (
        high_risk.risk_24m
        == high_risk.risk_12m
        == pytest.approx(1 / (1 + math.exp(-1)))
    )
    assert high_risk.risk_36m == high_risk.raw_risk_36m
    assert low_risk.predicted_median_days == pytest.approx(math.exp(20))
    assert low_risk.risk_12m == pytest.approx(math.e * 1e-9)


@pytest.fixture
def raw_risks(rows):
    """Return uncalibrated predictions from an overconfident model that greatly overestimates risk."""
    stumps = [age_stump(float(age), 0.0, -1.0) for age in range(6, 60, 6)]
    forest = Forest([AGE], [{"": Node(True, leaf_value=9.0)}, *stumps])
    next_break_expr = (
        "IF(event_observed, as_of_date + make_dt_interval(int(duration_days)), NULL)"
    )
    snapshot_df = derive(rows, as_of_date="TIMESTAMP_NTZ'2020-01-01'")
    return with_raw_risks(derive(snapshot_df, next_break_date=next_break_expr), forest)


def test_calibrators_converge_on_miscalibrated_risks(raw_risks, sample):
    calibrators = fit_calibrators(raw_risks, datetime(2023, 1, 1))
    for months, days in ((12, 366), (24, 731), (36, 1_096)):
        risk = np.clip(
            values(raw_risks, f"raw_risk_{months}m", by="asset_id"), 1e-9, 1 - 1e-9
        )
        log_odds = np.log(risk / (1 - risk))
        labels = sample.duration_days < days
        calibrator = calibrators[months]
        residual = (
            1 / (1 + np.exp(-calibrator.intercept - calibrator.slope * log_odds))
            - labels
        )
        assert (
            residual.sum(),
            residual @ log_odds + calibrator.slope,
        ) == pytest.approx((0, 0), abs=1e-6)
        assert (calibrator.row_count, calibrator.positive_count) == (
            len(sample),
            labels.sum(),
        )


def test_calibration_requires_complete_windows_and_both_classes(raw_risks):
    assert list(
        fit_calibrators(raw_risks, datetime(2021, 1, 1), require_all=False)
    ) == [12]
    with pytest.raises(InputError, match=r"\[24, 36\]"):
        fit_calibrators(raw_risks, datetime(2021, 1, 1))
    with pytest.raises(InputError, match=r"\[12\]"):
        fit_calibrators(
            raw_risks.where("duration_days > 400"),
            datetime(2023, 1, 1),
            require_all=False,
        )


@pytest.mark.parametrize(
    "changes",
    [
        {"inputs": ("age_years", "age_years")},
        *(
            {"inputs": (name,)}
            for name in (
                "asset_id",
                "break_next_12m",
                "split",
                "cleaned",
                "duration_days",
            )
        ),
        {"inputs": ("condition_score",), "prohibited_inputs": ()},
        {"split_years": {"train": [2020], "validation": [2021]}},
        {
            "split_years": {
                "train": [2020],
                "validation": [2021],
                "test": [2022],
                "holdout": [2023],
            }
        },
        {"split_years": {"train": [2020, 2022], "validation": [2021], "test": [2023]}},
    ],
)
def test_rejects_invalid_contracts(changes):
    with pytest.raises(ContractError):
        ModelContract(**changes)


def test_contract_json_round_trips_and_rejects_missing_fields():
    serialized = ModelContract().to_json()
    assert ModelContract.from_json(serialized) == ModelContract()
    del serialized["target"]
    with pytest.raises(ContractError, match="target"):
        ModelContract.from_json(serialized)


@pytest.fixture(scope="module")
def panel(spark):
    return checkpoint(Network.open(spark, data_dir("sf0.001")).panel)


def test_validation_accepts_valid_panel_and_reports_failures_per_split(panel):
    assert sum(require_valid_panel(panel, ModelContract()).values()) == panel.count()
    train_df = panel.where("split = 'train'")
    mislabelled_df = derive(
        panel.where("year(as_of_date) = 2022"), break_next_12m="2 * break_next_12m"
    )
    results_df = validate_panel(
        train_df.union(train_df.limit(1)).union(mislabelled_df), ModelContract()
    )
    assert values(
        results_df,
        "bad_keys",
        "bad_labels > 0",
        "years_match",
        "both_classes",
        "passed",
        by="split",
    ) == [
        (0, False, False, False, False),
        (2, False, True, True, False),
        (0, True, False, False, False),
    ]


@pytest.mark.parametrize(
    "damage, complaint",
    [
        (lambda df: df.drop("length_m"), "absent"),
        (lambda df: derive(df, length_m="string(length_m)"), "not numeric"),
        (
            lambda df: derive(df, split="replace(split, 'test', 'holdout')"),
            "unknown splits",
        ),
        (lambda df: df.where("split <> 'test'"), "breaks the model contract"),
    ],
)
def test_rejects_panels_that_violate_contract(panel, damage, complaint):
    with pytest.raises(ContractError, match=complaint):
        require_valid_panel(damage(panel), ModelContract())
