"""Tests for model training on a synthetic feature table with custom column names, inputs, target and split years."""

import json
from datetime import date

import numpy as np
import pandas as pd
import pytest

from mainstay import cli
from mainstay.models.bundle import load_features
from mainstay.models.logistic import with_model_score
from mainstay.plans.baseline import read_feature_table
from mainstay.plans.outputs import Results
from tests.support import report, roc_auc, values

SPLIT_BY_YEAR = {2001: "train", 2002: "train", 2005: "validation", 2007: "test"}
CONTRACT = {
    "identifiers": ["as_of_date", "Pipe No"],
    "inputs": ["wall.mm", "soil class"],
    "categorical_inputs": ["soil class"],
    "target": "leak next year",
    "split": "fold",
    "split_years": {"train": [2001, 2002], "validation": [2005], "test": [2007]},
    "prohibited_inputs": ["hindsight"],
    "target_definition": "an entry that only describes",
}


@pytest.fixture
def features() -> pd.DataFrame:
    rng = np.random.default_rng(0)
    years = np.repeat(list(SPLIT_BY_YEAR), 400)
    wall_mm = rng.choice([4, 6, 9, np.nan], len(years))
    soil_class = rng.integers(1, 4, len(years))
    labels = (
        rng.logistic(size=len(years))
        < 3 * (soil_class == 2) - np.nan_to_num(wall_mm) / 2
    ).astype(int)
    key_cols = {
        "Pipe No": np.arange(len(years)) % 400,
        "as_of_date": [date(year, 7, 1) for year in years],
    }
    extra_cols = {
        "fold": [SPLIT_BY_YEAR[year] for year in years],
        "hindsight": labels,
        "split": "unrelated",
        "asset_id": "unrelated",
    }
    return pd.DataFrame(
        {
            **key_cols,
            "wall.mm": wall_mm,
            "soil class": soil_class,
            "leak next year": labels,
            **extra_cols,
        }
    )


def run(command: str, base_dir, *options: str, **paths: str) -> int:
    return cli.main(
        [
            command,
            *options,
            *(f"--{option}={base_dir / name}" for option, name in paths.items()),
        ]
    )


def train(
    base_dir, features: pd.DataFrame, kind: str = "parquet", **contract_overrides
) -> int:
    getattr(features, f"to_{kind}")(base_dir / f"features.{kind}", index=False)
    (base_dir / "contract.json").write_text(json.dumps(CONTRACT | contract_overrides))
    return run(
        "train-baseline",
        base_dir,
        features=f"features.{kind}",
        contract="contract.json",
        output="model",
    )


@pytest.mark.parametrize("kind", ["parquet", "csv"])
def test_trains_saves_and_reloads_model_with_custom_column_names(
    spark, tmp_path, features, kind
):
    assert train(tmp_path, features, kind) == 0
    results = Results.open(spark, f"{tmp_path}/model")
    predictions = results.table("predictions").toPandas()
    model = load_features(spark, results.folder)
    assert list(predictions)[:5] == [
        "as_of_date",
        "Pipe No",
        "fold",
        "leak next year",
        "model_fitted_on",
    ]
    assert {feature.feature_name for feature in model} >= {
        "wall.mm:missing",
        "soil class=2",
    } and len(model) == 6
    for _, fold_pdf in predictions.astype({"Pipe No": str}).groupby("fold"):
        assert 0.8 < roc_auc(fold_pdf.model_score, fold_pdf["leak next year"]) < 0.95
        sorted_pdf = fold_pdf.sort_values(
            ["model_score", "Pipe No"], ascending=[False, True]
        )
        assert list(sorted_pdf.annual_rank) == list(range(1, 401))

    features_df = read_feature_table(
        spark, f"{tmp_path}/features.{kind}", results.contract
    )
    rescored_df = with_model_score(features_df, model)
    test_scores = values(
        rescored_df.where("fold = 'test'"), "model_score", by="model_score"
    )
    assert test_scores == pytest.approx(
        sorted(predictions.model_score[predictions.fold == "test"])
    )
    # The intercept is not regularized, so residuals sum to zero over exactly the rows used for fitting.
    residual_sum = (
        rescored_df.where("fold <> 'test'")
        .selectExpr("sum(model_score - `leak next year`)")
        .first()[0]
    )
    assert residual_sum == pytest.approx(0, abs=1e-6)
    assert results.manifest["inputs"]["model_contract"] == results.contract.fingerprint


def test_scoring_unlabelled_rows_matches_backtest_scores_and_ranks(
    spark, tmp_path, features
):
    assert train(tmp_path, features) == 0
    unlabelled_pdf = features[features.fold == "test"].drop(
        columns=["fold", "leak next year"]
    )
    unlabelled_pdf.to_parquet(tmp_path / "fresh.parquet", index=False)
    unlabelled_pdf.assign(**{"Pipe No": 1}).to_parquet(
        tmp_path / "repeated.parquet", index=False
    )
    assert (
        run(
            "score-table",
            tmp_path,
            features="repeated.parquet",
            model="model",
            output="scores",
        )
        == 2
    )
    assert (
        run(
            "score-table",
            tmp_path,
            features="fresh.parquet",
            model="model",
            output="scores",
        )
        == 0
    )
    scored_df, backtest_df = (
        Results.open(spark, f"{tmp_path}/{name}").table("predictions")
        for name in ("scores", "model")
    )
    cols = ("`Pipe No`", "round(model_score, 12)", "annual_rank")
    assert values(scored_df, *cols, by="annual_rank") == values(
        backtest_df.where("fold = 'test'"), *cols, by="annual_rank"
    )
    assert not {"fold", "leak next year"} & set(scored_df.columns)


@pytest.mark.parametrize(
    "changes, damage, complaint",
    [
        ({"inputs": ["wall.mm", "WALL.mm"]}, {}, "repeated"),
        *(
            ({"inputs": [name]}, {}, "prohibited")
            for name in ("hindsight", "Pipe No", "leak next year", "Fold")
        ),
        ({"inputs": ["absent"]}, {}, "absent columns"),
        ({"target": "fold"}, {}, "different columns"),
        ({}, {"wall.mm": "thin"}, "not numeric"),
        ({}, {"Pipe No": 1}, "breaks the model contract"),
        (
            {},
            {"leak next year": lambda pdf: 2 * pdf["leak next year"]},
            "breaks the model contract",
        ),
        (
            {"split_years": CONTRACT["split_years"] | {"test": [2008]}},
            {},
            "breaks the model contract",
        ),
    ],
)
def test_rejects_invalid_tables_and_contracts(
    spark, tmp_path, capsys, features, changes, damage, complaint
):
    assert train(tmp_path, features.assign(**damage), **changes) == 2
    assert complaint in capsys.readouterr().err and not (tmp_path / "model").exists()
