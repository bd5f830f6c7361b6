"""Train the logistic baseline on past years and backtest it on later ones, on any table that has a model contract."""

from collections.abc import Sequence
from dataclasses import asdict
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from mainstay.errors import InputError
from mainstay.functions.sql import identifier, literal, literal_list
from mainstay.models.bundle import load_features, save_features
from mainstay.models.contract import ModelContract, require_valid_panel
from mainstay.models.logistic import (
    LogisticSettings,
    coefficient_table,
    fit_logistic,
    with_model_score,
)
from mainstay.operators.budgets import (
    BUDGET_PCTS,
    budget_yield,
    prediction_table,
    require_valid_budgets,
)
from mainstay.operators.compare import fingerprint
from mainstay.operators.frames import (
    collect_bounded,
    run_concurrently,
    derive,
    map_concurrently,
    union_all,
)
from mainstay.operators.metrics import classifier_report
from mainstay.operators.panel import require_valid_keys
from mainstay.plans.outputs import Output, Results
from mainstay.schemas import FITTING_SPLITS, TARGET
from mainstay.sources.storage import count_glob_matches, read_json, scratch_table


def backtest_baseline(
    features: DataFrame,
    contract: ModelContract,
    output_dir: str,
    settings: LogisticSettings = LogisticSettings(),
    budget_pcts: Sequence[float] = BUDGET_PCTS,
) -> Results:
    """Score the validation and test splits, each with a model fitted only on earlier splits.

    The table is validated against the contract first, and only contract columns are used for fitting. Writes `predictions`
    with the contract's column names, `metrics.json`, `coefficients.csv` and the final model, which `load_features` reads.
    """
    require_valid_budgets(budget_pcts)
    spark = features.sparkSession
    split_counts = require_valid_panel(features, contract)
    out = Output(spark, output_dir, "baseline_backtest")
    panel = contract.standardize(features)

    training_sets = {
        split: panel.filter(f"split IN ({literal_list(train_splits)})")
        for split, train_splits in FITTING_SPLITS.items()
    }
    models = map_concurrently(
        spark,
        partial(fit_logistic, inputs=contract.inputs, settings=settings),
        training_sets,
    )

    def score_split(split: str) -> DataFrame:
        split_df = panel.filter(f"split = {literal(split)}")
        fitted_on = literal("+".join(FITTING_SPLITS[split]))
        return with_model_score(
            derive(split_df, model_fitted_on=fitted_on), models[split]
        ).drop(*contract.inputs)

    ranked = prediction_table(union_all(map(score_split, models)), budget_pcts)
    predictions = out.table(
        "predictions", contract.with_own_names(ranked), [contract.split]
    ).toDF(*ranked.columns)
    compute_yields = partial(
        budget_yield, predictions, "model_score", TARGET, ["split"], budget_pcts
    )
    metrics, yields, features_fingerprint, *_ = run_concurrently(
        spark,
        lambda: collect_bounded(classifier_report(predictions), "the metrics"),
        lambda: collect_bounded(compute_yields(), "the budgets"),
        lambda: fingerprint(features),
        lambda: save_features(spark, output_dir, models["test"]),
        lambda: out.csv(
            "coefficients", coefficient_table(spark, models["test"]).coalesce(1)
        ),
    )
    out.json("metrics", {"quality": metrics, "budgets": yields})
    out.json("model_contract", contract.to_json())
    inputs = {
        "feature_panel": features_fingerprint,
        "model_contract": contract.fingerprint,
    }
    return out.finish(
        settings=asdict(settings), inputs=inputs, rows_per_split=split_counts
    )


def score_feature_table(
    features: DataFrame,
    backtest: Results,
    output_dir: str,
    budget_pcts: Sequence[float] = BUDGET_PCTS,
) -> Results:
    """Score new rows with a backtest's final model, without refitting, and write `predictions` ranked within each date.

    Only the identifier and input columns of the model's contract are required. Null or duplicate keys are rejected.
    """
    require_valid_budgets(budget_pcts)
    if backtest.manifest["job"] != "baseline_backtest":
        raise InputError(f"{backtest.folder} holds no logistic model")
    spark = features.sparkSession
    contract = backtest.contract
    unlabelled = derive(
        features, **{contract.target: "int(NULL)", contract.split: "string(NULL)"}
    )
    panel = contract.standardize(unlabelled)
    require_valid_keys(panel)
    scored = with_model_score(panel, load_features(spark, backtest.folder)).drop(
        *contract.inputs
    )
    out = Output(spark, output_dir, "baseline_scores")
    out.table(
        "predictions",
        contract.with_own_names(
            prediction_table(scored, budget_pcts).drop(TARGET, "split")
        ),
    )
    return out.finish(
        model=backtest.folder, inputs={"model_contract": contract.fingerprint}
    )


def read_feature_table(
    spark: SparkSession, location: str, contract: ModelContract
) -> DataFrame:
    """Read features from `table:<catalog name>`, a Parquet path, or a CSV with a header and ISO dates.

    CSV columns are cast to the contract's types. IDs remain strings, and a value that cannot be cast fails the read.
    """
    if location.startswith("table:"):
        return spark.table(location.removeprefix("table:"))
    if not count_glob_matches(spark, location):
        raise InputError(f"{location} does not exist")
    if not location.lower().endswith(".csv"):
        return spark.read.parquet(location)
    raw_df = spark.read.csv(
        location,
        header=True,
        multiLine=True,
        escape='"',
        enforceSchema=False,
        mode="FAILFAST",
    )
    column_types = {
        "as_of_date": "TIMESTAMP_NTZ",
        **dict.fromkeys(contract.numeric_columns, "DOUBLE"),
    }
    casts = {
        name: f"CAST({identifier(name)} AS {dtype})"
        for name, dtype in column_types.items()
        if name in raw_df.columns
    }
    return scratch_table(derive(raw_df, **casts), "features")


def backtest_stored_table(
    spark: SparkSession,
    features_location: str,
    contract_path: str,
    output_dir: str,
    settings: LogisticSettings = LogisticSettings(),
    budget_pcts: Sequence[float] = BUDGET_PCTS,
) -> Results:
    """Load a feature table and its JSON contract, then run `backtest_baseline`."""
    contract = ModelContract.from_json(read_json(spark, contract_path))
    return backtest_baseline(
        read_feature_table(spark, features_location, contract),
        contract,
        output_dir,
        settings,
        budget_pcts,
    )
