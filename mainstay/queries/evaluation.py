"""Queries for evaluating and comparing the saved models."""

from pyspark.sql import DataFrame, SparkSession

from mainstay.functions.sql import explode_records
from mainstay.models.bundle import load_features, load_forest, load_model
from mainstay.models.logistic import with_model_score
from mainstay.models.stages import losses_by_tree
from mainstay.models.trees import with_raw_risks
from mainstay.operators import (
    agreement,
    budgets,
    concordance,
    metrics,
    monitoring,
    planner,
)
from mainstay.operators.frames import run_concurrently, derive
from mainstay.operators.panel import horizon_outcomes, survival_panel
from mainstay.operators.rule_score import rule_scores
from mainstay.operators.warning_times import warning_times
from mainstay.plans.comparison import compare_models
from mainstay.plans.network import Network
from mainstay.plans.ranking_contest import compare_rankings
from mainstay.queries.predictions import ranked_baseline, ranked_survival
from mainstay.schemas import MODEL_INPUTS, PANEL_KEY, RISK_COLUMNS
from mainstay.sources.storage import checkpoint, scratch_folder
from mainstay.sources.tables import write_parquet
from mainstay.timeline import Timeline


def classifier_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the logistic baseline's ranking and probability metrics per split and per year."""
    scored_df = with_model_score(
        Network.open(spark, data_dir).panel, load_features(spark, data_dir)
    )
    return metrics.classifier_report(scored_df)


def survival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the survival model's metrics per split and horizon, before and after calibration."""
    network = Network.open(spark, data_dir)
    predictions_df = load_model(spark, data_dir).score(network.survival_panel)
    return metrics.survival_report(
        checkpoint(predictions_df.drop(*MODEL_INPUTS)), network.timeline.cutoff
    )


def concordance_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact concordance index of predicted and observed time to next break, per split."""
    predictions_df = with_raw_risks(
        Network.open(spark, data_dir).survival_panel, load_forest(spark, data_dir)
    )
    return concordance.concordance_index(predictions_df, "split", count_type="BIGINT")


def loss_by_tree_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the saved survival model's loss per split after each tree, to show how many trees help on this network."""
    return losses_by_tree(
        Network.open(spark, data_dir).survival_panel, load_forest(spark, data_dir)
    )


def approx_ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the survival model's ranking metrics per year from sketches, accurate to within 0.005."""
    predictions_df = load_model(spark, data_dir).score(
        Network.open(spark, data_dir).survival_panel
    )
    return monitoring.approx_ranking_metrics(predictions_df)


def _get_labeled_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's `score` and the `broke` label per supported horizon, for rows with a known outcome."""
    network = Network.open(spark, data_dir)
    model = load_model(spark, data_dir)
    scored_df = with_model_score(
        model.score(network.survival_panel), model.forest.features
    )
    checkpointed_df = checkpoint(
        scored_df.selectExpr(
            *PANEL_KEY, "split", "next_break_date", "model_score", *RISK_COLUMNS
        )
    )
    labeled_df = horizon_outcomes(
        checkpointed_df, network.timeline.cutoff, risk="risk_{}m"
    ).filter("known")
    unpivot_expr = explode_records(
        [
            {"model": "'baseline'", "score": "model_score"},
            {"model": "'survival'", "score": "risk"},
        ]
    )
    model_scores_df = labeled_df.selectExpr(
        *PANEL_KEY, "split", "horizon_months", "broke", unpivot_expr
    )
    return model_scores_df.filter("model = 'survival' OR horizon_months = 12")


def inspection_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the failing pipes captured in each model's annual top 1, 2 and 5%."""
    return budgets.budget_yield(
        _get_labeled_scores(spark, data_dir),
        "score",
        "broke",
        ["model", "horizon_months", "split"],
    )


def calibration_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's predicted and observed break rate per risk bin."""
    scores_df = _get_labeled_scores(spark, data_dir)
    return planner.calibration_curve(
        scores_df, "score", "broke", ["model", "horizon_months", "split"]
    )


def ranking_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare hits for the rule score and both models on the same held-out pipe-years at 1, 2, 5 and 10% budgets."""
    network = Network.open(spark, data_dir, Timeline().only("validation", "test"))
    panel_df, model = run_concurrently(
        spark, lambda: checkpoint(network.panel), lambda: load_model(spark, data_dir)
    )
    ranked_dfs = run_concurrently(
        spark,
        lambda: derive(
            rule_scores(panel_df), split=network.timeline.split_sql("as_of_date")
        ),
        lambda: ranked_baseline(panel_df, model.forest.features),
        lambda: budgets.rank_by_date(
            checkpoint(model.score(panel_df).drop(*MODEL_INPUTS)), "risk_12m"
        ),
    )
    return compare_rankings(
        dict(zip(("rule", "baseline", "survival"), ranked_dfs)),
        scratch_folder(spark, "rankings"),
    )


def _test_predictions(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    network = Network.open(spark, data_dir, Timeline().only("test"))
    panel_df, model = run_concurrently(
        spark,
        lambda: checkpoint(network.survival_panel),
        lambda: load_model(spark, data_dir),
    )
    weights = model.forest.features
    return run_concurrently(
        spark,
        lambda: ranked_baseline(panel_df, weights),
        lambda: ranked_survival(panel_df, model),
    )


def aligned_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both models' score and rank per test pipe-year, validating that their rows and labels match."""
    return agreement.require_aligned(
        agreement.pair_predictions(*_test_predictions(spark, data_dir))
    )


def budget_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the overlap between the pipes the two models select for inspection in the test years."""
    return agreement.budget_overlap(
        agreement.pair_predictions(*_test_predictions(spark, data_dir))
    )


def model_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure agreement between the two models' ranks and probabilities in the test years."""
    return agreement.model_agreement(
        agreement.pair_predictions(*_test_predictions(spark, data_dir))
    )


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write both models' test predictions, compare them, and return the metrics table."""
    folder, (baseline_df, survival_df) = scratch_folder(
        spark, "comparison"
    ), _test_predictions(spark, data_dir)
    paths = f"{folder}/baseline", f"{folder}/survival"
    run_concurrently(
        spark,
        lambda: write_parquet(baseline_df, paths[0]),
        lambda: write_parquet(survival_df, paths[1]),
    )
    return compare_models(spark, *paths, f"{folder}/comparison").table("metrics")


def break_warning_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pipe's rank at the time of each reliable break, and how many days it had been in the top 5%."""
    network = Network.open(spark, data_dir)
    breaks_df = checkpoint(network.breaks)
    panel_df = survival_panel(network.assets, breaks_df, network.timeline)
    return warning_times(
        breaks_df, ranked_survival(panel_df, load_model(spark, data_dir))
    )
