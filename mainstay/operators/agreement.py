"""Compare the logistic baseline with the survival model on the same rows and 12-month label."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from mainstay.errors import InputError
from mainstay.functions.sql import literal, explode_records
from mainstay.operators.budgets import BUDGET_PCTS, within_budget
from mainstay.operators.frames import aggregate
from mainstay.operators.metrics import score_metrics
from mainstay.operators.panel import LABEL_MONTHS, broke_within
from mainstay.schemas import PANEL_KEY, TARGET

MODEL_SCORES = {"baseline": "model_score", "survival": "risk_12m"}
# Metric name -> (SQL expression over the `score_metrics` output, whether higher is better).
COMPARED_METRICS = {
    "pr_auc": ("pr_auc", True),
    "roc_auc": ("roc_auc", True),
    "brier_score": ("brier_score", False),
    "log_loss": ("log_loss", False),
    "mean_predicted_probability": ("mean_score", None),
    "absolute_calibration_gap": ("abs(mean_score - positive_rate)", False),
}
_MISMATCH_CONDITIONS = {
    "keys that are not once in each table": "baseline_rows <> 1 OR survival_rows <> 1",
    "labels that differ": f"{TARGET} <> survival_label",
    "cohort sizes that differ": "annual_asset_count <> survival_cohort",
}


def pair_predictions(baseline_df: DataFrame, survival_df: DataFrame) -> DataFrame:
    """Combine both models' ranked predictions into one row per key, with validation columns for `require_aligned`.

    Uses a union and aggregation instead of a join so that duplicate keys cannot cause fan-out.
    """
    tagged_baseline_df = baseline_df.selectExpr(
        *PANEL_KEY,
        "true AS is_baseline",
        TARGET,
        "model_score",
        "annual_rank",
        "annual_asset_count",
    )
    tagged_survival_df = survival_df.selectExpr(
        *PANEL_KEY,
        "false AS is_baseline",
        "risk_12m",
        "risk_rank",
        f"{broke_within(LABEL_MONTHS)} AS survival_label",
        "annual_asset_count AS survival_cohort",
    )
    combined_df = tagged_baseline_df.unionByName(
        tagged_survival_df, allowMissingColumns=True
    )
    value_exprs = {
        name: f"max({name})"
        for name in combined_df.columns
        if name not in (*PANEL_KEY, "is_baseline")
    }
    count_exprs = {
        "baseline_rows": "count_if(is_baseline)",
        "survival_rows": "count_if(NOT is_baseline)",
    }
    return aggregate(combined_df, PANEL_KEY, **value_exprs, **count_exprs)


def require_aligned(paired_df: DataFrame) -> DataFrame:
    """Check that both models have the same rows, labels and cohort sizes, then drop the validation columns.

    Raises `InputError` on any mismatch.
    """
    counts = aggregate(
        paired_df,
        **{
            check: f"count_if({condition})"
            for check, condition in _MISMATCH_CONDITIONS.items()
        },
    ).first()
    if mismatches := [
        f"{count} {check}" for check, count in counts.asDict().items() if count
    ]:
        raise InputError(
            f"the two models' predictions do not match: {', '.join(mismatches)}"
        )
    return paired_df.drop(
        "baseline_rows", "survival_rows", "survival_label", "survival_cohort"
    )


def unpivot_by_model(paired_df: DataFrame) -> DataFrame:
    """Unpivot each prediction pair into two rows with `model` and `score` columns."""
    scores = (
        {"model": literal(model), "score": score}
        for model, score in MODEL_SCORES.items()
    )
    return paired_df.selectExpr(*PANEL_KEY, TARGET, explode_records(scores))


def metric_comparison(paired_df: DataFrame) -> DataFrame:
    """Return each metric for both models. A positive `relative_improvement` means the survival model is better."""
    metrics = (
        {
            "metric": literal(metric),
            **{
                model: f"max(IF(model = {literal(model)}, {expr}, NULL))"
                for model in MODEL_SCORES
            },
            "higher_is_better": f"CAST({literal(higher_is_better)} AS BOOLEAN)",
        }
        for metric, (expr, higher_is_better) in COMPARED_METRICS.items()
    )
    metrics_df = score_metrics(
        unpivot_by_model(paired_df), "score", TARGET, ["model"]
    ).selectExpr(explode_records(metrics))
    return metrics_df.selectExpr(
        "metric",
        *MODEL_SCORES,
        "survival - baseline AS difference",
        "(2 * int(higher_is_better) - 1) * try_divide(survival - baseline, baseline) AS relative_improvement",
        "higher_is_better",
    )


def budget_overlap(
    paired_df: DataFrame, budget_pcts: Sequence[float] = BUDGET_PCTS
) -> DataFrame:
    """For each inspection budget, measure the overlap in selected pipes and count breaks found by only one model."""

    def build_overlap_exprs(pct: float) -> dict[str, str]:
        baseline, survival = (
            within_budget(rank, "annual_asset_count", pct)
            for rank in ("annual_rank", "risk_rank")
        )
        overlap_count = f"count_if({baseline} AND {survival})"
        union_count = f"count_if({baseline} OR {survival})"
        count_hits = f"count_if({TARGET} = 1 AND {{}})".format
        return {
            "budget_pct": f"{pct:g}",
            "inspected": f"count_if({baseline})",
            "baseline_hits": count_hits(baseline),
            "survival_hits": count_hits(survival),
            "hit_difference": f"{count_hits(survival)} - {count_hits(baseline)}",
            "overlap_count": overlap_count,
            "union_count": union_count,
            "jaccard": f"try_divide({overlap_count}, {union_count})",
            "baseline_only_hits": count_hits(f"{baseline} AND NOT {survival}"),
            "survival_only_hits": count_hits(f"{survival} AND NOT {baseline}"),
        }

    return paired_df.selectExpr(explode_records(map(build_overlap_exprs, budget_pcts)))


def _correlation(x_col: str, y_col: str) -> str:
    """Return SQL for the Pearson correlation, null if either column is constant (where `corr` raises in ANSI mode)."""
    return f"try_divide(covar_pop({x_col}, {y_col}), stddev_pop({x_col}) * stddev_pop({y_col}))"


def model_agreement(paired_df: DataFrame) -> DataFrame:
    """Return a single-row summary of how closely the models' ranks and probabilities agree."""
    return aggregate(
        paired_df,
        sample_count="count(*)",
        positive_count=f"count_if({TARGET} = 1)",
        rank_correlation=_correlation("annual_rank", "risk_rank"),
        probability_correlation=_correlation("model_score", "risk_12m"),
        mean_absolute_difference="avg(abs(model_score - risk_12m))",
    )
