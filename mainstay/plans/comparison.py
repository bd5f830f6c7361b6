"""Compare the saved test predictions of the logistic baseline and the survival model."""

from pyspark.sql import DataFrame, SparkSession

from mainstay.errors import InputError
from mainstay.operators import agreement
from mainstay.operators.budgets import budget_yield
from mainstay.operators.frames import collect_bounded, run_concurrently
from mainstay.plans.outputs import Output, Results
from mainstay.schemas import TARGET

_COMMON_SCHEMA = (
    "asset_id string, as_of_date timestamp_ntz, annual_asset_count bigint, split string"
)
BASELINE_SCHEMA = (
    f"{_COMMON_SCHEMA}, {TARGET} int, model_score double, annual_rank bigint"
)
SURVIVAL_SCHEMA = f"{_COMMON_SCHEMA}, next_break_date timestamp_ntz, risk_12m double, risk_rank bigint"


def _read_test_split(spark: SparkSession, path: str, schema: str) -> DataFrame:
    predictions = spark.read.schema(schema).parquet(path)
    if missing := sorted(
        set(predictions.columns) - set(spark.read.parquet(path).columns)
    ):
        raise InputError(f"{path} lacks the columns {missing}")
    return predictions.filter("split = 'test'")


def compare_models(
    spark: SparkSession, baseline_path: str, survival_path: str, output_dir: str
) -> Results:
    """Write `pairs`, `metrics`, `budget_overlap` and `summary.json` from two Parquet prediction tables."""
    predictions = _read_test_split(
        spark, baseline_path, BASELINE_SCHEMA
    ), _read_test_split(spark, survival_path, SURVIVAL_SCHEMA)
    aligned = agreement.require_aligned(agreement.pair_predictions(*predictions))
    out = Output(spark, output_dir, "model_comparison")
    paired = out.table("pairs", aligned)
    metrics, overlap, budgets, (agreement_stats,) = run_concurrently(
        spark,
        lambda: collect_bounded(
            out.table("metrics", agreement.metric_comparison(paired)), "the metrics"
        ),
        lambda: collect_bounded(
            out.table("budget_overlap", agreement.budget_overlap(paired)), "the overlap"
        ),
        lambda: collect_bounded(
            budget_yield(
                agreement.unpivot_by_model(paired), "score", TARGET, ["model"]
            ),
            "the budgets",
        ),
        lambda: collect_bounded(agreement.model_agreement(paired), "the agreement"),
    )
    out.json(
        "summary",
        {
            "agreement": agreement_stats,
            "metrics": metrics,
            "budgets": budgets,
            "budget_overlap": overlap,
        },
    )
    return out.finish(baseline=baseline_path, survival=survival_path)
