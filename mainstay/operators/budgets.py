"""Inspection budgets: crews inspect the top few percent of each year's risk ranking, rounded up."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mainstay.errors import InputError
from mainstay.functions.sql import literal, explode_records
from mainstay.operators.frames import aggregate, derive
from mainstay.operators.ordering import with_rank
from mainstay.sources.storage import checkpoint

BUDGET_PCTS = (1, 2, 5)
SKETCH_ACCURACY = 1_000
PERIODS = "explode(array('all', string(year(as_of_date))))"


def require_valid_budgets(budget_pcts: Sequence[float]) -> None:
    if (
        not budget_pcts
        or len(set(budget_pcts)) < len(budget_pcts)
        or not all(0 < pct < 100 for pct in budget_pcts)
    ):
        raise InputError(
            f"budgets must be distinct percentages between 0 and 100: {list(budget_pcts)}"
        )


def within_budget(rank_col: str, size_col: str, pct: float) -> str:
    """Return a SQL predicate for ranks in the top `pct` percent of `size_col`, rounded up without rounding error."""
    return f"({rank_col} - 1) * 100 < {size_col} * {pct:g}"


def _descending_risk_order(score: str) -> list[Column]:
    return [F.desc(score), F.col("asset_id").cast("string")]


def rank_by_date(df: DataFrame, score: str, rank_col: str = "annual_rank") -> DataFrame:
    """Rank pipes within each date by descending score, then by id as a string, and add `annual_asset_count`."""
    return with_rank(
        df,
        _descending_risk_order(score),
        ["as_of_date"],
        rank_col,
        "annual_asset_count",
    )


def prediction_table(
    scored: DataFrame, budget_pcts: Sequence[float] = BUDGET_PCTS
) -> DataFrame:
    """Add the yearly rank of `model_score`, its percentile and an `is_top_<n>pct` flag for each budget."""
    require_valid_budgets(budget_pcts)
    flags = {
        f"is_top_{pct:g}pct".replace(".", "_"): within_budget(
            "annual_rank", "annual_asset_count", pct
        )
        for pct in budget_pcts
    }
    percentile = "100 * (annual_asset_count - annual_rank + 1) / annual_asset_count"
    return derive(
        rank_by_date(scored, "model_score"), annual_risk_percentile=percentile, **flags
    )


def _rank_top_candidates(
    scored: DataFrame, score: str, label: str, cohort_cols: list[str], pct: float
) -> DataFrame:
    """Compute exact ranks for at least the top `pct` percent of each cohort, without sorting the remaining rows.

    The quantile sketch has a bounded rank error. Lowering the cutoff by several times that error keeps every top row.
    """
    quantile = max(0.0, 1 - pct / 100 - 4 / SKETCH_ACCURACY)
    cutoff = f"percentile_approx({score}, {literal(quantile)}, {SKETCH_ACCURACY})"
    cohort_stats = aggregate(
        scored,
        cohort_cols,
        pipes="count(*)",
        positives=f"count_if({label} = 1)",
        _floor=cutoff,
    )
    candidates = scored.select(*cohort_cols, "asset_id", score, label).join(
        F.broadcast(cohort_stats), cohort_cols
    )
    return with_rank(
        checkpoint(candidates.filter(f"{score} >= _floor")),
        _descending_risk_order(score),
        cohort_cols,
    )


def budget_yield(
    scored: DataFrame,
    score: str,
    label: str,
    by: Sequence[str],
    budget_pcts: Sequence[float] = BUDGET_PCTS,
) -> DataFrame:
    """Compute hits, precision, recall and lift for each budget, per year and pooled over the yearly selections.

    The `by` columns identify a small number of rankings. The input is read twice, so pass a stored or checkpointed one.
    """
    require_valid_budgets(budget_pcts)
    count_exprs, budgets = {}, []
    for index, pct in enumerate(budget_pcts):
        in_budget = within_budget("rank", "pipes", pct)
        count_exprs[f"inspected_{index}"] = f"count_if({in_budget})"
        count_exprs[f"hits_{index}"] = f"count_if({in_budget} AND {label} = 1)"
        budgets.append(
            {
                "budget_pct": f"{pct:g}",
                "inspected": f"inspected_{index}",
                "hits": f"hits_{index}",
            }
        )
    ranked = _rank_top_candidates(
        scored, score, label, [*by, "as_of_date"], max(budget_pcts)
    )
    yearly = aggregate(
        ranked, [*by, "as_of_date", "pipes", "positives"], **count_exprs
    ).selectExpr("*", explode_records(budgets))
    sum_exprs = {
        name: f"sum({name})" for name in ("inspected", "hits", "positives", "pipes")
    }
    pooled = aggregate(
        derive(yearly, period=PERIODS), [*by, "period", "budget_pct"], **sum_exprs
    )
    return derive(
        pooled,
        precision="hits / inspected",
        recall="hits / greatest(positives, 1)",
        lift="try_divide(hits / inspected, positives / pipes)",
    ).drop("pipes")
