"""Compare model rankings with the rule-based score by the number of failing pipes each selects for inspection."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from mainstay.errors import InputError
from mainstay.functions.sql import literal, explode_records
from mainstay.operators.budgets import require_valid_budgets, within_budget
from mainstay.operators.frames import aggregate, derive, union_all
from mainstay.plans.outputs import Output
from mainstay.schemas import FITTING_SPLITS, PANEL_KEY, TARGET
from mainstay.sources.storage import checkpoint

COMPARISON_BUDGET_PCTS = (1, 2, 5, 10)
_COMMON_COLUMNS = (TARGET, "annual_asset_count", "split")


def _align_rankings(rankings: Mapping[str, DataFrame]) -> DataFrame:
    """Pivot the rankings to one row per panel key, with one rank column per ranking.

    `aligned` is true if the key appears exactly once in every ranking, with the same label, cohort size and split.
    """
    unioned_df = union_all(
        df.selectExpr(
            *PANEL_KEY, *_COMMON_COLUMNS, "annual_rank", f"{literal(name)} AS ranking"
        )
        for name, df in rankings.items()
    )
    cardinality_checks = (
        f"count_if(ranking = {literal(name)}) = 1" for name in rankings
    )
    consistency_checks = (
        f"min({name}) = max({name}) AND count({name}) = count(*)"
        for name in _COMMON_COLUMNS
    )
    return aggregate(
        unioned_df,
        PANEL_KEY,
        aligned=" AND ".join([*cardinality_checks, *consistency_checks]),
        **{name: f"max({name})" for name in _COMMON_COLUMNS},
        **{
            f"{name}_rank": f"max(IF(ranking = {literal(name)}, annual_rank, NULL))"
            for name in rankings
        },
    )


def compare_rankings(
    rankings: Mapping[str, DataFrame],
    output: str,
    budget_pcts: Sequence[float] = COMPARISON_BUDGET_PCTS,
) -> DataFrame:
    """Write and return the `comparison` table of each ranking's hits per held-out split and budget.

    The first ranking is the reference the others are compared against. Each ranking must contain the panel key, label,
    split, `annual_rank` and `annual_asset_count`. Pipes are selected per year, then counts are summed across years.
    Raises `InputError` if the rankings differ in their rows or labels.
    """
    require_valid_budgets(budget_pcts)
    reference, *challengers = rankings

    def build_count_exprs(split: str, pct: float) -> dict[str, str]:
        count_sql = f"count_if(split = {literal(split)} AND {{}})".format
        budget_filters = {
            name: within_budget(f"{name}_rank", "annual_asset_count", pct)
            for name in rankings
        }
        return {
            "split": literal(split),
            "budget_pct": f"{pct:g}",
            "sample_count": count_sql("true"),
            "positives": count_sql(f"{TARGET} = 1"),
            "inspected": count_sql(budget_filters[reference]),
            **{
                f"{name}_hits": count_sql(f"{TARGET} = 1 AND {condition}")
                for name, condition in budget_filters.items()
            },
        }

    counts_expr = explode_records(
        build_count_exprs(split, pct) for split in FITTING_SPLITS for pct in budget_pcts
    )
    counts_df = checkpoint(
        _align_rankings(rankings).selectExpr(
            "count_if(aligned IS NOT TRUE) AS misaligned", counts_expr
        )
    )
    if misaligned_count := counts_df.first().misaligned:
        raise InputError(
            f"the rankings differ in the rows, labels or cohorts of {misaligned_count} pipe-years"
        )
    comparison_df = derive(
        counts_df.drop("misaligned"),
        **{
            f"{name}_recall": f"{name}_hits / greatest(positives, 1)"
            for name in rankings
        },
        **{
            f"{name}_beats_{reference}": f"{name}_hits > {reference}_hits"
            for name in challengers
        },
    )
    writer = Output(counts_df.sparkSession, output, "ranking_comparison")
    written_df = writer.table("comparison", comparison_df)
    writer.finish()
    return written_df
