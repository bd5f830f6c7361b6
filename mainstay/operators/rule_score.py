"""A rule-based points score that planners can verify by hand, used as the baseline for model evaluation."""

from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from mainstay.errors import InputError
from mainstay.functions.sql import array, literal, literal_list, translate
from mainstay.operators.budgets import rank_by_date, within_budget
from mainstay.operators.frames import aggregate, derive
from mainstay.schemas import PANEL_KEY, TARGET

PointThresholds = tuple[tuple[float, int], ...]

# Points column -> source feature. The order breaks ties between drivers with equal points.
POINT_INPUTS = {
    "break_points": "past_break_count",
    "material_points": "material",
    "age_points": "age_years",
    "length_points": "length_m",
    "size_points": "pipe_size",
}
MAX_REASONS = 3


@dataclass(frozen=True)
class PointScales:
    """Points per feature. Numeric scales are ascending (inclusive lower bound, points) pairs.

    Unknown values score 0. The defaults reflect engineering judgement: repeat breaks have the highest
    weight, then brittle materials and age, then long and narrow pipes.
    """

    past_break_count: PointThresholds = ((1, 20), (2, 30), (3, 38), (5, 45), (10, 50))
    material: dict[str, int] = field(
        default_factory=lambda: {
            "CI": 18,
            "AC": 14,
            "DI": 9,
            "ST": 9,
            "COP": 5,
            "CPP": 3,
        }
    )
    age_years: PointThresholds = ((20, 3), (40, 6), (60, 9), (80, 12))
    length_m: PointThresholds = ((25, 3), (50, 6), (100, 9), (200, 12))
    pipe_size: PointThresholds = ((0, 8), (150, 6), (200, 3), (300, 0))

    def __post_init__(self):
        increasing_scales = (self.past_break_count, self.age_years, self.length_m)
        for scale in (*increasing_scales, self.pipe_size):
            if sorted(scale) != list(scale):
                raise InputError(
                    f"the steps of a scale must be in rising order: {scale}"
                )
        for points in ([points for _, points in scale] for scale in increasing_scales):
            if sorted(points) != points:
                raise InputError("points must not fall as breaks, age or length rise")
        all_points = [
            *self.material.values(),
            *(
                points
                for scale in (*increasing_scales, self.pipe_size)
                for _, points in scale
            ),
        ]
        if min(all_points) < 0:
            raise InputError("points must not be negative")

    def points_sql(self, feature: str) -> str:
        scale = getattr(self, feature)
        if isinstance(scale, dict):
            return translate(feature, scale, 0)
        clauses = " ".join(
            f"WHEN {feature} >= {literal(bound)} THEN {points}"
            for bound, points in reversed(scale)
        )
        return f"CASE {clauses} ELSE 0 END"


def rule_scores(panel: DataFrame, scales: PointScales = PointScales()) -> DataFrame:
    """Compute the points per feature, total score, top three drivers and annual rank for each pipe-year."""
    points_exprs = [
        f"{scales.points_sql(feature)} AS {column}"
        for column, feature in POINT_INPUTS.items()
    ]
    scored = derive(
        panel.selectExpr(*PANEL_KEY, TARGET, *points_exprs),
        risk_score=" + ".join(POINT_INPUTS),
    )
    # Encode points and feature index in one integer, so a single sort orders by points descending, then by index.
    num_features = len(POINT_INPUTS)
    sorted_keys = f"sort_array({array(f'{i} - {num_features} * {column}' for i, column in enumerate(POINT_INPUTS))})"
    features = f"array({literal_list(POINT_INPUTS.values())})"
    drivers = [
        f"{features}[pmod({sorted_keys}[{i}], {num_features})] AS driver_{i + 1}"
        for i in range(MAX_REASONS)
    ]
    ranked = rank_by_date(scored, "risk_score")
    return ranked.selectExpr(
        *scored.columns, *drivers, "annual_rank", "annual_asset_count"
    )


def rule_score_backtest(
    scores: DataFrame, budget_pcts: tuple[int, ...] = (5, 10)
) -> DataFrame:
    """Compute yearly hits and recall among the top-scoring pipes for each budget percentage."""
    in_budget = {
        pct: within_budget("annual_rank", "annual_asset_count", pct)
        for pct in budget_pcts
    }
    counts = aggregate(
        scores,
        ["year(as_of_date) AS snapshot_year"],
        pipes="count(*)",
        positives=f"count_if({TARGET} = 1)",
        **{
            f"inspected_top_{pct}pct": f"count_if({condition})"
            for pct, condition in in_budget.items()
        },
        **{
            f"hits_top_{pct}pct": f"count_if({condition} AND {TARGET} = 1)"
            for pct, condition in in_budget.items()
        },
    )
    recall_exprs = {
        f"recall_top_{pct}pct": f"hits_top_{pct}pct / greatest(positives, 1)"
        for pct in budget_pcts
    }
    return derive(counts, **recall_exprs)
