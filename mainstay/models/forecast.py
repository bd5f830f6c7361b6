"""Forecast the number of pipes that break per group and planning horizon, for crew and renewal budgeting."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from mainstay.functions.sql import explode_records
from mainstay.models.bundle import SurvivalModel
from mainstay.models.calibration import with_calibrated_risks
from mainstay.models.trees import with_raw_risks
from mainstay.operators.frames import aggregate

PLANNING_MONTHS = (6, 12, 24, 36, 60)


def break_forecast(
    snapshot_df: DataFrame,
    model: SurvivalModel,
    by: Sequence[str] = ("pressure_zone", "material"),
    horizon_months: Sequence[int] = PLANNING_MONTHS,
    scale: float | None = None,
) -> DataFrame:
    """Sum the risks per group and horizon to get the expected number of pipes with at least one break.

    Null grouping keys are retained. The calibrated sum is null for horizons without a calibrator.
    `scale` defaults to the model's fitted scale.
    """
    raw_df = with_raw_risks(
        snapshot_df, model.forest, sorted({*horizon_months, *model.calibrators}), scale
    )
    horizons = (
        {
            "horizon_months": str(months),
            "raw": f"raw_risk_{months}m",
            "calibrated": (
                f"risk_{months}m" if months in model.calibrators else "double(NULL)"
            ),
        }
        for months in sorted(set(horizon_months))
    )
    risks_df = with_calibrated_risks(
        raw_df, model.calibrators, list(model.calibrators)
    ).selectExpr(*by, explode_records(horizons))
    sum_exprs = {
        f"{kind}_expected_pipes": f"sum({kind})" for kind in ("raw", "calibrated")
    }
    return aggregate(risks_df, [*by, "horizon_months"], pipes="count(*)", **sum_exprs)
