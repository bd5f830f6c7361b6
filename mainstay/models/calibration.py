"""Platt scaling: a per-horizon logistic mapping from the forest's raw risk to the observed event rate."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from mainstay.errors import InputError
from mainstay.functions.probability import clip, logit, sigmoid
from mainstay.functions.sql import literal, literal_list
from mainstay.models.fitting import minimize
from mainstay.operators.frames import aggregate, derive
from mainstay.operators.panel import horizon_outcomes
from mainstay.schemas import HORIZON_MONTHS
from mainstay.sources.storage import checkpoint

RISK_CLIP = 1e-9


@dataclass(frozen=True)
class Calibrator:
    """Platt scaling parameters for one horizon. The counts describe the calibration data and are 0 if unknown."""

    slope: float
    intercept: float
    row_count: int = 0
    positive_count: int = 0


def _log_odds(risk_expr: str) -> str:
    return logit(clip(risk_expr, RISK_CLIP, 1 - RISK_CLIP))


def with_calibrated_risks(
    scored_df: DataFrame,
    calibrators: dict[int, Calibrator],
    horizon_months: Sequence[int] = HORIZON_MONTHS,
) -> DataFrame:
    """Add `risk_<n>m` columns, non-decreasing across horizons. Horizons without a calibrator use the raw risk."""

    def build_risk_expr(months: int) -> str:
        if months not in calibrators:
            return f"raw_risk_{months}m"
        calibrator = calibrators[months]
        return sigmoid(
            f"{literal(calibrator.intercept)} + {literal(calibrator.slope)} * {_log_odds(f'raw_risk_{months}m')}"
        )

    columns = [f"risk_{months}m" for months in sorted(horizon_months)]
    risks_df = derive(
        scored_df, **dict(zip(columns, map(build_risk_expr, sorted(horizon_months))))
    )
    return derive(
        risks_df,
        **{
            columns[i]: f"greatest({', '.join(columns[: i + 1])})"
            for i in range(1, len(columns))
        },
    )


def _objective(
    tallies: DataFrame, horizons: list[int], at: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Compute the loss, gradient and Hessian for all horizons in one pass. `at` interleaves intercepts and slopes."""
    slot_expr = (
        f"2 * int(array_position(array({literal_list(horizons)}), horizon_months) - 1)"
    )
    parameters = f"array({literal_list(at)})"
    logits_df = tallies.selectExpr(
        "*",
        f"{slot_expr} AS slot",
        f"{parameters}[slot] + {parameters}[slot + 1] * x AS z",
    )
    residual = "(n * p - positives)"
    curvature = "n * p * (1 - p)"
    sums_df = aggregate(
        derive(logits_df, p=sigmoid("z")),
        ["slot"],
        loss="sum(n * (greatest(z, 0) + log1p(exp(-abs(z)))) - positives * z)",
        gradient=f"array(sum({residual}), sum({residual} * x))",
        hessian=f"array(sum({curvature}), sum({curvature} * x), sum({curvature} * x), sum({curvature} * x * x))",
    )
    penalty = np.tile([0.0, 1.0], len(horizons))
    objective = penalty @ at**2 / 2
    gradient = penalty * at
    hessian = np.diag(penalty)
    for row in sums_df.collect():
        param_slice = slice(row.slot, row.slot + 2)
        objective += row.loss
        gradient[param_slice] += row.gradient
        hessian[param_slice, param_slice] += np.reshape(row.hessian, (2, 2))
    return objective, gradient, hessian


def fit_calibrators(
    scored_df: DataFrame, cutoff: datetime, require_all: bool = True
) -> dict[int, Calibrator]:
    """Fit calibrators by minimizing log loss plus half the squared slope on rows whose window ends by the cutoff.

    Raises `InputError` if a horizon has only one class. A horizon with no complete window also raises,
    unless `require_all` is False, in which case it is skipped.
    """
    observed_df = horizon_outcomes(scored_df, cutoff, risk="raw_risk_{}m").filter(
        "known"
    )
    group_keys = ["horizon_months", f"{_log_odds('risk')} AS x"]
    tallies = checkpoint(
        aggregate(observed_df, group_keys, n="count(*)", positives="sum(broke)")
    )
    totals = aggregate(
        tallies, ["horizon_months"], n="sum(n)", positives="sum(positives)"
    ).collect()
    counts = {months: (n, positives) for months, n, positives in sorted(totals)}
    horizons = [
        months for months, (n, positives) in counts.items() if 0 < positives < n
    ]
    if invalid_horizons := [
        months
        for months in (HORIZON_MONTHS if require_all else counts)
        if months not in horizons
    ]:
        raise InputError(
            f"these horizons lack a class to calibrate on: {invalid_horizons}"
        )
    if not horizons:
        return {}
    parameters = minimize(
        partial(_objective, tallies, horizons), np.tile([0.0, 1.0], len(horizons))
    )
    horizon_params = zip(horizons, parameters.reshape(-1, 2).tolist())
    return {
        months: Calibrator(slope, intercept, *counts[months])
        for months, (intercept, slope) in horizon_params
    }
