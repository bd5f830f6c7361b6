"""Accelerated failure time (AFT) losses, where log(days to break) = margin + scale * standardized error."""

import math
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from mainstay.errors import InputError
from mainstay.models.normal import log_normal_density, log_tail_and_hazard, normal_cdf

# Large enough for the extreme value CDF to saturate at 1, and small enough that sums of squares do not overflow.
_MAX_EXPONENT = 100.0


def _normal_terms(z: np.ndarray, observed: np.ndarray) -> tuple[np.ndarray, ...]:
    if np.all(observed):
        return -log_normal_density(z), z, np.ones_like(z)
    log_tail, hazard = log_tail_and_hazard(z)
    censored_terms = -log_tail, hazard, hazard * (hazard - z)
    if not np.any(observed):
        return censored_terms
    return tuple(
        np.where(observed, *pair)
        for pair in zip((-log_normal_density(z), z, 1.0), censored_terms)
    )


def _logistic_cdf(z: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -z))


def _logistic_terms(z: np.ndarray, observed: np.ndarray) -> tuple[np.ndarray, ...]:
    softplus = np.maximum(z, 0) + np.log1p(np.exp(-np.abs(z)))
    multiplier = 1.0 + observed
    cdf = np.exp(z - softplus)
    return (
        multiplier * softplus - observed * z,
        multiplier * cdf - observed,
        multiplier * cdf * (1 - cdf),
    )


def _extreme_cdf(z: np.ndarray) -> np.ndarray:
    return -np.expm1(-np.exp(np.minimum(z, _MAX_EXPONENT)))


def _extreme_terms(z: np.ndarray, observed: np.ndarray) -> tuple[np.ndarray, ...]:
    hazard = np.exp(np.minimum(z, _MAX_EXPONENT))
    return hazard - observed * z, hazard - observed, hazard


class _Distribution(NamedTuple):
    """An AFT error distribution.

    `terms` returns the negative log density (negative log survival for censored rows) and its first two derivatives.
    """

    terms: Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, ...]]
    cdf: Callable[[np.ndarray], np.ndarray]
    median: float


# These error distributions give log-normal, log-logistic and Weibull survival times, respectively.
DISTRIBUTIONS = {
    "normal": _Distribution(_normal_terms, normal_cdf, 0.0),
    "logistic": _Distribution(_logistic_terms, _logistic_cdf, 0.0),
    "extreme": _Distribution(_extreme_terms, _extreme_cdf, math.log(math.log(2))),
}


@dataclass(frozen=True)
class SurvivalLoss:
    """AFT loss with a given error distribution and scale. Scoring must use the same settings as training."""

    distribution: str = "normal"
    scale: float = 1.0

    def __post_init__(self):
        if self.distribution not in DISTRIBUTIONS:
            raise InputError(
                f"the distribution must be one of {list(DISTRIBUTIONS)}, not {self.distribution}"
            )
        if not 0 < self.scale < math.inf:
            raise InputError(f"the scale must be positive, not {self.scale}")
        object.__setattr__(self, "scale", float(self.scale))

    def __call__(
        self, log_days: np.ndarray, observed: np.ndarray, margin: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return each row's negative log-likelihood, and its gradient and Hessian with respect to the margin."""
        residual = log_days - margin
        terms_fn = DISTRIBUTIONS[self.distribution].terms
        loss, grad, hess = terms_fn(
            residual if self.scale == 1 else residual / self.scale, observed
        )
        if np.any(observed):
            loss = loss + observed * (log_days + math.log(self.scale))
        return (
            (loss, -grad, hess)
            if self.scale == 1
            else (loss, grad / -self.scale, hess / self.scale**2)
        )

    def risk(self, log_days: np.ndarray, margin: np.ndarray) -> np.ndarray:
        """Return the probability of a break within `exp(log_days)` days."""
        return DISTRIBUTIONS[self.distribution].cdf((log_days - margin) / self.scale)

    @property
    def median_error(self) -> float:
        """The offset added to the margin to get the log of the median survival time."""
        return self.scale * DISTRIBUTIONS[self.distribution].median
