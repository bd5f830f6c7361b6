"""Vectorized standard normal distribution functions. Neither Spark SQL nor NumPy provides the error function (erf)."""

import math

import numpy as np
from numpy.polynomial import chebyshev

_TAIL_PIVOT = 4.0
_TAIL_POLYNOMIAL_DEGREE = 22


def _fit_tail_coefficients() -> np.ndarray:
    """Fit Q(x) exp(x^2 / 2), where Q is the upper tail probability, as a polynomial in (x - pivot) / (x + pivot).

    The scaled tail is smooth in that variable over all x >= 0, so a single polynomial has a relative
    error near 1e-13 everywhere.
    """
    t = chebyshev.chebpts2(200) * 0.9 - 0.1
    points = _TAIL_PIVOT * (1 + t) / (1 - t) / math.sqrt(2)
    values = np.array(
        [math.erfc(point) * math.exp(point * point) / 2 for point in points]
    )
    return chebyshev.cheb2poly(
        chebyshev.chebfit(t, values, _TAIL_POLYNOMIAL_DEGREE, w=1 / values)
    )


_TAIL_COEFFICIENTS = _fit_tail_coefficients()


def _scaled_tail(z: np.ndarray) -> np.ndarray:
    abs_z = np.abs(z)
    t = (abs_z - _TAIL_PIVOT) / (abs_z + _TAIL_PIVOT)
    # Apply Horner's rule in place. NumPy's polyval allocates two new arrays per coefficient.
    result = np.full(np.shape(t), _TAIL_COEFFICIENTS[-1])
    for coefficient in _TAIL_COEFFICIENTS[-2::-1]:
        result *= t
        result += coefficient
    return result


def normal_cdf(z: np.ndarray) -> np.ndarray:
    smaller_tail = np.exp(-0.5 * z * z) * _scaled_tail(z)
    return np.where(z > 0, 1 - smaller_tail, smaller_tail)


def log_normal_density(z: np.ndarray) -> np.ndarray:
    return -0.5 * z * z - 0.5 * math.log(2 * math.pi)


def log_tail_and_hazard(z: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the log upper tail probability and the hazard. Both stay finite where the tail would underflow."""
    z = np.asarray(z)
    scaled_tail = _scaled_tail(z)
    exponent = -0.5 * z * z
    unnormalized_pdf = np.exp(exponent)
    neg_cdf = -unnormalized_pdf * scaled_tail
    log_tail = np.log1p(neg_cdf)
    hazard = unnormalized_pdf / (1 + neg_cdf)
    # Few censored rows survive past their predicted time (z >= 0), so recompute only those.
    if len(upper_indices := np.flatnonzero(z >= 0)):
        log_tail.put(
            upper_indices,
            np.log(scaled_tail.take(upper_indices)) + exponent.take(upper_indices),
        )
        hazard.put(upper_indices, 1 / scaled_tail.take(upper_indices))
    hazard *= 1 / math.sqrt(2 * math.pi)
    return log_tail, hazard


def log_normal_tail(z: np.ndarray) -> np.ndarray:
    return log_tail_and_hazard(z)[0]
