"""Tests for the booster's data pass against row-by-row reference sums on synthetic bins."""

import math

import numpy as np
import pytest
from mainstay.models.losses import SurvivalLoss

SIZES = [256, 7, 3, 300, 12, 40]


def test_censored_loss_matches_erfc_for_positive_and_negative_residuals():
    residuals = np.linspace(-30, 30, 601)
    tail_probs = np.array(
        [math.erfc(residual / math.sqrt(2)) / 2 for residual in residuals]
    )
    loss, gradient, _ = SurvivalLoss()(residuals, False, 0.0)
    np.testing.assert_allclose(np.exp(-loss), tail_probs, rtol=1e-12)
    np.testing.assert_allclose(
        -gradient,
        np.exp(-(residuals**2) / 2) / math.sqrt(2 * math.pi) / tail_probs,
        rtol=1e-12,
    )
