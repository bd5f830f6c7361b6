"""Tests for break curves against a reference Kaplan-Meier estimator."""

import numpy as np
import pytest

from mainstay.errors import InputError
from mainstay.operators.curves import break_curves
from mainstay.operators.frames import literal_table
from tests.support import values

ROWS = "`soil.kind` string, duration_days double, event_observed boolean"


def reference_kaplan_meier(rows: list[tuple], days: int) -> float:
    """Compute the cumulative break probability row by row, ordering events before censored rows on tied durations."""
    ordered = sorted((duration, not observed) for _, duration, observed in rows)
    return 1 - np.prod(
        [
            1 - 1 / (len(ordered) - i)
            for i, (t, censored) in enumerate(ordered)
            if t <= days and not censored
        ]
    )


def test_curves_match_kaplan_meier_across_partitions_and_ties(spark, as_if_huge):
    rng = np.random.default_rng(0)
    soils = ["clay"] * 6 + ["sand", None]
    rows = [
        (soils[i % 8], float(rng.integers(1, 60)), bool(rng.random() < 0.6))
        for i in range(900)
    ]
    rows += [
        ("all break", 5.0, True),
        ("all break", 2.0, False),
        ("none breaks", 3.0, False),
    ]
    df = literal_table(spark, [*rows, ("clay", None, True)], ROWS)
    curves = break_curves(df, ["soil.kind"], [1, 5, 40, 99]).collect()
    assert len(curves) == 5 * 4
    for soil, days, *counts, probability, _ in curves:
        group = [row for row in rows if row[0] == soil]
        assert counts == [
            len(group),
            sum(row[1] <= days and row[2] for row in group),
            sum(row[1] > days for row in group),
        ]
        assert probability == pytest.approx(
            reference_kaplan_meier(group, days), abs=1e-12
        )


def test_uncensored_curve_equals_proportion_with_binomial_standard_error(spark):
    df = literal_table(
        spark, [("clay", float(day), True) for day in range(1, 101)], ROWS
    )
    assert tuple(break_curves(df, days=[20]).first()) == pytest.approx(
        (20, 100, 20, 80, 0.2, 0.04)
    )
    assert break_curves(df.limit(0), ["soil.kind"]).count() == 0
    for group_columns, days in ((["absent"], [1]), ([], [0]), ([], [2, 2])):
        with pytest.raises(InputError):
            break_curves(df, group_columns, days)
