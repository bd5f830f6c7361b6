"""Tests for scalar functions, using Python's parsers and math functions as the reference."""

import math
import random
from datetime import datetime

import numpy as np
import pytest

from mainstay.functions import cells
from mainstay.functions.durations import add_months, days_between
from mainstay.functions.formatting import export_number
from mainstay.functions.sql import literal, total
from mainstay.models.normal import log_normal_tail, normal_cdf
from mainstay.operators.frames import literal_table
from tests.support import values


def evaluate(spark, expression, inputs, data_type="string"):
    df = literal_table(spark, enumerate(inputs), f"id int, v {data_type}")
    return values(df, expression, by="id")


def edge_case_doubles():
    rng = random.Random(1)
    rounding_ties = [
        float(f"{rng.randrange(100_000, 999_999)}5e{rng.randint(-14, 14)}")
        for _ in range(4_000)
    ]
    random_values = [
        rng.uniform(-10, 10) * 10 ** rng.randint(-30, 30) for _ in range(4_000)
    ]
    boundaries = [
        0.0,
        150.0,
        1e-4,
        9.999995e-5,
        999_999.5,
        999_999.4,
        1e6,
        100_000.5,
        100_001.5,
        0.5,
        1e-300,
        1e300,
    ]
    return [
        *rounding_ties,
        *random_values,
        *boundaries,
        *(n / 128 for n in range(1, 3_000)),
    ]


def test_literals_preserve_quotes_escapes_and_variable_references(spark):
    texts = ["it's", "back\\slash", "${spark.app.name}", "CÔTE\n😀", "100%_", ""]
    assert list(spark.range(1).selectExpr(*map(literal, texts)).first()) == texts


def test_sum_of_many_terms_passes_query_analysis(spark):
    assert spark.range(1).selectExpr(
        total([f"(id + {n}D)" for n in range(1_500)])
    ).first()[0] == sum(range(1_500))


def test_trim_to_null_strips_only_unicode_whitespace(spark):
    padded = "\N{NO-BREAK SPACE}\t a  b\N{EM SPACE}\r\n"
    zero_width = "\N{ZERO WIDTH SPACE}x"
    trimmed = evaluate(
        spark,
        cells.trim_to_null("v"),
        [padded, "", " \n", None, "N/A", "07", zero_width],
    )
    assert trimmed == ["a  b", None, None, None, "N/A", "07", zero_width]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_number_parses_only_finite_ascii_decimals(spark, configure, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    valid = ["150", ".5", "300.", "+1.5e2", "007", " -1\t", "1E-3"]
    invalid = [
        "NaN",
        "Infinity",
        "1d",
        "1f",
        "1,5",
        "150mm",
        "0x10",
        "1e999",
        "-1e999",
        ".",
        "1e",
        "١٢",
        "",
        "1 2",
    ]
    assert evaluate(spark, cells.number("v"), valid + invalid) == [
        *map(float, valid),
        *[None] * len(invalid),
    ]


def test_parse_timestamp_matches_strptime(spark):
    def parse_or_none(text):
        try:
            return datetime.strptime(text, "%m/%d/%Y %I:%M:%S %p")
        except ValueError:
            return None

    days = [
        f"{month}/{day:02}/{year} 1:2:3 pm"
        for year in (1900, 2024)
        for month in range(14)
        for day in range(33)
    ]
    leap_days = [f"02/29/{year:04} 12:00:00 AM" for year in range(10_000)]
    times = [
        f"1/1/2020 {hour}:{minute}:00 AM"
        for hour in range(14)
        for minute in (0, 59, 60)
    ]
    texts = [*days, *leap_days, *times, "3/14/2021 2:30:00 AM", "10/10/1582 1:00:00 PM"]
    assert evaluate(spark, cells.parse_timestamp("v"), texts) == list(
        map(parse_or_none, texts)
    )


def test_parse_timestamp_returns_null_for_unsupported_formats(spark):
    texts = [
        "2021-03-09",
        "3/9/21 4:05:00 PM",
        "3/9/2021",
        "3/9/2021  4:05:00 PM",
        "003/9/2021 4:05:00 PM",
    ]
    texts += ["3/9/2021 4:05:60 PM", "3/9/2021 4:05:00 PM approx", "", None]
    assert evaluate(spark, cells.parse_timestamp("v"), texts) == [None] * len(texts)


def test_durations_ignore_daylight_saving(spark):
    durations = evaluate(
        spark,
        days_between("v", add_months("v", 1)),
        [datetime(2021, 3, 1, 2, 30)],
        "timestamp_ntz",
    )
    assert durations == [31.0]


def test_normal_distribution_matches_error_function():
    points = np.linspace(-37, 37, 5_001)
    expected = np.array([math.erfc(-point / math.sqrt(2)) / 2 for point in points])
    np.testing.assert_allclose(normal_cdf(points), expected, rtol=1e-12)
    np.testing.assert_allclose(np.exp(log_normal_tail(-points)), expected, rtol=1e-12)


def test_normal_functions_are_finite_in_extreme_tails():
    assert normal_cdf(np.array([-1e4, 1e4])).tolist() == [0.0, 1.0]
    assert log_normal_tail(np.array([100.0]))[0] == pytest.approx(
        -5_000 - math.log(100 * math.sqrt(2 * math.pi))
    )


def test_exported_numbers_have_at_most_twelve_significant_digits(spark):
    numbers = edge_case_doubles()
    texts = evaluate(spark, export_number("v"), numbers, "double")
    assert (
        max(
            len(text.lower().split("e")[0].replace(".", "").strip("-0"))
            for text in texts
        )
        == 12
    )
    np.testing.assert_allclose(list(map(float, texts)), numbers, rtol=5.1e-12)
