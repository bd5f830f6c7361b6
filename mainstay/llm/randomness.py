"""Statistical randomness tests for short strings, implemented as Spark expressions.

Each string is matched to the narrowest encoding that fits it and tested against uniform, independent draws from that
alphabet. The combined p-value is uniformly distributed for generated keys, and near 0 for words, names and paths.
"""

import math
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column
from pyspark.sql import functions as F

from mainstay.llm.expressions import let, total

# Encoding name -> (detection regex, alphabet split by character class), ordered narrowest first.
# Words (single-case letters only) and numbers (digits only) fall through to base62, where they fail the tests.
ENCODINGS = {
    "hex": ("(?=.*[a-f])[0-9a-f]+", (digits, "abcdef")),
    "upper_hex": ("(?=.*[A-F])[0-9A-F]+", (digits, "ABCDEF")),
    "base32": ("(?=.*[2-7])[2-7A-Z]+", ("234567", ascii_uppercase)),
    "base36": ("(?=.*[0-9])(?=.*[a-z])[0-9a-z]+", (digits, ascii_lowercase)),
    "upper_base36": ("(?=.*[0-9])(?=.*[A-Z])[0-9A-Z]+", (digits, ascii_uppercase)),
    "base62": ("[0-9A-Za-z]+", (digits, ascii_uppercase, ascii_lowercase)),
    "base64": (".+", ("+/" + digits, ascii_uppercase, ascii_lowercase)),
}


def detect_encoding(token: Column) -> Column:
    return F.coalesce(
        *(
            F.when(token.rlike(f"^{pattern}$"), name)
            for name, (pattern, _) in ENCODINGS.items()
        )
    )


def _normal_tail(z: Column) -> Column:
    """Return the standard normal upper-tail probability, using Page's logistic approximation."""
    clamped = F.greatest(F.least(z, F.lit(12.0)), F.lit(-12.0))
    return let(
        clamped,
        lambda x: 1 / (1 + F.exp(math.sqrt(8 / math.pi) * x * (1 + 0.044715 * x * x))),
    )


def _chi_squared_tail(statistic: Column, degrees_of_freedom: Column) -> Column:
    """Return the chi-squared upper-tail probability, using the Wilson-Hilferty approximation."""
    variance = 2 / (9 * degrees_of_freedom)
    return _normal_tail(
        (F.cbrt(statistic / degrees_of_freedom) - 1 + variance) / F.sqrt(variance)
    )


def _two_sided_p_value(deviation: Column, variance: Column) -> Column:
    """Return the two-sided z-test p-value, or 0 for zero variance, which indicates a constant, non-random string."""
    return let(
        variance,
        lambda v: F.when(
            v > 0, 2 * _normal_tail(F.abs(deviation) / F.sqrt(v))
        ).otherwise(0.0),
    )


def _symbol_uniformity_test(token: Column, alphabet: Column, n: Column) -> Column:
    counts = F.transform(
        F.split(alphabet, ""),
        lambda symbol: n - F.octet_length(F.replace(token, symbol)),
    )
    sum_of_squares = total(F.transform(counts, lambda count: count * count))
    return _chi_squared_tail(
        sum_of_squares * F.length(alphabet) / n - n, F.length(alphabet) - 1
    )


def _class_uniformity_test(
    token: Column, char_classes: Column, alphabet: Column, n: Column
) -> Column:
    """Run a chi-squared test on character class counts. Pooling retains power for strings shorter than the alphabet."""

    def chi_squared_term(char_class: Column) -> Column:
        count = n - F.octet_length(
            F.call_function("translate", token, char_class, F.lit(""))
        )
        return count * count * F.length(alphabet) / (n * F.length(char_class))

    return _chi_squared_tail(
        total(F.transform(char_classes, chi_squared_term)) - n, F.size(char_classes) - 1
    )


def _zip_with_next(values: Column, combine) -> Column:
    return F.zip_with(
        F.slice(values, 1, F.size(values) - 1),
        F.slice(values, 2, F.size(values) - 1),
        combine,
    )


def _runs_test(values: Column, n: Column) -> Column:
    """Test whether consecutive symbols cross the alphabet's midpoint with probability 1/2."""
    crossings = total(
        _zip_with_next(
            values, lambda value, next_value: (value * next_value < 0).cast("double")
        )
    )
    return _two_sided_p_value(crossings - (n - 1) / 2, (n - 1) / 4)


def _serial_correlation_test(values: Column, n: Column) -> Column:
    def compute_p_value(centred: Column) -> Column:
        sum_of_products = total(
            _zip_with_next(centred, lambda value, next_value: value * next_value)
        )
        sum_of_squares = total(F.transform(centred, lambda value: value * value))
        return let(
            sum_of_squares,
            lambda s: _two_sided_p_value(
                sum_of_products + s / n, F.pow(s * (n - 2) / n, 2) / (n - 1)
            ),
        )

    return let(
        let(
            total(values) / n,
            lambda mean: F.transform(values, lambda value: value - mean),
        ),
        compute_p_value,
    )


def _combine_p_values(p_values: list[Column]) -> Column:
    """Combine p-values using Fisher's method with Brown's correction.

    The four tests are correlated, so they count as three independent tests.
    """
    statistic = (
        sum(-F.log(F.greatest(p_value, F.lit(1e-100))) for p_value in p_values)
        * 3
        / len(p_values)
    )
    return let(statistic, lambda s: F.exp(-s) * (1 + s + s * s / 2))


def randomness_p_value(token: Column, encoding: Column) -> Column:
    """Return Fisher's combined p-value of the symbol uniformity, class uniformity, runs and serial correlation tests."""
    classes_by_encoding = F.create_map(
        *(
            F.lit(item)
            for name, (_, char_classes) in ENCODINGS.items()
            for item in (name, list(char_classes))
        )
    )

    def run_tests(inputs: Column) -> Column:
        midpoint = (F.length(inputs.alphabet) + 1) / 2
        values = F.transform(
            F.split(inputs.token, ""),
            lambda symbol: F.position(symbol, inputs.alphabet) - midpoint,
        )
        uniformity_p_values = [
            _symbol_uniformity_test(inputs.token, inputs.alphabet, inputs.n),
            _class_uniformity_test(
                inputs.token, inputs.classes, inputs.alphabet, inputs.n
            ),
        ]
        return let(
            values,
            lambda v: _combine_p_values(
                [
                    *uniformity_p_values,
                    _runs_test(v, inputs.n),
                    _serial_correlation_test(v, inputs.n),
                ]
            ),
        )

    def build_test_inputs(char_classes: Column) -> Column:
        return F.struct(
            F.translate(token, "-_", "+/").alias("token"),
            F.length(token).cast("double").alias("n"),
            char_classes.alias("classes"),
            F.array_join(char_classes, "").alias("alphabet"),
        )

    return let(let(classes_by_encoding[encoding], build_test_inputs), run_tests)
