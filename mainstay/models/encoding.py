"""Feature encoding: null imputation, standardization and one-hot encoding of model inputs."""

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from mainstay.errors import InputError
from mainstay.functions.sql import array, identifier, literal
from mainstay.operators.frames import (
    aggregate,
    collect_bounded,
    run_concurrently,
    literal_table,
)
from mainstay.operators.quantiles import exact_medians, compute_histograms
from mainstay.schemas import MODEL_INPUTS

# Each task holds the full model in memory. This many features or tree nodes use about 1 GB.
MAX_MODEL_ROWS = 2_000_000


@dataclass(frozen=True)
class Feature:
    """An encoded feature, computed as (v - center) / spread, where v depends on `feature_kind`:

    * `number`: the input, or `fill_number` if it is null;
    * `missing`: 1 if the input is null, else 0;
    * `category`: 1 if the input, or `fill_text` if it is null, equals `category`, else 0;
    * `constant`: 1.
    """

    feature_name: str
    source_feature: str
    feature_kind: str
    category: str = ""
    fill_text: str = ""
    fill_number: float = 0.0
    center: float = 0.0
    spread: float = 1.0
    logit_weight: float = 0.0

    def __post_init__(self):
        if not all(map(math.isfinite, (self.fill_number, self.center, self.spread))):
            raise InputError(f"the encoding of {self.feature_name} is not finite")

    def scaled(self, value):
        return (value - self.center) / self.spread

    @property
    def sql(self) -> str:
        """The Spark SQL expression that computes this feature."""
        source = identifier(self.source_feature)
        scaled_one = literal(self.scaled(1.0))
        scaled_zero = literal(self.scaled(0.0))
        if self.feature_kind == "number":
            imputed = f"coalesce(double({source}), {literal(self.fill_number)})"
            return f"(({imputed} - {literal(self.center)}) / {literal(self.spread)})"
        if self.feature_kind == "missing":
            return f"IF({source} IS NULL, {scaled_one}, {scaled_zero})"
        if self.feature_kind == "category":
            return f"IF(coalesce(string({source}), {literal(self.fill_text)}) = {literal(self.category)}, {scaled_one}, {scaled_zero})"
        return scaled_one

    def encode(self, source: pa.Array) -> np.ndarray:
        """Encode an Arrow array the same way as `sql`, so tree UDFs only need the raw input columns."""
        if self.feature_kind == "number":
            values = source.cast(pa.float64()).fill_null(self.fill_number)
        elif self.feature_kind == "missing":
            values = source.is_null()
        else:
            values = pc.equal(source, self.category).fill_null(
                self.fill_text == self.category
            )
        return self.scaled(values.to_numpy(zero_copy_only=False))


INTERCEPT = Feature("intercept", "", "constant")


def non_constant_features(features: Sequence[Feature]) -> list[Feature]:
    return [feature for feature in features if feature.feature_kind != "constant"]


def group_by_input(features: Iterable[Feature]) -> dict[str, list[Feature]]:
    grouped = {}
    for feature in features:
        grouped.setdefault(feature.source_feature, []).append(feature)
    return grouped


@dataclass(frozen=True)
class FittedEncoding:
    """Fitted features, with the row count, histograms and category counts of the training data."""

    features: list[Feature]
    row_count: int
    histograms: dict[str, pd.DataFrame]
    categories: dict[str, dict[str, int]]


def _numeric_feature(
    name: str, buckets: pd.DataFrame, median: float, row_count: int
) -> Feature:
    """Build a median-imputed, standardized feature from a histogram.

    Imputed rows are treated as an extra bucket at the median, which avoids another pass for the mean and variance.
    """
    if buckets.low.min() == buckets.high.max():
        return Feature(name, name, "number", fill_number=median, center=median)
    # Rescale by the largest magnitude, rounded down to a power of two, to avoid overflow when squaring.
    scale = np.ldexp(0.5, np.frexp(max(-buckets.low.min(), buckets.high.max()))[1])
    counts = np.append(buckets.n, row_count - buckets.n.sum())
    means = np.append(buckets.average, median) / scale
    center = np.average(means, weights=counts)
    variance = np.average(
        np.append(buckets.deviation / scale, 0.0) ** 2 + (means - center) ** 2,
        weights=counts,
    )
    stddev = float(scale * variance**0.5) or 1.0
    return Feature(
        name,
        name,
        "number",
        fill_number=median,
        center=float(scale * center),
        spread=stddev,
    )


def _missing_indicator(name: str, null_rate: float) -> Feature:
    return Feature(
        f"{name}:missing",
        name,
        "missing",
        center=null_rate,
        spread=(null_rate * (1 - null_rate)) ** 0.5,
    )


def _category_features(name: str, counts: dict[str, int]) -> list[Feature]:
    mode = min(counts, key=lambda value: (-counts[value], value), default="")
    return [
        Feature(f"{name}={value}", name, "category", value, mode)
        for value in sorted(counts)
    ]


def _count_categories(
    df: DataFrame, columns: Sequence[str]
) -> tuple[int, dict[str, dict[str, int]]]:
    """Return the total row count and the non-null value counts for each column."""
    unpivoted_df = df.selectExpr(
        f"posexplode({array([literal(''), *map(identifier, columns)])}) AS (slot, value)"
    )
    counts_df = aggregate(
        unpivoted_df.where("value IS NOT NULL"), ["slot", "value"], n="count(*)"
    )
    value_counts = [{} for _ in range(len(columns) + 1)]
    for row in collect_bounded(counts_df, "the list of categories", MAX_MODEL_ROWS):
        value_counts[row["slot"]][row["value"]] = row["n"]
    return value_counts[0].get("", 0), dict(zip(columns, value_counts[1:]))


def fit_encoding(df: DataFrame, inputs: Sequence[str] = MODEL_INPUTS) -> FittedEncoding:
    """Fit exact medians, means and standard deviations for numeric inputs, and categories for string inputs.

    Materialize or cache `df` first, as it is scanned multiple times.
    """
    categorical_cols = [name for name in inputs if (name, "string") in df.dtypes]
    (row_count, categories), histograms = run_concurrently(
        df.sparkSession,
        lambda: _count_categories(df, categorical_cols),
        lambda: compute_histograms(
            df, [name for name in inputs if name not in categorical_cols]
        ),
    )
    medians = exact_medians(df, histograms)
    non_null_counts = {
        name: int(buckets.n.sum())
        for name, buckets in histograms.items()
        if name in medians
    }
    features = [
        *(
            _numeric_feature(name, histograms[name], medians[name], row_count)
            for name in non_null_counts
        ),
        *(
            _missing_indicator(name, (row_count - n) / row_count)
            for name, n in non_null_counts.items()
            if n < row_count
        ),
        *(
            feature
            for name, counts in categories.items()
            for feature in _category_features(name, counts)
        ),
    ]
    return FittedEncoding(features, row_count, histograms, categories)


def encoding_table(
    spark: SparkSession, features_by_dataset: dict[str, Sequence[Feature]]
) -> DataFrame:
    """Return the encoding parameters per training dataset, for review. Fill values that do not apply are null."""
    rows = [
        (
            fitted_on,
            feature.feature_name,
            feature.source_feature,
            feature.feature_kind,
            feature.fill_number if feature.feature_kind == "number" else None,
            feature.fill_text if feature.feature_kind == "category" else None,
            feature.center,
            feature.spread,
        )
        for fitted_on, features in features_by_dataset.items()
        for feature in features
    ]
    schema = (
        "fitted_on string, feature_name string, source_feature string, feature_kind string, "
        "fill_number double, fill_text string, center double, spread double"
    )
    return literal_table(spark, rows, schema)
