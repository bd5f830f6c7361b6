"""Exact medians and moments from histograms of bounded size.

Spark's built-in exact percentile collects every distinct value in one task. Here executors only compute
bucket counts, and the bucket containing the median is iteratively subdivided until the median is resolved.
Bucket boundaries do not depend on row order, so neither does anything derived from them.
"""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from mainstay.functions.sql import array, identifier, literal
from mainstay.operators.frames import aggregate, derive

# On a logarithmic scale at this resolution, all finite doubles fit into about 360,000 buckets.
BUCKETS_PER_LOG_UNIT = 256
REFINED_BUCKETS = 16_384


def _as_double(column: str) -> str:
    return f"double({identifier(column)})"


def _count_buckets(
    rows: DataFrame, values: dict[str, str], bucket: str, **extra_aggs: str
) -> dict[str, pd.DataFrame]:
    unpivoted = rows.selectExpr(
        f"posexplode({array(values.values())}) AS (slot, value)"
    ).where("value IS NOT NULL")
    aggs = {"n": "count(*)", "low": "min(value)", "high": "max(value)", **extra_aggs}
    buckets = aggregate(derive(unpivoted, bucket=bucket), ["slot", "bucket"], **aggs)
    buckets_pdf = buckets.toArrow().to_pandas().sort_values("low")
    return {
        name: buckets_pdf[buckets_pdf.slot == i].reset_index(drop=True)
        for i, name in enumerate(values)
    }


def compute_histograms(
    rows: DataFrame, columns: Sequence[str]
) -> dict[str, pd.DataFrame]:
    """Bucket each column's non-null values in ascending order, with `n`, `low`, `high`, `average` and `deviation`."""
    if not columns:
        return {}
    bucket = f"floor(signum(value) * log1p(abs(value)) * {BUCKETS_PER_LOG_UNIT})"
    # Scale values by a power of two near the bucket's magnitude so that sums and squares cannot overflow.
    scale = f"pow(2, least(floor(abs(bucket) / {BUCKETS_PER_LOG_UNIT} / ln(2)), 1023))"
    moments = {
        "average": f"avg(value / {scale}) * {scale}",
        "deviation": f"stddev_pop(value / {scale}) * {scale}",
    }
    return _count_buckets(
        rows, {name: _as_double(name) for name in columns}, bucket, **moments
    )


def _refine_histograms(
    rows: DataFrame, ranges: dict[str, tuple[float, float]]
) -> dict[str, pd.DataFrame]:
    in_range_values = {
        name: f"IF({_as_double(name)} BETWEEN {literal(low)} AND {literal(high)}, {_as_double(name)}, NULL)"
        for name, (low, high) in ranges.items()
    }
    low, high = (
        f"{array(map(literal, bounds))}[slot]" for bounds in zip(*ranges.values())
    )
    return _count_buckets(
        rows,
        in_range_values,
        f"floor((value - {low}) / ({high} - {low}) * {REFINED_BUCKETS})",
    )


def exact_medians(
    rows: DataFrame, histograms: dict[str, pd.DataFrame]
) -> dict[str, float]:
    """Return each non-empty column's median (mean of the middle two values), given `compute_histograms` output."""
    histograms = {name: buckets for name, buckets in histograms.items() if len(buckets)}
    median_ranks = {
        name: (buckets.n.sum() + np.array([1, 2])) // 2
        for name, buckets in histograms.items()
    }
    medians = {}
    while histograms:
        unresolved_ranges = {}
        for name, buckets in histograms.items():
            lower_idx, upper_idx = np.searchsorted(
                buckets.n.cumsum(), median_ranks[name]
            )
            if (
                lower_idx != upper_idx
                or buckets.low[lower_idx] == buckets.high[lower_idx]
            ):
                medians[name] = float(
                    buckets.high[lower_idx] / 2 + buckets.low[upper_idx] / 2
                )
            else:
                median_ranks[name] -= buckets.n[:lower_idx].sum()
                unresolved_ranges[name] = (
                    buckets.low[lower_idx],
                    buckets.high[lower_idx],
                )
        histograms = (
            _refine_histograms(rows, unresolved_ranges) if unresolved_ranges else {}
        )
    return medians
