"""Approximate yearly ranking metrics for the survival model, each within 0.005 of the exact value.

Each year's values are binned by approximate quantiles, and the exact formulas run on the bin totals. The
bin count does not grow with the data. Each boundary value gets its own bin, so ties do not reduce accuracy.

* Risks are binned at K quantiles of the positive rows. A bin then holds at most 1/K of them, which bounds
  the error in ROC-AUC by 1/(2K) and in average precision by (2 ln K + 3)/K.
* Durations and predictions are binned at K quantiles of all rows. All rows in a year share a censoring
  date, and under that condition within-bin pairs change the concordance index by at most 3/K.
"""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mainstay.operators.concordance import band_of, concordance_index
from mainstay.operators.frames import (
    aggregate,
    cached,
    collect_bounded,
    run_concurrently,
)
from mainstay.operators.metrics import score_metrics
from mainstay.schemas import TARGET

# Column -> (bin count, filter for the rows used to compute the bin boundaries).
_BANDS = {
    "risk_12m": (6_000, f"{TARGET} = 1"),
    "duration_days": (1_000, "true"),
    "predicted_median_days": (1_000, "true"),
}
# Quantile approximation error widens a bin by at most 40%, which the bin counts above allow for.
_ACCURACY_PER_BAND = 5


def _quantile_boundaries_sql(column: str) -> str:
    num_bins, condition = _BANDS[column]
    levels = f"CAST(split('{','.join(f'{i / num_bins:.6f}' for i in range(num_bins + 1))}', ',') AS ARRAY<DOUBLE>)"
    return f"percentile_approx(IF({condition}, {column}, NULL), {levels}, {num_bins * _ACCURACY_PER_BAND})"


def _band_index(column: str, yearly_quantiles: list[dict]) -> Column:
    edges = {
        row["snapshot_year"]: np.unique(row[column] or []) for row in yearly_quantiles
    }

    @F.pandas_udf("double")
    def assign_bins(year: pd.Series, values: pd.Series) -> pd.Series:
        return (
            values.groupby(year)
            .transform(lambda group: band_of(group.to_numpy(), edges[group.name]))
            .astype(float)
        )

    return assign_bins("snapshot_year", column)


def approx_ranking_metrics(predictions: DataFrame) -> DataFrame:
    """Compute exact counts and approximate ROC-AUC, average precision and concordance index per year."""
    projected = predictions.selectExpr(
        "year(as_of_date) AS snapshot_year", TARGET, "event_observed", *_BANDS
    )
    with cached(projected) as df:
        quantiles = aggregate(
            df,
            ["snapshot_year"],
            **{column: _quantile_boundaries_sql(column) for column in _BANDS},
        )
        yearly_quantiles = collect_bounded(quantiles, "the list of years", limit=1_000)
        binned = df.withColumns(
            {column: _band_index(column, yearly_quantiles) for column in _BANDS}
        )
        ranking, concordance = run_concurrently(
            df.sparkSession,
            lambda: score_metrics(binned, "risk_12m", TARGET, ["snapshot_year"]),
            lambda: concordance_index(binned, "snapshot_year"),
        )
    metric_columns = ("sample_count", "positive_count", "roc_auc", "pr_auc", "c_index")
    return ranking.join(concordance, "snapshot_year").select(
        "snapshot_year", *metric_columns
    )
