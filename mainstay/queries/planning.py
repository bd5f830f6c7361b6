"""Queries for the repair priority list and related planning reports."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from mainstay.models.bundle import load_model
from mainstay.models.explain import with_drivers
from mainstay.models.forecast import break_forecast
from mainstay.operators import planner, priority
from mainstay.operators.frames import run_concurrently
from mainstay.plans.network import Network
from mainstay.plans.priority_history import PriorityHistory
from mainstay.plans.scoring import publish_priorities, score_pipes
from mainstay.schemas import RISK_COLUMNS
from mainstay.sources.storage import checkpoint, scratch_folder

LOG = logging.getLogger(__name__)


def score_and_prioritize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the saved model's priority list, and return each pipe's risks, score, rank, band and action."""
    network = Network.open(spark, data_dir)
    results = publish_priorities(
        network.assets, network.breaks, data_dir, scratch_folder(spark, "priorities")
    )
    return results.table("priorities").selectExpr(
        "asset_id",
        "predicted_median_months",
        *RISK_COLUMNS,
        "criticality_was_imputed",
        "criticality_used",
        "urgency_score",
        "priority_score",
        "priority_rank",
        "priority_percentile",
        "priority_band",
        "recommended_action",
    )


def priority_history_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish priority lists for the cutoff date and one year earlier, and return the changes per pipe."""
    network = Network.open(spark, data_dir)
    assets_df, breaks_df = run_concurrently(
        spark, lambda: checkpoint(network.assets), lambda: checkpoint(network.breaks)
    )
    history = PriorityHistory(assets_df, breaks_df, scratch_folder(spark, "history"))
    cutoff = network.timeline.cutoff
    history.add(data_dir, cutoff.replace(year=cutoff.year - 1))
    return history.add(data_dir, cutoff)


def zone_break_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast how many pipes will break per pressure zone and material, at horizons from six months to five years."""
    return break_forecast(
        Network.open(spark, data_dir).snapshot(), load_model(spark, data_dir)
    )


def planner_priority_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 500 most urgent pipes in the top two bands, with human-readable reasons."""
    scored_df, model = score_pipes(Network.open(spark, data_dir).snapshot(), data_dir)
    work_list = planner.urgent_work_list(
        scored_df, partial(with_drivers, forest=model.forest)
    )
    LOG.info("%d pipes match the filter", work_list.matching)
    return work_list.entries


def top_priorities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most urgent repairs with their risk drivers."""
    scored_df, model = score_pipes(Network.open(spark, data_dir).snapshot(), data_dir)
    return planner.format_summary_entries(
        with_drivers(priority.prioritize_top(scored_df, 10), model.forest)
    )


def band_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise pipe counts and scores per priority band."""
    scored_df, _ = score_pipes(Network.open(spark, data_dir).snapshot(), data_dir)
    return planner.band_counts(priority.prioritize(scored_df))


def approx_priority_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each pipe's priority band to within a small rank error, avoiding a global sort."""
    scored_df, _ = score_pipes(Network.open(spark, data_dir).snapshot(), data_dir)
    return priority.approx_bands(scored_df)


def criticality_weight_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the pipes that would change band with a lower or higher criticality weight."""
    scored_df, _ = score_pipes(Network.open(spark, data_dir).snapshot(), data_dir)
    return priority.band_sensitivity(scored_df)


def risk_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of 12-month risk across the current network."""
    return planner.risk_histogram(
        load_model(spark, data_dir).score(Network.open(spark, data_dir).snapshot())
    )


def filter_facets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the materials and pressure zones available as priority list filters."""
    return planner.filter_facets(Network.open(spark, data_dir).snapshot())


def asset_risk_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a detailed risk profile for each scored pipe."""
    snapshot_df, breaks_df = Network.open(spark, data_dir).snapshot_and_outcomes()
    scored_df, model = score_pipes(snapshot_df, data_dir)
    return planner.risk_profiles(
        with_drivers(priority.prioritize(scored_df), model.forest), breaks_df
    )


def forward_capture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how many of the pipes that broke since the scoring date ranked near the top of the priority list."""
    network = Network.open(spark, data_dir)
    snapshot_df, breaks_df = network.snapshot_and_outcomes()
    scored_df, _ = score_pipes(snapshot_df, data_dir)
    return planner.forward_capture_metrics(
        priority.prioritize(scored_df), breaks_df, network.timeline.cutoff
    )


def condition_score_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark the model against the register's condition score at identifying pipes that subsequently broke."""
    network = Network.open(spark, data_dir)
    snapshot_df, breaks_df = network.snapshot_and_outcomes("condition_score")
    scored_df, _ = score_pipes(snapshot_df, data_dir)
    return planner.ranking_benchmark(scored_df, breaks_df, network.timeline.cutoff)
