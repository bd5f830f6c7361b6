"""Queries for standardised, staged and curated records."""

from pyspark.sql import DataFrame, SparkSession

from mainstay.operators import curated, matching, standardize
from mainstay.plans import dataset, warehouse
from mainstay.plans.network import Network
from mainstay.queries.defaults import scratch_warehouse
from mainstay.schemas import WATER_BREAKS
from mainstay.sources.storage import scratch_folder
from mainstay.sources.tables import read_table


def standardize_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the pipe register, cast its columns and flag unusable records."""
    return standardize.standardize_assets(read_table(spark, data_dir, "water_mains"))


def standardize_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the break log, cast its columns and flag missing or duplicate incident IDs."""
    return standardize.standardize_events(read_table(spark, data_dir, "water_breaks"))


def match_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each break to the pipe register and assign a single exclusion reason to each unreliable break."""
    event_columns = (
        "source_object_id",
        "event_id",
        "related_asset_id",
        "incident_date",
    )
    return (
        Network.open(spark, data_dir)
        .matched()
        .selectExpr(*event_columns, *matching.MATCH_COLUMNS)
    )


def same_day_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each break with the number of distinct incidents for the same pipe and day."""
    raw_df = read_table(spark, data_dir, "water_breaks").selectExpr(
        *matching.MATCH_FIELDS
    )
    counts_df = matching.with_same_day_counts(
        standardize.parse_cells(raw_df, WATER_BREAKS)
    )
    return counts_df.selectExpr("source_object_id", *matching.SAME_DAY_COLUMNS)


def stage_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged pipe register, including material groups."""
    return Network.open(spark, data_dir).staged_assets


def stage_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged break log, including data quality flags."""
    return Network.open(spark, data_dir).staged_events


def dim_asset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the curated pipe dimension table."""
    return Network.open(spark, data_dir).dimension


def fact_failure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the curated failure fact table."""
    return Network.open(spark, data_dir).fact


def asset_break_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pipe's reliable breaks, newest first."""
    return curated.break_history(Network.open(spark, data_dir).fact)


def risk_dataset_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the full dataset, and return its reconciliation against the source records."""
    results = dataset.build_dataset(
        Network.open(spark, data_dir, check_columns=True),
        scratch_folder(spark, "dataset"),
    )
    return dataset.reconciliation(results)


def staging_layer_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the staging layer and summarise its data quality flags."""
    return warehouse.build_staging(
        Network.open(spark, data_dir), scratch_warehouse(spark)
    )


def curated_layer_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the staging and curated layers, and return the curated feature table."""
    temp_warehouse = scratch_warehouse(spark)
    warehouse.build_staging(Network.open(spark, data_dir), temp_warehouse)
    return warehouse.build_curated(temp_warehouse)
