"""Data quality audits, source table profiles and break statistics."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from mainstay.operators import audit, curated, matching, profiling
from mainstay.operators.frames import union_all
from mainstay.operators.standardize import parse_cells
from mainstay.plans import dataset
from mainstay.plans.network import Network
from mainstay.queries import cleaning, features
from mainstay.schemas import SOURCES, Source
from mainstay.sources.storage import scratch_folder
from mainstay.sources.tables import read_table


def _profile_sources(
    spark: SparkSession,
    data_dir: str,
    profile_fn: Callable[[DataFrame, Source], DataFrame],
) -> DataFrame:
    return union_all(
        profile_fn(read_table(spark, data_dir, source.name), source)
        for source in SOURCES
    )


def source_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the raw sources for blank keys, default values, invalid measurements and out-of-order dates."""
    return dataset.audit_sources(
        Network.open(spark, data_dir), scratch_folder(spark, "audit")
    )


def event_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the filtering funnel from the break log to reliable breaks, without building a dataset."""
    return audit.event_funnel(Network.open(spark, data_dir).matched())


def boundary_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reliable breaks timestamped exactly at midnight on January 1."""
    return audit.boundary_events(Network.open(spark, data_dir).matched())


def anomaly_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five records and the total count for each type of date anomaly."""
    return audit.anomaly_examples(
        Network.open(spark, data_dir).matched(*audit.OFFICE_DATES.values())
    )


def same_day_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the (pipe, day) groups with more than one incident."""
    return matching.same_day_groups(Network.open(spark, data_dir).matched())


def infer_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer which string columns in the sources hold numeric or boolean values."""
    return _profile_sources(
        spark,
        data_dir,
        lambda raw_df, source: profiling.infer_column_types(raw_df, source.name),
    )


def field_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report blank raw values and values missing after cleaning for each source field."""

    def profile_completeness(raw_df: DataFrame, source: Source) -> DataFrame:
        return profiling.field_completeness(
            parse_cells(raw_df, source, keep_raw=True), source
        )

    return _profile_sources(spark, data_dir, profile_completeness)


def key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report blank and duplicate primary keys in both sources."""
    return _profile_sources(spark, data_dir, profiling.key_audit)


def date_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report blanks, parse failures and the date range for each raw date field."""
    return _profile_sources(spark, data_dir, profiling.date_profile)


def value_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences of each categorical code in the sources, and reliable breaks per year."""
    network = Network.open(spark, data_dir)
    return profiling.value_frequencies(network.raw_assets, network.matched())


def schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the data type, null count and modelling role of each column in the derived tables."""
    queries = (
        cleaning.standardize_assets,
        cleaning.standardize_events,
        cleaning.match_events,
        features.feature_panel,
    )
    return union_all(
        profiling.schema_profile(query(spark, data_dir), query.__name__)
        for query in queries
    )


def approx_input_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles and distinct counts for each numeric model input, per year."""
    return profiling.approx_input_profile(Network.open(spark, data_dir).panel)


def material_break_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute break rates and repeat-break rates by pipe material."""
    network = Network.open(spark, data_dir)
    return curated.material_break_rates(network.dimension, network.curated_breaks)


def seasonal_break_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reliable breaks by calendar month."""
    return curated.seasonal_break_counts(Network.open(spark, data_dir).breaks)
