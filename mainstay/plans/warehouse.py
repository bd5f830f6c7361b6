"""Staging, curated and monitoring catalog layers. Each job fully overwrites its tables, so it is safe to rerun."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import datetime
from functools import cached_property, partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from mainstay.errors import InputError
from mainstay.functions.sql import identifier, literal
from mainstay.operators import assertions, curated, staging, usage
from mainstay.operators.compare import change_counts, compare_counts
from mainstay.operators.frames import run_concurrently, derive, literal_table, union_all
from mainstay.operators.matching import (
    disposition_counts,
    disposition_aggregates,
    reliable_breaks,
)
from mainstay.operators.panel import annual_aggregates, annual_summary, feature_panel
from mainstay.operators.rule_score import PointScales, rule_score_backtest, rule_scores
from mainstay.plans.dataset import record_counts
from mainstay.plans.network import Network
from mainstay.plans.outputs import Output
from mainstay.schemas import WATER_BREAKS, WATER_MAINS
from mainstay.sources.layers import Layer
from mainstay.sources.storage import qualify_path
from mainstay.sources.tables import table_path
from mainstay.timeline import Timeline

REFRESHED_TABLES = (
    "staging.water_mains",
    "staging.water_breaks",
    "curated.dim_asset",
    "curated.fact_failure",
    "curated.feature_panel",
    "curated.disposition_counts",
    "curated.annual_summary",
)


@dataclass(frozen=True)
class Warehouse:
    """The catalog layers under one root folder. `prefix` namespaces their database names per deployment."""

    spark: SparkSession
    root: str
    prefix: str = ""
    max_shrink: float = Layer.max_shrink

    @cached_property
    def staging(self) -> Layer:
        return Layer.open(
            self.spark, self.root, "staging", self.prefix, self.max_shrink
        )

    @cached_property
    def curated(self) -> Layer:
        return Layer.open(
            self.spark, self.root, "curated", self.prefix, self.max_shrink
        )

    @cached_property
    def monitoring(self) -> Layer:
        return Layer.open(self.spark, self.root, "monitoring", self.prefix)

    def locate(self, qualified_name: str) -> tuple[Layer, str]:
        """Resolve a qualified name such as `curated.fact_failure` to its layer and table name."""
        layer_name, _, table_name = qualified_name.partition(".")
        if layer_name not in ("staging", "curated", "monitoring") or not table_name:
            raise InputError(
                f"{qualified_name} is no table of the staging, curated or monitoring layer"
            )
        return getattr(self, layer_name), table_name


def build_staging(network: Network, warehouse: Warehouse) -> DataFrame:
    """Replace both staging tables and return their data quality summary."""
    staged_tables = {
        WATER_MAINS.name: network.staged_assets,
        WATER_BREAKS.name: network.staged_events,
    }
    tagged_tables = {
        name: derive(df, source_table=literal(name))
        for name, df in staged_tables.items()
    }
    return staging.staging_summary(*warehouse.staging.replace_tables(**tagged_tables))


def _replace_with_metrics(
    layer: Layer, table_name: str, df: DataFrame, metric_exprs: Mapping[str, str]
) -> tuple[DataFrame, dict]:
    """Replace a table and return the written data along with the metrics observed during the write."""
    if not metric_exprs:
        return layer.replace_table(table_name, df), {}
    observation = Observation()
    observed_df = df.observe(
        observation, *(F.expr(sql).alias(name) for name, sql in metric_exprs.items())
    )
    return layer.replace_table(table_name, observed_df), observation.get


def build_curated(warehouse: Warehouse, timeline: Timeline = Timeline()) -> DataFrame:
    """Rebuild the dimension, fact, feature and two summary tables from staging, and return the feature table.

    Summary metrics are collected while the fact and feature tables are written, which avoids rescanning them.
    """
    layer = warehouse.curated
    assets_df, events_df = (
        warehouse.staging.table(source.name) for source in (WATER_MAINS, WATER_BREAKS)
    )
    dim_df = layer.replace_table("dim_asset", curated.dim_asset(assets_df))
    failures_df = curated.fact_failure(events_df, dim_df)
    fact_df, disposition_metrics = _replace_with_metrics(
        layer, "fact_failure", failures_df, disposition_aggregates()
    )
    features_df = feature_panel(dim_df, reliable_breaks(fact_df), timeline)
    panel_df, annual_metrics = _replace_with_metrics(
        layer, "feature_panel", features_df, annual_aggregates(timeline)
    )
    dispositions_df = disposition_counts(fact_df, disposition_metrics)
    annual_summary_df = annual_summary(panel_df, timeline, annual_metrics).coalesce(1)
    # Disable the shrink check: summaries have few rows and lose one whenever an issue type no longer occurs.
    replace(layer, max_shrink=1.0).replace_tables(
        disposition_counts=dispositions_df, annual_summary=annual_summary_df
    )
    return panel_df


def refresh_layers(network: Network, warehouse: Warehouse) -> None:
    """Rebuild staging, then curated. Errors propagate and leave each table at its last complete version."""
    build_staging(network, warehouse)
    build_curated(warehouse, network.timeline)


def layer_changes(
    warehouse: Warehouse, qualified_names: Sequence[str] = REFRESHED_TABLES
) -> DataFrame:
    """Return each table's row counts before and after the last rebuild, and the number of rows removed and added."""

    def count_table_changes(qualified_name: str) -> DataFrame:
        layer, table_name = warehouse.locate(qualified_name)
        counts_df = change_counts(layer.previous(table_name), layer.table(table_name))
        return counts_df.selectExpr(f"{literal(qualified_name)} AS table_name", "*")

    return union_all(map(count_table_changes, qualified_names))


def roll_back_layers(
    warehouse: Warehouse, qualified_names: Sequence[str] = REFRESHED_TABLES
) -> None:
    """Undo the last rebuild of some tables, by default a whole refresh. If one has no previous version, none moves."""
    resolved_tables = list(map(warehouse.locate, dict.fromkeys(qualified_names)))
    for layer, table_name in resolved_tables:
        layer.previous(table_name)
    for layer, table_name in reversed(resolved_tables):
        layer.roll_back(table_name)


def run_assertions(network: Network, warehouse: Warehouse, now: datetime) -> DataFrame:
    """Run data quality checks on the stored layers and return the results.

    Failing rows are written to the `dq_*` tables in the monitoring layer.
    """
    assets_df, events_df = (
        warehouse.staging.table(source.name) for source in (WATER_MAINS, WATER_BREAKS)
    )
    dim_df, fact_df, panel_df = map(
        warehouse.curated.table, ("dim_asset", "fact_failure", "feature_panel")
    )
    raw_and_staged = {
        WATER_MAINS.name: (network.raw_assets, assets_df),
        WATER_BREAKS.name: (network.raw_events, events_df),
    }
    failure_dfs = warehouse.monitoring.replace_tables(
        dq_staged_records=assertions.staging_failures(assets_df, events_df, now),
        dq_row_counts=assertions.row_count_failures(raw_and_staged),
        dq_panel_keys=assertions.panel_failures(panel_df, dim_df, network.timeline),
        dq_fact_records=assertions.fact_failures(fact_df),
    )
    return assertions.verdicts(*failure_dfs)


def check_expected_counts(
    warehouse: Warehouse, expected_counts: Mapping[str, int], output: str
) -> DataFrame:
    """Hold the stored curated tables against expected counts. The verdicts also go to `expected_counts.json`."""
    dim_df, fact_df, panel_df = map(
        warehouse.curated.table, ("dim_asset", "fact_failure", "feature_panel")
    )
    check_results = compare_counts(
        expected_counts,
        record_counts(dim_df, curated.with_match_flags(fact_df), panel_df),
    )
    writer = Output(warehouse.spark, output, "expected_counts")
    writer.json("expected_counts", check_results)
    writer.finish()
    schema = "measure string, expected bigint, actual bigint, difference bigint, status string"
    return literal_table(
        warehouse.spark, [list(result.values()) for result in check_results], schema
    )


def publish_rule_scores(
    panel_df: DataFrame, warehouse: Warehouse, scales: PointScales = PointScales()
) -> DataFrame:
    return warehouse.curated.replace_table("rule_scores", rule_scores(panel_df, scales))


def publish_rule_backtest(scores_df: DataFrame, warehouse: Warehouse) -> DataFrame:
    return warehouse.curated.replace_table(
        "rule_score_evaluation", rule_score_backtest(scores_df)
    )


def get_usage_log_tables(spark: SparkSession, folder: str) -> dict[str, str]:
    """Map each usage log to a SQL table identifier for its Parquet data in `folder`."""
    return {
        view.log: f"parquet.{identifier(qualify_path(spark, table_path(folder, view.log)))}"
        for view in usage.VIEWS
    }


def refresh_monitoring(
    warehouse: Warehouse, log_tables: Mapping[str, str], now: datetime | None = None
) -> DataFrame:
    """Replace the six usage views over `log_tables` and return the credit summary view.

    If `now` is omitted, the views use the current time whenever they are queried.
    """
    layer = warehouse.monitoring
    tasks = (
        partial(
            layer.replace_view, view.name, view.definition(log_tables[view.log], now)
        )
        for view in usage.VIEWS
    )
    run_concurrently(warehouse.spark, *tasks)
    return warehouse.spark.table(layer.qualify(usage.CREDIT_SUMMARY.name))
