"""Queries for monitoring data platform cost and health."""

from pyspark.sql import DataFrame, SparkSession

from mainstay.operators import usage
from mainstay.plans.warehouse import refresh_monitoring, get_usage_log_tables
from mainstay.queries.defaults import REPORT_TIME, scratch_warehouse
from mainstay.sources.tables import read_table


def _run_usage_report(
    spark: SparkSession, data_dir: str, view: usage.UsageView
) -> DataFrame:
    return view.over(read_table(spark, data_dir, view.log), REPORT_TIME)


def cost_monitoring_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the six usage views and return the credit summary."""
    return refresh_monitoring(
        scratch_warehouse(spark), get_usage_log_tables(spark, data_dir), REPORT_TIME
    )


def warehouse_credits_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily credit usage per warehouse for the last 30 days."""
    return _run_usage_report(spark, data_dir, usage.WAREHOUSE_CREDITS_DAILY)


def service_credits_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily used and billed credits per service for the last 30 days."""
    return _run_usage_report(spark, data_dir, usage.SERVICE_CREDITS_DAILY)


def credits_by_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily compute credits per workload and warehouse for the last 30 days."""
    return _run_usage_report(spark, data_dir, usage.CREDITS_BY_TAG)


def slowest_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 longest-running warehouse statements from the last seven days."""
    return _run_usage_report(spark, data_dir, usage.SLOWEST_QUERIES)


def task_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scheduled task runs that failed in the last seven days."""
    return _run_usage_report(spark, data_dir, usage.TASK_FAILURES)


def daily_spend_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each warehouse and day that exceeded the daily credit limit, as a batch query."""
    return usage.daily_spend_alerts(read_table(spark, data_dir, "warehouse_metering"))


def quota_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return when each warehouse first reached each of its credit quota thresholds."""
    return usage.quota_status(read_table(spark, data_dir, "warehouse_metering"))


def monthly_budget_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly spend with the account and warehouse budgets."""
    metering_dfs = (
        read_table(spark, data_dir, name)
        for name in ("warehouse_metering", "service_metering")
    )
    return usage.monthly_budget_status(*metering_dfs)
