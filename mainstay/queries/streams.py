"""Streaming jobs that each run until all files in their source table have been processed."""

from pyspark.sql import DataFrame, SparkSession

from mainstay.plans.break_log import METADATA_COLUMNS, open_break_log
from mainstay.sources.storage import scratch_folder
from mainstay.sources.tables import read_table, table_path
from mainstay.streaming.breaks import read_histories, watch_breaks, watch_histories
from mainstay.streaming.files import FileStreamSource
from mainstay.streaming.spend_alerts import read_alerts, watch_spend
from mainstay.timeline import Timeline


def daily_spend_alert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the metering log and return an alert for each warehouse and day over the daily limit."""
    output_dir = scratch_folder(spark, "spend")
    watch_spend(
        spark, FileStreamSource(table_path(data_dir, "warehouse_metering")), output_dir
    ).awaitTermination()
    return read_alerts(spark, output_dir)


def break_intake_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all break reports and return the classified break log."""
    output_dir = scratch_folder(spark, "intake")
    source = FileStreamSource(table_path(data_dir, "water_breaks"))
    watch_breaks(
        read_table(spark, data_dir, "water_mains"), source, output_dir
    ).awaitTermination()
    return open_break_log(spark, output_dir).read().drop(*METADATA_COLUMNS)


def asset_history_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all break reports and return the history of each pipe that has broken."""
    output_dir = scratch_folder(spark, "histories")
    source = FileStreamSource(table_path(data_dir, "water_breaks"))
    watch_histories(
        read_table(spark, data_dir, "water_mains"),
        source,
        output_dir,
        Timeline().cutoff,
    ).awaitTermination()
    return read_histories(spark, output_dir)
