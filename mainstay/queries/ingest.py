"""Queries for file ingestion and CSV export."""

from pyspark.sql import DataFrame, SparkSession

from mainstay.operators.standardize import standardize_events
from mainstay.plans import raw_layer
from mainstay.plans.regional import build_regional_dataset
from mainstay.sources import deliveries
from mainstay.sources.csv_records import build_record_blocks
from mainstay.sources.storage import checkpoint, scratch_folder
from mainstay.sources.tables import read_csv, read_table, write_csv


def raw_layer_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid delivered files into raw tables, and report each file's status and record count."""
    return raw_layer.load_raw_layer(
        read_table(spark, data_dir, "export_files"), scratch_folder(spark, "raw")
    )


def regional_dataset_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one dataset from all districts' files, and report each file's checksum, usable records and issues."""
    return build_regional_dataset(
        read_table(spark, data_dir, "export_files"), scratch_folder(spark, "regional")
    )


def csv_structure_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the CSV structure violations that make a delivered file unsafe to load."""
    tagged_files_df = deliveries.add_source_table(
        read_table(spark, data_dir, "export_files")
    )
    return deliveries.structure_violations(
        deliveries.split_records(build_record_blocks(tagged_files_df))
    )


def csv_records_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records of every loadable file as raw text, with their source file and record number."""
    tagged_files_df = deliveries.add_source_table(
        read_table(spark, data_dir, "export_files")
    )
    records_df = deliveries.split_records(
        checkpoint(build_record_blocks(tagged_files_df))
    )
    statuses_df = deliveries.load_statuses(
        tagged_files_df, deliveries.structure_violations(records_df)
    )
    return deliveries.loadable_records(records_df, statuses_df)


def source_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the manifest of delivered source files: checksums, sizes, record counts and date ranges."""
    return raw_layer.publish_manifest(
        read_table(spark, data_dir, "export_files"), scratch_folder(spark, "manifest")
    )


def csv_export_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the standardised breaks to CSV and read them back with the same schema."""
    events_df = standardize_events(read_table(spark, data_dir, "water_breaks"))
    path = scratch_folder(spark, "export")
    write_csv(events_df, path)
    return read_csv(spark, path, events_df.schema)
