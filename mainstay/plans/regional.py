"""Combine all districts' files into one dataset, with source file lineage for every record and issue."""

from pyspark.sql import DataFrame

from mainstay.operators.frames import aggregate, derive, union_all
from mainstay.plans.dataset import TABLES, build_dataset
from mainstay.plans.network import Network
from mainstay.plans.outputs import Output, Results
from mainstay.plans.raw_layer import load_raw_layer
from mainstay.schemas import SOURCES, TARGET
from mainstay.sources.raw import RawLayer
from mainstay.sources.storage import scratch_folder
from mainstay.sources.tables import write_json_lines
from mainstay.timeline import Timeline

_COUNT_COLUMNS = ("usable_records", "issue_rows", "feature_rows", "feature_positives")


def _count_records_per_file(sources_df: DataFrame, dataset: Results) -> DataFrame:
    pipes_df, breaks_df, issues_df, panel_df = map(dataset.table, TABLES)
    eligible_df = pipes_df.filter("model_asset_eligible").select(
        "asset_id", "source_file"
    )
    usable_df = union_all(
        df.select("source_file")
        for df in (eligible_df, breaks_df.filter("reliable_event"))
    )
    pipe_counts_df = aggregate(
        panel_df, ["asset_id"], n="count(*)", positives=f"count_if({TARGET} = 1)"
    )
    first_error_expr = "min(IF(severity = 'error', source_row_number, NULL))"
    panel_aggs = {"feature_rows": "sum(n)", "feature_positives": "sum(positives)"}
    for counts_df in (
        aggregate(usable_df, ["source_file"], usable_records="count(*)"),
        aggregate(
            issues_df,
            ["source_file"],
            issue_rows="count(*)",
            first_error_row=first_error_expr,
        ),
        aggregate(
            pipe_counts_df.join(eligible_df, "asset_id"), ["source_file"], **panel_aggs
        ),
    ):
        sources_df = sources_df.join(counts_df, "source_file", "left")
    return sources_df.drop("header").fillna(0, list(_COUNT_COLUMNS))


def build_regional_dataset(
    files_df: DataFrame, output: str, timeline: Timeline = Timeline()
) -> DataFrame:
    """Combine the valid delivered files into `<output>/dataset` and return record counts per file.

    Districts number their records independently, so a record is identified by its file and row position, and its source
    number stays a string. IDs are matched across all files. Also writes `sources.json`, with each included file's
    checksum, size, row count and header, and `kept_out`, with the quarantine reasons for the other files. Each run
    reflects only the files passed in.
    """
    spark = files_df.sparkSession
    writer = Output(spark, output, "regional_dataset")
    layer = RawLayer(spark, scratch_folder(spark, "raw"))
    loaded_df = load_raw_layer(files_df, layer.folder).join(
        layer.loaded_files(), "file_path"
    )
    metadata_df = derive(
        loaded_df,
        source_file="file_path",
        column_count="size(header)",
        row_count="records_loaded",
    )
    manifest_columns = (
        "source_file",
        "source_table",
        "sha256",
        "size_bytes",
        "column_count",
        "row_count",
        "header",
    )
    sources_df = write_json_lines(
        metadata_df.select(*manifest_columns), f"{output}/sources.json"
    )
    writer.table("kept_out", layer.quarantine())
    dataset = build_dataset(
        Network(*map(layer.table, SOURCES), timeline), f"{output}/dataset"
    )
    writer.finish(timeline=timeline.to_json())
    return _count_records_per_file(sources_df, dataset)
