"""Load delivered CSV files, unchanged, into raw tables.

Each run that finds new files gets a sequential load ID. Its records are written to that load's partition of the raw
tables, and the load is committed by writing its file list and checksums last. Only committed loads are read, so an
interrupted run leaves no visible data, and the next run reuses the load ID and overwrites the partial output.
"""

from functools import partial

from pyspark.sql import DataFrame

from mainstay.errors import InputError
from mainstay.operators.frames import aggregate, run_concurrently, derive, union_all
from mainstay.operators.joins import lookup_join
from mainstay.schemas import SOURCES
from mainstay.sources import deliveries
from mainstay.sources.csv_records import build_record_blocks, split_cells
from mainstay.sources.file_pieces import file_digests, chunk_id_column
from mainstay.sources.raw import RawLayer, cells_to_columns
from mainstay.sources.storage import checkpoint
from mainstay.sources.tables import write_json_lines, write_parquet

_MAX_REPORTED_PATHS = 10


def _filter_new_files(files_df: DataFrame, layer: RawLayer) -> DataFrame:
    """Return the files that have not been loaded yet. Raise `InputError` if a loaded file's checksum has changed."""
    if not layer.loads():
        return files_df
    loaded_df = layer.loaded_files()
    digests_df = file_digests(
        lookup_join(
            files_df, loaded_df, ["file_path"], "semi", chunk_id_column(files_df)
        )
    )
    if changed_files := digests_df.join(
        loaded_df, ["file_path", "sha256"], "anti"
    ).take(_MAX_REPORTED_PATHS):
        raise InputError(
            f"loaded files have changed, for instance: {[row.file_path for row in changed_files]}"
        )
    return lookup_join(
        files_df, loaded_df, ["file_path"], "anti", chunk_id_column(files_df)
    )


def _quarantine(
    layer: RawLayer, files_df: DataFrame, statuses_df: DataFrame, violations: DataFrame
) -> None:
    ambiguous_df = statuses_df.filter(
        "source_table IS NOT NULL AND candidates > 1"
    ).selectExpr(
        "file_path",
        "'ambiguous' AS violation",
        "candidates || ' files for ' || source_table AS detail",
    )
    quarantined_df = statuses_df.filter(
        "load_status IN ('ambiguous', 'rejected')"
    ).select("file_path", "load_status")
    write_parquet(
        violations.unionByName(ambiguous_df), f"{layer.folder}/quarantine/reasons"
    )
    write_parquet(
        lookup_join(
            files_df, quarantined_df, ["file_path"], "inner", chunk_id_column(files_df)
        ),
        f"{layer.folder}/quarantine/files",
    )


def _append_load(
    layer: RawLayer, files_df: DataFrame, blocks_df: DataFrame, statuses_df: DataFrame
) -> None:
    valid_paths_df = statuses_df.filter("load_status = 'loaded'").select("file_path")
    valid_files_df = lookup_join(
        files_df, valid_paths_df, ["file_path"], "semi", chunk_id_column(files_df)
    )
    if valid_files_df.isEmpty():
        return
    load_id = max(layer.loads(), default=0) + 1
    records_df = deliveries.loadable_records(
        deliveries.split_records(blocks_df), statuses_df
    )
    dfs_by_path = {
        f"{layer.folder}/{source.name}/load={load_id}": cells_to_columns(
            records_df, source
        )
        for source in SOURCES
    }
    run_concurrently(
        layer.spark,
        *(partial(write_parquet, df, path) for path, df in dfs_by_path.items()),
    )
    headers_df = blocks_df.filter("first_number = 1").selectExpr(
        "file_path", f"{split_cells('header')} AS header"
    )
    write_parquet(
        file_digests(valid_files_df).join(headers_df, "file_path"),
        f"{layer.folder}/loaded_files/load={load_id}",
    )


def load_raw_layer(files_df: DataFrame, output: str) -> DataFrame:
    """Load new valid files, quarantine rejected or ambiguous ones, and return each file's status and record count.

    The raw layer is append-only. If a delivery later gains a second file for the same source table, the original stays
    loaded and only the new file is marked ambiguous. The quarantine reasons record the conflict for both files.
    """
    layer = RawLayer(files_df.sparkSession, output)
    tagged_files_df = deliveries.add_source_table(files_df)
    new_files_df = _filter_new_files(tagged_files_df, layer)
    blocks_df = checkpoint(build_record_blocks(new_files_df))
    violations_df = checkpoint(
        deliveries.structure_violations(deliveries.split_records(blocks_df))
    )
    checksums_df = layer.loaded_files().select("file_path", "sha256")
    validation_df = deliveries.load_statuses(tagged_files_df, violations_df).join(
        checksums_df, "file_path", "left"
    )
    statuses_df = checkpoint(
        derive(
            validation_df, load_status="IF(sha256 IS NULL, load_status, 'loaded')"
        ).drop("sha256")
    )
    run_concurrently(
        layer.spark,
        lambda: _append_load(layer, new_files_df, blocks_df, statuses_df),
        lambda: _quarantine(layer, new_files_df, statuses_df, violations_df),
    )
    written_df = union_all(
        layer.table(source).select("source_file") for source in SOURCES
    )
    report_df = statuses_df.join(
        aggregate(written_df, ["source_file AS file_path"], n="count(*)"),
        "file_path",
        "left",
    )
    return report_df.selectExpr(
        "file_path", "source_table", "load_status", "coalesce(n, 0) AS records_loaded"
    )


def publish_manifest(files_df: DataFrame, output: str) -> DataFrame:
    """Write the source file manifest as JSON Lines and return the written data."""
    return write_json_lines(
        deliveries.source_manifest(files_df), f"{output}/source_manifest.json"
    )
