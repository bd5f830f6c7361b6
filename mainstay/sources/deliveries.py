"""Map delivered CSV files to source tables, validate their structure and extract their records."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from mainstay.functions import cells
from mainstay.functions.sql import array, case_when, literal, literal_list
from mainstay.operators.frames import aggregate, derive
from mainstay.operators.joins import lookup_join
from mainstay.schemas import SOURCES, WATER_BREAKS
from mainstay.sources.csv_records import build_record_blocks, split_cells
from mainstay.sources.file_pieces import file_digests, one_row_per_file, read_chunks
from mainstay.sources.storage import qualify_path

_FILE_NAME_PATTERN = literal(
    rf"(?i)(?:\A|/)(?:[0-9]+-)?({'|'.join(source.name for source in SOURCES)})\.csv\z"
)


def _case_by_source_table(columns_by_table: Mapping[str, list[str]]) -> str:
    when_clauses = " ".join(
        f"WHEN {literal(table)} THEN array({literal_list(columns)})"
        for table, columns in columns_by_table.items()
    )
    return f"CASE source_table {when_clauses} END"


_COLUMNS = _case_by_source_table({source.name: source.columns for source in SOURCES})
_PORTAL_HEADERS = _case_by_source_table(
    {source.name: list(source.portal_headers) for source in SOURCES}
)


def read_drop_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read the files under a folder as chunks. `delivery` is a file's top-level subfolder, or '' at the root."""
    chunks_df = read_chunks(spark, folder, "*.[cC][sS][vV]")
    files_df = derive(
        chunks_df,
        file_path=f"substring(file_path, {len(qualify_path(spark, folder)) + 2})",
    )
    return derive(files_df, delivery="regexp_extract(file_path, '^([^/]*)/', 1)")


def add_source_table(files_df: DataFrame) -> DataFrame:
    """Add `source_table`, parsed from the file name, or null if the name is not recognized."""
    return derive(
        files_df,
        source_table=f"lower(nullif(regexp_extract(file_path, {_FILE_NAME_PATTERN}, 1), ''))",
    )


def add_candidate_counts(files_df: DataFrame) -> DataFrame:
    """Return each file's path, delivery and source table, with the file count for that delivery and table."""
    metadata_df = one_row_per_file(files_df).select(
        "file_path", "delivery", "source_table"
    )
    duplicates_df = aggregate(
        metadata_df, ["delivery", "source_table"], candidates="count(*)"
    ).filter("candidates > 1")
    with_counts_df = lookup_join(
        metadata_df, duplicates_df, ["delivery", "source_table"], row_id="file_path"
    )
    return with_counts_df.selectExpr(
        *metadata_df.columns, "coalesce(candidates, 1) AS candidates"
    )


def split_records(blocks_df: DataFrame, portal_headers: bool = False) -> DataFrame:
    """Explode the output of `build_record_blocks` into one row per record, with the header as record 1.

    `cells` are in file order, `width` is the header's column count, and `positions` holds the header index
    of each `expected` column. An unreadable file produces one row with null cells. With `portal_headers`,
    the GIS portal's column names are also accepted.
    """
    expected_sql = (
        f"IF(array_contains(names, 'OBJECTID'), {_PORTAL_HEADERS}, {_COLUMNS})"
        if portal_headers
        else _COLUMNS
    )
    with_positions_df = derive(
        derive(derive(blocks_df, names=split_cells("header")), expected=expected_sql),
        width="array_size(names)",
        positions="transform(expected, name -> int(array_position(names, name)) - 1)",
    )
    return with_positions_df.selectExpr(
        "*", "posexplode_outer(records) AS (index, record)"
    ).selectExpr(
        "file_path",
        "source_table",
        "first_number + index AS record_number",
        f"{split_cells('record')} AS cells",
        "width",
        "expected",
        "positions",
    )


def _violations_sql() -> str:
    """Return SQL for the array of (violation, detail) structs found in one row of `split_records`."""

    def to_violations(violation: str, details_sql: str) -> str:
        return f"transform({details_sql}, detail -> struct({literal(violation)} AS violation, detail))"

    unreadable_sql = to_violations("unreadable", "array('')")
    duplicates_sql = "array_distinct(filter(cells, (name, index) -> array_position(cells, name) <= index))"
    header_checks = (
        to_violations("repeated_column", duplicates_sql),
        to_violations("missing_column", "array_except(expected, cells)"),
        to_violations("extra_column", "array_except(cells, expected)"),
    )
    return (
        f"CASE WHEN cells IS NULL THEN {unreadable_sql} "
        f"WHEN record_number = 1 THEN concat({', '.join(header_checks)}) "
        f"WHEN size(cells) <> width THEN {to_violations('wrong_width', 'array(string(record_number))')} END"
    )


def structure_violations(records_df: DataFrame) -> DataFrame:
    """Return the violations that block a file from loading: unreadable bytes, bad headers or wrong cell counts."""
    return records_df.selectExpr("file_path", f"inline({_violations_sql()})")


def load_statuses(files_df: DataFrame, violations_df: DataFrame) -> DataFrame:
    """Classify each file as `ignored`, `ambiguous`, `rejected` or `loaded`."""
    violation_counts_df = aggregate(violations_df, ["file_path"], violations="count(*)")
    conditions = {
        "ignored": "source_table IS NULL",
        "ambiguous": "candidates > 1",
        "rejected": "violations > 0",
    }
    with_counts_df = add_candidate_counts(files_df).join(
        violation_counts_df, "file_path", "left"
    )
    status_sql = case_when(conditions, "loaded")
    return with_counts_df.selectExpr(
        "file_path", "source_table", "candidates", f"{status_sql} AS load_status"
    )


def data_records(records_df: DataFrame) -> DataFrame:
    """Return the non-header records with cells in the table's column order. Requires structurally valid files."""
    # With a lambda over the positions, Spark would inline the cell splitting and repeat it for each position.
    max_columns = max(len(source.columns) for source in SOURCES)
    reordered_sql = array(
        f"get(cells, get(positions, {index}))" for index in range(max_columns)
    )
    return records_df.filter("record_number > 1").selectExpr(
        "file_path AS source_file",
        "record_number AS source_row_number",
        "source_table",
        f"slice({reordered_sql}, 1, size(positions)) AS cells",
    )


def loadable_records(records_df: DataFrame, statuses_df: DataFrame) -> DataFrame:
    """Return the data records of files with status `loaded`. Files are never partially loaded."""
    excluded_df = statuses_df.filter("load_status IN ('ambiguous', 'rejected')").select(
        "file_path"
    )
    return data_records(
        lookup_join(
            records_df, excluded_df, ["file_path"], "anti", row_id="record_number"
        )
    )


def source_manifest(files_df: DataFrame) -> DataFrame:
    """List each source file's checksum, size, row and column counts and, for a valid break log, date range."""
    source_files_df = add_source_table(files_df).filter("source_table IS NOT NULL")
    incident_date_sql = (
        f"get(cells, get(positions, {WATER_BREAKS.columns.index('incident_date')}))"
    )
    records_df = derive(
        split_records(build_record_blocks(source_files_df)),
        faulty=f"array_size({_violations_sql()}) > 0",
        incident_date=cells.parse_timestamp(
            f"IF(source_table = {literal(WATER_BREAKS.name)}, {incident_date_sql}, NULL)"
        ),
    )
    stats_df = aggregate(
        records_df,
        ["file_path"],
        column_count="max(IF(cells IS NULL, NULL, width))",
        row_count="max(IF(cells IS NULL, NULL, record_number)) - 1",
        event_date_min="IF(count_if(faulty) = 0, min(incident_date), NULL)",
        event_date_max="IF(count_if(faulty) = 0, max(incident_date), NULL)",
    )
    return (
        add_candidate_counts(source_files_df)
        .join(file_digests(source_files_df), "file_path")
        .join(stats_df, "file_path")
    )
