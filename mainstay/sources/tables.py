"""Read and write Parquet, CSV and JSON tables. All writes use overwrite mode."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from mainstay.functions.formatting import export_number
from mainstay.functions.sql import identifier
from mainstay.schemas import TABLE_SCHEMAS
from mainstay.sources.storage import require_replaceable

CSV_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss",
}
# A CSV file with quoted line breaks is read by one task, and a spreadsheet holds about a million rows.
CSV_RECORDS_PER_FILE = 1_000_000
_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}
_LOOKUP_OPTIONS = {
    "parquet.page.row.count.limit": 1_000,
    "parquet.bloom.filter.adaptive.enabled": True,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a known input table from `<folder>/<name>.parquet` with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(folder, name))


def read_folders(spark: SparkSession, schema: str, folders: Sequence[str]) -> DataFrame:
    """Read Parquet folders into one DataFrame, which is empty if no folders are given."""
    if folders:
        return spark.read.schema(schema).parquet(*folders)
    return (
        spark.range(0)
        .selectExpr(f"inline(CAST(NULL AS ARRAY<STRUCT<{schema}>>))")
        .limit(0)
    )


def create_overwrite_writer(rows: DataFrame, path: str) -> DataFrameWriter:
    """Create a writer that overwrites previous output at the path and writes a success marker on completion."""
    require_replaceable(rows.sparkSession, path)
    return rows.write.mode("overwrite").option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
    )


def _transform_double_columns(
    rows: DataFrame, transform: Callable[[str], str]
) -> DataFrame:
    columns = ((identifier(name), dtype) for name, dtype in rows.dtypes)
    return rows.selectExpr(
        *(
            f"{transform(name)} AS {name}" if dtype == "double" else name
            for name, dtype in columns
        )
    )


def write_parquet(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    findable: Sequence[str] = (),
    keep_other_partitions: bool = False,
) -> DataFrame:
    """Write a Parquet table and return a DataFrame that reads it back.

    `findable` columns get Bloom filters, so queries that filter on them can skip row groups. Each file is also sorted
    by the first of these columns, which enables page skipping in the remaining row groups. Neither needs a shuffle.
    """
    # Always set the mode: if the session default is dynamic, a partition that is now empty would keep its stale rows.
    options = {
        "partitionOverwriteMode": "dynamic" if keep_other_partitions else "static"
    }
    if findable:
        options |= _LOOKUP_OPTIONS | {
            f"parquet.bloom.filter.enabled#{name}": True for name in findable
        }
        rows = rows.sortWithinPartitions(*map(identifier, [*partition_by, findable[0]]))
    create_overwrite_writer(rows, path).options(**options).parquet(
        path, partitionBy=partition_by or None
    )
    written_df = rows.sparkSession.read.schema(rows.schema).parquet(path)
    return (
        written_df.selectExpr(*map(identifier, rows.columns))
        if partition_by
        else written_df
    )


def write_json_lines(rows: DataFrame, path: str) -> DataFrame:
    """Write JSON Lines, for reports whose size scales with the data. NaN and infinity fail the write."""
    require_finite = "IF(abs({0}) >= double('Infinity'), raise_error('not a finite number'), {0})".format
    create_overwrite_writer(_transform_double_columns(rows, require_finite), path).json(
        path, ignoreNullFields=False
    )
    return rows.sparkSession.read.json(path, rows.schema, mode="FAILFAST")


def write_csv(rows: DataFrame, path: str, gzip: bool = False) -> None:
    """Export CSV for spreadsheets, with a header, ISO timestamps, 12 significant digits and empty cells for nulls."""
    writer = create_overwrite_writer(
        _transform_double_columns(rows, export_number), path
    ).options(**(_GZIP_OPTIONS if gzip else {}))
    writer.options(**CSV_DIALECT, maxRecordsPerFile=CSV_RECORDS_PER_FILE).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a CSV export, treating empty cells as null. Fail if the header or a cell does not match the schema."""
    # With charToEscapeQuoteEscaping at its default of NUL, the parser would drop NULs in quoted cells.
    reader = spark.read.schema(schema).options(
        **CSV_DIALECT, charToEscapeQuoteEscaping='"'
    )
    return reader.options(multiLine=True, enforceSchema=False, mode="FAILFAST").csv(
        path
    )
