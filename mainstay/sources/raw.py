"""Read a raw register or break log from Parquet, CSV, the raw layer or the catalog."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from mainstay.errors import InputError
from mainstay.functions.sql import literal
from mainstay.operators.compare import row_hash
from mainstay.operators.frames import aggregate, derive
from mainstay.operators.joins import lookup_join
from mainstay.schemas import ORIGIN_COLUMNS, RAW_PREFIX, RECORD_NUMBER, Source
from mainstay.sources.csv_records import build_record_blocks
from mainstay.sources.deliveries import (
    data_records,
    split_records,
    structure_violations,
)
from mainstay.sources.file_pieces import read_chunks
from mainstay.sources.storage import checkpoint, committed_numbers
from mainstay.sources.tables import read_folders

# Lineage metadata that a CSV source carries in addition to its data columns.
LINEAGE_COLUMNS = (*ORIGIN_COLUMNS, RAW_PREFIX + RECORD_NUMBER)
_MAX_REPORTED_VIOLATIONS = 10


@dataclass(frozen=True)
class RawLayer:
    """Storage for ingested deliveries. A load is committed once its file manifest is written."""

    spark: SparkSession
    folder: str

    def loads(self) -> list[int]:
        return committed_numbers(self.spark, f"{self.folder}/loaded_files/load=")

    def _read(self, table: str, schema: str) -> DataFrame:
        return read_folders(
            self.spark,
            schema,
            [f"{self.folder}/{table}/load={load_id}" for load_id in self.loads()],
        )

    def loaded_files(self) -> DataFrame:
        return self._read(
            "loaded_files",
            "file_path string, sha256 string, size_bytes bigint, header array<string>",
        )

    def table(self, source: Source) -> DataFrame:
        """Read a source's raw records as strings, along with their source file and row number."""
        columns_ddl = ", ".join(f"{name} string" for name in source.columns)
        return self._read(
            source.name, f"source_file string, source_row_number bigint, {columns_ddl}"
        )

    def numbered(self, source: Source) -> DataFrame:
        """Read raw records with numeric record numbers. If districts share a number, the first loaded keeps it."""
        load_id_expr = (
            "int(regexp_extract(_metadata.file_path, '/load=([0-9]+)/[^/]*$', 1))"
        )
        return with_record_numbers(
            self.table(source), load_id_expr if self.loads() else "0"
        )

    def quarantine(self) -> DataFrame:
        """Read the latest run's quarantine reasons for rejected or ambiguous files."""
        return self.spark.read.parquet(f"{self.folder}/quarantine/reasons")


def require_columns(raw_df: DataFrame, source: Source) -> DataFrame:
    """Select the source's columns in the standard order, raising InputError on missing or extra columns."""
    missing = [name for name in source.columns if name not in raw_df.columns]
    extra = [
        name
        for name in raw_df.columns
        if name not in (*source.columns, *LINEAGE_COLUMNS)
    ]
    if missing or extra:
        raise InputError(
            f"{source.name} has missing columns {missing} and extra columns {extra}"
        )
    return raw_df.selectExpr(
        *source.columns, *(name for name in LINEAGE_COLUMNS if name in raw_df.columns)
    )


def cells_to_columns(records_df: DataFrame, source: Source) -> DataFrame:
    """Filter to one table's records and expand `cells` into string columns after the source file and row number."""
    source_df = records_df.filter(f"source_table = {literal(source.name)}")
    cell_exprs = (
        f"cells[{position}] AS {name}" for position, name in enumerate(source.columns)
    )
    return source_df.selectExpr("source_file", "source_row_number", *cell_exprs)


def with_record_numbers(df: DataFrame, load_order: str = "0") -> DataFrame:
    """Assign each all-string record a unique numeric record number that is stable across later deliveries.

    A record keeps its original number unless an earlier record shares it, ordered by the `load_order` expression,
    then by file and row position. All other records get a negative surrogate key hashed from their cells, file
    and row position.
    """
    sort_keys = ", ".join(
        [
            load_order,
            *(name for name in ORIGIN_COLUMNS if name in df.columns),
            row_hash(df.columns),
        ]
    )
    id_exprs = {
        RAW_PREFIX + RECORD_NUMBER: RECORD_NUMBER,
        RECORD_NUMBER: f"try_cast({RECORD_NUMBER} AS BIGINT)",
    }
    typed_df = derive(
        df,
        **id_exprs,
        _place=f"struct({sort_keys})",
        _made=f"{row_hash(df.columns)} | shiftleft(1L, 63)",
    )
    id_stats_df = aggregate(
        typed_df,
        [RECORD_NUMBER],
        _n=f"count({RECORD_NUMBER})",
        _first="min_by(_made, _place)",
    )
    joined_df = lookup_join(
        typed_df, id_stats_df.filter("_n > 1"), [RECORD_NUMBER], row_id="_made"
    )
    unique_id_expr = (
        f"IF({RECORD_NUMBER} IS NULL OR _first <> _made, _made, {RECORD_NUMBER})"
    )
    return derive(joined_df, **{RECORD_NUMBER: unique_id_expr}).select(
        typed_df.drop("_place", "_made").columns
    )


def _read_csv(spark: SparkSession, location: str, source: Source) -> DataFrame:
    chunks_df = derive(read_chunks(spark, location), source_table=literal(source.name))
    records_df = split_records(
        checkpoint(build_record_blocks(chunks_df)), portal_headers=True
    )
    if violations := structure_violations(records_df).take(_MAX_REPORTED_VIOLATIONS):
        raise InputError(
            f"{location} is malformed, for instance: {[tuple(violation) for violation in violations]}"
        )
    if records_df.isEmpty():
        raise InputError(f"{location} is empty")
    return checkpoint(cells_to_columns(data_records(records_df), source))


def read_source(spark: SparkSession, location: str, source: Source) -> DataFrame:
    """Read `table:<catalog name>`, `raw:<raw layer>`, a CSV file or glob ending in .csv, or else a Parquet path."""
    if location.startswith("table:"):
        raw_df = spark.table(location.removeprefix("table:"))
    elif location.startswith("raw:"):
        return RawLayer(spark, location.removeprefix("raw:")).numbered(source)
    elif location.lower().endswith(".csv"):
        raw_df = _read_csv(spark, location, source)
    else:
        raw_df = spark.read.parquet(location)
    raw_df = require_columns(raw_df, source)
    return (
        with_record_numbers(raw_df)
        if (RECORD_NUMBER, "string") in raw_df.dtypes
        else raw_df
    )
