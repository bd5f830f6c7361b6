"""Hash-bucketed Parquet tables with join-based upserts that rewrite only the affected buckets."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from mainstay.errors import InputError
from mainstay.sources.storage import checkpoint, exists, read_job_state, write_json
from mainstay.sources.tables import read_folders, write_parquet

DEFAULT_BUCKETS = 16


@dataclass(frozen=True)
class BucketedTable:
    """A table with one row per key, stored in `<folder>/rows` and partitioned by a hash of `bucket_by`.

    `bucket_by` is a SQL expression over the key columns. Concurrent writers are not supported, and the number of
    `buckets` must never change. The `findable` columns are written with Parquet's built-in lookup optimizations.
    """

    spark: SparkSession
    folder: str
    schema: str
    keys: Sequence[str]
    bucket_by: str
    buckets: int = DEFAULT_BUCKETS
    findable: Sequence[str] = ()

    def __post_init__(self):
        if self.buckets < 1:
            raise InputError(
                f"the number of buckets must be positive, not {self.buckets}"
            )

    @property
    def columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).names

    @property
    def is_loaded(self) -> bool:
        return exists(self.spark, f"{self.folder}/upsert.json")

    def _scan(self, *subdirs: str) -> DataFrame:
        return read_folders(
            self.spark,
            f"{self.schema}, bucket int",
            [f"{self.folder}/{subdir}" for subdir in subdirs],
        )

    def _write(self, rows: DataFrame, subdir: str, keep_others: bool = False) -> None:
        rebalanced_df = rows.hint("rebalance", "bucket")
        write_parquet(
            rebalanced_df,
            f"{self.folder}/{subdir}",
            ["bucket"],
            self.findable,
            keep_other_partitions=keep_others,
        )

    def _staged_buckets(self) -> list[int]:
        return read_job_state(self.spark, f"{self.folder}/upsert.json").get(
            "staged_buckets", []
        )

    def _note_staged(self, buckets: list[int]) -> None:
        write_json(
            self.spark, f"{self.folder}/upsert.json", {"staged_buckets": buckets}
        )

    def _current(self) -> DataFrame:
        if staged_buckets := self._staged_buckets():
            return (
                self._scan("rows")
                .filter(~F.col("bucket").isin(staged_buckets))
                .unionByName(self._scan("staged"))
            )
        return self._scan("rows") if self.is_loaded else self._scan()

    def _move_staged_in(self) -> None:
        if self._staged_buckets():
            self._write(self._scan("staged"), "rows", keep_others=True)
            self._note_staged([])

    def read(self) -> DataFrame:
        return self._current().drop("bucket")

    def upsert(self, rows: DataFrame) -> None:
        """Atomically insert or replace rows by key. The keys in `rows` must be unique.

        Spark overwrites partitions one at a time, so a failure midway would lose rows. The updated buckets are
        therefore staged first. Once staged, they are visible to readers, and if this upsert fails to promote them
        to the main table, the next one does.
        """
        updates_df = rows.selectExpr(
            *self.columns,
            f"int(pmod(xxhash64({self.bucket_by}), {self.buckets})) AS bucket",
        )
        if not self.is_loaded:
            self._write(updates_df, "rows")
            self._note_staged([])
            return
        updates_df = checkpoint(updates_df)
        self._move_staged_in()
        if affected_buckets := [
            row.bucket for row in updates_df.select("bucket").distinct().collect()
        ]:
            unchanged_df = (
                self._scan("rows")
                .filter(F.col("bucket").isin(affected_buckets))
                .join(updates_df, list(self.keys), "anti")
            )
            self._write(unchanged_df.unionByName(updates_df), "staged")
            self._note_staged(affected_buckets)
            self._move_staged_in()
