"""Layers: catalog databases whose tables are replaced atomically using blue-green deployment.

Each table has two folders, or slots, and is exposed through a catalog view. A rebuild writes to the standby slot and
repoints the view only once the write completes. A failed rebuild therefore leaves readers on the last complete
version and needs no cleanup, and a query started before a rebuild finishes on the version it started with.
Until the next rebuild starts, the standby slot holds the previous version for comparison or rollback.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from mainstay.errors import InputError
from mainstay.functions.sql import identifier, literal
from mainstay.operators.frames import run_concurrently
from mainstay.sources.storage import qualify_path, read_job_state, write_json
from mainstay.sources.tables import write_parquet

_DEPLOYMENT_SLOTS = ("blue", "green")


@dataclass(frozen=True)
class Layer:
    """A database of blue-green tables. Concurrent rebuilds of the same table are not supported.

    A truncated export builds without errors, so a rebuild that reduces a table's row count by more than the
    fraction `max_shrink` is treated as a failure.
    """

    spark: SparkSession
    name: str
    folder: str
    max_shrink: float = 1.0

    def __post_init__(self):
        if not 0 <= self.max_shrink <= 1:
            raise InputError(
                f"max_shrink must lie between 0 and 1, not {self.max_shrink}"
            )

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        root: str,
        layer: str,
        prefix: str = "",
        max_shrink: float = 1.0,
    ) -> "Layer":
        """Open the database `<prefix><layer>` at `<root>/<layer>`, creating it if it does not exist."""
        instance = cls(
            spark, prefix + layer, qualify_path(spark, f"{root}/{layer}"), max_shrink
        )
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {identifier(instance.name)} LOCATION {literal(instance.folder)}"
        )
        return instance

    def qualify(self, table: str) -> str:
        return f"{identifier(self.name)}.{identifier(table)}"

    def _build_number(self, path: str) -> int:
        """Return a slot's build number, or 0 if unpublished. Stored in the slot as the catalog may not persist."""
        return read_job_state(self.spark, f"{path}/_build.json").get("number", 0)

    def _sides(self, table: str) -> list[tuple[int, str]]:
        """Return (build number, path) for the standby slot, then for the active slot."""
        return sorted(
            (self._build_number(path), path)
            for path in (f"{self.folder}/{table}/{slot}" for slot in _DEPLOYMENT_SLOTS)
        )

    def _point_at(self, table: str, path: str) -> None:
        self.replace_view(table, f"SELECT * FROM parquet.{identifier(path)}")

    def _publish(self, table: str, build_number: int, path: str) -> None:
        write_json(self.spark, f"{path}/_build.json", {"number": build_number})
        self._point_at(table, path)

    def _write_spare(self, table: str, df: DataFrame) -> tuple[int, str, DataFrame]:
        (_, standby_path), (active_build, active_path) = self._sides(table)
        if active_build:
            # After an interrupted publish, the view may still point to what is now the standby slot.
            self._point_at(table, active_path)
        written_df = write_parquet(df, standby_path)
        if active_build and self.max_shrink < 1:
            old_count = self.table(table).count()
            new_count = written_df.count()
            if old_count - new_count > self.max_shrink * old_count:
                raise InputError(
                    f"{self.name}.{table} would shrink from {old_count:,} to {new_count:,} rows"
                )
        return active_build + 1, standby_path, written_df

    def replace_tables(self, **tables: DataFrame) -> list[DataFrame]:
        """Write tables concurrently, then publish them in order and return them. If a write fails, none is replaced."""
        builds = run_concurrently(
            self.spark,
            *(partial(self._write_spare, *entry) for entry in tables.items()),
        )
        for table, (build_number, path, _) in zip(tables, builds):
            self._publish(table, build_number, path)
        return [written_df for *_, written_df in builds]

    def replace_table(self, table: str, df: DataFrame) -> DataFrame:
        """Create or replace a table and return the written data. `df` may read from the table being replaced."""
        return self.replace_tables(**{table: df})[0]

    def table(self, table: str) -> DataFrame:
        """Read the latest published version of a table, even if an earlier session published it."""
        build_number, path = self._sides(table)[-1]
        if not build_number:
            raise InputError(f"{self.name}.{table} has not been built yet")
        return self.spark.read.parquet(path)

    def _previous_side(self, table: str) -> tuple[int, str]:
        """Return the table's next build number and the path of its previous version."""
        (standby_build, standby_path), (active_build, _) = self._sides(table)
        if not standby_build:
            raise InputError(f"{self.name}.{table} has no previous version")
        return active_build + 1, standby_path

    def previous(self, table: str) -> DataFrame:
        """Read the version published before the active one."""
        return self.spark.read.parquet(self._previous_side(table)[1])

    def roll_back(self, *tables: str) -> None:
        """Republish each table's previous version. If any table lacks one, none is rolled back.

        This is a metadata-only operation, and calling it again undoes the rollback.
        """
        for table, slot in {
            table: self._previous_side(table) for table in tables
        }.items():
            self._publish(table, *slot)

    def replace_view(self, view: str, query: str) -> None:
        """Create or update a view. ALTER is a single catalog operation, whereas REPLACE would drop the view first."""
        command = (
            "ALTER" if self.spark.catalog.tableExists(self.qualify(view)) else "CREATE"
        )
        self.spark.sql(f"{command} VIEW {self.qualify(view)} AS {query}")
