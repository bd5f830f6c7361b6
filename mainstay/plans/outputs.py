"""Read and write a job's output folder.

The manifest is marked as running before the first write and as complete after the last.
Downstream stages therefore never read a mix of two runs, and an interrupted job can simply be rerun.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from mainstay import __version__
from mainstay.errors import InputError
from mainstay.functions.sql import identifier
from mainstay.models.contract import ModelContract
from mainstay.operators.frames import run_concurrently
from mainstay.sources.storage import count_glob_matches, exists, read_json, write_json
from mainstay.sources.tables import table_path, write_csv, write_parquet
from mainstay.timeline import Timeline


@dataclass(frozen=True)
class Results:
    """Reader for the output of a completed job."""

    spark: SparkSession
    folder: str
    manifest: dict

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> "Results":
        manifest = read_json(spark, f"{folder}/manifest.json")
        if manifest.get("status") != "complete":
            raise InputError(f"the job that writes {folder} has not finished")
        return cls(spark, folder, manifest)

    def table(self, name: str) -> DataFrame:
        schema = StructType.fromDDL(self.manifest["tables"][name])
        df = self.spark.read.schema(schema).parquet(table_path(self.folder, name))
        return df.selectExpr(*map(identifier, schema.names))

    def json(self, name: str) -> dict:
        return read_json(self.spark, f"{self.folder}/{name}.json")

    @property
    def timeline(self) -> Timeline:
        return Timeline.from_json(self.manifest["timeline"])

    @property
    def contract(self) -> ModelContract:
        return ModelContract.from_json(self.json("model_contract"))


def _validate_output_folder(spark: SparkSession, folder: str, job: str) -> None:
    """Require an empty folder or the same job's earlier output, so that a job never overwrites its inputs."""
    if not exists(spark, f"{folder}/manifest.json"):
        if count_glob_matches(spark, f"{folder}/*"):
            raise InputError(
                f"{folder} is neither empty nor the output of an earlier run"
            )
        return
    try:
        existing_job = read_json(spark, f"{folder}/manifest.json").get("job")
    except InputError:
        # An earlier run was interrupted while writing its manifest.
        return
    if existing_job != job:
        raise InputError(f"{folder} holds the output of another job: {existing_job}")


class Output:
    """Writer for a job's output folder. Each write overwrites any existing output with the same name."""

    def __init__(self, spark: SparkSession, folder: str, job: str):
        _validate_output_folder(spark, folder, job)
        self.spark, self.folder = spark, folder
        self._manifest = {
            "job": job,
            "version": __version__,
            "status": "running",
            "tables": {},
        }
        self.measured: dict[str, dict] = {}
        self.json("manifest", self._manifest)

    def table(
        self,
        name: str,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        lookup_columns: Sequence[str] = (),
        measures: Mapping[str, str] | None = None,
    ) -> DataFrame:
        """Write a Parquet table and return a DataFrame over the written data.

        `measures` maps metric names to SQL aggregates observed during the write. Results are stored in `measured[name]`.
        """
        self._manifest["tables"][name] = ", ".join(
            f"{identifier(column)} {dtype}" for column, dtype in df.dtypes
        )
        observation = Observation()
        if measures:
            df = df.observe(
                observation,
                *(F.expr(sql).alias(measure) for measure, sql in measures.items()),
            )
        written_df = write_parquet(
            df, table_path(self.folder, name), partition_by, lookup_columns
        )
        if measures:
            self.measured[name] = observation.get
        return written_df

    def tables(self, **tables: DataFrame) -> list[DataFrame]:
        """Write independent tables concurrently."""
        return run_concurrently(
            self.spark, *(partial(self.table, name, df) for name, df in tables.items())
        )

    def csv(self, name: str, df: DataFrame, gzip: bool = False) -> None:
        write_csv(df, f"{self.folder}/{name}.csv", gzip)

    def json(self, name: str, document: object) -> None:
        write_json(self.spark, f"{self.folder}/{name}.json", document)

    def finish(self, **metadata: object) -> Results:
        tables = dict(sorted(self._manifest["tables"].items()))
        self.json(
            "manifest",
            self._manifest | {"status": "complete", "tables": tables} | metadata,
        )
        return Results.open(self.spark, self.folder)
