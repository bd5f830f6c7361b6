"""Stream incoming Parquet files into stored tables in micro-batches."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from mainstay.schemas import TABLE_SCHEMAS


@dataclass(frozen=True)
class FileStreamSource:
    """Input path, batch size and trigger settings for a file stream.

    With an `interval` such as '1 hour', the stream keeps running. Without one, it processes available files and stops.
    """

    path: str
    files_per_batch: int | None = None
    interval: str | None = None

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        reader = spark.readStream.schema(TABLE_SCHEMAS[table])
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        # A file source requires a folder or a glob, so use a glob to also support single files. Raise maxFileAge
        # because the default skips files over a week older than the newest, and late reports must never be dropped.
        folder, slash, name = self.path.rstrip("/").rpartition("/")
        return reader.option("maxFileAge", "36500d").parquet(
            f"{folder}{slash}{{{name}}}"
        )

    def start(
        self,
        df: DataFrame,
        output: str,
        process_batch: Callable[[DataFrame, int], None],
    ) -> StreamingQuery:
        """Start the query. Its checkpoint is stored with the output tables because their revisions are batch IDs."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = df.writeStream.outputMode("update").option(
            "checkpointLocation", f"{output}/progress"
        )
        return writer.foreachBatch(process_batch).trigger(**trigger).start()
