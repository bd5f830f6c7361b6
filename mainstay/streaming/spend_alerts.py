"""Alert on warehouses that exceed their daily credit limit as metering rows arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from mainstay.operators.usage import CREDITS_TYPE, DAILY_CREDIT_LIMIT, daily_spend
from mainstay.sources.buckets import DEFAULT_BUCKETS, BucketedTable
from mainstay.sources.storage import pin_settings
from mainstay.streaming.files import FileStreamSource

_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _open_totals(
    spark: SparkSession, folder: str, buckets: int = DEFAULT_BUCKETS
) -> BucketedTable:
    """Open the daily totals table, bucketed by date because a batch mostly updates the last few days."""
    schema = f"warehouse_name string, usage_date date, credits_used {CREDITS_TYPE}, is_alert boolean"
    keys = ["warehouse_name", "usage_date"]
    return BucketedTable(
        spark, f"{folder}/spend_alerts", schema, keys, "usage_date", buckets
    )


def read_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Read the daily warehouse totals that exceed the limit from the table maintained by `watch_spend`."""
    return _open_totals(spark, folder).read().filter("is_alert").drop("is_alert")


def watch_spend(
    spark: SparkSession,
    source: FileStreamSource,
    output: str,
    limit: float = DAILY_CREDIT_LIMIT,
    buckets: int = DEFAULT_BUCKETS,
) -> StreamingQuery:
    """Maintain one alert per warehouse and day over the limit, cleared if a refund brings the total back within it.

    Rows can arrive weeks late, so there is no watermark. The state (one sum per warehouse and day) is never evicted,
    so it is stored in RocksDB rather than on the heap. Each batch upserts the changed sums, so replays are idempotent.
    """
    pin_settings(spark, output, {"limit": limit, "buckets": buckets})
    totals_table = _open_totals(spark, output, buckets)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        totals_table.upsert(
            batch_df.selectExpr("*", f"credits_used > {limit} AS is_alert")
        )

    original_provider = spark.conf.get(_STATE_STORE)
    spark.conf.set(_STATE_STORE, _ROCKSDB)
    try:
        return source.start(
            daily_spend(source.read(spark, "warehouse_metering")), output, process_batch
        )
    finally:
        spark.conf.set(_STATE_STORE, original_provider)
