"""Classify break reports as they arrive, and incrementally update each pipe's break history.

A duplicate incident ID can invalidate a record from years ago, so state can never be evicted. The persisted
break log therefore serves as the state instead of Spark's state store.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from mainstay.functions.durations import add_months
from mainstay.functions.sql import literal
from mainstay.operators.frames import aggregate, derive
from mainstay.operators.joins import filter_by_values
from mainstay.operators.matching import MATCH_FIELDS
from mainstay.operators.panel import RECENT_MONTHS
from mainstay.operators.standardize import parse_cells
from mainstay.plans.break_log import open_break_log, upsert_breaks
from mainstay.schemas import WATER_BREAKS, WATER_MAINS
from mainstay.sources.buckets import DEFAULT_BUCKETS, BucketedTable
from mainstay.sources.storage import checkpoint, pin_settings
from mainstay.streaming.files import FileStreamSource

HISTORY_SCHEMA = (
    "asset_id string, break_count bigint, first_break_date timestamp_ntz, last_break_date timestamp_ntz, "
    "past_break_count bigint, breaks_last_3y bigint, breaks_since_scoring bigint, revision bigint"
)
_DATE_AGGREGATES = {"first_break_date": "min", "last_break_date": "max"}


def _open_histories(
    spark: SparkSession, folder: str, buckets: int = DEFAULT_BUCKETS
) -> BucketedTable:
    keys = ["asset_id"]
    return BucketedTable(
        spark,
        f"{folder}/break_histories",
        HISTORY_SCHEMA,
        keys,
        "asset_id",
        buckets,
        findable=keys,
    )


def read_histories(spark: SparkSession, folder: str) -> DataFrame:
    """Read the histories maintained by `watch_histories` for pipes with at least one reliable break."""
    return (
        _open_histories(spark, folder).read().filter("break_count > 0").drop("revision")
    )


def _parse_register(raw_assets_df: DataFrame) -> DataFrame:
    return parse_cells(
        raw_assets_df.select("source_object_id", "asset_id", "installation_date"),
        WATER_MAINS,
    )


def _read_break_stream(spark: SparkSession, source: FileStreamSource) -> DataFrame:
    return source.read(spark, WATER_BREAKS.name).select(*MATCH_FIELDS)


def watch_breaks(
    raw_assets_df: DataFrame,
    source: FileStreamSource,
    output: str,
    buckets: int = DEFAULT_BUCKETS,
) -> StreamingQuery:
    """Start a stream that keeps the classified break log in `output` equal to a batch match of all reports so far."""
    spark = raw_assets_df.sparkSession
    register_df = _parse_register(raw_assets_df)
    pin_settings(spark, output, {"buckets": buckets})
    break_log = open_break_log(spark, output, buckets)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        upsert_breaks(batch_df, register_df, break_log, batch_id)

    return source.start(_read_break_stream(spark, source), output, process_batch)


def _aggregate_histories(breaks_df: DataFrame, scoring_date: datetime) -> DataFrame:
    date_sql = literal(scoring_date)
    return aggregate(
        derive(breaks_df, moment="IF(reliable_event, incident_date, NULL)"),
        ["related_asset_id AS asset_id"],
        break_count="count(moment)",
        **{name: f"{agg_func}(moment)" for name, agg_func in _DATE_AGGREGATES.items()},
        past_break_count=f"count_if(moment < {date_sql})",
        breaks_last_3y=f"count_if(moment < {date_sql} AND moment >= {add_months(date_sql, -RECENT_MONTHS)})",
        breaks_since_scoring=f"count_if(moment >= {date_sql})",
    )


def _build_history_upserts(
    log_df: DataFrame, history_df: DataFrame, scoring_date: datetime, batch_id: int
) -> DataFrame:
    """Merge a batch's breaks into the stored aggregates, fully recomputing only pipes with a withdrawn break."""
    changes_df = log_df.filter(f"revision = {batch_id}")
    delta_df = checkpoint(
        _aggregate_histories(changes_df.filter("reliable_event"), scoring_date)
    )
    stored_df = filter_by_values(
        history_df.select(delta_df.columns),
        "asset_id",
        delta_df.select("asset_id"),
        "asset_id",
    )
    agg_exprs = {
        name: f"{_DATE_AGGREGATES.get(name, 'sum')}({name})"
        for name in delta_df.columns
        if name != "asset_id"
    }
    merged_df = aggregate(stored_df.unionByName(delta_df), ["asset_id"], **agg_exprs)
    withdrawn_df = changes_df.filter("withdrawn").select("related_asset_id")
    if withdrawn_df.isEmpty():
        return merged_df
    recomputed_df = _aggregate_histories(
        filter_by_values(log_df, "related_asset_id", withdrawn_df), scoring_date
    )
    return merged_df.join(recomputed_df, "asset_id", "anti").unionByName(recomputed_df)


def watch_histories(
    raw_assets_df: DataFrame,
    source: FileStreamSource,
    output: str,
    scoring_date: datetime,
    buckets: int = DEFAULT_BUCKETS,
) -> StreamingQuery:
    """Maintain the break log like `watch_breaks`, plus aggregates for every pipe that has had a reliable break."""
    spark = raw_assets_df.sparkSession
    register_df = _parse_register(raw_assets_df)
    pin_settings(
        spark, output, {"scoring_date": scoring_date.isoformat(), "buckets": buckets}
    )
    break_log = open_break_log(spark, output, buckets)
    history_table = _open_histories(spark, output, buckets)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        upsert_breaks(batch_df, register_df, break_log, batch_id)
        # A batch replayed after a restart may already be included in the aggregates.
        if history_table.read().filter(f"revision = {batch_id}").isEmpty():
            upserts_df = _build_history_upserts(
                break_log.read(), history_table.read(), scoring_date, batch_id
            )
            history_table.upsert(derive(upserts_df, revision=f"{batch_id}L"))

    return source.start(_read_break_stream(spark, source), output, process_batch)
