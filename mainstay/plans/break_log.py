"""A persisted, classified break log that is updated incrementally."""

from pyspark.sql import DataFrame, SparkSession

from mainstay.errors import InputError
from mainstay.functions.sql import literal_list
from mainstay.operators.compare import row_hash
from mainstay.operators.frames import aggregate, run_concurrently, derive
from mainstay.operators.joins import lookup_join, filter_by_values
from mainstay.operators.matching import DISPOSITIONS, MATCH_FIELDS, match_events
from mainstay.operators.standardize import parse_cells
from mainstay.schemas import RECORD_NUMBER, WATER_BREAKS
from mainstay.sources.buckets import DEFAULT_BUCKETS, BucketedTable
from mainstay.sources.storage import checkpoint

LOG_SCHEMA = (
    "source_object_id bigint, event_id string, related_asset_id string, incident_date timestamp_ntz, "
    "event_disposition string, reliable_event boolean, withdrawn boolean, facts bigint, revision bigint"
)
# `withdrawn` marks a record that was reliable until a duplicate of its event ID arrived. `facts` is a hash of the
# fields used for matching, and `revision` is the batch that last wrote the record.
METADATA_COLUMNS = ("withdrawn", "facts", "revision")
# Record numbers are sequential, so bucketing by range means a batch touches few buckets.
_BUCKET_EXPR = f"{RECORD_NUMBER} DIV 4096"
# Dispositions that a duplicate event ID cannot change: `invalid_event_id` and those that take precedence over it.
_FINAL_DISPOSITIONS = DISPOSITIONS[: DISPOSITIONS.index("invalid_event_id") + 1]
_MAX_REPORTED_RECORD_NUMBERS = 10


def open_break_log(
    spark: SparkSession, folder: str, buckets: int = DEFAULT_BUCKETS
) -> BucketedTable:
    lookup_columns = ["related_asset_id", "event_id"]
    return BucketedTable(
        spark,
        f"{folder}/break_log",
        LOG_SCHEMA,
        [RECORD_NUMBER],
        _BUCKET_EXPR,
        buckets,
        lookup_columns,
    )


def _filter_new_records(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the incoming records not yet stored. Raise `InputError` if different records share a record number."""
    record_hashes = incoming.select(RECORD_NUMBER, "facts").union(
        existing.select(RECORD_NUMBER, "facts")
    )
    conflict_flags = aggregate(
        record_hashes, [RECORD_NUMBER], clash="min(facts) <> max(facts)"
    )
    if (
        conflicts := conflict_flags.filter("clash")
        .orderBy(RECORD_NUMBER)
        .take(_MAX_REPORTED_RECORD_NUMBERS)
    ):
        raise InputError(
            f"record numbers stand for several records, for instance: {[row[0] for row in conflicts]}"
        )
    return incoming.join(existing, RECORD_NUMBER, "anti")


def _build_upserts(
    raw_events: DataFrame, register: DataFrame, log: BucketedTable
) -> DataFrame:
    """Return the classified new records, plus the existing records they invalidate by duplicating an event ID."""
    parsed = parse_cells(raw_events.selectExpr(*MATCH_FIELDS), WATER_BREAKS)
    incoming = checkpoint(derive(parsed.distinct(), facts=row_hash(MATCH_FIELDS)))

    def lookup_existing(column: str) -> DataFrame:
        return (
            checkpoint(filter_by_values(log.read(), column, incoming.select(column)))
            if log.is_loaded
            else log.read()
        )

    new_records, existing_matches, pipes = run_concurrently(
        log.spark,
        lambda: _filter_new_records(incoming, lookup_existing(RECORD_NUMBER)),
        lambda: lookup_existing("event_id").drop("revision"),
        lambda: filter_by_values(
            register, "asset_id", incoming.select("related_asset_id")
        ),
    )
    event_ids = new_records.select("event_id").unionByName(
        existing_matches.select("event_id")
    )
    duplicate_ids = aggregate(
        event_ids, ["event_id"], _copies="count(event_id)"
    ).filter("_copies > 1")

    with_counts = lookup_join(new_records, duplicate_ids, ["event_id"])
    flagged = derive(
        with_counts, invalid_primary_key="event_id IS NULL OR _copies IS NOT NULL"
    )
    classified = derive(match_events(flagged, pipes), withdrawn="false")
    invalidated = derive(
        lookup_join(
            existing_matches.filter(
                f"event_disposition NOT IN ({literal_list(_FINAL_DISPOSITIONS)})"
            ),
            duplicate_ids,
            ["event_id"],
            "semi",
        ),
        event_disposition="'invalid_event_id'",
        reliable_event="false",
        withdrawn="reliable_event",
    )
    return classified.select(invalidated.columns).union(invalidated)


def upsert_breaks(
    raw_events: DataFrame, register: DataFrame, log: BucketedTable, revision: int
) -> None:
    """Match raw breaks to a parsed register and upsert them, invalidating existing records with the same event ID.

    Records are immutable once numbered, so redelivery is a no-op. If a record number arrives with a different
    incident, pipe, date, type or status than before, the batch is rejected and nothing is written.
    """
    log.upsert(
        derive(_build_upserts(raw_events, register, log), revision=f"{revision}L")
    )
