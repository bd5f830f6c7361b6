"""Test that streaming and incremental refreshes match a full batch run regardless of ordering, batching or failures."""

import os
import random
from datetime import date, datetime
from decimal import Decimal
from functools import partial

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from mainstay.cli import main
from mainstay.errors import InputError
from mainstay.operators.frames import derive, literal_table
from mainstay.plans.break_log import open_break_log
from mainstay.plans.late_reports import PanelStore
from mainstay.plans.network import Network
from mainstay.schemas import TABLE_SCHEMAS, WATER_BREAKS
from mainstay.sources.buckets import BucketedTable
from mainstay.streaming.breaks import read_histories, watch_histories
from mainstay.streaming.files import FileStreamSource
from mainstay.streaming.spend_alerts import read_alerts, watch_spend
from mainstay.timeline import Timeline
from tests.support import (
    make_network,
    pipe,
    raw_table,
    report,
    count_rows_read,
    values,
)

SCORING_DATE = datetime(2026, 1, 1)


class Inbox:
    def __init__(self, root):
        self.folder = root / "inbox"
        self.output = str(root / "output")
        self.folder.mkdir()
        self.arrivals = FileStreamSource(str(self.folder), files_per_batch=1)

    def deliver(self, df):
        path = self.folder / f"{len(os.listdir(self.folder))}.parquet"
        pq.write_table(df.toArrow(), path)
        return path


@pytest.fixture
def inbox(tmp_path):
    return Inbox(tmp_path)


@pytest.fixture
def stop_once(monkeypatch):
    """Return a function that makes the next upsert into a table fail, either before or just after the write."""
    original_upsert = BucketedTable.upsert

    def fail_next_upsert(table_name, after_write):
        def failing_upsert(table, *args, **kwargs):
            if after_write or not table.folder.endswith(table_name):
                original_upsert(table, *args, **kwargs)
            if table.folder.endswith(table_name):
                monkeypatch.setattr(BucketedTable, "upsert", original_upsert)
                raise InterruptedError

        monkeypatch.setattr(BucketedTable, "upsert", failing_upsert)

    return fail_next_upsert


def numbers_table(spark, path) -> BucketedTable:
    return BucketedTable(
        spark, str(path), "key int, value int", ["key"], "key", buckets=4
    )


def test_upsert_matches_dict_with_bounded_storage_and_rewrites_only_affected_buckets(
    spark, tmp_path
):
    rng, expected = random.Random(0), {}
    assert numbers_table(spark, tmp_path).read().count() == 0
    for batch_size in (0, 12, 1, 3, 0, 1, 8, 2, 1):
        table = numbers_table(spark, tmp_path)
        files_before = set(tmp_path.glob("rows/*/*.parquet"))
        updates = {rng.randrange(12): rng.randrange(100) for _ in range(batch_size)}
        table.upsert(literal_table(spark, updates.items(), table.schema))
        expected |= updates
        assert sorted(table.read().collect()) == sorted(expected.items())
        assert len(set(tmp_path.glob("rows/*/*.parquet")) - files_before) <= len(
            updates
        )
        assert len(list(tmp_path.rglob("*.parquet"))) <= 8
    assert (
        dict(spark.read.parquet(f"{tmp_path}/rows").select("key", "value").collect())
        == expected
    )


@pytest.mark.parametrize("stopped_at, value", [("staged", 0), ("rows", 1)])
def test_interrupted_upsert_is_atomic(spark, tmp_path, monkeypatch, stopped_at, value):
    table = numbers_table(spark, tmp_path)
    original_write = BucketedTable._write

    def interrupted_write(table, df, name, **kwargs):
        original_write(
            table, df.where("key % 2 = 0") if name == stopped_at else df, name, **kwargs
        )
        if name == stopped_at:
            raise InterruptedError

    table.upsert(spark.range(20).selectExpr("int(id) AS key", "0 AS value"))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(BucketedTable, "_write", interrupted_write)
        table.upsert(spark.range(10).selectExpr("int(id) AS key", "1 AS value"))
    assert values(table.read(), "value", by="key") == [value] * 10 + [0] * 10
    table.upsert(literal_table(spark, [(20, 2)], table.schema))
    assert values(spark.read.parquet(f"{tmp_path}/rows"), "value", by="key") == [
        value
    ] * 10 + [0] * 10 + [2]


def test_legacy_store_layout_is_rejected_instead_of_treated_as_empty(spark, tmp_path):
    spark.range(1).write.parquet(f"{tmp_path}/break_log/versions-0-0")
    with pytest.raises(InputError, match="build it anew"):
        PanelStore(make_network(spark, []).assets, str(tmp_path))


def test_refresh_rejects_redelivered_record_with_different_status(spark, tmp_path):
    network = make_network(
        spark, [pipe("p")], [report("a", "p", break_status="ASSIGNED")]
    )
    store = PanelStore(network.assets, str(tmp_path))
    store.initialize(network.raw_events)
    with pytest.raises(InputError, match="several records"):
        store.refresh(raw_table(spark, WATER_BREAKS, [report("a", "p")]))


def test_single_row_refresh_scans_small_fraction_of_large_store(spark, tmp_path):
    seed_network = make_network(spark, [pipe("p")], [report("e", "p")])
    ids_df = spark.range(600_000, numPartitions=1)
    pipes_df = derive(
        ids_df.limit(100_000).join(seed_network.raw_assets),
        source_object_id="id",
        asset_id="string(id)",
    )
    id_exprs = {
        "source_object_id": "id",
        "event_id": "string(id)",
        "related_asset_id": "string(id % 100000)",
    }
    network = Network(
        pipes_df,
        derive(ids_df.join(seed_network.raw_events), **id_exprs),
        Timeline(years=(2024, 2025)),
    )
    open_store = partial(
        PanelStore, network.assets, str(tmp_path), network.timeline, buckets=128
    )
    open_store().initialize(network.raw_events)
    late_df = raw_table(
        spark, WATER_BREAKS, [report("new", "77", "2024-06-01")], first_number=10**6
    )
    restated = []
    assert (
        0
        < count_rows_read(
            spark, lambda: restated.extend(open_store().refresh(late_df).collect())
        )
        < 30_000
    )
    assert sorted((row.asset_id, row.new_past_break_count) for row in restated) == [
        ("77", 6),
        ("77", 7),
    ]


def test_csv_refresh_never_overwrites_stored_break(spark, tmp_path, capsys):
    make_network(spark, [pipe("p")]).raw_assets.write.parquet(f"{tmp_path}/mains")

    def run_refresh(**object_ids):
        records = [
            report(event_id, "p", source_object_id=object_id)
            for event_id, object_id in object_ids.items()
        ]
        pd.DataFrame(records, columns=WATER_BREAKS.columns).to_csv(
            tmp_path / "breaks.csv", index=False
        )
        paths = {
            "mains": "mains",
            "breaks": "breaks.csv",
            "output": "store",
            "report": "restated",
        }
        return main(
            [
                "refresh-panel",
                *(f"--{option}={tmp_path / name}" for option, name in paths.items()),
            ]
        )

    assert [
        run_refresh(a="1", b="2", c="3"),
        run_refresh(d="4", e=""),
        run_refresh(f="5", g="2"),
    ] == [0, 0, 2]
    assert "several records, for instance: [2]" in capsys.readouterr().err
    assert values(
        open_break_log(spark, f"{tmp_path}/store").read(), "event_id", by="event_id"
    ) == list("abcde")
    assert (
        values(
            spark.read.parquet(f"{tmp_path}/restated"),
            "new_past_break_count",
            by="as_of_date",
        )[-1]
        == 5
    )


def test_spend_alerts_handle_refunds_late_files_and_batch_replay(
    spark, inbox, stop_once
):
    def write_charges(*charges):
        rows = [
            (datetime(2026, month, 1, 9), name, None, None, Decimal(amount))
            for month, name, amount in charges
        ]
        return inbox.deliver(
            literal_table(spark, rows, TABLE_SCHEMAS["warehouse_metering"])
        )

    def run_alerts_stream():
        watch_spend(spark, inbox.arrivals, inbox.output).awaitTermination()
        return sorted(read_alerts(spark, inbox.output).collect())

    write_charges((7, "A", "5"), (9, "B", "3"), (9, "B", "3"), (9, None, "9"))
    assert run_alerts_stream() == [("B", date(2026, 9, 1), 6)]

    late_file = write_charges((7, "A", "0.000000001"), (9, "B", "-1"))
    os.utime(late_file, (1e9, 1e9))
    stop_once("spend_alerts", after_write=True)
    with pytest.raises(StreamingQueryException):
        run_alerts_stream()
    write_charges((7, "A", "1"))
    assert run_alerts_stream() == [("A", date(2026, 7, 1), Decimal("6.000000001"))]


def test_duplicate_event_id_retracts_break_but_redelivered_file_does_not(spark, inbox):
    reports = [
        report("a", "p", "2020-01-01"),
        report("b", "p", "2024-01-01"),
        report("c", "q"),
        report("d", "r"),
    ]
    network = make_network(spark, map(pipe, "pqr"), reports)

    def run_histories_stream():
        watch_histories(
            network.raw_assets, inbox.arrivals, inbox.output, SCORING_DATE
        ).awaitTermination()
        histories_df = read_histories(spark, inbox.output)
        return values(
            histories_df,
            "asset_id",
            "break_count",
            "year(last_break_date)",
            by="asset_id",
        )

    inbox.deliver(network.raw_events)
    inbox.deliver(network.raw_events)
    assert run_histories_stream() == [("p", 2, 2024), ("q", 1, 2020), ("r", 1, 2020)]
    new_reports = [
        report("b", "r", asset_type="SERVICE"),
        report("c", "q"),
        report("e", "r", "2026-02-01"),
    ]
    inbox.deliver(raw_table(spark, WATER_BREAKS, new_reports, first_number=10))
    assert run_histories_stream() == [("p", 1, 2020), ("r", 2, 2026)]
