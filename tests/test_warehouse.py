"""Test the catalog layers, their data quality checks and the usage reports. Invalid records are synthetic."""

import re
from datetime import date, datetime
from decimal import Decimal

import pytest

from mainstay import cli
from mainstay.errors import InputError
from mainstay.operators import assertions, usage
from mainstay.operators.compare import change_counts
from mainstay.operators.frames import derive, literal_table
from mainstay.plans import warehouse
from mainstay.schemas import TABLE_SCHEMAS
from mainstay.sources.layers import Layer
from tests.support import data_dir, make_network, pipe, report, values

NOW = datetime(2026, 9, 30, 18)


def make_metering_df(spark, *charges):
    rows = [
        (datetime.fromisoformat(ts), "A", None, None, amount and Decimal(amount))
        for ts, amount in charges
    ]
    return literal_table(spark, rows, TABLE_SCHEMAS["warehouse_metering"])


def inject_failure(df, condition):
    return df.filter(f"IF({condition}, raise_error('made-up failure'), true)")


def test_failed_rebuild_keeps_existing_table_readable(spark, tmp_path):
    layer = Layer.open(spark, str(tmp_path), "safe")
    failing_df = inject_failure(spark.range(0, 9_000, 1, 3), "id = 8000")

    def get_row_counts():
        """Count rows by catalog name and through a reader whose catalog has no entry for the table."""
        return (
            spark.table("safe.numbers").count(),
            Layer(spark, "unknown", layer.folder).table("numbers").count(),
        )

    with pytest.raises(Exception, match="made-up failure"):
        layer.replace_table("numbers", failing_df)
    with pytest.raises(InputError, match="not been built"):
        layer.table("numbers")
    assert not spark.catalog.tableExists("safe.numbers")
    for num_rows in (5, 6, 0):
        layer.replace_table("numbers", spark.range(num_rows))
        with pytest.raises(Exception, match="made-up failure"):
            layer.replace_table("numbers", failing_df)
        assert get_row_counts() == (num_rows, num_rows)
    with pytest.raises(Exception, match="made-up failure"):
        layer.replace_tables(numbers=spark.range(7), others=failing_df)
    assert (
        get_row_counts() == (0, 0)
        and len(list((tmp_path / "safe" / "numbers").iterdir())) == 2
    )


def test_rebuild_exceeding_max_shrink_is_not_published(spark, tmp_path):
    layer = Layer.open(spark, str(tmp_path), "guarded", max_shrink=0.25)
    layer.replace_tables(numbers=spark.range(8), others=spark.range(1))
    with pytest.raises(InputError, match="would shrink from 8 to 5"):
        layer.replace_tables(others=spark.range(2), numbers=spark.range(5))
    assert (
        spark.table("guarded.numbers").count(),
        spark.table("guarded.others").count(),
    ) == (8, 1)
    with pytest.raises(InputError, match="no previous version"):
        layer.roll_back("numbers")
    assert (
        layer.replace_table("numbers", spark.range(6)).count()
        == spark.table("guarded.numbers").count()
        == 6
    )


def test_rebuild_can_be_diffed_against_previous_version_and_rolled_back(
    spark, tmp_path
):
    layers = warehouse.Warehouse(spark, str(tmp_path), "undone_")
    table_names = ["staging.cells"]
    old_rows = [("a", None)] * 3 + [(None, "a"), ("b", "b")]
    new_rows = [("a", None), ("b", "b"), ("b", "b")]
    for rows in (old_rows, new_rows):
        layers.staging.replace_table(
            "cells", literal_table(spark, rows, "one string, other string")
        )
    layers.curated.replace_table("built_once", spark.range(1))
    assert tuple(warehouse.layer_changes(layers, table_names).first()) == (
        "staging.cells",
        5,
        3,
        3,
        1,
    )

    def run_cli(command: str, *tables: str) -> tuple[int, int]:
        exit_code = cli.main(
            [
                command,
                f"--warehouse={tmp_path}",
                "--prefix=undone_",
                "--tables",
                *tables,
            ]
        )
        return exit_code, spark.table("undone_staging.cells").count()

    assert run_cli("show-changes", *table_names) == (0, 3)
    assert (
        run_cli("roll-back", "curated.built_once", *table_names)
        == run_cli("roll-back", "raw.cells")
        == (2, 3)
    )
    assert (
        run_cli("roll-back", *table_names) == (0, 5)
        and layers.staging.table("cells").count() == 5
    )
    with pytest.raises(Exception, match="made-up failure"):
        layers.staging.replace_table("cells", inject_failure(spark.range(9), "id = 8"))
    assert run_cli("roll-back", *table_names) == (2, 5)


def test_rebuilding_table_from_itself_with_new_schema_does_not_break_existing_reader(
    spark, tmp_path
):
    layer = Layer.open(spark, str(tmp_path), "evolving")
    layer.replace_table("numbers", spark.range(3))
    original_df = spark.table("evolving.numbers")
    layer.replace_table("numbers", original_df.selectExpr("string(id) AS name"))
    assert values(original_df, "id", by="id") == [0, 1, 2]
    assert values(spark.table("evolving.numbers"), "name", by="name") == ["0", "1", "2"]


def test_interrupted_publish_never_exposes_partial_table(spark, tmp_path):
    layer = Layer.open(spark, str(tmp_path), "stopped")
    layer.replace_table("numbers", spark.range(1))
    # Simulate an interrupted publish: using another prefix adds a version directory but leaves this catalog entry stale.
    Layer.open(spark, str(tmp_path), "stopped", "other_").replace_table(
        "numbers", spark.range(2)
    )
    with pytest.raises(Exception, match="made-up failure"):
        layer.replace_table("numbers", inject_failure(spark.range(9), "id = 8"))
    assert spark.table("stopped.numbers").count() == 2


def test_quality_checks_count_failing_rows_with_duplicate_keys(spark):
    network = make_network(spark, [pipe("p")])
    early_df = derive(
        network.panel.limit(1),
        as_of_date="TIMESTAMP_NTZ'2010-01-01'",
        copy="explode(sequence(1, 4))",
    )
    invalid_df = derive(
        early_df, split="IF(copy < 4, 'test', 'train')", had_prior_break="int(copy < 3)"
    )
    failed_df = assertions.verdicts(
        assertions.panel_failures(invalid_df, network.dimension)
    ).filter("failing_rows > 0")
    assert values(failed_df, "test_id", "failing_rows", by="test_id") == [
        ("T10", 1),
        ("T11", 4),
        ("T12", 2),
        ("T13", 3),
    ]


def test_material_mismatch_is_reported_once_per_mismatched_asset_record(spark):
    pipes = [pipe("p", material=material) for material in ("CI", "DI", "DI", None)]
    network = make_network(
        spark, pipes, [report("a", "p", asset_material="CI"), report("b", "p")]
    )
    failures_df = assertions.staging_failures(
        network.staged_assets, network.staged_events, NOW
    )
    assert failures_df.filter("test_id = 'T09'").collect() == [("T09", "a", "p", 1)] * 3


def test_usage_views_can_be_republished_to_use_current_time(spark, tmp_path):
    layers = warehouse.Warehouse(spark, str(tmp_path), "live_")
    logs = warehouse.get_usage_log_tables(spark, data_dir("sf0.001"))
    assert warehouse.refresh_monitoring(
        layers, logs, datetime(2100, 1, 1)
    ).collect() == [(None, None, None)]
    assert warehouse.refresh_monitoring(layers, logs).count() == 1
    assert {view.name for view in spark.catalog.listTables("live_monitoring")} == {
        view.name for view in usage.VIEWS
    }


def test_quota_triggers_at_first_timestamp_at_or_above_threshold(spark):
    charges = [
        ("2026-07-02 09:00", "11"),
        ("2026-07-01 09:00", "19"),
        ("2026-07-02 08:00", "5"),
    ]
    charges += [
        ("2026-07-02 08:00", "-5"),
        ("2026-07-03 00:00", "-25"),
        ("2026-07-01 10:00", None),
    ]
    status_df = usage.quota_status(make_metering_df(spark, *charges))
    actual = values(
        status_df, "reached_at", "credits_at_reach", "total_credits", by="threshold_pct"
    )
    assert actual == [(datetime(2026, 7, 2, 9), 30, 5)] * 2 + [(None, None, 5)] * 2


def test_budget_is_evaluated_at_end_of_day_and_resets_monthly(spark):
    charges = [
        ("2026-07-01 01:00", "50"),
        ("2026-07-01 02:00", "-10"),
        ("2026-07-31", "1"),
        ("2026-08-01", None),
    ]
    empty_services_df = literal_table(spark, [], TABLE_SCHEMAS["service_metering"])
    status_df = usage.monthly_budget_status(
        make_metering_df(spark, *charges), empty_services_df
    )
    assert values(status_df, "credits_used", "exceeded_on", by="month_start") == [
        (41, date(2026, 7, 31)),
        (0, None),
    ]


def test_version_diff_partition_count_scales_with_table_size(
    spark, tmp_path, configure, capsys
):
    configure(
        {
            "spark.mainstay.taskBytes": str(
                160_000 // spark.sparkContext.defaultParallelism
            )
        }
    )
    layer = Layer.open(spark, str(tmp_path), "curated", "bounded_")
    partition_counts = []
    for size in (20_000, 60_000):
        for offset in (0, 10):
            duplicated_df = spark.range(2 * offset, 2 * size + offset).selectExpr(
                "xxhash64(id div 2) AS n"
            )
            layer.replace_table("numbers", duplicated_df)
        changes_df = change_counts(layer.previous("numbers"), layer.table("numbers"))
        changes_df.explain()
        partition_counts += map(
            int, re.findall(r"(\d+)\), REPARTITION_BY_NUM", capsys.readouterr().out)
        )
        assert tuple(changes_df.first()) == (2 * size, 2 * size - 10, 20, 10)
    assert len(partition_counts) == 2 and partition_counts[1] > 2 * partition_counts[0]
