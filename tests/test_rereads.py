"""Tests that jobs compute table summaries during writes instead of rescanning. The invalid records are synthetic."""

import pytest
from mainstay.operators.panel import annual_summary
from mainstay.operators.standardize import parse_cells
from mainstay.plans.dataset import build_dataset
from mainstay.plans.network import Network
from mainstay.plans.warehouse import Warehouse, refresh_layers
from mainstay.sources.tables import write_parquet
from mainstay.timeline import Timeline
from tests.support import make_network, pipe, report, count_rows_read

# Use enough years that one extra panel scan reads more rows than all scans of the other tables combined.
LONG_TIMELINE = Timeline(years=tuple(range(1966, 2026)))


@pytest.fixture(params=["faulty", "empty"])
def odd_network(spark, request):
    """Build an empty network, or one with null/duplicate IDs, blank/malformed values, duplicate rows and empty years."""
    if request.param == "empty":
        return make_network(spark, [])
    pipes = [
        pipe("p", "2017-06-01"),
        pipe("q", "2019-01-01", material="XXX", pipe_size="0", length_m="long"),
    ]
    pipes += [
        pipe("twin"),
        pipe("twin"),
        pipe(None),
        pipe(" ", status=" "),
        pipe("undated", installation_date=""),
    ]
    reports = [
        report("a", "p"),
        report("b", "p"),
        report("c", "q", "2018-01-01"),
        report("d", "twin", x=" ", y="?"),
    ]
    reports += [
        report("e", None),
        report("f", "p"),
        report("f", "q"),
        report(None, "p"),
        report("g", "undated"),
    ]
    reports += [
        report("h", "p", asset_type=None),
        report("i", "p", incident_date="soon"),
    ]
    network = make_network(spark, pipes, reports)
    dfs_with_duplicates = (
        df.union(df.filter("source_object_id = 6"))
        for df in (network.raw_assets, network.raw_events)
    )
    return Network(
        *dfs_with_duplicates, Timeline(years=(2020, 2016, 2018, 2022, 2024, 2026))
    )


@pytest.fixture
def old_network(spark):
    network = make_network(
        spark,
        [pipe(str(n), "1950-01-01") for n in range(50)],
        [report("a", "7")],
        LONG_TIMELINE,
    )
    return network, network.panel.count()


def test_build_dataset_scans_panel_only_for_export(spark, old_network, tmp_path):
    network, panel_count = old_network
    assert (
        panel_count
        <= count_rows_read(spark, lambda: build_dataset(network, str(tmp_path)))
        < 2 * panel_count
    )


def test_refresh_layers_does_not_scan_panel(spark, old_network, tmp_path):
    (network, panel_count), warehouse = old_network, Warehouse(
        spark, str(tmp_path), "unread_"
    )
    assert (
        0
        < count_rows_read(spark, lambda: refresh_layers(network, warehouse))
        < panel_count
    )
