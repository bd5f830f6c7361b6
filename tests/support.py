"""Test helpers for building small synthetic tables and comparing results."""

import os
from collections.abc import Iterable
from datetime import datetime
from itertools import takewhile

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from mainstay.operators.frames import literal_table
from mainstay.plans.network import Network
from mainstay.schemas import TABLE_SCHEMAS, WATER_BREAKS, WATER_MAINS, Source
from mainstay.sources.tables import table_path
from mainstay.timeline import Timeline


def data_dir(dataset: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            returncode=2,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], dataset)


def format_source_timestamp(timestamp: str) -> str:
    """Convert an ISO date or timestamp to the format used in the source data."""
    return datetime.fromisoformat(timestamp).strftime("%m/%d/%Y %I:%M:%S %p")


def pipe(
    asset_id: str | None, installed: str = "2010-01-01", **cells: str | None
) -> dict:
    defaults = {
        "material": "CI",
        "pipe_size": "100",
        "length_m": "50",
        "pressure_zone": "Z1",
        "criticality": "5",
    }
    return {
        "asset_id": asset_id,
        "installation_date": format_source_timestamp(installed),
        **defaults,
        **cells,
    }


def report(
    event_id: str | None,
    asset_id: str | None,
    timestamp: str = "2020-06-01",
    **cells: str | None,
) -> dict:
    defaults = {
        "asset_type": "MAIN",
        "break_status": "REPAIR COMPLETED",
        "incident_date": format_source_timestamp(timestamp),
    }
    return {"event_id": event_id, "related_asset_id": asset_id, **defaults, **cells}


def raw_table(
    spark: SparkSession, source: Source, records: Iterable[dict], first_number: int = 1
) -> DataFrame:
    rows = [
        (row_id, *map(record.get, source.text_columns))
        for row_id, record in enumerate(records, first_number)
    ]
    return literal_table(spark, rows, source.schema)


def make_network(
    spark: SparkSession,
    pipes: Iterable[dict],
    reports: Iterable[dict] = (),
    timeline: Timeline = Timeline(),
) -> Network:
    return Network(
        raw_table(spark, WATER_MAINS, pipes),
        raw_table(spark, WATER_BREAKS, reports),
        timeline,
    )


def values(df: DataFrame, *columns: str, by: str = "source_object_id") -> list:
    """Collect `columns` in `by` order, as a list of scalars for one column or of tuples for several."""
    rows = [
        tuple(row) for row in df.orderBy(*by.split()).selectExpr(*columns).collect()
    ]
    return [row[0] for row in rows] if len(columns) == 1 else rows


def count_rows_read(spark, action) -> int:
    """Return the number of input rows Spark scans while `action` runs."""
    context = spark.sparkContext._jsc.sc()

    def iter_stages():
        context.listenerBus().waitUntilEmpty()
        no_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
        stages = context.statusStore().stageList(None, False, False, no_quantiles, None)
        return (stages.apply(index) for index in range(stages.size()))

    last_stage_id = next(iter_stages()).stageId()
    action()
    return sum(
        stage.inputRecords()
        for stage in takewhile(
            lambda stage: stage.stageId() > last_stage_id, iter_stages()
        )
    )


def count_jobs_started(spark, action) -> int:
    scheduler = spark.sparkContext._jsc.sc().dagScheduler()
    jobs_before = scheduler.numTotalJobs()
    action()
    return scheduler.numTotalJobs() - jobs_before


def connect_duckdb(input_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        if os.path.exists(path := table_path(input_dir, name)):
            connection.read_parquet(path).create_view(name)
    return connection


def _to_sorted_arrow(data: DataFrame | pa.Table) -> pa.Table:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    sortable = [field for field in table.schema if not pa.types.is_nested(field.type)]
    sort_fields = sorted(sortable, key=lambda field: pa.types.is_floating(field.type))
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order and floating-point rounding."""
    actual = _to_sorted_arrow(actual)
    expected = _to_sorted_arrow(expected)
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        actual_col, expected_col = actual[name], expected[name]
        assert (
            pa.types.is_nested(actual_col.type) or actual_col.type == expected_col.type
        ), name
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(expected_col.is_null()), name
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-10,
                atol=1e-13,
                err_msg=name,
            )
        else:
            mismatches = [
                pair
                for pair in zip(actual_col.to_pylist(), expected_col.to_pylist())
                if pair[0] != pair[1]
            ]
            assert (
                not mismatches
            ), f"{name}: {len(mismatches)} rows differ, such as {mismatches[:3]}"


def roc_auc(scores, labels) -> float | None:
    """Return the fraction of (positive, negative) pairs where the positive scores higher, counting ties as half."""
    scores = np.asarray(scores)
    labels = np.asarray(labels)
    positives = scores[labels == 1]
    negatives = np.sort(scores[labels == 0])
    if not len(positives) or not len(negatives):
        return None
    doubled_ranks = np.searchsorted(negatives, positives, "left") + np.searchsorted(
        negatives, positives, "right"
    )
    return doubled_ranks.mean() / 2 / len(negatives)


def average_precision(scores: np.ndarray, labels: np.ndarray) -> float | None:
    return (
        np.mean(
            [labels[scores >= threshold].mean() for threshold in scores[labels == 1]]
        )
        if labels.any()
        else None
    )
