"""Tests for filtering two panels to mismatched pipes before a row-level diff. The mismatched records are synthetic."""

import json

import pytest

from mainstay.operators.compare import (
    fingerprint,
    diff_by_key,
    filter_mismatched_groups,
)
from mainstay.operators.frames import derive, literal_table
from tests.support import assert_same_rows, pipe, report

SCHEMA = "id string, year int, size double, note string"
COMMON_ROWS = [(str(i), year, 1.0, None) for i in range(40) for year in (1, 2)]
MISMATCH_CASES = {
    "edits": (
        [
            ("gone", 1, 1.0, "a"),
            ("swap", 1, 1.0, "a"),
            ("swap", 2, 2.0, "a"),
            ("near", 1, 1.0, ""),
            ("7", 3, None, ""),
        ],
        [
            ("new", 1, 1.0, "a"),
            ("swap", 1, 2.0, "a"),
            ("swap", 2, 1.0, "a"),
            ("near", 1, 1 + 1e-12, ""),
        ],
    ),
    "copies": ([("twice", 1, 1.0, None)] * 2, [("twice", 1, 1.0, "")] * 2),
    "null ids": ([(None, 1, 1.0, "a")], [(None, 1, 1.0, "a")]),
    "none": ([], []),
}


def differences(first_df, second_df):
    return diff_by_key({"first": first_df, "second": second_df}, ["id", "year"])


@pytest.mark.parametrize("kind", MISMATCH_CASES)
def test_group_filter_preserves_all_differences(spark, as_if_huge, kind):
    dfs = [
        literal_table(spark, COMMON_ROWS + rows, SCHEMA)
        for rows in MISMATCH_CASES[kind]
    ]
    assert_same_rows(
        differences(*filter_mismatched_groups(*dfs, "id", "id, year")),
        differences(*dfs),
    )


def test_group_filter_is_noop_for_mostly_mismatched_or_empty_tables(spark):
    df = literal_table(spark, COMMON_ROWS, SCHEMA)
    modified_df = derive(df, size="IF(id = '0', size, 2)")
    assert [
        side.count()
        for side in filter_mismatched_groups(df, modified_df, "id", "id, year")
    ] == [len(COMMON_ROWS)] * 2
    assert differences(
        *filter_mismatched_groups(df.limit(0), df.limit(0), "id", "id, year")
    ).isEmpty()
