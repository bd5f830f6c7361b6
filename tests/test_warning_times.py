"""Test warning times against a reference implementation that scans each pipe's synthetic rankings backwards."""

import random
from datetime import datetime

import pytest

from mainstay.errors import InputError
from mainstay.operators.frames import literal_table
from mainstay.operators.warning_times import warning_times

BREAK_SCHEMA = "event_id int, asset_id string, incident_date timestamp_ntz"
RANKING_SCHEMA = (
    "asset_id string, as_of_date timestamp_ntz, risk_rank long, annual_asset_count long"
)
VALID_MONTHS, LAST_FLAGGED_RANK = 3, 3


def month(offset: int) -> datetime:
    return datetime(2020 + offset // 12, offset % 12 + 1, 1)


def reference_warning_time(ranks: dict[int, int], break_month: int) -> tuple:
    history = sorted(rank_month for rank_month in ranks if rank_month <= break_month)
    if not history or history[-1] + VALID_MONTHS <= break_month:
        return None, None, None, None
    ranked_on, start = history[-1], None
    while (
        history
        and ranks[history[-1]] <= LAST_FLAGGED_RANK
        and history[-1] + VALID_MONTHS >= (start or break_month)
    ):
        start = history.pop()
    return (
        month(ranked_on),
        ranks[ranked_on],
        start and month(start),
        start and (month(break_month) - month(start)).days,
    )


def test_warning_periods_end_on_low_rank_or_expiry_and_ranking_date_is_inclusive(
    spark, as_if_huge
):
    rng = random.Random(0)
    ranks = {
        asset: {offset: rng.randint(1, 4) for offset in rng.sample(range(1, 60), 25)}
        for asset in ("hot", *"abc")
    }
    breaks = [
        (rng.choice(["hot"] * 5 + [*"abc", "unranked", None]), rng.randrange(66))
        for _ in range(400)
    ]
    rank_rows = [
        (asset, month(offset), rank, 41)
        for asset, history in ranks.items()
        for offset, rank in history.items()
    ]
    break_rows = [
        (event_id, asset, month(offset))
        for event_id, (asset, offset) in enumerate(breaks)
    ]
    actual_df = warning_times(
        literal_table(spark, break_rows, BREAK_SCHEMA),
        literal_table(spark, rank_rows, RANKING_SCHEMA),
        5,
        VALID_MONTHS,
    )
    expected = [
        (*row, *reference_warning_time(ranks.get(asset, {}), offset))
        for row, (asset, offset) in zip(break_rows, breaks)
    ]
    assert list(map(tuple, actual_df.orderBy("event_id").collect())) == expected
    assert {0, None} < {row[-1] for row in expected} and max(
        row[-1] or 0 for row in expected
    ) > 31 * VALID_MONTHS


def test_empty_input_returns_no_rows_and_invalid_settings_are_rejected(spark):
    breaks_df = literal_table(spark, [], BREAK_SCHEMA)
    rankings_df = literal_table(spark, [], RANKING_SCHEMA)
    assert warning_times(breaks_df, rankings_df).count() == 0
    for settings in ((0, 12), (5, 0)):
        with pytest.raises(InputError):
            warning_times(breaks_df, rankings_df, *settings)
