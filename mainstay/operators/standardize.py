"""Clean and parse the pipe register and the break log. Invalid records are flagged, never dropped."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from mainstay.functions import cells
from mainstay.functions.sql import literal_list
from mainstay.operators.compare import row_hash
from mainstay.operators.frames import derive
from mainstay.operators.joins import HotKeys, spread, with_key_count
from mainstay.schemas import (
    RAW_PREFIX,
    RECORD_NUMBER,
    WATER_BREAKS,
    WATER_MAINS,
    Source,
)

# Placeholder values that the register uses for an unknown material.
PLACEHOLDER_MATERIALS = ("XXX", "UNKNOWN", "UNK", "N/A")

# Column -> predicate matching parsed values that mean "unknown" or are out of range.
SENTINELS = {
    "pipe_size": "pipe_size <= 0",
    "material": f"material IN ({literal_list(PLACEHOLDER_MATERIALS)})",
    "criticality": "criticality = -1",
    "condition_score": "condition_score = -1",
    "length_m": "length_m <= 0",
}


def parsed_cell(source: Source, column: str, cell: str | None = None) -> str:
    """Return a SQL expression that parses `cell` (by default the column itself) to the source column's type."""
    cell = cell or column
    if column in source.dates:
        return cells.parse_timestamp(cell)
    if column in source.numbers:
        return cells.number(cell)
    if column in source.codes:
        return cells.code(cell)
    return cells.trim_to_null(cell) if column in source.text_columns else cell


def _parse_expressions(raw_df: DataFrame, source: Source, keep_raw: bool) -> list[str]:
    parse_exprs = [f"{parsed_cell(source, name)} AS {name}" for name in raw_df.columns]
    raw_columns = [
        name for name in raw_df.columns if keep_raw and name in source.text_columns
    ]
    return [*parse_exprs, *(f"{name} AS {RAW_PREFIX}{name}" for name in raw_columns)]


def parse_cells(raw_df: DataFrame, source: Source, keep_raw: bool = False) -> DataFrame:
    """Parse the source columns that are present and pass other columns through unchanged.

    With `keep_raw`, the original values are also kept as `raw__<column>`.
    """
    return spread(raw_df, RECORD_NUMBER).selectExpr(
        *_parse_expressions(raw_df, source, keep_raw)
    )


def join_and_parse(
    raw_df: DataFrame,
    source: Source,
    derived_df: DataFrame,
    input_columns: Sequence[str],
) -> DataFrame:
    """Parse like `parse_cells` with `keep_raw`, adding the columns `derived_df` computed from parsed `input_columns`.

    The other columns are parsed after the join to avoid shuffling both their raw and parsed values.
    """

    def build_join_key(columns: Sequence[str]) -> str:
        return f"struct({RECORD_NUMBER}, {row_hash(columns)} AS fields) AS _record"

    parse_exprs = {
        f"_typed_{name}": parsed_cell(source, name) for name in input_columns
    }
    keyed = derive(spread(raw_df, RECORD_NUMBER), **parse_exprs).selectExpr(
        *raw_df.columns, build_join_key(list(parse_exprs))
    )
    derived_columns = [name for name in derived_df.columns if name not in input_columns]
    joined = keyed.join(
        derived_df.selectExpr(
            build_join_key(input_columns), *derived_columns
        ).distinct(),
        "_record",
    )
    return joined.selectExpr(
        *_parse_expressions(raw_df, source, keep_raw=True), *derived_columns
    )


def nullify_sentinels(assets: DataFrame) -> DataFrame:
    """Replace sentinel values with null and flag non-positive sizes in `invalid_pipe_size`."""
    exprs = {
        name: f"IF({condition}, NULL, {name})"
        for name, condition in SENTINELS.items()
        if name in assets.columns
    }
    return derive(
        assets, **exprs, invalid_pipe_size=f"({SENTINELS['pipe_size']}) IS TRUE"
    )


def flag_invalid_keys(df: DataFrame, key: str, hot: HotKeys | None = None) -> DataFrame:
    """Flag every record with a null or duplicate key. Records are not deduplicated."""
    with_counts = with_key_count(df, key, "_key_count", hot)
    return derive(
        with_counts, invalid_primary_key="_key_count IS DISTINCT FROM 1"
    ).drop("_key_count")


def flag_eligible(assets: DataFrame) -> DataFrame:
    """Flag pipes with a unique id and an installation date as eligible for modelling, regardless of status."""
    # Use IF because a filter on an AND would be split and pushed below the parsing, which would then run twice.
    return derive(
        assets,
        model_asset_eligible="IF(invalid_primary_key, false, installation_date IS NOT NULL)",
    )


def _flag_and_parse(
    raw_df: DataFrame, source: Source, keep_raw: bool, hot: HotKeys | None
) -> DataFrame:
    """Flag invalid keys before parsing, since flagging scans the records twice and does not need parsed values."""
    flagged = flag_invalid_keys(
        spread(raw_df, RECORD_NUMBER), cells.trim_to_null(source.key), hot
    )
    return flagged.selectExpr(
        *_parse_expressions(raw_df, source, keep_raw), "invalid_primary_key"
    )


def standardize_assets(
    raw_df: DataFrame, keep_raw: bool = False, hot: HotKeys | None = None
) -> DataFrame:
    """Parse the pipe register, replace sentinel values with null and flag invalid records."""
    return flag_eligible(
        nullify_sentinels(_flag_and_parse(raw_df, WATER_MAINS, keep_raw, hot))
    )


def standardize_events(
    raw_df: DataFrame, keep_raw: bool = False, hot: HotKeys | None = None
) -> DataFrame:
    """Parse the break log and flag invalid keys. No units are converted and no numbers are treated as sentinels."""
    return _flag_and_parse(raw_df, WATER_BREAKS, keep_raw, hot)
