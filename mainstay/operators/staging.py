"""The staging layer: typed copies of the raw tables, with a flag for each known data quality issue.

Staging applies less cleaning than standardisation. It nulls only the register's default values, keeps
invalid measurements for the data quality tests to detect, and truncates installation timestamps to dates.
"""

from pyspark.sql import DataFrame

from mainstay.functions import cells
from mainstay.functions.sql import case_when, literal, literal_list
from mainstay.operators.frames import derive
from mainstay.operators.matching import NOT_COMPLETED, NOT_MAIN, PLACEHOLDER_ASSET_ID
from mainstay.operators.standardize import parse_cells
from mainstay.schemas import WATER_BREAKS, WATER_MAINS

# The register's material codes, by reporting group.
MATERIAL_GROUPS = {
    "CAST IRON": ("CI",),
    "DUCTILE IRON": ("DI",),
    "PVC": ("PVC", "PVCO", "PVCB", "PVCF"),
    "ASBESTOS CEMENT": ("AC",),
    "HDPE": ("HDPE", "HDPE IN CI"),
    "CONCRETE": ("CPP",),
    "OTHER METAL": ("COP", "ST"),
}
# Placeholder timestamp that a bulk load assigned to breaks with an unknown incident time.
BULK_LOAD_TIME = "TIMESTAMP_NTZ'2011-12-15 15:38:26'"

_BREAK_COUNT_CONDITIONS = {
    "bad_dates": "dq_bad_date",
    "service_line_breaks": "dq_is_service_break",
    "cancelled_or_open": "dq_not_completed",
    "placeholder_dates": "dq_placeholder_date",
    "unlinked_to_pipe": "dq_unlinked",
    "valid_breaks": "is_valid_break",
}


def _material_or_unknown(column: str) -> str:
    return f"coalesce(nullif({column}, 'XXX'), 'UNKNOWN')"


def material_group(material: str) -> str:
    """Return a SQL expression that maps a material code to its reporting group."""
    conditions = {
        group: f"{material} IN ({literal_list(codes)})"
        for group, codes in MATERIAL_GROUPS.items()
    }
    return case_when(conditions, "UNKNOWN")


def stage_assets(raw_df: DataFrame) -> DataFrame:
    return parse_cells(raw_df, WATER_MAINS).selectExpr(
        "source_object_id",
        "asset_id",
        "status",
        "pressure_zone",
        "nullif(pipe_size, 0) AS pipe_size_mm",
        f"{_material_or_unknown('material')} AS material",
        f"{cells.parse_boolean('lined')} AS is_lined",
        "CAST(lined_date AS DATE) AS lined_date",
        "CAST(installation_date AS DATE) AS install_date",
        "upper(ownership) AS pipe_owner",
        f"{cells.parse_boolean('bridge_main')} AS is_bridge_main",
        f"{cells.parse_boolean('shallow_main')} AS is_shallow_main",
        f"{cells.parse_boolean('undersized')} AS is_undersized",
        "nullif(criticality, -1) AS criticality",
        "nullif(condition_score, -1) AS benchmark_condition_score",
        "length_m",
        "year(installation_date) AS install_year",
        f"{material_group('material')} AS material_group",
        "(criticality <> -1) IS NOT TRUE AS dq_criticality_unknown",
    )


def stage_events(raw_df: DataFrame) -> DataFrame:
    staged = parse_cells(raw_df, WATER_BREAKS).selectExpr(
        "source_object_id",
        "event_id",
        "incident_date",
        "asset_type",
        "break_status",
        "related_asset_id",
        f"{cells.parse_boolean('asset_exists')} AS asset_still_exists",
        "nullif(asset_size_reported, 0) AS pipe_size_mm_at_break",
        "reported_installation_year AS install_year_at_break",
        f"{_material_or_unknown('asset_material')} AS material_at_break",
        "estimated_repair_hours",
        "estimated_units_impacted",
        "road_closure",
        *(
            f"upper({name}) AS {name}"
            for name in ("break_nature", "break_cause", "street")
        ),
        "x",
        "y",
        f"{NOT_MAIN} AS dq_is_service_break",
        f"{NOT_COMPLETED} AS dq_not_completed",
        "incident_date IS NULL AS dq_bad_date",
        f"(related_asset_id <> {literal(PLACEHOLDER_ASSET_ID)}) IS NOT TRUE AS dq_unlinked",
        f"incident_date <=> {BULK_LOAD_TIME} AS dq_placeholder_date",
    )
    return derive(
        staged,
        is_valid_break="NOT (dq_is_service_break OR dq_not_completed OR dq_bad_date OR dq_unlinked)",
    )


def staging_summary(assets: DataFrame, events: DataFrame) -> DataFrame:
    """Return a single row with counts of the staged records and of each data quality flag."""
    asset_flags = assets.selectExpr("install_date IS NULL AS undated")
    all_flags = asset_flags.unionByName(
        events.select(*_BREAK_COUNT_CONDITIONS.values()), allowMissingColumns=True
    )
    pct_valid = "try_divide(100 * CAST(count_if(is_valid_break) AS DECIMAL(18, 0)), count(is_valid_break))"
    return all_flags.selectExpr(
        "count(undated) AS mains",
        "count(is_valid_break) AS all_breaks",
        "count_if(undated) AS bad_install_dates",
        *(
            f"count_if({flag}) AS {name}"
            for name, flag in _BREAK_COUNT_CONDITIONS.items()
        ),
        f"CAST({pct_valid} AS DECIMAL(4, 1)) AS pct_valid",
    )
