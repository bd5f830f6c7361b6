"""Column lists and declared schemas of the tables that the library reads and builds."""

from dataclasses import dataclass

RECORD_NUMBER = "source_object_id"
# Lineage columns: a record's source file and row number, when the source provides them.
ORIGIN_COLUMNS = ("source_file", "source_row_number")
RAW_PREFIX = "raw__"


@dataclass(frozen=True)
class Source:
    """Column definitions and parsing rules for one of the two exported source tables."""

    name: str
    key: str
    portal_headers: dict[str, str]
    codes: tuple[str, ...]
    dates: tuple[str, ...]
    numbers: tuple[str, ...]
    required: tuple[str, ...]

    @property
    def columns(self) -> list[str]:
        return list(self.portal_headers.values())

    @property
    def text_columns(self) -> list[str]:
        return [name for name in self.columns if name != RECORD_NUMBER]

    @property
    def schema(self) -> str:
        return ", ".join(
            [
                f"{RECORD_NUMBER} bigint",
                *(f"{name} string" for name in self.text_columns),
            ]
        )


WATER_MAINS = Source(
    name="water_mains",
    key="asset_id",
    # Maps the headers in the GIS portal's asset register export to column names.
    portal_headers={
        "OBJECTID": "source_object_id",
        "WATMAINID": "asset_id",
        "STATUS": "status",
        "PRESSURE_ZONE": "pressure_zone",
        "ROADSEGMENTID": "road_segment_id",
        "MAP_LABEL": "map_label",
        "CATEGORY": "category",
        "PIPE_SIZE": "pipe_size",
        "MATERIAL": "material",
        "LINED": "lined",
        "LINED_DATE": "lined_date",
        "LINED_MATERIAL": "lined_material",
        "INSTALLATION_DATE": "installation_date",
        "ACQUISITION": "acquisition",
        "CONSULTANT": "consultant",
        "OWNERSHIP": "ownership",
        "BRIDGE_MAIN": "bridge_main",
        "BRIDGE_DETAILS": "bridge_details",
        "CRITICALITY": "criticality",
        "REL_CLEANING_AREA": "rel_cleaning_area",
        "REL_CLEANING_SUBAREA": "rel_cleaning_subarea",
        "Undersized": "undersized",
        "Shallow Main": "shallow_main",
        "Condition Score": "condition_score",
        "OVERSIZED": "oversized",
        "CLEANED": "cleaned",
        "Shape__Length": "length_m",
    },
    codes=("status", "pressure_zone", "material"),
    dates=("lined_date", "installation_date"),
    numbers=("pipe_size", "criticality", "condition_score", "length_m"),
    required=(
        "pressure_zone",
        "pipe_size",
        "material",
        "installation_date",
        "length_m",
    ),
)

WATER_BREAKS = Source(
    name="water_breaks",
    key="event_id",
    # Maps the headers in the GIS portal's break log export to column names.
    portal_headers={
        "OBJECTID": "source_object_id",
        "Wat Break Incident ID": "event_id",
        "Incident date": "incident_date",
        "Type of Asset Broken": "asset_type",
        "Does the road need to be closed?": "road_closure",
        "Does the sidewalk need to be closed?": "sidewalk_closure",
        "Estimated Hours for Repair": "estimated_repair_hours",
        "Estimated Number of Units Impacted": "estimated_units_impacted",
        "CW Service Request Number": "cw_service_request_number",
        "Current status of the break": "break_status",
        "Status last updated date": "status_updated_date",
        "CW Workorder #": "cw_workorder_number",
        "Date operations was returned to normal service": "normal_service_date",
        "Nature of Break": "break_nature",
        "Apparent cause of break": "break_cause",
        "Repair Type": "repair_type",
        "Type of Planned Maintenance": "planned_maintenance_type",
        "List Valves Closed": "valves_closed",
        "List Valves Opened": "valves_opened",
        "List Hydrants Called Out": "hydrants_called_out",
        "List Hydrants Called Back In": "hydrants_called_back_in",
        "Categorization of the Break": "break_category",
        "Road Segment ID": "road_segment_id",
        "Closest Civic Number": "closest_civic_number",
        "Street": "street",
        "Related Asset ID": "related_asset_id",
        "Related Asset Depth (m)": "asset_depth_m",
        "Depth of Frost (m)": "frost_depth_m",
        "Asset Size (cm)": "asset_size_reported",
        "Year Asset Installed": "reported_installation_year",
        "Asset Material": "asset_material",
        "Asset Exists": "asset_exists",
        "GLOBALID": "global_id",
        "UPDATE_BY": "update_by",
        "UPDATE_DATE": "update_date",
        "x": "x",
        "y": "y",
    },
    codes=("asset_type", "break_status", "asset_material"),
    dates=(
        "incident_date",
        "status_updated_date",
        "normal_service_date",
        "update_date",
    ),
    numbers=(
        "asset_depth_m",
        "frost_depth_m",
        "asset_size_reported",
        "reported_installation_year",
        "x",
        "y",
    ),
    required=("incident_date", "asset_type", "break_status", "related_asset_id"),
)

SOURCES = (WATER_MAINS, WATER_BREAKS)

PANEL_KEY = ("asset_id", "as_of_date")
# The model inputs. Their order also breaks ties between equally strong risk drivers.
MODEL_INPUTS = (
    "age_years",
    "material",
    "pipe_size",
    "length_m",
    "pressure_zone",
    "past_break_count",
    "breaks_last_3y",
    "years_since_last_break",
    "had_prior_break",
)
CATEGORICAL_INPUTS = ("material", "pressure_zone")
NUMERIC_INPUTS = tuple(name for name in MODEL_INPUTS if name not in CATEGORICAL_INPUTS)
TARGET = "break_next_12m"
PANEL_COLUMNS = (*PANEL_KEY, *MODEL_INPUTS, TARGET, "split")
SPLITS = ("train", "validation", "test")
# Maps each evaluation split to the splits its model is trained on.
FITTING_SPLITS = {"validation": ("train",), "test": ("train", "validation")}
HORIZON_MONTHS = (12, 24, 36)
RISK_COLUMNS = tuple(f"risk_{months}m" for months in HORIZON_MONTHS)
DRIVER_RANKS = (1, 2, 3)

TABLE_SCHEMAS = {
    WATER_MAINS.name: WATER_MAINS.schema,
    WATER_BREAKS.name: WATER_BREAKS.schema,
    "feature_panel": (
        "asset_id string, as_of_date timestamp_ntz, age_years double, material string, pipe_size double, "
        "length_m double, pressure_zone string, past_break_count bigint, breaks_last_3y bigint, "
        "years_since_last_break double, had_prior_break int, break_next_12m int, split string"
    ),
    "export_files": "file_path string, delivery string, received_at timestamp_ntz, file_bytes binary",
    "model_features": (
        "feature_name string, source_feature string, feature_kind string, category string, fill_text string, "
        "fill_number double, center double, spread double, logit_weight double"
    ),
    "model_trees": (
        "tree_id bigint, node_path string, is_leaf boolean, feature_name string, threshold double, "
        "leaf_value double, cover double, gain double"
    ),
    "model_calibrators": "horizon_months bigint, slope double, intercept double",
    "model_loss": "distribution string, scale double",
    "warehouse_metering": (
        "start_time timestamp_ntz, warehouse_name string, credits_used_compute decimal(18,9), "
        "credits_used_cloud_services decimal(18,9), credits_used decimal(18,9)"
    ),
    "service_metering": (
        "usage_date date, service_type string, credits_used decimal(18,9), credits_billed decimal(18,9)"
    ),
    "query_history": (
        "query_id string, user_name string, role_name string, warehouse_name string, query_tag string, "
        "query_text string, total_elapsed_time bigint, bytes_scanned bigint, start_time timestamp_ntz"
    ),
    "query_attribution": (
        "query_id string, start_time timestamp_ntz, query_tag string, warehouse_name string, "
        "credits_attributed_compute decimal(18,9)"
    ),
    "task_history": (
        "database_name string, schema_name string, task_name string, task_state string, "
        "error_message string, scheduled_time timestamp_ntz, completed_time timestamp_ntz"
    ),
}
