"""The issue ledger: every data-quality issue, traceable to its source record and raw value."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mainstay.functions import cells
from mainstay.functions.sql import array, literal, literal_list
from mainstay.operators.frames import aggregate, derive, literal_table
from mainstay.operators.ordering import with_rank
from mainstay.operators.standardize import SENTINELS, parsed_cell
from mainstay.schemas import (
    ORIGIN_COLUMNS,
    RAW_PREFIX,
    WATER_BREAKS,
    WATER_MAINS,
    Source,
)
from mainstay.sources.storage import checkpoint

_ACTION_NULLED = "The value is null; the raw cell is kept"
_ACTION_EXCLUDED = "The record is kept but left out of the models"
_ACTION_REVIEW = "The record is kept unchanged for review"

# Maps each issue code to its severity, reason and the action the build takes.
ISSUE_TYPES = {
    "date_parse_failed": (
        "error",
        "The cell is not a month-first date and time",
        _ACTION_NULLED,
    ),
    "numeric_parse_failed": (
        "error",
        "The cell is not a finite decimal number",
        _ACTION_NULLED,
    ),
    "missing_primary_key": ("error", "The record has no id", _ACTION_EXCLUDED),
    "duplicate_primary_key": (
        "error",
        "Another record has the same id",
        _ACTION_EXCLUDED,
    ),
    "ambiguous_asset": (
        "error",
        "Several register records have this pipe id",
        _ACTION_EXCLUDED,
    ),
    "missing_key_field": (
        "warning",
        "A field that the models use is blank or unreadable",
        _ACTION_NULLED,
    ),
    "default_minus_one": (
        "warning",
        "The score is -1, which stands for unknown",
        _ACTION_NULLED,
    ),
    "invalid_pipe_size": ("warning", "A diameter must be positive", _ACTION_NULLED),
    "invalid_length": ("warning", "A length must be positive", _ACTION_NULLED),
    "unknown_material": ("warning", "The code names no real material", _ACTION_NULLED),
    "lined_date_missing": (
        "warning",
        "The pipe is lined, but its lining is undated",
        _ACTION_REVIEW,
    ),
    "unmatched_asset": (
        "warning",
        "No register record has this pipe id",
        _ACTION_EXCLUDED,
    ),
    "placeholder_related_asset_id": (
        "warning",
        "Crews enter 0 when they do not know the pipe",
        _ACTION_REVIEW,
    ),
    "event_before_install": (
        "warning",
        "The break is older than the pipe now in place",
        _ACTION_EXCLUDED,
    ),
    "same_pipe_same_day_multiple_events": (
        "warning",
        "Another incident has the same pipe and day",
        _ACTION_REVIEW,
    ),
    "asset_size_unit_unverified": (
        "warning",
        "The reported size may be in mm or in cm",
        _ACTION_REVIEW,
    ),
    "normal_service_date_before_incident": (
        "warning",
        "Supply was restored before the break",
        _ACTION_REVIEW,
    ),
    "status_updated_date_before_incident": (
        "warning",
        "The status was entered before the break",
        _ACTION_REVIEW,
    ),
}


class QualityRule(NamedTuple):
    code: str
    field: str
    condition: str


def _common_rules(source: Source) -> list[QualityRule]:
    def parse_failed(field: str) -> str:
        return (
            f"{field} IS NULL AND {cells.trim_to_null(RAW_PREFIX + field)} IS NOT NULL"
        )

    return [
        *(
            QualityRule("date_parse_failed", field, parse_failed(field))
            for field in source.dates
        ),
        *(
            QualityRule("numeric_parse_failed", field, parse_failed(field))
            for field in source.numbers
        ),
        *(
            QualityRule("missing_key_field", field, f"{field} IS NULL")
            for field in source.required
        ),
        QualityRule("missing_primary_key", source.key, f"{source.key} IS NULL"),
        QualityRule(
            "duplicate_primary_key",
            source.key,
            f"invalid_primary_key AND {source.key} IS NOT NULL",
        ),
    ]


ASSET_RULES = (
    *_common_rules(WATER_MAINS),
    QualityRule("default_minus_one", "criticality", SENTINELS["criticality"]),
    QualityRule("default_minus_one", "condition_score", SENTINELS["condition_score"]),
    QualityRule("invalid_pipe_size", "pipe_size", SENTINELS["pipe_size"]),
    QualityRule("invalid_length", "length_m", SENTINELS["length_m"]),
    QualityRule("unknown_material", "material", SENTINELS["material"]),
    QualityRule(
        "lined_date_missing", "lined_date", "lined = 'YES' AND lined_date IS NULL"
    ),
)
EVENT_RULES = (
    *_common_rules(WATER_BREAKS),
    QualityRule("ambiguous_asset", "related_asset_id", "ambiguous_asset"),
    QualityRule("unmatched_asset", "related_asset_id", "unmatched_asset"),
    QualityRule(
        "placeholder_related_asset_id",
        "related_asset_id",
        "placeholder_related_asset_id",
    ),
    QualityRule("event_before_install", "incident_date", "event_before_install"),
    QualityRule(
        "same_pipe_same_day_multiple_events",
        "incident_date",
        "same_pipe_day_multiple_events",
    ),
    QualityRule(
        "asset_size_unit_unverified",
        "asset_size_reported",
        "asset_size_reported IS NOT NULL",
    ),
    QualityRule(
        "normal_service_date_before_incident",
        "normal_service_date",
        "normal_service_date < incident_date",
    ),
    QualityRule(
        "status_updated_date_before_incident",
        "status_updated_date",
        "status_updated_date < incident_date",
    ),
)


def _origin_columns(df: DataFrame) -> list[str]:
    return [name for name in ORIGIN_COLUMNS if name in df.columns]


def _apply_rules(
    df: DataFrame, source: Source, rules: tuple[QualityRule, ...], asset_id_col: str
) -> DataFrame:
    """Evaluate all rules in a single pass, returning one row per record and violated rule."""
    failed_rules = array(
        f"IF({rule.condition}, {index}, NULL)" for index, rule in enumerate(rules)
    )
    violations = df.selectExpr("*", f"explode({failed_rules}) AS _rule").filter(
        "_rule IS NOT NULL"
    )
    return violations.selectExpr(
        f"{literal(source.name)} AS table_name",
        *_origin_columns(df),
        "source_object_id",
        f"{source.key} AS record_id",
        f"{asset_id_col} AS asset_id",
        f"array({literal_list(rule.field for rule in rules)})[_rule] AS field",
        f"array({literal_list(rule.code for rule in rules)})[_rule] AS issue_code",
        f"coalesce(elt(_rule + 1, {', '.join(RAW_PREFIX + rule.field for rule in rules)}), '') AS raw_value",
    )


def asset_issues(assets: DataFrame) -> DataFrame:
    """Return the data-quality issues in a standardised asset register, which must include its raw columns."""
    reparsed_exprs = {
        name: parsed_cell(WATER_MAINS, name, RAW_PREFIX + name) for name in SENTINELS
    }
    return _apply_rules(
        derive(assets, **reparsed_exprs), WATER_MAINS, ASSET_RULES, "asset_id"
    )


def event_issues(events: DataFrame) -> DataFrame:
    """Return the data-quality issues in matched breaks, which must include same-day counts and raw columns."""
    return _apply_rules(events, WATER_BREAKS, EVENT_RULES, "related_asset_id")


def _with_issue_descriptions(issues: DataFrame) -> DataFrame:
    issue_types = [(code, *details) for code, details in ISSUE_TYPES.items()]
    schema = "issue_code string, severity string, reason string, action string"
    return issues.join(
        F.broadcast(literal_table(issues.sparkSession, issue_types, schema)),
        "issue_code",
    )


def issue_ledger(issues: DataFrame, id_offset: int = 0) -> DataFrame:
    """Assign consecutive issue ids, asset register first, and add each issue's severity, reason and action.

    Origin columns (source file and position), when present, are retained and determine the order within each table.
    """
    order = [
        F.col("table_name") != WATER_MAINS.name,
        *_origin_columns(issues),
        "source_object_id",
        "issue_code",
        "field",
    ]
    return _with_issue_descriptions(
        derive(with_rank(checkpoint(issues), order), rank=f"rank + {id_offset}")
    ).selectExpr(
        "'DQ' || IF(rank < 1000000, lpad(string(rank), 6, '0'), string(rank)) AS issue_id",
        "table_name",
        *_origin_columns(issues),
        "source_object_id",
        "record_id",
        "asset_id",
        "field",
        "issue_code",
        "severity",
        "raw_value",
        "reason",
        "action",
    )


def issue_summary(issues: DataFrame) -> DataFrame:
    """Count issues per table, rule and field.

    A rule fires at most once per record and field, so the issue count equals the number of affected records.
    """
    counts = aggregate(
        issues, ["table_name", "issue_code", "field"], issue_count="count(*)"
    )
    return _with_issue_descriptions(counts).selectExpr(
        "table_name",
        "issue_code",
        "field",
        "severity",
        "issue_count",
        "issue_count AS affected_records",
    )
