"""Build standardised tables, data quality issues and features from the raw register and break log."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame

from mainstay.models.contract import ModelContract
from mainstay.operators import audit, ledger, profiling
from mainstay.operators.compare import fingerprint, summary_aggregates, table_summary
from mainstay.operators.frames import (
    collect_bounded,
    run_concurrently,
    count_aggregates,
    count_where,
    literal_table,
    map_concurrently,
    union_all,
)
from mainstay.operators.joins import is_small_input
from mainstay.operators.matching import reliable_breaks
from mainstay.operators.panel import annual_aggregates, annual_summary, feature_panel
from mainstay.plans.network import Network
from mainstay.plans.outputs import Output, Results
from mainstay.schemas import TARGET, WATER_BREAKS, WATER_MAINS
from mainstay.sources.raw import require_columns
from mainstay.timeline import Timeline

# Maps each output table to the columns used to look up a pipe in it.
_ASSET_ID_COLUMNS = {
    "pipes": ["asset_id"],
    "breaks": ["related_asset_id"],
    "issues": [],
    "feature_panel": ["asset_id"],
}
TABLES = tuple(_ASSET_ID_COLUMNS)
# Reconciliation metrics per table, each with the predicate for the rows it counts.
_RECONCILIATION_PREDICATES = {
    "pipes": {"assets": "true"},
    "breaks": audit.FUNNEL,
    "issues": {"issue_rows": "true"},
    "feature_panel": {"feature_rows": "true", "feature_positives": f"{TARGET} = 1"},
}


def _validate_network(network: Network) -> Network:
    raw_assets = require_columns(network.raw_assets, WATER_MAINS)
    raw_events = require_columns(network.raw_events, WATER_BREAKS)
    return Network(raw_assets, raw_events, network.timeline)


def _write_with_metrics(
    out: Output, name: str, rows: DataFrame, *partition_by: str, **extra_metrics: str
) -> DataFrame:
    """Write a dataset table, collecting its checksum, null counts, row counts and `extra_metrics` during the write."""
    metric_exprs = (
        summary_aggregates(rows, count_nulls=True)
        | count_aggregates(_RECONCILIATION_PREDICATES[name])
        | extra_metrics
    )
    return out.table(name, rows, partition_by, _ASSET_ID_COLUMNS[name], metric_exprs)


def _write_contract(out: Output, timeline: Timeline) -> None:
    out.json(
        "model_contract", ModelContract(split_years=timeline.split_years).to_json()
    )


def record_counts(
    pipes: DataFrame,
    breaks: DataFrame,
    panel: DataFrame,
    issues: DataFrame | None = None,
    observed_metrics: Mapping[str, Mapping] | None = None,
) -> dict[str, int]:
    """Count pipes, matched breaks by funnel stage and disposition, panel rows and positives, and issues if given.

    `observed_metrics` maps table names to metrics collected at write time. Those tables are not scanned again.
    """
    observed_metrics = observed_metrics or {}

    def count_rows(name: str, rows: DataFrame) -> DataFrame:
        return count_where(
            rows,
            _RECONCILIATION_PREDICATES[name],
            "measure",
            measured=observed_metrics.get(name),
        )

    funnel = audit.event_funnel(breaks, observed_metrics.get("breaks"))
    counts = [count_rows("pipes", pipes), funnel, count_rows("feature_panel", panel)]
    if issues is not None:
        counts.append(count_rows("issues", issues))
    return {
        row["measure"]: row["n"]
        for row in collect_bounded(union_all(counts), "the reconciliation")
    }


def _fingerprint_source(raw: DataFrame) -> dict:
    return fingerprint(raw) | {"columns": raw.columns}


def _build_reports(
    tables: dict[str, DataFrame],
    timeline: Timeline,
    observed_metrics: Mapping[str, Mapping],
) -> dict[str, DataFrame]:
    pipes, breaks = tables["pipes"], tables["breaks"]
    completeness = [
        profiling.field_completeness(pipes, WATER_MAINS, observed_metrics["pipes"]),
        profiling.field_completeness(breaks, WATER_BREAKS, observed_metrics["breaks"]),
    ]
    return {
        "issue_summary": ledger.issue_summary(tables["issues"]),
        "annual_summary": annual_summary(
            tables["feature_panel"], timeline, observed_metrics["feature_panel"]
        ).coalesce(1),
        "field_completeness": union_all(df.coalesce(1) for df in completeness),
        "field_mapping": profiling.field_mapping(pipes.sparkSession).coalesce(1),
        **audit.exception_records(pipes, breaks),
    }


def _write_table_metadata(out: Output, tables: dict[str, DataFrame]) -> None:
    """Write each table's checksum and column catalogue from the metrics collected at write time."""
    summaries = {
        name: table_summary(df, out.measured[name]) for name, df in tables.items()
    }
    catalogue = {}
    for table, df in tables.items():
        null_counts = summaries[table].pop("nulls")
        get_role = partial(profiling.column_role, columns=df.columns)
        catalogue[table] = [
            {
                "column": name,
                "type": dtype,
                "missing_count": null_counts[name],
                "role": get_role(name),
            }
            for name, dtype in df.dtypes
        ]
    out.json("checksums", summaries)
    out.json("schema", catalogue)


def build_dataset(
    network: Network, output_dir: str, gzip_csv: bool | None = None
) -> Results:
    """Write `pipes`, `breaks`, `issues` and `feature_panel` as Parquet and CSV, with reports and checksums.

    Each source is fully parsed once. Later steps read the written tables, except for the manifest, which records
    each source's row count, columns and checksum. Counts for the reconciliation and the annual and completeness
    reports are collected while the tables are written.

    As uncompressed CSV, the four tables are several times larger than all other output, so their part files are gzipped
    unless both sources are small. Set `gzip_csv` to override this. Reports are never compressed.
    """
    network, spark = _validate_network(network), network.raw_assets.sparkSession
    if gzip_csv is None:
        gzip_csv = not (
            is_small_input(network.raw_assets) and is_small_input(network.raw_events)
        )
    out = Output(spark, output_dir, "dataset")
    _write_contract(out, network.timeline)
    date_range_aggs = {"first": "min(incident_date)", "last": "max(incident_date)"}
    pipe_completeness_aggs, break_completeness_aggs = map(
        profiling.completeness_measures, (WATER_MAINS, WATER_BREAKS)
    )
    pipes, breaks = run_concurrently(
        spark,
        lambda: _write_with_metrics(
            out, "pipes", network.audited_assets, **pipe_completeness_aggs
        ),
        lambda: _write_with_metrics(
            out,
            "breaks",
            network.audited_events,
            **break_completeness_aggs,
            **date_range_aggs,
        ),
    )
    features = feature_panel(pipes, reliable_breaks(breaks), network.timeline)
    all_issues = ledger.asset_issues(pipes).unionByName(
        ledger.event_issues(breaks), allowMissingColumns=True
    )
    issues, panel, *_ = run_concurrently(
        spark,
        lambda: _write_with_metrics(out, "issues", ledger.issue_ledger(all_issues)),
        lambda: _write_with_metrics(
            out,
            "feature_panel",
            features,
            "split",
            **annual_aggregates(network.timeline),
        ),
        lambda: out.csv("pipes", pipes, gzip_csv),
        lambda: out.csv("breaks", breaks, gzip_csv),
    )
    tables = dict(zip(TABLES, (pipes, breaks, issues, panel)))
    raw_sources = {
        WATER_MAINS.name: network.raw_assets,
        WATER_BREAKS.name: network.raw_events,
    }
    _write_table_metadata(out, tables)
    out.json(
        "reconciliation", record_counts(pipes, breaks, panel, issues, out.measured)
    )
    reports = _build_reports(tables, network.timeline, out.measured)
    source_fingerprints, *_ = run_concurrently(
        spark,
        lambda: map_concurrently(spark, _fingerprint_source, raw_sources),
        lambda: out.csv("issues", issues, gzip_csv),
        lambda: out.csv("feature_panel", panel, gzip_csv),
        *(partial(out.csv, f"reports/{name}", df) for name, df in reports.items()),
    )
    incident_dates = {bound: out.measured["breaks"][bound] for bound in date_range_aggs}
    return out.finish(
        timeline=network.timeline.to_json(),
        sources=source_fingerprints,
        incident_dates=incident_dates,
    )


def build_model_inputs(network: Network, output_dir: str) -> Results:
    """Write only what the modelling jobs read: column-pruned `pipes` and `breaks`, the panel and the contract."""
    network, spark = _validate_network(network), network.raw_assets.sparkSession
    out = Output(spark, output_dir, "model_inputs")
    pipes, breaks = out.tables(pipes=network.assets, breaks=network.matched())
    features = feature_panel(
        pipes, reliable_breaks(breaks), network.timeline, check_keys=False
    )
    out.table("feature_panel", features, ["split"])
    _write_contract(out, network.timeline)
    return out.finish(timeline=network.timeline.to_json())


def reconciliation(dataset: Results) -> DataFrame:
    """Return the source-to-output reconciliation counts collected when the dataset was written."""
    return literal_table(
        dataset.spark,
        dataset.json("reconciliation").items(),
        "measure string, n bigint",
    )


def audit_sources(network: Network, output_dir: str) -> DataFrame:
    """Run a standalone audit of the raw sources, write the findings to `source_audit.json` and return them."""
    spark = network.raw_assets.sparkSession
    out = Output(spark, output_dir, "source_audit")
    finding_rows = collect_bounded(
        audit.source_findings(network.raw_assets, network.raw_events), "the findings"
    )
    findings = {row["finding"]: row["n"] for row in finding_rows}
    out.json("source_audit", findings)
    out.finish()
    return literal_table(spark, findings.items(), "finding string, n bigint")


def extract_exceptions(network: Network, output_dir: str) -> DataFrame:
    """Write one CSV per exception type with all raw and standardised columns, and return an index of their records."""
    spark = network.raw_assets.sparkSession
    out = Output(spark, output_dir, "exception_extracts")
    pipes, breaks = out.tables(
        pipes=network.audited_assets.filter(" OR ".join(audit.ASSET_EXTRACTS.values())),
        breaks=network.audited_events.filter(
            " OR ".join(audit.EVENT_EXTRACTS.values())
        ),
    )
    extracts = audit.exception_records(pipes, breaks)
    run_concurrently(
        spark, *(partial(out.csv, name, df) for name, df in extracts.items())
    )
    out.finish()
    return audit.exception_index(pipes, breaks)
