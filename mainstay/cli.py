"""Command-line interface with one subcommand per job.

The exit code is 0 on success, 1 if the job ran but a check failed, and 2 if the input was invalid.
"""

import argparse
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mainstay.errors import InputError
from mainstay.functions.sql import identifier
from mainstay.models.contract import ModelContract, validate_panel
from mainstay.models.explain import risk_changes
from mainstay.models.forecast import PLANNING_MONTHS, break_forecast
from mainstay.models.growing import BoostingSettings
from mainstay.models.logistic import LogisticSettings
from mainstay.models.losses import DISTRIBUTIONS, SurvivalLoss
from mainstay.models.stages import losses_by_tree
from mainstay.operators import planner, usage
from mainstay.operators.budgets import BUDGET_PCTS
from mainstay.operators.curves import CURVE_DAYS, break_curves
from mainstay.operators.matching import reliable_breaks
from mainstay.operators.panel import repair_sign_offs
from mainstay.operators.priority import PriorityPolicy
from mainstay.operators.warning_times import warning_times
from mainstay.plans import dataset, raw_layer, survival, validation, warehouse
from mainstay.plans.baseline import (
    backtest_baseline,
    backtest_stored_table,
    read_feature_table,
    score_feature_table,
)
from mainstay.plans.comparison import compare_models
from mainstay.plans.late_reports import PanelStore
from mainstay.plans.loss_selection import CANDIDATE_LOSSES, select_loss
from mainstay.plans.model_update import MIN_STANDARD_ERRORS, replay_years, update_model
from mainstay.plans.network import Network
from mainstay.plans.outputs import Results
from mainstay.plans.pipe_records import pipe_breaks, pipe_profile, pipe_years
from mainstay.plans.priority_history import PriorityHistory
from mainstay.plans.regional import build_regional_dataset
from mainstay.plans.repair_run import run_repair_priorities
from mainstay.plans.scoring import open_bundle, publish_priorities
from mainstay.queries.catalog import all_queries
from mainstay.schemas import DRIVER_RANKS, PANEL_KEY, SPLITS, WATER_BREAKS, WATER_MAINS
from mainstay.session import build_session
from mainstay.sources.buckets import DEFAULT_BUCKETS
from mainstay.sources.deliveries import read_drop_folder
from mainstay.sources.raw import read_source
from mainstay.sources.storage import read_json
from mainstay.sources.tables import write_csv, write_parquet
from mainstay.streaming.breaks import watch_histories
from mainstay.streaming.files import FileStreamSource
from mainstay.streaming.spend_alerts import watch_spend
from mainstay.timeline import Timeline

Args = argparse.Namespace
Command = Callable[[SparkSession, Args], int | None]

MAX_DISPLAY_ROWS = 500
_DATETIME_OPTION = {"type": datetime.fromisoformat, "metavar": "YYYY-MM-DD"}
_LOCATION_HELP = "a Parquet path, a .csv file or glob, raw:<raw layer folder> or table:<catalog name>"
_FEATURE_TABLE_HELP = "a Parquet path, a .csv file or table:<catalog name>"
_TREE_DEFAULTS = {
    name: getattr(BoostingSettings, name)
    for name in (
        "max_depth",
        "min_child_weight",
        "row_sample",
        "column_sample",
        "l2",
        "l1",
        "seed",
        "passes_per_tree",
    )
}


def _required_option(description: str) -> dict:
    return {"required": True, "help": description}


OUTPUT_OPTIONS = {"output": _required_option("folder for the results")}
REGISTER_OPTIONS = {"mains": _required_option(f"the pipe register: {_LOCATION_HELP}")}
TIMELINE_OPTIONS = {
    "years": {
        "type": int,
        "nargs": "+",
        "default": Timeline.years,
        "help": "years to predict, from 1 January",
    },
    "cutoff": {
        **_DATETIME_OPTION,
        "default": Timeline.cutoff,
        "help": "the break log is complete before this time",
    },
    "last-train-year": {"type": int, "default": Timeline.last_train_year},
    "last-validation-year": {"type": int, "default": Timeline.last_validation_year},
}
NETWORK_OPTIONS = {
    **REGISTER_OPTIONS,
    "breaks": _required_option(f"the break log: {_LOCATION_HELP}"),
    **TIMELINE_OPTIONS,
}
DATASET_OPTIONS = {"dataset": _required_option("output folder of build-dataset")}
FEATURE_OPTIONS = {
    "features": _required_option(f"your own feature table: {_FEATURE_TABLE_HELP}")
}
BUDGET_OPTIONS = {
    "budget-pcts": {
        "type": float,
        "nargs": "+",
        "default": BUDGET_PCTS,
        "help": "percent of pipes to inspect",
    }
}
LANDING_OPTIONS = {
    "input": _required_option("folder with one subfolder for each delivery")
}
WAREHOUSE_OPTIONS = {
    "warehouse": _required_option(
        "root folder of the staging, curated and monitoring layers"
    ),
    "prefix": {"default": "", "help": "prefix of the layers' database names"},
}
MAX_SHRINK_OPTIONS = {
    "max-shrink": {
        "type": float,
        "default": 1.0,
        "help": "refuse a table that loses more of its rows",
    }
}
LAYER_TABLE_OPTIONS = {
    "tables": {
        "nargs": "+",
        "default": warehouse.REFRESHED_TABLES,
        "metavar": "LAYER.TABLE",
    }
}
REPORT_TIME_OPTIONS = {
    "now": {**_DATETIME_OPTION, "help": "report time; the clock if left out"}
}
BOOSTING_OPTIONS = {
    "rounds": {
        "type": int,
        "default": BoostingSettings.max_rounds,
        "help": "the most trees to grow",
    },
    "patience": {
        "type": int,
        "default": BoostingSettings.patience,
        "help": "trees without a gain before stopping",
    },
    "learning-rate": {"type": float, "default": BoostingSettings.learning_rate},
    **{
        name.replace("_", "-"): {"type": type(value), "default": value}
        for name, value in _TREE_DEFAULTS.items()
    },
}
LOSS_OPTIONS = {
    "distribution": {
        "choices": list(DISTRIBUTIONS),
        "default": SurvivalLoss.distribution,
    },
    "scale": {
        "type": float,
        "default": SurvivalLoss.scale,
        "help": "spread of the log time to a break",
    },
}
SURVIVAL_DATA_OPTIONS = {
    "data": _required_option("output folder of label-survival or label-table"),
    "contract": {"help": "a JSON model contract to use in place of the folder's own"},
}
SCORING_OPTIONS = {
    "scoring-date": {**_DATETIME_OPTION, "help": "the cutoff if left out"},
    "criticality-weight": {"type": float, "default": PriorityPolicy.criticality_weight},
}
BUNDLE_OPTIONS = {"bundle": _required_option("folder of a saved survival model")}
RISK_DRIVER_OPTIONS = {
    "drivers": {
        "type": int,
        "default": len(DRIVER_RANKS),
        "help": "reasons to give for each pipe's risk",
    }
}
REPORT_OPTIONS = {
    "report": {
        "help": "where to write all rows, as CSV if this ends in .csv; only the first are shown"
    }
}
EXPECTED_COUNTS_HELP = "a JSON document that maps measures to their expected counts"
PRIORITY_OPTIONS = {"priorities": _required_option("output folder of score")}
BUCKET_OPTIONS = {
    "buckets": {
        "type": int,
        "default": DEFAULT_BUCKETS,
        "help": "parts of a stored table, of about 1 GB each",
    }
}
STREAM_OPTIONS = {
    "input": _required_option("folder in which Parquet files arrive"),
    "files-per-batch": {"type": int},
    "interval": {
        "help": "keep running at this pace, such as '1 hour'; otherwise stop when caught up"
    },
}

_COMMANDS: dict[str, tuple[Command, dict]] = {}


def _register_command(name: str, *option_groups: dict) -> Callable[[Command], Command]:
    def register(handler: Command) -> Command:
        _COMMANDS[name] = (
            handler,
            {flag: spec for group in option_groups for flag, spec in group.items()},
        )
        return handler

    return register


def _timeline_from_args(args: Args) -> Timeline:
    return Timeline(
        tuple(args.years), args.cutoff, args.last_train_year, args.last_validation_year
    )


def _load_network(spark: SparkSession, args: Args) -> Network:
    mains_df = read_source(spark, args.mains, WATER_MAINS)
    breaks_df = read_source(spark, args.breaks, WATER_BREAKS)
    return Network(mains_df, breaks_df, _timeline_from_args(args))


def _warehouse_from_args(spark: SparkSession, args: Args) -> warehouse.Warehouse:
    return warehouse.Warehouse(
        spark, args.warehouse, args.prefix, getattr(args, "max_shrink", 1.0)
    )


def _parse_loss(option: str) -> SurvivalLoss:
    distribution, _, scale = option.partition(":")
    return SurvivalLoss(distribution, float(scale or SurvivalLoss.scale))


def _load_survival_data(spark: SparkSession, args: Args) -> survival.SurvivalData:
    contract = (
        ModelContract.from_json(read_json(spark, args.contract))
        if args.contract
        else None
    )
    return survival.SurvivalData.of(Results.open(spark, args.data), contract)


def _boosting_settings_from_args(args: Args) -> BoostingSettings:
    tree_params = {name: getattr(args, name) for name in _TREE_DEFAULTS}
    if "distribution" in args:
        tree_params["loss"] = SurvivalLoss(args.distribution, args.scale)
    return BoostingSettings(
        learning_rate=args.learning_rate,
        max_rounds=args.rounds,
        patience=args.patience,
        **tree_params,
    )


def _stream_source_from_args(args: Args) -> FileStreamSource:
    return FileStreamSource(args.input, args.files_per_batch, args.interval)


def _show_check_results(
    report_df: DataFrame, failure_condition: str | None = None
) -> int:
    report_df.show(MAX_DISPLAY_ROWS, truncate=False)
    return int(
        bool(failure_condition) and not report_df.filter(failure_condition).isEmpty()
    )


def _write(df: DataFrame, path: str) -> None:
    (write_csv if path.endswith(".csv") else write_parquet)(df, path)


def _output_report(report_df: DataFrame, args: Args) -> None:
    """Show the first rows of a potentially large report, and write it in full if `--report` is set."""
    if args.report:
        _write(report_df, args.report)
    _show_check_results(report_df)


@_register_command("load-raw", LANDING_OPTIONS, OUTPUT_OPTIONS)
def _load_raw(spark: SparkSession, args: Args) -> None:
    """Ingest CSV files from the landing directory into the raw layer and write their manifest."""
    files = read_drop_folder(spark, args.input)
    _show_check_results(
        raw_layer.load_raw_layer(files, args.output).groupBy("load_status").count()
    )
    raw_layer.publish_manifest(files, args.output)


@_register_command("audit", NETWORK_OPTIONS, OUTPUT_OPTIONS)
def _audit(spark: SparkSession, args: Args) -> None:
    """Audit the raw sources."""
    _show_check_results(dataset.audit_sources(_load_network(spark, args), args.output))


@_register_command("build-dataset", NETWORK_OPTIONS, OUTPUT_OPTIONS)
def _build_dataset(spark: SparkSession, args: Args) -> None:
    """Build the standardised tables, the data-quality issue log and the feature panel."""
    _show_check_results(
        dataset.reconciliation(
            dataset.build_dataset(_load_network(spark, args), args.output)
        )
    )


@_register_command(
    "build-regional", LANDING_OPTIONS, OUTPUT_OPTIONS, TIMELINE_OPTIONS, REPORT_OPTIONS
)
def _build_regional(spark: SparkSession, args: Args) -> None:
    """Build a single dataset from every district's CSV files in the landing directory."""
    _output_report(
        build_regional_dataset(
            read_drop_folder(spark, args.input), args.output, _timeline_from_args(args)
        ),
        args,
    )


@_register_command(
    "validate-dataset",
    NETWORK_OPTIONS,
    OUTPUT_OPTIONS,
    {"expected": {"help": EXPECTED_COUNTS_HELP}},
)
def _validate_dataset(spark: SparkSession, args: Args) -> int:
    """Build the dataset twice to check reproducibility, and reconcile it with the sources."""
    expected = read_json(spark, args.expected) if args.expected else None
    return _show_check_results(
        validation.validate_dataset(_load_network(spark, args), args.output, expected),
        "status = 'FAIL'",
    )


@_register_command("check-contract", DATASET_OPTIONS)
def _check_contract(spark: SparkSession, args: Args) -> int:
    """Validate a dataset's feature panel against its model contract."""
    dataset_results = Results.open(spark, args.dataset)
    return _show_check_results(
        validate_panel(
            dataset_results.table("feature_panel"), dataset_results.contract
        ),
        "NOT passed",
    )


@_register_command(
    "build-staging", NETWORK_OPTIONS, WAREHOUSE_OPTIONS, MAX_SHRINK_OPTIONS
)
def _build_staging(spark: SparkSession, args: Args) -> None:
    """Rebuild the staging layer."""
    _show_check_results(
        warehouse.build_staging(
            _load_network(spark, args), _warehouse_from_args(spark, args)
        )
    )


@_register_command(
    "build-curated", WAREHOUSE_OPTIONS, TIMELINE_OPTIONS, MAX_SHRINK_OPTIONS
)
def _build_curated(spark: SparkSession, args: Args) -> None:
    """Rebuild the curated layer from the staging layer."""
    layers = _warehouse_from_args(spark, args)
    warehouse.build_curated(layers, _timeline_from_args(args))
    _show_check_results(layers.curated.table("disposition_counts"))
    _show_check_results(layers.curated.table("annual_summary"))


@_register_command(
    "refresh-layers", NETWORK_OPTIONS, WAREHOUSE_OPTIONS, MAX_SHRINK_OPTIONS
)
def _refresh_layers(spark: SparkSession, args: Args) -> None:
    """Rebuild the staging and curated layers. On failure, readers still see the last complete version of each table."""
    warehouse.refresh_layers(
        _load_network(spark, args), _warehouse_from_args(spark, args)
    )


@_register_command("show-changes", WAREHOUSE_OPTIONS, LAYER_TABLE_OPTIONS)
def _show_layer_changes(spark: SparkSession, args: Args) -> None:
    """Count the rows added to and removed from each table by the last rebuild."""
    _show_check_results(
        warehouse.layer_changes(_warehouse_from_args(spark, args), args.tables)
    )


@_register_command("roll-back", WAREHOUSE_OPTIONS, LAYER_TABLE_OPTIONS)
def _roll_back(spark: SparkSession, args: Args) -> None:
    """Roll back the warehouse tables to their previous versions."""
    warehouse.roll_back_layers(_warehouse_from_args(spark, args), args.tables)


@_register_command(
    "test-layers", NETWORK_OPTIONS, WAREHOUSE_OPTIONS, REPORT_TIME_OPTIONS
)
def _validate_layers(spark: SparkSession, args: Args) -> int:
    """Run the data-quality tests on the staging and curated layers."""
    checks_df = warehouse.run_assertions(
        _load_network(spark, args),
        _warehouse_from_args(spark, args),
        args.now or datetime.now(),
    )
    return _show_check_results(checks_df, "status = 'FAIL'")


@_register_command(
    "check-counts",
    WAREHOUSE_OPTIONS,
    {"expected": _required_option(EXPECTED_COUNTS_HELP)},
    OUTPUT_OPTIONS,
)
def _check_counts(spark: SparkSession, args: Args) -> int:
    """Validate the curated layer's funnel counts, disposition counts and feature totals against expected values."""
    checks_df = warehouse.check_expected_counts(
        _warehouse_from_args(spark, args), read_json(spark, args.expected), args.output
    )
    return _show_check_results(checks_df, "status = 'FAIL'")


@_register_command("rule-score", WAREHOUSE_OPTIONS)
def _publish_rule_scores(spark: SparkSession, args: Args) -> None:
    """Publish rule-based scores for the curated feature table, along with their backtest results."""
    layers = _warehouse_from_args(spark, args)
    scores_df = warehouse.publish_rule_scores(
        layers.curated.table("feature_panel"), layers
    )
    _show_check_results(warehouse.publish_rule_backtest(scores_df, layers))


@_register_command(
    "train-baseline",
    OUTPUT_OPTIONS,
    {
        "dataset": {"help": "output folder of build-dataset"},
        "features": {"help": f"or any feature table: {_FEATURE_TABLE_HELP}"},
        "contract": {"help": "the JSON model contract of that table"},
        "c": {
            "type": float,
            "default": LogisticSettings.c,
            "help": "inverse strength of the L2 penalty",
        },
        "balanced": {
            "action": "store_true",
            "help": "give both classes the same total weight",
        },
    },
    BUDGET_OPTIONS,
)
def _train_baseline(spark: SparkSession, args: Args) -> None:
    """Train and backtest the logistic regression baseline on a built dataset or a custom feature table."""
    options = (args.output, LogisticSettings(args.c, args.balanced), args.budget_pcts)
    if args.features and args.contract and not args.dataset:
        backtest_stored_table(spark, args.features, args.contract, *options)
    elif args.dataset and not args.features and not args.contract:
        dataset_results = Results.open(spark, args.dataset)
        backtest_baseline(
            dataset_results.table("feature_panel"), dataset_results.contract, *options
        )
    else:
        raise InputError("give either --dataset, or both --features and --contract")


@_register_command(
    "score-table",
    FEATURE_OPTIONS,
    {"model": _required_option("output folder of train-baseline")},
    OUTPUT_OPTIONS,
    BUDGET_OPTIONS,
)
def _score_table(spark: SparkSession, args: Args) -> None:
    """Score and rank unlabelled rows with a trained logistic regression model."""
    model_results = Results.open(spark, args.model)
    features_df = read_feature_table(spark, args.features, model_results.contract)
    score_feature_table(features_df, model_results, args.output, args.budget_pcts)


@_register_command(
    "label-table",
    FEATURE_OPTIONS,
    {"contract": _required_option("the JSON model contract of that table")},
    NETWORK_OPTIONS,
    OUTPUT_OPTIONS,
)
def _label_table(spark: SparkSession, args: Args) -> None:
    """Add survival labels to a custom feature table with arbitrary prediction dates."""
    contract = ModelContract.from_json(read_json(spark, args.contract))
    features_df = read_feature_table(spark, args.features, contract)
    survival.label_feature_table(
        features_df,
        contract,
        _load_network(spark, args).breaks,
        args.cutoff,
        args.output,
    )


@_register_command("label-survival", DATASET_OPTIONS, OUTPUT_OPTIONS)
def _label_survival(spark: SparkSession, args: Args) -> None:
    """Build the survival training data."""
    survival.build_survival_data(Results.open(spark, args.dataset), args.output)


@_register_command(
    "label-instants",
    NETWORK_OPTIONS,
    OUTPUT_OPTIONS,
    {
        "instants": {
            "help": "a Parquet table of asset_id and as_of_date; the repairs' sign-offs if left out"
        }
    },
)
def _label_instants(spark: SparkSession, args: Args) -> None:
    """Build survival training rows for arbitrary pipes and as-of timestamps."""
    network = _load_network(spark, args)
    if args.instants:
        as_of_df = spark.read.parquet(args.instants)
    else:
        as_of_df = repair_sign_offs(network.matched("status_updated_date"), args.cutoff)
    survival.build_survival_rows(
        as_of_df, network.assets, network.breaks, args.cutoff, args.output
    )


@_register_command(
    "break-curves",
    REPORT_OPTIONS,
    {
        "data": _required_option(
            "output folder of label-survival, label-instants or label-table"
        ),
        "by": {
            "nargs": "*",
            "default": [],
            "help": "columns with few values, such as material",
        },
        "days": {"type": int, "nargs": "+", "default": CURVE_DAYS},
    },
)
def _estimate_break_curves(spark: SparkSession, args: Args) -> None:
    """Estimate non-parametric cumulative break probabilities at each horizon in days, accounting for censoring."""
    curves_df = break_curves(
        Results.open(spark, args.data).table("survival_data"), args.by, args.days
    )
    _output_report(curves_df.orderBy(*map(identifier, args.by), "days"), args)


@_register_command(
    "select-loss",
    SURVIVAL_DATA_OPTIONS,
    OUTPUT_OPTIONS,
    BOOSTING_OPTIONS,
    {
        "candidates": {
            "type": _parse_loss,
            "nargs": "+",
            "default": CANDIDATE_LOSSES,
            "metavar": "DISTRIBUTION:SCALE",
        }
    },
)
def _select_loss(spark: SparkSession, args: Args) -> None:
    """Select the survival model's error distribution and scale, and use them to train the `model` bundle."""
    selection = select_loss(
        _load_survival_data(spark, args),
        args.output,
        args.candidates,
        _boosting_settings_from_args(args),
    )
    print(*selection.json("candidates"), sep="\n")


@_register_command(
    "train-survival",
    SURVIVAL_DATA_OPTIONS,
    OUTPUT_OPTIONS,
    BOOSTING_OPTIONS,
    LOSS_OPTIONS,
    {
        "strict": {
            "action": "store_true",
            "help": "let no label come from the period being scored",
        }
    },
)
def _train_survival(spark: SparkSession, args: Args) -> None:
    """Train, calibrate and backtest the survival model, and save it as a bundle. Interrupted training resumes on rerun."""
    survival.backtest_survival(
        _load_survival_data(spark, args),
        args.output,
        _boosting_settings_from_args(args),
        args.strict,
    )


@_register_command(
    "update-survival",
    SURVIVAL_DATA_OPTIONS,
    BUNDLE_OPTIONS,
    OUTPUT_OPTIONS,
    BOOSTING_OPTIONS,
    {
        "min-standard-errors": {
            "type": float,
            "default": MIN_STANDARD_ERRORS,
            "help": "the gain that the trial needs",
        }
    },
)
def _update_survival(spark: SparkSession, args: Args) -> int:
    """Add trees to a saved model and save it as the `model` bundle, if doing so improves results on the test years."""
    data = _load_survival_data(spark, args)
    manifest = update_model(
        data,
        args.bundle,
        args.output,
        _boosting_settings_from_args(args),
        args.min_standard_errors,
    ).manifest
    print(manifest["trial"], f"use the model in {manifest['bundle']}", sep="\n")
    return int(not manifest["accepted"])


@_register_command(
    "replay-years",
    SURVIVAL_DATA_OPTIONS,
    OUTPUT_OPTIONS,
    BOOSTING_OPTIONS,
    LOSS_OPTIONS,
    {
        "years": {
            "type": int,
            "nargs": "+",
            "help": "the years to predict; all after training if left out",
        }
    },
)
def _backtest_walk_forward(spark: SparkSession, args: Args) -> None:
    """Run a walk-forward backtest, updating the survival model every 1 January with the breaks known at that date."""
    backtest_results = replay_years(
        _load_survival_data(spark, args),
        args.output,
        args.years,
        _boosting_settings_from_args(args),
    )
    print(*backtest_results.json("metrics"), sep="\n")


@_register_command(
    "warning-times",
    DATASET_OPTIONS,
    REPORT_OPTIONS,
    {
        "rankings": _required_option("output folder of train-survival or replay-years"),
        "budget-pct": {
            "type": float,
            "default": max(BUDGET_PCTS),
            "help": "percent of pipes that count as flagged",
        },
    },
)
def _show_lead_times(spark: SparkSession, args: Args) -> None:
    """Show the lead time from a pipe being flagged to each of its reliable breaks, longest first."""
    breaks_df = reliable_breaks(Results.open(spark, args.dataset).table("breaks"))
    lead_times_df = warning_times(
        breaks_df,
        Results.open(spark, args.rankings).table("predictions"),
        args.budget_pct,
    )
    _output_report(lead_times_df.orderBy(F.desc("warning_days"), "event_id"), args)


@_register_command("explain-changes", DATASET_OPTIONS, BUNDLE_OPTIONS, REPORT_OPTIONS)
def _explain_risk_changes(spark: SparkSession, args: Args) -> None:
    """Explain year-over-year changes in pipe risk, largest increase first."""
    panel_df = Results.open(spark, args.dataset).table("feature_panel")
    forest = open_bundle(spark, args.bundle).forest
    _output_report(
        risk_changes(panel_df, forest)
        .drop("input_changes")
        .orderBy(F.desc("risk_change"), *PANEL_KEY),
        args,
    )


@_register_command(
    "trace-losses", SURVIVAL_DATA_OPTIONS, BUNDLE_OPTIONS, REPORT_OPTIONS
)
def _show_loss_curves(spark: SparkSession, args: Args) -> None:
    """Show a saved model's loss by split and boosting round, listing each split's best round first."""
    losses_df = losses_by_tree(
        _load_survival_data(spark, args).split(*SPLITS),
        open_bundle(spark, args.bundle).forest,
    )
    _output_report(losses_df.orderBy(F.desc("is_best"), "split", "tree_count"), args)


@_register_command(
    "score",
    NETWORK_OPTIONS,
    BUNDLE_OPTIONS,
    OUTPUT_OPTIONS,
    SCORING_OPTIONS,
    RISK_DRIVER_OPTIONS,
)
def _score(spark: SparkSession, args: Args) -> None:
    """Score pipes with a saved model and publish the ranked repair priorities."""
    network = _load_network(spark, args)
    policy = PriorityPolicy(args.criticality_weight)
    settings = (network.timeline, args.scoring_date, policy, args.drivers)
    priority_results = publish_priorities(
        network.assets, network.breaks, args.bundle, args.output, *settings
    )
    _show_check_results(planner.band_counts(priority_results.table("priorities")))


@_register_command(
    "add-to-history",
    NETWORK_OPTIONS,
    BUNDLE_OPTIONS,
    {"history": _required_option("folder of the lists")},
    SCORING_OPTIONS,
    RISK_DRIVER_OPTIONS,
    REPORT_OPTIONS,
)
def _add_to_history(spark: SparkSession, args: Args) -> None:
    """Save the repair priorities for one scoring date and show rank changes since the previous snapshot."""
    network = _load_network(spark, args)
    history = PriorityHistory(
        network.assets, network.breaks, args.history, network.timeline
    )
    rank_changes_df = history.add(
        args.bundle,
        args.scoring_date,
        PriorityPolicy(args.criticality_weight),
        args.drivers,
    )
    _output_report(rank_changes_df.orderBy("priority_rank"), args)


@_register_command(
    "forecast",
    NETWORK_OPTIONS,
    BUNDLE_OPTIONS,
    REPORT_OPTIONS,
    {
        "months": {
            "type": int,
            "nargs": "+",
            "default": PLANNING_MONTHS,
            "help": "the planning horizons",
        },
        "scale": {
            "type": float,
            "help": "spread of the log time to a break; the bundle's own if left out",
        },
    },
)
def _forecast(spark: SparkSession, args: Args) -> None:
    """Forecast how many pipes will break, by pressure zone and material."""
    snapshot_df = _load_network(spark, args).snapshot()
    model = open_bundle(spark, args.bundle)
    _output_report(
        break_forecast(
            snapshot_df, model, horizon_months=args.months, scale=args.scale
        ),
        args,
    )


@_register_command(
    "run",
    NETWORK_OPTIONS,
    OUTPUT_OPTIONS,
    BOOSTING_OPTIONS,
    LOSS_OPTIONS,
    SCORING_OPTIONS,
)
def _run_pipeline(spark: SparkSession, args: Args) -> None:
    """Run the pipeline from raw sources through training to repair priorities, resuming after the last completed stage."""
    policy = PriorityPolicy(args.criticality_weight)
    priority_results = run_repair_priorities(
        _load_network(spark, args),
        args.output,
        args.scoring_date,
        _boosting_settings_from_args(args),
        policy,
    )
    _show_check_results(planner.band_counts(priority_results.table("priorities")))


@_register_command(
    "compare",
    {
        "baseline": _required_option("predictions table"),
        "survival": _required_option("predictions table"),
    },
    OUTPUT_OPTIONS,
)
def _compare_models(spark: SparkSession, args: Args) -> None:
    """Compare the test-set predictions of the baseline and survival models."""
    _show_check_results(
        compare_models(spark, args.baseline, args.survival, args.output).table(
            "metrics"
        )
    )


@_register_command(
    "work-list",
    PRIORITY_OPTIONS,
    {
        name: {"nargs": "*", "default": getattr(planner.WorkListFilter, name)}
        for name in ("bands", "materials", "zones")
    },
)
def _show_work_list(spark: SparkSession, args: Args) -> None:
    """Show the top-ranked pipes in the published repair priorities."""
    work_filter = planner.WorkListFilter(args.bands, args.materials, args.zones)
    work_list = planner.work_list(
        Results.open(spark, args.priorities).table("priorities"),
        work_filter,
        MAX_DISPLAY_ROWS,
    )
    print(f"{work_list.matching:,} pipes match")
    _show_check_results(work_list.entries)


@_register_command(
    "show-pipe",
    DATASET_OPTIONS,
    {
        "asset-id": _required_option("the pipe"),
        "priorities": {"help": "output folder of score"},
    },
    REPORT_OPTIONS,
)
def _show_pipe(spark: SparkSession, args: Args) -> None:
    """Spot-check one pipe's break records, feature panel rows and priority rank."""
    dataset_results = Results.open(spark, args.dataset)
    display_columns = (
        "event_id",
        "incident_date",
        "event_disposition",
        "break_nature",
        "break_cause",
    )
    _output_report(
        pipe_breaks(dataset_results, args.asset_id).select(*display_columns), args
    )
    _show_check_results(pipe_years(dataset_results, args.asset_id))
    if args.priorities:
        pipe_profile(Results.open(spark, args.priorities), args.asset_id).show(
            vertical=True, truncate=False
        )


@_register_command(
    "refresh-panel", NETWORK_OPTIONS, OUTPUT_OPTIONS, BUCKET_OPTIONS, REPORT_OPTIONS
)
def _refresh_panel(spark: SparkSession, args: Args) -> None:
    """Merge break records into a stored feature panel, creating it on the first run."""
    network = _load_network(spark, args)
    store = PanelStore(network.assets, args.output, network.timeline, args.buckets)
    if store.panel.is_loaded:
        _output_report(store.refresh(network.raw_events), args)
    else:
        store.initialize(network.raw_events)


@_register_command(
    "publish-usage-views",
    {"logs": _required_option("folder of the usage logs")},
    WAREHOUSE_OPTIONS,
    REPORT_TIME_OPTIONS,
)
def _publish_usage_views(spark: SparkSession, args: Args) -> None:
    """Refresh the cost and health monitoring views."""
    _show_check_results(
        warehouse.refresh_monitoring(
            _warehouse_from_args(spark, args),
            warehouse.get_usage_log_tables(spark, args.logs),
            args.now,
        )
    )


@_register_command(
    "watch-spend",
    STREAM_OPTIONS,
    OUTPUT_OPTIONS,
    BUCKET_OPTIONS,
    {"limit": {"type": float, "default": usage.DAILY_CREDIT_LIMIT}},
)
def _stream_spend_alerts(spark: SparkSession, args: Args) -> None:
    """Stream incoming metering files and update the daily spend alerts."""
    watch_spend(
        spark, _stream_source_from_args(args), args.output, args.limit, args.buckets
    ).awaitTermination()


@_register_command(
    "watch-breaks",
    REGISTER_OPTIONS,
    STREAM_OPTIONS,
    OUTPUT_OPTIONS,
    BUCKET_OPTIONS,
    {"scoring-date": {**_DATETIME_OPTION, "default": Timeline.cutoff}},
)
def _stream_breaks(spark: SparkSession, args: Args) -> None:
    """Stream incoming break reports and update the classified break log and pipe histories."""
    mains_df = read_source(spark, args.mains, WATER_MAINS)
    watch_histories(
        mains_df,
        _stream_source_from_args(args),
        args.output,
        args.scoring_date,
        args.buckets,
    ).awaitTermination()


@_register_command(
    "query",
    {
        "name": {"help": "the query; all are listed if left out"},
        "data": {"default": ".", "help": "folder of the input tables"},
        "output": {
            "help": "where to write the result, as CSV if this ends in .csv; it is shown if left out"
        },
    },
)
def _run_query(spark: SparkSession, args: Args) -> None:
    """Run one of the built-in queries."""
    queries = all_queries()
    if args.name is None:
        print(
            "\n".join(
                f"{name}: {query.__doc__}" for name, query in sorted(queries.items())
            )
        )
    elif args.name not in queries:
        raise InputError(f"there is no query named {args.name}")
    elif args.output is None:
        _show_check_results(queries[args.name](spark, args.data))
    else:
        _write(queries[args.name](spark, args.data), args.output)


@_register_command(
    "export-csv",
    {"table": _required_option("a Parquet table that a job wrote")},
    OUTPUT_OPTIONS,
)
def _export_csv(spark: SparkSession, args: Args) -> None:
    """Export a table as CSV for use in spreadsheets, serialising array columns as JSON."""
    df = spark.read.parquet(args.table)
    json_columns = {
        name: F.to_json(name) for name, dtype in df.dtypes if dtype.startswith("array")
    }
    write_csv(df.withColumns(json_columns), args.output)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "mainstay", description="Break-risk analytics for water mains."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for flag, spec in options.items():
            subparser.add_argument(f"--{flag}", **spec)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("mainstay").setLevel(logging.INFO)
    try:
        return args.run(SparkSession.getActiveSession() or build_session(), args) or 0
    except InputError as exc:
        print(f"mainstay: {exc}", file=sys.stderr)
        return 2
