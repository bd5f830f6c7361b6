"""End-to-end tests of job outputs, input validation and restarts, mostly run through the CLI."""

import json
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark import TaskContext

from mainstay import cli
from mainstay.errors import InputError
from mainstay.operators.compare import fingerprint
from mainstay.operators.frames import derive
from mainstay.plans import dataset
from mainstay.plans.outputs import Output, Results
from mainstay.schemas import PANEL_KEY
from mainstay.sources.storage import checkpoint
from mainstay.sources.tables import table_path, write_csv, write_parquet
from tests.support import (
    assert_same_rows,
    data_dir,
    count_jobs_started,
    report,
    roc_auc,
)


def run(command, **options):
    flags = (
        arg
        for name, value in options.items()
        for arg in (f"--{name.replace('_', '-')}", str(value))
    )
    return cli.main([command, *flags])


def sources(scale):
    return {
        "mains": table_path(data_dir(scale), "water_mains"),
        "breaks": table_path(data_dir(scale), "water_breaks"),
    }


def load_json(path):
    return json.loads(Path(path).read_text())


def run_pipeline(output_dir, **options):
    return run(
        "run",
        **sources("sf0.01"),
        output=output_dir,
        rounds=6,
        learning_rate=0.5,
        **options,
    )


def assert_beats_break_count(predictions_df, panel_df, score_column):
    joined_pdf = (
        predictions_df.select(*PANEL_KEY, score_column)
        .join(panel_df, list(PANEL_KEY))
        .toPandas()
    )
    assert set(joined_pdf.split) == {"validation", "test"}
    for _, split in joined_pdf.groupby("split"):
        assert roc_auc(split[score_column], split.break_next_12m) > roc_auc(
            split.past_break_count, split.break_next_12m
        )


def assert_same_test_scores(left_df, right_df, *score_columns):
    assert_same_rows(
        *(
            df.where("split = 'test'").select(*PANEL_KEY, *score_columns)
            for df in (left_df, right_df)
        )
    )


def test_invalid_arguments_fail_before_writing_output(spark, tmp_path, capsys):
    assert run_pipeline(tmp_path, scoring_date="2026-01-02") == 2
    assert "after the cutoff" in capsys.readouterr().err
    assert run_pipeline(tmp_path, criticality_weight=2) == 2
    assert run("label-survival", dataset=tmp_path / "absent", output=tmp_path) == 2
    assert not list(tmp_path.iterdir())


def test_incomplete_output_is_rejected_on_read(spark, tmp_path):
    Output(spark, str(tmp_path / "model"), "training").finish()
    Output(spark, str(tmp_path / "model"), "training")
    with pytest.raises(InputError, match="not finished"):
        Results.open(spark, str(tmp_path / "model"))
    assert (
        run(
            "score",
            **sources("sf0.001"),
            bundle=tmp_path / "model",
            output=tmp_path / "scores",
        )
        == 2
    )


def test_writers_do_not_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    Output(spark, str(tmp_path / "model"), "training")
    for attempt_write in (
        lambda: Output(spark, str(tmp_path), "dataset"),
        lambda: Output(spark, str(tmp_path / "model"), "dataset"),
        lambda: write_csv(spark.range(1), str(tmp_path)),
        lambda: write_parquet(spark.range(1), str(tmp_path / "notes.txt")),
    ):
        with pytest.raises(InputError):
            attempt_write()
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_table_overwrite_removes_stale_partitions(spark, tmp_path, configure):
    configure({"spark.sql.sources.partitionOverwriteMode": "dynamic"})
    for row_count in (3, 1):
        assert (
            write_parquet(
                spark.range(row_count).selectExpr("id", "1"), str(tmp_path), ["id"]
            ).count()
            == row_count
        )


@pytest.mark.parametrize("size", [0, 100])
def test_metrics_are_observed_during_write_and_count_retried_tasks_once(
    spark, tmp_path, size
):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made-up failure of a task")

    output = Output(spark, str(tmp_path), "trial")
    df = spark.range(0, size, 1, 2).mapInArrow(fail_first_attempt, "id long")
    assert (
        count_jobs_started(
            spark, lambda: output.table("numbers", df, measures={"rows": "count(*)"})
        )
        == 1
    )
    assert output.measured == {"numbers": {"rows": size}}


def test_fingerprint_ignores_row_order_but_detects_duplicates_and_null_position(spark):
    df = checkpoint(spark.sql("VALUES ('x', NULL), ('y', 'z') AS cells(a, b)"))
    moved_null_df = derive(df, a="IF(b IS NULL, b, a)", b="coalesce(b, a)")
    assert fingerprint(df) == fingerprint(df.orderBy(df.a.desc()))
    assert (
        len(
            {
                fingerprint(variant_df)["fingerprint"]
                for variant_df in (df, moved_null_df, df.union(df))
            }
        )
        == 3
    )


def test_layer_commands_run_in_order_and_exit_nonzero_on_failed_checks(spark, tmp_path):
    options = {"warehouse": tmp_path, "prefix": "commands_"}
    assert run("build-staging", **sources("sf0.001"), **options) == 0
    assert run("build-curated", **options) == run("rule-score", **options) == 0
    assert run("refresh-layers", **sources("sf0.001"), **options) == 0
    assert run("test-layers", **sources("sf0.001"), **options) == 1
    for asset_count, status in ((300, 0), (301, 1)):
        (tmp_path / "expected.json").write_text(json.dumps({"assets": asset_count}))
        assert (
            run(
                "check-counts",
                **options,
                expected=tmp_path / "expected.json",
                output=tmp_path / "counts",
            )
            == status
        )
    assert load_json(tmp_path / "counts/expected_counts.json")[0]["difference"] == -1
    assert run("publish-usage-views", logs=data_dir("sf0.001"), **options) == 0
    assert spark.table("commands_curated.rule_score_evaluation").count() == 11


def test_incremental_commands_reject_changed_settings_on_rerun(spark, tmp_path):
    source_paths = sources("sf0.001")
    metering_path = table_path(data_dir("sf0.001"), "warehouse_metering")
    commands = {
        "watch-spend": ({"input": metering_path}, {"limit": 6}),
        "watch-breaks": (
            {"mains": source_paths["mains"], "input": source_paths["breaks"]},
            {"scoring_date": "2025-01-01"},
        ),
        "refresh-panel": (source_paths, {"cutoff": "2025-01-01"}),
    }
    for name, (options, changed_settings) in commands.items():
        assert run(name, **options, output=tmp_path / name) == 0
        assert run(name, **options, **changed_settings, output=tmp_path / name) == 2
