"""Tests for the operators that distribute large and skewed datasets across tasks."""

import random
import re
import statistics
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import functions as F

from mainstay.errors import InputError
from mainstay.models import trees
from mainstay.operators import joins
from mainstay.operators import panel as panels
from mainstay.operators.compare import filter_mismatched_buckets, diff_rows
from mainstay.operators.frames import collect_bounded, derive, literal_table
from mainstay.operators.joins import (
    HotKeys,
    lookup_join,
    bloom_filter_join,
    filter_by_values,
)
from mainstay.operators.ordering import with_rank, with_running_sums
from mainstay.operators.panel import (
    feature_panel,
    require_valid_keys,
    with_survival_labels,
)
from mainstay.operators.quantiles import exact_medians, compute_histograms
from mainstay.plans.dataset import TABLES, build_dataset
from mainstay.plans.network import Network
from mainstay.queries import costs
from mainstay.sources.storage import scratch_folder, scratch_table, shared_folder
from mainstay.sources.tables import read_csv
from mainstay.timeline import Timeline
from tests.support import (
    assert_same_rows,
    data_dir,
    count_jobs_started,
    make_network,
    pipe,
    report,
)


def capture_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame where a third of the rows have the key 'hot' and a sixth have a null key."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 6 = 1 THEN NULL ELSE string(id % 997) END AS key"
    return spark.range(12_000).selectExpr(
        "id AS source_object_id", key_expr, "id % 7 AS score"
    )


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_salted_lookup_matches_unsalted_join(skewed, as_if_huge, how):
    lookup_df = skewed.filter("key NOT LIKE '%5'").groupBy("key").count()
    assert_same_rows(
        lookup_join(skewed, lookup_df, ["key"], how), skewed.join(lookup_df, "key", how)
    )


@pytest.mark.parametrize("rows_per_key", ["100", "120"])
def test_salting_distributes_hot_and_null_keys_across_partitions(
    skewed, as_if_huge, configure, rows_per_key
):
    configure({"spark.mainstay.rowsPerKey": rows_per_key})
    joined_df = lookup_join(skewed, skewed.groupBy("key").count(), ["key"])
    row_counts = [
        row[1]
        for row in joined_df.groupBy(F.spark_partition_id())
        .agg(F.count("*"), F.max("count"))
        .collect()
    ]
    assert max(row_counts) < sum(row_counts) / 5


def test_lookup_table_is_broadcast_only_within_size_threshold(
    skewed, as_if_huge, configure, capsys
):
    configure({"spark.mainstay.broadcastBytes": "100000"})
    keys_df = skewed.select("key").distinct()
    assert "BroadcastHashJoin" in capture_plan(
        lookup_join(skewed, keys_df, ["key"]), capsys
    )
    for wide_expr in (
        "repeat('x', 500)",
        "struct(repeat('x', 500))",
        "sequence(1, 50)",
    ):
        assert "Broadcast" not in capture_plan(
            lookup_join(skewed, keys_df.selectExpr("key", wide_expr), ["key"]), capsys
        )


@pytest.mark.parametrize("words", [1, joins.BLOOM_WORDS], ids=["saturated", "roomy"])
def test_bloom_filter_join_preserves_matches_and_reduces_shuffle(
    skewed, as_if_huge, monkeypatch, words
):
    shuffled_dfs, original_join = [], HotKeys.join
    monkeypatch.setattr(joins, "BLOOM_WORDS", words)
    monkeypatch.setattr(
        HotKeys,
        "join",
        lambda self, df, *args: shuffled_dfs.append(df)
        or original_join(self, df, *args),
    )
    lookup_df = (
        skewed.filter("key LIKE '%5' OR key = 'hot' OR key IS NULL")
        .groupBy("key")
        .count()
    )
    expected_df = skewed.join(lookup_df, "key", "left")
    assert_same_rows(
        bloom_filter_join(skewed, lookup_df, ["key"], HotKeys(skewed, [["key"]])),
        expected_df,
    )
    assert (shuffled_dfs[0].count() == expected_df.dropna().count()) == (words > 1)


def test_planning_large_panel_computes_one_sketch_per_source(spark, as_if_huge):
    network = Network.open(spark, data_dir("sf0.001"))
    assert 0 < count_jobs_started(spark, lambda: network.panel) <= 4
    assert (
        count_jobs_started(
            spark, lambda: (network.audited_assets, network.audited_events)
        )
        == 0
    )


@pytest.mark.parametrize("sought", [0, 3, 2_500])
def test_filter_by_values_handles_empty_small_and_large_value_sets(
    spark, skewed, as_if_huge, sought
):
    filtered_df = filter_by_values(
        skewed, "source_object_id", spark.range(2 * sought).selectExpr("id DIV 2")
    )
    assert_same_rows(filtered_df, skewed.filter(f"source_object_id < {sought}"))


@pytest.mark.parametrize(
    "groups, many_groups", [([], False), (["score"], False), (["key"], True)]
)
def test_ranks_match_window_function_across_partitions_and_ties(
    skewed, as_if_huge, groups, many_groups
):
    partition_clause = f"PARTITION BY {', '.join(groups) or 'true'}"
    expected_df = skewed.selectExpr(
        "*",
        f"bigint(row_number() OVER ({partition_clause} ORDER BY score DESC, source_object_id)) AS rank",
        f"count(*) OVER ({partition_clause}) AS group_size",
    )
    ranked_df = with_rank(
        skewed, [F.desc("score"), "source_object_id"], groups, many_groups=many_groups
    )
    assert_same_rows(ranked_df, expected_df)


def test_running_sums_match_window_function(skewed, as_if_huge):
    df = skewed.selectExpr("source_object_id", "key = 'hot' AS hot", "score")
    expected_df = df.selectExpr(
        "*",
        "sum(score) OVER (PARTITION BY hot ORDER BY source_object_id DESC) AS running_score",
        "sum(score) OVER (PARTITION BY hot) AS total_score",
    )
    assert_same_rows(
        with_running_sums(df, [F.desc("source_object_id")], ["hot"], ["score"]),
        expected_df,
    )


def test_scratch_folder_uses_shared_storage_and_requires_checkpoint_dir_on_cluster(
    spark,
):
    assert scratch_folder(spark, "trial").startswith(shared_folder(spark))
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(InputError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_with_rank_handles_empty_input(skewed):
    assert with_rank(skewed.filter("false"), ["source_object_id"]).count() == 0


@pytest.mark.parametrize("size", [1, 2, 1_000, 1_001])
def test_medians_are_exact(spark, size):
    rng = random.Random(size)
    columns = {
        "wide": [rng.gauss(0, 1) * 10 ** rng.randint(-200, 200) for _ in range(size)],
        "crowded": [
            1 + rng.randrange(5_000) * 2.0**-52 if index else 1.001
            for index in range(size)
        ],
        "tied": [float(rng.choice([0, 0, 1, 150])) for _ in range(size)],
        "split": [float(index % 2 * 1_000) for index in range(size)],
        "gappy": [None if index % 3 else rng.random() for index in range(size)],
        "empty": [None] * size,
    }
    df = literal_table(
        spark, zip(*columns.values()), ", ".join(f"{name} double" for name in columns)
    )
    non_null_values = {
        name: [value for value in column if value is not None]
        for name, column in columns.items()
    }
    expected = {
        name: statistics.median(column)
        for name, column in non_null_values.items()
        if column
    }
    assert exact_medians(df, compute_histograms(df, list(columns))) == expected


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(5), "numbers", limit=5)) == 5
    with pytest.raises(InputError, match="more than 4"):
        collect_bounded(spark.range(5), "numbers", limit=4)


def test_wide_break_log_is_shuffled_at_most_once(spark, as_if_huge, capsys):
    plan = capture_plan(Network.open(spark, data_dir("sf0.001")).audited_events, capsys)
    exchanges = re.findall(r"^\(\d+\) \w*Exchange\n(.*)", plan, re.MULTILINE)
    assert (
        len(exchanges) > 3
        and sum("valves_closed" in columns for columns in exchanges) == 1
    )


def test_usage_time_filter_is_pushed_down_to_scan(spark, capsys):
    plan = capture_plan(costs.credits_by_tag(spark, data_dir("sf0.001")), capsys)
    assert "GreaterThanOrEqual(start_time" in plan


@pytest.fixture
def small_network(spark):
    reports = [report(str(i), str(i % 7), f"20{12 + i % 13}-03-01") for i in range(30)]
    return make_network(
        spark, [pipe(str(i), criticality="-1") for i in range(20)], reports
    )


def test_large_dataset_is_fully_exported_as_gzipped_csv(
    spark, small_network, configure, tmp_path
):
    configure({"spark.mainstay.smallInputBytes": "-1"})
    dataset = build_dataset(small_network, str(tmp_path))
    for name in TABLES:
        df = dataset.table(name)
        assert {part.suffix for part in tmp_path.glob(f"{name}.csv/part-*")} == {".gz"}
        assert_same_rows(
            read_csv(spark, f"{tmp_path}/{name}.csv", df.schema), df.replace("", None)
        )
    assert {part.suffix for part in tmp_path.glob("reports/*/part-*")} == {".csv"}


def test_row_level_diff_compares_only_mismatched_buckets(skewed):
    key_cols = ["source_object_id"]
    assert [
        side.count()
        for side in filter_mismatched_buckets(
            skewed, skewed.select(skewed.columns[::-1]), key_cols
        )
    ] == [0, 0]
    modified_df = derive(skewed, key="IF(source_object_id = 3, NULL, key)").filter(
        "source_object_id <> 4"
    )
    modified_df = modified_df.unionByName(skewed.filter("source_object_id = 7"))
    assert all(
        side.count() < 100
        for side in filter_mismatched_buckets(skewed, modified_df, key_cols)
    )
    mismatches = (
        diff_rows(skewed, modified_df)
        .select(*key_cols, "first_copies", "second_copies")
        .collect()
    )
    assert sorted(map(tuple, mismatches)) == [
        (3, 0, 1),
        (3, 1, 0),
        (4, 1, 0),
        (7, 1, 2),
    ]


def test_large_panel_build_and_labelling_scale_beyond_default_parallelism(
    spark, small_network, configure
):
    pipes_df = scratch_table(small_network.assets, "pipes")
    breaks_df = scratch_table(small_network.breaks, "breaks")
    panel_df = scratch_table(feature_panel(pipes_df, breaks_df), "panel")
    num_tasks = spark.sparkContext.defaultParallelism + 9
    labelled_table = with_survival_labels(panel_df, breaks_df, Timeline()).toArrow()
    for input_df, build, expected in (
        (pipes_df, lambda: feature_panel(pipes_df, breaks_df), panel_df),
        (
            panel_df,
            lambda: with_survival_labels(panel_df, breaks_df, Timeline()),
            labelled_table,
        ),
    ):
        configure(
            {
                "spark.mainstay.taskBytes": str(
                    joins._max_input_bytes(input_df) // num_tasks
                )
            }
        )
        assert build().rdd.getNumPartitions() >= num_tasks
        assert_same_rows(build(), expected)
    with pytest.raises(InputError, match="11 repeated keys"):
        require_valid_keys(panel_df.unionByName(panel_df.filter("asset_id = '3'")))


def test_uniqueness_check_preserves_partitioning(skewed):
    input_df = derive(
        skewed, event_id="string(source_object_id)", task="spark_partition_id()"
    )
    checked_df = panels._with_uniqueness_check(
        input_df, "event_id", ["score"], "breaks"
    )
    counts_df = derive(checked_df, now="spark_partition_id()").selectExpr(
        "count(*)", "count_if(task <> now)"
    )
    assert tuple(counts_df.first()) == (12_000, 0)
