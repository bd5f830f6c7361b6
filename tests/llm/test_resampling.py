"""Tests for importance resampling against zlib checksums and a pure-Python reference sampler."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter
from dataclasses import replace

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from mainstay.errors import InputError
from mainstay.llm.arrays import to_byte_buffer
from mainstay.llm.crc import crc32_of_cells
from mainstay.llm.queries import benchmark_like_documents
from mainstay.llm.resampling import (
    ImportanceModel,
    ResamplingSettings,
    fit_importance_model,
    importance_ranks,
    resample_documents,
)
from tests.llm.support import (
    documents,
    get_executed_plan,
    prose,
    table,
    collect_sorted_tuples,
    words,
)
from tests.support import data_dir


def reference_sample(
    docs: list[tuple], target: list[str | None], config: ResamplingSettings
) -> list[tuple]:
    def tokenize(text: str | None) -> list[str]:
        lowered = re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)

    def hash_ngrams(text: str | None) -> list[int]:
        tokens = tokenize(text)
        lengths = range(config.shortest_run, config.longest_run + 1)
        ngrams = (
            tokens[start : start + length]
            for length in lengths
            for start in range(len(tokens) - length + 1)
        )
        return [
            zlib.crc32(" ".join(ngram).encode()) % config.buckets for ngram in ngrams
        ]

    source_counts, target_counts = (
        Counter(b for text in texts for b in hash_ngrams(text))
        for texts in ([t for _, t in docs], target)
    )
    source_total = source_counts.total() + config.buckets
    target_total = target_counts.total() + config.buckets
    log_ratios = {
        b: math.floor(
            1000
            * math.log(
                (target_counts[b] + 1)
                * source_total
                / ((source_counts[b] + 1) * target_total)
            )
        )
        for b in source_counts
    }
    rows = []
    for doc_id, text in docs:
        h = int(
            hashlib.sha256(
                f"{config.seed}:{'' if doc_id is None else doc_id}".encode()
            ).hexdigest()[:8],
            16,
        )
        buckets = hash_ngrams(text)
        gumbel_noise = math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
        log_weight = sum(map(log_ratios.get, buckets))
        rows.append(
            [
                doc_id,
                len(buckets),
                log_weight,
                log_weight + gumbel_noise,
                None,
                len(tokenize(text)),
            ]
        )
    eligible = [row for row in rows if row[5] >= config.min_words]
    eligible.sort(key=lambda row: (-row[3], row[0] is None, row[0]))
    for rank, row in enumerate(
        eligible[: int(config.percent * len(eligible) // 100)], 1
    ):
        row[4] = rank
    return sorted(map(tuple, rows), key=repr)


def fitted(
    spark, rows: list[tuple], target: list[str | None], config: ResamplingSettings
):
    docs_df = documents(spark, rows)
    return docs_df, fit_importance_model(
        docs_df, table(spark, zip(target), "text string"), config
    )


@given(
    st.lists(st.binary(max_size=12) | st.binary(min_size=60, max_size=400), max_size=20)
)
@settings(deadline=None, max_examples=200)
def test_crc32_matches_zlib(values):
    assert crc32_of_cells(
        *to_byte_buffer(pa.array(values, pa.binary()))
    ).tolist() == list(map(zlib.crc32, values))


def test_crc32_matches_zlib_at_fold_boundaries_and_for_large_values():
    rng = random.Random(0)
    values = [rng.randbytes(length) for length in [*range(600), 3_000_001] * 2]
    assert crc32_of_cells(*to_byte_buffer(pa.array(values))).tolist() == list(
        map(zlib.crc32, values)
    )


@pytest.mark.parametrize("runs", [(1, 1), (1, 3), (2, 2)])
def test_sample_matches_reference_on_edge_cases(spark, as_if_huge, runs):
    rng = random.Random(1)
    fragments = [*"Ab ab ÉTÉ été 42 😀 x_y".split(), " ", " ", "\n", "\x00", " ", "-"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(240)]
    rows = [
        *enumerate(
            [None, "", "?!", "w" * 70_000, prose("long", 30_000), *texts[20:]], -3
        ),
        (None, texts[0] * 9),
    ]
    rows += rows[10:60]
    config = ResamplingSettings(*runs, buckets=97, min_words=3, percent=40)
    target = [None, *texts[:20]]
    docs_df, model = fitted(spark, rows, target, config)
    expected = reference_sample(rows, target, config)
    sampled_df = resample_documents(docs_df, model)
    assert (
        collect_sorted_tuples(importance_ranks(docs_df.repartition(5), model))
        == expected
    )
    ids = {row[0] for row in expected if row[4]}
    assert collect_sorted_tuples(sampled_df, "doc_id", "text") == sorted(
        (row for row in rows if row[0] in ids), key=repr
    )
    assert (
        sampled_df.columns == docs_df.columns
        and "Exchange" not in get_executed_plan(sampled_df)
    )


def test_breaks_score_ties_by_lowest_doc_id(spark):
    rows = [(doc_id, "same") for doc_id in range(2_000)]
    config = ResamplingSettings(min_words=1, percent=50)
    expected = reference_sample(rows, [], config)
    assert len({row[3] for row in expected if row[4]}) < 1_000
    assert (
        collect_sorted_tuples(importance_ranks(*fitted(spark, rows, [], config)))
        == expected
    )


def test_sampling_favours_documents_similar_to_target(spark):
    rng = random.Random(2)
    topics = [words(topic, 50) for topic in range(5)]
    texts = [" ".join(rng.choices(topics[i % 5], k=40)) for i in range(600)]
    sampled_df = resample_documents(
        *fitted(
            spark, list(enumerate(texts[:500])), texts[500::5], ResamplingSettings()
        )
    )
    assert [row.doc_id % 5 for row in sampled_df.collect()] == [0] * 50


@pytest.mark.parametrize("percent", [0, 0.5, 37, 100])
def test_loaded_model_supports_any_sample_size_and_seed(spark, percent):
    rng = random.Random(3)
    vocabulary = words("stored", 40)
    fit_config = ResamplingSettings(2, 3, buckets=61)
    rows = [
        (doc_id, " ".join(rng.choices(vocabulary, k=rng.randrange(200))))
        for doc_id in range(300)
    ]
    target = [text for _, text in rows[:5]]
    overrides = {"percent": percent, "seed": 7, "min_words": 10}
    docs_df, model = fitted(spark, rows, target, fit_config)
    loaded_model = ImportanceModel.from_table(
        model.to_table(spark), ResamplingSettings(**overrides)
    )
    assert collect_sorted_tuples(
        importance_ranks(docs_df, loaded_model)
    ) == reference_sample(rows, target, replace(fit_config, **overrides))


@pytest.mark.parametrize(
    "rows", [[], [(1, 1, [])], [(1, 1, [None])], [(None, 1, [0])], [(1, 1, [0])] * 2]
)
def test_rejects_malformed_model_table(spark, rows):
    with pytest.raises(InputError):
        ImportanceModel.from_table(
            table(spark, rows, "shortest_run int, longest_run int, gains array<long>")
        )


def test_empty_input_returns_no_rows(spark):
    docs_df, model = fitted(spark, [], ["text"], ResamplingSettings())
    assert (
        importance_ranks(docs_df, model).count()
        == resample_documents(docs_df, model).count()
        == 0
    )


@pytest.mark.parametrize(
    "changes", [{"shortest_run": 3}, {"buckets": 0}, {"percent": 101}]
)
def test_rejects_invalid_settings(changes):
    with pytest.raises(InputError):
        ResamplingSettings(**changes)


def test_corpus_query_matches_reference_sample(spark):
    docs_df, benchmark_df = (
        spark.read.parquet(f"{data_dir('odd')}/{name}.parquet")
        for name in ("documents", "benchmark")
    )
    target = [row.text for row in benchmark_df.collect()]
    expected = reference_sample(
        collect_sorted_tuples(docs_df, "doc_id", "text"),
        target,
        ResamplingSettings(longest_run=1),
    )
    assert (
        collect_sorted_tuples(benchmark_like_documents(spark, data_dir("odd")))
        == expected
    )
