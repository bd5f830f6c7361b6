"""Stage-by-stage tests for the corpus pipeline. The injected insult and credential are synthetic test data."""

from collections import Counter

import pytest

import corpus_pipeline
from mainstay.llm.corpus import read_documents
from mainstay.operators.frames import literal_table
from mainstay.sources.storage import scratch_table
from tests.llm.support import jaccard_groups, prose, with_conflicting_columns
from tests.support import data_dir


def run_pipeline_stages(spark, docs_df, input_dir: str) -> dict[str, list]:
    outputs, input_dtypes = {}, docs_df.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = scratch_table(stage(spark, docs_df, input_dir), name)
        outputs[name] = docs_df.orderBy("doc_id").collect()
    return outputs


def test_each_stage_consumes_previous_stage_output(spark):
    input_dir = data_dir("odd")
    original = prose("original", 300)
    texts = [
        prose(1, 40) + " you stupid idiot",
        original,
        original + " again",
        "my token: abc123abc123abc123",
    ]
    corpus_df = read_documents(spark, input_dir)
    injected_rows = [
        (5_000 + i, text, "en", "new", len(text)) for i, text in enumerate(texts)
    ]
    injected_df = literal_table(spark, injected_rows, corpus_df.schema)
    outputs = run_pipeline_stages(
        spark, with_conflicting_columns(corpus_df.union(injected_df)), input_dir
    )
    ids = {name: [row.doc_id for row in rows] for name, rows in outputs.items()}

    non_toxic_ids = {
        row.doc_id
        for row in spark.read.parquet(f"{input_dir}/labels.parquet")
        .filter("toxic = 0")
        .collect()
    }
    assert (
        ids["toxicity"][-3:] == [5_001, 5_002, 5_003] and 5_000 not in ids["toxicity"]
    )
    assert len(non_toxic_ids - set(ids["toxicity"])) <= len(non_toxic_ids) / 100
    groups = jaccard_groups([row.text for row in outputs["toxicity"]], 5, 80)
    assert (
        ids["near_duplicates"]
        == sorted({ids["toxicity"][first] for _, first in groups})
        == ids["secrets"]
    )
    assert (outputs["secrets"][-1].text, outputs["secrets"][-1].n_chars) == (
        "my token: [SECRET]",
        18,
    )
    word_counts = {
        name: sum(len((row.text or "").split()) for row in outputs[name])
        for name in ("secrets", "mixing")
    }
    assert word_counts["mixing"] == pytest.approx(
        1.5 * word_counts["secrets"], rel=0.02
    )
    assert set(outputs["mixing"]) <= set(outputs["secrets"])
    assert Counter(
        row.doc_id for row in outputs["packing"] if row.start == 0
    ) == Counter(ids["mixing"])
    assert (
        max(
            Counter(
                (row.sequence_id, row.doc_id) for row in outputs["packing"]
            ).values()
        )
        == 1
    )


def test_handles_duplicate_rows_ties_and_very_long_text(spark):
    input_dir = data_dir("sf0.001")
    long_text = prose("book", 60_000)
    duplicate_text = prose("twin", 50)
    rows = [
        (1, long_text),
        (1, long_text),
        (3, duplicate_text),
        (2, duplicate_text),
        (4, None),
        (5, ""),
    ]
    docs_df = literal_table(
        spark,
        [(*row, None, None, None) for row in rows],
        read_documents(spark, input_dir).schema,
    )
    outputs = run_pipeline_stages(spark, docs_df, input_dir)
    assert [(row.doc_id, row.text) for row in outputs["secrets"]] == [
        (1, long_text),
        (2, duplicate_text),
        (4, None),
        (5, ""),
    ]
    chunks = [row for row in outputs["packing"] if row.doc_id == 1]
    assert sum(row.length for row in chunks) == chunks[0].doc_tokens * sum(
        row.doc_id == 1 for row in outputs["mixing"]
    )


def test_handles_empty_corpus(spark, tmp_path):
    for name in ("documents", "labels"):
        spark.read.parquet(f"{data_dir('sf0.001')}/{name}.parquet").limit(
            0
        ).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
