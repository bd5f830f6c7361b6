"""Tests that each CLI command reads Parquet input and writes its operator's output as Parquet."""

import numpy as np
import pytest

from mainstay.llm.cli import main
from mainstay.llm.language import fit_language_classifier
from mainstay.llm.neighbours import IndexSettings, build_index
from mainstay.llm.quality import QualitySettings, drop_poor, fit_quality_model
from mainstay.llm.resampling import fit_importance_model, resample_documents
from mainstay.llm.toxicity import drop_toxic, fit_toxicity_model
from mainstay.sources.tables import table_path
from tests.llm.support import collect_sorted_tuples
from tests.support import data_dir


def without_toxic(known, docs):
    labels = known.sparkSession.read.parquet(table_path(data_dir("sf0.001"), "labels"))
    return drop_toxic(docs, fit_toxicity_model(known, labels))


def without_poor(known, docs):
    labels = known.sparkSession.read.parquet(table_path(data_dir("sf0.001"), "labels"))
    return drop_poor(
        docs, fit_quality_model(known, labels, QualitySettings(metadata=["lang"]))
    )


def resampled(known, docs):
    return resample_documents(docs, fit_importance_model(known, docs))


def with_languages(known, docs):
    return docs.withColumn(
        "predicted", fit_language_classifier(known).predict(docs.text)
    )


def neighbours(known, queries):
    return build_index(known, IndexSettings(seed=7)).search(queries)


@pytest.mark.parametrize(
    ("command", "table", "holds"),
    [
        (
            "drop-toxic --labels {data}/labels.parquet",
            "documents",
            "count(*) BETWEEN 160 AND 195",
        ),
        (
            "resample --target {data}/benchmark.parquet --min-words 0 --percent 25",
            "documents",
            "count(text) = 50",
        ),
        (
            "explain-quality --labels {data}/labels.parquet --metadata lang",
            "documents",
            "count(metadata) = 200",
        ),
        (
            "tag-languages --landmarks 40",
            "documents",
            "avg(int(predicted.lang = lang)) > 0.97",
        ),
        (
            "drop-near-duplicates --threshold 0.7",
            "documents",
            "count(*) = count(DISTINCT text) AND count(*) > 150",
        ),
        (
            "join-similar",
            "documents",
            "count(*) = 200 AND sum(n_links) > 0 AND sum(n_links) % 2 = 0",
        ),
        (
            "cut-repeats --min-words 30",
            "documents",
            "count_if(length(text) = n_chars) = 200 AND sum(n_chars) < {size}",
        ),
        (
            "redact --mark <gone>",
            "documents",
            "count(*) = 200 AND bool_or(contains(text, '<gone>'))",
        ),
        (
            "mix --weights src1=1 src2=3 --max-epochs 3",
            "documents",
            "count(*) = 60 AND count(DISTINCT source) = 2",
        ),
        (
            "pack --length 500",
            "documents",
            "median(length(ids)) = 2000 AND max(n_tokens) = 500",
        ),
        (
            "format-chats --budget 900",
            "conversations",
            "count(DISTINCT conv_id) = 20 AND count(*) > 20",
        ),
        (
            "search --queries {data}/embeddings.parquet --k 3",
            "embeddings",
            "count(*) = 1500",
        ),
        ("group-embeddings --within label", "embeddings", "count_if(kept) = 500"),
    ],
)
def test_command_writes_output_and_does_not_overwrite_it(
    spark, tmp_path, command, table, holds
):
    input_dir = data_dir("sf0.001")
    output_path = str(tmp_path / "result")
    args = [
        *command.format(data=input_dir).split(),
        "--input",
        table_path(input_dir, table),
        "--output",
        output_path,
    ]
    assert [main(args), main(args)] == [0, 2]
    total_chars = (
        spark.read.parquet(table_path(input_dir, "documents"))
        .selectExpr("sum(n_chars)")
        .first()[0]
    )
    assert (
        spark.read.parquet(output_path)
        .selectExpr(holds.format(size=total_chars))
        .first()[0]
    )


@pytest.mark.parametrize("rows_read", [0, 1_000], ids=["no rows", "all rows"])
@pytest.mark.parametrize(
    ("table", "store", "reuse", "direct"),
    [
        (
            "documents",
            "learn-toxicity --labels {labels}",
            "drop-toxic --input {table} --model {stored}",
            without_toxic,
        ),
        (
            "documents",
            "learn-quality --labels {labels} --metadata lang",
            "drop-poor --input {table} --model {stored}",
            without_poor,
        ),
        (
            "documents",
            "learn-importance --target {table}",
            "resample --input {table} --model {stored}",
            resampled,
        ),
        (
            "documents",
            "learn-languages",
            "tag-languages --input {table} --model {stored}",
            with_languages,
        ),
        (
            "embeddings",
            "build-index --seed 7",
            "search-index --input {stored} --queries {table}",
            neighbours,
        ),
    ],
)
def test_saved_model_or_index_matches_freshly_built_one(
    spark, tmp_path, rows_read, table, store, reuse, direct
):
    paths = {name: str(tmp_path / name) for name in ("known", "stored", "result")}
    paths |= {
        "table": table_path(data_dir("sf0.001"), table),
        "labels": table_path(data_dir("sf0.001"), "labels"),
    }
    df = spark.read.parquet(paths["table"])
    df.limit(rows_read).write.parquet(paths["known"])
    for command in (
        store + " --input {known} --output {stored}",
        reuse + " --output {result}",
    ):
        assert main([arg.format(**paths) for arg in command.split()]) == 0
    assert collect_sorted_tuples(
        spark.read.parquet(paths["result"])
    ) == collect_sorted_tuples(direct(spark.read.parquet(paths["known"]), df))


def test_compresses_and_decompresses_embeddings_with_saved_codebooks(spark, tmp_path):
    input_path = table_path(data_dir("sf0.001"), "embeddings")
    codebooks_path = f"{tmp_path}/books"
    for command in (
        f"learn-codebooks --input {input_path} --output {codebooks_path} --parts 16 --rounds 1",
        f"refine-codebooks --input {input_path} --codebooks {codebooks_path} --output {codebooks_path}-refined --rounds 1",
        f"compress --input {input_path} --codebooks {codebooks_path} --output {tmp_path}/codes",
        f"decompress --input {tmp_path}/codes --codebooks {codebooks_path} --output {tmp_path}/restored",
    ):
        assert main(command.split()) == 0
    tables = (
        spark.read.parquet(path).orderBy("vec_id").collect()
        for path in (input_path, f"{tmp_path}/restored")
    )
    original, restored = (np.array([row.embedding for row in rows]) for rows in tables)
    assert np.sum((original - restored) ** 2) < 0.1 * np.sum(original**2)
    assert collect_sorted_tuples(
        spark.read.parquet(f"{codebooks_path}-refined")
    ) != collect_sorted_tuples(spark.read.parquet(codebooks_path))
