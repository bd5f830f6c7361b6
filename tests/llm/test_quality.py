"""Tests for the quality classifier: statistics and scores against reference implementations, and held-out accuracy."""

import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from mainstay.errors import InputError
from mainstay.llm.classifiers import HashedMachine
from mainstay.llm.factorization import FactorizationMachine
from mainstay.llm.quality import (
    QualityModel,
    QualitySettings,
    drop_poor,
    fit_quality_model,
    quality_features,
)
from mainstay.llm.queries import quality_scores
from mainstay.llm.structure import structure_statistics
from tests.llm.support import (
    documents,
    reference_pairwise_probability,
    get_executed_plan,
    prose,
    shingles,
    table,
    collect_sorted_tuples,
    words,
)
from tests.support import data_dir, roc_auc

LABEL_SCHEMA = "doc_id long, quality int"
DOC_WITH_METADATA_SCHEMA = "doc_id long, text string, `page kind` string, links double"


def scores(model: QualityModel, docs_df) -> np.ndarray:
    return np.array(
        [
            score
            for _, score in sorted(
                docs_df.select("doc_id", model.score(docs_df)).collect()
            )
        ]
    )


def reference_statistics(text: str | None) -> dict[str, float]:
    raw = (text or "").encode()
    tokens = raw.lower().split()
    lines = [line.split() for line in raw.lower().split(b"\n") if line.split()]
    non_space_bytes = len(b"".join(tokens))
    trigrams = shingles(tokens, 3)
    fractions = {
        "words": (len(tokens), 1),
        "bytes_per_word": (non_space_bytes, len(tokens)),
        "words_per_line": (len(tokens), len(lines)),
        "words_per_sentence": (len(tokens), sum(word[-1] in b".!?" for word in tokens)),
        "capitals": (len(re.findall(rb"[A-Z]", raw)), non_space_bytes),
        "digits": (len(re.findall(rb"[0-9]", raw)), non_space_bytes),
        "punctuation": (
            len(re.findall(rb"[^A-Za-z0-9\x80-\xff\s]", raw)),
            non_space_bytes,
        ),
        "short_words": (sum(len(word) <= 3 for word in tokens), len(tokens)),
        "closed_lines": (sum(line[-1][-1] in b".!?" for line in lines), len(lines)),
        "commonest_word": (max(Counter(tokens).values(), default=0), len(tokens)),
        "repeated_words": (len(tokens) - len(set(tokens)), len(tokens)),
        "repeated_phrases": (len(trigrams) - len(set(trigrams)), len(trigrams)),
        "repeated_lines": (
            len(lines) - len({tuple(sorted(line)) for line in lines}),
            len(lines),
        ),
    }
    return {
        name: numerator / max(denominator, 1)
        for name, (numerator, denominator) in fractions.items()
    }


@given(
    st.lists(st.none() | st.text("aAb7é.!#  \n", max_size=60), min_size=1, max_size=6)
)
@settings(deadline=None, max_examples=300)
def test_structure_statistics_match_per_text_reference(texts):
    actual = structure_statistics(pa.array(texts, pa.string()))
    for i, text in enumerate(texts):
        assert {name: values[i] for name, values in actual.items()} == pytest.approx(
            reference_statistics(text)
        )


def test_scores_match_pairwise_interaction_reference(spark):
    texts = [None, "BUY!! BUY!! now", prose(1, 40), prose(1, 20) + "\n1. two\n1. two"]
    rows = quality_features(
        pa.array(texts), pa.array([[]] * len(texts), pa.list_(pa.int64()))
    )
    known_features, columns = np.unique(rows.columns, return_inverse=True)
    fm = FactorizationMachine(
        0.5, np.random.default_rng(0).normal(0, 0.1, (4, len(known_features)))
    )
    per_row = zip(
        *(
            np.split(array, rows.offsets[1:-1])
            for array in (columns, rows.values.astype(float))
        )
    )
    expected = [reference_pairwise_probability(fm, dict(zip(*row))) for row in per_row]
    model = QualityModel(HashedMachine(known_features.astype(np.uint64), fm))
    assert scores(model, documents(spark, enumerate(texts))) == pytest.approx(expected)
    assert sorted(rows.take(np.array([1])).values[:3] ** 2) == pytest.approx(
        [1 / 5, 2 / 5, 2 / 5]
    )


@pytest.mark.parametrize("told_by", ["metadata", "words"])
def test_learns_structure_and_doc_type_interaction_that_linear_model_misses(
    spark, told_by
):
    rng = random.Random(0)
    filler = words("filler", 200)
    rows = []
    labels = []
    # Short lines are high quality in verse but not in essays, so neither type nor line length is predictive alone.
    for doc_id in range(900):
        doc_type = rng.choice(["verse", "essay"])
        separator = rng.choice("\n ")
        text = separator.join(
            [doc_type] * 3 * (told_by == "words")
            + rng.sample(filler, rng.randint(8, 16))
        )
        rows.append(
            (doc_id, text, doc_type if told_by == "metadata" else None, rng.random())
        )
        labels.append(int((doc_type == "verse") == (separator == "\n")))
    docs_df = table(spark, rows, DOC_WITH_METADATA_SCHEMA)
    labels_df = table(spark, enumerate(labels[:600]), LABEL_SCHEMA)

    def compute_accuracy(rank: int) -> float:
        model = fit_quality_model(
            docs_df,
            labels_df,
            QualitySettings(metadata=["page kind", "links"], rank=rank),
        )
        return np.mean((scores(model, docs_df)[600:] >= 0.5) == labels[600:])

    assert compute_accuracy(8) > 0.97 and compute_accuracy(0) < 0.7


def test_scores_edge_cases_and_long_texts_without_truncation_or_shuffle(spark):
    def make_junk(seed: object, count: int) -> str:
        return "### ".join(words(seed, count))

    train_rows = [
        (doc_id, (prose if doc_id % 4 else make_junk)(doc_id, 20 + doc_id), None, None)
        for doc_id in range(200)
    ]
    labels = [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(200)] + [
        (1, 0),
        (2, None),
        (None, 0),
        (999, 0),
    ]
    config = QualitySettings(metadata=["page kind", "links"])
    model = fit_quality_model(
        table(spark, train_rows * 2, DOC_WITH_METADATA_SCHEMA),
        table(spark, labels, LABEL_SCHEMA),
        config,
    )
    expected_rows = [
        (None, prose("a", 50), "new", float("inf")),
        *[(1, prose("long", 100_000), None, -1.0)] * 2,
    ]
    docs_df = table(
        spark,
        [
            *expected_rows,
            (2, prose("b", 2_000) + make_junk("b", 100_000), "", float("nan")),
        ],
        DOC_WITH_METADATA_SCHEMA,
    )
    filtered_df = drop_poor(docs_df, model)
    assert (
        filtered_df.columns == docs_df.columns
        and "Exchange" not in get_executed_plan(filtered_df)
    )
    assert collect_sorted_tuples(filtered_df, "doc_id", "text") == sorted(
        (row[:2] for row in expected_rows), key=repr
    )
    null_score, empty_score = scores(
        model,
        table(
            spark,
            [(1, None, None, None), (2, "", None, None)],
            DOC_WITH_METADATA_SCHEMA,
        ),
    )
    assert 0 <= null_score == empty_score <= 1


@pytest.mark.parametrize("labels, rate", [([], 0.1), ([(0, 1)], 0.55)])
def test_falls_back_to_base_rate_when_a_class_is_missing(spark, labels, rate):
    model = fit_quality_model(
        documents(spark, [(0, "text")] * len(labels)),
        table(spark, labels, LABEL_SCHEMA),
    )
    assert scores(model, documents(spark, enumerate(["text", None]))) == pytest.approx(
        [rate, rate]
    )
    assert drop_poor(documents(spark, []), model).count() == 0


def test_rejects_missing_metadata_column(spark):
    with pytest.raises(InputError, match="distinct columns"):
        fit_quality_model(
            documents(spark, []),
            table(spark, [], LABEL_SCHEMA),
            QualitySettings(metadata=["absent"]),
        )


def test_classifies_held_out_documents_accurately(spark):
    labels_df = spark.read.parquet(f"{data_dir('sf0.1')}/labels.parquet")
    rows = (
        quality_scores(spark, data_dir("sf0.1"))
        .join(labels_df, "doc_id", "left")
        .toPandas()
    )
    assert (
        len(rows) == 10_000
        and rows.score.between(0, 1).all()
        and (rows.predicted == (rows.score >= 0.5)).all()
    )
    assert list(rows.held_out) == [
        zlib.crc32(b"%d" % doc_id) % 3 == 1 for doc_id in rows.doc_id
    ]
    held_out = rows[rows.held_out & rows.quality.notna()]
    assert (
        roc_auc(held_out.score, held_out.quality) > 0.99
        and (held_out.predicted == held_out.quality).mean() > 0.98
    )


def test_attributions_are_linear_terms_plus_half_of_interactions_and_sum_to_logit(
    spark,
):
    texts = [
        None,
        "",
        "BUY!! BUY!! now",
        prose(1, 40),
        prose(1, 20) + "\n1. two\n1. two",
    ]
    rows = quality_features(
        pa.array(texts), pa.array([[]] * len(texts), pa.list_(pa.int64()))
    )
    known_features = np.unique(rows.columns)[::2]
    fm = FactorizationMachine(
        0.5, np.random.default_rng(0).normal(0, 0.1, (4, len(known_features)))
    )
    model = QualityModel(HashedMachine(known_features.astype(np.uint64), fm))
    docs_df = documents(spark, enumerate(texts))
    attributions = [
        attribution
        for _, attribution in sorted(
            docs_df.select("doc_id", model.explain(docs_df)).collect()
        )
    ]
    assert 1 / (1 + np.exp(-np.sum(attributions, axis=1))) == pytest.approx(
        scores(model, docs_df)
    )
    for i, actual in enumerate(attributions):
        row = rows.take(np.array([i]))
        features, values = (
            array[np.isin(row.columns, known_features)]
            for array in (row.columns, row.values)
        )
        terms = fm.parameters[:, np.searchsorted(known_features, features)] * values
        interactions = np.triu(terms[1:].T @ terms[1:], 1)
        contributions = (
            terms[0] + (interactions.sum(axis=0) + interactions.sum(axis=1)) / 2
        )
        stat_totals = [
            contributions[(features.astype(int) - 2**23) // 24 == stat_idx].sum()
            for stat_idx in range(13)
        ]
        assert list(actual) == pytest.approx(
            [0.5, contributions[features < 2**22].sum(), 0, *stat_totals]
        )
        assert list(actual.asDict())[3:] == list(reference_statistics(""))
