"""Tests for the toxicity and language classifiers on held-out rows. The insults and groups are fictional."""

import random
import re
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from mainstay.errors import InputError
from mainstay.llm.arrays import lengths_to_offsets
from mainstay.llm.classifiers import HashedMachine
from mainstay.llm.factorization import FactorizationMachine, SparseRows
from mainstay.llm.language import (
    LanguageModel,
    LanguageSettings,
    fit_language_classifier,
    ngram_presence,
    split_into_segments,
)
from mainstay.llm.queries import language_predictions, toxicity_scores
from mainstay.llm.toxicity import (
    ToxicityModel,
    ToxicitySettings,
    drop_toxic,
    fit_toxicity_model,
    build_toxicity_examples,
)
from mainstay.llm.words import split_words
from tests.llm.support import (
    documents,
    reference_pairwise_probability,
    prose,
    table,
    collect_sorted_tuples,
    words,
)
from tests.support import data_dir, roc_auc

LABEL_SCHEMA = "doc_id long, toxic int"
SYLLABLES = {
    "aa": "ka ti mo ru se",
    "bb": "str öch ung pfa eit",
    "ru": "ка ти мо ру се",
}


def scored(spark, model, texts) -> np.ndarray:
    scores_df = documents(spark, enumerate(texts)).select(
        "doc_id", model.score(F.col("text"))
    )
    return np.array([score for _, score in sorted(scores_df.collect())])


def generate_text(lang: str, seed: int, count: int = 12) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang].split(), k=3)) for _ in range(count)
    )


def test_factorization_machine_matches_reference_probabilities_and_numerical_gradients():
    rng = np.random.default_rng(0)
    fm = FactorizationMachine(0.3, rng.normal(size=(3, 5)))
    labels = rng.integers(2, size=9)
    dense = (
        rng.integers(2, size=(9, 5))
        * rng.random((9, 5))
        * (np.arange(9) % 4 > 0)[:, None]
    )
    rows = SparseRows(
        lengths_to_offsets(np.count_nonzero(dense, axis=1)),
        np.nonzero(dense)[1],
        dense[dense > 0],
    )
    assert fm.probabilities(rows) == pytest.approx(
        [reference_pairwise_probability(fm, dict(enumerate(row))) for row in dense]
    )

    def finite_difference(bias_step: float, param_steps: np.ndarray | float) -> float:
        perturbed = FactorizationMachine(
            fm.bias + 1e-7 * bias_step, fm.parameters + 1e-7 * param_steps
        )
        loss, perturbed_loss = (
            -np.log(np.abs(1 - labels - model.probabilities(rows))).sum()
            for model in (fm, perturbed)
        )
        return (perturbed_loss - loss) / 1e-7

    bias_grad, param_grad = fm.gradients(rows, labels)
    assert finite_difference(1, 0) == pytest.approx(bias_grad, abs=1e-5)
    assert [
        finite_difference(0, step) for step in np.eye(15).reshape(15, 3, 5)
    ] == pytest.approx(param_grad.ravel(), abs=1e-5)


def test_toxicity_scores_match_reference_implementation(spark):
    def reference_terms(text: str | None) -> set[int]:
        lowered = (text or "").lower().encode()
        tokens = re.findall(rb"[a-z0-9\x80-\xff]+", lowered)
        punctuation = re.findall(rb"[^a-z0-9\x80-\xff\s]+", lowered)
        term_groups = (tokens + punctuation, [word[:5] for word in tokens])
        token_hashes, stem_hashes = (
            split_words(pa.array(group, "binary")).hashes() >> 16
            for group in term_groups
        )
        return {
            *token_hashes.tolist(),
            *stem_hashes.tolist(),
            *(stem ^ 1 for stem, n in Counter(stem_hashes.tolist()).items() if n > 1),
        }

    texts = [
        None,
        "",
        "Snarky SNARKS, snark!!",
        "g**m élves " + prose(1, 30),
        prose(1, 20) + " unknown",
    ]
    vocabulary = sorted(set().union(*map(reference_terms, texts[:-1])))
    fm = FactorizationMachine(
        -1.0, np.random.default_rng(1).normal(0, 0.1, (4, len(vocabulary)))
    )
    rows = (
        {
            vocabulary.index(term): 1
            for term in reference_terms(text)
            if term in vocabulary
        }
        for text in texts
    )
    model = ToxicityModel(HashedMachine(np.array(vocabulary, np.uint64), fm))
    assert scored(spark, model, texts) == pytest.approx(
        [reference_pairwise_probability(fm, row) for row in rows]
    )


def test_training_examples_drop_exact_duplicates_but_keep_texts_with_shared_footer(
    spark,
):
    texts = [
        prose(i, 5) + " snark " * (i % 5 == 0) + " " + prose("footer", 200)
        for i in range(1_100)
    ]
    docs = documents(spark, [*enumerate(texts[:1_000] + texts[:500]), (0, texts[0])])
    labels = table(spark, [(i, int(i % 5 == 0)) for i in range(1_500)], LABEL_SCHEMA)
    assert len(build_toxicity_examples(docs, labels)) == 1_000
    assert (
        list(scored(spark, fit_toxicity_model(docs, labels), texts[1_000:]) >= 0.5)
        == [True, *[False] * 4] * 20
    )


def test_sample_respects_row_and_byte_limits_regardless_of_partitioning(spark):
    docs = documents(spark, ((i, prose(i, 50)) for i in range(200)))
    labels = table(spark, [(i, i % 2) for i in range(200)], LABEL_SCHEMA)
    assert (
        len(build_toxicity_examples(docs, labels, ToxicitySettings(max_examples=30)))
        == 30
    )
    settings = ToxicitySettings(max_sample_bytes=9_000)
    first, second = (
        build_toxicity_examples(df, labels, settings)
        for df in (docs, docs.repartition(7))
    )
    sizes = list(map(len, first["terms"].to_pylist()))
    assert first.equals(second) and sum(sizes[:-1]) < 9_000 <= sum(sizes)


def test_learns_term_interactions_that_linear_model_cannot(spark):
    rng = random.Random(0)
    filler = words("filler", 60)
    # Each word is a slur for one group and harmless with the other, so no single word predicts the label.
    pairs = [(rng.randrange(2), rng.randrange(2)) for _ in range(900)]
    texts = [
        " ".join([("snark", "grum")[a], *rng.sample(filler, 12), ("elves", "orcs")[b]])
        for a, b in pairs
    ]
    toxic = np.array([a == b for a, b in pairs])
    docs = documents(spark, enumerate(texts))
    labels = table(spark, enumerate(map(int, toxic[:600])), LABEL_SCHEMA)

    def accuracy(rank: int) -> float:
        model = fit_toxicity_model(docs, labels, ToxicitySettings(rank=rank))
        return np.mean((scored(spark, model, texts[600:]) >= 0.5) == toxic[600:])

    assert accuracy(8) > 0.97 and accuracy(0) < 0.8


def test_learns_rare_term_interactions_among_more_frequent_terms(spark):
    rng = random.Random(0)
    filler = words("filler", 3_000)
    texts = []
    toxic = []
    # The slurs and groups are fictional. Each appears in 2% of the examples, and each filler word in 3%.
    for i in range(6_000):
        a, b = rng.randrange(2), rng.randrange(2)
        has_pair = i % 25 == 0 or i >= 5_700
        signal_terms = (
            [("snark", "grum")[a], ("elves", "orcs")[b]]
            if has_pair
            else ["blarg"] * (a == b)
        )
        texts.append(" ".join(signal_terms + rng.sample(filler, 90)))
        toxic.append(int(a == b))
    model = fit_toxicity_model(
        documents(spark, enumerate(texts)),
        table(spark, enumerate(toxic[:5_700]), LABEL_SCHEMA),
    )
    *predictions, long_text_flagged = (
        scored(spark, model, [*texts[5_700:], prose("long", 100_000)]) >= 0.5
    )
    assert (
        np.mean(np.equal(predictions, toxic[5_700:])) > 0.97 and not long_text_flagged
    )


def test_drop_toxic_detects_single_insult_in_long_text_and_keeps_edge_case_rows(spark):
    texts = [prose(i, 30) + " snark" * (i % 5 == 0) for i in range(300)]
    labels = [(i, int(i % 5 == 0)) for i in range(300)]
    labels += [(0, 0), (1, None), (None, 1), (999, 1), (300, 0)]
    model = fit_toxicity_model(
        documents(spark, enumerate([*texts, None])), table(spark, labels, LABEL_SCHEMA)
    )
    expected = [
        (1, None),
        (2, ""),
        (None, "harmless"),
        (3, prose("long", 100_000)),
        (2, ""),
    ]
    docs = documents(
        spark,
        [*expected, (4, prose("long", 100_000) + " “SNARK!”"), (2, "you snarky one")],
    )
    filtered_df = drop_toxic(docs, model)
    assert filtered_df.columns == docs.columns and collect_sorted_tuples(
        filtered_df, "doc_id", "text"
    ) == sorted(expected, key=repr)


@pytest.mark.parametrize("labels", [[], [(0, 0)]])
def test_predicts_non_toxic_without_toxic_training_examples(spark, labels):
    model = fit_toxicity_model(
        documents(spark, [(0, "text")] * len(labels)),
        table(spark, labels, LABEL_SCHEMA),
    )
    assert (
        scored(spark, model, ["text", None]).max() <= 0.11
        and drop_toxic(documents(spark, []), model).count() == 0
    )


def test_detects_held_out_toxic_documents(spark):
    labels = spark.read.parquet(f"{data_dir('sf0.1')}/labels.parquet")
    rows = (
        toxicity_scores(spark, data_dir("sf0.1"))
        .join(labels, "doc_id", "left")
        .toPandas()
    )
    assert (
        len(rows) == 10_000
        and rows.score.between(0, 1).all()
        and (rows.predicted == (rows.score >= 0.5)).all()
    )
    assert list(rows.held_out) == [
        zlib.crc32(b"%d" % doc_id) % 5 == 0 for doc_id in rows.doc_id
    ]
    holdout = rows[rows.held_out & rows.toxic.notna()]
    assert roc_auc(holdout.score, holdout.toxic) > 0.99
    assert (
        holdout.predicted[holdout.toxic == 1].mean() > 0.9
        and holdout.predicted[holdout.toxic == 0].mean() < 0.01
    )


def test_hashed_kernel_approximates_exact_kernel_and_ignores_adjacent_texts():
    texts = [prose(1, 40), prose(2, 60), generate_text("bb", 3, 40)]
    ngrams = [
        {
            text.encode()[pos : pos + n]
            for n in range(1, 5)
            for pos in range(len(text.encode()))
        }
        for text in texts
    ]
    presence = ngram_presence(pa.array(texts))
    for i, j in combinations(range(3), 2):
        exact = len(ngrams[i] & ngrams[j]) / np.sqrt(len(ngrams[i]) * len(ngrams[j]))
        hashed = (presence[i] & presence[j]).sum() / np.sqrt(
            presence[i].sum() * presence[j].sum()
        )
        assert hashed == pytest.approx(exact, abs=0.03)
    assert np.array_equal(ngram_presence(pa.array(texts[::-1])), presence[::-1])


def test_identifies_languages_and_marks_texts_without_letters_undetermined(spark):
    rows = [
        (lang, generate_text(lang, seed)) for lang in SYLLABLES for seed in range(40)
    ]
    rows += [("aa", generate_text("aa", 0))] * 500 + [
        (None, generate_text("bb", 1)),
        ("zz", None),
        ("zz", "12 34"),
    ]
    settings = LanguageSettings(max_examples=60, landmarks=12)
    model = fit_language_classifier(
        table(spark, rows, "lang string, text string"), settings
    )
    expected = {generate_text(lang, 99).upper(): lang for lang in SYLLABLES} | {
        generate_text("bb", 98, 50_000): "bb"
    }
    expected |= dict.fromkeys([None, "", "12 + 😀"], "und")
    actual = (
        documents(spark, enumerate(expected))
        .select("text", model.predict(F.col("text")))
        .collect()
    )
    assert {
        text: pred.lang for text, pred in actual
    } == expected and model.languages == sorted(SYLLABLES)
    assert all(
        pred.score == 0 if pred.lang == "und" else 0.5 < pred.score <= 1
        for _, pred in actual
    )


def test_scores_match_exact_kernel_ridge_regression_when_all_examples_are_landmarks(
    spark,
):
    train_rows = [
        (lang, generate_text(lang, seed)) for lang in SYLLABLES for seed in range(6)
    ]
    test_texts = [generate_text(lang, 50) for lang in SYLLABLES]
    settings = LanguageSettings(landmarks=len(train_rows))
    model = fit_language_classifier(
        table(spark, train_rows, "lang string, text string"), settings
    )
    presence = (
        ngram_presence(pa.array([text for _, text in train_rows] + test_texts)) * 1.0
    )
    unit_vectors = presence / np.linalg.norm(presence, axis=1, keepdims=True)
    kernel = unit_vectors @ unit_vectors[: len(train_rows)].T
    targets = np.equal.outer([lang for lang, _ in train_rows], model.languages)
    exact = kernel[len(train_rows) :] @ np.linalg.solve(
        kernel[: len(train_rows)] + settings.ridge * np.eye(len(train_rows)), targets
    )
    actual = (
        documents(spark, enumerate(test_texts))
        .select("doc_id", model.predict(F.col("text")))
        .collect()
    )
    assert [pred.score for _, pred in sorted(actual)] == pytest.approx(
        exact.max(axis=1).clip(0, 1), abs=1e-3
    )


def test_ties_resolve_to_first_language_and_malformed_models_are_rejected(spark):
    tied_model = LanguageModel(["aa", "bb"], np.ones((1 << 15, 2)))
    assert (
        documents(spark, [(1, "text")])
        .select(tied_model.predict(F.col("text")))
        .first()[0]
        .lang
        == "aa"
    )
    with pytest.raises(InputError, match="weights"):
        LanguageModel.from_table(
            table(spark, [("aa", [1.0])], "lang string, weights array<double>")
        )
    with pytest.raises(InputError, match="without a term"):
        ToxicityModel.from_table(
            table(
                spark, [(1, 1.0, [])], "term long, weight double, factors array<double>"
            )
        )


def test_segments_are_evenly_sized_and_concatenate_to_original_text():
    texts = ["", "a" + "語😀é" * 30_000, None, "short", "x" * 16_385, ""]
    segments, counts = split_into_segments(pa.array(texts))
    joined = [
        "".join(group)
        for group in np.split(
            np.array(segments.to_pylist(), object), np.cumsum(counts)[:-1]
        )
    ]
    assert joined == [text or "" for text in texts] and counts.tolist() == [
        1,
        17,
        1,
        1,
        2,
        1,
    ]
    assert np.ptp([len(segment.encode()) for segment in segments.to_pylist()[1:18]]) < 8


def test_language_score_does_not_degrade_on_very_long_text(spark):
    model = fit_language_classifier(
        spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet")
    )
    english_df = spark.read.parquet(f"{data_dir('sf0.1')}/documents.parquet").where(
        "lang = 'en' AND text IS NOT NULL"
    )
    long_text = "\n".join(
        text for _, text in collect_sorted_tuples(english_df, "doc_id", "text")
    )
    actual = (
        documents(spark, [(0, long_text[:10_000]), (1, long_text)])
        .select("doc_id", model.predict(F.col("text")))
        .collect()
    )
    short_pred, long_pred = (pred for _, pred in sorted(actual))
    assert (
        len(long_text) > 2_000_000
        and short_pred.lang == long_pred.lang == "en"
        and long_pred.score > max(short_pred.score - 0.05, 0.9)
    )


def test_language_is_undetermined_without_training_examples(spark):
    model = fit_language_classifier(table(spark, [], "lang string, text string"))
    assert tuple(
        documents(spark, [(1, "text")]).select(model.predict(F.col("text"))).first()[0]
    ) == ("und", 0)


def test_predicts_language_of_held_out_documents(spark):
    docs = spark.read.parquet(f"{data_dir('odd')}/documents.parquet")
    rows = language_predictions(spark, data_dir("odd")).join(docs, "doc_id").toPandas()
    assert (
        len(rows) == docs.count()
        and ((rows.lang_pred == "und") == rows.text.isna()).all()
    )
    assert list(rows.held_out) == [
        zlib.crc32(b"%d" % doc_id) % 4 == 2 for doc_id in rows.doc_id
    ]
    holdout = rows[rows.held_out].dropna(subset=["lang", "text"])
    assert (holdout.lang_pred == holdout.lang).mean() > 0.98
