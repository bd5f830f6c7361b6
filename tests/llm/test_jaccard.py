"""Tests for the Jaccard similarity join against brute-force pairwise comparison."""

import random
from collections import Counter
from itertools import combinations

import pytest

from mainstay.llm import jaccard
from mainstay.llm.jaccard import (
    JoinSettings,
    drop_near_duplicates,
    jaccard_components,
    jaccard_join,
    choose_size_boundary,
)
from mainstay.llm.queries import near_duplicate_groups
from mainstay.operators.frames import literal_table
from tests.llm.support import (
    documents,
    replace_random_words,
    jaccard_groups,
    prose,
    shingles,
    split,
    collect_sorted_tuples,
    words,
)
from tests.support import data_dir


def make_near_duplicate_texts() -> list[str | None]:
    """Generate clusters, overlapping chains and short texts with similarities above and below typical thresholds."""
    rng = random.Random(0)
    base = words("base", 150)
    passage = words("passage", 80)
    long_doc = words("long", 400)
    texts = [replace_random_words(base, i, i % 7) for i in range(90)]
    texts += [passage + words(i, i) for i in range(40)]
    texts += [
        long_doc[start : start + rng.randint(50, 70)] for start in range(0, 330, 2)
    ]
    texts += [rng.choices("ab", k=rng.randint(0, 14)) for _ in range(120)]
    texts += [rng.choices("abcdefghijkl", k=rng.randint(1, 14)) for _ in range(60)]
    rng.shuffle(texts)
    return [*map(" ".join, texts), None, None, "", "É x", "é X", " é\tx\n", "é\xa0x"]


@pytest.mark.parametrize(
    ("width", "percent", "largest_light_set"),
    [(3, 90, None), (5, 80, 0), (5, 80, 1_000), (1, 75, 6), (4, 50, 30)],
)
def test_components_are_exact_regardless_of_size_boundary(
    spark, width, percent, largest_light_set
):
    texts = make_near_duplicate_texts()
    settings = JoinSettings(
        width, percent / 100, largest_light_set, slice_entries=16, block_bytes=10_000
    )
    actual = (
        jaccard_components(documents(spark, enumerate(texts)), settings)
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.n_shingles, row.component_id) for row in actual] == jaccard_groups(
        texts, width, percent
    )
    assert all(row.kept == (row.doc_id == row.component_id) for row in actual)


@pytest.mark.parametrize(
    ("width", "percent", "largest_light_set"), [(5, 80, None), (1, 75, 6)]
)
def test_join_returns_and_counts_all_links(spark, width, percent, largest_light_set):
    texts = make_near_duplicate_texts()
    shingle_sets = [frozenset(shingles(split(text), width)) for text in texts]
    similar_pairs = {
        (i, j): len(left & right) / len(left | right)
        for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2)
        if left and 100 * len(left & right) >= percent * len(left | right)
    }
    class_ids = [
        shingle_sets.index(shingle_set) if shingle_set else doc_id
        for doc_id, shingle_set in enumerate(shingle_sets)
    ]
    degrees = Counter(doc_id for pair in similar_pairs for doc_id in pair)
    settings = JoinSettings(
        width, percent / 100, largest_light_set, slice_entries=16, block_bytes=10_000
    )
    members, links = jaccard_join(documents(spark, enumerate(texts)), settings)
    expected_members = [
        (doc_id, class_id, degrees[doc_id]) for doc_id, class_id in enumerate(class_ids)
    ]
    assert collect_sorted_tuples(members, "doc_id", "class_id", "n_links") == sorted(
        expected_members, key=repr
    )
    expected_links = [
        (i, j, similarity)
        for (i, j), similarity in similar_pairs.items()
        if (class_ids[i], class_ids[j]) == (i, j)
    ]
    assert collect_sorted_tuples(links, "class_id", "other_id", "similarity") == sorted(
        expected_links, key=repr
    )


def test_link_counts_include_duplicate_and_null_ids_but_exclude_empty_texts(
    spark, as_if_huge
):
    rows = [
        (1, "a b c d e"),
        (None, "a b c d e"),
        (1, "a b c d"),
        (2, "x"),
        (2, "x"),
        (3, None),
        (3, None),
        (4, ""),
    ]
    members, links = jaccard_join(documents(spark, rows), JoinSettings(1, 0.8))
    expected = [
        (1, 1, 2),
        (None, 1, 2),
        (1, 1, 2),
        (2, 2, 1),
        (2, 2, 1),
        (3, 3, 0),
        (3, 3, 0),
        (4, 4, 0),
    ]
    assert collect_sorted_tuples(members, "doc_id", "class_id", "n_links") == sorted(
        expected, key=repr
    )
    assert collect_sorted_tuples(
        links.filter("class_hash <> other_hash"), "class_id", "other_id", "similarity"
    ) == [(1, 1, 0.8)]


def test_components_use_inclusive_threshold_and_handle_edge_case_rows(
    spark, as_if_huge
):
    short_doc = words("ten", 10)
    long_doc = words("long", 60_000)
    rows = [
        (1, " ".join(short_doc)),
        (2, " ".join(short_doc[:9])),
        (3, " ".join(short_doc[2:])),
        (None, " ".join(short_doc)),
    ]
    rows += [
        (4, " ".join(long_doc)),
        (-4, " ".join(replace_random_words(long_doc, 0, 50))),
    ]
    rows += [(5, "same"), (5, "same"), (5, "else"), (None, None)]
    result_df = jaccard_components(documents(spark, rows), JoinSettings(1, 0.9))
    expected = [
        (1, 1, True),
        (2, 1, False),
        (3, 3, True),
        (None, 1, False),
        (4, -4, False),
        (-4, -4, True),
    ]
    expected += [(5, 5, True), (5, 5, False), (5, 5, True), (None, None, True)]
    assert collect_sorted_tuples(result_df, "doc_id", "component_id", "kept") == sorted(
        expected, key=repr
    )


@pytest.mark.parametrize(
    "edits", [range(0, 6), range(3, 6)], ids=["near copies", "almost near copies"]
)
def test_large_cluster_needs_few_pair_verifications_per_document(
    spark, monkeypatch, edits
):
    base = words("base", 200)
    boilerplate = words("boilerplate", 100)
    texts = [
        base + boilerplate,
        *(replace_random_words(base, i, edits[i % len(edits)]) for i in range(500)),
    ]
    texts = [
        " ".join(tokens)
        for tokens in texts + [boilerplate + words(-i, 40) for i in range(1, 600)]
    ]
    pair_counts = []
    original_verify = jaccard._verified

    def verify_spy(pairs, *args):
        pair_counts.append(pairs.count())
        return original_verify(pairs, *args)

    monkeypatch.setattr(jaccard, "_verified", verify_spy)
    actual = (
        jaccard_components(documents(spark, enumerate(texts)), JoinSettings(3, 0.9))
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.n_shingles, row.component_id) for row in actual] == jaccard_groups(
        texts, 3, 90
    )
    assert sum(pair_counts) < 1_500


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    text = prose(1, 200)
    expected = [
        (1, text),
        (3, prose(2, 200)),
        (3, prose(3, 200)),
        (4, None),
        (5, None),
        (None, prose(4, 9)),
    ]
    docs = documents(
        spark,
        [
            *expected,
            (1, text),
            (2, text.upper()),
            (9, text + " more"),
            (None, text),
            (4, None),
        ],
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns and collect_sorted_tuples(
        deduped_df, "doc_id", "text"
    ) == sorted(expected, key=repr)


def test_long_inverted_lists_increase_size_boundary(spark):
    def get_boundary(list_entries: float) -> int:
        rows = [
            (size, list(range(size // 5 + 2)), list_entries)
            for size in (4, 12, 30, 500)
        ]
        classes = literal_table(
            spark, rows, "size long, prefix array<long>, list_entries double"
        )
        return choose_size_boundary(classes, JoinSettings())

    assert [get_boundary(entries) for entries in (4.0, 500.0, 1e9)] == [4, 12, 30]


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).count() == 0
    assert [df.count() for df in jaccard_join(documents(spark, []))] == [0, 0]


def test_corpus_groups_match_brute_force(spark):
    docs = (
        spark.read.parquet(f"{data_dir('odd')}/documents.parquet")
        .orderBy("doc_id")
        .collect()
    )
    expected = [
        (size, docs[root].doc_id)
        for size, root in jaccard_groups([doc.text for doc in docs], 3, 90)
    ]
    actual = near_duplicate_groups(spark, data_dir("odd")).orderBy("doc_id").collect()
    assert [(row.n_shingles, row.component_id) for row in actual] == expected
