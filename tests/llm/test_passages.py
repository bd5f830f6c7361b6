"""Tests for repeated passage detection against a brute-force sliding-window reference."""

import random
from collections import defaultdict
from itertools import batched, combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from mainstay.llm import passage_variants
from mainstay.llm.arrays import lengths_to_offsets
from mainstay.llm.compact_windows import (
    band_signatures,
    compact_windows,
    window_jaccard,
)
from mainstay.llm.passages import (
    PassageSettings,
    remove_repeated_passages,
    find_repeated_passages,
)
from mainstay.llm.queries import shared_passages
from mainstay.llm.words import split_words
from mainstay.sources.storage import scratch_table
from tests.llm.support import (
    documents,
    prose,
    shingles,
    split,
    collect_sorted_tuples,
    words,
)
from tests.support import data_dir


def repeats(
    docs: list[tuple[int, str]], width: int, key_fn=tuple
) -> set[tuple[int, int]]:
    """Return (doc_id, position) for words in windows also in a lower-id document, matching exactly by default."""
    first_doc_by_hash, duplicates = {}, set()
    for doc_id, text in sorted(docs):
        tokens = split(text)
        for start in range(len(tokens) - width + 1):
            if (
                first_doc_by_hash.setdefault(
                    hash(key_fn(tokens[start : start + width])), doc_id
                )
                < doc_id
            ):
                duplicates.update((doc_id, pos) for pos in range(start, start + width))
    return duplicates


def signatures(window: list[str]) -> set[int]:
    return set(
        band_signatures(*split_words(pa.array([" ".join(window)])).shingles(5), 46, 4)[
            0
        ]
    )


def reference_near_duplicates(
    texts: list[list[str]],
) -> tuple[set[tuple[int, int]], set[tuple[int, int]]]:
    """Find word positions shared with a similar window at the same offset in an earlier text.

    Return all such positions, and the subset whose windows also share an LSH bucket.
    """
    duplicates, lsh_matches = set(), set()
    for start in range(len(texts[0]) - 49):
        windows = [
            [tuple(text[i : i + 5]) for i in range(start, start + 46)] for text in texts
        ]
        shingle_sets = list(map(set, windows))
        sigs = [signatures(text[start : start + 50]) for text in texts]
        for source_id, doc_id in combinations(range(len(texts)), 2):
            doc_shingles, source_shingles = (
                shingle_sets[doc_id],
                shingle_sets[source_id],
            )
            if (
                len(doc_shingles & source_shingles)
                / len(doc_shingles | source_shingles)
                >= 0.8
            ):
                shared = [
                    start + i
                    for i, shingle in enumerate(windows[doc_id])
                    if shingle in source_shingles
                ]
                span = {(doc_id, pos) for pos in range(shared[0], shared[-1] + 5)}
                duplicates |= span
                if sigs[doc_id] & sigs[source_id]:
                    lsh_matches |= span
    return duplicates, lsh_matches


def reported_duplicates(passages) -> set[tuple[int, int]]:
    return {
        (row.doc_id, pos)
        for row in passages
        if row.is_repeat
        for pos in range(row.start_word, row.end_word)
    }


@given(
    st.lists(st.integers(0, 700), max_size=4),
    st.integers(1, 40),
    st.sampled_from([1, 3, 2**32]),
)
@settings(deadline=None)
def test_compact_windows_return_argmin_once_per_window(lengths, width, cardinality):
    offsets = lengths_to_offsets(np.array(lengths, np.int64))
    hashes = (
        np.random.default_rng(0).integers(
            cardinality, size=offsets[-1], dtype=np.uint64
        )
        << 32
    )
    nodes = zip(*compact_windows(hashes, offsets, width))
    actual = [
        (start, center) for first, end, center in nodes for start in range(first, end)
    ]
    starts = [
        start
        for low, high in pairwise(offsets)
        for start in range(low, high - width + 1)
    ]
    assert actual == [
        (start, start + hashes[start : start + width].argmin()) for start in starts
    ]


@given(
    st.lists(st.tuples(st.integers(0, 6), st.integers(0, 6)), min_size=1, max_size=30),
    st.integers(1, 8),
)
def test_window_jaccard_matches_set_based_reference(pairs, width):
    left, right = np.array(pairs).T
    windows = [
        (set(left[start : start + width]), set(right[start : start + width]))
        for start in range(len(pairs))
    ]
    assert window_jaccard(left, right, width).tolist() == [
        len(a & b) / len(a | b) for a, b in windows
    ]


def test_finds_word_boundaries_of_exact_and_near_duplicate_passages(spark):
    passage = words("passage", 50)
    short = words("short", 40)
    longer = words("longer", 120)
    # These edits leave no run of 50 consecutive words intact.
    edited = [*longer[:45], "replaced", *longer[46:92], "inserted", *longer[92:]]
    cases = [
        (10, passage),
        (0, passage),
        (33, passage),
        (5, short),
        (7, short),
        (20, longer),
        (3, edited),
        (80, []),
    ]
    texts = [
        " ".join(words(n, offset) + shared + words(-n - 1, 25))
        for n, (offset, shared) in enumerate(cases)
    ]
    passages_df = find_repeated_passages(documents(spark, enumerate(texts)))
    assert collect_sorted_tuples(
        passages_df, "doc_id", "start_word", "end_word", "is_repeat", "source_id"
    ) == [
        (0, 10, 60, False, 0),
        (1, 0, 50, True, 0),
        (2, 33, 83, True, 0),
        (5, 20, 140, False, 5),
        (6, 3, 124, True, 5),
    ]


def test_finds_all_exact_duplicates_among_many_similar_documents(spark, as_if_huge):
    rng = random.Random(0)
    docs = [
        (i - 20, " ".join(rng.choices("aab", k=rng.randint(0, 60)))) for i in range(80)
    ]
    config = PassageSettings(
        min_words=14, shingle_words=5, similarity=1.0, bands=1, block_bytes=500
    )
    actual = reported_duplicates(
        find_repeated_passages(documents(spark, docs), config).collect()
    )
    assert (
        set()
        < repeats(docs, 14)
        <= actual
        <= repeats(docs, 14, lambda window: frozenset(shingles(window, 5)))
    )


def test_finds_transitive_near_duplicate_dissimilar_to_original(spark):
    texts = []
    for chain in range(30):
        original = words(f"chain{chain}", 50)
        edited = [*original[:15], "one", *original[16:]]
        texts += [original, edited, [*edited[:35], "two", *edited[36:]]]
    actual = find_repeated_passages(
        documents(spark, enumerate(map(" ".join, texts)))
    ).filter("is_repeat AND doc_id % 3 = 2")
    actual = collect_sorted_tuples(
        actual, "doc_id", "start_word", "end_word", "source_id"
    )
    # At this similarity, about 2% of isolated windows share no LSH signature and are missed.
    assert (
        set(actual) <= {(doc_id, 0, 50, doc_id - 1) for doc_id in range(2, 90, 3)}
        and len(actual) >= 28
    )


@pytest.mark.parametrize("sliced", [False, True])
def test_near_duplicate_chains_match_all_pairs_reference(spark, request, sliced):
    rng, texts = random.Random(0), []
    for chain in range(6):
        text = words(f"chain{chain}", 70)
        for step in range(30):
            texts.append(text := text.copy())
            text[rng.randrange(70)] = f"edit{step}"
    if sliced:
        request.getfixturevalue("as_if_huge")
    config = PassageSettings(slice_pieces=2) if sliced else PassageSettings()
    actual = reported_duplicates(
        find_repeated_passages(
            documents(spark, enumerate(map(" ".join, texts))), config
        ).collect()
    )
    duplicates, lsh_matches = reference_near_duplicates(texts)
    assert lsh_matches <= actual <= duplicates and len(lsh_matches) > 0.98 * len(
        duplicates
    )


@pytest.fixture
def buckets(monkeypatch) -> list:
    """Capture the bucket layout rows written at every step of a search."""
    captured_rows = []

    def spy_scratch_table(df, purpose):
        stored_df = scratch_table(df, purpose)
        if purpose == "buckets":
            captured_rows.extend(stored_df.collect())
        return stored_df

    monkeypatch.setattr(passage_variants, "scratch_table", spy_scratch_table)
    return captured_rows


def make_templated_texts(
    count: int, num_values: int, slots=(2, 14, 26, 38, 57)
) -> list[list[str]]:
    """Generate copies of a 60-word template, each with two slots filled from a pool of values."""
    rng = random.Random(2)
    texts = [words("form", 60) for _ in range(count)]
    for text in texts:
        for slot in rng.sample(slots, 2):
            text[slot] = f"value{rng.randrange(num_values)}"
    return texts


def test_splitting_hot_bucket_by_leaders_and_anchors_preserves_recall(spark, buckets):
    texts = make_templated_texts(150, 12)
    config = PassageSettings(leaders=6, slice_pieces=16)
    actual = reported_duplicates(
        find_repeated_passages(
            documents(spark, enumerate(map(" ".join, texts))), config
        ).collect()
    )
    duplicates, lsh_matches = reference_near_duplicates(texts)
    assert lsh_matches <= actual <= duplicates and len(lsh_matches) > 0.98 * len(
        duplicates
    )
    assert any(bucket.crowded for bucket in buckets) and any(
        bucket.exhaustive for bucket in buckets
    )


def test_hot_bucket_avoids_all_pairs_comparison(spark, buckets):
    docs_df = documents(
        spark, enumerate(map(" ".join, make_templated_texts(3_000, 400)))
    )

    def search(config: PassageSettings) -> tuple[set, int]:
        buckets.clear()
        duplicates = reported_duplicates(
            find_repeated_passages(docs_df, config).collect()
        )
        return duplicates, sum(bucket.n_seekers * bucket.met for bucket in buckets)

    (actual, pairs), (expected, all_pairs) = search(PassageSettings()), search(
        PassageSettings(leaders=10**6)
    )
    assert actual == expected and pairs < all_pairs / 10


def test_hot_bucket_members_list_only_probed_sub_buckets(spark, monkeypatch):
    sub_bucket_counts = []

    def spy_scratch_table(df, purpose):
        stored_df = scratch_table(df, purpose)
        if purpose == "crowds":
            sub_bucket_counts.extend(
                len(member.sub_buckets) for member in stored_df.collect()
            )
        return stored_df

    monkeypatch.setattr(passage_variants, "scratch_table", spy_scratch_table)
    config = PassageSettings(leaders=6)
    find_repeated_passages(
        documents(spark, enumerate(map(" ".join, make_templated_texts(150, 12)))),
        config,
    ).collect()
    assert sub_bucket_counts and np.mean(sub_bucket_counts) < config.width / 2


def test_leader_count_does_not_change_results_for_repetitive_texts(spark, buckets):
    rng = random.Random(3)
    phrases = [
        rng.choice("abcdef") + f" {rng.choice('abc')}" * rng.randrange(9)
        for _ in range(1_800)
    ]
    docs_df = documents(spark, enumerate(map(" ".join, batched(phrases, 9))))
    unsplit_result, split_result = (
        reported_duplicates(
            find_repeated_passages(
                docs_df, PassageSettings(20, 3, leaders=leaders)
            ).collect()
        )
        for leaders in (10**6, 4)
    )
    assert split_result == unsplit_result and any(bucket.crowded for bucket in buckets)


def test_finds_full_span_of_near_duplicate_longer_than_a_variant(spark):
    original = words("long", 3_000)
    edited = [f"one{i}" if i % 25 == 12 else word for i, word in enumerate(original)]
    edited_twice = [
        f"two{i}" if i % 100 == 50 else word for i, word in enumerate(edited)
    ]
    repeats_df = find_repeated_passages(
        documents(spark, enumerate(map(" ".join, [original, edited, edited_twice])))
    ).filter("is_repeat")
    assert collect_sorted_tuples(
        repeats_df, "doc_id", "start_word", "end_word", "source_id"
    ) == [(2, 0, 3_000, 1)]


def test_insertions_and_deletions_match_all_offsets_reference(spark):
    rng, texts, expected = random.Random(1), [], set()
    for chain in range(8):
        text, prior_windows = words(f"chain{chain}", 150), []
        for step in range(5):
            ngrams = [tuple(text[i : i + 5]) for i in range(len(text) - 4)]
            windows = [
                set(ngrams[start : start + 46]) for start in range(len(text) - 49)
            ]
            for start, window in enumerate(windows):
                for prior_window in prior_windows:
                    if 9 * len(window & prior_window) >= 4 * (
                        len(window) + len(prior_window)
                    ):
                        shared = [
                            i
                            for i in range(start, start + 46)
                            if ngrams[i] in prior_window
                        ]
                        expected.update(
                            (len(texts), pos)
                            for pos in range(shared[0], shared[-1] + 5)
                        )
            texts.append(" ".join(text))
            prior_windows += windows
            for edit in range(3):
                i = rng.randrange(len(text))
                text[i : i + 1] = rng.choice([[], [text[i], f"new{step}x{edit}"]])
    actual = reported_duplicates(
        find_repeated_passages(documents(spark, enumerate(texts))).collect()
    )
    assert actual <= expected and len(actual) >= 0.99 * len(expected)


def test_removes_repeated_passages_and_preserves_other_text(spark):
    passage = prose("passage", 60)
    repetitive = "la " * 20_000
    unchanged = [
        (1, f"First {passage}"),
        (3, None),
        (4, ""),
        (None, passage),
        (5, f"{prose(5, 70)} " * 2),
        (6, repetitive),
    ]
    changed = {
        (2, f"  Before\n{passage.upper()}\tafter"): "  Before\nafter",
        (2, passage): "",
        (7, f"😀 {repetitive}"): "😀 ",
    }
    docs_df = documents(spark, [*unchanged, *changed] * 2)
    cleaned_df = remove_repeated_passages(docs_df)
    expected = unchanged + [
        (doc_id, cleaned_text) for (doc_id, _), cleaned_text in changed.items()
    ]
    assert cleaned_df.columns == docs_df.columns and collect_sorted_tuples(
        cleaned_df, "doc_id", "text"
    ) == sorted(expected * 2, key=repr)


def test_empty_input_returns_no_passages(spark):
    assert find_repeated_passages(documents(spark, [])).count() == 0


def test_corpus_query_flags_all_exact_duplicates_and_no_unique_passages(spark):
    docs = collect_sorted_tuples(
        spark.read.parquet(f"{data_dir('odd')}/documents.parquet"), "doc_id", "text"
    )
    passages = shared_passages(spark, data_dir("odd")).collect()
    assert repeats(docs, 50) <= reported_duplicates(passages)
    doc_ids_by_shingle = defaultdict(set)
    tokens_by_doc = {doc_id: split(text) for doc_id, text in docs}
    for doc_id, tokens in tokens_by_doc.items():
        for shingle in shingles(tokens, 5):
            doc_ids_by_shingle[shingle].add(doc_id)
    for row in passages:
        passage = tokens_by_doc[row.doc_id][row.start_word : row.end_word]
        is_shared = [
            len(doc_ids_by_shingle[shingle]) > 1 for shingle in shingles(passage, 5)
        ]
        assert np.mean(is_shared) > 0.8
