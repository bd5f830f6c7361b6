"""Tests for nearest-neighbour search and embedding deduplication against brute-force pairwise comparison."""

import numpy as np
import pytest

from mainstay.llm.cross_polytope import (
    first_shared_bucket,
    hadamard_transform,
    probe_buckets,
)
from mainstay.llm.embedding_dedup import EmbeddingDedupSettings, embedding_components
from mainstay.llm.neighbours import QuantisedBlock, IndexSettings, build_index
from mainstay.llm.queries import embedding_duplicates, nearest_neighbours
from mainstay.llm.vectors import normalize_vectors
from tests.llm.support import components, table, collect_sorted_tuples
from tests.support import data_dir

SCHEMA = "vec_id long, embedding array<double>, label int"
INVALID_EMBEDDINGS = [
    None,
    [],
    [0.0, -0.0],
    [1.0, None],
    [1.0, float("nan")],
    [1.0, float("-inf")],
]


def embeddings(spark, vectors: np.ndarray, labels=None):
    labels = [0] * len(vectors) if labels is None else labels.tolist()
    return table(spark, zip(range(len(vectors)), vectors.tolist(), labels), SCHEMA)


def recall(results, vectors: dict[int, np.ndarray], k: int = 20) -> float:
    """Return recall@k for query IDs divisible by 20, asserting that their scores and ranks are correct."""
    hits = 0
    query_ids = [query_id for query_id in vectors if query_id % 20 == 0]
    for query_id in query_ids:
        scores = {
            vec_id: vectors[query_id] @ vector
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        }
        matches = sorted(
            (row for row in results if row.query_id == query_id),
            key=lambda row: (-row.score, row.vec_id),
        )
        assert [row.rank for row in matches] == list(range(1, k + 1))
        assert [row.score for row in matches] == pytest.approx(
            [scores[row.vec_id] for row in matches], rel=1e-12
        )
        hits += len(
            {row.vec_id for row in matches}
            & set(sorted(scores, key=lambda vec_id: (-scores[vec_id], vec_id))[:k])
        )
    return hits / (k * len(query_ids))


def test_search_recall_with_multiple_blocks_varied_norms_and_near_duplicates(spark):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(3_000, 48)) * rng.lognormal(0, 0.5, (3_000, 1)) + 0.5
    vectors[::3] = vectors[0] + rng.normal(0, 1e-3, (1_000, 48))
    df = embeddings(spark, vectors)
    index = build_index(df, IndexSettings(block_values=40_000))
    results = index.search(
        df.filter("vec_id % 20 = 0"), query_block_values=3_000
    ).collect()
    assert index.block_count == 4 and recall(results, dict(enumerate(vectors))) > 0.99


def test_estimates_are_unbiased_and_upper_bounds_prune_most_vectors(spark):
    vectors = normalize_vectors(np.random.default_rng(1).normal(size=(8_000, 64)))[0]
    index = build_index(embeddings(spark, vectors))
    estimates, bounds = QuantisedBlock(
        index.settings, index.blocks.first().asDict()
    ).estimates(vectors[:50])
    exact = vectors[:50] @ vectors.T
    assert abs(np.mean(estimates - exact)) < 1e-3 and np.mean(exact <= bounds) > 0.99
    assert np.mean(bounds >= np.sort(exact, axis=1)[:, [-21]]) < 0.1


def test_byte_lookup_tables_match_decoded_inner_products_without_original_vectors(
    spark,
):
    vectors = np.random.default_rng(4).normal(size=(1_500, 20))
    index = build_index(embeddings(spark, vectors))
    block = QuantisedBlock(
        index.settings, index.blocks.drop("vectors").first().asDict()
    )
    decoded = (
        np.unpackbits(block.codes, axis=1) * 2.0 - 1
    ) @ block.rotation.T * block.scales[:, None] + block.centre
    np.testing.assert_allclose(
        block.estimates(vectors[:7])[0], vectors[:7] @ decoded.T, atol=1e-4
    )
    assert block.codes.nbytes == len(vectors) * index.settings.min_code_bits // 8


def test_search_handles_ties_few_candidates_and_invalid_vectors(spark):
    vectors = [
        [1.0, 0.0],
        [2.0, 5.0],
        [2.0, -5.0],
        [-3.0, 0.0],
        [1.0, 1.0, 1.0],
        *INVALID_EMBEDDINGS,
    ]
    rows = [(vec_id, vector, 0) for vec_id, vector in enumerate(vectors)]
    df = table(spark, [*rows, rows[0], rows[1], (None, [9.0, 9.0], 0)], SCHEMA)
    result_df = build_index(df).search(df.filter("vec_id NOT IN (1, 2, 3)"))
    assert collect_sorted_tuples(result_df) == [
        (0, 1, 1, 2.0),
        (0, 2, 2, 2.0),
        (0, 3, 3, -3.0),
    ]
    identical_df = embeddings(spark, np.ones((200, 4)))
    assert build_index(identical_df).search(df).count() == 0
    assert collect_sorted_tuples(
        build_index(identical_df).search(identical_df.filter("vec_id = 1"), 3), "vec_id"
    ) == [(0,), (2,), (3,)]


def test_fast_transform_matches_hadamard_matrix():
    matrix = (
        np.array(
            [
                [(-1) ** (row & column).bit_count() for column in range(16)]
                for row in range(16)
            ]
        )
        / 4
    )
    np.testing.assert_allclose(hadamard_transform(np.eye(16)), matrix)


def test_pairs_at_threshold_share_lsh_bucket_and_unrelated_pairs_do_not():
    rng = np.random.default_rng(2)
    count = 5_000
    defaults = EmbeddingDedupSettings()
    base = normalize_vectors(rng.normal(size=(count, 64)))[0]
    orthogonal = rng.normal(size=(count, 64))
    orthogonal = normalize_vectors(
        orthogonal - base * (base * orthogonal).sum(axis=1, keepdims=True)
    )[0]
    unit_vectors = np.vstack([base, 0.98 * base + np.sqrt(1 - 0.98**2) * orthogonal])
    base_indices = np.arange(count)

    def collision_rate(probes: int, other_indices: np.ndarray) -> float:
        buckets = probe_buckets(
            unit_vectors,
            np.zeros(2 * count, np.int64),
            defaults.tables,
            defaults.functions,
            probes,
            defaults.seed,
        )
        return np.mean(first_shared_bucket(buckets, base_indices, other_indices) != 0)

    assert (
        collision_rate(1, base_indices + count) < 0.99
        and collision_rate(defaults.probes, base_indices + count) > 0.999
    )
    assert collision_rate(defaults.probes, base_indices + 1) == 0


def test_links_and_components_match_brute_force(spark, as_if_huge):
    rng = np.random.default_rng(3)
    cluster = rng.normal(size=40) + rng.normal(size=(300, 40)) * rng.uniform(
        0.02, 0.2, (300, 1)
    )
    chain = rng.normal(size=40) + np.cumsum(rng.normal(0, 0.12, (60, 40)), axis=0)
    vectors = rng.permutation(
        np.vstack(
            [cluster, chain, cluster[:40], 7 * cluster[:9], rng.normal(size=(400, 40))]
        )
    )
    labels = (rng.random(len(vectors)) < 0.15) * 1
    unit_vectors = normalize_vectors(vectors)[0]
    adjacency = (
        (unit_vectors @ unit_vectors.T >= 0.98)
        & (labels[:, None] == labels)
        & ~np.eye(len(unit_vectors), dtype=bool)
    )
    settings = EmbeddingDedupSettings(tables=12, part_vectors=50)
    actual = (
        embedding_components(embeddings(spark, vectors, labels), "label", settings)
        .orderBy("vec_id")
        .collect()
    )
    assert [row.n_links for row in actual] == adjacency.sum(axis=1).tolist()
    assert [row.component_id for row in actual] == components(
        len(unit_vectors), np.argwhere(adjacency)
    )
    assert all(row.kept == (row.vec_id == row.component_id) for row in actual)


def test_duplicates_report_has_high_recall_with_default_settings(spark, tmp_path):
    rng = np.random.default_rng(5)
    vectors = np.repeat(rng.normal(size=(150, 64)), 4, axis=0) + rng.normal(
        0, 0.13, (600, 64)
    )
    embeddings(spark, vectors).write.parquet(f"{tmp_path}/embeddings.parquet")
    unit_vectors = normalize_vectors(vectors)[0]
    expected = (
        (unit_vectors @ unit_vectors.T >= 0.98) & ~np.eye(len(unit_vectors), dtype=bool)
    ).sum(axis=1)
    actual = np.array(
        [
            row.n_links
            for row in embedding_duplicates(spark, str(tmp_path))
            .orderBy("vec_id")
            .collect()
        ]
    )
    assert (
        expected.sum() > 500
        and all(actual <= expected)
        and actual.sum() >= 0.995 * expected.sum()
    )


def test_invalid_vectors_and_null_labels_have_no_links(spark):
    singletons = [
        (10 + i, vector, 0) for i, vector in enumerate(INVALID_EMBEDDINGS * 2)
    ]
    singletons += [
        (30, [1.0, 2.0], None),
        (31, [1.0, 2.0], None),
        (32, [1.0, 2.0], 1),
        (33, [1.0, 2.0, 0.0], 0),
    ]
    duplicates = [
        (1, [1.0, 2.0], 0),
        (2, [1e300, 2e300], 0),
        (2, [1e300, 2e300], 0),
        (None, [1e-300, 2e-300], 0),
    ]
    expected = [(row[0], 0, row[0], True) for row in singletons] + [
        (row[0], 3, 1, row[0] == 1) for row in duplicates
    ]
    assert collect_sorted_tuples(
        embedding_components(table(spark, singletons + duplicates, SCHEMA), "label")
    ) == sorted(expected, key=repr)


def test_empty_input_returns_no_rows(spark):
    empty_df = table(spark, [], SCHEMA)
    assert (
        build_index(empty_df).search(empty_df).count()
        == embedding_components(empty_df).count()
        == 0
    )


def test_searches_and_groups_stored_embeddings(spark):
    rows = spark.read.parquet(f"{data_dir('odd')}/embeddings.parquet").collect()
    vectors = {row.vec_id: np.array(row.embedding) for row in rows if row.embedding}
    assert recall(nearest_neighbours(spark, data_dir("odd")).collect(), vectors) > 0.99
    assert embedding_duplicates(spark, data_dir("odd")).filter(
        "kept AND n_links = 0"
    ).count() == len(rows)
