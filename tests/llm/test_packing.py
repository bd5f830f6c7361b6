"""Tests for sequence packing: lossless round trips and optimal split points."""

import zlib
from collections import defaultdict
from itertools import accumulate, combinations, pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from mainstay.llm.packing import (
    PackingSettings,
    assemble_sequences,
    find_optimal_splits,
    pack_documents,
)
from mainstay.llm.queries import packed_pieces
from mainstay.llm.tokens import default_tokenizer_path
from tests.llm.support import documents, prose, collect_sorted_tuples
from tests.support import data_dir

SMALL_SETTINGS = PackingSettings(length=64, shard_bytes=3_000)


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(default_tokenizer_path())
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


def sequence_lengths(pieces) -> list[int]:
    """Return each sequence's length, asserting that its pieces are non-empty and contiguous from offset 0."""
    lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset)):
        assert piece.offset == lengths[piece.sequence_id] and piece.length > 0
        lengths[piece.sequence_id] += piece.length
    return list(lengths.values())


@given(
    st.lists(st.tuples(st.integers(1, 10), st.integers(0, 30)), min_size=1, max_size=9)
)
@settings(deadline=None, max_examples=300)
def test_optimal_splits_match_brute_force_minimum_cost(steps):
    positions = [0, *accumulate(step for step, _ in steps)]
    penalties = [0, *(penalty for _, penalty in steps)]

    def cost(splits):
        windows = list(pairwise(splits))
        fits = all(end - start <= 10 for start, end in windows)
        return (
            sum(
                10 - (end - start) + penalties[positions.index(end)]
                for start, end in windows
            )
            if fits
            else np.inf
        )

    candidates = (
        [0, *inner, positions[-1]]
        for count in range(len(steps))
        for inner in combinations(positions[1:-1], count)
    )
    assert cost(find_optimal_splits(positions, penalties, 10)) == min(
        map(cost, candidates)
    )


def test_edge_case_documents_round_trip_in_order(spark, ids_of):
    rows = [(i * 1000 - 5000, prose(i, 7 * i)) for i in range(40)]
    rows += [
        (1, None),
        (2, ""),
        (3, prose("long", 30_000)),
        (4, "語😀" * 300),
        (5, "a <|endoftext|> b"),
    ]
    rows += [(6, "Twice.")] * 2
    docs = documents(spark, [*rows, (None, "No id.")])
    pieces = (
        pack_documents(docs, SMALL_SETTINGS).orderBy("sequence_id", "offset").collect()
    )
    assert max(sequence_lengths(pieces)) <= 64
    tokens_by_doc = defaultdict(list)
    for piece in pieces:
        token_ids = tokens_by_doc[piece.doc_id, piece.doc_tokens, piece.doc_index]
        assert piece.start == len(token_ids)
        token_ids += np.frombuffer(piece.ids, "<u4").tolist()
    assert all(len(ids) == size for (_, size, _), ids in tokens_by_doc.items())
    actual = [(doc_id, ids) for (doc_id, _, _), ids in tokens_by_doc.items()]
    actual.remove((None, ids_of("No id.")))
    assert actual == [(doc_id, ids_of(text)) for doc_id, text in sorted(rows)]


def test_splits_prefer_document_boundaries_then_sentence_boundaries(spark, ids_of):
    sentence = "One two three four five six."
    rows = [
        (1, " ".join([sentence] * 8)),
        (2, sentence),
        (3, " ".join([sentence] * 14)),
    ]
    pieces = (
        pack_documents(documents(spark, rows), SMALL_SETTINGS)
        .orderBy("sequence_id", "offset")
        .collect()
    )
    assert [(piece.doc_id, piece.offset) for piece in pieces] == [
        (1, 0),
        (2, 0),
        (3, 8),
        (3, 0),
    ]
    assert pieces[-1].start % (len(ids_of(sentence)) - 1) == 0


def test_skewed_id_spans_shards_and_output_is_independent_of_partitioning(
    spark, configure
):
    docs = documents(spark, [(7 if i % 2 else i, prose(i, 60)) for i in range(200)])
    pieces = pack_documents(docs, SMALL_SETTINGS)
    assert (
        pieces.filter("doc_id = 7")
        .selectExpr("shiftright(doc_index, 42)")
        .distinct()
        .count()
        > 8
    )
    expected = collect_sorted_tuples(pieces)
    configure(
        {"spark.sql.shuffle.partitions": "3", "spark.sql.adaptive.enabled": "false"}
    )
    assert (
        collect_sorted_tuples(pack_documents(docs.repartition(5), SMALL_SETTINGS))
        == expected
    )


def test_sequences_are_padded_unless_length_is_power_of_two(spark, ids_of):
    texts = ["a b c d e f g", "a b c d e"]
    pieces = pack_documents(
        documents(spark, enumerate(texts)), PackingSettings(length=10)
    )
    actual = [
        np.frombuffer(row.ids, "<u4").tolist()
        for row in assemble_sequences(pieces, 10, 9).orderBy(1).collect()
    ]
    assert actual == [ids_of(texts[0]), ids_of(texts[1]) + [9] * 4]


def test_empty_input_returns_no_pieces(spark):
    assert pack_documents(documents(spark, [])).count() == 0


def test_packs_entire_corpus_with_low_padding_overhead(spark, ids_of):
    pieces = packed_pieces(spark, data_dir("odd")).collect()
    tokens_by_doc = {
        row.doc_id: ids_of(row.text)
        for row in spark.read.parquet(f"{data_dir('odd')}/documents.parquet").collect()
    }
    for piece in pieces:
        assert piece.doc_tokens == len(tokens_by_doc[piece.doc_id])
        assert piece.ids_crc32 == zlib.crc32(
            np.array(tokens_by_doc[piece.doc_id][piece.start :][: piece.length], "<u4")
        )
    lengths = sequence_lengths(pieces)
    assert (
        sum(lengths) == sum(map(len, tokens_by_doc.values()))
        and max(lengths) <= 1024
        and np.mean(lengths) > 1000
    )
