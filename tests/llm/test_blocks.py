"""Test that corpus-wide results are the same with direct and relayed aggregation. All texts are synthetic."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from mainstay.llm.blocks import TextBlocks
from mainstay.llm.jaccard import JoinSettings, jaccard_components
from mainstay.llm.passages import PassageSettings, find_repeated_passages
from mainstay.llm.words import split_words
from tests.llm.support import documents, split, words

RELAY_CONF = {"spark.mainstay.directBlocks": "1"}


def as_documents(spark, texts):
    return documents(spark, enumerate(texts))


def count_words(blocks):
    """For each word of each text, return its corpus frequency and how many partial counts reached the final reducer."""
    count_dtype = np.dtype([("count", "<i8"), ("senders", "<i4")])

    def count_block_words(block):
        hashes, counts = np.unique(
            split_words(block["text"]).hashes(), return_counts=True
        )
        return hashes, np.asarray(
            np.rec.fromarrays([counts, np.ones_like(counts)], count_dtype)
        )

    def merge_counts(keys, values):
        inverse = np.unique(keys, return_inverse=True)[1]
        return np.asarray(
            np.rec.fromarrays(
                [np.bincount(inverse, values["count"]), np.bincount(inverse)],
                count_dtype,
            )
        )[inverse]

    def build_result(block, totals):
        tokens = split_words(block["text"])
        per_text = np.split(
            totals[np.unique(tokens.hashes(), return_inverse=True)[1]],
            tokens.offsets[1:-1],
        )
        columns = {
            name: pa.array(
                [stats[name].tolist() for stats in per_text], pa.list_(pa.int64())
            )
            for name in count_dtype.names
        }
        return pa.table({"doc_id": block["doc_id"]} | columns)

    schema = "doc_id long, count array<long>, senders array<long>"
    return blocks.consult(
        count_block_words, merge_counts, build_result, count_dtype, schema
    ).collect()


@pytest.mark.parametrize("relayed", [False, True])
def test_word_counts_match_reference_and_relays_reduce_hot_key_fan_in(
    spark, configure, relayed
):
    configure(RELAY_CONF if relayed else {})
    texts = [
        f"common w{doc_id % 7} w{doc_id % 31} only{doc_id}" for doc_id in range(600)
    ] + [None, "", " "]
    blocks = TextBlocks(as_documents(spark, texts), block_bytes=700)
    rows = count_words(blocks)

    counts = Counter(word for text in texts for word in split(text))
    expected = [[counts[word] for word in split(text)] for text in texts]
    assert {row.doc_id: row["count"] for row in rows} == dict(enumerate(expected))
    assert 42 < blocks.count < 49
    assert max(senders for row in rows for senders in row.senders) == (
        7 if relayed else blocks.count
    )


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_relays_handle_input_without_words(spark, configure, texts):
    configure(RELAY_CONF)
    assert [
        row["count"] for row in count_words(TextBlocks(as_documents(spark, texts)))
    ] == [[] for _ in texts]


def test_groups_near_duplicates_with_relays(spark, configure):
    configure(RELAY_CONF)
    texts = [
        " ".join(words(doc_id % 20, 80) + [f"end{doc_id}"]) for doc_id in range(50)
    ] + [None]
    rows = jaccard_components(
        as_documents(spark, texts), JoinSettings(block_bytes=2_000)
    ).collect()
    assert {row.doc_id: row.component_id for row in rows} == {
        doc_id: doc_id % 20 for doc_id in range(50)
    } | {50: 50}


@pytest.mark.parametrize("relayed", [False, True])
def test_repeated_passage_is_attributed_only_to_first_document(
    spark, configure, relayed
):
    configure(RELAY_CONF if relayed else {})
    passage = words("passage", 60)
    passage_doc_ids = range(2, 40, 3)
    texts = [
        " ".join(words(doc_id, 70 + doc_id) + passage * (doc_id in passage_doc_ids))
        for doc_id in range(40)
    ]
    rows = find_repeated_passages(
        as_documents(spark, texts), PassageSettings(block_bytes=2_000)
    ).collect()
    actual = sorted(
        (row.doc_id, row.start_word, row.end_word, row.source_id) for row in rows
    )
    assert actual == [
        (doc_id, 70 + doc_id, 130 + doc_id, 2) for doc_id in passage_doc_ids
    ]
