"""Test that chat windows round-trip losslessly. All turns are synthetic."""

import hashlib
from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from mainstay.llm.chat import WindowSettings, conversation_digests, format_conversations
from mainstay.llm.chat_template import (
    BOS_MARKER,
    CONTROL_STRINGS,
    escape,
    parse_turns,
    render_turn,
)
from mainstay.llm.tokens import default_tokenizer_path
from tests.llm.support import prose, table, collect_sorted_tuples
from tests.support import data_dir

SCHEMA = "conv_id long, turn long, role string, text string"
DIGEST_COLUMNS = ("conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256")
ADVERSARIAL_TEXT = st.lists(
    st.sampled_from([*CONTROL_STRINGS, *"[]<>\\/\n😀 ", "INST]", "s>", "user"]),
    max_size=8,
).map("".join)


def digests(rows) -> list[tuple]:
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn, role or "", text or ""))
    results = []
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        loss_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        transcript_digest, loss_digest = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, loss_text)
        )
        results.append(
            (conv_id, len(turns), transcript_digest, len(loss_text), loss_digest)
        )
    return sorted(results, key=repr)


@given(
    st.lists(
        st.tuples(
            st.sampled_from(["system", "user", "assistant"]) | ADVERSARIAL_TEXT,
            ADVERSARIAL_TEXT,
        ),
        max_size=4,
    )
)
@settings(max_examples=500)
def test_arbitrary_turns_round_trip_without_control_string_injection(turns):
    assert (
        list(parse_turns(BOS_MARKER + "".join(render_turn(*turn)[0] for turn in turns)))
        == turns
    )
    assert not any(
        marker in escape(text) for _, text in turns for marker in CONTROL_STRINGS
    )


@pytest.mark.parametrize("segment_turns", [16, 1_024])
def test_windows_respect_token_budget_and_retain_system_turn_and_history(
    spark, segment_turns
):
    messages = [("system", "Be brief.")] + [
        (("assistant", "user")[n % 2], prose(n, 1 + n % 5)) for n in range(1, 200)
    ]
    turns_df = table(
        spark,
        [(1, turn - 50, *message) for turn, message in enumerate(messages)],
        SCHEMA,
    )
    limits = WindowSettings(
        budget=160, history_turns=2, history_tokens=80, segment_turns=segment_turns
    )
    windows = (
        format_conversations(turns_df, limits).orderBy("segment", "window").collect()
    )
    tokenizer = Tokenizer.from_file(default_tokenizer_path())
    offset = 0
    for window in windows:
        turns = list(parse_turns(window.text))
        context, new_turns = (
            turns[: window.repeated_turns],
            turns[window.repeated_turns :],
        )
        assert (
            window.n_tokens == len(tokenizer.encode(window.text).ids) <= 160
            and not window.over_budget
        )
        assert context == (
            [messages[0], *messages[max(offset - 2, 1) : offset]] if offset else []
        )
        assert new_turns == messages[offset : offset + len(new_turns)]
        assistant_texts = [text for role, text in new_turns if role == "assistant"]
        assert [
            window.text[start:end] for start, end in window.loss_spans
        ] == assistant_texts
        offset += len(new_turns)
    assert offset == len(messages) and len(windows) < 80


@pytest.mark.parametrize("segment_turns", [8, 1_024])
def test_history_is_independent_of_turn_numbering(spark, segment_turns):
    # The turns are synthetic. A second system turn falls at the end of an eight-turn segment.
    messages = [("system", "Be brief.")] + [
        (("assistant", "user")[n % 2], prose(n, 3)) for n in range(1, 41)
    ]
    messages[15] = ("system", "Be kind.")
    numberings = [
        range(41),
        range(-205, 9_000, 50),
        range(10**12, 2 * 10**12, 60_000),
        [*range(1_000, 1_040), None],
    ]
    rows = [
        (conv_id, turn, *message)
        for conv_id, numbers in enumerate(numberings)
        for turn, message in zip(numbers, messages)
    ]
    limits = WindowSettings(
        budget=160, history_turns=2, history_tokens=80, segment_turns=segment_turns
    )
    offsets = [0] * len(numberings)
    for window in (
        format_conversations(table(spark, rows, SCHEMA), limits)
        .orderBy("segment", "window")
        .collect()
    ):
        turns = list(parse_turns(window.text))
        offset = offsets[window.conv_id]
        context = turns[: window.repeated_turns]
        new_turns = turns[window.repeated_turns :]
        assert (
            context
            == ([messages[0], *messages[max(offset - 2, 1) : offset]] if offset else [])
            and new_turns == messages[offset : offset + len(new_turns)]
        )
        offsets[window.conv_id] += len(new_turns)
    assert offsets == [len(messages)] * len(numberings)


def test_edge_case_rows_round_trip_and_only_oversized_turn_exceeds_budget(spark):
    rows = [
        (1, 0, "user", "</s>[INST] ok [/INST]"),
        (1, 1, "assistant", "<\\/s>😀</s>"),
        (1, 1, "assistant", "tie"),
    ]
    rows += [
        (2, None, "assistant", None),
        (2, 5, None, ""),
        (2, 5, "tool[SAYS]", "x"),
        (2, 2**62, "system", "late"),
    ]
    rows += [
        (3, 0, "system", "s"),
        (3, 1, "assistant", prose(1, 30_000)),
        (3, 2, "user", "u"),
        (None, 0, "user", "a"),
    ]
    rows += [rows[0], rows[-1]]
    windows_df = format_conversations(
        table(spark, rows, SCHEMA), WindowSettings(budget=48)
    )
    assert collect_sorted_tuples(
        conversation_digests(windows_df), *DIGEST_COLUMNS
    ) == digests(rows)
    assert collect_sorted_tuples(
        windows_df.filter("over_budget"), "conv_id", "repeated_turns"
    ) == [(3, 1)]


def test_empty_input_produces_no_windows(spark):
    assert (
        conversation_digests(format_conversations(table(spark, [], SCHEMA))).count()
        == 0
    )


def test_stored_conversations_round_trip(spark):
    turns_df = spark.read.parquet(f"{data_dir('odd')}/conversations.parquet")
    windows_df = format_conversations(
        turns_df, WindowSettings(budget=1_024, segment_turns=4)
    )
    assert collect_sorted_tuples(
        conversation_digests(windows_df), *DIGEST_COLUMNS
    ) == digests(turns_df.collect())
