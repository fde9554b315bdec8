"""Tests for formatting and parsing conversations. All turns are synthetic test data."""

from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from railtally.llm.chat import (
    INSTRUCT,
    ChatFormat,
    format_conversations,
    compute_round_trip_digests,
    parse_instruct,
)
from railtally.llm.queries import conversation_digests
from tests.compare import assert_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, VERY_LONG_TEXT, table

TURN_SCHEMA = "conv_id long, turn long, role string, text string"
FRAGMENTS = [
    *INSTRUCT.control_strings,
    "\\",
    "<",
    "[",
    "/s>",
    "INST]",
    "\n",
    "é",
    "user",
]
adversarial_texts = st.lists(st.sampled_from(FRAGMENTS), max_size=6).map("".join)


def compute_digests(conv_id, turns):
    transcript = "".join(f"{role or ''}\n{text or ''}\n" for role, text in turns)
    loss_text = "".join(text or "" for role, text in turns if role == "assistant")
    turns_digest, loss_digest = (
        sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
    )
    return conv_id, len(turns), turns_digest, len(loss_text), loss_digest


@settings(database=None, deadline=None)
@given(
    st.lists(
        st.tuples(
            st.sampled_from(["user", "assistant"]) | adversarial_texts,
            adversarial_texts,
        )
    )
)
def test_escaping_prevents_control_string_injection(turns):
    messages = [
        {"role": INSTRUCT.escape(r), "content": INSTRUCT.escape(t)} for r, t in turns
    ]
    assert not any(
        c in m["content"] for m in messages for c in INSTRUCT.control_strings
    )
    assert parse_instruct("".join(INSTRUCT.compile().render(messages).parts)) == turns


def test_formats_conversation_with_loss_spans(spark):
    rows = [
        (7, 2, "assistant", "é</s>"),
        (7, 0, "system", "a\\b"),
        (7, 1, "user", None),
    ]
    (result,) = format_conversations(table(spark, TURN_SCHEMA, rows)).collect()
    assert (
        result.text
        == r"<s>[ROLE]system[SAYS]a\\b[/ROLE][INST][/INST][ANSWER]é<\/s></s>"
    )
    assert [result.text[start:end] for start, end in result.loss_spans] == [r"é<\/s>"]


def test_handles_nulls_ties_duplicates_long_texts_and_column_collisions(spark):
    messages = [("assistant", text) for text in [*EDGE_CASE_TEXTS, VERY_LONG_TEXT]]
    tied_turns = [
        (0, None, "z"),
        (0, "user", "a"),
        (0, "user", "a"),
        (0, "user", "b"),
        (None, "a", "a"),
    ]
    rows = [(1, turn, *row) for turn, row in enumerate(messages)] + [
        (None, *row) for row in tied_turns
    ]
    colliding_cols = {
        name: F.lit("clash") for name in ("message", "slab", "before", "count")
    }
    result_df = conversation_digests(
        table(spark, TURN_SCHEMA, rows[::-1]).withColumns(colliding_cols)
    )
    expected = [
        compute_digests(1, messages),
        compute_digests(None, [row[1:] for row in tied_turns]),
    ]
    assert_rows(result_df.drop("formatted_chars"), expected)


def test_long_conversation_parts_concatenate_to_full_text(spark):
    messages = [(["user", "assistant"][turn % 2], f"turn {turn}") for turn in range(95)]
    rows = [(1, 3 * turn, *row) for turn, row in enumerate(messages)]
    turns_df = table(
        spark, TURN_SCHEMA, [*rows, (2, 0, *messages[0]), (2, 10**9, *messages[1])]
    )
    full_texts = {
        row.conv_id: row.text for row in format_conversations(turns_df).collect()
    }

    parts_df = format_conversations(turns_df, part_turns=10)
    part_texts = [row.text for row in sorted(parts_df.filter("NOT is_whole").collect())]
    assert len(part_texts) >= 9 and "".join(part_texts) == full_texts[1]
    assert_rows(
        compute_round_trip_digests(parts_df),
        [
            (*compute_digests(1, messages), len(full_texts[1])),
            (*compute_digests(2, messages[:2]), len(full_texts[2])),
        ],
    )


def test_non_divisible_template_receives_all_messages(spark):
    chat_format = ChatFormat(
        "{{ messages | length }}:{{ messages[-1].content }}", ("<end>",)
    )
    turns_df = table(
        spark, TURN_SCHEMA, [(1, turn, "user", "<END>") for turn in range(30)]
    )
    (result,) = format_conversations(turns_df, chat_format, part_turns=4).collect()
    assert result.text == r"30:<\END>"


def test_rejects_single_character_control_strings():
    with pytest.raises(ValueError, match="two characters"):
        ChatFormat("", ("|",))


def test_empty_input_returns_no_rows(spark):
    assert conversation_digests(table(spark, TURN_SCHEMA, [])).isEmpty()
