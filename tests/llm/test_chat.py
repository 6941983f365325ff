"""Tests for chat formatting. All conversations are synthetic."""

import hashlib
import random
from itertools import groupby

import pytest
from hypothesis import given
from hypothesis import strategies as st

from slatewright.llm import queries
from slatewright.llm.chat import ChatTemplate, format_chats
from slatewright.llm.chat_audit import audit_rendered_chats
from tests.llm.corpus import read_table_rows, add_conflicting_columns
from tests.support import create_df, rows_of

EVENTS_SCHEMA = (
    "conv_id bigint, turn bigint, seq bigint, kind string, role string, text string"
)
TEMPLATE = ChatTemplate()
ADVERSARIAL_TEXT = st.lists(
    st.sampled_from([*TEMPLATE.control_strings, *"\\\n<>|s/a😀"])
).map("".join)


def create_events_df(spark, events):
    return add_conflicting_columns(
        create_df(spark, EVENTS_SCHEMA, random.Random(0).sample(events, len(events)))
    )


def compute_digests(turns):
    loss_text = "".join(text for role, text in turns if role == "assistant")
    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    transcript, loss_digest = (
        hashlib.sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
    )
    return len(turns), transcript, len(loss_text), loss_digest


@given(st.lists(st.tuples(ADVERSARIAL_TEXT, ADVERSARIAL_TEXT)))
def test_turns_round_trip_through_template(turns):
    rendered = (
        TEMPLATE.header(r) + TEMPLATE.escape(t) + TEMPLATE.turn_end for r, t in turns
    )
    assert list(TEMPLATE.parse("".join(rendered))) == turns
    for _, text in turns:
        assert not any(
            control in TEMPLATE.escape(text) for control in TEMPLATE.control_strings
        )


def test_rejects_template_that_allows_marker_injection():
    with pytest.raises(ValueError):
        ChatTemplate(turn_end="###")


def test_merges_deltas_edits_and_regenerations_into_final_messages(spark):
    events = [
        (1, 0, 0, "message", "user", "helo"),
        (1, 0, 7, "edit", None, "hello </s>"),
        (1, 1, 1, "message", "assistant", "Go "),
        (1, 1, 2, "delta", None, "away"),
        (1, 1, 8, "regenerate", None, None),
        (1, 1, 9, "delta", None, "😀 Hi "),
        (1, 1, 9, "delta", None, "😀 Hi "),
        (1, 1, 10, "delta", None, "</"),
        (1, 1, 11, "delta", None, "s>"),
        (1, 1, 12, "rating", None, "good"),
        (1, 2, 13, "message", "user", "oops"),
        (1, 2, 14, "delete", None, None),
        (2, 0, 0, "delete", None, None),
        (3, 0, 0, "delta", "assistant", "no start"),
    ]
    rows = {
        row.conv_id: row
        for row in format_chats(create_events_df(spark, events)).collect()
    }
    assert (
        rows[1].text
        == "<s><|user|>\nhello <\\/s></s>\n<s><|assistant|>\n😀 Hi <\\/s></s>\n"
    )
    assert [rows[1].text[start:end] for start, end in rows[1].loss_spans] == [
        "😀 Hi <\\/s>"
    ]
    assert (rows[2].text, rows[2].n_turns) == ("", 0)
    assert list(TEMPLATE.parse(rows[3].text)) == [("assistant", "no start")]


def test_orders_nulls_ties_and_duplicate_messages_deterministically(spark):
    events = [
        (None, None, None, None, None, None),
        (None, 0, 0, None, "user", "b"),
        (None, 0, 0, None, "user", "b"),
        (None, 0, 0, None, "assistant", "z" * 3_000_000),
        (None, -300, 0, None, "system", ""),
    ]
    turns = [
        ("system", ""),
        ("assistant", "z" * 3_000_000),
        ("user", "b"),
        ("user", "b"),
        ("", ""),
    ]
    (row,) = audit_rendered_chats(
        format_chats(create_events_df(spark, events))
    ).collect()
    assert row[:5] == (None, *compute_digests(turns))


def test_renders_long_conversation_in_parts(spark):
    turns = [(("user", "assistant")[i % 2], f"text {i}") for i in range(3000)]
    events = create_events_df(
        spark, [(7, i, 0, "message", *turn) for i, turn in enumerate(turns)]
    )
    rendered = format_chats(events, piece_chars=2000)
    assert len({row.part for row in rendered.collect()}) == 12
    assert max(len(row.text) for row in rendered.collect()) < 2100
    assert audit_rendered_chats(rendered).first()[1:5] == compute_digests(turns)


def test_sample_data_matches_reference_digests(spark, medium_data):
    rows = sorted(
        read_table_rows(medium_data, "conversations", "conv_id", "turn", "role", "text")
    )
    expected = [
        (i, *compute_digests([r[2:] for r in group]))
        for i, group in groupby(rows, lambda r: r[0])
    ]
    result = queries.chat_digests(
        queries.read_table(spark, medium_data, "conversations")
    )
    assert rows_of(result.drop("formatted_chars")) == expected


def test_empty_input_returns_no_rows(spark):
    assert (
        audit_rendered_chats(format_chats(create_events_df(spark, []))).collect() == []
    )
