"""Tests for chat formatting. All chat turns are synthetic."""

import hashlib
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import asc_nulls_last, lit

from tidebook.llm.chat import conversation_digests, format_conversations
from tidebook.llm.chat_template import parse, render, unescape

EVENT_SCHEMA = "conv_id long, turn long, message_id long, seq long, kind string, role string, text string"
ADVERSARIAL_TEXT = st.lists(
    st.sampled_from(["\\", "<", ">", "/", "turn", "<turn>", "</turn>", "\n", "a", "😀"])
).map("".join)


def format_events(spark, events, **options):
    shuffled = random.Random(0).sample(events, len(events))
    events_df = spark.createDataFrame(shuffled, EVENT_SCHEMA).withColumn(
        "part", lit("clash")
    )
    return format_conversations(events_df, **options)


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.just("assistant") | ADVERSARIAL_TEXT, ADVERSARIAL_TEXT), max_size=4
    )
)
def test_template_round_trips_arbitrary_turns(turns):
    formatted, loss_mask = render(turns, ["assistant"])
    assert parse(formatted) == turns
    assert formatted.count("<turn>") == formatted.count("</turn>") == len(turns)
    assert [unescape(formatted[start:end]) for start, end in loss_mask] == [
        text for role, text in turns if role == "assistant"
    ]


def test_parse_rejects_text_outside_turn():
    with pytest.raises(ValueError, match="character 0"):
        parse("stray<turn>user\nhi</turn>\n")


def test_reconstructs_final_messages_from_events(spark):
    events = [
        (1, 0, 10, 1, "message", "user", "Wat is 2+2?"),
        (1, 1, 11, 2, "message", "assistant", None),
        (1, 1, 11, 3, "delta", None, "It is 5"),
        (1, 0, 10, 4, "edit", None, "What is 2+2?"),
        (1, 1, 11, 5, "regenerate", None, None),
        (1, 1, 11, 6, "delta", None, "It "),
        (1, 1, 11, 7, "delta", None, "is 4"),
        (1, 1, 11, 7, "delta", None, "is 4"),
        (1, 1, 11, 8, "delta", None, "!"),
        (1, 1, 11, 9, "delta", None, "!"),
        (1, 2, 12, 10, "message", "user", "Oops"),
        (1, 2, 12, 11, "delete", None, None),
        (1, 2, 12, 12, "delta", None, "late"),
        (1, 1, 11, 13, "typing", "user", "ignored"),
        (2, 0, 20, 1, "delete", None, None),
    ]
    (row,) = format_events(spark, events).collect()
    assert (
        row.formatted
        == "<turn>user\nWhat is 2+2?</turn>\n<turn>assistant\nIt is 4!!</turn>\n"
    )
    assert [row.formatted[start:end] for start, end in row.loss_mask] == ["It is 4!!"]


def test_nulls_and_ties(spark):
    long_text = "x" * 5_000_000
    events = [
        (None, None, None, None, "message", None, None),
        (None, 0, 1, 1, "delta", None, "b"),
        (None, 0, 1, 1, "message", "user", "a"),
        (None, 0, 1, None, "delta", None, long_text),
        (None, 0, 2, 1, "message", "user", "again"),
        (None, 0, 3, 1, None, "user", "no kind"),
    ]
    parts = format_events(spark, events).orderBy(asc_nulls_last("turn")).collect()
    assert [(part.conv_id, parse(part.formatted)) for part in parts] == [
        (None, [("user", "ab" + long_text), ("user", "again")]),
        (None, [("", "")]),
    ]


def test_splits_long_conversation_into_parts_with_single_digest(spark):
    turns = [("assistant" if n % 2 else "user", f"\\{n}</turn>") for n in range(1_000)]
    parts = format_events(
        spark,
        [(7, min(n, 900), n, n, "message", *turn) for n, turn in enumerate(turns)],
        part_turns=50,
    )
    formatted = [row.formatted for row in parts.orderBy("turn", "message_id").collect()]
    assert [len(parse(part)) for part in formatted] == [50] * 20 and parse(
        "".join(formatted)
    ) == turns
    full_text = "".join(f"{role}\n{text}\n" for role, text in turns)
    loss_text = "".join(text for _, text in turns[1::2])
    digests = [
        hashlib.sha256(text.encode()).hexdigest() for text in (full_text, loss_text)
    ]
    expected = (
        7,
        1_000,
        digests[0],
        len(loss_text),
        digests[1],
        sum(map(len, formatted)),
    )
    assert conversation_digests(parts).collect() == [expected]


def test_empty_event_log(spark):
    assert conversation_digests(format_events(spark, [])).isEmpty()
