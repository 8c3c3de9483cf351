"""Tests for chat formatting and parsing. All conversations are synthetic."""

import random

import pytest
from pyspark.sql.functions import col

from tallyhouse.llm.chat import ChatTemplate, format_chats, parse_chats
from tests.llm.support import EDGE_CASE_TEXTS, make_df
from tests.support import rows

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def formatted(spark, turns, template=ChatTemplate(), **options):
    turns_df = make_df(spark, turns, TURNS_SCHEMA).selectExpr(
        "*", "1 AS part", "2 AS source"
    )
    parts_df = parse_chats(format_chats(turns_df, template, **options), template)
    return sorted(parts_df.collect(), key=lambda part: (part.conv_id or 0, part.part))


def test_applies_minimal_escaping_for_marker_conflicts(spark):
    escaped_by_text = {
        r"C:\new # a < b: c": r"C:\new # a < b: c",
        r"\n ### user: </turn>": r"\n \### user: \</turn>",
        r"\### Assistant: </turn> ok": r"\\\#\#\# Assistant\: \</turn> ok",
    }
    parts = formatted(
        spark, [(n, 0, "user", text) for n, text in enumerate(escaped_by_text)]
    )
    expected = [f"### user: {text}</turn>\n" for text in escaped_by_text.values()]
    assert [part.formatted for part in parts] == expected


@pytest.mark.parametrize(
    "template", [ChatTemplate(), ChatTemplate("<|start|>", "]\n", "<|end|>")]
)
def test_round_trips_random_text_containing_template_markers(spark, template):
    rng = random.Random(0)
    markers = [template.opening, template.separator, template.closing]
    fragments = [*markers, *map(str.strip, markers), *"\\\\#<:| \n$1a😀"]

    def make_random_text():
        return "".join(rng.choices(fragments, k=rng.randint(0, 6)))

    chats = [
        [
            (rng.choice(["assistant", make_random_text()]), make_random_text())
            for _ in range(4)
        ]
        for _ in range(200)
    ]
    turns = [
        (conv_id, i, *turn)
        for conv_id, chat in enumerate(chats)
        for i, turn in enumerate(chat)
    ]
    parts = formatted(spark, rng.sample(turns, len(turns)), template)
    assert [[tuple(turn) for turn in part.turns] for part in parts] == chats
    assistant_texts = [
        "".join(text for role, text in chat if role == "assistant") for chat in chats
    ]
    assert [part.loss_text for part in parts] == assistant_texts


def test_orders_nulls_ties_and_duplicates_deterministically(spark):
    turns = [
        (None, "user", "last"),
        (1, "user", "b"),
        (1, "user", "a"),
        *[(0, None, None)] * 2,
    ]
    parts = formatted(spark, [(None, *turn) for turn in turns])
    actual = [tuple(turn) for part in parts for turn in part.turns]
    assert actual == [
        ("", ""),
        ("", ""),
        ("user", "a"),
        ("user", "b"),
        ("user", "last"),
    ]
    assert formatted(spark, []) == []


def test_splits_long_conversation_into_parts_with_correct_loss_spans(spark):
    texts = [*EDGE_CASE_TEXTS * 10, "a # b < c\n" * 50_000]
    turns = [(1, i, "assistant", text) for i, text in enumerate(texts)]
    parts = formatted(spark, turns, turns_per_part=20)
    assert [len(part.turns) for part in parts] == [20, 20, 20, 20, 1]
    span_texts = [
        part.formatted[start : start + length]
        for part in parts
        for start, length in part.loss_spans
    ]
    assert span_texts == [text or "" for text in texts]


def test_parse_returns_null_for_malformed_text(spark):
    texts = [
        "x### a: b</turn>\n",
        "### a: b</turn>\nx",
        "### a: b",
        "### a: ### b</turn>\n",
    ]
    texts_df = make_df(spark, zip(texts), "text string")
    assert rows(texts_df.select(ChatTemplate().parse(col("text")))) == [(None,)] * 4


def test_splits_parts_by_row_count_regardless_of_turn_numbers(spark):
    chats = {
        None: [(None, "user", f"{n:02}") for n in range(45)],
        1: [
            (0, "user", "first"),
            *[(7, "assistant", "again")] * 50,
            (None, "user", "last"),
        ],
        2: [(1000 * n, "user", f"{n}") for n in range(-10, 10)],
        3: [(n, "user", f"{n}") for n in range(-15, 15)],
    }
    turns = [
        (conv_id, *turn) for conv_id, chat in chats.items() for turn in reversed(chat)
    ]
    parts = formatted(spark, turns, turns_per_part=20)
    assert [(part.conv_id, part.part, [*map(tuple, part.turns)]) for part in parts] == [
        (conv_id, start // 20, [turn[1:] for turn in chat[start : start + 20]])
        for conv_id, chat in chats.items()
        for start in range(0, len(chat), 20)
    ]
