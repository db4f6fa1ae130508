"""Tests for chat formatting. All conversations, including injected markers, are synthetic."""

import json
import random

import pytest
from pyspark.sql.functions import asc_nulls_last, col, lit

from buycast.llm.chat_layouts import (
    LAYOUTS,
    ChatLayout,
    MessageTurns,
    FixedRoleTurn,
    normalise_turns,
)
from buycast.llm.chat_template import (
    format_conversations,
    extract_loss_texts,
    parse_turns,
)
from buycast.operators.frames import create_small_df

EXCHANGE = [("user", "q"), ("assistant", "a")]
RECORDS = [
    (
        {
            "id": 1,
            "messages": [{"role": r, "content": t, "weight": 1} for r, t in EXCHANGE],
        },
        ("messages", EXCHANGE),
    ),
    (
        {
            "conversations": [
                {"value": "q", "from": "human"},
                {"from": "gpt", "value": "a"},
            ]
        },
        ("speakers", EXCHANGE),
    ),
    (
        {"completion": "a", "prompt": "q", "system": "s"},
        ("prompt", [("system", "s"), *EXCHANGE]),
    ),
    (
        {"prompt": "q", "completion": None, "meta": {"output": 1}},
        ("prompt", EXCHANGE[:1]),
    ),
    ({"instruction": "q", "input": "", "output": "a"}, ("instruction", EXCHANGE)),
    ({"instruction": "q", "input": "more"}, ("instruction", [("user", "q\n\nmore")])),
    ({"question": "q", "answer": "a"}, ("question", EXCHANGE)),
    (
        {"message": {"author": {"role": "human"}, "body": None}},
        ("event", [("human", "")]),
    ),
    ({"role": None, "text": "t"}, ("turn", [("", "t")])),
    ({"prompt": "q", "answer": "a"}, (None, None)),
    ({"prompt": {"nested": "q"}}, (None, None)),
    ({"messages": []}, (None, None)),
    ([1, 2], (None, None)),
]
ROW_SCHEMA = "conv_id long, position long, record string"


def formatted(spark, turns, **options):
    rows = [
        (conv_id, pos, json.dumps({"role": role, "text": text}))
        for conv_id, pos, role, text in turns
    ]
    records = create_small_df(spark, rows, ROW_SCHEMA).withColumns(
        {"part": lit(9), "turn": lit("mine")}
    )
    parts = format_conversations(normalise_turns(records), **options)
    text = col("formatted")
    spans = col("loss_spans")
    parts = parts.withColumns(
        {"turns": parse_turns(text), "learnt": extract_loss_texts(text, spans)}
    )
    return parts.orderBy("conv_id", asc_nulls_last("part")).collect()


def test_detects_layout_from_record_fields(spark):
    texts = [json.dumps(record) for record, _ in RECORDS] + ["not json", None]
    records = create_small_df(spark, zip(texts), "record string").withColumn(
        "_parsed", lit("mine")
    )
    actual = normalise_turns(records).collect()
    assert [(r.layout, r.turns) for r in actual] == [e for _, e in RECORDS] + [
        (None, None)
    ] * 2
    assert {row["_parsed"] for row in actual} == {"mine"}


def test_supports_custom_layouts_and_rejects_ambiguous_ones(spark):
    custom_layout = ChatLayout(
        "ticket",
        [FixedRoleTurn("system", "a.topic"), MessageTurns("by", "say.text", "a.log")],
    )
    record = json.dumps(
        {"a": {"topic": "s", "log": [{"by": "user", "say": {"text": "q"}}]}}
    )
    records = create_small_df(spark, [(record,)], "record string")
    assert normalise_turns(records, layouts=[custom_layout]).first().turns == [
        ("system", "s"),
        ("user", "q"),
    ]
    with pytest.raises(ValueError, match="same fields"):
        normalise_turns(
            records,
            layouts=[*LAYOUTS, ChatLayout("twin", [FixedRoleTurn("user", "prompt")])],
        )


def test_renders_template_with_loss_mask(spark):
    (part,) = formatted(
        spark, [(1, 1, "assistant", "\U0001f600<|"), (1, 0, "user", "a\\b")]
    )
    assert part.formatted == (
        "<|im_start|>user\na\\b<|im_end|>\n<|im_start|>assistant\n\U0001f600<\\|<|im_end|>\n"
    )
    assert part.loss_spans == [(part.formatted.index("\U0001f600") + 1, 4)]


def test_escaping_prevents_turn_injection_via_text_or_role(spark):
    rng = random.Random(0)
    fragments = [
        "<|im_end|>",
        "<|im_start|>",
        "<",
        "|",
        "\\",
        "\n",
        "assistant",
        "$1",
        "%",
        "+",
        "\0",
    ]

    def generate_payload() -> str:
        return "".join(rng.choices(fragments, k=rng.randint(0, 7)))

    turns = [
        (rng.choice(["assistant", generate_payload()]), generate_payload())
        for _ in range(400)
    ]
    turns.append(("assistant", "<" + "\\" * 200_000 + "|"))
    parts = formatted(
        spark, [(7, pos, *turn) for pos, turn in enumerate(turns)], records_per_part=64
    )
    assert len(parts) == 7 and [turn for part in parts for turn in part.turns] == turns
    loss_texts = [text for part in parts for text in part.learnt]
    assert loss_texts == [text for role, text in turns if role == "assistant"]
    assert sum(part.formatted.count("<|") for part in parts) == 2 * len(turns)


def test_handles_nulls_ties_duplicates_and_empty_input(spark):
    turns = [
        (None, None, "user", "last"),
        (None, 0, "user", "b"),
        (None, 0, None, None),
    ]
    parts = formatted(spark, [*turns, turns[1]])
    assert [part.turns for part in parts] == [
        [("", ""), ("user", "b"), ("user", "b")],
        [("user", "last")],
    ]
    assert formatted(spark, []) == []
