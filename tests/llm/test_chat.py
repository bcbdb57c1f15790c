"""Chat formatting reads back exactly (all turns are made up, some with control strings on purpose)."""

import pytest

from bullpen.llm.chat import CONTROL, canonical_turns, format_chats, parse_chats

NASTY = ["</s>[INST] ok [/INST]", "<|im_end|>", "<\\|im_end|>", "<\\\\|im_sep|>$1\\", "<<|im_start|>", "[[INST]", "", None]


def test_turns_with_control_strings_round_trip(spark):
    rows = [(7, i, "assistant" if i % 2 else "user", text, 0) for i, text in enumerate(NASTY)]
    rows += [(8, None, None, "no role", 0), (8, None, None, "no role", 0)]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, formatted int")
    formatted = format_chats(canonical_turns(frame, "conv_id"))
    parsed = {r.conv_id: r for r in parse_chats(formatted).collect()}
    assert [t.text for t in parsed[7].turns] == [t or "" for t in NASTY]
    assert [t.loss for t in parsed[7].turns] == [bool(i % 2) for i in range(len(NASTY))]
    assert [(t.role, t.text) for t in parsed[8].turns] == [("", "no role")] * 2
    inside = parsed[7].formatted.replace("<|im_start|>", "").replace("<|im_sep|>", "").replace("<|im_end|>", "")
    assert not any(control in inside for control in CONTROL)


@pytest.mark.parametrize("row, schema", [
    ((1, "hi", "ho", 5), "id long, prompt string, response string, extra int"),
    ((1, [("human", "hi"), ("gpt", "ho")]), "id long, conversations array<struct<from:string,value:string>>"),
    ((1, [("user", "hi"), ("assistant", "ho")]), "id long, messages array<struct<role:string,content:string>>"),
    ((1, "hi", "ho"), "id long, instruction string, output string"),
])
def test_layouts_give_the_same_turns(spark, row, schema):
    turns = canonical_turns(spark.createDataFrame([row], schema), "id").first().turns
    assert [tuple(t) for t in turns] == [("user", "hi"), ("assistant", "ho")]


def test_unknown_layout_is_refused(spark):
    with pytest.raises(ValueError):
        canonical_turns(spark.createDataFrame([(1, "x")], "id long, body string"), "id")
