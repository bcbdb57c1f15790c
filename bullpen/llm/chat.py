"""Formats conversations for training, whatever layout their columns have.

A table's layout is recognised by the fingerprint of its nested field paths; each
known fingerprint selects a declarative mapping to canonical turns.  Turns are
then written in one template, with the strings that control it escaped inside
texts, and can be read back exactly.  Everything is a Spark expression.
"""

from __future__ import annotations

import hashlib
import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
# Strings with a meaning in this template or in others that models were trained on.
CONTROL = (START, SEPARATOR, END, "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]")
# No control string contains the first character of another after its own first one: escaping relies on it.
_HEADS = "[<\\[]"
_CONTROL_TAILS = "|".join(re.escape(c[1:]) for c in CONTROL)


@dataclass(frozen=True)
class Layout:
    """How to reach the turns: rows of one turn each, a list of turns, or a column for each turn."""

    paths: tuple[str, ...]
    turns: str | None = None
    role: str | None = None
    text: str | None = None
    order: str | None = None
    columns: tuple[tuple[str, str], ...] = ()

    @property
    def fingerprint(self) -> str:
        return fingerprint(self.paths)


def fingerprint(paths: tuple[str, ...]) -> str:
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()


LAYOUTS = (
    Layout(("role", "text", "turn"), role="role", text="text", order="turn"),
    Layout(("messages[].content", "messages[].role"), turns="messages", role="role", text="content"),
    Layout(("conversations[].from", "conversations[].value"), turns="conversations", role="from", text="value"),
    Layout(("prompt", "response"), columns=(("user", "prompt"), ("assistant", "response"))),
    Layout(("prompt", "completion"), columns=(("user", "prompt"), ("assistant", "completion"))),
    Layout(("instruction", "output"), columns=(("user", "instruction"), ("assistant", "output"))),
    Layout(("input", "instruction", "output"),
           columns=(("system", "instruction"), ("user", "input"), ("assistant", "output"))),
)
_BY_FINGERPRINT = {layout.fingerprint: layout for layout in LAYOUTS}
_KNOWN_PATHS = frozenset(path for layout in LAYOUTS for path in layout.paths)
# Names that other datasets give to the same speakers.
ROLE_NAMES = {"human": "user", "gpt": "assistant", "model": "assistant", "bot": "assistant"}


def field_paths(schema: T.DataType, prefix: str = "") -> list[str]:
    """Paths of all leaves; ``[]`` marks a list."""
    if isinstance(schema, T.StructType):
        dot = f"{prefix}." if prefix else ""
        return [path for field in schema for path in field_paths(field.dataType, dot + field.name)]
    if isinstance(schema, T.ArrayType):
        return field_paths(schema.elementType, f"{prefix}[]")
    return [prefix]


def layout_of(schema: T.StructType) -> Layout:
    """The layout whose field paths the schema has; columns that no layout knows play no part.

    Where extra columns complete no layout, the one with the most fields present is taken.
    """
    paths = tuple(path for path in field_paths(schema) if path in _KNOWN_PATHS)
    if layout := _BY_FINGERPRINT.get(fingerprint(paths)):
        return layout
    if present := [layout for layout in LAYOUTS if set(layout.paths) <= set(paths)]:
        return max(present, key=lambda layout: len(layout.paths))
    raise ValueError(f"no layout has its fields among {sorted(field_paths(schema))}")


def canonical_turns(rows: DataFrame, id_column: str) -> DataFrame:
    """``conv_id`` and ``turns``, a list of ``(role, text)``, from any known layout.

    A NULL role or text becomes empty.  Where each row is a turn, rows are ordered by
    turn number, role and text, NULL first, and repeated rows stay repeated turns.
    """
    layout = layout_of(rows.schema)

    def turn(role: Column, text: Column) -> Column:
        role = F.coalesce(role.cast("string"), F.lit(""))
        for other, name in ROLE_NAMES.items():
            role = F.when(role == other, name).otherwise(role)
        return F.struct(role.alias("role"), F.coalesce(text.cast("string"), F.lit("")).alias("text"))

    conv_id = F.col(id_column).alias("conv_id")
    if layout.columns:
        turns = F.array(*(turn(F.lit(role), F.col(column)) for role, column in layout.columns))
        return rows.select(conv_id, turns.alias("turns"))
    if layout.turns:
        listed = F.coalesce(F.col(layout.turns), F.array().cast(rows.schema[layout.turns].dataType))
        turns = F.transform(listed, lambda t: turn(t[layout.role], t[layout.text]))
        return rows.select(conv_id, turns.alias("turns"))
    one = F.struct(F.col(layout.order).alias("order"), turn(F.col(layout.role), F.col(layout.text)).alias("turn"))
    return (
        rows.select(conv_id, one.alias("one")).groupBy("conv_id").agg(F.sort_array(F.collect_list("one")).alias("all"))
        .select("conv_id", F.transform("all", lambda t: t["turn"]).alias("turns"))
    )


def escape(text: Column) -> Column:
    """Put one more backslash after the first character of each control string in the text.

    Control strings that already have backslashes there get one more too, so the
    change can be undone exactly, and no control string is left in the result.
    """
    return F.regexp_replace(text, f"({_HEADS})(\\\\*)({_CONTROL_TAILS})", "$1\\\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, f"({_HEADS})\\\\(\\\\*)({_CONTROL_TAILS})", "$1$2$3")


def format_chats(conversations: DataFrame) -> DataFrame:
    """``formatted`` text of canonical turns, and ``loss_turns``: whether to train on each turn's text.

    Each turn is ``<|im_start|>role<|im_sep|>text<|im_end|>``.  The loss mask covers the
    texts of assistant turns, without the strings around them.
    """
    written = F.transform("turns", lambda t: F.concat(
        F.lit(START), escape(t["role"]), F.lit(SEPARATOR), escape(t["text"]), F.lit(END)))
    return conversations.select(
        "conv_id", F.array_join(written, "").alias("formatted"),
        F.transform("turns", lambda t: t["role"] == "assistant").alias("loss_turns"))


def parse_chats(formatted: DataFrame) -> DataFrame:
    """The canonical turns of formatted conversations, each with its ``loss`` flag."""
    written = F.filter(F.split("formatted", re.escape(END)), lambda t: t != "")
    fields = F.transform(written, lambda t: F.split(F.substring(t, len(START) + 1, 2**31 - 1), re.escape(SEPARATOR)))
    turns = F.zip_with(fields, "loss_turns", lambda t, loss: F.struct(
        unescape(t[0]).alias("role"), unescape(t[1]).alias("text"), loss.alias("loss")))
    return formatted.select("conv_id", "formatted", turns.alias("turns"))
