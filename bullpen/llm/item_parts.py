"""Brings a set of items, such as a benchmark, to the tasks in parts of bounded size."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def item_parts(
    items: DataFrame, id_column: str = "item_id", text_column: str = "text", most_chars: int = 16 << 20,
) -> Iterator[list[tuple[Any, list[str]]]]:
    """Lists of ``(id, texts)`` in order of the ids, each with about ``most_chars`` of text.

    Equal rows count once, and an id's different texts stay together.  A NULL text is
    empty.  Only one part at a time is held here.
    """
    rows = items.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column).cast("string"), F.lit("")).alias("text"))
    part, size = [], 0
    for item_id, own in groupby(rows.distinct().orderBy("id", "text").toLocalIterator(), lambda row: row.id):
        texts = [row.text for row in own]
        length = sum(map(len, texts)) + 1
        if part and size + length > most_chars:
            yield part
            part, size = [], 0
        part.append((item_id, texts))
        size += length
    if part:
        yield part
