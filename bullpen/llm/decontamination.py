"""Finds benchmark passages in a training corpus with a full-text index per shard of documents.

Tasks cut their documents into shards.  Of a shard's words, runs that consist of
benchmark words alone are numbered and indexed; no passage can lie elsewhere.  Every
window of benchmark words is then searched in the index, and the places where windows
occur are merged into spans.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import from_arrow_schema

from bullpen.llm.fm_index import FMIndex
from bullpen.llm.item_parts import item_parts
from bullpen.llm.storage import filesystem, utf8
from bullpen.llm.words import ALPHANUMERIC, word_hashes
from bullpen.session import fresh_subdir

HIT_TYPES = {
    "n_words": pa.int64(), "n_hit": pa.int64(), "item_ids": pa.list_(pa.string()),
    "spans": pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])),
}


@dataclass(frozen=True)
class Phrases:
    """Distinct windows of all items by length, as word numbers from 1, and the items of each window."""

    vocabulary: np.ndarray
    shortest: int
    windows: dict[int, np.ndarray]
    items: dict[int, list[list[int]]]
    item_ids: list[str]


def phrases_of(items: list[tuple[str | None, str | None]], window: int) -> Phrases:
    """Every run of ``window`` words of each item; a shorter item is one phrase, one without words none."""
    words = [word_hashes((text or "").encode(), ALPHANUMERIC)[0] for _, text in items]
    vocabulary = np.unique(np.concatenate(words)) if words else np.zeros(0, np.uint64)
    found: dict[int, dict[tuple[int, ...], set[int]]] = {}
    for item, own in enumerate(words):
        numbers = (np.searchsorted(vocabulary, own) + 1).tolist()
        length = min(window, len(numbers))
        for start in range(len(numbers) - length + 1 if length else 0):
            found.setdefault(length, {}).setdefault(tuple(numbers[start:start + length]), set()).add(item)
    return Phrases(
        vocabulary, min(found, default=0), {n: np.array(list(w), np.int64) for n, w in found.items()},
        {n: [sorted(x) for x in w.values()] for n, w in found.items()}, [item_id or "" for item_id, _ in items])


def _known_runs(known: np.ndarray, shortest: int) -> Iterator[tuple[int, int]]:
    """Start and end of each run of at least ``shortest`` benchmark words."""
    turns = np.flatnonzero(np.diff(np.concatenate([[0], known.astype(np.int8), [0]])))
    yield from ((start, end) for start, end in zip(turns[::2].tolist(), turns[1::2].tolist(), strict=True) if end - start >= shortest)


def _mark_phrases(words: list[np.ndarray], phrases: Phrases, hit: np.ndarray, items: list[set[str]]) -> None:
    """Search one part of the benchmark: add to ``hit`` where occurrences begin and end, and to each text's items."""
    parts, places, first = [], [], 0
    for own in words:
        if len(own) and len(phrases.vocabulary):
            number = np.minimum(np.searchsorted(phrases.vocabulary, own), len(phrases.vocabulary) - 1)
            for start, end in _known_runs(phrases.vocabulary[number] == own, phrases.shortest):
                parts += [np.zeros(1, np.int64), number[start:end] + 1]
                places += [np.full(1, -1), np.arange(first + start, first + end)]
        first += len(own)
    if not parts:
        return
    index, place = FMIndex(np.concatenate(parts), len(phrases.vocabulary)), np.concatenate(places)
    bounds = np.cumsum([len(own) for own in words])
    for length, windows in phrases.windows.items():
        low, high = index.search(windows)
        many = high - low
        window = np.repeat(np.arange(len(windows)), many)
        rows = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many - low, many)
        at = place[index.locate(rows)]
        np.add.at(hit, at, 1)
        np.add.at(hit, at + length, -1)
        text = np.searchsorted(bounds, at, side="right")
        for pair in np.unique(text * len(windows) + window).tolist():
            items[pair // len(windows)].update(phrases.item_ids[i] for i in phrases.items[length][pair % len(windows)])


def search_shard(texts: list[bytes], parts: Iterable[Phrases]) -> list[tuple[int, int, list[str], list[tuple[int, int]]]]:
    """For each text: its words, those inside a phrase, the items found and the byte spans of merged hits."""
    found = [word_hashes(text, ALPHANUMERIC) for text in texts]
    words = [own for own, _, _ in found]
    hit = np.zeros(sum(map(len, words)) + 1, np.int64)  # +1 where a hit begins, -1 after its end
    items: list[set[str]] = [set() for _ in texts]
    for phrases in parts:
        _mark_phrases(words, phrases, hit, items)
    inside, out, first = np.cumsum(hit) > 0, [], 0
    for (own, starts, ends), names in zip(found, items, strict=True):
        spans, n_hit = [], 0
        if names:
            marked = np.zeros(len(own) + 2, np.int8)
            marked[1:-1] = inside[first:first + len(own)]
            turns, n_hit = np.flatnonzero(np.diff(marked)), int(marked.sum())
            spans = list(zip(starts[turns[::2]].tolist(), ends[turns[1::2] - 1].tolist(), strict=True))
        out.append((len(own), n_hit, sorted(names), spans))
        first += len(own)
    return out


@lru_cache(maxsize=1)
def _read_phrases(folder: str, name: str) -> Phrases:
    store, path = filesystem(folder)
    with store.open_input_stream(f"{path}/{name}") as stream:
        return pickle.loads(stream.read())


def _write_phrases(parts: Iterator[Phrases], folder: str) -> list[str]:
    """Write each part to a file of the shared folder; the files' names."""
    store, path = filesystem(folder)
    store.create_dir(path, recursive=True)
    names = []
    for phrases in parts:
        names.append(f"part-{len(names)}")
        with store.open_output_stream(f"{path}/{names[-1]}") as stream:
            stream.write(pickle.dumps(phrases))
    return names


def find_benchmark(
    docs: DataFrame, benchmark: DataFrame, window: int = 13, id_column: str = "item_id", text_column: str = "text",
    docs_text: str = "text", shard_bytes: int = 16 << 20, part_chars: int = 2 << 20,
) -> DataFrame:
    """All rows and columns of ``docs`` with ``n_words``, ``n_hit``, ``item_ids`` and ``spans``.

    Words are runs of letters, digits and characters beyond ASCII, compared with A-Z in
    lower case.  ``n_hit`` counts the words inside any occurrence of a window; ``spans``
    are their merged places as UTF-8 bytes, ready to be cut out.  A NULL or empty text has
    no words.  Items that share an id count as one, a NULL id is empty; ``item_ids`` are sorted
    as text.

    The benchmark lies in the shared folder in parts of ``part_chars`` characters.  A task
    holds one part at a time and searches its documents for all of them, so the benchmark may
    have any size.  Columns with the new names are replaced.
    """
    folder = fresh_subdir(docs.sparkSession, "phrases")
    items = benchmark.select(F.col(id_column).cast("string").alias("id"), F.col(text_column).alias("text"))
    names = _write_phrases(
        (phrases_of([(item_id, text) for item_id, texts in part for text in texts], window)
         for part in item_parts(items, "id", "text", part_chars)), folder)
    kept = docs.drop(*HIT_TYPES)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[tuple[pa.RecordBatch, list[bytes]]] = []

        def flush() -> Iterator[pa.RecordBatch]:
            found = iter(search_shard(
                [text for _, own in waiting for text in own], (_read_phrases(folder, name) for name in names)))
            for batch, own in waiting:
                rows = [dict(zip(HIT_TYPES, next(found), strict=True)) for _ in own]
                for row in rows:
                    row["spans"] = [{"start": start, "end": end} for start, end in row["spans"]]
                hits = [pa.array([row[name] for row in rows], kind) for name, kind in HIT_TYPES.items()]
                yield pa.RecordBatch.from_arrays([*batch.columns, *hits], names=[*batch.schema.names, *HIT_TYPES])
            waiting.clear()

        size = 0
        for batch in batches:
            own = utf8(batch[docs_text])
            waiting.append((batch, own))
            size += sum(map(len, own))
            if size >= shard_bytes:
                yield from flush()
                size = 0
        if waiting:
            yield from flush()

    added = from_arrow_schema(pa.schema(list(HIT_TYPES.items())))
    return kept.mapInArrow(search, T.StructType([*kept.schema.fields, *added.fields]))
