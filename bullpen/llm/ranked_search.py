"""Ranks documents for text queries, with a bounded number of accumulators.

Tasks cut their documents into shards and write each as an inverted index of the
queries' terms: for every term the documents that hold it and how often.  A search
takes a query's terms one at a time, the rarest first, and adds what each contributes
to its documents' scores.  Once all remaining terms together cannot lift a new document
to the score that the k-th best has reached already, no further document gets an
accumulator; those that have one are still scored exactly.  A task carries the k best
scores from shard to shard, so later shards stop earlier.  The tasks' short lists are
merged.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bullpen.llm.item_parts import item_parts
from bullpen.llm.storage import utf8
from bullpen.llm.words import ALPHANUMERIC, word_hashes

INDEX_SCHEMA = ("n_docs long, n_terms long, terms array<int>, sizes array<int>, docs binary, counts binary, "
                "lengths binary, ids array<long>")
_INDEX_TYPES = [pa.int64(), pa.int64(), pa.list_(pa.int32()), pa.list_(pa.int32()), pa.binary(), pa.binary(),
                pa.binary(), pa.list_(pa.int64())]
_INDEX_NAMES = [field.split()[0] for field in INDEX_SCHEMA.split(", ")]


@dataclass(frozen=True)
class Postings:
    """Documents of each term: term ``terms[i]`` has the places ``edges[i]`` to ``edges[i + 1]`` of the others."""

    terms: np.ndarray
    edges: np.ndarray
    docs: np.ndarray
    parts: np.ndarray  # of a document's score, before the term's weight
    most: np.ndarray  # of each term's parts


@dataclass(frozen=True)
class Query:
    """A query's terms, rarest first, each with its weight times how often the query has it."""

    terms: list[int]
    weights: list[int]


def count_terms(texts: list[bytes], vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Number of words of each text; then text, vocabulary term and count of each pair that occurs, by term."""
    words, starts, _ = word_hashes(b" ".join(texts), ALPHANUMERIC)
    text = np.searchsorted(np.cumsum([len(text) + 1 for text in texts]), starts, side="right")
    term = np.minimum(np.searchsorted(vocabulary, words), len(vocabulary) - 1)
    known = vocabulary[term] == words
    pairs, counts = np.unique(term[known] * len(texts) + text[known], return_counts=True)
    return np.bincount(text, minlength=len(texts)), pairs % len(texts), pairs // len(texts), counts


def _index(docs: DataFrame, vocabulary, shard_bytes: int, chunk_bytes: int) -> DataFrame:
    """One row per shard: its documents and words in number, and the postings of its vocabulary terms."""

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms_of = vocabulary.value
        chunks: list[tuple] = []
        texts: list[bytes] = []
        ids: list[int | None] = []
        waiting = size = 0

        def close_chunk() -> None:
            nonlocal waiting
            chunks.append((list(ids), *count_terms(texts, terms_of)))
            texts.clear()
            ids.clear()
            waiting = 0

        def close_shard() -> pa.RecordBatch:
            nonlocal size
            first = np.cumsum([0] + [len(chunk[0]) for chunk in chunks])
            lengths = np.concatenate([chunk[1] for chunk in chunks])
            text = np.concatenate([chunk[2] + start for chunk, start in zip(chunks, first, strict=False)])
            term = np.concatenate([chunk[3] for chunk in chunks])
            order = np.argsort(term, kind="stable")
            found, sizes = np.unique(term, return_counts=True)
            held, place = np.unique(text[order], return_inverse=True)
            all_ids = [doc_id for chunk in chunks for doc_id in chunk[0]]
            row = (int((lengths > 0).sum()), int(lengths.sum()), found.tolist(), sizes.tolist(),
                   place.astype("<i4").tobytes(), np.concatenate([chunk[4] for chunk in chunks])[order].astype("<i4").tobytes(),
                   lengths[held].astype("<i8").tobytes(), [all_ids[i] for i in held.tolist()])
            chunks.clear()
            size = 0
            return pa.RecordBatch.from_arrays(
                [pa.array([value], kind) for value, kind in zip(row, _INDEX_TYPES, strict=True)], names=_INDEX_NAMES)

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), utf8(batch["text"]), strict=True):
                ids.append(doc_id)
                texts.append(text)
                waiting += len(text) + 1
                size += len(text) + 1
                if waiting >= chunk_bytes:
                    close_chunk()
                    if size >= shard_bytes:
                        yield close_shard()
        if texts:
            close_chunk()
        if chunks:
            yield close_shard()

    return docs.mapInArrow(index, INDEX_SCHEMA)


def best_of_shard(postings: Postings, query: Query, k: int, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Documents of a shard that may be among the k best, and their exact scores, all at least ``least``."""
    places = np.searchsorted(postings.terms, query.terms)
    lists, bounds = [], []
    for term, weight, place in zip(query.terms, query.weights, places.tolist(), strict=True):
        if place < len(postings.terms) and postings.terms[place] == term:
            own = slice(postings.edges[place], postings.edges[place + 1])
            lists.append((postings.docs[own], weight, postings.parts[own]))
            bounds.append(weight * int(postings.most[place]))
    remaining, reached = sum(bounds), 0
    scores = np.zeros(int(postings.docs.max(initial=-1)) + 1, np.int64)
    done = 0
    for (docs, weight, parts), bound in zip(lists, bounds, strict=True):
        if remaining < reached and len(scores) >= k:
            least = max(least, int(np.partition(scores, len(scores) - k)[len(scores) - k]))
        if remaining < least:
            break
        scores[docs] += weight * parts
        remaining, reached, done = remaining - bound, reached + bound, done + 1
    found = np.flatnonzero(scores)
    total = scores[found]
    for docs, weight, parts in lists[done:]:
        place = np.minimum(np.searchsorted(docs, found), len(docs) - 1)
        total += np.where(docs[place] == found, weight * parts[place], 0)
    good = total >= max(least, 1)
    return found[good], total[good]


def _search(index: DataFrame, queries, k: int, n_docs: int, n_terms: int) -> DataFrame:
    """The k best documents of each query among those of a task."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: list[list[tuple[int, bool, int]]] = [[] for _ in queries.value]
        for batch in batches:
            for row in range(batch.num_rows):
                terms, sizes = (np.asarray(batch[name][row].as_py(), np.int64) for name in ("terms", "sizes"))
                docs, counts = (np.frombuffer(batch[name][row].as_py(), "<i4").astype(np.int64) for name in ("docs", "counts"))
                if not len(docs):
                    continue
                norm = 75 + 25 * np.frombuffer(batch["lengths"][row].as_py(), "<i8") * n_docs // n_terms
                parts = 1_000_000_000 * counts // (1000 * counts + 12 * norm[docs])
                edges = np.append(0, np.cumsum(sizes))
                postings = Postings(terms, edges, docs, parts, np.maximum.reduceat(parts, edges[:-1]))
                ids = batch["ids"][row].as_py()
                for query, own in zip(queries.value, best, strict=True):
                    found, scores = best_of_shard(postings, query, k, -own[-1][0] if len(own) == k else 0)
                    own += [(-score, ids[doc] is None, ids[doc] or 0)
                            for doc, score in zip(found.tolist(), scores.tolist(), strict=True)]
                    own.sort()
                    del own[k:]
        rows = [(number, None if unknown else doc_id, -score)
                for number, own in enumerate(best) for score, unknown, doc_id in own]
        columns = list(zip(*rows, strict=True)) or [[]] * 3
        yield pa.RecordBatch.from_arrays(
            [pa.array(columns[0], pa.int32()), pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.int64())],
            names=["query", "doc_id", "score"])

    return index.mapInArrow(search, "query int, doc_id long, score long")


def term_weight(n_docs: int, holding: int) -> int:
    """A term's weight: larger the fewer of all documents hold it."""
    return math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding + 1)))


def search_ranked(
    docs: DataFrame, queries: DataFrame, folder: str, k: int = 20, id_column: str = "item_id",
    text_column: str = "text", docs_id: str = "doc_id", docs_text: str = "text",
    part_chars: int = 16 << 20, shard_bytes: int = 32 << 20, chunk_bytes: int = 2 << 20,
) -> DataFrame:
    """The ``k`` documents that fit each query best: ``id_column, rank, doc_id, score``.

    Terms are runs of letters, digits and characters beyond ASCII, with A-Z in lower case.
    A term counts more the fewer documents hold it and the oftener one document does,
    with diminishing returns and relative to the document's length (BM25 in whole
    numbers: saturation 1.2, length share 0.25).  Equal scores rank by smaller id, rows
    without an id last; a document without any of the terms is not returned.  NULL texts
    have no terms.  Repeated document rows are ranked each; the different texts of one
    query id make one query.

    Queries are searched in parts of ``part_chars`` characters, so their number is not
    limited.  ``folder`` must be new and lie on storage that all executors share.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(docs_id).cast("long").alias("doc_id"), F.col(docs_text).cast("string").alias("text"))
    key = T.StructType([T.StructField("query", T.IntegerType()), T.StructField(id_column, queries.schema[id_column].dataType)])
    results = []
    for number, part in enumerate(item_parts(queries, id_column, text_column, part_chars)):
        words = [word_hashes(" ".join(own).encode(), ALPHANUMERIC)[0] for _, own in part]
        vocabulary = np.unique(np.concatenate(words))
        if not len(vocabulary):
            continue
        path = f"{folder}/index-{number}"
        _index(texts, spark.sparkContext.broadcast(vocabulary), shard_bytes, chunk_bytes).write.parquet(path)
        index = spark.read.parquet(path)
        n_docs, n_terms = index.agg(F.sum("n_docs"), F.sum("n_terms")).first()
        # One row per term of this part's queries.
        holding = dict(
            index.select(F.explode(F.arrays_zip("terms", "sizes")).alias("x")).groupBy("x.terms").agg(F.sum("x.sizes"))
            .collect())
        asked = []
        for own in words:
            terms = Counter(t for t in np.searchsorted(vocabulary, own).tolist() if t in holding)
            rarest = sorted(terms, key=lambda t: (holding[t], t))
            asked.append(Query(rarest, [terms[t] * term_weight(n_docs, holding[t]) for t in rarest]))
        found = _search(index, spark.sparkContext.broadcast(asked), k, n_docs or 0, n_terms or 0)
        ids = spark.createDataFrame([(i, item_id) for i, (item_id, _) in enumerate(part)], key)
        best_first = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
        ranked = found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)
        results.append(ranked.join(F.broadcast(ids), "query").select(id_column, "rank", "doc_id", "score"))
    if not results:
        return spark.createDataFrame([], T.StructType([key[1]])).selectExpr(
            f"`{id_column}`", "0 AS rank", "0L AS doc_id", "0L AS score")
    first, *others = results
    for other in others:
        first = first.unionAll(other)
    return first
