"""Joins documents whose sets of word n-grams are similar, and groups them by their links.

The join is exact on candidate groups: documents that agree in a band of min-hash
values are brought together, and within a group a signature tree finds the pairs
that can be similar and compares their whole sets.  A pair at the threshold agrees
in no band with a probability below 1e-9, about that of a hash collision; more
similar pairs are missed still more rarely.  Texts with equal sets are compared once.

A group too large for a task is cut into blocks, and each pair of blocks is compared
by a task of its own.  Tasks return counts and the links that hold their sets
together, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, log, log1p

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bullpen.llm.components import connected_components
from bullpen.llm.signature_tree import SignatureTree
from bullpen.llm.storage import utf8
from bullpen.llm.words import NOT_SPACE, mix, shingle_hashes, word_hashes
from bullpen.session import fresh_subdir

MISSED = 4e-10  # probability that a pair at the threshold agrees in no band
BAND_VALUES = 500  # min-hash values of a text at most; only very low thresholds take more
BLOCK_WEIGHT = 500_000  # n-grams that a task compares at once, each set counting 100 more
BROADCAST_SETS = 1_000_000
COMMON_SETS = 1000


def shingles(text: bytes, length: int) -> np.ndarray:
    return shingle_hashes(word_hashes(text, NOT_SPACE)[0], length)


def set_hash(elements: np.ndarray) -> int:
    """One number for a whole set."""
    total = np.array([mix(elements).sum(dtype=np.uint64) + np.uint64(len(elements))])
    return int(mix(total).view(np.int64)[0])


def band_factors(percent: int) -> np.ndarray:
    """Factors of the min-hash values, a row per band: 80 bands of 5 values at 75 percent and above.

    Lower thresholds need shorter bands or more of them to bring all similar pairs together.
    """
    share = min(percent, 75) / 100
    shapes = [(ceil(log(MISSED) / log1p(-share**values)), values) for values in (5, 4, 3, 2, 1)]
    shape = next((s for s in shapes if s[0] * s[1] <= BAND_VALUES), shapes[-1])
    return np.random.default_rng(20240501).integers(0, 1 << 31, shape, dtype=np.uint32) * 2 + 1


def band_keys(elements: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """A key per band of min-hash values; sets with similarity s share one of n values with probability ``s**n``."""
    short = (elements >> np.uint64(32)).astype(np.uint32)
    least = np.full(factors.size, 0xFFFFFFFF, np.uint32)
    for start in range(0, len(short), 1024):
        np.minimum(least, np.multiply.outer(factors.ravel(), short[start:start + 1024]).min(axis=1), out=least)
    keys = np.arange(len(factors), dtype=np.uint64)
    for column in least.reshape(factors.shape).T:
        keys = mix(keys + column)
    return keys.view(np.int64)


def _sketches(docs: DataFrame, length: int, percent: int) -> DataFrame:
    factors = band_factors(percent)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingles(text, length) for text in utf8(batch["text"])]
            yield pa.RecordBatch.from_arrays([
                batch["doc_id"], pa.array([len(s) for s in sets], pa.int64()),
                pa.array([set_hash(s) if len(s) else None for s in sets], pa.int64()),
                pa.array([band_keys(s, factors) if len(s) else None for s in sets], pa.list_(pa.int64())),
            ], names=["doc_id", "n_shingles", "set", "bands"])

    return docs.mapInArrow(sketch, "doc_id long, n_shingles long, set long, bands array<long>")


def _candidate_groups(sketches: DataFrame) -> DataFrame:
    """``node`` and ``root`` of each set that shares a band with another set, directly or through others."""
    rows = sketches.select("set", F.explode("bands").alias("band"))
    shared = rows.groupBy("band").agg(F.min("set").alias("b"), F.max("set").alias("last")).where("b < last")
    return connected_components(rows.join(shared, "band").select(F.col("set").alias("a"), "b"))


def _compare(batches: Iterator[pa.RecordBatch], length: int, percent: int) -> Iterator[pa.RecordBatch]:
    """Links within runs of rows that have the same ``root, low, high``; rows come sorted by these."""
    waiting: list[tuple] = []  # (group, set, block, copies, elements)
    weight, last, group = 0, None, -1

    def flush() -> pa.RecordBatch:
        order = sorted(range(len(waiting)), key=lambda i: (waiting[i][0], len(waiting[i][4])))
        groups, sets, blocks, copies = (np.array([waiting[i][k] for i in order], np.int64) for k in range(4))
        sizes = np.array([len(waiting[i][4]) for i in order], np.int64)
        tree = SignatureTree(np.concatenate([waiting[i][4] for i in order]), sizes, groups)
        within = blocks >= 0  # rows of a pair of different blocks have the complement of their block
        links, roots = np.zeros(len(sets), np.int64), np.arange(len(sets))
        for one, others in tree.similar_pairs(percent):
            others = others[within[others] | (blocks[others] != blocks[one])]
            if len(others):
                links[one] += copies[others].sum()
                links[others] += copies[one]
                joined = np.unique(roots[np.append(others, one)])
                if len(joined) > 1:
                    roots[np.isin(roots, joined)] = joined[0]
        found = np.flatnonzero(links)
        return pa.RecordBatch.from_arrays(
            [pa.array(sets[found]), pa.array(sets[roots[found]]), pa.array(links[found])], names=["a", "b", "links"])

    for batch in batches:
        columns = (batch[c].to_pylist() for c in ("root", "low", "high", "set", "block", "copies"))
        for (root, low, high, own, block, copies), text in zip(
            zip(*columns, strict=True), utf8(batch["text"]), strict=True
        ):
            if (root, low, high) != last:
                if weight >= BLOCK_WEIGHT:
                    yield flush()
                    waiting, weight = [], 0
                last, group, seen = (root, low, high), group + 1, set()
            elements = shingles(text, length)
            # Other texts under the same id, and repeated rows, are not the text that was asked for.
            if own not in seen and len(elements) and set_hash(elements) == own:
                seen.add(own)
                waiting.append((group, own, block if low == high else ~block, copies, elements))
                weight += len(elements) + 100
    if waiting:
        yield flush()


def similar_documents(
    docs: DataFrame, length: int = 5, percent: int = 75, id_column: str = "doc_id", text_column: str = "text",
) -> DataFrame:
    """Per document ``n_shingles``, ``component_id`` and ``n_links``.

    Documents link when their sets of ``length``-word runs have ``100 * shared >= percent *
    united`` elements; words are parted by ASCII white space and A-Z is lowered.  A text
    with fewer words is one run; one without words, NULL or empty, links with nothing.
    ``component_id`` is the smallest id reachable by links, ``n_links`` the number of other
    documents linked directly.  One row per input row; repeated rows link with each other,
    and rows without an id take part like others.
    """
    if not 1 <= percent <= 100:
        raise ValueError(f"percent must be from 1 to 100, not {percent}")
    spark = docs.sparkSession
    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text"))

    def stored(rows: DataFrame, label: str) -> DataFrame:
        folder = fresh_subdir(spark, label)
        rows.write.parquet(folder)
        return spark.read.parquet(folder)

    sketches = stored(_sketches(texts, length, percent), "sketches")
    sets = sketches.where("n_shingles > 0").groupBy("set").agg(
        F.min("doc_id").alias("first_id"), F.count("*").alias("copies"), F.first("n_shingles").alias("size"))
    groups = stored(_candidate_groups(sketches).withColumnRenamed("node", "set").join(sets, "set"), "groups")
    blocks = groups.groupBy("root").agg(F.ceil(F.sum(F.col("size") + 100) / BLOCK_WEIGHT).cast("int").alias("blocks"))
    members = groups.join(blocks, "root").withColumn("block", F.pmod(F.xxhash64("set"), F.col("blocks")).cast("int"))
    if groups.count() <= BROADCAST_SETS:
        members = F.broadcast(members)
    keys = ["root", "low", "high"]
    # A set meets every block of its group.  Only the joined texts are repeated for that, in the tasks:
    # the members stay one row per set, so the count above bounds what is broadcast.
    compared = (
        texts.join(members, texts["doc_id"].eqNullSafe(members["first_id"]))
        .select("root", "set", "block", "copies", "text", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
        .select("root", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
                "set", "block", "copies", "text").repartition(*keys).sortWithinPartitions(*keys))
    links = stored(compared.mapInArrow(lambda b: _compare(b, length, percent), "a long, b long, links long"), "links")
    roots = connected_components(links.select("a", "b")).withColumnRenamed("node", "set")
    first = roots.join(sets, "set").groupBy("root").agg(F.min("first_id").alias("component_id"))
    linked = links.groupBy(F.col("a").alias("set")).agg(F.sum("links").alias("links"))
    named = stored(
        sets.join(roots.join(first, "root"), "set", "left").join(linked, "set", "left")
        .select("set", "copies", F.coalesce("component_id", "first_id").alias("component_id"),
                (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")), "named")
    # Fewer than COMMON_SETS sets can each belong to more than that fraction of the rows.  Their rows, and
    # those without a set, stay where they are; those of the other sets spread evenly by their set.
    common = F.broadcast(named.where(F.col("copies") * COMMON_SETS > sketches.count()))
    rows = sketches.drop("bands")
    kept = rows.join(common, "set", "left").where("set IS NULL OR copies IS NOT NULL")
    moved = rows.where("set IS NOT NULL").join(common, "set", "left_anti").join(named, "set")
    return kept.unionByName(moved).select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"))
