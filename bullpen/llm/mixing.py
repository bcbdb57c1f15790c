"""Interleaves sources so that every prefix of the corpus has their target weights.

Rows of a source form blocks.  By Pfair scheduling, the n-th block of a source with
weight w is released at slot (n-1)/w and due at slot n/w; taking the released block
that is due first keeps every source within one block of its exact share at any
time.  The driver works the schedule out period by period, each going on from the
blocks that the earlier ones placed, so no rounding adds up.  When a source has no
blocks left, the others go on in proportion to their weights.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from itertools import chain, islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bullpen.llm.numbering import number_rows
from bullpen.session import fresh_subdir

WEIGHT_UNITS = 1 << 50  # weights are whole numbers of this sum: their rounding moves no block in any real corpus
PLAN_ROWS = 1000  # runs of blocks that the driver holds at once
BROADCAST_BLOCKS = 1_000_000


def pfair_period(
    weights: dict[int, int], done: dict[int, int] | None = None, period: int | None = None,
) -> dict[int, list[int]]:
    """Slots of each source's blocks in one period, earliest deadline first among those released.

    The period follows the ``done`` blocks of each source; it has as many slots as the
    weights' sum if ``period`` does not say otherwise.
    """
    total = sum(weights.values())
    placed = dict(done or dict.fromkeys(weights, 0))
    start = sum(placed.values())
    places: dict[int, list[int]] = {source: [] for source in weights}
    waiting = [(placed[source] * total // weights[source], source) for source in weights]  # by release
    heapq.heapify(waiting)
    ready: list[tuple[int, int, int]] = []  # by deadline; the larger share wins a tie
    for slot in range(start, start + (period or total)):
        while waiting and waiting[0][0] <= slot:
            _, source = heapq.heappop(waiting)
            due = -(-(placed[source] + 1) * total // weights[source])
            heapq.heappush(ready, (due, -weights[source], source))
        _, _, source = heapq.heappop(ready)
        places[source].append(slot)
        placed[source] += 1
        heapq.heappush(waiting, (placed[source] * total // weights[source], source))
    return places


def schedule(
    blocks: dict[int, int], weights: dict[int, float], period: int, start: int = 0,
) -> Iterator[tuple[int, int, list[int]]]:
    """Runs of blocks as ``(source, its first block, slots)``, the first slot of all being ``start``."""
    left = {source: n for source, n in blocks.items() if n}
    while left:  # a phase, until a source runs out
        total = sum(weights[source] for source in left)
        units = {source: max(1, round(weights[source] / total * WEIGHT_UNITS)) for source in left}
        done = dict.fromkeys(left, 0)
        while all(done[source] < n for source, n in left.items()):
            places = pfair_period(units, done, period)
            ends = [own[left[s] - done[s] - 1] for s, own in places.items() if len(own) >= left[s] - done[s]]
            for source, own in places.items():
                slots = [start + place for place in own if not ends or place <= min(ends)]
                if slots:
                    yield source, blocks[source] - left[source] + done[source], slots
                done[source] += len(slots)
        start += sum(done.values())
        left = {source: n - done[source] for source, n in left.items() if n > done[source]}


def mix_sources(
    rows: DataFrame, order_by: list[str], source_column: str = "source", weights: dict[str | None, float] | None = None,
    exponent: float = 0.5, block_rows: int = 64, period: int = 1024, buckets: int | None = None,
) -> DataFrame:
    """All rows with ``mix_slot`` and ``mix_row``: ordered by both, the sources are mixed to their weights.

    ``weights`` are the sources' target weights; without them a source weighs its number of
    rows to the power ``exponent``, which raises small sources.  A source that ``weights``
    leaves out comes last, after all others.  No row is dropped or repeated; a source's own
    rows come in an order fixed by hashes of ``order_by``.  NULL is a source of its own.
    The driver schedules ``period`` blocks at a time and writes them down, so its memory
    does not grow with the rows.  A source is numbered in ``buckets``, by default of about
    half a million rows.  Columns called ``mix_slot`` or ``mix_row`` are replaced.
    """
    spark = rows.sparkSession
    kept = rows.drop("mix_slot", "mix_row")
    keys = [f"key{i}" for i in range(len(order_by))]
    # Rows travel as one column, so no name of theirs can clash with one used here.
    packed = kept.select(F.struct("*").alias("row"), F.col(source_column).cast("string").alias("source"),
                         *[F.col(c).alias(key) for c, key in zip(order_by, keys, strict=True)])
    counts = packed.groupBy("source").count().collect()
    names = sorted((row["source"] for row in counts), key=lambda s: (s is not None, s))
    sizes = {row["source"]: row["count"] for row in counts}
    blocks = {i: -(-sizes[name] // block_rows) for i, name in enumerate(names)}
    targets = weights if weights is not None else {name: sizes[name] ** exponent for name in names}
    listed = {i: n for i, n in blocks.items() if targets.get(names[i], 0) > 0}
    rest = {i: n for i, n in blocks.items() if i not in listed}
    runs = chain(
        schedule(listed, {i: targets[names[i]] for i in listed}, period),
        schedule(rest, {i: sizes[names[i]] for i in rest}, period, sum(listed.values())))
    folder, columns = fresh_subdir(spark, "mix-plan"), "of string, from long, slots array<long>"
    while True:
        some = [(names[i], first, slots) for i, first, slots in islice(runs, PLAN_ROWS)]
        spark.createDataFrame(some, columns).coalesce(1).write.mode("append").parquet(folder)
        if len(some) < PLAN_ROWS:
            break
    plan = (
        spark.read.schema(columns).parquet(folder).select("of", "from", F.posexplode("slots").alias("turn", "mix_slot"))
        .select("of", (F.col("from") + F.col("turn")).alias("place"), "mix_slot"))
    if sum(blocks.values()) <= BROADCAST_BLOCKS:
        plan = F.broadcast(plan)
    buckets = buckets or max(256, -(-max(sizes.values(), default=0) // 500_000))
    numbered = number_rows(packed, "source", keys, buckets, "number").withColumn("block", F.floor(F.col("number") / block_rows))
    return (
        numbered.join(plan, F.col("source").eqNullSafe(F.col("of")) & (F.col("block") == F.col("place")))
        .select("row.*", "mix_slot", (F.col("number") % block_rows).cast("int").alias("mix_row")))
