"""Moves rows from existing shards to new ones so that the fewest bytes change shard.

Row sizes are summed per shard and block, a block being the rows of a shard that
share a hash value.  A minimum-cost flow from the old shards' sizes to the new
capacities says how many bytes go where; whole blocks then fill these transfers.
Only shards that lose or gain blocks are written anew.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def min_cost_flow(supplies: list[int], capacities: list[int]) -> list[list[int]]:
    """Bytes to send from each old shard to each new one; what stays at its number costs nothing.

    Sends along cheapest remaining paths (Bellman-Ford) until all supplies are placed.
    """
    if sum(supplies) > sum(capacities):
        raise ValueError("the new shards cannot hold all rows")
    old, new = len(supplies), len(capacities)
    source, sink = old + new, old + new + 1
    room: dict[int, dict[int, int]] = defaultdict(dict)
    cost: dict[tuple[int, int], int] = {}

    def arc(a: int, b: int, size: int, price: int) -> None:
        room[a][b], room[b][a] = size, 0
        cost[a, b], cost[b, a] = price, -price

    for i, size in enumerate(supplies):
        arc(source, i, size, 0)
        for j in range(new):
            arc(i, old + j, size, int(i != j))
    for j, size in enumerate(capacities):
        arc(old + j, sink, size, 0)
    left = sum(supplies)
    while left:
        distance, before = {source: 0}, {}
        for _ in range(old + new + 2):
            changed = False
            for a in list(distance):
                for b, free in room[a].items():
                    if free and distance[a] + cost[a, b] < distance.get(b, 1 << 60):
                        distance[b], before[b], changed = distance[a] + cost[a, b], a, True
            if not changed:
                break
        path, node = [], sink
        while node != source:
            path.append((before[node], node))
            node = before[node]
        sent = min(left, *(room[a][b] for a, b in path))
        for a, b in path:
            room[a][b] -= sent
            room[b][a] += sent
        left -= sent
    return [[room[old + j][i] for j in range(new)] for i in range(old)]


def assign_blocks(
    blocks: list[tuple[int, int, int, int]], shards: int,
) -> list[tuple[int, int, int, int]]:
    """New shard and first slot of each block, from ``(old shard, block, rows, bytes)``.

    Each shard may hold an equal share of the bytes.  The largest blocks are placed
    first, each where its old shard still has most to send.
    """
    total = sum(size for *_, size in blocks)
    capacities = [total // shards + (j < total % shards) for j in range(shards)]
    by_old: dict[int, list[tuple[int, int, int]]] = defaultdict(list)
    for old, block, rows, size in blocks:
        by_old[old].append((size, block, rows))
    numbers = sorted(by_old)
    supplies = [0] * (max(numbers, default=-1) + 1)
    for old in numbers:
        supplies[old] = sum(size for size, *_ in by_old[old])
    flows = min_cost_flow(supplies, capacities)
    short, slots, plan = [0] * shards, [0] * shards, []
    for old in numbers:
        needs = [sent + behind if sent else 0 for sent, behind in zip(flows[old], short, strict=True)]
        open_to = [j for j in range(shards) if flows[old][j]]
        for size, block, rows in sorted(by_old[old], reverse=True):
            to = max(open_to, key=lambda j: (needs[j], j == old))
            needs[to] -= size
            plan.append((old, block, to, slots[to]))
            slots[to] += rows
        for j in open_to:
            short[j] = needs[j]
    return plan


def reshard(
    rows: DataFrame, folder: str, old_shard: Column, shards: int, size: Column,
    order_by: list[str], blocks: int | None = None,
) -> DataFrame:
    """All rows with ``shard`` and ``slot`` (a gapless number from 0 in each shard), as they lie now.

    ``old_shard`` is the number of the shard a row lies in, below ``shards``; ``size`` its
    bytes, at least 1.  ``order_by`` names columns that tell rows apart; equal rows are all
    kept.  Shards of which a block leaves or which receive one are written to ``folder``,
    which must be new; the others stay where they are.  A shard is cut into ``blocks``, by
    default of at most about a million rows; the driver holds one sum for each.  Columns
    named ``shard`` or ``slot`` are replaced.
    """
    blocks = blocks or max(1024, -(-rows.count() // 1_000_000))
    keys = [f"key{i}" for i in range(len(order_by))]
    kept = [c for c in rows.columns if c not in ("shard", "slot")]
    # Rows travel as one column, so no name of theirs can clash with one used here.
    placed = rows.select(
        F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"), old_shard.cast("int").alias("old"), size.alias("size"),
        F.pmod(F.xxhash64(*order_by), F.lit(blocks)).cast("int").alias("block"),
        *[F.col(c).alias(key) for c, key in zip(order_by, keys, strict=True)])
    sums = placed.groupBy("old", "block").agg(F.count("*"), F.sum("size")).collect()
    plan = assign_blocks(sorted(map(tuple, sums)), shards)
    changed = sorted({shard for old, _, to, _ in plan if old != to for shard in (old, to)})
    # At most shards * blocks rows, so the plan is small at any size of the data.
    planned = rows.sparkSession.createDataFrame(plan, "old int, block int, shard int, first long")
    within = Window.partitionBy("old", "block").orderBy(*keys)
    numbered = placed.join(F.broadcast(planned), ["old", "block"]).select(
        "row.*", "shard", (F.col("first") + F.row_number().over(within) - 1).alias("slot"))
    is_changed = F.col("shard").isin(changed)
    numbered.where(is_changed).write.partitionBy("shard").parquet(f"{folder}/shards")
    written = rows.sparkSession.read.schema(numbered.schema).parquet(f"{folder}/shards")
    if len(changed) == shards:
        return written
    return written.unionByName(numbered.where(~is_changed))
