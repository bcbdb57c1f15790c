"""Exact nearest neighbours by a block matrix join on vectors rounded to 8-bit integers.

Queries and candidates are cut into blocks, and each pair of blocks is a tile.  In a
tile one product of integer matrices gives all distances between rounded vectors.
A true distance differs from that by no more than the two rounding errors, so a
candidate whose lower bound exceeds the k-th smallest upper bound cannot be among
the k nearest; the others' distances are computed from the original vectors.  Each
tile keeps the k best of every query, and these short lists are merged.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TILE_SCHEMA = "query_id long, vec_id long, score double"


def _usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    return vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def _matrix(table: pa.Table) -> np.ndarray:
    flat = table["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return flat.astype(np.float64).reshape(table.num_rows, -1)


def _distinct(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Ids and vectors, one for each id: of several, the first in the order of their components."""
    ids, vectors = table["vec_id"].to_numpy(), _matrix(table)
    order = np.argsort(ids, kind="stable")
    if (ids[order][1:] == ids[order][:-1]).any():
        order = np.lexsort((*vectors.T[::-1], ids))
    ids = ids[order]
    first = np.append(True, ids[1:] != ids[:-1])
    return ids[first], vectors[order][first]


def rounded(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """8-bit integers, the scale of each vector, and how far rounding moved it."""
    scale = np.abs(vectors).max(axis=1) / 127
    whole = np.rint(vectors / scale[:, None]).astype(np.int8)
    return whole, scale, np.sqrt(((vectors - whole * scale[:, None]) ** 2).sum(axis=1))


def nearest_in_tile(
    queries: np.ndarray, query_ids: np.ndarray, candidates: np.ndarray, ids: np.ndarray, k: int, rows: int = 256,
) -> list[tuple[int, int, float]]:
    """The k nearest candidates of each query, other than itself: ``(query id, id, distance)``."""
    q8, q_scale, q_error = rounded(queries)
    c8, c_scale, c_error = rounded(candidates)
    # Products of 8-bit integers are whole numbers that these floats hold exactly.
    exact = np.float32 if queries.shape[1] * 127 * 127 < 1 << 24 else np.float64
    columns = c8.astype(exact).T
    c_square = (c8.astype(np.float64) ** 2).sum(axis=1) * c_scale**2
    found = []
    for start in range(0, len(queries), rows):
        part = slice(start, start + rows)
        q_square = (q8[part].astype(np.float64) ** 2).sum(axis=1) * q_scale[part] ** 2
        square = (q8[part].astype(exact) @ columns) * (-2 * q_scale[part, None] * c_scale)
        square += q_square[:, None] + c_square
        distance = np.sqrt(np.maximum(square, 0, out=square), out=square)
        # The last term covers the rounding of double precision itself.
        slack = q_error[part, None] + c_error + 1e-6 * (np.sqrt(q_square)[:, None] + np.sqrt(c_square))
        distance[query_ids[part, None] == ids] = np.inf
        most = np.partition(distance + slack, min(k, len(ids)) - 1, axis=1)[:, min(k, len(ids)) - 1]
        left, right = np.nonzero((distance - slack <= most[:, None]) & (distance < np.inf))
        score = np.sqrt(((queries[part][left] - candidates[right]) ** 2).sum(axis=1))
        ends = np.searchsorted(left, np.arange(len(q_square) + 1))
        for i, query in enumerate(query_ids[part].tolist()):
            own = slice(ends[i], ends[i + 1])
            best = heapq.nsmallest(k, zip(score[own].tolist(), ids[right[own]].tolist(), strict=True))
            found += [(query, other, value) for value, other in best]
    return found


def nearest_neighbours(
    vectors: DataFrame, is_query: Column, k: int, id_column: str = "vec_id", vector_column: str = "embedding",
    query_block: int = 4096, candidate_block: int = 8192,
) -> DataFrame:
    """The ``k`` nearest rows of each query row by Euclidean distance: ``query_id, rank, vec_id, score``.

    Equal distances rank by smaller id.  Vectors that are NULL or zero or have a NULL or
    non-finite component take no part, nor do rows without an id; vectors of different
    lengths are never compared.  Rows repeated under one id count as one.
    """
    rows = vectors.where(F.col(id_column).isNotNull() & _usable(F.col(vector_column))).select(
        F.col(id_column).cast("long").alias("vec_id"), F.col(vector_column).cast("array<double>").alias("vector"),
        F.coalesce(is_query, F.lit(False)).alias("is_query"), F.size(vector_column).alias("length"))
    n, asked = rows.agg(F.count("*"), F.count_if("is_query")).first()
    across, down = -(-asked // query_block) or 1, -(-n // candidate_block) or 1
    block = F.xxhash64("vec_id")
    queries = rows.where("is_query").select(
        "vec_id", "vector", "length", F.pmod(block, F.lit(across)).cast("int").alias("across"),
        F.explode(F.sequence(F.lit(0), F.lit(down - 1))).alias("down"))
    candidates = rows.select(
        "vec_id", "vector", "length", F.pmod(block, F.lit(down)).cast("int").alias("down"),
        F.explode(F.sequence(F.lit(0), F.lit(across - 1))).alias("across"))

    def tile(left: pa.Table, right: pa.Table) -> pa.Table:
        found = []
        if left.num_rows and right.num_rows:
            (query_ids, asked_for), (ids, others) = _distinct(left), _distinct(right)
            found = nearest_in_tile(asked_for, query_ids, others, ids, k)
        columns = list(zip(*found, strict=True)) or [[]] * 3
        return pa.table([pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()),
                         pa.array(columns[2], pa.float64())], names=["query_id", "vec_id", "score"])

    keys = ["length", "across", "down"]
    best = queries.groupBy(*keys).cogroup(candidates.groupBy(*keys)).applyInArrow(tile, TILE_SCHEMA)
    nearest_first = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (
        best.withColumn("rank", F.row_number().over(nearest_first))
        .where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
    )
