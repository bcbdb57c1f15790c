"""Groups vectors around centroids, reading most vectors as a few bits per dimension.

The vectors lie in files of fixed-width records.  Beside them a table, the
approximations, has one row per block of vectors: the range of every dimension, which is
cut into 64 cells, and for every vector the cells it falls in, six bits each.  With
the squared distances from a centroid to the near and far end of each cell in lookup
tables, a vector's cells give an interval that holds its distance to each centroid.
Where one interval lies below all others the nearest centroid is known.  Only where
intervals overlap, or where a vector changes its group and so the groups' sums, is the
vector itself fetched from its file.

All sums and distances are whole numbers, so results do not depend on how the vectors
are spread.  Tables name the files of tasks that succeeded; what a lost executor left
behind is never read.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bullpen.llm.storage import filesystem

BLOCK_SCHEMA = "file string, first long, extent binary, cells binary, nearest binary, change array<long>"
FOUND_SCHEMA = "id long, cluster int, distance long"
BITS = 6
CELLS = 1 << BITS
_TYPES = [pa.string(), pa.int64(), pa.binary(), pa.binary(), pa.binary(), pa.list_(pa.int64())]
_NAMES = [field.split()[0] for field in BLOCK_SCHEMA.split(", ")]


def record_type(length: int) -> np.dtype:
    return np.dtype([("known", "u1"), ("id", "<i8"), ("vector", "<i4", (length,))])


def approximate(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least value and width of each dimension, and each vector's cells, four packed into three bytes.

    The cells of a dimension are equally wide.
    """
    least = vectors.min(axis=0).astype("<i8")
    width = vectors.max(axis=0) - least + 1
    cells = np.zeros((len(vectors), -(-vectors.shape[1] // 4) * 4), "<u4")
    cells[:, :vectors.shape[1]] = (vectors - least) * CELLS // width
    packed = (cells.reshape(len(vectors), -1, 4) << np.arange(4, dtype="<u4") * BITS).sum(axis=2, dtype="<u4")
    return np.stack([least, width]), packed[:, :, None].view(np.uint8)[:, :, :3].reshape(len(vectors), -1)


def distance_intervals(
    extent: np.ndarray, packed: np.ndarray, centroids: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest squared distance of each vector to each centroid, as far as its cells tell."""
    least, width = extent[:, :, None, None]  # dimension, cell, centroid
    cell, at = np.arange(CELLS)[:, None], centroids.T[:, None]
    low, high = least - -cell * width // CELLS, least - -(cell + 1) * width // CELLS - 1
    near = np.maximum(np.maximum(low - at, at - high), 0) ** 2
    far = np.maximum(np.abs(low - at), np.abs(high - at)) ** 2
    tables = np.concatenate([near, far], axis=2)
    words = np.zeros((len(packed), packed.shape[1] // 3, 4), np.uint8)
    words[:, :, :3] = packed.reshape(len(packed), -1, 3)
    words = words.view("<u4")[:, :, 0]
    total = np.zeros((len(packed), tables.shape[2]), np.int64)
    for dimension, table in enumerate(tables):
        total += table[words[:, dimension // 4] >> np.uint32(dimension % 4 * BITS) & np.uint32(CELLS - 1)]
    return total[:, :len(centroids)], total[:, len(centroids):]


def nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Number of each vector's nearest centroid, the smallest of several."""
    square = (centroids**2).sum(axis=1) - 2 * (vectors @ centroids.T)
    return square.argmin(axis=1)


def assign(
    extent: np.ndarray, cells: np.ndarray, before: np.ndarray, centroids: np.ndarray,
    fetch: Callable[[np.ndarray], np.ndarray],
) -> tuple[np.ndarray, np.ndarray, int]:
    """Nearest centroids, the change of each group's count and sums, and how many vectors were fetched."""
    low, high = distance_intervals(extent, cells, centroids)
    possible = low <= high.min(axis=1, keepdims=True)
    nearest = possible.argmax(axis=1)
    undecided = possible.sum(axis=1) > 1
    rows = np.flatnonzero(undecided | (nearest != before))
    change = np.zeros((len(centroids), centroids.shape[1] + 1), np.int64)
    if len(rows):
        vectors = fetch(rows)
        own = undecided[rows]
        nearest[rows[own]] = nearest_centroids(vectors[own], centroids)
        moved = nearest[rows] != before[rows]
        counted = np.column_stack([np.ones(moved.sum(), np.int64), vectors[moved]])
        old, new = before[rows][moved], nearest[rows][moved]
        np.add.at(change, new, counted)
        np.subtract.at(change, old[old >= 0], counted[old >= 0])
    return nearest, change, len(rows)


def _fetch(source: pa.NativeFile, first: int, kind: np.dtype, rows: np.ndarray, near: int = 64) -> np.ndarray:
    """The records at ``rows`` (ascending, counted from ``first``); rows close together are read at once."""
    runs = np.split(rows, np.flatnonzero(np.diff(rows) > near) + 1)
    found = []
    for run in runs:
        start, stop = int(run[0]), int(run[-1]) + 1
        data = source.read_at((stop - start) * kind.itemsize, (first + start) * kind.itemsize)
        found.append(np.frombuffer(data, kind)[run - start])
    return np.concatenate(found)


def _fetch_vectors(source: pa.NativeFile, first: int, kind: np.dtype, rows: np.ndarray) -> np.ndarray:
    return _fetch(source, first, kind, rows)["vector"].astype(np.int64)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(column, kind) for column, kind in zip(zip(*rows, strict=True), _TYPES, strict=True)], names=_NAMES)


def _write_blocks(rows: DataFrame, folder: str, length: int, block_rows: int) -> DataFrame:
    """Write the vectors' files and describe their blocks."""
    kind = record_type(length)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = filesystem(folder)
        name, stream, first = f"{uuid.uuid4().hex}.vectors", None, 0
        waiting: list[np.ndarray] = []

        def block() -> pa.RecordBatch:
            nonlocal first, stream
            if stream is None:
                store.create_dir(path, recursive=True)
                stream = store.open_output_stream(f"{path}/{name}", buffer_size=1 << 20)
            records = np.concatenate(waiting)
            waiting.clear()
            stream.write(records.tobytes())
            extent, cells = approximate(records["vector"])
            none = np.full(len(records), -1, "<i4")
            first += len(records)
            return _batch([(name, first - len(records), extent.tobytes(), cells.tobytes(), none.tobytes(), None)])

        for batch in batches:
            records = np.zeros(batch.num_rows, kind)
            records["known"] = batch["id"].is_valid().to_numpy(zero_copy_only=False)
            records["id"] = batch["id"].fill_null(0).to_numpy(zero_copy_only=False)
            records["vector"] = batch["vector"].flatten().to_numpy(zero_copy_only=False).reshape(-1, length)
            waiting.append(records)
            if sum(map(len, waiting)) >= block_rows:
                yield block()
        if sum(map(len, waiting)):
            yield block()
        if stream is not None:
            stream.close()

    return rows.mapInArrow(write, BLOCK_SCHEMA)


def _blocks(batch: pa.RecordBatch, length: int) -> Iterator[tuple]:
    """File, first row, extent, cells and nearest centroids of each block."""
    for file, first, extent, cells, nearest in zip(*(batch[name].to_pylist() for name in _NAMES[:5]), strict=True):
        before = np.frombuffer(nearest, "<i4")
        yield (file, first, np.frombuffer(extent, "<i8").reshape(2, length),
               np.frombuffer(cells, np.uint8).reshape(len(before), -1), before)


def _round(blocks: DataFrame, folder: str, centroids: np.ndarray) -> DataFrame:
    """The blocks with new nearest centroids, and one row per task with the change of counts and sums."""
    length = centroids.shape[1]
    kind = record_type(length)

    def step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = filesystem(folder)
        total = np.zeros((len(centroids), length + 1), np.int64)
        for batch in batches:
            for file, first, extent, cells, before in _blocks(batch, length):
                with store.open_input_file(f"{path}/{file}") as source:
                    nearest, change, _ = assign(
                        extent, cells, before, centroids, partial(_fetch_vectors, source, first, kind))
                total += change
                yield _batch([(file, first, extent.tobytes(), cells.tobytes(), nearest.astype("<i4").tobytes(), None)])
        yield _batch([(None, None, None, None, None, total.ravel().tolist())])

    return blocks.mapInArrow(step, BLOCK_SCHEMA)


def _measure(blocks: DataFrame, folder: str, centroids: np.ndarray) -> DataFrame:
    """Id, nearest centroid and squared distance of every vector."""
    length = centroids.shape[1]
    kind = record_type(length)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = filesystem(folder)
        for batch in batches:
            for file, first, extent, cells, before in _blocks(batch, length):
                with store.open_input_file(f"{path}/{file}") as source:
                    records = _fetch(source, first, kind, np.arange(len(before)))
                vectors = records["vector"].astype(np.int64)
                nearest, _, _ = assign(extent, cells, before, centroids, vectors.__getitem__)
                distance = ((vectors - centroids[nearest]) ** 2).sum(axis=1)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(records["id"], mask=records["known"] == 0), pa.array(nearest, pa.int32()),
                     pa.array(distance, pa.int64())], names=["id", "cluster", "distance"])

    return blocks.mapInArrow(measure, FOUND_SCHEMA)


def whole_vectors(vectors: DataFrame, id_column: str, vector_column: str, length: int, scale: int) -> DataFrame:
    """``id`` and ``vector``, its components times ``scale`` rounded down, of the rows that can be clustered."""
    vector = F.col(vector_column).cast("array<double>")
    most = int((2**62 / length) ** 0.5 / 2)  # up to here all squared distances fit a long
    fits = F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x * scale) < most), F.lit(False)))
    return vectors.where((F.size(vector) == length) & fits).select(
        F.col(id_column).cast("long").alias("id"),
        F.transform(vector, lambda x: F.floor(x * scale).cast("int")).alias("vector"))


def cluster_vectors(
    vectors: DataFrame, folder: str, order: Callable[[Column], Column], centroids: int = 16, rounds: int = 3,
    length: int = 64, scale: int = 64, id_column: str = "vec_id", vector_column: str = "embedding",
    block_rows: int = 1 << 15,
) -> tuple[DataFrame, np.ndarray]:
    """``id, cluster, distance`` of every vector, and the final centroids by number.

    Components count as whole numbers: times ``scale``, rounded down.  The first
    centroids are the vectors that come first by ``order`` of their id (equal ones by
    id and vector); each round moves every centroid to its group's mean, rounded down,
    or leaves it where the group is empty.  Of equally near centroids the smallest number
    counts.  With fewer vectors than ``centroids``, each is one.

    Vectors of another length, NULL ones, and ones with a NULL, non-finite or extremely large
    component (beyond 2,097,152 at the given defaults) take no part.  Rows without an id are
    clustered but never start a centroid; repeated rows count as often as they occur.
    ``folder`` must be new and lie on storage that all executors share.
    """
    spark = vectors.sparkSession
    rows = whole_vectors(vectors, id_column, vector_column, length, scale)
    first = rows.where("id IS NOT NULL").orderBy(order(F.col("id")), "id", "vector").limit(centroids).collect()
    at = np.array([row.vector for row in first], np.int64).reshape(-1, length)
    if not len(at):
        at = np.zeros((1, length), np.int64)  # only rows without ids, if any
    _write_blocks(rows, f"{folder}/vectors", length, block_rows).write.parquet(f"{folder}/round-0")
    sums = np.zeros((len(at), length + 1), np.int64)
    for number in range(1, rounds + 1):
        blocks = spark.read.parquet(f"{folder}/round-{number - 1}").where("file IS NOT NULL")
        _round(blocks, f"{folder}/vectors", at).write.parquet(f"{folder}/round-{number}")
        changes = spark.read.parquet(f"{folder}/round-{number}").where("change IS NOT NULL")
        # One row per component of a centroid, however many vectors there are.
        for place, change in changes.select(F.posexplode("change")).groupBy("pos").agg(F.sum("col")).collect():
            sums.flat[place] += change
        filled = sums[:, 0] > 0
        at[filled] = sums[filled, 1:] // sums[filled, :1]
    blocks = spark.read.parquet(f"{folder}/round-{rounds}").where("file IS NOT NULL")
    return _measure(blocks, f"{folder}/vectors", at), at
