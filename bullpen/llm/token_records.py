"""Writes token ids as length-delimited binary records and reads them back.

A file is a sequence of frames, each ``length, check, payload, check``: an
unsigned 64-bit payload length, the masked CRC-32 of those eight bytes, the
payload, and the payload's masked CRC-32, all little-endian.  The mask keeps a
checksum from being mistaken for data when frames are nested.  A payload holds
the width of an id in bytes, whether the document has an id, that id, and the
token ids.  A Parquet table beside the files, the index, has the place of each
record, so that a shuffled reader can seek to any document.

Tasks write one file each; the index names the files of the attempts that
succeeded, so what a lost executor left behind is never read.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bullpen.llm.storage import filesystem
from bullpen.llm.tokenizing import MARKS, WORD, ByteLevelTokenizer, PieceCache

PAYLOAD_HEAD = struct.Struct("<BBq")
FRAME_HEAD = struct.Struct("<QI")
CHECK = struct.Struct("<I")
INDEX_SCHEMA = "part int, file string, row long, doc_id long, offset long, length long, n_tokens long"
RECORD_SCHEMA = "doc_id long, start long, tokens binary"


def masked_crc32(data: bytes) -> int:
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def payload_head(width: int, doc_id: int | None) -> bytes:
    return PAYLOAD_HEAD.pack(width, doc_id is not None, doc_id or 0)


def frame(payload: bytes) -> bytes:
    size = struct.pack("<Q", len(payload))
    return b"".join((size, CHECK.pack(masked_crc32(size)), payload, CHECK.pack(masked_crc32(payload))))


def read_frame(stream) -> bytes | None:
    """The next payload, or None at the end; raises ValueError where a checksum does not fit."""
    head = stream.read(FRAME_HEAD.size)
    if not head:
        return None
    if len(head) < FRAME_HEAD.size:
        raise ValueError("record cut off in its length")
    size, check = FRAME_HEAD.unpack(head)
    if masked_crc32(head[:8]) != check:
        raise ValueError("record length damaged")
    body = stream.read(size + CHECK.size)
    if len(body) < size + CHECK.size or masked_crc32(body[:size]) != CHECK.unpack(body[size:])[0]:
        raise ValueError("record damaged")
    return body[:size]


class PieceIds(PieceCache):
    """Ids of each piece of a text as bytes.  A word and the marks after it are kept apart, so a word is encoded once."""

    def __init__(self, tokenizer: ByteLevelTokenizer, dtype: np.dtype):
        self.tokenizer, self.code = tokenizer, "H" if dtype.itemsize == 2 else "I"
        super().__init__(self.encode, {s: self.packed([i]) for s, i in tokenizer.special_ids.items()})

    def packed(self, ids: list[int]) -> bytes:
        return struct.pack(f"<{len(ids)}{self.code}", *ids)

    def encode(self, piece: str) -> bytes:
        word = WORD.match(piece)
        if word is None:
            return self.packed(self.tokenizer.ids(piece))
        if word.end() == len(piece):
            return self.packed(self.tokenizer.word_ids(piece))
        if MARKS.fullmatch(piece, word.end()):
            return self[word[0]] + self[piece[word.end():]]
        return self.packed(self.tokenizer.ids(piece))


@lru_cache(maxsize=2)
def _encoder(path: str) -> tuple[ByteLevelTokenizer, PieceCache, np.dtype]:
    tokenizer = ByteLevelTokenizer(path)
    dtype = np.dtype("<u2" if tokenizer.library.get_vocab_size() <= 1 << 16 else "<u4")
    return tokenizer, PieceIds(tokenizer, dtype), dtype


def write_token_records(
    docs: DataFrame, folder: str, tokenizer_path: str, order_by: list[Column],
    id_column: str = "doc_id", text_column: str = "text", end_id: int = 0,
) -> None:
    """Write each document's token ids, closed by ``end_id``, to ``folder`` in the given order.

    ``folder`` must be new and lie on storage that all executors share.  A NULL
    text counts as empty and gives the end id alone; repeated rows are written as
    often as they occur; other columns are ignored.
    """
    keys = [f"key{i}" for i in range(len(order_by))]
    rows = docs.select(
        F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text"),
        *(column.alias(key) for column, key in zip(order_by, keys, strict=True)),
    )
    ordered = rows.repartitionByRange(*keys).sortWithinPartitions(*keys).select("doc_id", "text")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, cache, dtype = _encoder(tokenizer_path)
        part, end = TaskContext.get().partitionId(), np.array([end_id], dtype).tobytes()
        store, path = filesystem(folder)
        name = f"{part:06d}-{uuid.uuid4().hex}.records"
        stream, offset, row = None, 0, 0
        for batch in batches:
            if stream is None:
                store.create_dir(path, recursive=True)
                stream = store.open_output_stream(f"{path}/{name}", buffer_size=1 << 20)
            found = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist(), strict=True):
                ids = b"".join(map(cache.__getitem__, tokenizer.pieces(text or ""))) + end
                record = frame(payload_head(dtype.itemsize, doc_id) + ids)
                stream.write(record)
                found.append((part, name, row, doc_id, offset, len(record), len(ids) // dtype.itemsize))
                offset, row = offset + len(record), row + 1
            columns = list(zip(*found, strict=True)) or [[]] * 7
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, _INDEX_TYPES, strict=True)], names=_INDEX_NAMES)
        if stream is not None:
            stream.close()

    ordered.mapInArrow(write, INDEX_SCHEMA).write.parquet(f"{folder}/index")


_INDEX_NAMES = [field.split()[0] for field in INDEX_SCHEMA.split(", ")]
_INDEX_TYPES = [{"int": pa.int32(), "long": pa.int64(), "string": pa.string()}[field.split()[1]]
                for field in INDEX_SCHEMA.split(", ")]


def read_token_records(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record: ``doc_id``, ``start`` (ids of all records before it) and ``tokens``.

    ``tokens`` holds the ids as little-endian unsigned 32-bit integers.  Each file is
    read as a stream by one task; only the list of files passes through one place.
    """
    files = (
        spark.read.parquet(f"{folder}/index").groupBy("part", "file").agg(F.sum("n_tokens").alias("n"))
        .withColumn("start", F.sum("n").over(Window.orderBy("part")) - F.col("n"))
    )

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = filesystem(folder)
        for batch in batches:
            for name, start in zip(batch["file"].to_pylist(), batch["start"].to_pylist(), strict=True):
                with store.open_input_stream(f"{path}/{name}", buffer_size=1 << 20) as stream:
                    yield from _records(stream, start)

    spread = files.repartition(spark.sparkContext.defaultParallelism * 4, "file")
    return spread.select("file", "start").mapInArrow(read, RECORD_SCHEMA)


def _records(stream, start: int, most_bytes: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    ids, starts, tokens, size = [], [], [], 0

    def batch() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(ids, pa.int64()), pa.array(starts, pa.int64()), pa.array(tokens, pa.binary())],
            names=["doc_id", "start", "tokens"])

    while (payload := read_frame(stream)) is not None:
        width, has_id, doc_id = PAYLOAD_HEAD.unpack_from(payload)
        found = np.frombuffer(payload, f"<u{width}", offset=PAYLOAD_HEAD.size)
        ids.append(doc_id if has_id else None)
        starts.append(start)
        tokens.append(found.astype("<u4").tobytes())
        start, size = start + len(found), size + 4 * len(found)
        if size >= most_bytes:
            yield batch()
            ids, starts, tokens, size = [], [], [], 0
    if ids:
        yield batch()
