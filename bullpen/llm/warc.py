"""Writes web captures as WARC archives and assembles them again from their records.

A capture is a transaction of three records: the request, the response (or a
revisit, when an earlier record has the same payload) and metadata.  The request
and the metadata name the response in ``WARC-Concurrent-To``; reading joins the
records by that identifier, wherever in the archives they stand.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote, urlsplit

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bullpen.llm.storage import filesystem

NAMESPACE = uuid.UUID("6f1c7f0e-52f0-4f43-9d43-7a2f3c1f7d11")
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_SCHEMA = (
    "record_id string, record_type string, concurrent_to string, refers_to string, target_uri string, "
    "fields map<string,string>, payload binary, payload_bytes long, payload_digest string"
)


def record_id(page_id: int | None, kind: str) -> str:
    """The same page and kind always give the same identifier, so a repeated task writes the same records."""
    return f"<urn:uuid:{uuid.uuid5(NAMESPACE, f'{kind}/{page_id}')}>"


def record(kind: str, headers: dict[str, str | None], block: bytes) -> bytes:
    """One record as a gzip member of its own, as archives are commonly kept."""
    lines = ["WARC/1.1", f"WARC-Type: {kind}", *(f"{k}: {v}" for k, v in headers.items() if v is not None),
             f"Content-Length: {len(block)}"]
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    head = "\r\n".join(lines).encode() + b"\r\n\r\n"
    return packer.compress(head + block + b"\r\n\r\n") + packer.flush()


def capture(page_id: int | None, url: str | None, payload: bytes, digest: str, original: int | None, date: str) -> bytes:
    """The three records of a page; ``original`` is the page whose response has the same payload."""
    uri = None if url is None else quote(url, safe="%/:=&?~#+!$,;'@()*")
    this = record_id(page_id, "response")
    common = {"WARC-Date": date, "WARC-Target-URI": uri}
    parts = urlsplit(f"//{(uri or '').partition('//')[2]}")
    asked = f"GET {parts.path or '/'}{'?' + parts.query if parts.query else ''} HTTP/1.1\r\nHost: {parts.netloc}\r\n\r\n"
    answer = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    kind, body, more = "response", payload, {}
    if original is not None:
        kind, body = "revisit", b""
        more = {"WARC-Profile": REVISIT_PROFILE, "WARC-Refers-To": record_id(original, "response")}
    return b"".join((
        record("request", {"WARC-Record-ID": record_id(page_id, "request"), "WARC-Concurrent-To": this, **common,
                           "Content-Type": "application/http;msgtype=request"}, asked.encode()),
        record(kind, {"WARC-Record-ID": this, **common, "WARC-Payload-Digest": f"sha256:{digest}", **more,
                      "Content-Type": "application/http;msgtype=response"}, answer.encode() + body),
        record("metadata", {"WARC-Record-ID": record_id(page_id, "metadata"), "WARC-Concurrent-To": this, **common,
                            "Content-Type": "application/warc-fields"},
               b"" if page_id is None else f"page-id: {page_id}\r\n".encode()),
    ))


def write_captures(
    pages: DataFrame, folder: str, id_column: str = "page_id", url_column: str = "url",
    payload_column: str = "html", revisit_bytes: int = 100, date: str = "2024-01-01T00:00:00Z",
) -> None:
    """Write one capture per row to ``folder``, which must be new and shared by all executors.

    Of rows with equal payloads of at least ``revisit_bytes``, the one with the smallest
    id holds the payload and the others refer to it.  A NULL payload is empty; a row
    without an id never refers to another.  ``folder/files`` lists the archives written.
    """
    rows = pages.select(
        F.col(id_column).cast("long").alias("page_id"), F.col(url_column).cast("string").alias("url"),
        F.coalesce(F.col(payload_column).cast("binary"), F.lit(b"")).alias("payload"),
    ).withColumn("digest", F.sha2("payload", 256))
    firsts = (
        rows.where(F.length("payload") >= revisit_bytes).groupBy("digest")
        .agg(F.min("page_id").alias("first"), F.max("page_id").alias("last"))
        .where("first < last").select("digest", "first")
    )
    marked = rows.join(firsts, "digest", "left").select(
        "page_id", "url", "payload", "digest", F.when(F.col("page_id") != F.col("first"), F.col("first")).alias("original"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = filesystem(folder)
        name, stream, count = f"{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}.warc.gz", None, 0
        for batch in batches:
            if stream is None:
                store.create_dir(path, recursive=True)
                stream = store.open_output_stream(f"{path}/{name}", compression=None, buffer_size=1 << 20)
            columns = (batch[c].to_pylist() for c in ("page_id", "url", "payload", "digest", "original"))
            for row in zip(*columns, strict=True):
                stream.write(capture(*row, date))
                count += 1
        if stream is not None:
            stream.close()
            yield pa.RecordBatch.from_pydict({"file": [name], "captures": pa.array([count], pa.int64())})

    marked.mapInArrow(write, "file string, captures long").write.parquet(f"{folder}/files")


def parse_records(stream: io.BufferedIOBase) -> Iterator[dict]:
    """The records of an open archive, packed or not."""
    plain = gzip.GzipFile(fileobj=stream) if stream.peek(2)[:2] == b"\x1f\x8b" else stream
    while line := plain.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not the start of a record: {line[:40]!r}")
        headers = {}
        while (line := plain.readline()).strip():
            name, _, value = line.decode().partition(":")
            headers[name.strip().lower()] = value.strip()
        block = plain.read(int(headers["content-length"]))
        if len(block) < int(headers["content-length"]):
            raise ValueError("record cut off")
        kind, fields, payload = headers["warc-type"], {}, block
        if headers.get("content-type", "").startswith("application/http"):
            payload = block.partition(b"\r\n\r\n")[2]
        elif headers.get("content-type") == "application/warc-fields":
            pairs = (x.partition(":") for x in block.decode().splitlines() if x)
            fields = {k.strip(): v.strip() for k, _, v in pairs}
        digest = headers.get("warc-payload-digest", "").rpartition(":")[2]
        yield {
            "record_id": headers["warc-record-id"], "record_type": kind,
            "concurrent_to": headers.get("warc-concurrent-to"), "refers_to": headers.get("warc-refers-to"),
            "target_uri": headers.get("warc-target-uri"), "fields": list(fields.items()), "payload": payload,
            "payload_bytes": None if kind == "revisit" else len(payload),
            "payload_digest": digest if kind == "revisit" else hashlib.sha256(payload).hexdigest(),
        }


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """All records of the archives that ``folder/files`` lists, one row each."""
    schema = pa.schema([
        ("record_id", pa.string()), ("record_type", pa.string()), ("concurrent_to", pa.string()),
        ("refers_to", pa.string()), ("target_uri", pa.string()), ("fields", pa.map_(pa.string(), pa.string())),
        ("payload", pa.binary()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = filesystem(folder)
        for batch in batches:
            for name in batch["file"].to_pylist():
                with io.BufferedReader(store.open_input_file(f"{path}/{name}"), 1 << 20) as stream:
                    rows, size = [], 0
                    for row in parse_records(stream):
                        rows.append(row)
                        size += len(row["payload"])
                        if size >= 8 << 20 or len(rows) >= 10_000:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, size = [], 0
                    if rows:
                        yield pa.RecordBatch.from_pylist(rows, schema)

    files = spark.read.parquet(f"{folder}/files").select("file")
    return files.repartition(spark.sparkContext.defaultParallelism * 4, "file").mapInArrow(read, RECORD_SCHEMA)


def assemble_captures(records: DataFrame) -> DataFrame:
    """One row per response or revisit, with its request and its metadata records nested.

    Records that name no response in the archives are left out; of several requests
    that name the same response, the one with the smallest identifier is taken.
    """
    about = F.col("concurrent_to").alias("record_id")
    requests = (
        records.where("record_type = 'request'").groupBy(about)
        .agg(F.min(F.struct(F.col("record_id").alias("id"), "target_uri")).alias("request")))
    metadata = (
        records.where("record_type = 'metadata'").groupBy(about)
        .agg(F.collect_list(F.struct(F.col("record_id").alias("id"), "fields")).alias("metadata")))
    responses = records.where("record_type in ('response', 'revisit')").drop("concurrent_to", "fields")
    # Spark knows the size of the list of archives, not of their records, and would broadcast these.
    return responses.join(requests.hint("merge"), "record_id", "left").join(metadata.hint("merge"), "record_id", "left")
