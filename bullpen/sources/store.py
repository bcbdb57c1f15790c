"""A versioned table on plain files: immutable data folders plus commit records.

Writers never delete or overwrite.  Each version's data goes to a fresh
folder, and a version exists once its commit record (version number, a
marker such as a watermark or a stream batch id, and the data folders that
make up the table) has been written completely.  Readers take the highest
complete record, so a writer stopped midway leaves the previous version in
force and can simply run again.

Layout under ``root``::

    data/<id>/                    parquet data folders
    data/<id>/__bucket=<value>/   a data folder split by a bucket column
    commits/<n>-<id>/             commit record of version n

A table merged by key (``merge``) keeps one folder per value of a coarse
bucket column, such as the season.  A merge rewrites only the buckets its
new rows fall in; the folders of every other bucket carry over into the new
version unchanged, so the cost of a merge follows the touched seasons, not
the size of the table.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

COMMIT_SCHEMA = T.StructType([
    T.StructField("version", T.LongType()),
    T.StructField("marker", T.StringType()),
    T.StructField("folders", T.ArrayType(T.StringType())),
    T.StructField("table_schema", T.StringType()),
])

BUCKET = "__bucket"


def _bucket_value(column: str):
    """A bucket column's value as folder text; NULL is its own bucket, 'none'."""
    return F.coalesce(F.col(column).cast("string"), F.lit("none"))


def bucket_of(folder: str) -> str | None:
    """The bucket value a data folder holds, or None for an unsplit folder."""
    leaf = folder.rsplit("/", 1)[-1]
    return leaf.split("=", 1)[1] if leaf.startswith(f"{BUCKET}=") else None


class VersionedTable:
    """A handle on one table.  It reads the commit log once and then follows its own
    commits, so a stream that keeps its handle never rereads the growing log.  Open a
    new handle to see what another writer committed.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._record: Row | None = None

    def latest(self) -> Row | None:
        """The newest commit record, or None before the first commit.

        Each record is a single Parquet file, put in place whole when its
        write job commits, so every record that can be read is complete.
        """
        if self._record is None:
            self._record = self._read_log()
        return self._record

    def _read_log(self) -> Row | None:
        try:
            records = self.spark.read.schema(COMMIT_SCHEMA).parquet(
                f"{self.root}/commits/*/*.parquet")
        except AnalysisException:
            return None
        return records.orderBy(F.col("version").desc()).first()

    def _read_folders(self, folders: list[str], schema_json: str | None) -> DataFrame:
        if folders:
            return self.spark.read.parquet(*[f"{self.root}/data/{f}" for f in folders])
        return self.spark.createDataFrame([], T.StructType.fromJson(json.loads(schema_json)))

    def read(self) -> DataFrame | None:
        """The table at its newest version (None before the first commit)."""
        record = self.latest()
        if record is None:
            return None
        return self._read_folders(list(record["folders"]), record["table_schema"])

    def write_part(self, df: DataFrame) -> str:
        """Write ``df`` to a fresh data folder and return the folder's id."""
        folder = uuid.uuid4().hex
        df.write.mode("errorifexists").parquet(f"{self.root}/data/{folder}")
        return folder

    def write_buckets(self, df: DataFrame, bucket_column: str, buckets: set[str]) -> list[str]:
        """Write ``df`` to a fresh data folder split by ``bucket_column``; one id per bucket.

        ``buckets`` are the bucket values ``df`` holds, each with at least one row.
        """
        folder = uuid.uuid4().hex
        (df.withColumn(BUCKET, _bucket_value(bucket_column)).write.mode("errorifexists")
         .partitionBy(BUCKET).parquet(f"{self.root}/data/{folder}"))
        return sorted(f"{folder}/{BUCKET}={value}" for value in buckets)

    def commit(self, folders: list[str], marker: str,
               schema: T.StructType | None = None) -> DataFrame:
        """Make ``folders`` the next version, tagged with ``marker``.

        ``schema`` is recorded so that a version without data folders still
        reads as an empty table of the right shape.
        """
        previous = self.latest()
        version = 0 if previous is None else previous["version"] + 1
        if schema is None and not folders and previous is not None:
            schema_json = previous["table_schema"]
        elif schema is None:
            schema_json = None
        else:
            schema_json = schema.json()
        record = Row(version=version, marker=marker, folders=folders, table_schema=schema_json)
        self.spark.createDataFrame([record], COMMIT_SCHEMA).coalesce(1).write.mode("errorifexists").parquet(
            f"{self.root}/commits/{version}-{uuid.uuid4().hex[:8]}")
        self._record = record
        return self.read()

    def merge(self, fresh: DataFrame, keys: list[str], bucket_column: str,
              marker: str) -> DataFrame:
        """Commit a version in which ``fresh`` replaces the rows with its keys.

        Every key must determine its bucket (the bucket column is one of the
        keys or a function of them).  Only the buckets ``fresh`` falls in are
        read and rewritten; the distinct bucket values come to the driver,
        and they are few by choice of the bucket (seasons, not players).
        """
        record = self.latest()
        folders = [] if record is None else list(record["folders"])
        # ``fresh`` is read three times (its buckets, its keys, its rows); keep
        # it rather than derive it again each time.
        fresh = fresh.persist()
        try:
            touched = {row[0] for row in
                       fresh.select(_bucket_value(bucket_column)).distinct().collect()}
            kept = [f for f in folders if bucket_of(f) not in touched]
            hit = [f for f in folders if bucket_of(f) in touched]
            old = self._read_folders(hit, None) if hit else None
            # Every touched bucket keeps at least its fresh rows; no other bucket is written.
            merged = replace_rows(old, fresh, keys)
            written = self.write_buckets(merged, bucket_column, touched)
        finally:
            fresh.unpersist()
        return self.commit(kept + written, marker, schema=fresh.schema)


def replace_rows(old: DataFrame | None, fresh: DataFrame, keys: list[str]) -> DataFrame:
    """``old`` without the rows whose keys appear in ``fresh`` (NULL equals NULL), plus ``fresh``."""
    if old is None:
        return fresh
    touched = fresh.select(*[F.col(k).alias(f"__t_{k}") for k in keys]).distinct()
    cond = None
    for k in keys:
        term = old[k].eqNullSafe(touched[f"__t_{k}"])
        cond = term if cond is None else cond & term
    return old.join(touched, cond, "left_anti").unionByName(fresh)
