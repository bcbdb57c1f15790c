"""Views, mart tables, report exports and audit tables.

Tables are replaced by writing a complete new version folder and then
pointing the catalog entry at it.  A run stopped midway therefore leaves the
previous version readable, and a rerun simply publishes another complete
version; nothing is deleted.
"""

from __future__ import annotations

import threading
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from bullpen.session import fresh_subdir


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Expose a staging or intermediate model to SQL as a session view."""
    df.createOrReplaceTempView(name)
    return df


def target_schema(layer_schema: str | None, environment: str, default_schema: str) -> str:
    """Schema a model lands in: its layer's schema in ``prod``, the default elsewhere."""
    if environment == "prod" and layer_schema:
        return layer_schema
    return default_schema


def stage_table(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once to a fresh folder under the shared working folder and read it back.

    Used where one intermediate result feeds several branches of a plan:
    each branch then reads the written rows instead of recomputing them.
    """
    location = fresh_subdir(df.sparkSession, label)
    df.write.mode("errorifexists").parquet(location)
    return df.sparkSession.read.parquet(location)


class Warehouse:
    """Where marts, exported reports and audit tables are written.

    ``root`` is a folder on shared storage; each table lives under
    ``root/<schema>/<table>/<version>`` and is registered in the catalog as
    ``<schema>.<table>``.
    """

    def __init__(self, spark: SparkSession, root: str, environment: str = "prod",
                 default_schema: str = "analytics"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.environment = environment
        self.default_schema = default_schema
        self._schemas: set[str] = set()
        self._lock = threading.Lock()

    def schema_for(self, layer_schema: str | None) -> str:
        return target_schema(layer_schema, self.environment, self.default_schema)

    def _ensure_schema(self, schema: str) -> None:
        with self._lock:
            if schema not in self._schemas:
                self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{schema}`")
                self._schemas.add(schema)

    def publish_table(self, df: DataFrame, layer_schema: str | None, name: str) -> DataFrame:
        """Replace table ``name`` in full and return a DataFrame reading it back.

        The new version is written completely before the catalog entry is
        moved to it; the entry is declared with the written schema, so no
        file footers are read to register it.
        """
        return self._publish(df, layer_schema, name)[0]

    def publish_counted(self, df: DataFrame, layer_schema: str | None,
                        name: str) -> tuple[DataFrame, int]:
        """``publish_table`` that also returns the number of rows written.

        The count is an observed metric of the write job itself, so no
        second job reads the table back to count it.
        """
        written, rows = self._publish(df, layer_schema, name, count_rows=True)
        return written, rows

    def _publish(self, df: DataFrame, layer_schema: str | None, name: str,
                 count_rows: bool = False) -> tuple[DataFrame, int | None]:
        schema = self.schema_for(layer_schema)
        location = f"{self.root}/{schema}/{name}/v-{uuid.uuid4().hex[:12]}"
        observation = None
        if count_rows:
            observation = Observation(f"rows_written_{uuid.uuid4().hex}")
            df = df.observe(observation, F.count(F.lit(1)).alias("rows"))
        df.write.mode("errorifexists").parquet(location)
        rows = int(observation.get["rows"]) if observation is not None else None
        written = self.spark.read.parquet(location)
        self._ensure_schema(schema)
        self._point_table(schema, name, location, written.schema)
        return written, rows

    def publish_clustered(self, df: DataFrame, layer_schema: str | None, name: str, column: str, buckets: int) -> DataFrame:
        """Replace table ``name`` by ``df`` stored in ``buckets`` by a hash of ``column``, and read it back.

        Tables clustered alike can be totalled by, and joined on, that column without a
        shuffle.  The new version is complete before the name changes over to it.
        """
        schema, version = self.schema_for(layer_schema), uuid.uuid4().hex[:12]
        self._ensure_schema(schema)
        fresh = f"`{schema}`.`{name}_{version}`"
        # One task per bucket writes one file, instead of each task a file per bucket.
        (df.repartition(buckets, column).write.format("parquet").bucketBy(buckets, column).sortBy(column)
         .option("path", f"{self.root}/{schema}/{name}/v-{version}").saveAsTable(fresh))
        self.spark.sql(f"DROP TABLE IF EXISTS `{schema}`.`{name}`")
        self.spark.sql(f"ALTER TABLE {fresh} RENAME TO `{schema}`.`{name}`")
        return self.spark.table(f"`{schema}`.`{name}`")

    def _point_table(self, schema: str, name: str, location: str, columns) -> None:
        """Point catalog entry ``schema.name`` at ``location``.

        An existing entry with the same columns is moved in one catalog
        update, so readers always find the table; otherwise it is declared
        afresh with the written columns.
        """
        qualified = f"`{schema}`.`{name}`"
        if self.spark.catalog.tableExists(f"{schema}.{name}"):
            current = self.spark.table(qualified).schema
            if [(f.name, f.dataType) for f in current] == [(f.name, f.dataType) for f in columns]:
                self.spark.sql(f"ALTER TABLE {qualified} SET LOCATION '{location}'")
                self.spark.catalog.refreshTable(f"{schema}.{name}")
                return
            self.spark.sql(f"DROP TABLE {qualified}")
        self.spark.catalog.createTable(f"{schema}.{name}", path=location, source="parquet",
                                       schema=columns)

    def export_report(self, df: DataFrame, name: str, layer_schema: str = "mart") -> DataFrame:
        """Write a saved report as a table of the same name."""
        return self.publish_table(df, layer_schema, name)

    def store_failures(self, failures: DataFrame, name: str,
                       layer_schema: str = "audit") -> DataFrame:
        """Keep a check's failing rows in an audit table."""
        return self.publish_table(failures, layer_schema, name)

    def store_failures_counted(self, failures: DataFrame, name: str,
                               layer_schema: str = "audit") -> tuple[DataFrame, int]:
        """Keep a check's failing rows in an audit table; also return how many there are."""
        return self.publish_counted(failures, layer_schema, name)
