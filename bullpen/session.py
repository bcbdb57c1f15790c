"""Spark session settings and the shared working folder.

The settings matter at scale: adaptive execution re-plans joins from measured
sizes (turning small sides into broadcasts), splits skewed join partitions and
coalesces small shuffle partitions.  One pitcher can own a large share of all
game lines, so skew handling stays on.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on; shuffle partitions are left to the caller.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Streaming season totals keep one state row per player-season for good
    # (a late line may update any season); RocksDB holds that state off the
    # JVM heap and checkpoints it incrementally.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    master: str = "local[*]",
    app_name: str = "bullpen",
    shuffle_partitions: int = 8,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """Return the cluster's shared working folder (``spark.checkpoint.dir``).

    On a cluster this setting names storage every executor can reach, and it
    must be set: a folder on one machine would be invisible to the others.
    Only a local-mode session without the setting gets a fresh local folder.
    """
    current = spark.conf.get("spark.checkpoint.dir", None)
    if not current:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
        current = tempfile.mkdtemp(prefix="bullpen-")
        spark.conf.set("spark.checkpoint.dir", current)
        spark.sparkContext.setCheckpointDir(current)
    return current.rstrip("/")


def fresh_subdir(spark: SparkSession, label: str) -> str:
    """A new, unused folder path under the shared working folder."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"
