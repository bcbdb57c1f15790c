"""Snapshot history of the roster, kept as a stored table, and game lines beside the roster of their day.

A player's load times are the times at which the feed brought any record of
the player.  A version is one record over an unbroken run of these times: it is
valid from the first of them until the player's next load time after the run.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bullpen.functions import columns as C
from bullpen.operators.in_force import join_in_force
from bullpen.operators.joins import null_safe_join
from bullpen.sources.raw import trim_text
from bullpen.sources.sinks import stage_table
from bullpen.sources.store import VersionedTable


def versions(records: DataFrame) -> DataFrame:
    """Versions with ``valid_from`` and ``valid_to`` from records with ``loaded_at``.

    A column ``since`` has the time from which each record has already been in
    force.  Repeated records count once.
    """
    record = [c for c in records.columns if c not in ("loaded_at", "since")]
    rows = records.groupBy(*record, "loaded_at").agg(F.min("since").alias("since"))
    by_time = Window.partitionBy("player_id").orderBy("loaded_at")
    times = (records.select("player_id", "loaded_at").distinct()
             .withColumns({"_number": F.row_number().over(by_time), "_next": F.lead("loaded_at").over(by_time)}))
    # Numbers of the player's load times and of the record's own differ by the same amount throughout a run.
    own = F.row_number().over(Window.partitionBy(*record).orderBy("_number"))
    runs = null_safe_join(rows, times, ["player_id", "loaded_at"], "inner").withColumn("_run", F.col("_number") - own)
    return runs.groupBy(*record, "_run").agg(
        F.min("since").alias("valid_from"), F.max_by("_next", "_number").alias("valid_to")).drop("_run")


def refresh_roster_history(spark: SparkSession, raw_players: DataFrame, state_dir: str,
                           watermark: dt.datetime) -> DataFrame:
    """Add the records loaded since the last run up to ``watermark`` and return the history.

    Only the current versions, one or a few per player, meet the new records;
    versions that have ended are kept as they were written.  The watermark is
    recorded with the finished table, so a run stopped midway and run again
    leaves the same history.
    """
    table = VersionedTable(spark, state_dir)
    last = table.latest()
    low = None if last is None else dt.datetime.fromisoformat(last["marker"])
    if low is not None and watermark <= low:
        return table.read()
    records = trim_text(raw_players).where(F.col("loaded_at") <= F.lit(watermark)).withColumn("since", F.col("loaded_at"))
    ended: list[str] = []
    if last is not None:
        # The last folder has the current versions: all were in force at the last watermark.
        *ended, current = last["folders"]
        known = spark.read.parquet(f"{table.root}/data/{current}").drop("valid_to")
        records = records.where(F.col("loaded_at") > F.lit(low)).unionByName(
            known.withColumnRenamed("valid_from", "since").withColumn("loaded_at", F.lit(low)))
    found = stage_table(versions(records), "roster-versions")
    parts = [table.write_part(found.where(F.col("valid_to").isNotNull())),
             table.write_part(found.where(F.col("valid_to").isNull()))]
    return table.commit([*ended, *parts], watermark.isoformat(), schema=found.schema)


def game_lines_with_roster_in_force(raw_games: DataFrame, raw_players: DataFrame) -> DataFrame:
    """Game lines with the name and position that the roster gave each player on the day of the game.

    ``roster_loaded_at`` tells which record that was.  A line's own load time does not
    matter: a late or corrected line gets the roster of its game day.
    """
    records = trim_text(raw_players).select(
        "player_id", C.full_name(F.col("first_name"), F.col("last_name")).alias("full_name"), "position",
        F.col("loaded_at").alias("roster_loaded_at"))
    return join_in_force(trim_text(raw_games.drop("loaded_at")), records, "player_id", "game_date", "roster_loaded_at",
                         ["full_name", "position", "roster_loaded_at"])
