"""Season totals kept current as game lines arrive, corrections included.

A correction is taken as a pair of signed changes: the delivery it supersedes is
subtracted and the new one added.  A run therefore reads the lines loaded since the last
one and the earlier deliveries of these same lines, and touches only their
player-seasons.  Besides each sum the kept table counts the values in it, so that a total
turns NULL when a correction takes its last value away.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bullpen.operators import aggregates as A
from bullpen.operators.joins import null_safe_join
from bullpen.plans.seasons import CORRECTABLE, corrected_game_lines
from bullpen.sources.raw import trim_text
from bullpen.sources.sinks import stage_table
from bullpen.sources.store import VersionedTable

COUNTS = {f"n_{name}": name for name in A.SEASON_TOTALS}
KEYS = ["player_id", "year"]


def on_days(days: list[dt.date], gap: int = 14) -> Column:
    """Whether a game was on one of ``days`` or between two that are at most ``gap`` days apart."""
    played, ranges = F.col("game_date"), []
    for day in sorted(days):
        if ranges and (day - ranges[-1][1]).days <= gap:
            ranges[-1][1] = day
        else:
            ranges.append([day, day])
    return reduce(or_, [played.between(first, last) for first, last in ranges], F.lit(False))


def signed_changes(fresh: DataFrame, earlier: DataFrame) -> DataFrame:
    """Game lines of ``fresh`` with ``sign`` 1 and those of ``earlier`` that they supersede with -1.

    Both hold game lines as last corrected at their time, ``fresh`` only lines that loaded later.
    """
    line = [c for c in fresh.columns if c not in (*CORRECTABLE, "loaded_at")]
    superseded = null_safe_join(earlier, fresh.select(line).distinct(), line, "left_semi")
    return fresh.withColumn("sign", F.lit(1)).unionByName(superseded.withColumn("sign", F.lit(-1)))


def season_changes(lines: DataFrame) -> DataFrame:
    """By how much each player-season's sums and counts of values change."""
    sums = [F.coalesce(F.sum(F.col("sign") * F.col(source)), F.lit(0)).alias(name) for name, source in A.SEASON_TOTALS.items()]
    counts = [F.sum(F.when(F.col(A.SEASON_TOTALS[name]).isNotNull(), F.col("sign")).otherwise(0)).alias(count)
              for count, name in COUNTS.items()]
    return lines.groupBy("player_id", A.season_year()).agg(*sums, *counts)


def refresh_season_totals(spark: SparkSession, raw_games: DataFrame, state_dir: str, watermark: dt.datetime) -> DataFrame:
    """Take the lines loaded up to ``watermark`` and return the totals per player and season.

    The watermark is recorded with the finished table, so a run stopped midway and run
    again leaves the same totals, as does any other sequence of watermarks.
    """
    table = VersionedTable(spark, state_dir)
    last = table.latest()
    low = None if last is None else dt.datetime.fromisoformat(last["marker"])
    if low is None or watermark > low:
        lines = raw_games.where(F.col("player_id").isNotNull() & F.col("game_date").isNotNull())
        new = lines.where(F.col("loaded_at") <= F.lit(watermark))
        if low is None:
            changed = corrected_game_lines(new).withColumn("sign", F.lit(1))
        else:
            new = new.where(F.col("loaded_at") > F.lit(low))
            # Deliveries of one line share its date, so the scan can skip all other days.  There is
            # at most one row per day of the calendar.
            days = [row.game_date for row in new.select("game_date").distinct().collect()]
            earlier = lines.where((F.col("loaded_at") <= F.lit(low)) & on_days(days))
            fresh = corrected_game_lines(new)
            most = earlier.count()
            touched = trim_text(new.select("player_id", "game_date")).distinct()
            earlier = trim_text(earlier).join(touched, ["player_id", "game_date"], "left_semi").select(*fresh.columns)
            changed = signed_changes(fresh, corrected_game_lines(earlier, most))
        changes = stage_table(season_changes(changed), "season-changes")
        if last is not None:
            kept = table.read().join(changes.select(KEYS), KEYS, "left_semi")
            changes = kept.unionByName(changes).groupBy(KEYS).agg(
                *[F.sum(name).alias(name) for name in (*A.SEASON_TOTALS, *COUNTS)])
        innings = F.col("total_innings_pitched").cast(A.SEASON_INNINGS)
        table.merge(changes.withColumn("total_innings_pitched", innings), KEYS, "year", watermark.isoformat())
    totals = [F.when(F.col(count) > 0, F.col(name)).alias(name) for count, name in COUNTS.items()]
    return A.with_season_rates(table.read().select(*KEYS, *totals))
