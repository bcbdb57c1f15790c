"""Roster and facts stored with each player's rows together, and careers reported from them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bullpen.sources.sinks import Warehouse

# Totals of each table's rows per player: output name -> column summed, or None to count rows.
CAREER_TOTALS = {
    "dim_roster": {"roster_records": None},
    "fct_player_salaries": {"contract_lines": None, "total_salary": "salary"},
    "player_performance_analysis": {"season_rows": None, "total_home_runs": "total_home_runs", "total_wins": "total_wins"},
}
CAREER_COLUMNS = ["roster_records", "contract_lines", "season_rows", "total_salary", "total_home_runs", "total_wins"]


def store_by_player(tables: dict[str, DataFrame], warehouse: Warehouse, buckets: int) -> dict[str, DataFrame]:
    """Write the tables in the same buckets of ``player_id``, replacing the previous ones in full."""
    return {name: warehouse.publish_clustered(df, "clustered", name, "player_id", buckets) for name, df in tables.items()}


def player_careers(tables: dict[str, DataFrame]) -> DataFrame:
    """Roster records, contracts, pay, home runs and wins of every player in any of the three tables.

    Each table is totalled on its own, within its buckets, and the totals are joined bucket by
    bucket.  A player belongs to the first table that has the id, which keeps every join one
    that needs no shuffle.  Rows without a player id are one player.
    """
    def totals(name: str) -> list:
        return [(F.count("*") if column is None else F.sum(column)).alias(total) for total, column in CAREER_TOTALS[name].items()]

    per_player = {name: df.where(F.col("player_id").isNotNull()).groupBy("player_id").agg(*totals(name))
                  for name, df in tables.items()}
    names, parts = list(per_player), []
    for i, name in enumerate(names):
        own = per_player[name]
        for earlier in names[:i]:
            own = own.join(per_player[earlier].select("player_id"), "player_id", "left_anti")
        for later in names[i + 1:]:
            own = own.join(per_player[later], "player_id", "left")
        parts.append(own)
    unnamed = None
    for name, df in tables.items():
        row = df.where(F.col("player_id").isNull()).groupBy("player_id").agg(*totals(name))
        unnamed = row if unnamed is None else unnamed.unionByName(row, allowMissingColumns=True)
    summed = [F.sum(c).alias(c) for c in CAREER_COLUMNS]
    careers = unnamed.groupBy("player_id").agg(*summed)
    for part in parts:
        careers = careers.unionByName(part, allowMissingColumns=True)
    return careers.select("player_id", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in CAREER_COLUMNS])
