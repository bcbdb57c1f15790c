"""Small stored summaries that answer questions about any seasons without reading the lines again.

A summary is a sketch of bounded size: its error does not grow with the number of rows, and
sketches of several seasons can be merged or intersected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bullpen.operators.aggregates import season_year
from bullpen.sources.sinks import Warehouse

QUANTILES = {"p10": 0.10, "p25": 0.25, "p50": 0.50, "p75": 0.75, "p90": 0.90}
QUANTILE_SIZE = 1000   # values kept per level: ranks are off by about 0.3%
SET_SIZE_LOG2 = 15     # of the hashes kept per season: overlaps are off by about 0.5% of the union


def store_salary_summaries(salary_fact: DataFrame, warehouse: Warehouse) -> DataFrame:
    """One quantile sketch of salaries per position and season, written as table ``salary_summaries``."""
    paid = salary_fact.where(F.col("year").isNotNull() & F.col("salary").isNotNull())
    sketches = paid.groupBy("position", "year").agg(F.kll_sketch_agg_bigint("salary", QUANTILE_SIZE).alias("salaries"))
    return warehouse.publish_table(sketches, "mart", "salary_summaries")


def salary_quantiles(summaries: DataFrame, seasons: list[int] | None = None) -> DataFrame:
    """Salaries at five quantiles per position over ``seasons``, by default all, from the summaries alone."""
    chosen = summaries if seasons is None else summaries.where(F.col("year").isin(seasons))
    merged = chosen.groupBy("position").agg(F.kll_merge_agg_bigint("salaries", QUANTILE_SIZE).alias("salaries"))
    return merged.select("position", *[
        F.kll_sketch_get_quantile_bigint("salaries", F.lit(q)).cast("double").alias(name) for name, q in QUANTILES.items()])


def store_season_players(games: DataFrame, warehouse: Warehouse) -> DataFrame:
    """One sketch of the set of players per season, written as table ``season_players``."""
    known = games.where(F.col("player_id").isNotNull() & F.col("game_date").isNotNull())
    # A hot player's lines are one row per task before the sketches are made.
    players = known.select(season_year(), "player_id").distinct()
    sketches = players.groupBy("year").agg(F.theta_sketch_agg("player_id", SET_SIZE_LOG2).alias("players"))
    return warehouse.publish_table(sketches, "mart", "season_players")


def returning_players(summaries: DataFrame) -> DataFrame:
    """Estimated number of players in both of any two seasons, from the summaries alone."""
    years = F.array(*[F.lit(row.year) for row in summaries.select("year").collect()]).cast("array<int>")
    pairs = summaries.withColumn("later_year", F.explode(F.filter(years, lambda y: y > F.col("year"))))
    later = summaries.select(F.col("year").alias("later_year"), F.col("players").alias("later_players"))
    both = F.theta_sketch_estimate(F.theta_intersection("players", "later_players"))
    return pairs.join(later, "later_year").select("year", "later_year", both.cast("double").alias("approx_returning_players"))
