"""Audits of the figures themselves: impossible game lines, facts against their sources, and mistyped player ids.

Like the column checks, they only report and never stop a run.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bullpen.operators.aggregates import SEASON_TOTALS, season_year
from bullpen.operators.edits import one_edit_apart
from bullpen.sources.sinks import Warehouse, stage_table

# What must hold in every game line; the digit after the point of innings counts outs.
GAME_RULES = {
    "hits_within_at_bats": "hits <= at_bats",
    "home_runs_within_hits": "home_runs <= hits",
    "one_decision": "NOT (win = 1 AND loss = 1)",
    "innings_notation": "abs(innings_pitched) * 10 % 10 <= 2",
}
AUDITED_COLUMNS = ["game_id", "player_id", "game_date", "at_bats", "hits", "home_runs", "innings_pitched", "win", "loss"]


def impossible_game_lines(games: DataFrame, warehouse: Warehouse) -> DataFrame:
    """One row per staged game line and rule that is false for it; NULL passes.

    The lines are read once for all rules.  Each rule's failing lines are then
    kept in an audit table of their own.
    """
    broken = F.array_compact(F.array(*[F.when(~F.expr(rule), name) for name, rule in GAME_RULES.items()]))
    failing = stage_table(games.select(F.explode(broken).alias("rule"), *AUDITED_COLUMNS), "impossible-lines")
    stored = [warehouse.store_failures(failing.where(F.col("rule") == name), f"game_rule_{name}") for name in GAME_RULES]
    return reduce(DataFrame.unionByName, stored)


# Summed metrics of the season fact that have a source column.
RECONCILED = ["total_home_runs", "total_hits", "total_runs", "total_rbi", "total_stolen_bases", "total_wins",
              "total_losses", "total_saves", "total_innings_pitched", "total_strikeouts_pitched"]
TOTAL = "decimal(38,1)"


def mart_reconciliation(raw_salaries: DataFrame, raw_games: DataFrame, salary_fact: DataFrame,
                        season_fact: DataFrame) -> DataFrame:
    """Each summed metric per year in its raw source and in its fact, and their difference.

    A difference shows where repeated roster, team or contract records
    multiplied a fact's rows.  A NULL year is a year of its own.
    """
    def totals(rows: DataFrame, year: Column, columns: dict[str, str], side: str) -> DataFrame:
        sums = rows.groupBy(year.alias("year")).agg(*[F.sum(c).cast(TOTAL).alias(m) for m, c in columns.items()])
        return sums.unpivot("year", list(columns), "metric", side)

    season = {m: SEASON_TOTALS[m] for m in RECONCILED}
    sides = [
        totals(raw_salaries, F.col("year"), {"total_salary": "salary"}, "source_total"),
        totals(raw_games, season_year(), season, "source_total"),
        totals(salary_fact, F.col("year"), {"total_salary": "salary"}, "mart_total"),
        totals(season_fact, F.col("year"), {m: m for m in RECONCILED}, "mart_total"),
    ]
    aligned = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), sides).groupBy("metric", "year").agg(
        *[F.coalesce(F.max(side), F.lit(0)).cast(TOTAL).alias(side) for side in ("source_total", "mart_total")])
    difference = (F.col("mart_total") - F.col("source_total")).cast(TOTAL)
    return aligned.select(
        "metric", "year", "source_total", "mart_total", difference.alias("difference"),
        F.when(difference == 0, "pass").otherwise("warn").alias("status"))


def probable_player_ids(players: DataFrame, salaries: DataFrame, games: DataFrame) -> DataFrame:
    """For each player id that the roster lacks, the roster ids one typing error away, with its number of lines.

    Takes the staging models.  Lines are counted per id before anything else, so ids with
    very many lines are one row each.
    """
    def lines(df: DataFrame, count: str) -> DataFrame:
        return df.where(F.col("player_id").isNotNull()).groupBy("player_id").agg(F.count("*").alias(count))

    named = lines(salaries, "contract_lines").join(lines(games, "game_lines"), "player_id", "full").na.fill(0)
    missing = named.join(players, "player_id", "left_anti")
    roster = players.select(F.col("player_id").alias("probable_player_id"))
    return one_edit_apart(missing, roster, "player_id", "probable_player_id").join(missing, "player_id").select(
        "player_id", "probable_player_id", "contract_lines", "game_lines")
