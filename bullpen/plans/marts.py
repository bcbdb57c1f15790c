"""Marts: the roster dimension, the two facts, the pitcher payroll analysis
and the daily date spine."""

from __future__ import annotations

from typing import Callable

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bullpen.functions import columns as C
from bullpen.operators import aggregates as A
from bullpen.operators import filters, joins, sorts

FIXED_TEAM = "TEAM1"
SPINE_START = dt.date(2000, 1, 1)
SPINE_END = dt.date(2030, 1, 1)  # first day not in the spine


def as_of_column(as_of: dt.date | None):
    return F.lit(as_of) if as_of is not None else F.current_date()


def dim_roster(players: DataFrame, teams: DataFrame, team_id: str = FIXED_TEAM,
               as_of: dt.date | None = None) -> DataFrame:
    """Player dimension: roster attributes, the fixed team, age and pitcher flag.

    Every roster row is paired with the team rows of ``team_id`` whatever
    the player's contracts say (NULL team columns when that team is absent).
    """
    team = teams.select("team_id", F.col("team_name"), F.col("city").alias("team_city"),
                        F.col("state").alias("team_state"), "league", "division")
    df = joins.join_fixed_team(players, team, team_id)
    return df.select(
        "player_id", "full_name", "position", "position_abbreviation", "birth_date",
        "height", "weight", "throws", "bats", "team_name", "team_city", "team_state",
        "league", "division",
        C.player_age(F.col("birth_date"), as_of_column(as_of)).alias("age"),
        C.is_pitcher(F.col("position")).alias("is_pitcher"),
    )


def fct_player_salaries(salaries: DataFrame, players: DataFrame, teams: DataFrame) -> DataFrame:
    """Salary fact: one row per contract line with player and paying-team attributes."""
    roster = players.select("player_id", "full_name", "position", "position_abbreviation")
    team = teams.select("team_id", "team_name", "league", "division")
    df = joins.join_salaries_teams(joins.join_salaries_players(salaries, roster), team)
    return df.select(
        C.player_season_key(F.col("player_id"), F.col("year")).alias("player_salary_id"),
        "player_id", "full_name", "position", "position_abbreviation", "year", "salary",
        "salary_millions", "team_name", "league", "division",
        C.is_pitcher(F.col("position")).alias("is_pitcher"),
        C.season_date(F.col("year")).alias("season_date"),
    )


def player_performance_analysis(games: DataFrame, players: DataFrame,
                                salaries: DataFrame) -> DataFrame:
    """Season fact: each player-year's totals, rates, salary and unit costs.

    All lines count, unknown players included; the season rows are built
    before any join, then meet every roster row and contract line of their
    player (and year), so repeats on those sides multiply.

    Both joins are left joins keyed on the season rows alone, so their order
    does not change the result.  The contracts join comes first: the season
    totals are already partitioned by (player, year), so only the contracts
    are shuffled for it, and the season rows move once more, for the roster.
    """
    return season_fact(A.player_season_totals(games), players, salaries)


def season_fact(seasons: DataFrame, players: DataFrame, salaries: DataFrame) -> DataFrame:
    """The season fact from season totals that are already there."""
    roster = players.select("player_id", "full_name", "position")
    contracts = salaries.select("player_id", "year", "salary", "salary_millions")
    df = joins.join_seasons_players(joins.join_seasons_salaries(seasons, contracts), roster)
    salary = F.col("salary")
    return df.select(
        C.player_season_key(F.col("player_id"), F.col("year")).alias("player_season_id"),
        "player_id", "full_name", "position", "year", *A.SEASON_TOTALS.keys(),
        "season_batting_average", "season_era", "salary", "salary_millions",
        C.unit_cost(salary, F.col("total_hits")).alias("cost_per_hit"),
        C.unit_cost(salary, F.col("total_home_runs")).alias("cost_per_home_run"),
        C.unit_cost(salary, F.col("total_wins")).alias("cost_per_win"),
        C.season_date(F.col("year")).alias("season_date"),
    )


def pitcher_salary_analysis(salary_fact: DataFrame, min_year: int = 2019,
                            ordered: bool = True,
                            stage: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Each pitcher contract from ``min_year`` on beside that year's pitcher payroll.

    The per-year totals are a small aggregate, broadcast to the contracts
    after a size check, so no single task ever holds a whole season's
    contracts.  The contracts feed the rows, the totals and that check;
    ``stage``, when given, writes them once so a salary fact that is still
    a plan (not a written table) is not derived three times.
    """
    contracts = filters.filter_pitcher_contracts(salary_fact, min_year).select(
        "year", "player_id", "full_name", "salary", "salary_millions")
    if stage is not None:
        contracts = stage(contracts)
    totals = A.pitcher_payroll_totals(contracts).select(
        "year", "total_pitchers",
        F.col("total_salary_millions").cast("decimal(28,6)").alias("team_total_salary_millions"),
        F.col("avg_salary_millions").alias("team_avg_salary_millions"),
        "min_salary", "max_salary")
    df = joins.join_pitcher_year_totals(contracts, totals).select(
        "year", "player_id", "full_name", "salary", "salary_millions", "total_pitchers",
        "team_total_salary_millions", "team_avg_salary_millions", "min_salary", "max_salary")
    return sorts.sort_pitcher_salaries(df) if ordered else df


def date_spine(spark: SparkSession, start: dt.date = SPINE_START,
               end: dt.date = SPINE_END) -> DataFrame:
    """One row per day from ``start`` up to, not including, ``end``."""
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.date_sub(F.lit(end), 1),
                             F.expr("INTERVAL 1 DAY"))).alias("date_day"))


def time_spine_daily(spark: SparkSession, as_of: dt.date | None = None) -> DataFrame:
    """Daily spine of 2000-2029 kept to ten years before ``as_of`` until a year after it."""
    return filters.filter_rolling_dates(date_spine(spark), as_of)
