"""Saved reports: fixed metric queries, each exported under its own name.

The first seven are the project's saved queries; the others are further
season reports over the same metrics and dimensions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bullpen.functions.numeric import safe_div
from bullpen.plans.semantic import (METRICS, SALARY_FACT, SEASON_FACT, Facts, fact_metrics,
                                    metric_query)

# Saved query -> (metrics, grouping dimensions), as declared.
SAVED_QUERIES = {
    "salary_by_position_and_season": (
        ["total_salary_millions", "average_salary_millions", "contract_count"],
        ["player_salary__position", "player_salary__season_date__year"]),
    "salary_by_league_and_season": (
        ["total_salary_millions", "average_salary_millions", "contract_count"],
        ["player_salary__league", "player_salary__season_date__year"]),
    "pitcher_performance_by_season": (
        ["total_wins", "total_saves", "total_strikeouts_pitched", "average_era", "win_loss_ratio"],
        ["player_season__season_date__year"]),
    "home_run_leaders_by_season": (
        ["total_home_runs", "total_rbi", "salary_per_home_run"],
        ["player__full_name", "metric_time__year"]),
    "pitcher_cost_efficiency": (
        ["total_wins", "average_era", "total_salary_millions", "salary_per_win"],
        ["player__full_name", "metric_time__year"]),
    "batting_trends_by_season": (
        ["total_hits", "total_home_runs", "total_rbi", "total_stolen_bases", "total_runs",
         "average_batting_average"],
        ["player_season__season_date__year"]),
    "salary_efficiency_by_season": (
        ["total_salary_millions", "salary_per_hit", "salary_per_home_run", "salary_per_win"],
        ["metric_time__year"]),
}

# Further season reports built from the same metrics.
SEASON_REPORTS = {
    "salary_by_division_and_season": (
        ["total_salary_millions", "average_salary_millions", "contract_count"],
        ["player_salary__league", "player_salary__division", "player_salary__season_date__year"]),
    "salary_by_team_and_season": (
        ["total_salary", "average_salary", "max_salary", "contract_count"],
        ["player_salary__team_name", "player_salary__season_date__year"]),
    "payroll_by_pitcher_flag_and_season": (
        ["total_salary_millions", "average_salary_millions", "contract_count"],
        ["player_salary__is_pitcher", "player_salary__season_date__year"]),
    "win_loss_ratio_by_position_and_season": (
        ["total_wins", "total_losses", "win_loss_ratio"],
        ["player_season__position", "player_season__season_date__year"]),
    "season_performance_totals": (
        ["total_home_runs", "total_hits", "total_runs", "total_rbi", "total_stolen_bases",
         "total_wins", "total_losses", "total_saves", "total_innings_pitched",
         "total_strikeouts_pitched", "average_batting_average", "average_era", "win_loss_ratio"],
        ["metric_time__year"]),
}

REPORTS = {**SAVED_QUERIES, **SEASON_REPORTS}


def report(facts: Facts, name: str) -> DataFrame:
    """Compute report ``name`` (a saved query or a further season report)."""
    metrics, group_by = REPORTS[name]
    return metric_query(facts, metrics, group_by)


def cumulative_salary_by_league(facts: Facts) -> DataFrame:
    """Running payroll per paying team's league through each spine year."""
    return fact_metrics(facts, SALARY_FACT, [METRICS["cumulative_salary"]],
                        ["player_salary__league", "metric_time__year"])


def cumulative_home_runs_by_position(facts: Facts) -> DataFrame:
    """Running home run total per roster position (from the season fact) through each spine year."""
    return fact_metrics(facts, SEASON_FACT, [METRICS["cumulative_home_runs"]],
                        ["player_season__position", "metric_time__year"])


def approx_distinct_pitchers_by_season(salary_fact: DataFrame, min_year: int = 2019,
                                       rsd: float = 0.01) -> DataFrame:
    """Estimated distinct pitchers holding contracts per season from ``min_year`` on.

    A HyperLogLog++ sketch per year: each task keeps a fixed-size sketch, so
    neither repeated lines nor one player's many lines add work downstream.
    """
    return (salary_fact.where(F.col("is_pitcher") & (F.col("year") >= min_year))
            .groupBy("year")
            .agg(F.approx_count_distinct("player_id", rsd).cast("double").alias("approx_pitchers")))


def approx_players_with_games_by_season(games: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct players with game lines per calendar year (NULL year a group)."""
    return (games.groupBy(F.year("game_date").cast("int").alias("year"))
            .agg(F.approx_count_distinct("player_id", rsd).cast("double").alias("approx_players")))


__all__ = ["SAVED_QUERIES", "SEASON_REPORTS", "REPORTS", "report", "cumulative_salary_by_league",
           "cumulative_home_runs_by_position",
           "approx_distinct_pitchers_by_season", "approx_players_with_games_by_season"]


CUBE_DIMENSIONS = {"league": "all_leagues", "division": "all_divisions", "team_name": "all_teams", "season_date": "all_seasons"}


def payroll_cube(salary_fact: DataFrame) -> DataFrame:
    """Payroll in millions, mean contract and contract count for all sixteen selections of the dimensions.

    A dimension that is not selected is NULL and has true in its ``all_`` column, which tells a
    subtotal from the group of contracts without a value.  The contracts are totalled once by
    all four dimensions; every subtotal comes from these few rows, and means from sums and
    counts, so they are means over contracts.
    """
    millions = F.col("salary_millions")
    groups = salary_fact.groupBy(*CUBE_DIMENSIONS).agg(
        F.sum(millions).alias("_total"), F.count(millions).alias("_paid"), F.count("player_salary_id").alias("_contracts"))
    names = {d: f"player_salary__{d}" + ("__year" if d == "season_date" else "") for d in CUBE_DIMENSIONS}
    total, paid = F.sum("_total"), F.sum("_paid")
    return groups.cube(*CUBE_DIMENSIONS).agg(
        *[(F.grouping(d) == 1).alias(flag) for d, flag in CUBE_DIMENSIONS.items()],
        F.coalesce(total, F.lit(0)).cast("decimal(38,6)").alias("total_salary_millions"),
        safe_div(total, paid).alias("average_salary_millions"), F.sum("_contracts").alias("contract_count"),
    ).select(*[F.col(d).alias(name) for d, name in names.items()], *CUBE_DIMENSIONS.values(),
             "total_salary_millions", "average_salary_millions", "contract_count")
