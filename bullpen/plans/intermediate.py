"""Intermediate analyses: the pitching game log and player value."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bullpen.functions import columns as C
from bullpen.operators import aggregates as A
from bullpen.operators import filters, joins, sorts

PITCHING_LINE = ["innings_pitched", "earned_runs", "hits_allowed", "walks_allowed",
                 "strikeouts_pitched", "win", "loss", "save"]
SEASON_COLUMNS = ["season_innings", "season_earned_runs", "season_strikeouts",
                  "season_quality_starts", "season_era"]


def int_pitcher_performance_trends(games: DataFrame, players: DataFrame, ordered: bool = True,
                                   totals: DataFrame | None = None) -> DataFrame:
    """Pitching game log of roster pitchers with rates and whole-season totals.

    ``games`` is stg_game_stats and ``players`` stg_players.  One row per
    pitched line (innings > 0) and roster row of a 'Pitcher' with its id.
    The season columns total all such rows of the player's calendar year; a
    NULL game date gives NULL season columns.

    Plan: the season totals come from a partial aggregate of the lines, and
    each line meets its roster rows and season totals in a single join on
    (player, year), so the lines are shuffled once.  ``totals``, when given, are
    season totals made before (``all_season_totals``).
    """
    pitchers = filters.filter_pitchers(players).select("player_id", "full_name")
    pitched = (filters.filter_pitched_games(games)
               .select("player_id", "game_date", *PITCHING_LINE, A.season_year()))
    sums = A.pitched_totals(pitched) if totals is None else totals.where("_ip > 0").select(
        "player_id", "year", "_ip", "_er", "_k", "_qs")
    pitcher_seasons = A.pitcher_season_totals(sums, pitchers)
    log = joins.join_game_season_totals(pitched, pitcher_seasons)
    ip = F.col("innings_pitched")
    out = log.select(
        "player_id", "full_name", "game_date", *PITCHING_LINE,
        C.per_nine(F.col("strikeouts_pitched"), ip).alias("k_per_9"),
        C.per_nine(F.col("walks_allowed"), ip).alias("bb_per_9"),
        C.per_nine(F.col("hits_allowed"), ip).alias("h_per_9"),
        C.quality_start(ip, F.col("earned_runs")).alias("quality_start"),
        C.game_score(ip, F.col("strikeouts_pitched"), F.col("hits_allowed"),
                     F.col("walks_allowed"), F.col("earned_runs")).alias("game_score"),
        *SEASON_COLUMNS,
    )
    return sorts.sort_pitcher_games(out) if ordered else out


def int_player_value_analysis(games: DataFrame, players: DataFrame, salaries: DataFrame,
                              ordered: bool = True, totals: DataFrame | None = None) -> DataFrame:
    """Player-season value against salary and against the season's position averages.

    ``games``, ``players`` and ``salaries`` are the staging models.  Season
    rows are grouped by player, name, position and year over lines joined to
    roster rows; each is compared with the mean of its year and position and
    with its contract lines (repeated contract lines repeat the row).

    The season rows feed both the comparison and the averages; the game lines
    are read and totalled once for both.  ``totals``, when given, are season
    totals made before (``all_season_totals``).
    """
    if totals is None:
        totals = A.line_totals(games, A.VALUE_TOTALS)
    seasons = A.player_value_totals(totals.select("player_id", "year", *A.VALUE_TOTALS), players)
    averages = A.league_averages(seasons)
    contracts = salaries.select("player_id", "year", "salary", "salary_millions")
    df = joins.join_league_averages(joins.join_value_salaries(seasons, contracts), averages,
                                    players.select("position"))
    value = C.value_score(
        F.col("position"), F.col("total_wins"), F.col("total_saves"),
        F.col("total_strikeouts_pitched"), F.col("total_earned_runs"),
        F.col("total_home_runs"), F.col("total_rbi"), F.col("total_stolen_bases"),
        F.col("total_hits"))
    df = df.select(
        "player_id", "full_name", "position", "year", *A.VALUE_TOTALS.keys(),
        "batting_average", "era", "salary", "salary_millions",
        "league_avg_batting", "league_avg_era", "league_avg_home_runs", "league_avg_rbi",
        "league_avg_stolen_bases", "league_avg_wins", "league_avg_saves",
        C.vs_league_pct(F.col("batting_average"), F.col("league_avg_batting"))
        .alias("batting_avg_vs_league_pct"),
        C.vs_league_pct(F.col("era"), F.col("league_avg_era"), lower_is_better=True)
        .alias("era_vs_league_pct"),
        C.cost_per_primary_stat(F.col("position"), F.col("salary"), F.col("total_wins"),
                                F.col("total_home_runs")).alias("cost_per_primary_stat"),
        value.alias("value_score"),
    )
    df = df.withColumn("value_efficiency",
                       C.value_efficiency(F.col("value_score"), F.col("salary_millions")))
    return sorts.sort_player_value(df) if ordered else df
