"""Grouped totals of the models.

Game lines are always totalled per player and season *before* they meet the
roster.  Spark's partial aggregation then collapses a hot player's millions
of lines into one row per task before the shuffle, and the later joins see
one row per player-season instead of one per line.  Where a model's
definition joins lines to roster rows first (so repeated roster rows
multiply the sums), the per-season sums are multiplied by the number of
matching roster rows, which gives exactly the same totals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bullpen.functions import columns as C
from bullpen.functions.numeric import mean

SEASON_INNINGS = "decimal(15,1)"


def season_year(date_col: str = "game_date") -> Column:
    """Calendar year of a game date as INT (NULL for a NULL date)."""
    return F.year(F.col(date_col)).cast("int").alias("year")


def _sums(columns: dict[str, str]) -> list[Column]:
    out = []
    for name, source in columns.items():
        agg = F.sum(F.col(source))
        if source in ("innings_pitched", "total_innings_pitched"):
            agg = agg.cast(SEASON_INNINGS)
        out.append(agg.alias(name))
    return out


# Season totals of the value analysis: output name -> game line column.
VALUE_TOTALS = {
    "total_at_bats": "at_bats",
    "total_hits": "hits",
    "total_home_runs": "home_runs",
    "total_rbi": "rbi",
    "total_stolen_bases": "stolen_bases",
    "total_walks": "walks",
    "total_strikeouts": "strikeouts",
    "total_innings_pitched": "innings_pitched",
    "total_earned_runs": "earned_runs",
    "total_strikeouts_pitched": "strikeouts_pitched",
    "total_wins": "win",
    "total_losses": "loss",
    "total_saves": "save",
}

# Season totals of the season fact: output name -> game line column.
SEASON_TOTALS = {
    "total_at_bats": "at_bats",
    "total_hits": "hits",
    "total_runs": "runs",
    "total_home_runs": "home_runs",
    "total_rbi": "rbi",
    "total_stolen_bases": "stolen_bases",
    "total_walks": "walks",
    "total_strikeouts": "strikeouts",
    "total_innings_pitched": "innings_pitched",
    "total_earned_runs": "earned_runs",
    "total_hits_allowed": "hits_allowed",
    "total_walks_allowed": "walks_allowed",
    "total_strikeouts_pitched": "strikeouts_pitched",
    "total_wins": "win",
    "total_losses": "loss",
    "total_saves": "save",
}


def line_totals(games: DataFrame, totals: dict[str, str]) -> DataFrame:
    """Sum game-line columns per player_id and calendar year (NULLs form groups)."""
    return (games.groupBy(F.col("player_id"), season_year())
            .agg(*_sums(totals)))


def _pitched_sums(pitched: Column) -> list[Column]:
    """Season sums over the lines for which ``pitched`` holds."""
    return [F.sum(F.when(pitched, column)).alias(name) for name, column in {
        "_ip": F.col("innings_pitched"), "_er": F.col("earned_runs"), "_k": F.col("strikeouts_pitched"),
        "_qs": C.quality_start(F.col("innings_pitched"), F.col("earned_runs"))}.items()]


def all_season_totals(games: DataFrame) -> DataFrame:
    """What the season fact, the value analysis and the pitching log total, in one pass over the lines.

    One row per player and year: the columns of ``line_totals`` and of
    ``pitched_totals``, the latter NULL for a season without pitched lines.
    """
    return games.groupBy(F.col("player_id"), season_year()).agg(
        *_sums(SEASON_TOTALS), *_pitched_sums(F.col("innings_pitched") > 0))


def pitched_totals(pitched: DataFrame) -> DataFrame:
    """Sums per player and year over pitched lines (innings > 0) that have a ``year`` column."""
    return pitched.groupBy("player_id", "year").agg(*_pitched_sums(F.lit(True)))


def pitcher_season_totals(lines: DataFrame, pitchers: DataFrame) -> DataFrame:
    """Season totals of roster pitchers over their pitched lines.

    ``lines`` holds the sums of ``pitched_totals``;
    ``pitchers`` holds the roster pitchers' rows (``player_id``, ...).
    Returns one row per pitcher roster row and season with
    ``season_innings``, ``season_earned_runs``, ``season_strikeouts``,
    ``season_quality_starts`` and ``season_era``.  Every line pairs with each
    roster row of its player, so the season sums are multiplied by the
    number of those rows.  A NULL year keeps its row with NULL totals.
    """
    seasons = pitchers.join(lines, "player_id", "inner")
    copies = F.count(F.lit(1)).over(Window.partitionBy("player_id", "year"))
    seasons = seasons.withColumn("_copies", copies)
    known = F.col("year").isNotNull()
    ip = (F.col("_ip") * F.col("_copies")).cast(SEASON_INNINGS)
    er = F.col("_er") * F.col("_copies")
    return seasons.select(
        *[c for c in pitchers.columns],
        "year",
        F.when(known, ip).alias("season_innings"),
        F.when(known, er).alias("season_earned_runs"),
        F.when(known, F.col("_k") * F.col("_copies")).alias("season_strikeouts"),
        F.when(known, F.col("_qs") * F.col("_copies")).alias("season_quality_starts"),
        F.when(known, C.era(er, ip)).alias("season_era"),
    )


def player_value_totals(per_player: DataFrame, players: DataFrame) -> DataFrame:
    """Season totals per player_id, full_name, position and year, plus season rates.

    ``per_player`` has the ``VALUE_TOTALS`` of each player and year.  Lines pair with every
    roster row of their player (unknown players drop out), so a season counts once per
    matching row.

    A player's seasons travel as one array, with one entry per calendar year.  However few
    of the totals a reader needs, the lines are then totalled and shuffled in the same way,
    and Spark does this once for all readers within a plan.
    """
    careers = per_player.where(F.col("player_id").isNotNull()).groupBy("player_id").agg(
        F.collect_list(F.struct("year", *VALUE_TOTALS)).alias("seasons"))
    roster = players.groupBy("player_id", "full_name", "position").agg(F.count("*").alias("copies"))
    seasons = careers.join(roster, "player_id").select("player_id", "full_name", "position", "copies", F.inline("seasons"))
    times = {name: F.col(name) * F.col("copies") for name in VALUE_TOTALS}
    times["total_innings_pitched"] = times["total_innings_pitched"].cast(SEASON_INNINGS)
    return seasons.withColumns(times).select(
        "player_id", "full_name", "position", "year", *VALUE_TOTALS.keys(),
        C.batting_average(F.col("total_hits"), F.col("total_at_bats")).alias("batting_average"),
        C.era(F.col("total_earned_runs"), F.col("total_innings_pitched")).alias("era"),
    )


def league_averages(seasons: DataFrame) -> DataFrame:
    """Unweighted means of season rows by year and position."""
    return (seasons.where(F.col("year").isNotNull() & F.col("position").isNotNull())
            .groupBy("year", "position").agg(
                mean("batting_average").alias("league_avg_batting"),
                mean("era").alias("league_avg_era"),
                mean("total_home_runs").alias("league_avg_home_runs"),
                mean("total_rbi").alias("league_avg_rbi"),
                mean("total_stolen_bases").alias("league_avg_stolen_bases"),
                mean("total_wins").alias("league_avg_wins"),
                mean("total_saves").alias("league_avg_saves"),
            ))


def player_season_totals(games: DataFrame) -> DataFrame:
    """Season fact totals per player_id and year with the season rates."""
    return with_season_rates(line_totals(games, SEASON_TOTALS))


def with_season_rates(totals: DataFrame) -> DataFrame:
    """``SEASON_TOTALS`` per player and year with the season's batting average and ERA."""
    return totals.select(
        "player_id", "year", *SEASON_TOTALS.keys(),
        C.batting_average(F.col("total_hits"), F.col("total_at_bats")).alias("season_batting_average"),
        C.era(F.col("total_earned_runs"), F.col("total_innings_pitched")).alias("season_era"),
    )


def pitcher_payroll_totals(contracts: DataFrame) -> DataFrame:
    """Per year: distinct pitchers, payroll, mean, minimum and maximum contract."""
    return contracts.groupBy("year").agg(
        F.count_distinct("player_id").alias("total_pitchers"),
        F.sum("salary").alias("total_salary"),
        F.sum("salary_millions").alias("total_salary_millions"),
        mean("salary").alias("avg_salary"),
        mean("salary_millions").alias("avg_salary_millions"),
        F.min("salary").alias("min_salary"),
        F.max("salary").alias("max_salary"),
    )


__all__ = [
    "VALUE_TOTALS", "SEASON_TOTALS", "season_year", "line_totals",
    "all_season_totals", "pitched_totals", "with_season_rates",
    "pitcher_season_totals", "player_value_totals", "league_averages",
    "player_season_totals", "pitcher_payroll_totals",
]
