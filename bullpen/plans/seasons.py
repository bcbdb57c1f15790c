"""Game lines as last corrected, and the season figures that follow from them.

The season fact adds up every delivered line and repeats a season for each
repeated roster or contract record.  The analyses here answer what the fact
cannot: what a season looks like once corrections and repeats are resolved,
which published seasons later lines have reopened, and how a season stood on
any day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bullpen.functions import columns as C
from bullpen.functions.numeric import safe_div
from bullpen.operators import aggregates as A
from bullpen.operators import filters
from bullpen.operators.sorts import in_even_parts
from bullpen.plans import staging
from bullpen.sources.raw import trim_text

# Figures that a later delivery of a game line may correct.
CORRECTABLE = ["hits", "earned_runs"]


def corrected_game_lines(raw_games: DataFrame, rows: int | None = None) -> DataFrame:
    """Each game line once, as its latest delivery has it.

    Deliveries of one line agree in all columns but hits, earned runs and load
    time (NULL equals NULL).  Where the latest load time brought several
    versions, each stays.

    Nearly all lines are delivered once, so merging them before they are shuffled would
    only hold each task's whole share of the feed in memory.  They are shuffled and sorted
    once instead, in parts whose size does not grow with the feed.  ``rows`` is the number
    of deliveries or a bound on it; if not given, they are counted.
    """
    lines = trim_text(raw_games)
    line = [c for c in lines.columns if c not in (*CORRECTABLE, "loaded_at")]
    newest_first = Window.partitionBy(*line).orderBy(F.col("loaded_at").desc(), *CORRECTABLE)
    version = F.struct("loaded_at", *CORRECTABLE)
    return (in_even_parts(lines, line, raw_games.count() if rows is None else rows)
            .withColumn("_newest", F.first("loaded_at").over(newest_first))
            .withColumn("_before", F.lag(version).over(newest_first))
            .where(F.col("loaded_at").eqNullSafe(F.col("_newest")) & ~version.eqNullSafe(F.col("_before")))
            .select(*lines.columns))


def _first(*columns: str) -> list[Column]:
    """Sort keys for the first values in code point order, NULL last."""
    return [key for c in columns for key in (F.col(c).isNull().alias(f"no_{c}"), F.col(c))]


def latest_record(rows: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """``columns`` of each key's record with the latest load time; of several, the first in their order."""
    age = (-F.unix_micros("loaded_at")).alias("age")
    return (rows.groupBy(key).agg(F.min(F.struct(age, *_first(*columns))).alias("record"))
            .select(key, *[F.col(f"record.{c}").alias(c) for c in columns]))


def corrected_season_totals(raw_games: DataFrame) -> DataFrame:
    """Season totals and rates per player and year from the corrected lines that have both."""
    return A.player_season_totals(corrected_game_lines(raw_games).where(
        F.col("player_id").isNotNull() & F.col("game_date").isNotNull()))


def current_names(raw_players: DataFrame) -> DataFrame:
    """Name and position of each player's latest roster record."""
    return latest_record(
        trim_text(raw_players).withColumn("full_name", C.full_name(F.col("first_name"), F.col("last_name"))),
        "player_id", ["full_name", "position"])


# Season totals in which players are ranked.
LEADER_CATEGORIES = ["total_home_runs", "total_hits", "total_runs", "total_rbi", "total_stolen_bases", "total_wins",
                     "total_saves", "total_strikeouts_pitched"]


def season_leaders(raw_games: DataFrame, raw_players: DataFrame, places: int = 10) -> DataFrame:
    """The best players of each year and category; tied players share a place and all stay.

    Each task keeps only its own leaders before rows are shuffled by year and category, and
    only the leaders' names are looked up.
    """
    best_first = Window.partitionBy("year", "category").orderBy(F.col("value").desc())
    leaders = (corrected_season_totals(raw_games).unpivot(["year", "player_id"], LEADER_CATEGORIES, "category", "value")
               .where("value > 0").withColumn("place", F.rank().over(best_first)).where(F.col("place") <= places))
    return leaders.join(current_names(raw_players), "player_id", "left").select(
        "year", "category", F.col("place").cast("long").alias("place"), "player_id", "full_name", "value")


def player_seasons_at_grain(raw_games: DataFrame, raw_players: DataFrame, raw_salaries: DataFrame) -> DataFrame:
    """The season fact with exactly one row per player and year.

    Totals come from the corrected game lines, names and positions from the
    player's latest roster record, the salary from the distinct contract lines
    of the year (a traded player's add up).  Lines without player or date are
    in no season.
    """
    pay = (staging.stg_salaries(raw_salaries).select("player_id", "year", "salary", "team_id").distinct()
           .groupBy("player_id", "year").agg(F.sum("salary").alias("salary")))
    seasons = (corrected_season_totals(raw_games).join(pay, ["player_id", "year"], "left")
               .join(current_names(raw_players), "player_id", "left"))
    salary = F.col("salary")
    return seasons.select(
        C.player_season_key(F.col("player_id"), F.col("year")).alias("player_season_id"),
        "player_id", "full_name", "position", "year", *A.SEASON_TOTALS, "season_batting_average", "season_era",
        "salary", C.salary_millions(salary).alias("salary_millions"),
        C.unit_cost(salary, F.col("total_hits")).alias("cost_per_hit"),
        C.unit_cost(salary, F.col("total_home_runs")).alias("cost_per_home_run"),
        C.unit_cost(salary, F.col("total_wins")).alias("cost_per_win"),
        C.season_date(F.col("year")).alias("season_date"))


def team_spending_efficiency(player_seasons: DataFrame, raw_salaries: DataFrame, raw_teams: DataFrame) -> DataFrame:
    """Per team and year: payroll, home runs and wins of the players it pays, and payroll for each.

    ``player_seasons`` has one row per player and year.  Game lines do not name
    the player's own team, so a traded player counts in full for each team that
    pays.
    """
    lines = (staging.stg_salaries(raw_salaries).where(F.col("year").isNotNull() & F.col("team_id").isNotNull())
             .groupBy("team_id", "year", "player_id")
             .agg(F.sum_distinct("salary").alias("salary")))
    output = player_seasons.select("player_id", "year", "total_home_runs", "total_wins")

    def total(column: str) -> Column:
        return F.coalesce(F.sum(column), F.lit(0)).cast("long")

    teams = lines.join(output, ["player_id", "year"], "left").groupBy("team_id", "year").agg(
        total("salary").alias("total_salary"), total("total_home_runs").alias("total_home_runs"),
        total("total_wins").alias("total_wins"))
    names = latest_record(
        trim_text(raw_teams).withColumn("full_team_name", C.full_team_name(F.col("city"), F.col("team_name"))),
        "team_id", ["full_team_name"])
    return teams.join(names, "team_id", "left").select(
        "team_id", "year", "full_team_name", "total_salary", "total_home_runs", "total_wins",
        safe_div(F.col("total_salary"), F.col("total_home_runs")).alias("payroll_per_home_run"),
        safe_div(F.col("total_salary"), F.col("total_wins")).alias("payroll_per_win"))


def restated_player_seasons(raw_games: DataFrame, published_at: dt.datetime, checked_at: dt.datetime) -> DataFrame:
    """Player-seasons published at one time and reopened by lines that loaded until another.

    Figures before cover the lines loaded by ``published_at``, figures after
    those loaded by ``checked_at``, both in one pass.  A season with late lines
    only is new, not restated.
    """
    early = F.col("loaded_at") <= F.lit(published_at)
    lines = trim_text(raw_games).where(
        (F.col("loaded_at") <= F.lit(checked_at)) & F.col("player_id").isNotNull() & F.col("game_date").isNotNull())
    figures = {"hits": "hits", "home_runs": "home_runs", "innings_pitched": "innings_pitched",
               "earned_runs": "earned_runs", "wins": "win"}

    def total(column: Column, name: str) -> Column:
        added = F.sum(column)
        return added.cast(A.SEASON_INNINGS) if name == "innings_pitched" else added

    sums = [column.alias(f"{name}_{when}") for name, source in figures.items() for column, when in (
        (total(F.when(early, F.col(source)), name), "before"), (total(F.col(source), name), "after"))]
    seasons = lines.groupBy("player_id", A.season_year()).agg(
        F.count_if(~early).alias("late_lines"), F.count_if(early).alias("_early_lines"), *sums)
    rates = [C.era(F.col(f"earned_runs_{w}"), F.col(f"innings_pitched_{w}")).alias(f"era_{w}")
             for w in ("before", "after")]
    return seasons.where("late_lines > 0 AND _early_lines > 0").select(
        "player_id", "year", "late_lines", *[f"{name}_{w}" for name in figures for w in ("before", "after")], *rates)


def pitcher_season_to_date(games: DataFrame, players: DataFrame) -> DataFrame:
    """Each roster pitcher's season so far, after every day with a pitched line.

    ``games`` and ``players`` are the staging models.  Lines are totalled per
    day before anything else, so the running sums pass over at most 366 rows
    per pitcher and year.  A day counts once per roster row of the pitcher, as
    in the pitching log.
    """
    ip = F.col("innings_pitched")
    sums = {"innings": F.sum(ip), "earned_runs": F.sum("earned_runs"), "strikeouts": F.sum("strikeouts_pitched"),
            "quality_starts": F.sum(C.quality_start(ip, F.col("earned_runs")))}
    days = (filters.filter_pitched_games(games).where(F.col("game_date").isNotNull())
            .groupBy("player_id", "game_date").agg(*[total.alias(name) for name, total in sums.items()]))
    rows = filters.filter_pitchers(players).groupBy("player_id").agg(F.count("*").alias("roster_rows"))
    so_far = (Window.partitionBy("player_id", F.year("game_date")).orderBy("game_date")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    running = days.join(rows, "player_id").select(
        "player_id", "game_date",
        *[F.sum(F.col(name) * F.col("roster_rows")).over(so_far)
          .cast(A.SEASON_INNINGS if name == "innings" else "long").alias(f"{name}_to_date") for name in sums])
    return running.withColumn("era_to_date", C.era(F.col("earned_runs_to_date"), F.col("innings_to_date")))
