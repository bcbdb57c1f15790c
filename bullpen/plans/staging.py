"""Staging models: typed, trimmed raw feeds with a few derived columns.

Each takes the raw feed as read with its declared schema, strips spaces
around text values and drops the loader's ``loaded_at`` stamp.  Rows are
never filtered or deduplicated here; repeated rows stay repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bullpen.functions import columns as C
from bullpen.schemas import BATTING_STATS, PITCHING_STATS
from bullpen.sources.raw import trim_text


def stg_players(raw: DataFrame) -> DataFrame:
    """Roster with ``full_name`` and ``position_abbreviation``."""
    df = trim_text(raw.drop("loaded_at"))
    return df.select(
        "player_id", "first_name", "last_name", "position", "birth_date",
        "height", "weight", "throws", "bats",
        C.full_name(F.col("first_name"), F.col("last_name")).alias("full_name"),
        C.position_abbreviation(F.col("position")).alias("position_abbreviation"),
    )


def stg_teams(raw: DataFrame) -> DataFrame:
    """Team list with ``full_team_name`` and ``league_abbreviation``."""
    df = trim_text(raw.drop("loaded_at"))
    return df.select(
        "team_id", "team_name", "city", "state", "league", "division",
        C.full_team_name(F.col("city"), F.col("team_name")).alias("full_team_name"),
        C.league_abbreviation(F.col("league")).alias("league_abbreviation"),
    )


def stg_salaries(raw: DataFrame) -> DataFrame:
    """Contract lines with ``salary_millions`` and ``is_post_covid``."""
    df = trim_text(raw.drop("loaded_at"))
    return df.select(
        "player_id", "year", "salary", "team_id",
        C.salary_millions(F.col("salary")).alias("salary_millions"),
        C.is_post_covid(F.col("year")).alias("is_post_covid"),
    )


def stg_game_stats(raw: DataFrame) -> DataFrame:
    """Game lines with per-game batting average, on-base percentage, ERA and WHIP."""
    df = trim_text(raw.drop("loaded_at"))
    ab, h, bb = F.col("at_bats"), F.col("hits"), F.col("walks")
    ip = F.col("innings_pitched")
    return df.select(
        "game_id", "player_id", "game_date", "opponent_team_id",
        *BATTING_STATS, *PITCHING_STATS,
        C.batting_average(h, ab).alias("batting_average"),
        C.on_base_percentage(h, bb, ab).alias("on_base_percentage"),
        C.era(F.col("earned_runs"), ip).alias("era"),
        C.whip(F.col("hits_allowed"), F.col("walks_allowed"), ip).alias("whip"),
    )
