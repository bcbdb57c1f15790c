"""Declared schemas of the four raw feeds; nothing is ever inferred."""

from __future__ import annotations

from pyspark.sql import types as T

INNINGS = T.DecimalType(5, 1)
MILLIONS = T.DecimalType(18, 6)

RAW_PLAYERS = T.StructType([
    T.StructField("player_id", T.StringType()),
    T.StructField("first_name", T.StringType()),
    T.StructField("last_name", T.StringType()),
    T.StructField("position", T.StringType()),
    T.StructField("birth_date", T.DateType()),
    T.StructField("height", T.LongType()),
    T.StructField("weight", T.LongType()),
    T.StructField("throws", T.StringType()),
    T.StructField("bats", T.StringType()),
    T.StructField("loaded_at", T.TimestampType()),
])

RAW_TEAMS = T.StructType([
    T.StructField("team_id", T.StringType()),
    T.StructField("team_name", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("league", T.StringType()),
    T.StructField("division", T.StringType()),
    T.StructField("loaded_at", T.TimestampType()),
])

RAW_SALARIES = T.StructType([
    T.StructField("player_id", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("salary", T.LongType()),
    T.StructField("team_id", T.StringType()),
    T.StructField("loaded_at", T.TimestampType()),
])

BATTING_STATS = ["at_bats", "hits", "runs", "home_runs", "rbi", "stolen_bases", "walks", "strikeouts"]
PITCHING_STATS = ["innings_pitched", "earned_runs", "hits_allowed", "walks_allowed",
                  "strikeouts_pitched", "win", "loss", "save"]

GAME_LINE = T.StructType(
    [
        T.StructField("game_id", T.StringType()),
        T.StructField("player_id", T.StringType()),
        T.StructField("game_date", T.DateType()),
        T.StructField("opponent_team_id", T.StringType()),
    ]
    + [T.StructField(c, T.LongType()) for c in BATTING_STATS]
    + [T.StructField("innings_pitched", INNINGS)]
    + [T.StructField(c, T.LongType()) for c in PITCHING_STATS[1:]]
)

RAW_GAME_STATS = T.StructType(GAME_LINE.fields + [T.StructField("loaded_at", T.TimestampType())])

SOURCE_SCHEMAS = {
    "raw_players": RAW_PLAYERS,
    "raw_teams": RAW_TEAMS,
    "raw_salaries": RAW_SALARIES,
    "raw_game_stats": RAW_GAME_STATS,
}


def without_load_time(schema: T.StructType) -> T.StructType:
    """The schema minus the loader's ``loaded_at`` stamp."""
    return T.StructType([f for f in schema.fields if f.name != "loaded_at"])
