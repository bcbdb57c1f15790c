"""Joins of the models.

Equality joins never match NULL keys and nothing is deduplicated first, so
repeated rows on either side multiply, as in the models' definitions.  Large
joins shuffle on their keys; adaptive execution splits a skewed key's
partition (one pitcher may own a large share of all lines) and turns a side
that turns out small at run time into a broadcast.  A side is broadcast by
name only after its row count has been checked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest row count a dimension may have to be broadcast by name.
BROADCAST_ROW_LIMIT = 100_000


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast only if it has at most ``max_rows`` rows.

    Each task counts its own rows and sends one number.  A larger side is
    returned unmarked, so the join falls back to a shuffle join.
    """
    if df.count() <= max_rows:
        return F.broadcast(df)
    return df


def null_safe_join(left: DataFrame, right: DataFrame, keys: list[str], how: str,
                   strict_keys: tuple[str, ...] = ()) -> DataFrame:
    """Join on ``keys`` where NULL equals NULL; the key columns appear once.

    Keys named in ``strict_keys`` use plain equality (NULL matches nothing).
    """
    renamed = right.select(*[F.col(c).alias(f"__r_{c}") if c in keys else F.col(c)
                             for c in right.columns])
    cond = None
    for k in keys:
        if k in strict_keys:
            term = left[k] == renamed[f"__r_{k}"]
        else:
            term = left[k].eqNullSafe(renamed[f"__r_{k}"])
        cond = term if cond is None else cond & term
    joined = left.join(renamed, cond, how)
    if how in ("left_semi", "semi", "leftsemi", "left_anti", "anti", "leftanti"):
        return joined
    if how in ("left", "left_outer", "inner"):
        return joined.drop(*[f"__r_{k}" for k in keys])
    merged = [F.coalesce(left[k], renamed[f"__r_{k}"]).alias(k) for k in keys]
    rest = [c for c in joined.columns if c not in keys and not c.startswith("__r_")]
    return joined.select(*merged, *rest)


def join_game_season_totals(game_log: DataFrame, season_totals: DataFrame) -> DataFrame:
    """Attach each pitcher-season's totals to its game lines (player and year, NULL year too).

    The per-season side is far smaller than the lines but still grows with
    the data, so it is the hash side of a shuffle join: the lines are
    shuffled once on (player, year) and never broadcast.
    """
    return null_safe_join(game_log, season_totals.hint("shuffle_hash"), ["player_id", "year"],
                          "inner", strict_keys=("player_id",))


def join_value_salaries(seasons: DataFrame, salaries: DataFrame) -> DataFrame:
    """Left join of season rows to contract lines on player and year."""
    return seasons.join(salaries, ["player_id", "year"], "left")


def join_league_averages(seasons: DataFrame, averages: DataFrame, positions: DataFrame) -> DataFrame:
    """Left join of season rows to their year-and-position averages.

    The join key has few values: a shuffle join would send each
    season-position's rows to a single task.  The averages have at most one row
    per calendar year and position, so counting ``positions``, the roster's,
    bounds them without a pass over the game lines.  Beyond the limit the
    join falls back to a shuffle join.
    """
    few = positions.distinct().count() <= BROADCAST_ROW_LIMIT // 100
    return seasons.join(F.broadcast(averages) if few else averages, ["year", "position"], "left")


def join_fixed_team(players: DataFrame, teams: DataFrame, team_id: str) -> DataFrame:
    """Pair every roster row with the team rows of ``team_id``.

    Written as an equality join on a constant key so a missing team leaves
    each roster row once with NULL team columns.  The team side is the rows
    of one team id, broadcast after its size is checked.
    """
    team = bounded_broadcast(
        teams.where(F.col("team_id") == team_id).withColumnRenamed("team_id", "__fixed_team")
    )
    return (players.withColumn("__fixed_team", F.lit(team_id))
            .join(team, "__fixed_team", "left").drop("__fixed_team"))


def join_salaries_players(salaries: DataFrame, players: DataFrame) -> DataFrame:
    """Left join of contract lines to roster rows on player_id.

    The roster is broadcast after a size check, so the contract lines are
    not shuffled; beyond the limit this is a shuffle join.
    """
    return salaries.join(bounded_broadcast(players), "player_id", "left")


def join_salaries_teams(salaries: DataFrame, teams: DataFrame) -> DataFrame:
    """Left join of contract lines to the paying team's rows on team_id."""
    return salaries.join(bounded_broadcast(teams), "team_id", "left")


def join_seasons_players(seasons: DataFrame, players: DataFrame) -> DataFrame:
    """Left join on player_id; seasons of unknown players are kept."""
    return seasons.join(players, "player_id", "left")


def join_seasons_salaries(seasons: DataFrame, salaries: DataFrame) -> DataFrame:
    """Left join of season rows to contract lines on player and year."""
    return seasons.join(salaries, ["player_id", "year"], "left")


def join_pitcher_year_totals(details: DataFrame, totals: DataFrame) -> DataFrame:
    """Left join of pitcher contracts to that year's payroll totals.

    One totals row per season: joined on year by a shuffle, each season's
    contracts would land in one task, so the totals are broadcast after
    their row count is checked (fallback: a shuffle join).
    """
    return details.join(bounded_broadcast(totals), "year", "left")
