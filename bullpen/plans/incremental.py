"""Incremental refresh of the two facts as contract and game lines arrive.

Each run takes the rows loaded after the last recorded watermark and up to
the new one.  What is kept between runs holds no roster or team attributes:
season totals per player and year, and staged contract lines.  The facts are
joined from these and the current roster and team list, so a player or team
that is added, edited or removed shows in every row at once.  Only the season
totals that new game lines touch are recomputed, and only their seasons are
rewritten; contract lines are appended as one more part.

The kept tables are ``VersionedTable``s; the watermark is the commit marker,
recorded only when the version is complete, so a run stopped midway and run
again leaves the same table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bullpen.operators.aggregates import player_season_totals
from bullpen.operators.joins import null_safe_join
from bullpen.plans import marts, staging
from bullpen.sources.raw import RawSources
from bullpen.sources.store import VersionedTable


def _utc(value: dt.datetime) -> dt.datetime:
    return value if value.tzinfo else value.replace(tzinfo=dt.timezone.utc)


def _marker(watermark: dt.datetime) -> str:
    return _utc(watermark).isoformat()


def _last_watermark(table: VersionedTable) -> dt.datetime | None:
    record = table.latest()
    return None if record is None else dt.datetime.fromisoformat(record["marker"])


def _loaded_between(df: DataFrame, low: dt.datetime | None, high: dt.datetime) -> DataFrame:
    cond = F.col("loaded_at") <= F.lit(_utc(high))
    if low is not None:
        cond = cond & (F.col("loaded_at") > F.lit(_utc(low)))
    return df.where(cond)


def _in_seasons(date_column: str, years: list[int | None]):
    """Dates falling in any of ``years`` (None: a missing date), as plain ranges.

    Range predicates on the raw column reach the Parquet reader, which skips
    row groups of other seasons; a function of the column would not.
    """
    col, cond = F.col(date_column), F.lit(False)
    for year in years:
        start, end = (F.make_date(F.lit(y), F.lit(1), F.lit(1)) for y in (year, (year or 0) + 1))
        cond = cond | (col.isNull() if year is None else (col >= start) & (col < end))
    return cond


def refresh_player_seasons(spark: SparkSession, raw: RawSources, state_dir: str,
                           watermark: dt.datetime) -> DataFrame:
    """Bring the season totals up to ``watermark`` and return the season fact.

    Touched player-seasons are those of game lines loaded since the last
    watermark; only their lines are read back (date ranges of the touched
    seasons at the scan, then a semi-join on player and year).  The touched
    seasons, a short list, are brought to the driver to form the ranges.
    """
    table = VersionedTable(spark, state_dir)
    low = _last_watermark(table)
    reached = _utc(watermark) if low is None else max(low, _utc(watermark))
    upto = raw.loaded_until(reached)
    if low == reached:
        totals = table.read()
    else:
        touched = (staging.stg_game_stats(_loaded_between(raw.games, low, reached))
                   .select("player_id", F.year("game_date").cast("int").alias("year")).distinct())
        years = [row[0] for row in touched.select("year").distinct().collect()]
        games = staging.stg_game_stats(upto.games.where(_in_seasons("game_date", years)))
        games = games.withColumn("year", F.year("game_date").cast("int"))
        games = null_safe_join(games, touched, ["player_id", "year"], "left_semi").drop("year")
        totals = table.merge(player_season_totals(games), ["player_id", "year"], "year", _marker(reached))
    return marts.season_fact(totals, staging.stg_players(raw.players), staging.stg_salaries(upto.salaries))


def refresh_salary_fact(spark: SparkSession, raw: RawSources, state_dir: str,
                        watermark: dt.datetime) -> DataFrame:
    """Bring the kept contract lines up to ``watermark`` and return the salary fact.

    Contract lines loaded since the last watermark become a new part; a
    second line for a player-year adds its own row and nothing is
    deduplicated.  Earlier parts are kept as they are.
    """
    table = VersionedTable(spark, state_dir)
    previous = table.latest()
    low = _last_watermark(table)
    if low is not None and _utc(watermark) <= low:
        contracts = table.read()
    else:
        part = table.write_part(staging.stg_salaries(_loaded_between(raw.salaries, low, watermark)))
        folders = [] if previous is None else list(previous["folders"])
        contracts = table.commit([*folders, part], _marker(watermark))
    return marts.fct_player_salaries(contracts, staging.stg_players(raw.players), staging.stg_teams(raw.teams))
