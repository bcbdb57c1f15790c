"""Small raw feeds built inside the tests (all names and figures are made up)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import SparkSession

from bullpen.schemas import RAW_GAME_STATS, RAW_PLAYERS, RAW_SALARIES, RAW_TEAMS
from bullpen.sources.raw import RawSources

LOADED = dt.datetime(2023, 5, 1, 8, 0, tzinfo=dt.timezone.utc)


def player(pid, first="Ann", last="Lee", position="Pitcher", birth=dt.date(1990, 6, 1),
           loaded=LOADED):
    return (pid, first, last, position, birth, 74, 200, "Right", "Right", loaded)


def team(tid, name="Otters", city="Port", state="OR", league="National", division="East",
         loaded=LOADED):
    return (tid, name, city, state, league, division, loaded)


def salary(pid, year, amount, tid="TEAM1", loaded=LOADED):
    return (pid, year, amount, tid, loaded)


def game(pid, date=dt.date(2023, 4, 2), game_id="G1", ab=0, h=0, r=0, hr=0, rbi=0, sb=0,
         bb=0, so=0, ip="0.0", er=0, ha=0, bba=0, k=0, w=0, l=0, sv=0, loaded=LOADED):
    return (game_id, pid, date, "TEAM2", ab, h, r, hr, rbi, sb, bb, so,
            None if ip is None else Decimal(ip), er, ha, bba, k, w, l, sv, loaded)


def raw(spark: SparkSession, players=(), teams=(), salaries=(), games=()) -> RawSources:
    return RawSources(
        players=spark.createDataFrame(list(players), RAW_PLAYERS),
        teams=spark.createDataFrame(list(teams), RAW_TEAMS),
        salaries=spark.createDataFrame(list(salaries), RAW_SALARIES),
        games=spark.createDataFrame(list(games), RAW_GAME_STATS),
    )
