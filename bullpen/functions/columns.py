"""Derived columns of the staging models, analyses and marts.

Each function takes and returns ``Column`` objects so it stays inside
Spark's generated code.  A guard that fails gives NULL, never 0.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from bullpen.functions.numeric import rint, safe_div
from bullpen.schemas import MILLIONS

# Position names and their codes, in roster order.
POSITION_CODES = [
    ("Pitcher", "P"),
    ("Catcher", "C"),
    ("First Base", "1B"),
    ("Second Base", "2B"),
    ("Third Base", "3B"),
    ("Shortstop", "SS"),
    ("Left Field", "LF"),
    ("Center Field", "CF"),
    ("Right Field", "RF"),
]
POSITIONS = [name for name, _ in POSITION_CODES]
POSITION_ABBREVIATIONS = [code for _, code in POSITION_CODES]

# League names and their codes.
LEAGUE_CODES = [("National", "NL"), ("American", "AL")]
LEAGUES = [name for name, _ in LEAGUE_CODES]

PITCHER = "Pitcher"
POST_COVID_FIRST_YEAR = 2020


def full_name(first: Column, last: Column) -> Column:
    """First name, a space, last name; NULL if either part is NULL."""
    return F.concat(first, F.lit(" "), last)


def position_abbreviation(position: Column) -> Column:
    """Exact, case-sensitive position code; any other value is kept unchanged."""
    expr = None
    for name, code in POSITION_CODES:
        expr = (F.when(position == name, F.lit(code)) if expr is None
                else expr.when(position == name, F.lit(code)))
    return expr.otherwise(position)


def full_team_name(city: Column, team_name: Column) -> Column:
    """City, a space, team name; NULL if either part is NULL."""
    return F.concat(city, F.lit(" "), team_name)


def league_abbreviation(league: Column) -> Column:
    """NL for exactly 'National', AL for exactly 'American', otherwise unchanged."""
    expr = None
    for name, code in LEAGUE_CODES:
        expr = (F.when(league == name, F.lit(code)) if expr is None
                else expr.when(league == name, F.lit(code)))
    return expr.otherwise(league)


def salary_millions(salary: Column) -> Column:
    """Salary divided by one million exactly, as DECIMAL(18,6)."""
    return (salary.cast("decimal(20,0)") / F.lit(1_000_000).cast("decimal(7,0)")).cast(MILLIONS)


def is_post_covid(year: Column) -> Column:
    """True from the 2020 season on; false otherwise, NULL year included."""
    return F.coalesce(year >= POST_COVID_FIRST_YEAR, F.lit(False))


def batting_average(hits: Column, at_bats: Column) -> Column:
    """rint(hits / at_bats) when at_bats > 0."""
    return F.when(at_bats > 0, rint(safe_div(hits, at_bats)))


def on_base_percentage(hits: Column, walks: Column, at_bats: Column) -> Column:
    """rint((hits + walks) / (at_bats + walks)) when at_bats > 0."""
    return F.when(at_bats > 0, rint(safe_div(hits + walks, at_bats + walks)))


def era(earned_runs: Column, innings: Column) -> Column:
    """rint(earned_runs * 9 / innings) when innings > 0 (innings as plain decimals)."""
    return F.when(innings > 0, rint(safe_div(earned_runs.cast("double") * 9, innings)))


def whip(hits_allowed: Column, walks_allowed: Column, innings: Column) -> Column:
    """rint((hits_allowed + walks_allowed) * 9 / innings) when innings > 0."""
    return F.when(
        innings > 0,
        rint(safe_div((hits_allowed + walks_allowed).cast("double") * 9, innings)),
    )


def per_nine(stat: Column, innings: Column) -> Column:
    """rint((stat / innings) * 9) when innings > 0; divide first, then scale."""
    return F.when(innings > 0, rint(safe_div(stat, innings) * 9))


def quality_start(innings: Column, earned_runs: Column) -> Column:
    """1 for at least six innings with at most three earned runs, else 0."""
    return F.when((innings >= 6) & (earned_runs <= 3), F.lit(1)).otherwise(F.lit(0)).cast("long")


def game_score(innings: Column, strikeouts: Column, hits_allowed: Column,
               walks_allowed: Column, earned_runs: Column) -> Column:
    """50 + 2*IP + K - 2*H - 2*BB - 4*ER in exact decimals, when innings > 0."""
    score = (F.lit(50) + innings * 2 + strikeouts - hits_allowed * 2
             - walks_allowed * 2 - earned_runs * 4)
    return F.when(innings > 0, score).cast("decimal(10,1)")


def vs_league_pct(value: Column, league_avg: Column, lower_is_better: bool = False) -> Column:
    """rint(gap / (league_avg * 100 + 1)) when the value is not NULL."""
    gap = (league_avg - value) if lower_is_better else (value - league_avg)
    return F.when(value.isNotNull(), rint(safe_div(gap, league_avg * 100 + 1)))


def cost_per_primary_stat(position: Column, salary: Column, wins: Column,
                          home_runs: Column) -> Column:
    """Salary per (wins + 1) for pitchers with wins, per (home runs + 1) for others."""
    return (
        F.when((position == PITCHER) & (wins > 0), rint(safe_div(salary, wins + 1)))
        .when((position != PITCHER) & (home_runs > 0), rint(safe_div(salary, home_runs + 1)))
    )


def value_score(position: Column, wins: Column, saves: Column, strikeouts_pitched: Column,
                earned_runs: Column, home_runs: Column, rbi: Column,
                stolen_bases: Column, hits: Column) -> Column:
    """Pitchers: rint(3W + 2SV + 0.1K - 2ER) exactly; everyone else 4HR + 3RBI + 2SB + H."""
    tenth = F.lit(Decimal("0.1"))
    pitcher = wins * 3 + saves * 2 + strikeouts_pitched * tenth - earned_runs * 2
    batter = home_runs * 4 + rbi * 3 + stolen_bases * 2 + hits
    return F.when(position == PITCHER, rint(pitcher)).otherwise(batter.cast("long"))


def value_efficiency(score: Column, millions: Column) -> Column:
    """rint(score / salary in millions) when the salary is positive."""
    return F.when(millions > 0, rint(safe_div(score, millions)))


def player_age(birth_date: Column, as_of: Column) -> Column:
    """Calendar year of ``as_of`` minus the calendar year of birth; birthday ignored."""
    return (F.year(as_of) - F.year(birth_date)).cast("int")


def is_pitcher(position: Column) -> Column:
    """True exactly when the position is 'Pitcher'; false otherwise, NULL included."""
    return F.coalesce(position == PITCHER, F.lit(False))


def player_season_key(player_id: Column, year: Column) -> Column:
    """Surrogate key such as ``P00000001_2021``; NULL if either part is NULL."""
    return F.concat(player_id, F.lit("_"), year.cast("string"))


def season_date(year: Column) -> Column:
    """1 January of the season."""
    return F.make_date(year, F.lit(1), F.lit(1))


def unit_cost(salary: Column, stat: Column) -> Column:
    """rint(salary / stat) when both are positive."""
    return F.when((salary > 0) & (stat > 0), rint(safe_div(salary, stat)))
