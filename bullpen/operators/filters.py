"""Row filters used by the models.  Each is a plain ``where`` that Catalyst
pushes toward the scan."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bullpen.functions.columns import PITCHER


def filter_pitchers(players: DataFrame) -> DataFrame:
    """Roster rows whose position is exactly 'Pitcher'."""
    return players.where(F.col("position") == PITCHER)


def filter_pitched_games(games: DataFrame) -> DataFrame:
    """Game lines with at least one out recorded (innings_pitched > 0)."""
    return games.where(F.col("innings_pitched") > 0)


def filter_pitcher_contracts(salary_fact: DataFrame, min_year: int = 2019) -> DataFrame:
    """Pitchers' contract lines from ``min_year`` on."""
    return salary_fact.where(F.col("is_pitcher") & (F.col("year") >= min_year))


def filter_rolling_dates(spine: DataFrame, as_of: dt.date | None = None,
                         column: str = "date_day") -> DataFrame:
    """Days from ten years before ``as_of`` up to, not including, one year after it."""
    anchor = F.lit(as_of) if as_of is not None else F.current_date()
    day = F.col(column)
    return spine.where((day >= F.add_months(anchor, -120)) & (day < F.add_months(anchor, 12)))
