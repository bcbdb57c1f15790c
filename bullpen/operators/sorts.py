"""Final orderings of the views that promise one (descending, NULLs first), and parts that fit a task's sort."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sort_desc_nulls_first(df: DataFrame, *columns: str) -> DataFrame:
    return df.orderBy(*[F.col(c).desc_nulls_first() for c in columns])


def sort_pitcher_games(df: DataFrame) -> DataFrame:
    """By game_date, then game_score, both descending, NULLs first."""
    return sort_desc_nulls_first(df, "game_date", "game_score")


def sort_player_value(df: DataFrame) -> DataFrame:
    """By year, then value_efficiency, both descending; unsalaried seasons first."""
    return sort_desc_nulls_first(df, "year", "value_efficiency")


def sort_pitcher_salaries(df: DataFrame) -> DataFrame:
    """By year, then salary, both descending, NULLs first."""
    return sort_desc_nulls_first(df, "year", "salary")


# Rows that one task sorts at most: some 300 MB of game lines.
TASK_ROWS = 1_000_000


def in_even_parts(df: DataFrame, columns: list[str], rows: int) -> DataFrame:
    """``df``, which has at most ``rows`` rows, shuffled by ``columns`` into parts that a task can sort in memory.

    Rows equal in ``columns`` stay together.  Where the session's own number of shuffle
    partitions is enough, the shuffle is left to the operation that follows.
    """
    parts = -(-rows // TASK_ROWS)
    enough = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df if parts <= enough else df.repartition(parts, *columns)
