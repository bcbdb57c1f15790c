"""Data-quality operators.  Each returns the violating rows, so an empty
result is a pass; none of them ever stops a run."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bullpen.operators.joins import bounded_broadcast


def as_text(col: Column) -> Column:
    """A value as text; booleans as 'true' or 'false'."""
    return col.cast("string")


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Each non-NULL value held by more than one row, with its row count."""
    return (df.where(F.col(column).isNotNull())
            .groupBy(as_text(F.col(column)).alias("value"))
            .agg(F.count(F.lit(1)).alias("occurrences"))
            .where(F.col("occurrences") > 1))


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is NULL (an empty string is not NULL)."""
    return df.where(F.col(column).isNull())


def null_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """NULL row counts of several columns in one pass: (column_name, null_rows)."""
    counts = df.agg(*[F.count(F.when(F.col(c).isNull(), F.lit(1))).alias(c) for c in columns])
    pairs = ", ".join(f"'{c}', `{c}`" for c in columns)
    return counts.selectExpr(f"stack({len(columns)}, {pairs}) AS (column_name, null_rows)")


def check_accepted_values(df: DataFrame, column: str, values: list) -> DataFrame:
    """Each non-NULL value outside ``values`` (exact, case-sensitive), with its row count."""
    col = F.col(column)
    return (df.where(col.isNotNull() & ~col.isin(list(values)))
            .groupBy(as_text(col).alias("value"))
            .agg(F.count(F.lit(1)).alias("occurrences")))


def parent_keys(parent: DataFrame, field: str) -> DataFrame:
    """Distinct non-NULL values of a parent's ``field`` as column ``known``, for any number of checks.

    The child may be every game line; the keys (a roster's) are broadcast after a
    size check so the lines are not shuffled for it, with a shuffle join beyond
    the limit.
    """
    return bounded_broadcast(parent.select(F.col(field).alias("known")).where(F.col("known").isNotNull()).distinct())


def check_relationships(child: DataFrame, column: str, keys: DataFrame) -> DataFrame:
    """Child rows whose non-NULL ``column`` is none of the ``parent_keys``."""
    return child.where(F.col(column).isNotNull()).join(keys, F.col(column) == F.col("known"), "left_anti")


def check_expression(df: DataFrame, predicate: Column | str) -> DataFrame:
    """Rows for which ``predicate`` is false; a NULL outcome passes."""
    cond = F.expr(predicate) if isinstance(predicate, str) else predicate
    return df.where(~cond)


def source_freshness(df: DataFrame, source: str, now: dt.datetime | Column,
                     loaded_at: str = "loaded_at", warn_hours: float = 24,
                     error_hours: float = 48) -> DataFrame:
    """Newest load time of a source, its age in hours and its grade.

    'error' above ``error_hours``, else 'warn' above ``warn_hours``, else
    'pass'; a limit must be strictly exceeded.  An empty source (NULL newest
    load) is an error.
    """
    now_col = now if isinstance(now, Column) else F.lit(now).cast("timestamp")
    newest = df.agg(F.max(F.col(loaded_at)).alias("max_loaded_at"))
    seconds = now_col.cast("double") - F.col("max_loaded_at").cast("double")
    age = F.when(F.col("max_loaded_at").isNotNull(), seconds / 3600.0)
    return newest.select(
        F.lit(source).alias("source"),
        F.col("max_loaded_at"),
        age.alias("age_hours"),
    ).withColumn(
        "status",
        F.when(F.col("age_hours").isNull(), "error")
        .when(F.col("age_hours") > error_hours, "error")
        .when(F.col("age_hours") > warn_hours, "warn")
        .otherwise("pass"),
    )
