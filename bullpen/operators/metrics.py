"""Metric operators: grouped aggregates, entity joins, ratios, running totals
and the alignment of metrics computed on two different facts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bullpen.functions.numeric import mean, safe_div


def attach_entity_dimensions(fact: DataFrame, roster: DataFrame, columns: list[str],
                             entity: str = "player") -> DataFrame:
    """Add ``<entity>__<column>`` attributes through the fact's ``player_id``.

    Facts without a roster row keep their row with NULL attributes; a player
    with several roster rows repeats the fact row once per roster row.
    """
    dims = roster.select("player_id", *[F.col(c).alias(f"{entity}__{c}") for c in columns])
    return fact.join(dims, "player_id", "left")


def metric_time_rollup(date_col: Column, grain: str = "year") -> Column:
    """Truncate a date to the start of its year (stays a DATE), the only declared grain."""
    if grain != "year":
        raise ValueError(f"season dates have the grain year, not {grain!r}")
    return F.trunc(date_col, grain)


def ratio_metric(numerator: Column, denominator: Column) -> Column:
    """Aggregate: sum(numerator) / sum(denominator) as a double, NULL when that is 0 or NULL."""
    return safe_div(F.sum(numerator), F.sum(denominator))


def simple_aggregate(kind: str, column: Column) -> Column:
    """The aggregate expression of a simple metric."""
    if kind == "sum":
        return F.sum(column)
    if kind == "mean":
        return mean(column)
    if kind == "max":
        return F.max(column)
    if kind == "count":
        return F.count(column)
    raise ValueError(f"unknown aggregation {kind!r}")


def aggregate_metrics(fact: DataFrame, aggregates: dict[str, Column],
                      by: dict[str, Column]) -> DataFrame:
    """Group ``fact`` by the named key columns and compute the named aggregates.

    NULL is a group of its own in every key.  Spark aggregates partially
    before the shuffle, so the shuffle carries one row per key per task.
    """
    keys = [col.alias(name) for name, col in by.items()]
    aggs = [col.alias(name) for name, col in aggregates.items()]
    if keys:
        return fact.groupBy(*keys).agg(*aggs)
    return fact.agg(*aggs)


def fill_zero(df: DataFrame, columns: list[str]) -> DataFrame:
    """Replace NULL results of zero-filled metrics with 0 (their type kept)."""
    out = df
    for c in columns:
        out = out.withColumn(c, F.coalesce(F.col(c), F.lit(0).cast(df.schema[c].dataType)))
    return out


def cumulative_metric(fact: DataFrame, value: Column, year: Column, spine_years: DataFrame,
                      by: dict[str, Column], output: str, output_type: str = "long") -> DataFrame:
    """Running total of ``value`` through each spine year, per group of ``by``.

    For each group and each year Y of ``spine_years`` (a small DataFrame
    with one ``spine_year`` column) not before the group's first non-NULL
    year, the total of ``value`` over the group's rows with year <= Y.  Rows
    older than the spine count; gap years carry the total forward; NULL years
    and values add nothing.

    Plan: facts are first totalled per group and year (a partial aggregate),
    then each of those rows is paired with the spine years at or after it
    (a broadcast of at most a few dozen years) and summed again.
    """
    keys = [col.alias(name) for name, col in by.items()]
    yearly = (fact.where(year.isNotNull())
              .groupBy(*keys, year.cast("int").alias("__year"))
              .agg(F.sum(value).alias("__value")))
    years = F.broadcast(spine_years.select(F.col("spine_year").cast("int")).distinct())
    pairs = yearly.join(years, F.col("__year") <= F.col("spine_year"), "inner")
    return (pairs.groupBy(*[F.col(n) for n in by], F.col("spine_year"))
            .agg(F.coalesce(F.sum("__value"), F.lit(0)).cast(output_type).alias(output))
            .select(*[F.col(n) for n in by],
                    F.make_date(F.col("spine_year"), F.lit(1), F.lit(1)).alias("metric_time__year"),
                    F.col(output)))


def combine_fact_metrics(sides: list[DataFrame], keys: list[str], columns: list[str],
                         zero_filled: list[str]) -> DataFrame:
    """Align metrics computed separately on two facts by their shared keys.

    Each side holds one row per key.  A key found on either side gets one
    row; NULL key parts equal NULL; a side's metrics are NULL where it lacks
    the key, and zero-filled metrics become 0 again afterwards.
    """
    union = sides[0]
    for side in sides[1:]:
        union = union.unionByName(side, allowMissingColumns=True)
    aligned = union.groupBy(*keys).agg(*[F.max(c).alias(c) for c in columns])
    return fill_zero(aligned.select(*keys, *columns), zero_filled)
