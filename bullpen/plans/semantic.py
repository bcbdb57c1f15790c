"""The semantic layer: the 24 declared metrics, their dimensions, and a
metric query that groups any of them by any declared dimension across the
two facts (the salary fact and the season fact)."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bullpen.operators import metrics as K

Table = DataFrame | Callable[[], DataFrame]

SALARY_FACT = "player_salary"   # fct_player_salaries
SEASON_FACT = "player_season"   # player_performance_analysis


@dataclass(frozen=True)
class Metric:
    """A declared metric over one fact table."""

    name: str
    fact: str
    kind: str                 # sum, mean, max, count, ratio or cumulative
    column: str | None = None
    fill_zero: bool = False
    output_type: str | None = None
    numerator: str | None = None
    denominator: str | None = None


# The declared metrics, in declaration order.
METRICS = {m.name: m for m in [
    Metric("total_salary", SALARY_FACT, "sum", "salary", True, "bigint"),
    Metric("average_salary", SALARY_FACT, "mean", "salary"),
    Metric("max_salary", SALARY_FACT, "max", "salary"),
    Metric("total_salary_millions", SALARY_FACT, "sum", "salary_millions", True, "decimal(38,6)"),
    Metric("average_salary_millions", SALARY_FACT, "mean", "salary_millions"),
    Metric("contract_count", SALARY_FACT, "count", "player_salary_id", True, "bigint"),
    Metric("cumulative_salary", SALARY_FACT, "cumulative", "salary", False, "bigint"),
    Metric("total_home_runs", SEASON_FACT, "sum", "total_home_runs", True, "bigint"),
    Metric("total_hits", SEASON_FACT, "sum", "total_hits", True, "bigint"),
    Metric("total_runs", SEASON_FACT, "sum", "total_runs", True, "bigint"),
    Metric("total_rbi", SEASON_FACT, "sum", "total_rbi", True, "bigint"),
    Metric("total_stolen_bases", SEASON_FACT, "sum", "total_stolen_bases", True, "bigint"),
    Metric("average_batting_average", SEASON_FACT, "mean", "season_batting_average"),
    Metric("total_wins", SEASON_FACT, "sum", "total_wins", True, "bigint"),
    Metric("total_losses", SEASON_FACT, "sum", "total_losses", True, "bigint"),
    Metric("total_saves", SEASON_FACT, "sum", "total_saves", True, "bigint"),
    Metric("total_innings_pitched", SEASON_FACT, "sum", "total_innings_pitched", True,
           "decimal(25,1)"),
    Metric("total_strikeouts_pitched", SEASON_FACT, "sum", "total_strikeouts_pitched", True,
           "bigint"),
    Metric("average_era", SEASON_FACT, "mean", "season_era"),
    Metric("win_loss_ratio", SEASON_FACT, "ratio", numerator="total_wins",
           denominator="total_losses"),
    Metric("cumulative_home_runs", SEASON_FACT, "cumulative", "total_home_runs", False, "bigint"),
    Metric("salary_per_home_run", SEASON_FACT, "mean", "cost_per_home_run"),
    Metric("salary_per_win", SEASON_FACT, "mean", "cost_per_win"),
    Metric("salary_per_hit", SEASON_FACT, "mean", "cost_per_hit"),
]}

# Declared dimensions of each fact (entity prefix -> columns).
FACT_DIMENSIONS = {
    SALARY_FACT: ["season_date", "team_name", "league", "division", "position", "is_pitcher"],
    SEASON_FACT: ["season_date", "full_name", "position"],
}
# Dimensions of the player entity (the roster), reachable from both facts.
PLAYER_DIMENSIONS = ["full_name", "position", "position_abbreviation", "team_name",
                     "league", "division", "is_pitcher", "age"]
TIME_DIMENSION = "season_date"


class Facts:
    """The two fact tables, the roster dimension and the date spine.

    Each is a DataFrame or a function that defines it.  A function is called when a metric
    or dimension first needs its table, so a request plans only what it reads.
    """

    def __init__(self, salary_fact: Table, season_fact: Table, roster: Table, spine: Table | None = None):
        self._tables = {"salary_fact": salary_fact, "season_fact": season_fact, "roster": roster, "spine": spine}

    def __getattr__(self, name: str) -> DataFrame:
        table = self.__dict__.get("_tables", {}).get(name)
        if table is None:
            raise AttributeError(name)
        if callable(table):
            table = self._tables[name] = table()
        return table

    def table(self, fact: str) -> DataFrame:
        return self.salary_fact if fact == SALARY_FACT else self.season_fact


def _dimension_column(fact: str, name: str) -> tuple[Column, str | None]:
    """Resolve a dimension name to a column of the fact (maybe after a roster join)."""
    parts = name.split("__")
    grain = None
    if len(parts) == 3:
        parts, grain = parts[:2], parts[2]
    entity, attribute = parts
    if entity == "metric_time":
        if attribute not in ("year", "day") and grain is None:
            raise ValueError(f"unknown time grain in {name!r}")
        return K.metric_time_rollup(F.col(TIME_DIMENSION), attribute), None
    if entity == "player":
        if attribute not in PLAYER_DIMENSIONS:
            raise ValueError(f"unknown player dimension {name!r}")
        return F.col(f"player__{attribute}"), attribute
    if entity != fact or attribute not in FACT_DIMENSIONS[fact]:
        raise ValueError(f"dimension {name!r} is not reachable from {fact}")
    col = F.col(attribute)
    if grain is not None:
        col = K.metric_time_rollup(col, grain)
    return col, None


def _aggregate(metric: Metric) -> Column:
    if metric.kind == "ratio":
        return K.ratio_metric(F.col(metric.numerator), F.col(metric.denominator))
    agg = K.simple_aggregate(metric.kind, F.col(metric.column))
    if metric.output_type:
        agg = agg.cast(metric.output_type)
    return agg


def _spine_years(facts: Facts) -> DataFrame:
    return facts.spine.select(F.year("date_day").alias("spine_year")).distinct()


def fact_metrics(facts: Facts, fact: str, metrics: list[Metric], group_by: list[str]) -> DataFrame:
    """Metrics of one fact grouped by the named dimensions."""
    table = facts.table(fact)
    by: dict[str, Column] = {}
    roster_columns: list[str] = []
    for name in group_by:
        col, roster_attr = _dimension_column(fact, name)
        by[name] = col
        if roster_attr:
            roster_columns.append(roster_attr)
    if roster_columns:
        table = K.attach_entity_dimensions(table, facts.roster, roster_columns)
    cumulative = [m for m in metrics if m.kind == "cumulative"]
    plain = [m for m in metrics if m.kind != "cumulative"]
    if cumulative and "metric_time__year" not in group_by:
        # Without a time key a running total has reached its end: the sum of all rows.
        totals = {m.name: F.sum(m.column).cast(m.output_type or "long") for m in cumulative}
        df = K.aggregate_metrics(table, {m.name: _aggregate(m) for m in plain} | totals, by)
        return K.fill_zero(df, [m.name for m in plain if m.fill_zero] + list(totals))
    if cumulative:
        others = {k: v for k, v in by.items() if k != "metric_time__year"}
        sides = [K.cumulative_metric(table, F.col(m.column), F.col("year"), _spine_years(facts),
                                     others, m.name, m.output_type or "long") for m in cumulative]
        if plain:
            sides.append(K.aggregate_metrics(table, {m.name: _aggregate(m) for m in plain}, by))
        return K.combine_fact_metrics(sides, group_by, [m.name for m in metrics],
                                      [m.name for m in plain if m.fill_zero])
    df = K.aggregate_metrics(table, {m.name: _aggregate(m) for m in plain}, by)
    return K.fill_zero(df, [m.name for m in plain if m.fill_zero])


def metric_query(facts: Facts, metrics: list[str], group_by: list[str]) -> DataFrame:
    """Any declared metrics grouped by any declared dimensions, across both facts.

    Each fact's metrics are totalled on their own and then aligned on the
    grouping keys, so neither fact's rows are repeated by the other.
    """
    chosen = [METRICS[name] for name in metrics]
    by_fact: dict[str, list[Metric]] = {}
    for m in chosen:
        by_fact.setdefault(m.fact, []).append(m)
    sides = [fact_metrics(facts, fact, ms, group_by) for fact, ms in by_fact.items()]
    if len(sides) == 1:
        return sides[0].select(*group_by, *metrics)
    return K.combine_fact_metrics(sides, group_by, metrics,
                                  [m.name for m in chosen if m.fill_zero])


def single_metric_by_season(facts: Facts, name: str) -> DataFrame:
    """One metric per season (``metric_time__year``)."""
    return metric_query(facts, [name], ["metric_time__year"])


__all__ = ["METRICS", "Metric", "Facts", "metric_query", "fact_metrics",
           "single_metric_by_season", "SALARY_FACT", "SEASON_FACT"]
