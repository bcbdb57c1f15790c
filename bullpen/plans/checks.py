"""The project's 51 declared column checks and the reports built on them.

Every check warns and never stops a run.  With a ``Warehouse`` the failing
rows of each check are kept in an audit table of their own and the counts
are read from those tables.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bullpen.functions.columns import LEAGUES, POSITION_ABBREVIATIONS, POSITIONS
from bullpen.operators import quality as D
from bullpen.sources.sinks import Warehouse


@dataclass(frozen=True)
class Check:
    model: str
    column: str
    check_type: str                 # unique, not_null, accepted_values or relationships
    values: tuple = ()
    parent: str | None = None       # parent model of a relationships check

    @property
    def name(self) -> str:
        return f"{self.check_type}_{self.model}_{self.column}"


def _checks() -> list[Check]:
    def nn(model, *cols):
        return [Check(model, c, "not_null") for c in cols]

    staging_parent, mart_parent = "stg_players", "dim_roster"
    return [
        Check("stg_players", "player_id", "unique"),
        *nn("stg_players", "player_id", "full_name", "position", "position_abbreviation"),
        Check("stg_players", "position", "accepted_values", tuple(POSITIONS)),
        Check("stg_players", "position_abbreviation", "accepted_values",
              tuple(POSITION_ABBREVIATIONS)),
        Check("stg_teams", "team_id", "unique"),
        *nn("stg_teams", "team_id", "team_name", "league", "division"),
        Check("stg_teams", "league", "accepted_values", tuple(LEAGUES)),
        *nn("stg_salaries", "player_id", "year", "salary", "salary_millions"),
        Check("stg_salaries", "player_id", "relationships", parent=staging_parent),
        *nn("stg_game_stats", "game_id", "player_id", "game_date"),
        Check("stg_game_stats", "player_id", "relationships", parent=staging_parent),
        *nn("int_pitcher_performance_trends", "player_id", "game_date"),
        Check("int_pitcher_performance_trends", "quality_start", "accepted_values", (0, 1)),
        Check("int_pitcher_performance_trends", "player_id", "relationships",
              parent=staging_parent),
        *nn("int_player_value_analysis", "player_id", "year"),
        Check("int_player_value_analysis", "player_id", "relationships", parent=staging_parent),
        Check("dim_roster", "player_id", "unique"),
        *nn("dim_roster", "player_id", "full_name", "position"),
        Check("dim_roster", "is_pitcher", "accepted_values", (True, False)),
        Check("fct_player_salaries", "player_salary_id", "unique"),
        *nn("fct_player_salaries", "player_salary_id", "player_id", "year", "salary",
            "salary_millions"),
        Check("fct_player_salaries", "is_pitcher", "accepted_values", (True, False)),
        Check("fct_player_salaries", "player_id", "relationships", parent=mart_parent),
        Check("player_performance_analysis", "player_season_id", "unique"),
        *nn("player_performance_analysis", "player_season_id", "player_id", "year"),
        Check("player_performance_analysis", "player_id", "relationships", parent=mart_parent),
        *nn("pitcher_salary_analysis", "player_id", "year", "salary"),
        Check("pitcher_salary_analysis", "player_id", "relationships", parent=mart_parent),
    ]


CHECKS = _checks()


def checks_of(model: str) -> list[Check]:
    return [c for c in CHECKS if c.model == model]


def known_parents(checks: list[Check], models: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The player ids of each parent that relationship checks name, found and counted once for all of them."""
    return {name: D.parent_keys(models[name], "player_id") for name in {c.parent for c in checks if c.parent}}


def failing_rows(check: Check, models: dict[str, DataFrame], parents: dict[str, DataFrame]) -> DataFrame:
    """The rows a check returns (its violations); ``parents`` are those of ``known_parents``."""
    df = models[check.model]
    if check.check_type == "unique":
        return D.check_unique(df, check.column)
    if check.check_type == "not_null":
        return D.check_not_null(df, check.column)
    if check.check_type == "accepted_values":
        return D.check_accepted_values(df, check.column, list(check.values))
    if check.check_type == "relationships":
        return D.check_relationships(df, check.column, parents[check.parent])
    raise ValueError(check.check_type)


# One graded check: the counts come from the audit writes, one small row per check.
GRADE_SCHEMA = T.StructType([
    T.StructField("model", T.StringType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("check_type", T.StringType()),
    T.StructField("failures", T.LongType()),
    T.StructField("status", T.StringType()),
])


NULL_COUNT_SCHEMA = T.StructType([
    T.StructField("model", T.StringType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("null_rows", T.LongType()),
])


def _graded(check: Check, failures: DataFrame) -> DataFrame:
    return failures.agg(F.count(F.lit(1)).alias("failures")).select(
        F.lit(check.model).alias("model"), F.lit(check.column).alias("column_name"),
        F.lit(check.check_type).alias("check_type"), F.col("failures"),
        F.when(F.col("failures") == 0, "pass").otherwise("warn").alias("status"))


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), parts)


def _suspect_rows(checks: list[Check], models: dict[str, DataFrame],
                  parents: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """For each model with several row-level checks, the rows that fail any of them.

    Violations are rare, so this set is small: the model is computed and read
    once for all these checks, and each check's failures are then found in the
    kept set.  Only uniqueness needs all rows of a model.
    """
    by_model: dict[str, list[Check]] = {}
    for check in checks:
        if check.check_type != "unique":
            by_model.setdefault(check.model, []).append(check)
    kept = {}
    for model, mine in by_model.items():
        if len(mine) < 2:
            continue
        rows, failing = models[model], F.lit(False)
        for check in mine:
            value = F.col(check.column)
            if check.check_type == "not_null":
                failing = failing | value.isNull()
            elif check.check_type == "accepted_values":
                failing = failing | (value.isNotNull() & ~value.isin(list(check.values)))
            else:
                rows = rows.join(parents[check.parent], value == F.col("known"), "left")
                failing = failing | (value.isNotNull() & F.col("known").isNull())
        kept[model] = rows.where(F.coalesce(failing, F.lit(False))).select(*models[model].columns).persist()
    return kept


def store_checks(checks: list[Check], models: dict[str, DataFrame], warehouse: Warehouse,
                 parallelism: int = 8) -> list[tuple[DataFrame, int]]:
    """Write each check's failing rows to its own audit table.

    Returns, per check, a DataFrame reading its audit table and its row
    count (observed during the write).  The writes are independent jobs,
    submitted ``parallelism`` at a time so the scheduler can run them side
    by side; a model's row-level checks share one scan of the model.
    """
    parents = known_parents(checks, models)
    suspects = _suspect_rows(checks, models, parents)

    def store(check: Check) -> tuple[DataFrame, int]:
        source = models
        if check.check_type != "unique" and check.model in suspects:
            source = {**models, check.model: suspects[check.model]}
        return warehouse.store_failures_counted(failing_rows(check, source, parents), check.name)

    try:
        with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
            return list(pool.map(store, checks))
    finally:
        for df in suspects.values():
            df.unpersist()


def run_checks(checks: list[Check], models: dict[str, DataFrame],
               warehouse: Warehouse | None = None, parallelism: int = 8) -> DataFrame:
    """Grade ``checks``: one row per check with its failure count and status.

    Without a warehouse all checks run in one job.  With one, each check's
    failing rows are first kept in its own audit table (``store_checks``)
    and the counts come from those writes.
    """
    if warehouse is None:
        parents = known_parents(checks, models)
        return _union([_graded(c, failing_rows(c, models, parents)) for c in checks])
    stored = store_checks(checks, models, warehouse, parallelism)
    rows = [(c.model, c.column, c.check_type, n, "pass" if n == 0 else "warn")
            for c, (_, n) in zip(checks, stored)]
    return warehouse.spark.createDataFrame(rows, GRADE_SCHEMA)


def quality_report(models: dict[str, DataFrame], warehouse: Warehouse | None = None) -> DataFrame:
    """All 51 declared checks graded 'pass' or 'warn'."""
    return run_checks(CHECKS, models, warehouse)


def _stored(df: DataFrame, warehouse: Warehouse | None, name: str) -> DataFrame:
    return warehouse.store_failures(df, name) if warehouse is not None else df


def _failures_of(check_type: str, models: dict[str, DataFrame],
                 warehouse: Warehouse | None) -> list[tuple[Check, DataFrame]]:
    """Each check of ``check_type`` with its failing rows (read from its audit table if kept)."""
    mine = [c for c in CHECKS if c.check_type == check_type]
    if warehouse is None:
        parents = known_parents(mine, models)
        return [(c, failing_rows(c, models, parents)) for c in mine]
    return [(c, rows) for c, (rows, _) in zip(mine, store_checks(mine, models, warehouse))]


def unique_key_violations(models: dict[str, DataFrame],
                          warehouse: Warehouse | None = None) -> DataFrame:
    """Repeated values of the five declared unique columns."""
    return _union([rows.select(F.lit(c.model).alias("model"), F.lit(c.column).alias("column_name"),
                               "value", "occurrences")
                   for c, rows in _failures_of("unique", models, warehouse)])


def not_null_violations(models: dict[str, DataFrame],
                        warehouse: Warehouse | None = None) -> DataFrame:
    """NULL counts of the 33 declared not-null columns, where above zero.

    Without a warehouse each model is read once for all of its columns.
    With one, the failing rows are kept in audit tables and the counts are
    those observed while writing them.
    """
    mine = [c for c in CHECKS if c.check_type == "not_null"]
    if warehouse is not None:
        counts = [(c.model, c.column, n) for c, (_, n) in
                  zip(mine, store_checks(mine, models, warehouse)) if n > 0]
        return warehouse.spark.createDataFrame(counts, NULL_COUNT_SCHEMA)
    parts = []
    by_model: dict[str, list[str]] = {}
    for check in mine:
        by_model.setdefault(check.model, []).append(check.column)
    for model, cols in by_model.items():
        counts = D.null_counts(models[model], cols)
        parts.append(counts.select(F.lit(model).alias("model"), "column_name",
                                   F.col("null_rows").cast("long").alias("null_rows")))
    return _union(parts).where(F.col("null_rows") > 0)


def accepted_value_violations(models: dict[str, DataFrame],
                              warehouse: Warehouse | None = None) -> DataFrame:
    """Values outside the six declared value lists, with their row counts."""
    return _union([rows.select(F.lit(c.model).alias("model"), F.lit(c.column).alias("column_name"),
                               "value", "occurrences")
                   for c, rows in _failures_of("accepted_values", models, warehouse)])


def orphan_player_violations(models: dict[str, DataFrame],
                             warehouse: Warehouse | None = None) -> DataFrame:
    """Player ids of facts and staging models that have no roster record."""
    return _union([rows.groupBy("player_id").agg(F.count(F.lit(1)).alias("row_count"))
                   .select(F.lit(c.model).alias("model"), "player_id", "row_count")
                   for c, rows in _failures_of("relationships", models, warehouse)])


def expression_violations(df: DataFrame, predicate, warehouse: Warehouse | None = None,
                          name: str = "expression_violations") -> DataFrame:
    """Rows of a model for which a caller's boolean expression is false."""
    return _stored(D.check_expression(df, predicate), warehouse, name)
