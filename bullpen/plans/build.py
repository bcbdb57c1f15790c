"""Whole-warehouse jobs: build every model, build and test, export reports,
and check source freshness.

Staging and intermediate models are exposed as session views; marts are
written as tables (each replaced whole by publishing a new complete
version), and later marts and reports read the written tables rather than
recomputing them.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import Future, ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bullpen.operators import quality as D
from bullpen.plans import checks, marts, reports
from bullpen.plans.models import MODEL_LAYERS, Models, build_models
from bullpen.plans.semantic import Facts
from bullpen.sources.raw import RawSources
from bullpen.sources.sinks import Warehouse, publish_view

MART_SCHEMA = "mart"
SOURCES = ["raw_players", "raw_teams", "raw_salaries", "raw_game_stats"]


def _count_row(name: str, layer: str, df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(name).alias("model"), F.lit(layer).alias("layer"), "row_count")


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), parts)


def build_all(spark: SparkSession, raw: RawSources, warehouse: Warehouse,
              as_of: dt.date | None = None, after_each=None,
              lazy: Models | None = None) -> dict[str, DataFrame]:
    """Build the eleven models and return them by name.

    Views are published for staging and intermediate models and tables are
    written for marts; ``pitcher_salary_analysis`` reads the written salary
    fact.  ``after_each(name, built)`` runs right after each model is built,
    in build order.  Without it, all models, which do not wait for one another
    apart from that one, are submitted together so the scheduler can run them
    side by side.
    """
    if lazy is None:
        lazy = build_models(spark, raw, as_of=as_of, share_totals=True)
    built: dict[str, DataFrame] = {}

    def write_mart(name: str, salary_fact: Future | None = None) -> DataFrame:
        if name == "pitcher_salary_analysis":
            # Reads the written salary fact, from ``built`` or from its pending write.
            fact = salary_fact.result() if salary_fact else built["fct_player_salaries"]
            return warehouse.publish_table(marts.pitcher_salary_analysis(fact, ordered=False),
                                           MART_SCHEMA, name)
        return warehouse.publish_table(getattr(lazy, name), MART_SCHEMA, name)

    def publish(name: str) -> DataFrame:
        publish_view(lazy.live(name), name)
        return getattr(lazy, name)  # this job may read totals that it staged; the view does not

    if after_each is not None:
        for name, layer in MODEL_LAYERS.items():
            built[name] = write_mart(name) if layer == "mart" else publish(name)
            after_each(name, built)
        return built
    with ThreadPoolExecutor(max_workers=len(MODEL_LAYERS)) as pool:
        futures: dict[str, Future] = {}
        for name, layer in MODEL_LAYERS.items():
            futures[name] = (pool.submit(write_mart, name, futures.get("fct_player_salaries")) if layer == "mart"
                             else pool.submit(publish, name))
        for name in MODEL_LAYERS:
            built[name] = futures[name].result()
    return {name: built[name] for name in MODEL_LAYERS}


def full_model_build(spark: SparkSession, raw: RawSources, warehouse: Warehouse,
                     as_of: dt.date | None = None) -> DataFrame:
    """Build all eleven models; one row per model with its layer and row count."""
    built = build_all(spark, raw, warehouse, as_of)
    return _union([_count_row(n, MODEL_LAYERS[n], built[n]) for n in MODEL_LAYERS])


# Views with a final sort.
SORTED_VIEWS = ("int_pitcher_performance_trends", "int_player_value_analysis")


def _check_inputs(built: dict[str, DataFrame], lazy: Models) -> dict[str, DataFrame]:
    """The models as the checks read them.

    Check results do not depend on row order, so the two intermediate views
    are checked without their final sort (a full sort of every pitched
    line would otherwise run only to be counted).
    """
    return {**built, **{n: lazy.unsorted(n) for n in SORTED_VIEWS if n in built}}


def _run_model_checks(names: list[str], built: dict[str, DataFrame],
                      audit: Warehouse) -> DataFrame | None:
    """Run the checks of the models ``names``, storing failures; returns the graded rows."""
    mine = [c for name in names for c in checks.checks_of(name)]
    return checks.run_checks(mine, built, audit) if mine else None


def full_build_and_test(spark: SparkSession, raw: RawSources, warehouse: Warehouse,
                        audit: Warehouse, as_of: dt.date | None = None) -> DataFrame:
    """Build every model, starting each model's checks right after it is built.

    Failing rows go to audit tables; a failing check only warns, so nothing
    downstream waits for a check: a model's checks run while the next
    models build.  One row per check with its status, in build order.
    """
    lazy = build_models(spark, raw, as_of=as_of, share_totals=True)
    with ThreadPoolExecutor(max_workers=4) as pool:
        pending = []

        def test(name: str, built: dict[str, DataFrame]) -> None:
            inputs = _check_inputs(dict(built), lazy)
            pending.append(pool.submit(_run_model_checks, [name], inputs, audit))

        build_all(spark, raw, warehouse, as_of, after_each=test, lazy=lazy)
        graded = [rows for rows in (f.result() for f in pending) if rows is not None]
    return _union(graded)


def quality_report(spark: SparkSession, raw: RawSources, warehouse: Warehouse,
                   audit: Warehouse, as_of: dt.date | None = None) -> DataFrame:
    """Build the models once, then grade all 51 checks, keeping failures in audit tables."""
    lazy = build_models(spark, raw, as_of=as_of, share_totals=True)
    built = build_all(spark, raw, warehouse, as_of, lazy=lazy)
    return _run_model_checks(list(MODEL_LAYERS), _check_inputs(built, lazy), audit)


def mart_facts(spark: SparkSession, raw: RawSources, warehouse: Warehouse,
               as_of: dt.date | None = None) -> Facts:
    """Write the four marts that metrics read, and return the metric facts over these tables."""
    lazy = build_models(spark, raw, as_of=as_of, ordered=False)
    names = ["fct_player_salaries", "player_performance_analysis", "dim_roster", "time_spine_daily"]
    with ThreadPoolExecutor(max_workers=len(names)) as pool:
        written = pool.map(lambda n: warehouse.publish_table(getattr(lazy, n), MART_SCHEMA, n), names)
        return Facts(*written)


# One exported report and the rows written for it.
EXPORT_SCHEMA = T.StructType([
    T.StructField("report", T.StringType()),
    T.StructField("row_count", T.LongType()),
])


def export_saved_queries(facts: Facts, warehouse: Warehouse, parallelism: int = 8) -> DataFrame:
    """Export the seven saved reports as tables in the mart schema; one row per report.

    The reports read only the written marts and not one another, so their
    writes are submitted together; each row count is observed during its
    write.
    """
    names = list(reports.SAVED_QUERIES)

    def export(name: str) -> int:
        return warehouse.publish_counted(reports.report(facts, name), MART_SCHEMA, name)[1]

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        counts = list(pool.map(export, names))
    return warehouse.spark.createDataFrame(list(zip(names, counts)), EXPORT_SCHEMA)


def source_freshness(raw: RawSources, now: dt.datetime) -> DataFrame:
    """Newest load of each raw source against the 24-hour and 48-hour limits."""
    feeds = {"raw_players": raw.players, "raw_teams": raw.teams,
             "raw_salaries": raw.salaries, "raw_game_stats": raw.games}
    return _union([D.source_freshness(feeds[name], name, now) for name in SOURCES])
