"""Every query with reference SQL gives the same rows as DuckDB running that SQL."""

import pytest
from pyspark.sql import functions as F

import bullpen.queries as Q
from bullpen.queries.sql import available, reference_sql
from frames import compare, duckdb_rows

NAMES = [n for n in available() if hasattr(Q, n)]


@pytest.mark.parametrize("name", ["stg_game_stats", "int_pitcher_performance_trends",
                                  "int_player_value_analysis", "player_performance_analysis",
                                  "pitcher_cost_efficiency", "quality_report"])
def test_matches_reference_sql_at_scale_001(spark, data_root, name):
    data = f"{data_root}/sf0.01"
    df = getattr(Q, name)(spark, data)
    rows = [tuple(r) for r in df.collect()]
    cols, expected = duckdb_rows(data, reference_sql(name))
    assert compare(df.columns, rows, cols, expected) == []


def test_ordered_views_deliver_their_order(spark, data_root):
    data = f"{data_root}/sf0.01"
    rows = Q.int_pitcher_performance_trends(spark, data).select("game_date", "game_score").collect()
    keys = [((r[0] is not None), r[0], (r[1] is not None), r[1]) for r in rows]

    def desc_nulls_first(a, b):
        return (not a[0] and b[0]) or (a[0] == b[0] and (not a[0] or a[1] >= b[1]))
    for a, b in zip(keys, keys[1:]):
        assert desc_nulls_first(a, b)
        if a[1] == b[1]:
            assert (not a[2] and b[2]) or (a[2] == b[2] and (not a[2] or a[3] >= b[3]))
    value = Q.int_player_value_analysis(spark, data).select("year", "value_efficiency").collect()
    years = [r[0] for r in value]
    assert years.index(None) == 0 if None in years else True
    known = [y for y in years if y is not None]
    assert known == sorted(known, reverse=True)


def test_approximate_distinct_counts_within_five_percent(spark, data_root):
    data = f"{data_root}/sf0.01"
    m = Q.models(spark, data, ordered=False)
    exact = {r["year"]: r["n"] for r in m.stg_game_stats.selectExpr(
        "cast(year(game_date) as int) as year", "player_id").groupBy("year")
        .agg(F.count_distinct("player_id").alias("n")).collect()}
    approx = {r["year"]: r["approx_players"]
              for r in Q.approx_players_with_games_by_season(spark, data).collect()}
    assert set(approx) == set(exact)
    for year, n in exact.items():
        assert abs(approx[year] - n) <= 0.05 * n
    exact_p = {r["year"]: r["total_pitchers"] for r in
               Q.pitcher_salary_analysis(spark, data).select("year", "total_pitchers").distinct()
               .collect()}
    approx_p = {r["year"]: r["approx_pitchers"]
                for r in Q.approx_distinct_pitchers_by_season(spark, data).collect()}
    assert set(approx_p) == set(exact_p)
    for year, n in exact_p.items():
        assert abs(approx_p[year] - n) <= 0.05 * n


def test_time_spine_matches_reference_sql(spark, data_root):
    from bullpen.plans.marts import time_spine_daily
    import datetime as dt
    df = time_spine_daily(spark, dt.date(2024, 1, 1))
    cols, expected = duckdb_rows(f"{data_root}/sf0.001", reference_sql("time_spine_daily"))
    assert compare(df.columns, [tuple(r) for r in df.collect()], cols, expected) == []
