"""Stored summaries, the payroll cube, clustered tables and the join of two streams."""

import datetime as dt

from builders import game, player, raw, salary, team
from frames import compare
from pyspark.sql import functions as F

import bullpen.queries as Q
from bullpen.plans import clustered, summaries
from bullpen.plans.models import build_models
from bullpen.plans.reports import payroll_cube
from bullpen.schemas import RAW_GAME_STATS, RAW_SALARIES
from bullpen.sources.sinks import Warehouse
from bullpen.sources.store import VersionedTable
from bullpen.streaming import paid_seasons, read_feed_stream


def test_quantiles_of_any_seasons_are_within_two_percent(spark, scratch):
    fact = spark.range(60_000).selectExpr(
        "CASE WHEN id % 3 = 0 THEN 'Pitcher' WHEN id % 3 = 1 THEN NULL ELSE 'Catcher' END AS position",
        "CAST(2015 + id % 10 AS INT) AS year", "CASE WHEN id % 50 > 0 THEN id * id % 1000003 END AS salary")
    stored = summaries.store_salary_summaries(fact.unionByName(fact.limit(3).withColumn("year", F.lit(None).cast("int"))),
                                              Warehouse(spark, scratch, "dev", "summaries_case"))
    assert stored.count() == 30
    for seasons in (None, [2017], [2016, 2020, 2024]):
        chosen = fact.where(F.col("year").isin(seasons) if seasons else F.lit(True)).where("salary IS NOT NULL")
        found = {r.position: r for r in summaries.salary_quantiles(stored, seasons).collect()}
        assert set(found) == {"Pitcher", None, "Catcher"}
        for position, row in found.items():
            values = sorted(r.salary for r in chosen.where(F.col("position").eqNullSafe(position)).collect())
            for name, q in summaries.QUANTILES.items():
                assert sum(v < row[name] for v in values) <= (q + 0.02) * len(values)
                assert sum(v <= row[name] for v in values) >= (q - 0.02) * len(values)
    assert summaries.salary_quantiles(stored, []).count() == 0


def test_returning_players_are_within_five_percent(spark, scratch):
    games = spark.range(90_000).selectExpr(
        "CAST(id % 30000 + 9000 * (id % 3) AS STRING) AS player_id", "make_date(CAST(2015 + 2 * (id % 3) AS INT), 5, 1) AS game_date")
    stored = summaries.store_season_players(games.unionByName(games.limit(50)), Warehouse(spark, scratch, "dev", "players_case"))
    sets = {year: {r.player_id for r in games.where(F.year("game_date") == year).collect()} for year in (2015, 2017, 2019)}
    found = {(r.year, r.later_year): r.approx_returning_players for r in summaries.returning_players(stored).collect()}
    assert set(found) == {(2015, 2017), (2015, 2019), (2017, 2019)}
    for (one, other), estimate in found.items():
        assert abs(estimate - len(sets[one] & sets[other])) <= 0.05 * len(sets[one] | sets[other])


def test_subtotals_differ_from_groups_without_a_value(spark):
    feeds = raw(spark, teams=[team("T1"), team("T2", league=None, division=None)],
                salaries=[salary("p1", 2023, 2_000_000, "T1"), salary("p1", 2023, 1_000_000, "T2"), salary("p2", None, None, "T2")])
    cube = payroll_cube(build_models(spark, feeds, ordered=False).fct_player_salaries).collect()
    by_league = {(r.player_salary__league, r.all_leagues): (float(r.total_salary_millions), r.average_salary_millions, r.contract_count)
                 for r in cube if r.all_divisions and r.all_teams and r.all_seasons}
    assert by_league == {("National", False): (2.0, 2.0, 1), (None, False): (1.0, 1.0, 1), (None, True): (3.0, 1.5, 2)}


def test_careers_need_no_shuffle_of_the_stored_tables(spark, scratch, data_root):
    feeds = raw(spark, players=[player("p1"), player("p1"), player("p2"), player(None)], teams=[team("TEAM1")],
                salaries=[salary("p1", 2023, 5), salary("p3", 2023, 7), salary(None, 2023, 1)],
                games=[game("p1", hr=2, w=1), game("p4", hr=1), game(None, hr=4)])
    m, wh = build_models(spark, feeds, ordered=False), Warehouse(spark, scratch, "dev", "careers_case")
    for _ in range(2):  # the second run replaces the first
        tables = clustered.store_by_player({name: m.get(name) for name in clustered.CAREER_TOTALS}, wh, 4)
    held = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        careers = clustered.player_careers(tables)
        assert sorted(map(tuple, careers.collect()), key=str) == sorted([
            ("p1", 2, 2, 2, 10, 4, 2), ("p2", 1, 0, 0, 0, 0, 0), ("p3", 0, 1, 0, 7, 0, 0), ("p4", 0, 0, 1, 0, 1, 0),
            (None, 1, 1, 1, 1, 4, 0)], key=str)
        plan = clustered.player_careers({name: df.where("player_id IS NOT NULL") for name, df in tables.items()})
        # Only the one row of lines without a player moves.
        assert plan._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") <= 1
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", held)


def test_paid_seasons_whichever_side_comes_first(spark, scratch):
    contracts = [salary("p1", 2023, 100, "T1"), salary("p1", 2023, 100, "T1"), salary("p2", 2022, 50), salary("p3", 2023, None), salary(None, 2023, 1)]
    games = [game("p1", h=4), game("p1 ", h=None, hr=2), game("p2", dt.date(2022, 5, 1), w=1), game("p4"), game("p3", None)]

    def arrive(rows, schema, folder):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{scratch}/{folder}")

    def run():
        streams = [read_feed_stream(spark, f"{scratch}/{name}", f"raw_{name}", "*.parquet") for name in ("salaries", "game_stats")]
        paid_seasons(*streams, f"{scratch}/table", f"{scratch}/checkpoint").awaitTermination()
        return sorted((r.player_id, r.salary, r.game_lines, r.total_hits, r.total_home_runs, r.cost_per_hit)
                      for r in VersionedTable(spark, f"{scratch}/table").read().collect())

    arrive(contracts[:1], RAW_SALARIES, "salaries")
    arrive(games[2:], RAW_GAME_STATS, "game_stats")
    assert run() == []
    arrive(contracts[1:], RAW_SALARIES, "salaries")
    assert run() == [("p2", 50, 1, 0, 0, None)]
    arrive(games[:2], RAW_GAME_STATS, "game_stats")
    expected = [("p1", 100, 2, 4, 2, 25), ("p1", 100, 2, 4, 2, 25), ("p2", 50, 1, 0, 0, None)]
    assert run() == expected and run() == expected


def test_paid_seasons_equal_the_batch_join(spark, data_root):
    data = f"{data_root}/sf0.001"
    m = Q.models(spark, data, ordered=False)
    lines = m.stg_game_stats.groupBy("player_id", F.year("game_date").alias("year")).agg(F.count("*").alias("n"))
    expected = m.stg_salaries.join(lines, ["player_id", "year"]).select("player_id", "year", "team_id", "salary", "n")
    found = Q.streaming_paid_seasons(spark, data).select("player_id", "year", "team_id", "salary", F.col("game_lines").alias("n"))
    assert compare(found.columns, [tuple(r) for r in found.collect()], expected.columns, [tuple(r) for r in expected.collect()]) == []
