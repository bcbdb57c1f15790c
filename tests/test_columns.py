"""Hand-computed cases of the derived columns (rounding ties, innings, scores)."""

import datetime as dt

from builders import game, player, raw, salary
from bullpen.plans.models import build_models

AS_OF = dt.date(2024, 1, 1)


def _one(df):
    rows = df.collect()
    assert len(rows) == 1
    return rows[0].asDict()


def test_rounding_tie_pitching(spark):
    r = raw(spark, players=[player("P1")],
            games=[game("P1", ip="8.0", er=1, ha=4, bba=0, k=9)])
    m = build_models(spark, r, AS_OF)
    g = _one(m.stg_game_stats)
    assert g["era"] == 1 and g["whip"] == 5 and g["batting_average"] is None
    p = _one(m.int_pitcher_performance_trends)
    assert (p["k_per_9"], p["bb_per_9"], p["h_per_9"]) == (10, 0, 5)
    assert p["quality_start"] == 1 and float(p["game_score"]) == 63.0


def test_fractional_innings_are_plain_decimals(spark):
    r = raw(spark, players=[player("P1")],
            games=[game("P1", ip="6.2", er=3, ha=6, bba=1, k=7)])
    m = build_models(spark, r, AS_OF)
    g = _one(m.stg_game_stats)
    assert (g["era"], g["whip"]) == (4, 10)
    p = _one(m.int_pitcher_performance_trends)
    assert (p["k_per_9"], p["bb_per_9"], p["h_per_9"]) == (10, 1, 9)
    assert float(p["game_score"]) == 43.4


def test_rounding_tie_batting(spark):
    r = raw(spark, players=[player("B1", position="Catcher")],
            games=[game("B1", game_id="G1", ab=4, h=2, bb=1),
                   game("B1", game_id="G2", ab=3, h=1, bb=1)])
    rows = {x["game_id"]: x for x in build_models(spark, r, AS_OF).stg_game_stats.collect()}
    assert rows["G1"]["batting_average"] == 1 and rows["G2"]["batting_average"] == 0
    assert rows["G1"]["on_base_percentage"] == 1 and rows["G2"]["on_base_percentage"] == 1
    assert rows["G1"]["era"] is None


def test_walks_only_game_has_no_on_base_percentage(spark):
    r = raw(spark, players=[player("B1", position="Catcher")], games=[game("B1", ab=0, bb=3)])
    assert _one(build_models(spark, r, AS_OF).stg_game_stats)["on_base_percentage"] is None


def test_pitcher_season_value(spark):
    lines = [game("P1", game_id="G1", ip="8.0", er=1, k=9, w=1),
             game("P1", game_id="G2", ip="6.2", er=3, k=7, w=1),
             game("P1", game_id="G3", ip="7.0", er=2, k=8)]
    r = raw(spark, players=[player("P1")], salaries=[salary("P1", 2023, 7_200_000)], games=lines)
    m = build_models(spark, r, AS_OF)
    v = _one(m.int_player_value_analysis)
    assert float(v["total_innings_pitched"]) == 21.2
    assert v["era"] == 3
    assert v["value_score"] == -4          # 3*2 + 0.1*24 - 2*6 = -3.6
    assert v["value_efficiency"] == -1     # -4 / 7.2
    assert v["cost_per_primary_stat"] == 2_400_000
    s = _one(m.player_performance_analysis)
    assert s["season_era"] == 3 and s["cost_per_win"] == 3_600_000
    assert s["player_season_id"] == "P1_2023" and s["season_date"] == dt.date(2023, 1, 1)


def test_batter_season_value(spark):
    lines = [game("B1", game_id="G1", ab=4, h=3, hr=1, rbi=3),
             game("B1", game_id="G2", ab=3, h=1, rbi=1)]
    r = raw(spark, players=[player("B1", position="Shortstop")],
            salaries=[salary("B1", 2023, 4_500_000)], games=lines)
    m = build_models(spark, r, AS_OF)
    v = _one(m.int_player_value_analysis)
    assert v["batting_average"] == 1 and v["value_score"] == 20 and v["value_efficiency"] == 4
    assert v["cost_per_primary_stat"] == 2_250_000
    s = _one(m.player_performance_analysis)
    assert (s["cost_per_hit"], s["cost_per_home_run"]) == (1_125_000, 4_500_000)


def test_pitcher_payroll_totals(spark):
    pay = [7_200_000, 6_000_000, 4_500_000, 2_300_000, 2_100_000, 2_000_000]
    players = [player(f"P{i}") for i in range(len(pay))]
    r = raw(spark, players=players, salaries=[salary(f"P{i}", 2023, s) for i, s in enumerate(pay)])
    rows = build_models(spark, r, AS_OF).pitcher_salary_analysis.collect()
    assert [x["salary"] for x in rows] == sorted(pay, reverse=True)
    top = rows[0]
    assert top["total_pitchers"] == 6 and float(top["team_total_salary_millions"]) == 24.1
    assert abs(top["team_avg_salary_millions"] - 24.1 / 6) < 1e-9
    assert (top["min_salary"], top["max_salary"]) == (2_000_000, 7_200_000)


def test_date_spine(spark):
    from bullpen.plans.marts import date_spine, time_spine_daily
    assert date_spine(spark).count() == 10_958
    days = time_spine_daily(spark, AS_OF)
    assert days.count() == 4_018
    bounds = days.agg({"date_day": "min"}).first()[0], days.agg({"date_day": "max"}).first()[0]
    assert bounds == (dt.date(2014, 1, 1), dt.date(2024, 12, 31))


def test_half_away_from_zero(spark):
    from pyspark.sql import functions as F
    from bullpen.functions.numeric import rint
    df = spark.createDataFrame([(2.5,), (-2.5,), (0.5,), (-3.6,), (4.4999,)], "x double")
    assert [r[0] for r in df.select(rint(F.col("x"))).collect()] == [3, -3, 1, -4, 4]
