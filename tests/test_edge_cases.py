"""Cases the sample feeds lack, on small rows built here (all values made up)."""

import datetime as dt

from builders import game, player, raw, salary, team
from bullpen.plans.models import build_models
from bullpen.plans.semantic import Facts
from bullpen.plans import reports
from bullpen.operators.quality import source_freshness

AS_OF = dt.date(2024, 1, 1)


def _models(spark, **feeds):
    return build_models(spark, raw(spark, **feeds), AS_OF)


def _facts(m):
    return Facts(m.fct_player_salaries, m.player_performance_analysis, m.dim_roster,
                 m.time_spine_daily)


def test_unknown_player_game(spark):
    m = _models(spark, players=[player("P1")], teams=[team("TEAM1")],
                games=[game("P1", ip="5.0"), game("X9", game_id="G2", ip="5.0", ab=2)])
    assert {r["player_id"] for r in m.int_pitcher_performance_trends.collect()} == {"P1"}
    assert {r["player_id"] for r in m.int_player_value_analysis.collect()} == {"P1"}
    seasons = {r["player_id"]: r for r in m.player_performance_analysis.collect()}
    assert set(seasons) == {"P1", "X9"} and seasons["X9"]["full_name"] is None


def test_salary_for_unknown_player_and_team(spark):
    m = _models(spark, players=[player("P1")], teams=[team("TEAM1")],
                salaries=[salary("X9", 2023, 100, "TEAM1"), salary("P1", 2023, 200, "TEAM99")])
    rows = {r["player_id"]: r for r in m.fct_player_salaries.collect()}
    assert rows["X9"]["full_name"] is None and rows["X9"]["is_pitcher"] is False
    assert rows["P1"]["team_name"] is None and rows["P1"]["league"] is None


def test_two_salaries_one_player_year_double_the_season_rows(spark):
    m = _models(spark, players=[player("P1")],
                salaries=[salary("P1", 2023, 100), salary("P1", 2023, 300)],
                games=[game("P1", ip="5.0", w=1)])
    assert m.int_player_value_analysis.count() == 2
    assert m.player_performance_analysis.count() == 2


def test_repeated_roster_rows_multiply_the_pitching_log(spark):
    m = _models(spark, players=[player("P1"), player("P1")],
                games=[game("P1", ip="5.0", er=2), game("P1", game_id="G2", ip="4.0", er=1)])
    rows = m.int_pitcher_performance_trends.collect()
    assert len(rows) == 4
    assert {float(r["season_innings"]) for r in rows} == {18.0}
    assert {r["season_earned_runs"] for r in rows} == {6}
    value = m.int_player_value_analysis.collect()
    assert len(value) == 1 and float(value[0]["total_innings_pitched"]) == 18.0


def test_fixed_team_absent_keeps_every_player(spark):
    m = _models(spark, players=[player("P1"), player("P2")], teams=[team("TEAM2")])
    rows = m.dim_roster.collect()
    assert len(rows) == 2 and all(r["team_name"] is None for r in rows)


def test_fixed_team_with_two_records_pairs_twice(spark):
    m = _models(spark, players=[player("P1")],
                teams=[team("TEAM1"), team("TEAM1", city="New Port")])
    assert m.dim_roster.count() == 2


def test_null_first_name_and_unknown_position(spark):
    m = _models(spark, players=[player("P1", first=None), player("P2", position="Designated Hitter")])
    rows = {r["player_id"]: r for r in m.stg_players.collect()}
    assert rows["P1"]["full_name"] is None
    assert rows["P2"]["position_abbreviation"] == "Designated Hitter"


def test_earned_runs_without_outs(spark):
    m = _models(spark, players=[player("P1")], games=[game("P1", ip="0.0", er=3)])
    assert m.int_pitcher_performance_trends.count() == 0
    assert m.int_player_value_analysis.first()["total_earned_runs"] == 3
    assert m.player_performance_analysis.first()["total_earned_runs"] == 3


def test_null_game_date(spark):
    m = _models(spark, players=[player("P1")], games=[game("P1", date=None, ip="5.0")])
    log = m.int_pitcher_performance_trends.first()
    assert log["season_innings"] is None and log["season_era"] is None
    assert m.int_player_value_analysis.first()["league_avg_era"] is None
    assert m.player_performance_analysis.first()["player_season_id"] is None


def test_zero_salary(spark):
    m = _models(spark, players=[player("P1")], salaries=[salary("P1", 2023, 0)],
                games=[game("P1", ip="5.0", w=2)])
    v = m.int_player_value_analysis.first()
    assert v["value_efficiency"] is None and v["cost_per_primary_stat"] == 0
    assert m.player_performance_analysis.first()["cost_per_win"] is None


def test_wins_without_losses_have_no_ratio(spark):
    m = _models(spark, players=[player("P1")], games=[game("P1", ip="5.0", w=1)])
    out = reports.report(_facts(m), "pitcher_performance_by_season").first()
    assert out["total_wins"] == 1 and out["win_loss_ratio"] is None


def test_namesakes_merge(spark):
    m = _models(spark, players=[player("P1"), player("P2")],
                games=[game("P1", ab=4, hr=1), game("P2", game_id="G2", ab=4, hr=2)])
    rows = reports.report(_facts(m), "home_run_leaders_by_season").collect()
    assert len(rows) == 1 and rows[0]["total_home_runs"] == 3


def test_year_with_salaries_but_no_games(spark):
    m = _models(spark, players=[player("P1")], teams=[team("TEAM1")],
                salaries=[salary("P1", 2023, 1_000_000), salary("P1", 2025, 2_000_000)],
                games=[game("P1", ip="5.0", w=1)])
    eff = {r["metric_time__year"].year: r for r in
           reports.report(_facts(m), "salary_efficiency_by_season").collect()}
    assert float(eff[2025]["total_salary_millions"]) == 2.0 and eff[2025]["salary_per_win"] is None
    cost = {r["metric_time__year"].year: r for r in
            reports.report(_facts(m), "pitcher_cost_efficiency").collect()}
    assert cost[2025]["total_wins"] == 0 and cost[2025]["average_era"] is None


def test_cumulative_gap_year_and_old_fact(spark):
    m = _models(spark, players=[player("P1")],
                salaries=[salary("P1", 2010, 5), salary("P1", 2016, 10), salary("P1", 2019, 20),
                          salary("P1", 2025, 40)])
    facts = _facts(m)
    out = {r["metric_time__year"].year: r["cumulative_salary"] for r in
           reports.fact_metrics(facts, "player_salary",
                                [reports.METRICS["cumulative_salary"]],
                                ["metric_time__year"]).collect()}
    assert min(out) == 2014 and max(out) == 2024
    assert out[2014] == 5 and out[2016] == 15 and out[2018] == 15 and out[2024] == 35
    grand = sum(r["salary"] for r in m.fct_player_salaries.where("year <= 2024").collect())
    assert out[2024] == grand


def test_source_freshness_grades(spark):
    now = dt.datetime(2024, 1, 3, 0, 0, tzinfo=dt.timezone.utc)
    feeds = {24: now - dt.timedelta(hours=24), 25: now - dt.timedelta(hours=25),
             49: now - dt.timedelta(hours=49)}
    got = {}
    for hours, loaded in feeds.items():
        df = spark.createDataFrame([(loaded,)], "loaded_at timestamp")
        got[hours] = source_freshness(df, "feed", now).first()["status"]
    assert got == {24: "pass", 25: "warn", 49: "error"}
    empty = spark.createDataFrame([], "loaded_at timestamp")
    row = source_freshness(empty, "feed", now).first()
    assert row["status"] == "error" and row["age_hours"] is None
