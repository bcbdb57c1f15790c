"""Corrected lines, the seasons built from them, roster history and audits, on hand-computed rows."""

import datetime as dt

import pytest
from builders import game, player, raw, salary, team

from bullpen.operators import sorts
from bullpen.plans import audits, corrections, history, opponents, seasons
from bullpen.plans.staging import stg_game_stats
from bullpen.schemas import RAW_GAME_STATS, RAW_PLAYERS
from bullpen.sources.sinks import Warehouse

UTC = dt.timezone.utc


def day(n):
    return dt.datetime(2023, 6, n, tzinfo=UTC)


def test_the_latest_delivery_of_a_line_stays(spark):
    lines = raw(spark, games=[
        game("p1", ab=4, h=2, loaded=day(1)), game("p1 ", ab=4, h=3, loaded=day(2)), game("p1", ab=4, h=3, loaded=day(2)),
        game("p1", ab=5, h=2, loaded=day(1)),                                              # another line
        game("p2", h=1, loaded=day(3)), game("p2", h=2, loaded=day(3)),                    # two latest versions
        game(None, h=1, ip=None, loaded=day(1)), game(None, h=None, ip=None, loaded=day(2)),
    ]).games
    once = seasons.corrected_game_lines(lines)
    found = sorted(((r.player_id, r.at_bats, r.hits) for r in once.collect()), key=str)
    assert found == sorted([("p1", 4, 3), ("p1", 5, 2), ("p2", 0, 1), ("p2", 0, 2), (None, 0, None)], key=str)
    twice = seasons.corrected_game_lines(once)
    assert sorted(twice.collect(), key=str) == sorted(once.collect(), key=str)
    assert seasons.corrected_game_lines(spark.createDataFrame([], RAW_GAME_STATS)).count() == 0


def test_a_large_feed_is_shuffled_once_in_parts_of_bounded_size(spark, monkeypatch, capsys):
    monkeypatch.setattr(sorts, "TASK_ROWS", 2)
    lines = raw(spark, games=[game(f"p{n % 20}", h=n // 20, loaded=day(1 + n // 20)) for n in range(60)]).games
    once = seasons.corrected_game_lines(lines)
    once.explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange hashpartitioning") == 1 and ", 30), REPARTITION_BY_NUM" in plan
    assert "Aggregate" not in plan
    assert sorted((r.player_id, r.hits) for r in once.collect()) == sorted((f"p{n}", 2) for n in range(20))


def test_totals_follow_corrections_in_parts_of_bounded_size(spark, scratch, monkeypatch):
    monkeypatch.setattr(sorts, "TASK_ROWS", 1)
    feed = raw(spark, games=[game(f"p{n % 7}", ab=9, h=n // 7, loaded=day(1 + n // 7)) for n in range(21)]).games
    for n in (1, 2, 3):
        table = corrections.refresh_season_totals(spark, feed, f"{scratch}/totals", day(n))
        assert sorted((r.player_id, r.total_hits) for r in table.collect()) == [(f"p{p}", n - 1) for p in range(7)]


READERS = {
    "team spending": lambda feeds: seasons.team_spending_efficiency(
        seasons.player_seasons_at_grain(feeds.games, feeds.players, feeds.salaries), feeds.salaries, feeds.teams),
    "player seasons": lambda feeds: seasons.player_seasons_at_grain(feeds.games, feeds.players, feeds.salaries),
    "season leaders": lambda feeds: seasons.season_leaders(feeds.games, feeds.players),
}


@pytest.mark.parametrize("name", READERS)
def test_season_figures_read_lines_in_parts_of_bounded_size(spark, monkeypatch, capsys, name):
    monkeypatch.setattr(sorts, "TASK_ROWS", 2)
    feeds = raw(spark, players=[player("p1")], teams=[team("T1")], salaries=[salary("p1", 2023, 600, "T1")],
                games=[game("p1", ab=9, h=n, hr=1, loaded=day(1 + n)) for n in range(20)])
    READERS[name](feeds).explain()
    assert ", 10), REPARTITION_BY_NUM" in capsys.readouterr().out


def test_adjusted_rates_read_lines_in_parts_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(sorts, "TASK_ROWS", 2)
    lines = raw(spark, games=[game("p1", ab=8, h=n, loaded=day(1 + n)) for n in range(5)]).games
    (row,) = opponents.opponent_adjusted_rates(seasons.corrected_game_lines(lines)).collect()
    assert (row.batting_average, row.adjusted_batting_average, row.era) == (0.5, 0.5, None)


def test_one_row_per_player_season_whatever_repeats(spark):
    feeds = raw(spark,
                players=[player("p1", "Ann", loaded=day(1)), player("p1", "Bo", loaded=day(2)),
                         player("p1", "Al", "Zed", loaded=day(2))],
                teams=[team("T1", city="Port"), team("T1", city="Lake", loaded=day(1))],
                salaries=[salary("p1", 2023, 600, "T1"), salary("p1", 2023, 600, "T1"), salary("p1", 2023, 300, "T2"),
                          salary("p3", 2023, None, "T2")],
                games=[game("p1", ab=4, h=2, hr=2, w=1), game("p1", ab=4, h=2, hr=2, w=1), game("p2", hr=1),
                       game("p1", None, hr=9), game(None, hr=9)])
    rows = seasons.player_seasons_at_grain(feeds.games, feeds.players, feeds.salaries)
    got = {r.player_season_id: (r.full_name, r.total_home_runs, r.salary, r.cost_per_home_run) for r in rows.collect()}
    assert got == {"p1_2023": ("Al Zed", 2, 900, 450), "p2_2023": (None, 1, None, None)}
    teams = seasons.team_spending_efficiency(rows, feeds.salaries, feeds.teams)
    assert sorted(tuple(r) for r in teams.collect()) == [
        ("T1", 2023, "Lake Otters", 600, 2, 1, 300.0, 600.0), ("T2", 2023, None, 300, 2, 1, 150.0, 300.0)]


def test_only_published_seasons_count_as_restated(spark):
    lines = raw(spark, games=[
        game("p1", h=1, ip="3.0", er=1, loaded=day(1)), game("p1", h=2, ip="6.0", er=0, w=1, loaded=day(3)),
        game("p1", h=8, loaded=day(9)),                                                    # after the check
        game("p2", h=1, loaded=day(3)), game("p3", h=1, loaded=day(1))]).games
    (row,) = seasons.restated_player_seasons(lines, day(2), day(4)).collect()
    assert (row.player_id, row.late_lines, row.hits_before, row.hits_after) == ("p1", 1, 1, 3)
    assert (row.wins_before, row.wins_after, row.era_before, row.era_after) == (0, 1, 3, 1)


def test_season_to_date_adds_days_and_starts_anew_each_year(spark):
    feeds = raw(spark, players=[player("p1"), player("p1"), player("p2", position="Catcher")], games=[
        game("p1", dt.date(2022, 9, 1), ip="9.0", er=9), game("p1", dt.date(2023, 4, 1), ip="6.0", er=2, k=5),
        game("p1", dt.date(2023, 4, 1), ip="3.0", er=1, k=1), game("p1", dt.date(2023, 5, 1), ip="1.0", er=7, k=1),
        game("p1", None, ip="5.0"), game("p2", ip="5.0")])
    from bullpen.plans.staging import stg_players
    rows = seasons.pitcher_season_to_date(stg_game_stats(feeds.games), stg_players(feeds.players))
    got = {r.game_date: (float(r.innings_to_date), r.earned_runs_to_date, r.strikeouts_to_date,
                         r.quality_starts_to_date, r.era_to_date) for r in rows.collect()}
    # The pitcher has two roster rows, so everything counts twice.
    assert got == {dt.date(2022, 9, 1): (18.0, 18, 0, 0, 9), dt.date(2023, 4, 1): (18.0, 6, 12, 2, 3),
                   dt.date(2023, 5, 1): (20.0, 20, 14, 2, 9)}


def test_roster_history_is_the_same_load_by_load_and_at_once(spark, scratch):
    feed = spark.createDataFrame([
        player("p1", "Ann", loaded=day(1)), player("p1", "Ann ", loaded=day(2)), player("p1", "Bo", loaded=day(3)),
        player("p1", "Ann", loaded=day(5)), player("p1", "Cy", loaded=day(5)), player("p1", "Cy", loaded=day(5)),
        player("p2", None, loaded=day(2)), player("p2", None, loaded=day(4))], RAW_PLAYERS)

    def rows(table):
        return sorted(((r.player_id, r.first_name, r.valid_from.astimezone(UTC).day,
                        r.valid_to and r.valid_to.astimezone(UTC).day) for r in table.collect()), key=str)

    expected = sorted([("p1", "Ann", 1, 3), ("p1", "Bo", 3, 5), ("p1", "Ann", 5, None), ("p1", "Cy", 5, None),
                       ("p2", None, 2, None)], key=str)
    assert rows(history.refresh_roster_history(spark, feed, f"{scratch}/once", day(6))) == expected
    for n in (1, 2, 2, 3, 4, 5, 6):
        table = history.refresh_roster_history(spark, feed, f"{scratch}/daily", day(n))
    assert rows(table) == expected
    empty = history.refresh_roster_history(spark, feed.limit(0), f"{scratch}/empty", day(1))
    assert empty.count() == 0 and empty.columns[-2:] == ["valid_from", "valid_to"]


def test_impossible_lines_are_kept_per_rule(spark, scratch):
    lines = stg_game_stats(raw(spark, games=[
        game("p1", ab=1, h=2, hr=3), game("p2", ip="5.3"), game("p3", w=1, l=1), game("p4", ab=None, h=1, ip=None),
        game("p5", ab=4, h=1, hr=1, ip="5.2", w=1)]).games)
    found = audits.impossible_game_lines(lines, Warehouse(spark, scratch, "dev", "rules_case"))
    assert sorted((r.rule, r.player_id) for r in found.collect()) == [
        ("hits_within_at_bats", "p1"), ("home_runs_within_hits", "p1"), ("innings_notation", "p2"), ("one_decision", "p3")]
    assert spark.table("rules_case.game_rule_one_decision").count() == 1


def test_reconciliation_shows_multiplied_rows(spark):
    from bullpen.plans.models import build_models
    feeds = raw(spark, players=[player("p1"), player("p1")], salaries=[salary("p1", 2023, 100), salary("p2", 2023, 10)],
                games=[game("p1", hr=3), game("p2", None, hr=None)])
    m = build_models(spark, feeds, ordered=False)
    got = {(r.metric, r.year): (int(r.source_total), int(r.mart_total), r.status) for r in audits.mart_reconciliation(
        feeds.salaries, feeds.games, m.fct_player_salaries, m.player_performance_analysis).collect()}
    assert got["total_salary", 2023] == (110, 210, "warn")
    assert got["total_home_runs", 2023] == (3, 6, "warn") and got["total_home_runs", None] == (0, 0, "pass")
    assert len(got) == 21
