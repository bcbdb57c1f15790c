"""Feeds kept as folders, exact CSV text, changing rosters and mixed metric requests (rows are made up)."""

import datetime as dt
import os
import re
from dataclasses import replace

import pytest

import bullpen.queries as Q
from builders import game, player, raw, salary, team
from bullpen.plans import incremental
from bullpen.plans.models import build_models
from bullpen.plans.semantic import Facts, metric_query
from bullpen.schemas import RAW_GAME_STATS
from bullpen.sources.csv import load_csv
from frames import compare


def rows(frame):
    return frame.columns, [tuple(r) for r in frame.collect()]


def test_streams_read_a_feed_that_is_a_folder(spark, data_root, scratch):
    source = f"{data_root}/sf0.001"
    for name in ("raw_players", "raw_teams", "raw_salaries"):
        os.symlink(f"{source}/{name}.parquet", f"{scratch}/{name}.parquet")
    spark.read.parquet(f"{source}/raw_game_stats.parquet").repartition(3).write.parquet(f"{scratch}/raw_game_stats.parquet")
    for job in (Q.streaming_game_staging, Q.streaming_player_season_totals):
        assert compare(*rows(job(spark, scratch)), *rows(job(spark, source))) == []


def test_csv_text_is_kept_but_for_spaces_around_it(spark, scratch):
    with open(f"{scratch}/lines.csv", "w") as file:
        file.write('id,day,n,innings\n" a,b ",2024-01-02, 7 ,6.2\n\tx\t,,,\n"",2024-01-03,1,0.0\n   ,2024-01-03,1,0.0\n,2024-01-03,1,0.0\n')
    schema = "id string, day date, n bigint, innings decimal(5,1)"
    schema = spark.createDataFrame([], schema).schema
    found = load_csv(spark, f"{scratch}/lines.csv", schema).collect()
    assert [r.id for r in found] == ["a,b", "\tx\t", "", "", None]
    assert found[0].day == dt.date(2024, 1, 2) and found[0].n == 7 and found[1].innings is None
    for bad in ("a,2024-01-02,x,1.0", "a,2024-1-2,1,1.0", "a,2024-01-02,1,6.25"):
        with open(f"{scratch}/bad.csv", "w") as file:
            file.write(f"id,day,n,innings\n{bad}\n")
        with pytest.raises(Exception, match="not a"):
            load_csv(spark, f"{scratch}/bad.csv", schema).collect()


def test_csv_numbers_are_converted_once(spark, scratch, capsys):
    with open(f"{scratch}/lines.csv", "w") as file:
        file.write("n\n 7 \n")
    found = load_csv(spark, f"{scratch}/lines.csv", spark.createDataFrame([], "n bigint").schema)
    found.explain()
    assert len(re.findall(r"cast\((?!raise_error)", capsys.readouterr().out)) == 1
    assert found.first().n == 7


def test_refreshes_follow_roster_and_team_changes(spark, scratch):
    early, late = (dt.datetime(2023, m, 1, tzinfo=dt.timezone.utc) for m in (6, 7))
    contracts = [salary("P1", y, 5) for y in (0, 2023, 20233)] + [salary("P2", 2023, 7)]
    games = [game("P1", h=1, ab=2), game("P2", date=dt.date(2022, 4, 1), hr=1), game("P2", date=None)]
    first = raw(spark, [player("P1")], [team("TEAM1")], contracts[1:2], games)
    second = raw(spark, [player("P2", last="New"), player("P1", position="Catcher")], [team("TEAM1", name="Moved")],
                 contracts[1:2], games)
    for name, refresh in (("seasons", incremental.refresh_player_seasons), ("salaries", incremental.refresh_salary_fact)):
        refresh(spark, first, f"{scratch}/{name}", early)
        changed = refresh(spark, second, f"{scratch}/{name}", late)
        full = build_models(spark, second, ordered=False)
        expected = full.player_performance_analysis if name == "seasons" else full.fct_player_salaries
        assert compare(*rows(changed), *rows(expected)) == []
    odd_years = replace(second, salaries=raw(spark, salaries=contracts).salaries)
    expected = build_models(spark, odd_years, ordered=False).player_performance_analysis
    assert compare(*rows(incremental.refresh_player_seasons(spark, odd_years, f"{scratch}/odd", late)), *rows(expected)) == []


def test_running_totals_beside_other_metrics(spark):
    feeds = raw(spark, [player("P1"), player("P2", position="Catcher")], [team("TEAM1")],
                [salary("P1", 2021, 10), salary("P1", 2023, 30), salary("P2", 2023, 5)], [game("P1", hr=2), game("P2", hr=1, w=1)])
    m = build_models(spark, feeds, as_of=dt.date(2024, 1, 1), ordered=False)
    facts = Facts(m.fct_player_salaries, m.player_performance_analysis, m.dim_roster, m.time_spine_daily)
    by_year = {r[0].year: tuple(r[1:]) for r in metric_query(
        facts, ["total_salary", "cumulative_salary", "cumulative_home_runs"], ["metric_time__year"]).collect()}
    assert by_year[2021] == (10, 10, None) and by_year[2022] == (0, 10, None) and by_year[2023] == (35, 45, 3)
    by_position = {r[0]: tuple(r[1:]) for r in metric_query(
        facts, ["cumulative_salary", "contract_count", "total_wins"], ["player__position"]).collect()}
    assert by_position == {"Pitcher": (40, 2, 0), "Catcher": (5, 1, 1)}
    for name in ("metric_time__day", "player_salary__season_date__day"):
        with pytest.raises(ValueError):
            metric_query(facts, ["total_salary"], [name])


def test_an_empty_feed_streams_no_rows(spark, scratch):
    spark.createDataFrame([], RAW_GAME_STATS).write.parquet(f"{scratch}/raw_game_stats.parquet")
    assert Q.streaming_game_staging(spark, scratch).count() == 0
    assert Q.streaming_player_season_totals(spark, scratch).count() == 0


def test_running_totals_end_at_the_grand_totals(spark, data_root):
    data = f"{data_root}/sf0.001"
    seasons = {r[0]: r for r in Q.running_totals_by_season(spark, data).collect()}
    positions = Q.all_time_totals_by_position(spark, data).collect()
    dated = sorted(day for day in seasons if day is not None)
    sums = [0, 0]
    for day in dated:
        row = seasons[day]
        sums = [sums[0] + row.total_salary, sums[1] + row.total_home_runs]
        if row.cumulative_salary is not None and row.cumulative_home_runs is not None:
            assert [row.cumulative_salary, row.cumulative_home_runs] == sums
    assert len(positions) == len({r[0] for r in positions}) and all(r.contract_count >= 0 for r in positions)
