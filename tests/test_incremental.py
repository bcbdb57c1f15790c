"""Incremental refreshes equal a full build over the rows loaded so far,
whatever sequence of watermarks led there, and a repeated run changes nothing."""

import datetime as dt

from bullpen.plans import incremental, marts, staging
from bullpen.sources.raw import load_sources
from frames import compare

UTC = dt.timezone.utc


def _rows(df):
    return df.columns, [tuple(r) for r in df.collect()]


def test_season_fact_refresh_is_path_independent(spark, data_root, scratch):
    raw = load_sources(spark, f"{data_root}/sf0.001")
    final = dt.datetime(2023, 3, 1, tzinfo=UTC)
    one = incremental.refresh_player_seasons(spark, raw, f"{scratch}/a", final)
    for mark in [dt.datetime(2016, 6, 1, tzinfo=UTC), dt.datetime(2020, 1, 1, tzinfo=UTC), final]:
        many = incremental.refresh_player_seasons(spark, raw, f"{scratch}/b", mark)
    again = incremental.refresh_player_seasons(spark, raw, f"{scratch}/b", final)
    upto = raw.loaded_until(final)
    full = marts.player_performance_analysis(staging.stg_game_stats(upto.games),
                                             staging.stg_players(raw.players),
                                             staging.stg_salaries(upto.salaries))
    assert compare(*_rows(one), *_rows(full)) == []
    assert compare(*_rows(many), *_rows(full)) == []
    assert compare(*_rows(again), *_rows(full)) == []


def test_salary_fact_refresh_is_path_independent(spark, data_root, scratch):
    raw = load_sources(spark, f"{data_root}/sf0.001")
    final = dt.datetime(2024, 6, 1, tzinfo=UTC)
    for mark in [dt.datetime(2017, 1, 1, tzinfo=UTC), final]:
        many = incremental.refresh_salary_fact(spark, raw, f"{scratch}/s", mark)
    upto = raw.loaded_until(final)
    full = marts.fct_player_salaries(staging.stg_salaries(upto.salaries),
                                     staging.stg_players(raw.players),
                                     staging.stg_teams(raw.teams))
    assert compare(*_rows(many), *_rows(full)) == []


def test_interrupted_run_leaves_previous_version(spark, data_root, scratch):
    from bullpen.sources.store import VersionedTable
    raw = load_sources(spark, f"{data_root}/sf0.001")
    first = incremental.refresh_salary_fact(spark, raw, f"{scratch}/t",
                                            dt.datetime(2018, 1, 1, tzinfo=UTC))
    table = VersionedTable(spark, f"{scratch}/t")
    kept, fact = _rows(table.read()), _rows(first)
    table.write_part(table.read().limit(3))   # data written, never committed
    assert compare(*_rows(table.read()), *kept) == []
    again = incremental.refresh_salary_fact(spark, raw, f"{scratch}/t",
                                            dt.datetime(2018, 1, 1, tzinfo=UTC))
    assert compare(*_rows(again), *fact) == []
