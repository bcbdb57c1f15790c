"""Streaming jobs over feed files that arrive in several batches, with a restart."""

import os

from pyspark.sql import functions as F

from bullpen.plans.models import build_models
from bullpen.sources.raw import load_sources
from bullpen.sources.store import VersionedTable
from bullpen.streaming import (pitched_season_totals, pitcher_seasons, player_season_totals,
                               read_game_stream, stage_game_lines)
from frames import compare


def _split_feed(spark, data_dir, folder, parts):
    """Copy the game feed into ``parts`` files, later ones first (out of date order)."""
    games = load_sources(spark, data_dir).games.withColumn(
        "__part", F.pmod(F.xxhash64("game_id", "player_id", "game_date"), F.lit(parts)))
    paths = []
    for i in range(parts):
        path = f"{folder}/part-{i}"
        games.where(F.col("__part") == i).drop("__part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _publish(spark, src_paths, feed_dir, upto):
    for i, p in enumerate(src_paths[:upto]):
        target = f"{feed_dir}/batch-{i}.parquet"
        if not os.path.exists(target):
            files = [f for f in os.listdir(p) if f.endswith(".parquet")]
            os.link(os.path.join(p, files[0]), target)


def _rows(df):
    return df.columns, [tuple(r) for r in df.collect()]


def test_staging_and_totals_survive_a_restart(spark, data_root, scratch):
    data = f"{data_root}/sf0.001"
    parts = _split_feed(spark, data, f"{scratch}/parts", 4)
    feed = f"{scratch}/feed"
    os.makedirs(feed)
    m = build_models(spark, load_sources(spark, data), ordered=False)

    def run_all():
        stream = read_game_stream(spark, feed, max_files_per_trigger=1)
        q1 = stage_game_lines(stream, f"{scratch}/staged", f"{scratch}/cp-staged")
        q1.awaitTermination()
        q2 = player_season_totals(read_game_stream(spark, feed, max_files_per_trigger=1),
                                  f"{scratch}/players", f"{scratch}/cp-players")
        q2.awaitTermination()
        q3 = pitched_season_totals(read_game_stream(spark, feed, max_files_per_trigger=1),
                                   f"{scratch}/pitchers", f"{scratch}/cp-pitchers")
        q3.awaitTermination()

    _publish(spark, parts, feed, 2)
    run_all()
    _publish(spark, parts, feed, 4)
    run_all()

    staged = spark.read.parquet(f"{scratch}/staged")
    assert compare(*_rows(staged), *_rows(m.stg_game_stats)) == []

    totals = VersionedTable(spark, f"{scratch}/players").read()
    expected = m.player_performance_analysis.select(*totals.columns).distinct()
    assert compare(*_rows(totals), *_rows(expected)) == []

    pitched = VersionedTable(spark, f"{scratch}/pitchers").read()
    pitchers = pitcher_seasons(pitched, m.stg_players)
    log = m.int_pitcher_performance_trends.where("game_date is not null").select(
        "player_id", F.year("game_date").cast("int").alias("year"), "season_innings",
        "season_earned_runs", "season_strikeouts", "season_quality_starts", "season_era").distinct()
    assert compare(*_rows(pitchers), *_rows(log)) == []

    # A changed roster record shows in seasons that are already totalled.
    one = pitchers.orderBy("player_id").first().player_id
    moved = m.stg_players.withColumn(
        "position", F.when(F.col("player_id") == one, F.lit("Catcher")).otherwise(F.col("position")))
    now = pitcher_seasons(pitched, moved)
    assert compare(*_rows(now), *_rows(pitchers.where(F.col("player_id") != one))) == []
