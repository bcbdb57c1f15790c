"""Results stay exact when one pitcher owns about a third of all game lines.

The input is derived from the sf0.01 tables with Spark: every third game
line (by a hash of its game id) is reassigned to one roster pitcher.
"""

import pytest
from pyspark.sql import functions as F

import bullpen.queries as Q
from bullpen.session import fresh_subdir
from bullpen.queries.sql import reference_sql
from frames import RAW_TABLES, compare, duckdb_rows

CHECKED = ["int_pitcher_performance_trends", "int_player_value_analysis",
           "player_performance_analysis", "pitcher_cost_efficiency",
           "home_run_leaders_by_season", "orphan_player_violations"]


@pytest.fixture(scope="module")
def hot_dir(spark, data_root):
    source = f"{data_root}/sf0.01"
    target = fresh_subdir(spark, "hot-key")
    players = spark.read.parquet(f"{source}/raw_players.parquet")
    hot = (players.where(F.trim("position") == "Pitcher")
           .agg(F.min(F.trim("player_id"))).first()[0])
    for name in RAW_TABLES:
        df = spark.read.parquet(f"{source}/{name}.parquet")
        if name == "raw_game_stats":
            third = F.pmod(F.xxhash64("game_id"), F.lit(3)) == 0
            df = df.withColumn("player_id", F.when(third, F.lit(hot)).otherwise(F.col("player_id")))
        df.write.parquet(f"{target}/{name}.parquet")
    return target


def test_one_pitcher_holds_a_third_of_the_lines(spark, hot_dir):
    lines = spark.read.parquet(f"{hot_dir}/raw_game_stats.parquet")
    top = lines.groupBy("player_id").count().agg(F.max("count")).first()[0]
    assert top >= lines.count() / 4


@pytest.mark.parametrize("name", CHECKED)
def test_matches_reference_sql_with_a_hot_pitcher(spark, hot_dir, name):
    df = getattr(Q, name)(spark, hot_dir)
    cols, expected = duckdb_rows(hot_dir, reference_sql(name))
    assert compare(df.columns, [tuple(r) for r in df.collect()], cols, expected) == []
