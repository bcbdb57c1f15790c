"""Streaming staging and running season totals of game lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from bullpen.functions import columns as C
from bullpen.operators import aggregates as A
from bullpen.operators import filters
from bullpen.plans import staging
from bullpen.schemas import SOURCE_SCHEMAS
from bullpen.sources.store import VersionedTable


def read_feed_stream(spark: SparkSession, path: str, name: str, file_pattern: str | None = None,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files of raw feed ``name`` arriving under ``path``, read as a stream with the declared schema.

    ``file_pattern`` limits the stream to matching file names when the
    folder also holds other files.
    """
    reader = spark.readStream.schema(SOURCE_SCHEMAS[name])
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def read_game_stream(spark: SparkSession, path: str, file_pattern: str | None = None,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Game-line files arriving under ``path`` as a stream; see ``read_feed_stream``."""
    return read_feed_stream(spark, path, "raw_game_stats", file_pattern, max_files_per_trigger)


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="1 minute")


def stage_game_lines(stream: DataFrame, output_dir: str, checkpoint_dir: str,
                     available_now: bool = True) -> StreamingQuery:
    """Append staged game lines (as the staging model defines them) to ``output_dir``.

    The file sink records committed files in its own log, so readers of the
    folder see each input row exactly once even across restarts.  Nothing
    waits for a date: late and out-of-order lines are staged like any other.
    """
    staged = staging.stg_game_stats(stream)
    writer = (staged.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint_dir))
    return _trigger(writer, available_now).start(output_dir)


def _merge_into(table_dir: str, keys: list[str], bucket_column: str, finish=None):
    """foreachBatch handler: replace the batch's keys in a versioned table.

    Only the table's buckets (seasons) that the batch touches are rewritten.
    A batch already committed (same batch id, after a restart) is skipped,
    so replays do not change the table.  All batches of a run share one handle,
    which reads the table's commit log at the first.
    """
    handles: list[VersionedTable] = []

    def handle(batch: DataFrame, batch_id: int) -> None:
        if not handles:
            handles.append(VersionedTable(batch.sparkSession, table_dir))
        table = handles[0]
        last = table.latest()
        if last is not None and int(last["marker"]) >= batch_id:
            return
        rows = finish(batch) if finish is not None else batch
        table.merge(rows, keys, bucket_column, str(batch_id))
    return handle


def player_season_totals(stream: DataFrame, table_dir: str, checkpoint_dir: str,
                         available_now: bool = True) -> StreamingQuery:
    """Running batting and pitching totals per player and season.

    The stream is aggregated per player_id and calendar year (NULL a group
    in either); each micro-batch's updated groups replace their rows in the
    versioned table at ``table_dir``.  Partial aggregation happens before
    the shuffle, so a hot player's lines collapse early.
    """
    lines = staging.stg_game_stats(stream)
    totals = lines.groupBy(F.col("player_id"), A.season_year()).agg(
        *[F.sum(src).alias(name) for name, src in A.SEASON_TOTALS.items()])

    def finish(batch: DataFrame) -> DataFrame:
        return batch.select(
            "player_id", "year",
            *[F.col(n).cast(A.SEASON_INNINGS).alias(n) if n == "total_innings_pitched"
              else F.col(n) for n in A.SEASON_TOTALS],
            C.batting_average(F.col("total_hits"), F.col("total_at_bats"))
            .alias("season_batting_average"),
            C.era(F.col("total_earned_runs"), F.col("total_innings_pitched")).alias("season_era"),
        )

    writer = (totals.writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint_dir)
              .foreachBatch(_merge_into(table_dir, ["player_id", "year"], "year", finish)))
    return _trigger(writer, available_now).start()


def pitched_season_totals(stream: DataFrame, table_dir: str, checkpoint_dir: str,
                          available_now: bool = True) -> StreamingQuery:
    """Running season totals of pitched lines, for every player id, from the game-line stream.

    Pitched lines (innings > 0) with a date are totalled per player and year
    before the shuffle, so a pitcher with very many lines is one row per task.
    The table at ``table_dir`` holds nothing of the roster; ``pitcher_seasons``
    joins that when the table is read.
    """
    lines = filters.filter_pitched_games(staging.stg_game_stats(stream)).where(
        F.col("game_date").isNotNull() & F.col("player_id").isNotNull())
    ip = F.col("innings_pitched")
    totals = lines.groupBy(F.col("player_id"), A.season_year()).agg(
        F.sum(ip).alias("season_innings"), F.sum("earned_runs").alias("season_earned_runs"),
        F.sum("strikeouts_pitched").alias("season_strikeouts"),
        F.sum(C.quality_start(ip, F.col("earned_runs"))).alias("season_quality_starts"))
    writer = (totals.writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint_dir)
              .foreachBatch(_merge_into(table_dir, ["player_id", "year"], "year")))
    return _trigger(writer, available_now).start()


def pitcher_seasons(totals: DataFrame, players: DataFrame) -> DataFrame:
    """Season totals per pitcher of the roster as it is now (``players``, staged).

    A season counts once per roster row of a 'Pitcher' with its id, as if each line
    had been paired with each of these rows.  A player who is new to the roster, or
    became a pitcher, has all earlier seasons at once.
    """
    roster_rows = filters.filter_pitchers(players).groupBy("player_id").agg(F.count("*").alias("roster_rows"))
    sums = ("season_innings", "season_earned_runs", "season_strikeouts", "season_quality_starts")
    paired = totals.join(roster_rows, "player_id").withColumns({name: F.col(name) * F.col("roster_rows") for name in sums})
    innings = F.col("season_innings").cast(A.SEASON_INNINGS)
    return paired.select(
        "player_id", "year", innings.alias("season_innings"), *sums[1:],
        C.era(F.col("season_earned_runs"), innings).alias("season_era"))


def paid_seasons(contracts: DataFrame, games: DataFrame, table_dir: str, checkpoint_dir: str,
                 available_now: bool = True) -> StreamingQuery:
    """Contract lines beside what the player did in the year they pay for, from two streams.

    Both streams feed one running aggregate per player and year, which holds the season's
    totals and its few contract lines.  So either side may come first, however much earlier,
    and nothing expires.  Each batch's updated player-years replace their rows in the
    versioned table at ``table_dir``; a player-year has rows once both sides have come.
    """
    paid = staging.stg_salaries(contracts).select(
        "player_id", "year", F.struct("team_id", "salary").alias("contract"))
    outputs = {"total_hits": "hits", "total_home_runs": "home_runs", "total_wins": "win"}
    lines = staging.stg_game_stats(games).select("player_id", A.season_year(), F.lit(1).alias("game_lines"), *outputs.values())
    both = paid.unionByName(lines, allowMissingColumns=True).where("player_id IS NOT NULL AND year IS NOT NULL")
    state = both.groupBy("player_id", "year").agg(
        F.count("game_lines").alias("game_lines"), *[F.sum(column).alias(name) for name, column in outputs.items()],
        F.collect_list("contract").alias("contracts"))

    def finish(batch: DataFrame) -> DataFrame:
        rows = batch.where("game_lines > 0").select("*", F.explode("contracts").alias("contract"))
        salary = F.col("contract.salary")
        return rows.select(
            "player_id", "year", "contract.team_id", "contract.salary", "game_lines", *outputs,
            C.unit_cost(salary, F.col("total_hits")).alias("cost_per_hit"),
            C.unit_cost(salary, F.col("total_home_runs")).alias("cost_per_home_run"),
            C.unit_cost(salary, F.col("total_wins")).alias("cost_per_win"))

    writer = (state.writeStream.outputMode("update").option("checkpointLocation", checkpoint_dir)
              .foreachBatch(_merge_into(table_dir, ["player_id", "year"], "year", finish)))
    return _trigger(writer, available_now).start()
