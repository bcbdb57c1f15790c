"""Ready-to-run jobs.  Each takes ``(spark, data_dir)``, where ``data_dir``
holds the raw feeds as ``raw_players.parquet``, ``raw_teams.parquet``,
``raw_salaries.parquet`` and ``raw_game_stats.parquet``, and returns a
DataFrame.

Jobs that publish tables write them under a fresh folder of the shared
working folder (``spark.checkpoint.dir``); so do the value analysis and the
pitcher payroll mart for the intermediate rows they stage once and read
twice.  Jobs that depend on a date run
as of ``AS_OF`` so their results are reproducible; the underlying plan
functions take any date.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bullpen.plans import audits, checks, clustered, corrections, history, opponents, reports, seasons, summaries
from bullpen.plans.models import build_models, Models
from bullpen.plans.semantic import Facts, metric_query, single_metric_by_season
from bullpen.session import fresh_subdir
from bullpen.sources.raw import load_sources
from bullpen.sources.sinks import Warehouse, publish_view

# Date the jobs run as of (roster ages and the rolling date spine).
AS_OF = dt.date(2024, 1, 1)


def models(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF,
           ordered: bool = True) -> Models:
    return build_models(spark, load_sources(spark, data_dir), as_of=as_of, ordered=ordered)


def warehouse(spark: SparkSession, label: str = "warehouse") -> Warehouse:
    return Warehouse(spark, fresh_subdir(spark, label))


def facts(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> Facts:
    m = models(spark, data_dir, as_of, ordered=False)
    return Facts(salary_fact=lambda: m.fct_player_salaries, season_fact=lambda: m.player_performance_analysis,
                 roster=lambda: m.dim_roster, spine=lambda: m.time_spine_daily)


# --- staging and intermediate views -----------------------------------------------------

def stg_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed, trimmed roster with full name and position code (view stg_players)."""
    return publish_view(models(spark, data_dir).stg_players, "stg_players")


def stg_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed, trimmed team list with full team name and league code (view stg_teams)."""
    return publish_view(models(spark, data_dir).stg_teams, "stg_teams")


def stg_salaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed, trimmed contract lines with salary in millions (view stg_salaries)."""
    return publish_view(models(spark, data_dir).stg_salaries, "stg_salaries")


def stg_game_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed, trimmed game lines with per-game rates (view stg_game_stats)."""
    return publish_view(models(spark, data_dir).stg_game_stats, "stg_game_stats")


def int_pitcher_performance_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pitching game log of roster pitchers, newest game first."""
    return publish_view(models(spark, data_dir).int_pitcher_performance_trends,
                        "int_pitcher_performance_trends")


def int_player_value_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Player-season value against salary and position averages, newest season first."""
    return publish_view(models(spark, data_dir).live("int_player_value_analysis"),
                        "int_player_value_analysis")


# --- marts (written as tables) ----------------------------------------------------------

def _mart(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    m = models(spark, data_dir)
    return warehouse(spark).publish_table(m.unsorted(name), "mart", name)


def dim_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Player dimension, written as mart table dim_roster."""
    return _mart(spark, data_dir, "dim_roster")


def fct_player_salaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Salary fact, written as mart table fct_player_salaries."""
    return _mart(spark, data_dir, "fct_player_salaries")


def player_performance_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Season fact, written as mart table player_performance_analysis."""
    return _mart(spark, data_dir, "player_performance_analysis")


def pitcher_salary_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pitcher contracts beside that year's pitcher payroll, written as a mart table.

    Reads back the table in its stated order (year, then salary, descending).
    """
    table = _mart(spark, data_dir, "pitcher_salary_analysis")
    return table.orderBy(F.col("year").desc_nulls_first(), F.col("salary").desc_nulls_first())


def clustered_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Careers of all players, from roster and facts stored with each player's rows together."""
    m = models(spark, data_dir, ordered=False)
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    tables = clustered.store_by_player({name: m.get(name) for name in clustered.CAREER_TOTALS}, warehouse(spark), buckets)
    return clustered.player_careers(tables)


# --- reports ----------------------------------------------------------------------------

def _report(spark: SparkSession, data_dir: str, name: str, export: bool) -> DataFrame:
    df = reports.report(facts(spark, data_dir), name)
    return warehouse(spark).export_report(df, name) if export else df


def salary_by_position_and_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payroll in millions, mean contract and contract count by position and season."""
    return _report(spark, data_dir, "salary_by_position_and_season", True)


def salary_by_league_and_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payroll in millions, mean contract and contract count by paying league and season."""
    return _report(spark, data_dir, "salary_by_league_and_season", True)


def pitcher_performance_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wins, saves, pitcher strikeouts, mean ERA and win-loss ratio per season."""
    return _report(spark, data_dir, "pitcher_performance_by_season", True)


def home_run_leaders_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Home runs, RBI and mean salary per home run by player name and season."""
    return _report(spark, data_dir, "home_run_leaders_by_season", True)


def pitcher_cost_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wins, mean ERA, payroll and mean salary per win by player name and season."""
    return _report(spark, data_dir, "pitcher_cost_efficiency", True)


def batting_trends_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hits, home runs, RBI, steals, runs and mean batting average per season."""
    return _report(spark, data_dir, "batting_trends_by_season", True)


def salary_efficiency_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payroll in millions beside mean cost per hit, home run and win, per season."""
    return _report(spark, data_dir, "salary_efficiency_by_season", True)


def salary_by_division_and_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payroll in millions, mean contract and count by paying league, division and season."""
    return _report(spark, data_dir, "salary_by_division_and_season", False)


def salary_by_team_and_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payroll, mean and largest contract and count by paying team name and season."""
    return _report(spark, data_dir, "salary_by_team_and_season", False)


def payroll_by_pitcher_flag_and_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pitcher versus non-pitcher payroll, mean contract and count per season."""
    return _report(spark, data_dir, "payroll_by_pitcher_flag_and_season", False)


def win_loss_ratio_by_position_and_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wins, losses and win-loss ratio by roster position and season."""
    return _report(spark, data_dir, "win_loss_ratio_by_position_and_season", False)


def season_performance_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every season-fact metric side by side per season."""
    return _report(spark, data_dir, "season_performance_totals", False)


def payroll_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payroll, mean contract and contract count by league, division, team and season, with all subtotals."""
    return reports.payroll_cube(models(spark, data_dir, ordered=False).fct_player_salaries)


def cumulative_salary_by_league(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running payroll per paying team's league through each spine year."""
    return reports.cumulative_salary_by_league(facts(spark, data_dir))


def cumulative_home_runs_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running home run total per roster position through each spine year."""
    return reports.cumulative_home_runs_by_position(facts(spark, data_dir))


def approx_distinct_pitchers_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct pitchers with contracts per season from 2019 on."""
    return reports.approx_distinct_pitchers_by_season(
        models(spark, data_dir, ordered=False).fct_player_salaries)


def approx_players_with_games_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct players with game lines per season."""
    return reports.approx_players_with_games_by_season(
        models(spark, data_dir, ordered=False).stg_game_stats)


def running_totals_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payroll and home runs of each season beside their running totals, across both facts."""
    return metric_query(facts(spark, data_dir), ["total_salary", "cumulative_salary", "total_home_runs",
                                                 "cumulative_home_runs"], ["metric_time__year"])


def all_time_totals_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each roster position has cost and produced over all seasons."""
    return metric_query(facts(spark, data_dir), ["cumulative_salary", "contract_count", "cumulative_home_runs",
                                                 "total_wins"], ["player__position"])


def payroll_by_age_and_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payroll and contract count by roster age and season; ages are those on ``AS_OF``."""
    return metric_query(facts(spark, data_dir), ["total_salary", "contract_count"],
                        ["player__age", "metric_time__year"])


def metric_query_example(spark: SparkSession, data_dir: str) -> DataFrame:
    """An ad hoc metric request across both facts: payroll, home runs, wins,
    win-loss ratio and mean ERA by roster position and season."""
    return metric_query(
        facts(spark, data_dir),
        ["total_salary", "contract_count", "total_home_runs", "total_wins", "win_loss_ratio",
         "average_era"],
        ["player__position", "metric_time__year"])


def _metric(name: str):
    def run(spark: SparkSession, data_dir: str) -> DataFrame:
        return single_metric_by_season(facts(spark, data_dir), name)
    run.__name__ = f"metric_{name}"
    run.__doc__ = f"Metric {name} per season (metric_time__year)."
    return run


metric_total_salary = _metric("total_salary")
metric_average_salary = _metric("average_salary")
metric_max_salary = _metric("max_salary")
metric_total_salary_millions = _metric("total_salary_millions")
metric_average_salary_millions = _metric("average_salary_millions")
metric_contract_count = _metric("contract_count")
metric_cumulative_salary = _metric("cumulative_salary")
metric_total_home_runs = _metric("total_home_runs")
metric_total_hits = _metric("total_hits")
metric_total_runs = _metric("total_runs")
metric_total_rbi = _metric("total_rbi")
metric_total_stolen_bases = _metric("total_stolen_bases")
metric_average_batting_average = _metric("average_batting_average")
metric_total_wins = _metric("total_wins")
metric_total_losses = _metric("total_losses")
metric_total_saves = _metric("total_saves")
metric_total_innings_pitched = _metric("total_innings_pitched")
metric_total_strikeouts_pitched = _metric("total_strikeouts_pitched")
metric_average_era = _metric("average_era")
metric_win_loss_ratio = _metric("win_loss_ratio")
metric_cumulative_home_runs = _metric("cumulative_home_runs")
metric_salary_per_home_run = _metric("salary_per_home_run")
metric_salary_per_win = _metric("salary_per_win")
metric_salary_per_hit = _metric("salary_per_hit")


# --- corrected seasons ------------------------------------------------------------------

# When the restatement report's seasons were published, and until when later lines count.
PUBLISHED_AT = dt.datetime(2023, 11, 1, tzinfo=dt.timezone.utc)
CHECKED_AT = dt.datetime(2024, 11, 1, tzinfo=dt.timezone.utc)


def corrected_game_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Game lines as last corrected, each once."""
    return seasons.corrected_game_lines(load_sources(spark, data_dir).games)


def player_seasons_at_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Season fact with exactly one row per player and year, written as a mart table.

    Keys that are missing or repeated, of which there should be none, are kept in
    audit tables.
    """
    raw = load_sources(spark, data_dir)
    wh = warehouse(spark)
    table = wh.publish_table(seasons.player_seasons_at_grain(raw.games, raw.players, raw.salaries),
                             "mart", "player_seasons_at_grain")
    key_checks = [checks.Check("player_seasons_at_grain", "player_season_id", kind) for kind in ("unique", "not_null")]
    checks.run_checks(key_checks, {"player_seasons_at_grain": table}, wh)
    return table


def team_spending_efficiency_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payroll, home runs and wins of the players each team pays, and payroll for each, by season."""
    raw = load_sources(spark, data_dir)
    player_seasons = seasons.player_seasons_at_grain(raw.games, raw.players, raw.salaries)
    return seasons.team_spending_efficiency(player_seasons, raw.salaries, raw.teams)


def restated_player_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published player-seasons that later game lines reopened, with the figures before and after."""
    return seasons.restated_player_seasons(load_sources(spark, data_dir).games, PUBLISHED_AT, CHECKED_AT)


def pitcher_season_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each roster pitcher's season so far after every day with a game."""
    m = models(spark, data_dir, ordered=False)
    return seasons.pitcher_season_to_date(m.stg_game_stats, m.stg_players)


def season_totals_with_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Season totals kept current over successive watermarks, later corrections replacing what they correct."""
    games = load_sources(spark, data_dir).games
    state = fresh_subdir(spark, "corrected-totals")
    for mark in _marks_until_newest(games):
        table = corrections.refresh_season_totals(spark, games, state, mark)
    return table


def opponent_adjusted_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Season batting average and ERA per player, as they were and adjusted for the opponents faced."""
    return opponents.opponent_adjusted_rates(corrected_game_lines(spark, data_dir))


def season_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best players of each season in eight season totals."""
    raw = load_sources(spark, data_dir)
    return seasons.season_leaders(raw.games, raw.players)


# --- stored summaries -------------------------------------------------------------------

def salary_quantiles_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typical and extreme salaries by position over all seasons, from stored summaries."""
    fact = models(spark, data_dir, ordered=False).fct_player_salaries
    return summaries.salary_quantiles(summaries.store_salary_summaries(fact, warehouse(spark)))


def returning_players_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of players who appear in both of any two seasons, from stored summaries."""
    games = models(spark, data_dir, ordered=False).stg_game_stats
    return summaries.returning_players(summaries.store_season_players(games, warehouse(spark)))


# --- checks -----------------------------------------------------------------------------

def _check_models(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return models(spark, data_dir, ordered=False).as_dict()


def unique_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated values of the five declared unique columns (kept in audit tables)."""
    return checks.unique_key_violations(_check_models(spark, data_dir), warehouse(spark, "audit"))


def not_null_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL counts of the 33 declared not-null columns (failing rows kept in audit tables)."""
    return checks.not_null_violations(_check_models(spark, data_dir), warehouse(spark, "audit"))


def accepted_value_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values outside the six declared value lists (kept in audit tables)."""
    return checks.accepted_value_violations(_check_models(spark, data_dir),
                                            warehouse(spark, "audit"))


def orphan_player_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Player ids in facts and staging with no roster record (kept in audit tables)."""
    return checks.orphan_player_violations(_check_models(spark, data_dir),
                                           warehouse(spark, "audit"))


def expression_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contract lines of the salary fact paid by an unknown team or with a salary
    that is not positive (the boolean expression a caller passes; NULL passes)."""
    fact = models(spark, data_dir, ordered=False).fct_player_salaries
    failing = checks.expression_violations(fact, "team_name IS NOT NULL AND salary > 0")
    return warehouse(spark, "audit").store_failures(failing, "expression_fct_player_salaries")


def impossible_game_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Game lines that break the rules of the game or of innings notation (kept per rule in audit tables)."""
    return audits.impossible_game_lines(models(spark, data_dir).stg_game_stats, warehouse(spark, "audit"))


def probable_player_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each player id missing from the roster, the roster ids one typing error away."""
    m = models(spark, data_dir)
    return audits.probable_player_ids(m.stg_players, m.stg_salaries, m.stg_game_stats)


def mart_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summed metrics of the built fact tables beside those of their raw sources, per year."""
    raw = load_sources(spark, data_dir)
    return audits.mart_reconciliation(raw.salaries, raw.games, fct_player_salaries(spark, data_dir),
                                      player_performance_analysis(spark, data_dir))


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """All 51 declared column checks graded on the built models; failing rows kept in audit tables."""
    from bullpen.plans import build
    return build.quality_report(spark, load_sources(spark, data_dir), warehouse(spark),
                                warehouse(spark, "audit"), AS_OF)


# --- whole-warehouse jobs ---------------------------------------------------------------

# Clock reading the freshness job grades against, so its result is reproducible.
FRESHNESS_NOW = dt.datetime(2025, 9, 1, 0, 0, 0, tzinfo=dt.timezone.utc)


def full_model_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nightly build of all eleven models; row count per model."""
    from bullpen.plans import build
    return build.full_model_build(spark, load_sources(spark, data_dir), warehouse(spark), AS_OF)


def full_build_and_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build every model and grade each model's checks right after it."""
    from bullpen.plans import build
    return build.full_build_and_test(spark, load_sources(spark, data_dir), warehouse(spark),
                                     warehouse(spark, "audit"), AS_OF)


def export_saved_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the seven saved reports as mart tables; row count per report."""
    from bullpen.plans import build
    wh = warehouse(spark)
    facts_ = build.mart_facts(spark, load_sources(spark, data_dir), wh, AS_OF)
    return build.export_saved_queries(facts_, wh)


def source_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Age of each raw source's newest load against the 24 h and 48 h limits."""
    from bullpen.plans import build
    return build.source_freshness(load_sources(spark, data_dir), FRESHNESS_NOW)


# --- incremental refreshes --------------------------------------------------------------

# Watermarks of the successive refresh runs; the table after the last run
# equals the fact over every row loaded up to the last watermark.
REFRESH_WATERMARKS = [
    dt.datetime(2018, 1, 1, tzinfo=dt.timezone.utc),
    dt.datetime(2021, 7, 1, tzinfo=dt.timezone.utc),
    dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc),
]


def _marks_until_newest(feed: DataFrame) -> list[dt.datetime]:
    """The watermarks of successive runs, the last of them the newest load of ``feed``."""
    # As text, the newest load time reads the same whatever the time zone of the machine.
    newest = feed.agg(F.date_format(F.max("loaded_at"), "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx")).first()[0]
    return sorted({*REFRESH_WATERMARKS, *([dt.datetime.fromisoformat(newest)] if newest else [])})


def incremental_player_season_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Season fact kept current over successive watermarks; the final table."""
    from bullpen.plans import incremental
    raw = load_sources(spark, data_dir)
    state = fresh_subdir(spark, "season-fact")
    table = None
    for mark in REFRESH_WATERMARKS:
        table = incremental.refresh_player_seasons(spark, raw, state, mark)
    return table


def incremental_salary_fact_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Salary fact kept current over successive watermarks; the final table."""
    from bullpen.plans import incremental
    raw = load_sources(spark, data_dir)
    state = fresh_subdir(spark, "salary-fact")
    table = None
    for mark in REFRESH_WATERMARKS:
        table = incremental.refresh_salary_fact(spark, raw, state, mark)
    return table


def roster_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each player's roster record with the period in which it was in force.

    The history is brought up to date over successive watermarks and then to the newest load.
    """
    players = load_sources(spark, data_dir).players
    state = fresh_subdir(spark, "roster-history")
    for mark in _marks_until_newest(players):
        table = history.refresh_roster_history(spark, players, state, mark)
    return table


def game_lines_with_roster_in_force(spark: SparkSession, data_dir: str) -> DataFrame:
    """Game lines with the name and position the roster gave each player on the day of the game."""
    raw = load_sources(spark, data_dir)
    return history.game_lines_with_roster_in_force(raw.games, raw.players)


# --- streaming --------------------------------------------------------------------------

def _game_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The game feed as a stream, whether it is one file or a folder of part files."""
    from bullpen.streaming import read_game_stream
    return read_game_stream(spark, f"{data_dir}/raw_game_stats*.parquet")


def streaming_game_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage game lines continuously into a folder; the staged rows once all files are in."""
    from bullpen.streaming import stage_game_lines
    base = fresh_subdir(spark, "game-staging")
    query = stage_game_lines(_game_stream(spark, data_dir), f"{base}/out", f"{base}/checkpoint")
    query.awaitTermination()
    return spark.read.parquet(f"{base}/out")


def streaming_player_season_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running per player-season totals from the game-line stream; the final table."""
    from bullpen.sources.store import VersionedTable
    from bullpen.streaming import player_season_totals
    base = fresh_subdir(spark, "player-season-stream")
    query = player_season_totals(_game_stream(spark, data_dir), f"{base}/table",
                                 f"{base}/checkpoint")
    query.awaitTermination()
    return VersionedTable(spark, f"{base}/table").read()


def streaming_pitcher_season_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running season totals from the game-line stream, read with the roster's pitchers; the final rows."""
    from bullpen.sources.store import VersionedTable
    from bullpen.streaming import pitched_season_totals, pitcher_seasons
    base = fresh_subdir(spark, "pitcher-season-stream")
    pitched_season_totals(_game_stream(spark, data_dir), f"{base}/table", f"{base}/checkpoint").awaitTermination()
    totals = VersionedTable(spark, f"{base}/table").read()
    return pitcher_seasons(totals, models(spark, data_dir, ordered=False).stg_players)


def streaming_paid_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each contract has bought so far, from the contract and game-line streams; the final table."""
    from bullpen.sources.store import VersionedTable
    from bullpen.streaming import paid_seasons, read_feed_stream
    base = fresh_subdir(spark, "paid-seasons-stream")
    contracts = read_feed_stream(spark, f"{data_dir}/raw_salaries*.parquet", "raw_salaries")
    paid_seasons(contracts, _game_stream(spark, data_dir), f"{base}/table", f"{base}/checkpoint").awaitTermination()
    return VersionedTable(spark, f"{base}/table").read()
