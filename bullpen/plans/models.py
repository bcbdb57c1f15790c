"""All eleven models of the warehouse, wired together lazily.

A model is defined the first time it is asked for, so a job that needs one
report does not plan the other models.
"""

from __future__ import annotations

import datetime as dt
import threading
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from bullpen.operators import aggregates as A
from bullpen.plans import intermediate, marts, staging
from bullpen.sources.raw import RawSources
from bullpen.sources.sinks import stage_table

# Model name -> layer, in build order.
MODEL_LAYERS = {
    "stg_players": "staging",
    "stg_teams": "staging",
    "stg_salaries": "staging",
    "stg_game_stats": "staging",
    "int_pitcher_performance_trends": "intermediate",
    "int_player_value_analysis": "intermediate",
    "dim_roster": "mart",
    "fct_player_salaries": "mart",
    "player_performance_analysis": "mart",
    "pitcher_salary_analysis": "mart",
    "time_spine_daily": "mart",
}


class Models:
    """The models over one set of raw feeds; each later model reads the earlier ones.

    With ``share_totals``, for jobs that build several models, the game lines are
    totalled per player and season once, and the models read these totals.
    """

    def __init__(self, spark: SparkSession, raw: RawSources, as_of: dt.date | None = None,
                 ordered: bool = True, share_totals: bool = False):
        self.spark = spark
        self.raw = raw
        self.as_of = as_of
        self.ordered = ordered
        self.share_totals = share_totals
        self._staged: dict[str, DataFrame] = {}
        self._locks: dict[str, threading.Lock] = {}

    @cached_property
    def stg_players(self) -> DataFrame:
        return staging.stg_players(self.raw.players)

    @cached_property
    def stg_teams(self) -> DataFrame:
        return staging.stg_teams(self.raw.teams)

    @cached_property
    def stg_salaries(self) -> DataFrame:
        return staging.stg_salaries(self.raw.salaries)

    @cached_property
    def stg_game_stats(self) -> DataFrame:
        return staging.stg_game_stats(self.raw.games)

    @cached_property
    def int_pitcher_performance_trends(self) -> DataFrame:
        return self._pitching_log(self.ordered)

    def _pitching_log(self, ordered: bool) -> DataFrame:
        return intermediate.int_pitcher_performance_trends(
            self.stg_game_stats, self.stg_players, ordered=ordered, totals=self._totals())

    def _totals(self) -> DataFrame | None:
        """Season totals for all models that need some, made once; None where each makes its own."""
        if not self.share_totals:
            return None
        return self._stage_once("season-totals")(A.all_season_totals(self.stg_game_stats))

    @cached_property
    def int_player_value_analysis(self) -> DataFrame:
        return self._player_value(self.ordered)

    def _player_value(self, ordered: bool) -> DataFrame:
        return intermediate.int_player_value_analysis(
            self.stg_game_stats, self.stg_players, self.stg_salaries, ordered=ordered, totals=self._totals())

    def _stage_once(self, label: str):
        """A stage function that writes its input once per model set under ``label``."""
        def stage(df: DataFrame) -> DataFrame:
            with self._locks.setdefault(label, threading.Lock()):
                if label not in self._staged:
                    self._staged[label] = stage_table(df, label)
                return self._staged[label]
        return stage

    def live(self, name: str) -> DataFrame:
        """A model to publish as a view: it reads the feeds whenever it is queried, never staged rows."""
        if name == "int_player_value_analysis":
            return intermediate.int_player_value_analysis(
                self.stg_game_stats, self.stg_players, self.stg_salaries, ordered=self.ordered)
        if name == "int_pitcher_performance_trends":
            return intermediate.int_pitcher_performance_trends(
                self.stg_game_stats, self.stg_players, ordered=self.ordered)
        return self.get(name)

    def unsorted(self, name: str) -> DataFrame:
        """A model without its final sort, for jobs whose result does not depend on row order."""
        if name == "int_pitcher_performance_trends":
            return self._pitching_log(False)
        if name == "int_player_value_analysis":
            return self._player_value(False)
        if name == "pitcher_salary_analysis":
            return self._pitcher_salaries(False)
        return self.get(name)

    @cached_property
    def dim_roster(self) -> DataFrame:
        return marts.dim_roster(self.stg_players, self.stg_teams, as_of=self.as_of)

    @cached_property
    def fct_player_salaries(self) -> DataFrame:
        return marts.fct_player_salaries(self.stg_salaries, self.stg_players, self.stg_teams)

    @cached_property
    def player_performance_analysis(self) -> DataFrame:
        totals = self._totals()
        if totals is not None:
            return marts.season_fact(A.with_season_rates(totals), self.stg_players, self.stg_salaries)
        return marts.player_performance_analysis(
            self.stg_game_stats, self.stg_players, self.stg_salaries)

    @cached_property
    def pitcher_salary_analysis(self) -> DataFrame:
        return self._pitcher_salaries(self.ordered)

    def _pitcher_salaries(self, ordered: bool) -> DataFrame:
        return marts.pitcher_salary_analysis(self.fct_player_salaries, ordered=ordered,
                                             stage=self._stage_once("pitcher-contracts"))

    @cached_property
    def time_spine_daily(self) -> DataFrame:
        return marts.time_spine_daily(self.spark, self.as_of)

    def get(self, name: str) -> DataFrame:
        if name not in MODEL_LAYERS:
            raise KeyError(name)
        return getattr(self, name)

    def as_dict(self) -> "LazyModels":
        return LazyModels(self)


class LazyModels(dict):
    """Name -> model mapping that defines each model on first lookup."""

    def __init__(self, models: Models):
        super().__init__()
        self._models = models

    def __missing__(self, name: str) -> DataFrame:
        df = self._models.get(name)
        self[name] = df
        return df

    def keys(self):
        return MODEL_LAYERS.keys()

    def items(self):
        return [(n, self[n]) for n in MODEL_LAYERS]


def build_models(spark: SparkSession, raw: RawSources, as_of: dt.date | None = None,
                 ordered: bool = True, share_totals: bool = False) -> Models:
    """Define every model over ``raw`` lazily (nothing runs until an action)."""
    return Models(spark, raw, as_of=as_of, ordered=ordered, share_totals=share_totals)
