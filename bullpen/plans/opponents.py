"""Season rates of players, adjusted for the strength of the opponents they faced.

Every line's rate is taken as a player's effect plus an opponent's, fitted by weighted
least squares per year.  For given opponents' effects a player's effect is a weighted
mean, so the players drop out of the equations and one small system per year is left, in
the opponents alone.  Its coefficients are sums over player-seasons, made in one pass; the
solution is exact and needs no rounds.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bullpen.operators.aggregates import season_year
from bullpen.sources.sinks import stage_table

RATES = ["batting", "pitching"]


def _facings(lines: DataFrame) -> DataFrame:
    """One row per player and year: for each rate, weight and weighted rate in all and against each opponent."""
    bats = (F.col("at_bats") > 0) & F.col("hits").isNotNull()
    pitches = (F.col("innings_pitched") > 0) & F.col("earned_runs").isNotNull()
    sums = {
        "batting_weight": F.when(bats, F.col("at_bats")), "batting_sum": F.when(bats, F.col("hits")),
        "pitching_weight": F.when(pitches, F.col("innings_pitched")), "pitching_sum": F.when(pitches, 9 * F.col("earned_runs")),
    }
    facing = (lines.where(bats | pitches).groupBy("player_id", season_year(), "opponent_team_id")
              .agg(*[F.coalesce(F.sum(value), F.lit(0)).cast("double").alias(name) for name, value in sums.items()]))
    # An array has at most one entry per opponent of the year, however many games were played.
    return facing.groupBy("player_id", "year").agg(
        *[F.sum(name).alias(name) for name in sums],
        F.collect_list(F.struct("opponent_team_id", *sums)).alias("facings"))


def solve_opponents(links: np.ndarray, weights: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Opponents' effects, whose weighted mean is 0 within each set of linked opponents.

    ``links[a, b]`` is what players share between opponents a and b, ``weights`` the weight
    of each opponent's lines.
    """
    effects, left = np.zeros(len(weights)), set(np.flatnonzero(weights > 0).tolist())
    while left:
        found, edge = set(), [left.pop()]
        while edge:
            at = edge.pop()
            found.add(at)
            further = left.intersection(np.flatnonzero(links[at] > 0).tolist())
            left -= further
            edge += further
        own = np.array(sorted(found))
        share = weights[own]
        # The last term fixes the mean at 0 without changing what the other equations say.
        system = np.diag(share) - links[np.ix_(own, own)] + np.outer(share, share) / share.sum()
        solution = np.linalg.solve(system, right[own])
        effects[own] = solution + np.linalg.solve(system, right[own] - system @ solution)
    return effects


def _solve_year(rows: pd.DataFrame) -> pd.DataFrame:
    """All opponents' effects of one year, from the sums of its player-seasons."""
    opponents, number = np.unique(np.concatenate([rows["one"], rows["other"]]), return_inverse=True)
    one, other = number[:len(rows)], number[len(rows):]
    out = {"year": [rows["year"].iloc[0]]}
    for rate in RATES:
        links = np.zeros((len(opponents), len(opponents)))
        np.add.at(links, (one, other), rows[f"{rate}_link"])
        weights, right = (np.bincount(one, rows[f"{rate}_{part}"], len(opponents)) for part in ("own", "right"))
        out[rate] = [dict(zip(opponents.tolist(), solve_opponents(links, weights, right).tolist(), strict=True))]
    return pd.DataFrame(out)


def opponent_adjusted_rates(lines: DataFrame) -> DataFrame:
    """Batting average and ERA per player and year, as they were and adjusted for the opponents.

    ``lines`` are game lines as last corrected; those without player, opponent or date play no
    part.  Clubs are few and do not grow with the lines, so a year's equations fit one task.
    """
    known = lines.where(F.col("player_id").isNotNull() & F.col("opponent_team_id").isNotNull() & F.col("game_date").isNotNull())
    seasons = stage_table(_facings(known), "facings")

    def per_weight(value: Column, rate: str) -> Column:
        return F.coalesce(F.try_divide(value, F.col(f"{rate}_weight")), F.lit(0.0))

    one = seasons.withColumn("one", F.explode("facings"))
    pairs = one.withColumn("other", F.explode("facings"))
    sums = []
    for rate in RATES:
        weight, total = f"{rate}_weight", f"{rate}_sum"
        same = F.col("one.opponent_team_id") == F.col("other.opponent_team_id")
        own = F.when(same, F.col("one")[weight]).otherwise(0)
        right = F.when(same, F.col("one")[total] - per_weight(F.col("one")[weight] * F.col(total), rate)).otherwise(0)
        link = per_weight(F.col("one")[weight] * F.col("other")[weight], rate)
        sums += [F.sum(value).alias(f"{rate}_{part}") for part, value in (("own", own), ("right", right), ("link", link))]
    equations = pairs.groupBy("year", F.col("one.opponent_team_id").alias("one"), F.col("other.opponent_team_id").alias("other"))
    effects = equations.agg(*sums).groupBy("year").applyInPandas(
        _solve_year, "year int, batting map<string,double>, pitching map<string,double>")

    def adjusted(rate: str) -> Column:
        against = F.aggregate("facings", F.lit(0.0), lambda total, f: total + f[f"{rate}_weight"] * F.col(rate)[f["opponent_team_id"]])
        return F.try_divide(F.col(f"{rate}_sum") - against, F.col(f"{rate}_weight"))

    # One row per calendar year.
    return seasons.join(F.broadcast(effects), "year").select(
        "player_id", "year",
        F.try_divide("batting_sum", "batting_weight").alias("batting_average"), adjusted("batting").alias("adjusted_batting_average"),
        F.try_divide("pitching_sum", "pitching_weight").alias("era"), adjusted("pitching").alias("adjusted_era"))
