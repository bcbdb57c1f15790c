"""Rosters in force, corrected totals, opponents and mistyped ids, on hand-made rows and against plain computation."""

import datetime as dt
import random

import numpy as np
from builders import game, player, raw
from pyspark.sql import functions as F

from bullpen.operators.edits import one_edit_apart
from bullpen.plans.corrections import refresh_season_totals
from bullpen.plans.history import game_lines_with_roster_in_force
from bullpen.plans.opponents import opponent_adjusted_rates
from bullpen.plans.seasons import corrected_season_totals, season_leaders
from bullpen.schemas import RAW_GAME_STATS, RAW_PLAYERS

UTC = dt.timezone.utc


def at(day, hour=8):
    return dt.datetime(2023, 6, day, hour, tzinfo=UTC)


def test_a_line_gets_the_roster_of_its_day(spark):
    day = lambda n: dt.date(2023, 6, n)
    feeds = raw(spark, players=[
        player("p1", "Ann", loaded=at(2, 23)), player("p1", "Bo ", loaded=at(5)), player("p1", "Cy", loaded=at(5, 9)),
        player("p1", "Zed", loaded=at(9)), player("p1", "Al", position=None, loaded=at(9)), player("p2", None, loaded=at(3)),
        player("p2", "Old", loaded=at(1))],
        games=[game("p1", day(n)) for n in (1, 2, 4, 5, 30)] + [game("p1 ", day(30), loaded=at(1)), game("p2", day(4)),
               game("p3", day(4)), game(None, day(4)), game("p1", None)])
    found = game_lines_with_roster_in_force(feeds.games, feeds.players)
    got = sorted(((r.player_id, r.game_date and r.game_date.day, r.full_name, r.position,
                   r.roster_loaded_at and r.roster_loaded_at.astimezone(UTC)) for r in found.collect()), key=str)
    assert got == sorted([
        ("p1", 1, None, None, None), ("p1", 2, "Ann Lee", "Pitcher", at(2, 23)), ("p1", 4, "Ann Lee", "Pitcher", at(2, 23)),
        ("p1", 5, "Cy Lee", "Pitcher", at(5, 9)), ("p1", 30, "Al Lee", None, at(9)), ("p1", 30, "Al Lee", None, at(9)),
        ("p2", 4, None, "Pitcher", at(3)), ("p3", 4, None, None, None), (None, 4, None, None, None), ("p1", None, None, None, None)], key=str)


def test_a_hot_players_lines_spread_over_tasks(spark):
    held = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20KB", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20KB"}
    before = {key: spark.conf.get(key) for key in held}
    players = spark.createDataFrame([player(f"p{i}") for i in range(50)], RAW_PLAYERS)
    # One player has half of all lines.
    lines = spark.range(60_000).select(
        F.when(F.col("id") % 2 == 0, "p0").otherwise(F.concat(F.lit("p"), F.col("id") % 50)).alias("player_id"),
        F.lit(dt.date(2023, 6, 1)).alias("game_date"), F.sha2(F.col("id").cast("string"), 256).alias("game_id"))
    lines = lines.select(*[(F.col(f.name) if f.name in lines.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in RAW_GAME_STATS])
    try:
        for key, value in held.items():
            spark.conf.set(key, value)
        joined = game_lines_with_roster_in_force(lines.repartition(6), players)
        assert joined.where("full_name IS NOT NULL").count() == 60_000
        joined.collect()
        assert "skew" in joined._jdf.queryExecution().executedPlan().toString()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def test_corrected_totals_do_not_depend_on_the_runs(spark, scratch):
    pick = random.Random(4)
    lines = []
    for n in range(120):
        line = dict(date=dt.date(pick.choice([2022, 2023]), 5, pick.randint(1, 28)), game_id=f"G{n % 40}", ab=pick.choice([4, None]))
        for _ in range(pick.choice([1, 1, 2, 3])):  # deliveries of one line
            lines.append(game(f"p{n % 7}", h=pick.choice([0, 1, None]), er=pick.choice([2, None]), loaded=at(pick.randint(1, 20)), **line))
    feed = spark.createDataFrame([*lines, *lines[:9], game(None), game("p1", None)], RAW_GAME_STATS)
    rows = lambda df: sorted(tuple(r) for r in df.collect())
    expected = rows(corrected_season_totals(feed).select("player_id", "year", "total_at_bats", "total_hits", "total_earned_runs"))
    for name, marks in {"once": [20], "twice": [7, 20], "often": [3, 3, 9, 10, 15, 20, 11]}.items():
        for mark in marks:
            table = refresh_season_totals(spark, feed, f"{scratch}/{name}", at(mark, 12))
        assert rows(table.select("player_id", "year", "total_at_bats", "total_hits", "total_earned_runs")) == expected


def test_adjusted_rates_equal_dense_least_squares(spark):
    random_ = np.random.default_rng(5)
    clubs = ["A", "B", "C", "D", "x"]
    games = []
    for n in range(400):
        who = int(random_.integers(12))
        # Players 10 and 11 only meet club x, which nobody else does: a separate set.
        club = "x" if who > 9 else clubs[int(random_.integers(4))]
        row = list(game(f"p{who}", dt.date(2023, 5, 1), f"G{n}", ab=int(random_.integers(0, 6)), h=int(random_.integers(0, 4)),
                        ip=f"{random_.integers(0, 7)}.1" if who % 2 else "0.0", er=int(random_.integers(0, 5))))
        row[3] = club
        games.append(tuple(row))
    games.append(game(None))
    found = {r.player_id: r for r in opponent_adjusted_rates(spark.createDataFrame(games, RAW_GAME_STATS)).collect()}
    for rate, adjusted, weight, value in (("batting_average", "adjusted_batting_average", 4, 5), ("era", "adjusted_era", 12, 13)):
        rows = [(g[1], g[3], float(g[weight]), (9 if rate == "era" else 1) * g[value] / float(g[weight]))
                for g in games if g[1] and g[weight] > 0]
        players = sorted({r[0] for r in rows})
        system, right = np.zeros((len(rows) + 2, len(players) + len(clubs))), np.zeros(len(rows) + 2)
        for i, (who, club, w, y) in enumerate(rows):
            system[i, players.index(who)] = system[i, len(players) + clubs.index(club)] = w**0.5
            right[i] = y * w**0.5
            system[len(rows) + (club == "x"), len(players) + clubs.index(club)] += w  # means of 0 in both sets
        fit = np.linalg.lstsq(system, right, rcond=None)[0]
        for i, who in enumerate(players):
            own = [(w, y) for p, _, w, y in rows if p == who]
            assert abs(found[who][adjusted] - fit[i]) < 1e-8
            assert abs(found[who][rate] - sum(w * y for w, y in own) / sum(w for w, _ in own)) < 1e-12
        assert all(r[adjusted] is None for who, r in found.items() if who not in players)


def test_one_edit_apart_equals_comparing_all_pairs(spark):
    pick = random.Random(9)
    texts = ["".join(pick.choices("ab0é😀", k=pick.randint(0, 5))) for _ in range(160)] + [None]
    left, right = (spark.createDataFrame([(t,) for t in part], f"{name} string") for part, name in ((texts[:80], "a"), (texts[80:], "b")))
    every = left.distinct().crossJoin(right.distinct()).where("levenshtein(a, b) = 1")
    found = one_edit_apart(left, right, "a", "b")
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, every.collect())) and every.count() > 50


def test_tied_leaders_share_a_place(spark):
    feeds = raw(spark, players=[player("p1"), player("p1")], games=[
        game("p1", hr=5), game("p2", hr=5), game("p3", hr=2), game("p4", hr=1), game("p5", hr=0)])
    found = season_leaders(feeds.games, feeds.players, places=3).where("category = 'total_home_runs'").collect()
    assert sorted((r.place, r.player_id, r.full_name, r.value) for r in found) == [
        (1, "p1", "Ann Lee", 5), (1, "p2", None, 5), (3, "p3", None, 2)]
