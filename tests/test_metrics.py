"""Every declared metric against values worked out by hand."""

import datetime as dt
from decimal import Decimal

import pytest
from builders import game, player, raw, salary, team

from bullpen.plans.models import build_models
from bullpen.plans.semantic import METRICS, Facts, single_metric_by_season

# Season totals: in 2022 p1 has 5 hits, 2 home runs, 2 wins and 1 loss; p2 has 2 hits and 1 home run.
# In 2023 p1 pitches 9 innings with 3 earned runs.
GAMES = [
    game("p1", dt.date(2022, 4, 1), ab=4, h=3, r=2, hr=1, rbi=4, sb=1, ip="6.0", er=4, k=7, w=1),
    game("p1", dt.date(2022, 5, 1), ab=4, h=2, r=1, hr=1, rbi=1, ip="3.1", er=2, k=2, w=1, l=1),
    game("p2", dt.date(2022, 5, 1), ab=8, h=2, r=1, hr=1, rbi=2, sb=2, sv=1),
    game("p1", dt.date(2023, 5, 1), ab=2, h=0, ip="9.0", er=3, k=11, l=2),
]
SALARIES = [salary("p1", 2022, 1_000_000), salary("p2", 2022, 500_000), salary("p1", 2023, 3_000_000),
            salary("p2", 2023, None)]
# Per metric: the values of 2022 and 2023.
EXPECTED = {
    "total_salary": (1_500_000, 3_000_000), "average_salary": (750_000, 3_000_000), "max_salary": (1_000_000, 3_000_000),
    "total_salary_millions": (Decimal("1.5"), 3), "average_salary_millions": (0.75, 3), "contract_count": (2, 2),
    "cumulative_salary": (1_500_000, 4_500_000), "total_home_runs": (3, 0), "total_hits": (7, 0), "total_runs": (4, 0),
    "total_rbi": (7, 0), "total_stolen_bases": (3, 0),
    "average_batting_average": (0.5, 0),                    # 5/8 rounds to 1, 2/8 to 0
    "total_wins": (2, 0), "total_losses": (1, 2), "total_saves": (1, 0),
    "total_innings_pitched": (Decimal("9.1"), 9), "total_strikeouts_pitched": (9, 11),
    "average_era": (6, 3),                                  # 6 * 9 / 9.1 rounds to 6; p2 has no innings
    "win_loss_ratio": (2, 0), "cumulative_home_runs": (3, 3),
    "salary_per_home_run": (500_000, None),                 # 1,000,000 / 2 and 500,000 / 1
    "salary_per_win": (500_000, None),
    "salary_per_hit": (225_000, None),                      # 1,000,000 / 5 and 500,000 / 2
}


@pytest.fixture(scope="module")
def facts(spark):
    feeds = raw(spark, [player("p1"), player("p2", position="Catcher")], [team("TEAM1")], SALARIES, GAMES)
    m = build_models(spark, feeds, as_of=dt.date(2024, 1, 1), ordered=False)
    return Facts(m.fct_player_salaries.cache(), m.player_performance_analysis.cache(), m.dim_roster, m.time_spine_daily)


def test_every_metric_has_an_expected_value():
    assert set(EXPECTED) == set(METRICS)


@pytest.mark.parametrize("name", EXPECTED)
def test_metric_by_season(facts, name):
    found = {r["metric_time__year"].year: r[name] for r in single_metric_by_season(facts, name).collect()}
    assert (found[2022], found[2023]) == EXPECTED[name]
