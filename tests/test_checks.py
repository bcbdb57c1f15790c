"""Each check finds a defect planted in small made-up feeds; the report has 51 rows."""

import datetime as dt

from builders import game, player, raw, salary, team
from bullpen.plans import checks
from bullpen.plans.models import build_models
from bullpen.sources.sinks import Warehouse


def _planted(spark):
    players = [player("P1"), player("P1"), player("P2", first=None),
               player("P3", position="pitcher"), player("P4", position="Designated Hitter")]
    teams = [team("TEAM1"), team("TEAM2", league="american"), team("TEAM2")]
    salaries = [salary("P1", 2023, 100), salary("X9", 2023, 50), salary("P2", None, None)]
    games = [game("P1", ip="7.0"), game("X9", game_id="G2", ab=3), game(None, game_id="G3")]
    return build_models(spark, raw(spark, players, teams, salaries, games),
                        dt.date(2024, 1, 1), ordered=False).as_dict()


def test_quality_report_has_51_graded_checks(spark):
    report = checks.quality_report(_planted(spark)).collect()
    assert len(report) == 51
    got = {(r["model"], r["column_name"], r["check_type"]): r for r in report}
    assert got[("stg_players", "player_id", "unique")]["failures"] == 1
    assert got[("stg_players", "full_name", "not_null")]["failures"] == 1
    assert got[("stg_players", "position", "accepted_values")]["failures"] == 2
    assert got[("stg_teams", "team_id", "unique")]["failures"] == 1
    assert got[("stg_teams", "league", "accepted_values")]["failures"] == 1
    assert got[("stg_salaries", "player_id", "relationships")]["failures"] == 1
    assert got[("stg_game_stats", "player_id", "not_null")]["failures"] == 1
    assert got[("fct_player_salaries", "player_id", "relationships")]["failures"] == 1
    assert got[("fct_player_salaries", "year", "not_null")]["failures"] == 1
    assert got[("int_pitcher_performance_trends", "quality_start", "accepted_values")]["failures"] == 0
    assert {r["status"] for r in report} == {"pass", "warn"}
    assert all((r["failures"] == 0) == (r["status"] == "pass") for r in report)


def test_violation_listings(spark):
    models = _planted(spark)
    unique = {(r["model"], r["value"]): r["occurrences"]
              for r in checks.unique_key_violations(models).collect()}
    assert unique[("stg_players", "P1")] == 2
    values = {(r["model"], r["column_name"], r["value"]) for r in
              checks.accepted_value_violations(models).collect()}
    assert ("stg_players", "position", "pitcher") in values
    assert ("stg_players", "position_abbreviation", "Designated Hitter") in values
    assert ("stg_teams", "league", "american") in values
    orphans = {(r["model"], r["player_id"]): r["row_count"]
               for r in checks.orphan_player_violations(models).collect()}
    assert orphans[("stg_game_stats", "X9")] == 1 and orphans[("stg_salaries", "X9")] == 1
    nulls = {(r["model"], r["column_name"]): r["null_rows"]
             for r in checks.not_null_violations(models).collect()}
    assert nulls[("stg_players", "full_name")] == 1 and nulls[("stg_salaries", "salary")] == 1
    assert all(v > 0 for v in nulls.values())


def test_expression_check_lets_null_pass(spark):
    models = _planted(spark)
    bad = checks.expression_violations(models["fct_player_salaries"], "salary > 60").collect()
    assert [r["player_id"] for r in bad] == ["X9"]


def test_failures_are_stored_in_audit_tables(spark, scratch):
    models = _planted(spark)
    audit = Warehouse(spark, scratch)
    stored = checks.run_checks(checks.checks_of("stg_players"), models, audit).collect()
    again = checks.run_checks(checks.checks_of("stg_players"), models).collect()
    assert sorted(map(tuple, stored)) == sorted(map(tuple, again))
    assert spark.table("audit.unique_stg_players_player_id").count() == 1


def test_stored_counts_equal_audit_tables_for_all_checks(spark, scratch):
    """Counts taken while writing the audit tables equal what the tables hold,
    and the stored report equals the report computed without storing."""
    models = _planted(spark)
    audit = Warehouse(spark, scratch, default_schema="audit_all")
    stored = {(r["model"], r["column_name"], r["check_type"]): r["failures"]
              for r in checks.run_checks(checks.CHECKS, models, audit).collect()}
    direct = {(r["model"], r["column_name"], r["check_type"]): r["failures"]
              for r in checks.quality_report(models).collect()}
    assert stored == direct
    for check in checks.CHECKS:
        held = spark.table(f"audit.{check.name}").count()
        assert held == stored[(check.model, check.column, check.check_type)], check.name


def test_listings_with_audit_tables_equal_listings_without(spark, scratch):
    models = _planted(spark)
    audit = Warehouse(spark, scratch)
    for listing in (checks.unique_key_violations, checks.not_null_violations,
                    checks.accepted_value_violations, checks.orphan_player_violations):
        kept = sorted(map(tuple, listing(models, audit).collect()), key=str)
        plain = sorted(map(tuple, listing(models).collect()), key=str)
        assert kept == plain, listing.__name__
