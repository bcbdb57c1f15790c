"""Plan properties: no Python evaluation, no Cartesian product, pushed-down
filters and pruned columns, and results that do not depend on partitioning."""

import pytest

import bullpen.queries as Q
from bullpen.plans.semantic import Facts, single_metric_by_season
from frames import compare


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["int_pitcher_performance_trends", "int_player_value_analysis",
                                  "player_performance_analysis", "pitcher_cost_efficiency",
                                  "salary_efficiency_by_season", "metric_cumulative_salary",
                                  "cumulative_salary_by_league"])
def test_no_python_or_cartesian_nodes(spark, data_root, name):
    plan = _plan(getattr(Q, name)(spark, f"{data_root}/sf0.001"))
    for node in ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "PythonUDF"]:
        assert node not in plan


def test_filters_and_columns_reach_the_scan(spark, data_root):
    m = Q.models(spark, f"{data_root}/sf0.001", ordered=False)
    plan = _plan(m.int_pitcher_performance_trends)
    scans = [line for line in plan.splitlines() if "raw_game_stats" in line]
    assert scans
    assert all("GreaterThan(innings_pitched,0.0)" in line for line in scans)
    assert all("at_bats" not in line.split("ReadSchema:")[-1] for line in scans)


def test_results_do_not_depend_on_partition_count(spark, data_root):
    data = f"{data_root}/sf0.01"
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        a = Q.int_player_value_analysis(spark, data)
        rows_a = [tuple(r) for r in a.collect()]
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        b = Q.int_player_value_analysis(spark, data)
        rows_b = [tuple(r) for r in b.collect()]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert compare(a.columns, rows_a, b.columns, rows_b) == []


def test_report_totals_equal_fact_totals(spark, data_root):
    data = f"{data_root}/sf0.01"
    f = Q.facts(spark, data)
    total = f.salary_fact.agg({"salary_millions": "sum"}).first()[0]
    by_position = Q.salary_by_position_and_season(spark, data).agg(
        {"total_salary_millions": "sum"}).first()[0]
    assert float(total) == float(by_position)


def test_few_valued_join_keys_are_broadcast_not_shuffled(spark, data_root):
    """With Spark's size-based broadcast turned off, as for inputs of any size,
    the joins on the season key still broadcast the per-season side (by the
    checked hint) instead of shuffling the large side on a few-valued key."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        m = Q.models(spark, f"{data_root}/sf0.001", ordered=False)
        for name, keys in [("int_player_value_analysis", "[year#"),
                           ("pitcher_salary_analysis", "[year#")]:
            plan = _plan(m.unsorted(name))
            joins = [line for line in plan.splitlines() if "Join" in line and keys in line]
            assert joins and all("BroadcastHashJoin" in line for line in joins), plan
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_value_analysis_reads_the_game_lines_once(spark, data_root):
    """The season rows feed the comparison and the averages; both use one scan and one total of the lines."""
    value = Q.int_player_value_analysis(spark, f"{data_root}/sf0.001")
    value.collect()
    final = _plan(value).split("Initial Plan")[0]
    scans = [line for line in final.splitlines() if "FileScan" in line and "at_bats" in line]
    assert len(scans) == 1 and "Reused" in final, final


def test_a_metric_defines_only_the_fact_it_reads(spark, data_root):
    def never():
        raise AssertionError("the season fact is not needed")
    m = Q.models(spark, f"{data_root}/sf0.001", ordered=False)
    found = single_metric_by_season(Facts(lambda: m.fct_player_salaries, never, never), "total_salary")
    assert found.count() > 0


def test_relationship_check_does_not_shuffle_game_lines(spark, data_root):
    from bullpen.plans import checks
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        models = Q.models(spark, f"{data_root}/sf0.001", ordered=False).as_dict()
        check = next(c for c in checks.CHECKS
                     if c.model == "stg_game_stats" and c.check_type == "relationships")
        plan = _plan(checks.failing_rows(check, models, checks.known_parents([check], models)))
        assert "BroadcastHashJoin" in plan and "LeftAnti" in plan
        assert "SortMergeJoin" not in plan
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_a_build_totals_the_game_lines_once(spark, data_root):
    from bullpen.plans.models import build_models
    from bullpen.sources.raw import load_sources
    data = f"{data_root}/odd"
    shared = build_models(spark, load_sources(spark, data), ordered=False, share_totals=True)
    alone = build_models(spark, load_sources(spark, data), ordered=False)
    for name in ["int_pitcher_performance_trends", "int_player_value_analysis", "player_performance_analysis"]:
        a, b = shared.get(name), alone.get(name)
        # The pitching log still reads its lines, but totals none.
        assert _plan(a).count("raw_game_stats") <= (name == "int_pitcher_performance_trends")
        assert compare(a.columns, [tuple(r) for r in a.collect()], b.columns, [tuple(r) for r in b.collect()]) == []
        assert "season-totals" not in _plan(shared.live(name)) or name == "player_performance_analysis"
