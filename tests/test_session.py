"""The shared working folder and the size-checked broadcast."""

import pytest

from bullpen.operators.joins import bounded_broadcast
from bullpen.session import shared_dir


class _Conf:
    def get(self, key, default=None):
        return default


class _Context:
    master = "spark://cluster:7077"   # made up for the test: a cluster master


class _ClusterSession:
    conf = _Conf()
    sparkContext = _Context()


def test_cluster_session_without_shared_folder_is_refused():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_dir(_ClusterSession())


def test_local_session_keeps_its_shared_folder(spark):
    assert shared_dir(spark) == spark.conf.get("spark.checkpoint.dir").rstrip("/")


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_broadcast_only_within_the_row_limit(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        big = spark.range(1000)
        small_side = spark.range(10)
        within = big.join(bounded_broadcast(small_side, max_rows=10), "id")
        beyond = big.join(bounded_broadcast(small_side, max_rows=9), "id")
        assert "BroadcastHashJoin" in _plan(within)
        assert "BroadcastHashJoin" not in _plan(beyond)
        assert within.count() == beyond.count() == 10
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
