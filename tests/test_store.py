"""The versioned table store: merges by key rewrite only the touched seasons."""

from pyspark.sql import types as T

from bullpen.sources.store import VersionedTable, bucket_of

SCHEMA = T.StructType([
    T.StructField("player_id", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("total", T.LongType()),
])


def _rows(df):
    return sorted((tuple(r) for r in df.select("player_id", "year", "total").collect()),
                  key=lambda r: (r[0] or "", r[1] if r[1] is not None else -1))


def test_merge_rewrites_only_touched_seasons(spark, scratch):
    table = VersionedTable(spark, f"{scratch}/t")
    first = spark.createDataFrame(
        [("p1", 2021, 1), ("p2", 2021, 2), ("p1", 2022, 3), ("p3", None, 4)], SCHEMA)
    table.merge(first, ["player_id", "year"], "year", "0")
    before = {bucket_of(f): f for f in table.latest()["folders"]}
    assert set(before) == {"2021", "2022", "none"}

    update = spark.createDataFrame([("p1", 2022, 30), ("p4", 2022, 5)], SCHEMA)
    merged = table.merge(update, ["player_id", "year"], "year", "1")
    after = {bucket_of(f): f for f in table.latest()["folders"]}
    assert after["2021"] == before["2021"]
    assert after["none"] == before["none"]
    assert after["2022"] != before["2022"]
    assert _rows(merged) == [("p1", 2021, 1), ("p1", 2022, 30), ("p2", 2021, 2),
                             ("p3", None, 4), ("p4", 2022, 5)]


def test_merge_on_null_season_and_repeated_keys(spark, scratch):
    table = VersionedTable(spark, f"{scratch}/t")
    table.merge(spark.createDataFrame([("p1", None, 1), ("p1", 2020, 2)], SCHEMA),
                ["player_id", "year"], "year", "0")
    # Two fresh rows with one key both replace the old row of that key.
    fresh = spark.createDataFrame([("p1", None, 7), ("p1", None, 8)], SCHEMA)
    merged = table.merge(fresh, ["player_id", "year"], "year", "1")
    expected = [("p1", None, 7), ("p1", None, 8), ("p1", 2020, 2)]
    assert sorted(_rows(merged), key=str) == sorted(expected, key=str)


def test_empty_merge_keeps_a_typed_table(spark, scratch):
    table = VersionedTable(spark, f"{scratch}/t")
    empty = spark.createDataFrame([], SCHEMA)
    result = table.merge(empty, ["player_id", "year"], "year", "0")
    assert result.count() == 0
    assert [f.name for f in result.schema.fields] == ["player_id", "year", "total"]
    again = table.merge(spark.createDataFrame([("p1", 2020, 1)], SCHEMA),
                        ["player_id", "year"], "year", "1")
    assert _rows(again) == [("p1", 2020, 1)]


def test_republishing_a_table_swaps_its_version(spark, scratch):
    from bullpen.sources.sinks import Warehouse
    wh = Warehouse(spark, f"{scratch}/wh", default_schema="swap_case")
    old = wh.publish_table(spark.range(3), None, "t")
    new = wh.publish_table(spark.range(5), None, "t")
    assert spark.table("swap_case.t").count() == 5
    # A reader of the earlier version keeps reading it; nothing was overwritten.
    assert old.count() == 3 and new.count() == 5
    wh.publish_table(spark.range(2).selectExpr("id", "id * 2 AS twice"), None, "t")
    assert spark.table("swap_case.t").columns == ["id", "twice"]
    assert spark.table("swap_case.t").count() == 2


def test_a_handle_reads_the_commit_log_once(spark, scratch, monkeypatch):
    rows = spark.createDataFrame([("p1", 2020, 1)], SCHEMA)
    VersionedTable(spark, f"{scratch}/t").merge(rows, ["player_id", "year"], "year", "0")
    reads = []
    read_log = VersionedTable._read_log
    monkeypatch.setattr(VersionedTable, "_read_log", lambda table: reads.append(1) or read_log(table))
    table = VersionedTable(spark, f"{scratch}/t")
    for n in (1, 2, 3):
        table.merge(rows, ["player_id", "year"], "year", str(n))
    assert len(reads) == 1
    assert VersionedTable(spark, f"{scratch}/t").latest()["version"] == 3
