"""Resharding, mixing, nearest neighbours and web captures on small made-up tables."""

import hashlib
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from bullpen.llm.mixing import mix_sources, pfair_period
from bullpen.llm.nearest import nearest_neighbours
from bullpen.llm.resharding import min_cost_flow, reshard
from bullpen.llm.warc import assemble_captures, read_records, write_captures


def test_flow_moves_only_the_surplus():
    flow = min_cost_flow([90, 10, 20], [30, 30, 30, 30])
    assert [sum(row) for row in flow] == [90, 10, 20]
    assert all(sum(column) <= 30 for column in zip(*flow, strict=True))
    assert sum(size for i, row in enumerate(flow) for j, size in enumerate(row) if i != j) == 60


def test_reshard_keeps_rows_and_balances(spark, scratch):
    rows = [(i % 290, "t" * (i % 50), i % 2) for i in range(300)] + [(None, None, 0)]
    frame = spark.createDataFrame(rows, "id long, text string, slot long")
    size = F.coalesce(F.length("text"), F.lit(0)).cast("long") + 1
    found = reshard(frame, f"{scratch}/a", F.pmod(F.coalesce("id", F.lit(0)), F.lit(2)), 4, size, ["id", "text"]).collect()
    assert Counter((r.id, r.text) for r in found) == Counter(r[:2] for r in rows)
    for shard in range(4):
        own = sorted(r.slot for r in found if r.shard == shard)
        assert own == list(range(len(own)))
    sizes = Counter()
    for r in found:
        sizes[r.shard] += len(r.text or "") + 1
    assert max(sizes.values()) - min(sizes.values()) <= 100
    assert reshard(frame.limit(0), f"{scratch}/b", F.lit(0), 4, size, ["id"]).count() == 0


def test_every_source_stays_within_one_block_of_its_share():
    slots = {0: 700, 1: 100, 2: 100, 3: 93, 4: 7}
    places = pfair_period(slots)
    for source, own in places.items():
        for n, place in enumerate(own):
            assert n * 1000 // slots[source] <= place < -(-(n + 1) * 1000 // slots[source])
    assert sorted(p for own in places.values() for p in own) == list(range(1000))


def test_mixing_keeps_every_row(spark):
    rows = [(i, "big") for i in range(300)] + [(1000 + i, None) for i in range(40)] + [(2000, "one")] * 3
    found = mix_sources(spark.createDataFrame(rows, "id long, source string"), ["id"],
                        weights={"big": 1.0, None: 1.0}, block_rows=4, buckets=8).orderBy("mix_slot", "mix_row").collect()
    assert Counter((r.id, r.source) for r in found) == Counter(rows)
    assert Counter(r.source for r in found[:80]) == {"big": 40, None: 40}
    assert [r.source for r in found[-3:]] == ["one"] * 3
    assert mix_sources(spark.createDataFrame([], "id long, source string"), ["id"]).count() == 0


def test_mixing_keeps_exact_weights_over_many_periods(spark):
    weights = {"a": 1.0, "b": 1.0, "c": 1.0, "rare": 0.03}
    rows = [(i, source) for source in weights for i in range(200)]
    found = mix_sources(spark.createDataFrame(rows, "id long, source string"), ["id"], weights=weights, block_rows=1, period=16)
    seen = Counter()
    for n, row in enumerate(found.orderBy("mix_slot").collect()[:600], 1):
        seen[row.source] += 1
        assert row.mix_slot == n - 1
        assert all(abs(seen[s] - n * w / 3.03) < 1 for s, w in weights.items())


def test_nearest_equal_brute_force(spark):
    vectors = np.random.default_rng(2).normal(size=(300, 16)).astype(np.float32)
    vectors[7] = vectors[3]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(5, vectors[5].tolist())]
    rows += [(900, None), (901, [0.0] * 16), (902, [None] + [1.0] * 15), (903, [float("nan")] * 16), (904, [1.0])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = nearest_neighbours(frame, F.col("vec_id") % 20 == 0, 6, query_block=8, candidate_block=64).collect()
    exact = vectors.astype(float)
    for query in range(0, 300, 20):
        distance = np.sqrt(((exact - exact[query]) ** 2).sum(axis=1))
        distance[query] = np.inf
        expected = np.lexsort((np.arange(300), distance))[:6]
        own = sorted((r.rank, r.vec_id, r.score) for r in found if r.query_id == query)
        assert [v for _, v, _ in own] == expected.tolist()
        assert np.allclose([s for *_, s in own], distance[expected], rtol=1e-12)
    assert nearest_neighbours(frame.limit(0), F.lit(True), 6).count() == 0


def test_captures_round_trip(spark, scratch):
    long = "<p>ü</p>" * 30
    pages = [(1, "http://a.example/x?q=1", long), (2, "bad url\r\nWARC-Type: x", long), (3, None, None), (4, "http://[b", "short"),
             (5, "http://c.example", "short")]
    write_captures(spark.createDataFrame(pages, "page_id long, url string, html string"), f"{scratch}/warc")
    rows = {int(r.metadata[0].fields["page-id"]): r for r in assemble_captures(read_records(spark, f"{scratch}/warc")).collect()}
    assert sorted(rows) == [1, 2, 3, 4, 5]
    assert [rows[i].record_type for i in rows if i != 2] == ["response"] * 4
    assert rows[2].record_type == "revisit" and rows[2].refers_to == rows[1].record_id
    for page_id, url, html in pages:
        row = rows[page_id]
        assert row.payload_digest == hashlib.sha256((html or "").encode()).hexdigest()
        assert page_id == 2 or bytes(row.payload) == (html or "").encode()
        assert row.request is not None and (row.target_uri is None) == (url is None)
    write_captures(spark.createDataFrame([], "page_id long, url string, html string"), f"{scratch}/none")
    assert read_records(spark, f"{scratch}/none").count() == 0
