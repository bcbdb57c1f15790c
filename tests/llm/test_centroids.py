"""Clustering of small made-up vectors against a plain computation."""

import numpy as np
from pyspark.sql import functions as F

from bullpen.llm.centroids import approximate, cluster_vectors, distance_intervals


def plain(vectors, first, rounds):
    at = vectors[first].copy()
    for n in range(rounds + 1):
        distance = ((vectors[:, None] - at) ** 2).sum(axis=2)
        nearest = distance.argmin(axis=1)
        if n < rounds:
            for k in set(nearest.tolist()):
                at[k] = vectors[nearest == k].sum(axis=0) // (nearest == k).sum()
    return nearest, distance.min(axis=1), at


def test_intervals_hold_the_distances():
    random = np.random.default_rng(1)
    vectors = random.integers(-90, 200, (500, 7))
    vectors[:, 3] = 5
    centroids = random.integers(-200, 300, (9, 7))
    low, high = distance_intervals(*approximate(vectors), centroids)
    exact = ((vectors[:, None] - centroids) ** 2).sum(axis=2)
    assert (low <= exact).all() and (exact <= high).all() and (high - low).mean() < exact.mean() / 10


def test_clusters_equal_plain_computation(spark, scratch):
    random = np.random.default_rng(3)
    values = np.round(random.normal(size=(400, 5)) * 2, 3)
    values[50:60] = values[0]  # equal vectors under different ids
    rows = [(i, v.tolist(), "x") for i, v in enumerate(values)]
    odd = [(900, None, ""), (901, [1.0], ""), (902, [None] + [1.0] * 4, ""), (903, [float("nan")] * 5, ""),
           (904, [float("inf")] * 5, ""), (905, [1e300] * 5, "")]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, cluster string").repartition(3)
    found, at = cluster_vectors(frame, f"{scratch}/a", lambda i: i % 7, centroids=6, length=5, block_rows=100)
    whole = np.floor(values * 64).astype(np.int64)
    nearest, distance, centroids = plain(whole, sorted(range(400), key=lambda i: (i % 7, i))[:6], 3)
    assert (at == centroids).all()
    assert {r.id: (r.cluster, r.distance) for r in found.collect()} == dict(
        enumerate(zip(nearest.tolist(), distance.tolist(), strict=True)))


def test_few_repeated_and_unnamed_vectors(spark, scratch):
    frame = spark.createDataFrame([(1, [0.0, 1.0]), (1, [0.0, 1.0]), (None, [5.0, 1.0])], "vec_id long, embedding array<float>")
    found, at = cluster_vectors(frame, f"{scratch}/b", F.negate, length=2, rounds=1)
    assert len(at) == 2 and sorted(r.id or 0 for r in found.collect()) == [0, 1, 1]
    assert cluster_vectors(frame.limit(0), f"{scratch}/c", F.negate, length=2)[0].count() == 0
