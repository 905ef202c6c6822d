"""Clusters against the same algorithm on one machine."""

import numpy as np
from pyspark.sql import functions as F

from pixelframe.llm.vector_clusters import cluster_vectors, largest_value, with_inertia


def plain_clusters(x, order, k, rounds):
    centroids = x[order[:k]].copy()

    def distances():
        return ((x[:, None, :] - centroids[None]) ** 2).sum(2)

    for _ in range(rounds):
        own = distances().argmin(1)
        for j in range(len(centroids)):
            if (own == j).any():
                centroids[j] = x[own == j].sum(0) // (own == j).sum()
    return distances(), centroids


def check(spark, x, k, rounds=4, width=3):
    order = np.random.default_rng(1).permutation(len(x))
    rank = np.argsort(order)
    rows = [(i, int(rank[i]), v.tolist(), "kept") for i, v in enumerate(x)]
    points = spark.createDataFrame(rows, "id long, rank long, vector array<long>, cluster_note string")
    assigned, centroids = cluster_vectors(points.repartition(4), x.shape[1], [F.col("rank")], k,
                                          rounds, width)
    distances, want = plain_clusters(x, order, k, rounds)
    got = with_inertia(assigned).toPandas().sort_values("id")
    assert (got.cluster.to_numpy() == distances.argmin(1)).all()
    assert (got.distance.to_numpy() == distances.min(1)).all()
    assert set(got.inertia) == {distances.min(1).sum()}
    assert got.distance.groupby(got.cluster).sum().eq(
        got.cluster_inertia.groupby(got.cluster).first()).all()
    found = centroids.toPandas().sort_values("cluster")
    assert (np.stack(found.centroid) == want).all()


def test_equals_plain_algorithm(spark):
    x = np.random.default_rng(0).integers(-300, 300, (500, 8))
    check(spark, x, 7)


def test_ties_repeats_and_empty_clusters(spark):
    x = np.random.default_rng(0).integers(0, 2, (60, 4))
    check(spark, x, 12)


def test_large_values_stay_exact(spark):
    top = largest_value(4)
    x = np.random.default_rng(0).integers(-top, top, (40, 4))
    assigned, _ = cluster_vectors(spark.createDataFrame(
        [(i, v.tolist()) for i, v in enumerate(x)], "id long, vector array<long>"), 4,
        [F.col("id")], 3, 0)
    wide = x.astype(object)
    want = [min(sum((a - b) ** 2) for b in wide[:3]) for a in wide]
    assert [r.distance for r in assigned.orderBy("id").collect()] == want


def test_odd_rows(spark):
    rows = [(1, [1, 2]), (1, [1, 2]), (None, [5, 5]), (2, None), (3, []), (4, [1]), (5, [1, None]),
            (6, [2**62, 0])]
    points = spark.createDataFrame(rows, "id long, vector array<long>")
    assigned, centroids = cluster_vectors(points, 2, [F.col("id").isNull(), F.col("id")], 10, 2)
    got = sorted((r.id or 0, r.cluster, r.distance) for r in assigned.collect())
    assert got == [(0, 2, 0), (1, 0, 0), (1, 0, 0)] and centroids.count() == 3
    empty, none = cluster_vectors(points.where("false"), 2, [F.col("id")])
    assert with_inertia(empty).count() == 0 and none.count() == 0
