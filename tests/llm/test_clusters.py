"""Clusters against plain k-means with Python's whole numbers."""

import hashlib
import math
import random

from dayloom.llm.clusters import clustered

SCHEMA = "vec_id long, embedding array<float>, cluster string"


def plain(rows, k, rounds, dimensions, scale):
    """(id, cluster, distance, cluster's inertia, inertia, centroid's digest) of every usable vector."""
    usable = [(i, v) for i, v, _ in rows if v and len(v) == dimensions and all(x is not None and math.isfinite(x) for x in v)]
    points = [(i, [math.floor(scale * x) for x in v]) for i, v in usable]
    ranked = sorted(points, key=lambda p: (hashlib.sha256(f"1:{p[0]}".encode()).hexdigest(), p[1]))
    centroids = [v for _, v in ranked[:k]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centroids))

    for _ in range(rounds):
        groups = {}
        for _, v in points:
            groups.setdefault(nearest(v)[1], []).append(v)
        for n, group in groups.items():
            centroids[n] = [sum(column) // len(group) for column in zip(*group)]
    found = [(i, *nearest(v)[::-1]) for i, v in points]
    total = sum(f[2] for f in found)
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return sorted((*f, sum(g[2] for g in found if g[1] == f[1]), total, digests[f[1]]) for f in found)


def check(spark, rows, k, dimensions, scale=64):
    vectors = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = clustered(vectors, k=k, rounds=3, dimensions=dimensions, scale=scale)
    assert sorted(map(tuple, found.collect())) == plain(rows, k, 3, dimensions, scale)


def test_vectors_with_ties_repeats_and_unusable_ones(spark):
    rng = random.Random(5)
    grid = [-1.5, -0.25, 0.0, 0.125, 0.5, 3.0]
    rows = [(i, [rng.choice(grid) for _ in range(5)], "x") for i in range(400)]
    rows += [(i, rows[7][1], None) for i in range(400, 460)]
    rows += [(3, rows[3][1], "x"), (500, None, "x"), (501, [], "x"), (502, [1.0] * 4, "x"), (503, [1.0, None, 1.0, 1.0, 1.0], "x")]
    rows += [(504, [math.nan] * 5, "x"), (505, [math.inf] + [0.0] * 4, "x")]
    check(spark, rows, k=7, dimensions=5)


def test_fewer_vectors_than_clusters_and_large_numbers(spark):
    check(spark, [(1, [1e5, -1e5], "x"), (2, [0.0, 0.0], "x")], k=16, dimensions=2)
    too_large = spark.createDataFrame([(1, [1e30, 0.0], "x")], SCHEMA)
    assert clustered(too_large, k=2, rounds=3, dimensions=2, scale=64).count() == 0


def test_empty_table(spark):
    assert clustered(spark.createDataFrame([], SCHEMA), k=2, rounds=3, dimensions=2, scale=64).count() == 0
