"""Clusters against a search through all centroids, on vectors made here."""

import hashlib
import math

import numpy as np

from shiftboard.llm import centroid_clusters

SCHEMA = "vec_id long, embedding array<float>, cluster string, distance long"


def expected_clusters(rows, count, rounds):
    vectors = {
        i: [math.floor(256 * float(np.float32(x))) for x in v]
        for i, v in rows
        if v is not None and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)
    }
    order = sorted(vectors, key=lambda i: hashlib.sha256(f"2:{i}".encode()).hexdigest())
    centroids = [vectors[i] for i in order[:count]]

    def near(vector):
        return min((sum((a - b) ** 2 for a, b in zip(vector, c)), n) for n, c in enumerate(centroids))

    for _ in range(rounds):
        members = {}
        for vector in vectors.values():
            members.setdefault(near(vector)[1], []).append(vector)
        for n, group in members.items():
            centroids[n] = [sum(column) // len(group) for column in zip(*group)]
    found = {i: near(vector) for i, vector in vectors.items()}
    inertia = {n: sum(d for d, m in found.values() if m == n) for _, n in found.values()}
    names = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return {i: (n, d, inertia[n], sum(inertia.values()), names[n]) for i, (d, n) in found.items()}


def made_vectors():
    rng = np.random.default_rng(5)
    middles = rng.normal(size=(6, 64))
    rows = [(i, (middles[i % 6] + rng.normal(size=64) / 3).tolist()) for i in range(300)]
    rows += [(1000 + i, rows[7][1]) for i in range(100)]  # equal vectors, some of them first centroids
    odd = rows[0][1]
    return rows + [(2000, None), (2001, []), (2002, odd[:63]), (2003, odd + [0.0]), (2004, [None, *odd[1:]]),
                   (2005, [math.nan, *odd[1:]]), (2006, [-math.inf, *odd[1:]]), (2007, [0.0] * 64), (2008, [900.0, *odd[1:]])]


def test_clusters_equal_a_full_search(spark, scratch):
    rows = made_vectors()
    table = spark.createDataFrame([(i, v, "x", 1) for i, v in rows], SCHEMA)
    table.repartition(3).write.parquet(f"{scratch}/embeddings.parquet")
    found = {r.vec_id: tuple(r)[1:] for r in centroid_clusters.embedding_clusters(spark, scratch).collect()}
    assert found == expected_clusters(rows, 40, 5)


def test_nearest_prefers_the_smaller_number():
    rng = np.random.default_rng(1)
    vectors, centroids = rng.integers(-3, 3, (2000, 4)), rng.integers(-3, 3, (30, 4))
    distances = ((vectors[:, None] - centroids) ** 2).sum(axis=2)
    label, best = centroid_clusters.nearest(vectors, centroids)
    assert (label == distances.argmin(axis=1)).all() and (best == distances.min(axis=1)).all()


def test_odd_rows(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    assert centroid_clusters.clustered(nothing).count() == 0
    huge = [3e38] * 64
    few = spark.createDataFrame([(None, huge, None, None), (None, huge, None, None), (1, [-3e38] * 64, None, None)], SCHEMA)
    assert [r.distance for r in centroid_clusters.clustered(few).collect()] == [0, 0, 0]
