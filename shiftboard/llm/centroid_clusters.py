"""Clusters of embedding vectors around centroids, in whole numbers, so that every run gives the same result.

Vectors are turned into whole numbers once and start from centroids that a hash of their ids picks.
In each round the tasks send only one sum per cluster and component to the driver, so what leaves
them is bounded by the number of centroids.

The nearest centroid is found with the threshold algorithm. For each dimension the centroids are
listed in order of their value there. A vector's search starts at its own value in every list and
walks outward; a centroid that no list has shown yet is at least as far as the summed squared
distances at these frontiers. The search ends when that sum exceeds the best exact distance.

Vectors with another number of components, or with null or non-finite ones, are left out. Components
beyond ``GREATEST`` count as ``GREATEST``, so that a squared distance fits a long; a sum of distances that does
not fit is null. Repeated rows are vectors of their own; rows without a vec_id come last in the choice of first
centroids. With fewer vectors than centroids, every vector starts one. Other columns are not read.
An empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftboard.llm.common import saved
from shiftboard.sources.tables import read_table

COMPONENTS = 64
CENTROIDS = 40
ROUNDS = 5
#: Vectors are rounded down to a multiple of one part in so many.
SCALE = 256
GREATEST = 1 << 27
SEED = "2:"
#: Vectors searched at once; bounds a task's memory.
BLOCK = 2048


def whole_vectors(embeddings: DataFrame, components: int = COMPONENTS, scale: int = SCALE) -> DataFrame:
    """``vec_id`` and ``vector`` (floor of ``scale`` times each component) of every complete vector."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))

    def whole(x):
        return F.floor(F.greatest(F.least(x.cast("double") * scale, F.lit(float(GREATEST))), F.lit(float(-GREATEST)))).cast("int")

    return embeddings.where((F.size("embedding") == components) & finite).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.transform("embedding", whole).alias("vector")
    )


def first_centroids(vectors: DataFrame, count: int = CENTROIDS, seed: str = SEED) -> np.ndarray:
    """The vectors whose ids have the smallest hashes, one per row; at most ``count``."""
    order = F.sha2(F.concat(F.lit(seed), F.col("vec_id").cast("string")), 256).asc_nulls_last()
    rows = vectors.orderBy(order, "vector").limit(count).collect()
    return np.array([row["vector"] for row in rows], dtype=np.int64)


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number and squared distance of the centroid nearest to each vector; of equally near ones, the smallest number."""
    count, dimensions = centroids.shape
    listed = np.argsort(centroids, axis=0, kind="stable")
    # A frontier that has left its list is infinitely far.
    ends = np.full((1, dimensions), np.inf)
    values = np.concatenate((-ends, np.take_along_axis(centroids, listed, axis=0), ends))
    every = np.arange(dimensions)

    above = np.stack([np.searchsorted(values[:, d], vectors[:, d]) for d in every], axis=1)
    below = above - 1
    best = np.full(len(vectors), np.iinfo(np.int64).max)
    label = np.full(len(vectors), count)
    seen = np.zeros((len(vectors), count), dtype=bool)
    open_rows = np.arange(len(vectors))
    while len(open_rows):
        own, up, down = vectors[open_rows], above[open_rows], below[open_rows]
        to_upper, to_lower = values[up, every] - own, own - values[down, every]
        frontier = (np.minimum(to_upper, to_lower) ** 2).sum(axis=1)
        # Sums of floats may be off by a rounding; going on a little longer is always right.
        going = (frontier <= best[open_rows] * (1 + 1e-12)) & ~seen[open_rows].all(axis=1)
        open_rows, up, down = open_rows[going], up[going], down[going]
        upward = (to_upper <= to_lower)[going]
        shown = listed[np.clip(np.where(upward, up, down) - 1, 0, count - 1), every]
        above[open_rows], below[open_rows] = up + upward, down - ~upward

        fresh = np.zeros((len(open_rows), count), dtype=bool)
        np.put_along_axis(fresh, shown, True, axis=1)
        fresh &= ~seen[open_rows]
        seen[open_rows] |= fresh
        for number in np.flatnonzero(fresh.any(axis=0)):
            rows = open_rows[fresh[:, number]]
            distance = ((vectors[rows] - centroids[number]) ** 2).sum(axis=1)
            closer = (distance < best[rows]) | ((distance == best[rows]) & (number < label[rows]))
            best[rows[closer]], label[rows[closer]] = distance[closer], number
    return label, best


def assigned(batches: Iterator[pa.RecordBatch], centroids: np.ndarray) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]]:
    """Ids, vectors, cluster numbers and distances of the batches' rows, in blocks."""
    for batch in batches:
        vectors = batch.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(-1, centroids.shape[1]).astype(np.int64)
        for at in range(0, batch.num_rows, BLOCK):
            block = vectors[at : at + BLOCK]
            yield (batch.column("vec_id").slice(at, BLOCK), block, *nearest(block, centroids))


def moved(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid replaced by its vectors' mean, rounded down; one without vectors stays."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, sizes = np.zeros_like(centroids), np.zeros(len(centroids), dtype=np.int64)
        for _, block, label, _ in assigned(batches, centroids):
            np.add.at(sums, label, block)
            sizes += np.bincount(label, minlength=len(centroids))
        used = np.flatnonzero(sizes)
        yield pa.RecordBatch.from_pydict({"cluster": used, "size": sizes[used], "sums": list(sums[used])})

    parts = vectors.mapInArrow(add, "cluster long, size long, sums array<long>")
    totals = [F.sum(F.get("sums", F.lit(i))) for i in range(centroids.shape[1])]
    centroids = centroids.copy()
    for row in parts.groupBy("cluster").agg(F.sum("size").alias("size"), F.array(*totals).alias("sums")).collect():
        centroids[row["cluster"]] = np.array(row["sums"]) // row["size"]
    return centroids


def clustered(embeddings: DataFrame, count: int = CENTROIDS, rounds: int = ROUNDS, components: int = COMPONENTS) -> DataFrame:
    """``vec_id``, ``cluster`` and squared ``distance`` of every vector, with sums of distances and its centroid's hash."""
    vectors = saved(whole_vectors(embeddings, components), "whole-vectors")
    centroids = first_centroids(vectors, count).reshape(-1, components)
    for _ in range(rounds if len(centroids) else 0):
        centroids = moved(vectors, centroids)

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, _, numbers, distances in assigned(batches, centroids):
            yield pa.RecordBatch.from_arrays([ids, pa.array(numbers, pa.int32()), pa.array(distances)], ["vec_id", "cluster", "distance"])

    labelled = saved(vectors.mapInArrow(label, "vec_id long, cluster int, distance long"), "labelled-vectors")
    sums = labelled.groupBy("cluster").agg(F.try_sum("distance").alias("cluster_inertia"))
    total = labelled.agg(F.try_sum("distance")).first()[0]
    hashes = [
        (number, hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest())
        for number, centroid in enumerate(centroids.tolist())
    ]
    named = labelled.sparkSession.createDataFrame(hashes, "cluster int, centroid_sha256 string")
    return (
        labelled.join(F.broadcast(sums.join(named, "cluster")), "cluster")
        .select("vec_id", "cluster", "distance", "cluster_inertia", F.lit(total).cast("long").alias("inertia"), "centroid_sha256")
    )


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Every complete vector of the ``embeddings`` table with its cluster."""
    return clustered(read_table(spark, folder, "embeddings"))
