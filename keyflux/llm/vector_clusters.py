"""K-means on whole-number vectors in which the triangle inequality spares most distances.

Each vector's distances to a few fixed pivots are computed once and stored with it. In every
round the distances from the centroids to the pivots are computed anew. The difference between
a vector's and a centroid's distance to one pivot can't exceed the distance between the two,
so a centroid whose greatest difference lies above the nearest distance found so far is out.
Only the centroids that are left get an exact distance.

Vectors are never shuffled. A round moves one row of sums for each task and centroid.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyflux.session import materialize

PIVOTS = 8
LARGEST = 1 << 27  # greater components could exceed 64 bits in a squared distance of 64 of them
SLACK = 1e-12  # share by which a computed distance may be off


class Clusters(NamedTuple):
    """`members`: key, `cluster` and squared `distance`. `centroids`: `cluster`, `centroid`, `size` and `inertia`."""

    members: DataFrame
    centroids: DataFrame


def scaled(batch: pa.RecordBatch, column: int, scale: int) -> np.ndarray:
    """The vectors of a batch as rows of whole numbers, `floor(scale * x)`."""
    vectors = batch.column(column)
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    found = np.floor(flat * scale)
    if len(found) and np.abs(found).max() > LARGEST:
        raise ValueError(f"components of {LARGEST / scale:.0f} or more have no exact 64-bit distances")
    return found.astype(np.int64).reshape(len(vectors), -1)


def squared(vectors: np.ndarray, point: np.ndarray) -> np.ndarray:
    apart = vectors - point
    return np.einsum("ij,ij->i", apart, apart)


def spread_out(points: np.ndarray, n: int) -> np.ndarray:
    """Up to `n` of the points, each the farthest from those chosen before it."""
    chosen, near = [0], squared(points, points[0])
    while len(chosen) < min(n, len(points)):
        chosen.append(int(near.argmax()))
        near = np.minimum(near, squared(points, points[chosen[-1]]))
    return points[chosen]


def nearest(vectors: np.ndarray, to_pivots: np.ndarray, centroids: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's nearest centroid, the smaller number if two are as near, and their squared distance."""
    own = np.sqrt(np.column_stack([squared(centroids, p) for p in pivots]))
    bound = np.zeros((len(vectors), len(centroids)))
    for vector, centroid in zip(to_pivots.T, own.T):
        np.maximum(bound, np.abs(vector[:, None] - centroid), out=bound)
    bound -= SLACK * (to_pivots.max(axis=1, initial=0)[:, None] + own.max())
    cluster = bound.argmin(axis=1)
    apart = vectors - centroids[cluster]
    distance = np.einsum("ij,ij->i", apart, apart)
    for number, centroid in enumerate(centroids):
        left = np.flatnonzero((bound[:, number] <= np.sqrt(distance)) & (cluster != number))
        found = squared(vectors[left], centroid)
        nearer = (found < distance[left]) | ((found == distance[left]) & (number < cluster[left]))
        cluster[left[nearer]], distance[left[nearer]] = number, found[nearer]
    return cluster, distance


def cluster(
    vectors: DataFrame, k: int, rounds: int, order: Column, key: str = "vec_id", vector: str = "embedding", dimensions: int = 64, scale: int = 1
) -> Clusters:
    """Cluster the vectors around `k` centroids that start as the first vectors by `order`.

    A component x counts as floor(scale * x), and centroids are rounded down to whole numbers, so
    results are exact and don't depend on how rows are dealt to tasks. Each round assigns every
    vector to its nearest centroid and moves centroids to the mean of their vectors; one without
    vectors stays. Then vectors are assigned once more.

    Null vectors, vectors of another length and those with a component that is null or not finite
    are left out. Repeated rows count as often as they occur. With fewer than `k` vectors each is
    a centroid, and without any both results are empty.
    """
    finite = F.forall("vector", lambda x: F.abs(x) < float("inf"))  # false for NaN, null for null
    rows = vectors.select(F.col(key).alias("key"), F.col(vector).alias("vector"), order.alias("place"))
    rows = rows.where((F.size("vector") == dimensions) & F.coalesce(finite, F.lit(False)))
    key_type, session = rows.schema["key"].dataType.simpleString(), vectors.sparkSession
    first = rows.orderBy("place", "key", "vector").limit(k).toArrow().to_batches()
    points = np.concatenate([scaled(b, 1, scale) for b in first]) if first else np.zeros((0, dimensions), np.int64)
    members = f"key {key_type}, cluster int, distance long"
    if not len(points):
        empty = session.createDataFrame([], members).withColumnRenamed("key", key)
        return Clusters(empty, session.createDataFrame([], "cluster int, centroid array<long>, size long, inertia long"))
    pivots = spread_out(points, PIVOTS)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = scaled(batch, 1, scale)
            apart = np.sqrt(np.column_stack([squared(own, p) for p in pivots]))
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(list(apart))], names=["key", "vector", "to_pivots"])

    vector_type = rows.schema["vector"].dataType.simpleString()
    stored = materialize(rows.drop("place").mapInArrow(measure, f"key {key_type}, vector {vector_type}, to_pivots array<double>"))

    def assigned(batch: pa.RecordBatch, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        own = scaled(batch, 1, scale)
        to_pivots = batch.column(2).flatten().to_numpy(zero_copy_only=False).reshape(len(own), -1)
        return own, *nearest(own, to_pivots, centroids, pivots)

    def moved(centroids: np.ndarray) -> np.ndarray:
        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums, sizes = np.zeros_like(centroids), np.zeros(len(centroids), np.int64)
            for batch in batches:
                own, cluster, _ = assigned(batch, centroids)
                sizes += np.bincount(cluster, minlength=len(centroids))
                for number in np.unique(cluster):
                    sums[number] += own[cluster == number].sum(axis=0)
            yield pa.RecordBatch.from_arrays([pa.array(range(len(sums)), pa.int32()), pa.array(sizes), pa.array(list(sums))], names=["cluster", "size", "sums"])

        parts = stored.mapInArrow(add, "cluster int, size long, sums array<long>").where("size > 0")
        whole = [F.sum(F.get("sums", F.lit(i)).cast("decimal(38,0)")) for i in range(dimensions)]
        found = centroids.copy()
        for number, size, *sums in parts.groupBy("cluster").agg(F.sum("size"), *whole).collect():
            found[number] = [int(x) // size for x in sums]
        return found

    centroids = points
    for _ in range(rounds):
        centroids = moved(centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, cluster, distance = assigned(batch, centroids)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(cluster, pa.int32()), pa.array(distance)], names=["key", "cluster", "distance"])

    found = materialize(stored.mapInArrow(assign, members))
    sizes = found.groupBy("cluster").agg(F.count("*").alias("size"), F.sum("distance").alias("inertia"))
    places = session.createDataFrame([(i, c.tolist()) for i, c in enumerate(centroids)], "cluster int, centroid array<long>")
    table = places.join(sizes, "cluster", "left").na.fill(0, ["size", "inertia"])
    return Clusters(found.withColumnRenamed("key", key), table)
