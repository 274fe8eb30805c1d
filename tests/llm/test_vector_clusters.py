import numpy as np
import pytest
from pyspark.sql import functions as F

from keyflux.llm import vector_clusters


def by_hand(rows, k, rounds, scale):
    """Plain k-means: every distance of every vector, in whole numbers."""
    points = [[int(np.floor(scale * x)) for x in v] for _, v in sorted(rows)]
    centroids = [list(p) for p in points[:k]]

    def nearest(p):
        return min((sum((a - b) ** 2 for a, b in zip(p, c)), i) for i, c in enumerate(centroids))

    for _ in range(rounds):
        found = [nearest(p)[1] for p in points]
        for i in range(len(centroids)):
            own = [p for p, c in zip(points, found) if c == i]
            if own:
                centroids[i] = [sum(x) // len(own) for x in zip(*own)]
    return sorted((key, *nearest(p)[::-1]) for (key, _), p in zip(sorted(rows), points)), centroids


@pytest.mark.parametrize("scale, spread", [(1, 3), (8, 1), (64, 1000)])
def test_equals_plain_k_means(spark, scale, spread):
    # Few different values with scale 1, so that distances tie often.
    draw = np.random.default_rng(scale)
    rows = [(i, [float(x) for x in draw.integers(-spread, spread + 1, 5) / (1 if scale == 1 else 3)]) for i in range(300)]
    rows += [(1000 + i, rows[7][1]) for i in range(100)]
    odd = [(2000, None), (2001, [1.0]), (2002, [1.0, None, 0.0, 0.0, 0.0]), (2003, [float("nan")] * 5), (2004, [float("-inf")] * 5), (2005, [])]
    table = spark.createDataFrame([(*r, 0, 0) for r in rows + odd], "vec_id long, embedding array<double>, cluster int, key int").repartition(5)
    members, centroids = vector_clusters.cluster(table, 6, 3, F.col("vec_id"), dimensions=5, scale=scale)
    expected, places = by_hand(rows, 6, 3, scale)
    assert sorted(map(tuple, members.collect())) == expected
    found = {r["cluster"]: r for r in centroids.collect()}
    assert [found[i]["centroid"] for i in range(6)] == places
    for i in range(6):
        own = [d for _, c, d in expected if c == i]
        assert (found[i]["size"], found[i]["inertia"]) == (len(own), sum(own))


def test_few_and_no_vectors(spark):
    table = spark.createDataFrame([(i, [float(i), 0.0]) for i in (1, 1, 5)], "vec_id int, embedding array<float>")
    members, centroids = vector_clusters.cluster(table, 8, 2, F.col("vec_id"), dimensions=2)
    assert sorted(map(tuple, members.collect())) == [(1, 0, 0), (1, 0, 0), (5, 2, 0)]
    assert centroids.where("size = 0").count() == 1
    none = vector_clusters.cluster(table.limit(0), 8, 2, F.col("vec_id"), dimensions=2)
    assert none.members.count() == none.centroids.count() == 0


def test_components_too_large_for_exact_distances_are_refused(spark):
    table = spark.createDataFrame([(1, [1e30, 0.0])], "vec_id int, embedding array<double>")
    with pytest.raises(ValueError, match="exact"):
        vector_clusters.cluster(table, 1, 1, F.col("vec_id"), dimensions=2)
