"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflux.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Each node of `edges` (columns `a`, `b`) with the smallest node it is connected to.

    Alternates two steps until nothing changes: link each node's larger neighbours to its
    smallest one, then its smaller neighbours to the smallest. Trees turn into stars in a
    few rounds, and the number of edges never grows. Returns columns `node` and `root`;
    a root is its own root. Edges from a node to itself or to null are ignored.
    """
    links = edges.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
    links, before = materialize(links.distinct()), None
    while before != (now := links.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first()):
        before = now
        both = links.union(links.select("root", "node")).toDF("node", "near")
        least = both.groupBy("node").agg(F.least(F.min("near"), F.col("node")).alias("root"))
        links = both.where("near > node").join(least, "node").select(F.col("near").alias("node"), "root").distinct()
        least = links.groupBy("node").agg(F.min("root").alias("least"))
        near = links.join(least, "node")
        links = materialize(
            near.where("root <> least").select(F.col("root").alias("node"), F.col("least").alias("root"))
            .union(least.select("node", "least"))
            .distinct()
        )
    return links.union(links.select("root", "root").distinct())
