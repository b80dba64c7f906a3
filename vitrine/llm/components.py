"""Connected components of a graph that is a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.session import stored


def components(edges: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``edges`` (``a, b``) that isn't the smallest of its component.

    Each round ties every node's neighbours to the smallest one it can see, first the larger neighbours, then the
    smaller ones, until each node hangs on its root. Rounds grow with the logarithm of the longest path. A node with very
    many neighbours is first reduced to its smallest one by partial aggregates. Edges from a node to itself are ignored.
    """
    stars = edges.where("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct()
    stars, state = stored(stars, "components"), None
    while True:
        found = stars.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "root"))).first()
        if found == state:
            return stars
        state = found
        both = stars.unionByName(stars.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.least("node", F.min("root")).alias("least"))
        larger = both.join(least, "node").where("root > node").select(F.col("root").alias("node"), F.col("least").alias("root"))
        larger = larger.distinct()
        least = larger.groupBy("node").agg(F.min("root").alias("least"))
        smaller = larger.join(least, "node")
        tied = smaller.where("root != least").select(F.col("root").alias("node"), F.col("least").alias("root"))
        stars = stored(tied.unionByName(least.select("node", F.col("least").alias("root"))).distinct(), "components")
