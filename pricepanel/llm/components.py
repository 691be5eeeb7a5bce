"""Connected components of a link table, by alternating large and small stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricepanel.llm.texts import stored


def _towards_smallest(links: DataFrame) -> DataFrame:
    """``links`` (node, other) with the smallest ``other`` of each node, or the node itself."""
    least = links.groupBy("node").agg(F.min("other").alias("least"))
    return links.join(least, "node").withColumn("least", F.least("least", "node"))


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for every linked node.

    ``links`` has two long columns, ``a`` and ``b``; direction, repeats and links
    from a node to itself don't matter. Each pass rewrites the links so that they
    point to smaller nodes, until every component is a star around its smallest
    one. Passes grow with the logarithm of the longest chain; a node with very
    many links is spread by the join like any other skewed key.
    """
    edges = links.where("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other"))
    edges = stored(edges.distinct(), "links")
    state = None
    while True:
        both = edges.union(edges.select(F.col("other").alias("node"), F.col("node").alias("other")))
        large = _towards_smallest(both).where("other > node").select(F.col("other").alias("node"), F.col("least").alias("other"))
        small = _towards_smallest(large.where("node != other").distinct())
        # The node and its other smaller neighbours all point to the smallest.
        pairs = F.array(F.col("node"), F.col("other"))
        small = small.select(F.explode(pairs).alias("node"), F.col("least").alias("other")).where("node != other")
        edges = stored(small.distinct(), "links")
        digest = F.xxhash64("node", "other").cast("decimal(38,0)")
        found = edges.agg(F.count("*"), F.sum(digest)).first()
        if found == state:
            return edges.select("node", F.col("other").alias("component")).union(
                edges.select(F.col("other").alias("node"), F.col("other").alias("component")).distinct()
            )
        state = found
