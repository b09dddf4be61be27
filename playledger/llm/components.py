"""Connected components of a graph given as edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playledger.llm.common import stored


def _towards_minimum(pairs: DataFrame) -> DataFrame:
    """``pairs`` (node, other) with ``least``, the smallest of the node and its others."""
    smallest = pairs.groupBy("node").agg(F.min("other").alias("least"))
    return pairs.join(smallest, "node").withColumn("least", F.least("node", "least"))


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node that can be reached, for every node of an edge.

    ``edges`` holds ``a`` and ``b`` in any direction. Nodes are relinked to ever smaller
    neighbours (the large-star and small-star steps of Kiveris et al., 2014) until only stars
    are left, which takes a number of rounds that grows with the logarithm of the longest path.
    Each round is written to the shared folder.
    """
    links = stored(
        edges.where(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other"))
        .distinct(),
        "links",
    )
    state = lambda df: tuple(df.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "other"))).first())
    before = None
    while (now := state(links)) != before:
        before = now
        both = links.unionByName(links.select(F.col("other").alias("node"), F.col("node").alias("other")))
        large = (
            _towards_minimum(both)
            .where(F.col("other") > F.col("node"))
            .select(F.col("other").alias("node"), F.col("least").alias("other"))
            .distinct()
        )
        small = _towards_minimum(large)
        links = stored(
            small.select(F.explode(F.array("node", "other")).alias("node"), F.col("least").alias("other"))
            .where(F.col("node") != F.col("other"))
            .distinct(),
            "links",
        )
    stars = links.groupBy("node").agg(F.min("other").alias("component"))
    centres = links.select("other").distinct().select(F.col("other").alias("node"), F.col("other").alias("component"))
    return stars.unionByName(centres)
