"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelgrid.llm.common import stored


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach, as ``(node, root)``.

    ``links`` has columns ``a`` and ``b``.  Nodes that are their own root, or
    have no link, are left out.  Each round points every node's larger
    neighbours, then its smaller ones, at the smallest node it knows, so the
    number of rounds grows with the logarithm of a component's width.  Rounds
    are stored, which keeps the plan short and survives lost executors.
    """
    edges = stored(_downward(links), "links")
    seen = _signature(edges)
    while True:
        both = edges.union(edges.select("b", "a").toDF("a", "b"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = _downward(both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")))
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).union(least)
        edges = stored(_downward(small), "links")
        now = _signature(edges)
        if now == seen:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        seen = now


def _downward(links: DataFrame) -> DataFrame:
    """Distinct links from the larger to the smaller node, without loops."""
    return links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _signature(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
