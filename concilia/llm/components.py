"""Connected components of a link graph, by repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from concilia.session import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node it reaches) for every node of the links (``a``, ``b``).

    Alternates two steps until nothing changes: link every larger neighbour of a node to the smallest one, then every
    smaller neighbour.  The number of links never grows, and the number of rounds grows with the logarithm of the
    longest chain.
    """
    links = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    mark = None
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        larger = both.where("b > a").join(least, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(low, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = stored(smaller.union(low).distinct(), "links")
        last, mark = mark, tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
        if mark == last:
            roots = links.select(F.col("a").alias("node"), F.col("b").alias("root"))
            return roots.union(links.select("b", "b")).distinct()
