"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.llm.store import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest node reachable from every linked node.

    ``links`` has two long columns ``a`` and ``b``; direction and repeats do not
    matter, and a null end or a link to itself is ignored. Returns ``node`` and
    ``component``, one row per node that has a link to another node.

    Alternates two kinds of round until nothing moves: every node passes its
    larger neighbours, then its smaller ones, on to the smallest node it knows.
    Paths shrink by about half each time, and each round's links are stored, so
    a lost executor costs one round at most.
    """
    edges = stored(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links"
    )
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        larger = both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = larger.where("a <> b").distinct()
        smallest = edges.groupBy("a").agg(F.min("b").alias("low"))
        smaller = edges.join(smallest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        own = smallest.select("a", F.col("low").alias("b"))
        edges = stored(smaller.unionByName(own).where("a <> b").distinct(), "links")
        after = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if after == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        before = after
