"""Connected components of links that are too many for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlab.llm.storage import Scratch


def connected_components(links: DataFrame, scratch: Scratch) -> DataFrame:
    """(node, root) of every node in links (a, b); root is the smallest node it reaches.

    Alternates two steps until nothing changes: each node hands its larger neighbours to
    its smallest one, then each hands its smaller neighbours to it.  Links never grow in
    number, and rounds grow with the logarithm of the longest chain.
    """
    links = links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links, before, step = scratch.store(links, "links-0"), None, 0
    while True:
        state = links.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                links.select("b", "b")).distinct()
        before, step = state, step + 1
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        large = scratch.store(large.filter("a <> b"), f"large-{step}")
        least = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(least, "a")
        links = scratch.store(small.filter("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
                              .union(least).distinct(), f"links-{step}")
        scratch.remove(f"links-{step - 1}")
        scratch.remove(f"large-{step}")
