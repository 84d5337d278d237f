"""Connected components of a distributed graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recurring_analytics.llm.storage import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest node reachable from every node that has an edge.

    ``edges`` holds two long columns ``a`` and ``b``; the result holds
    ``node`` and ``component``, without the components' smallest nodes.
    Large-star and small-star steps alternate until nothing changes: each
    links the neighbours of a node to the smallest of them, so that a long
    chain shrinks by a constant factor and a node with many neighbours costs
    one row for each. No edges give no rows.
    """
    pair = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    now = stored(edges.where("a <> b").select(*pair).distinct(), "edges")
    before = None
    while (state := _fingerprint(now)) != before and state[0]:
        before = state
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        joined = large.join(least, "a")
        small = joined.select("a", F.col("m").alias("b")).unionByName(
            joined.where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        )
        now = stored(small.distinct(), "edges")
    return now.select(F.col("a").alias("node"), F.col("b").alias("component"))


def _fingerprint(edges: DataFrame) -> tuple[int, int]:
    row = edges.agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("a", "b")).alias("x")).first()
    return row["n"], row["x"]
