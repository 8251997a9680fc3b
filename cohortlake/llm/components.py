"""Connected components of an edge table, by alternating star contractions.

Each round links every node's larger neighbours to its smallest one, then
its smaller neighbours too. The edges stay a table throughout; the number of
rounds grows with the logarithm of the longest chain, not with its size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlake.llm.staging import stage


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """Move links to the smallest neighbour; ``edges`` has a > b."""
    seen = (edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))) if larger else edges)
    least = seen.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    joined = seen.join(least, "a")
    moved = joined.where("b > a") if larger else joined
    links = moved.select(F.col("b").alias("a"), F.col("m").alias("b"))
    if not larger:
        links = links.union(least.select("a", F.col("m").alias("b")))
    return links.where("a <> b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest reachable id (``root``) of every ``id`` in an edge.

    ``edges`` has two long columns. Ids that are the smallest of their own
    component are left out, as are loops and null ends.
    """
    a, b = edges.columns
    links = stage(edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
                  .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b))).distinct(), "links")
    before = None
    while True:
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before or not state[0]:
            return links.select(F.col("a").alias("id"), F.col("b").alias("root"))
        before = state
        links = stage(_star(_star(links, larger=True), larger=False), "links")
