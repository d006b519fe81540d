"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.llm.storage import stored


def _to_least(edges: DataFrame) -> DataFrame:
    """Links each node's neighbours, and the node, to the least of them. `edges`: (u, v), v of u."""
    least = edges.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("least"))
    return edges.join(least, "u")


def components(links: DataFrame) -> DataFrame:
    """Maps every node of `links` (columns a and b, of one type) to the least node it reaches.

    Returns (node, root) for every linked node that isn't a root itself. Stars are moved to smaller centres
    in turn, above and below each node, until nothing changes, in a number of rounds that grows
    with the logarithm of the longest chain. Links are only ever rewritten, never multiplied, and
    each round is written to the shared folder. Nodes with many links are aggregated before they
    are shuffled, and adaptive execution splits their joins.
    """
    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct())
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _to_least(both).where("v > u").select(F.col("v").alias("u"), F.col("least").alias("v")).distinct()
        small = _to_least(large)
        moved = small.where("v <> least").select(F.col("v").alias("u"), F.col("least").alias("v"))
        edges = stored(moved.unionByName(small.select("u", F.col("least").alias("v"))).distinct())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first()
        if now == state:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
        state = now
