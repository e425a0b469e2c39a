"""Connected components of an undirected graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.session import checkpoint_dir


def _with_least(links: DataFrame) -> DataFrame:
    """Each link (a, b) with ``least``, the smallest of a and its neighbours."""
    least = links.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
    return links.join(least, "a")


def _pairs(*pairs: tuple[str, str]) -> Column:
    """Rows (a, b), one for each of the given pairs of columns."""
    return F.inline(F.array(*[F.struct(F.col(x).alias("a"), F.col(y).alias("b")) for x, y in pairs]))


def components(links: DataFrame) -> DataFrame:
    """Return (node, root) for every node of the links (a, b); root is the component's smallest node.

    Alternates two steps until nothing changes: every larger neighbour of a node is linked to the
    smallest neighbour, then the same among the smaller neighbours. Each step keeps at most one
    row per link, and the number of steps grows with the logarithm of the longest path. Links are
    aggregated before they are joined, so a node with very many links is no single task's load.
    Null ends and links from a node to itself are ignored; an empty table gives an empty result.
    """
    checkpoint_dir(links.sparkSession)
    now = links.select("a", "b").where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    state = None
    while True:
        both = now.select(_pairs(("a", "b"), ("b", "a")))
        large = _with_least(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        now = _with_least(large).select(_pairs(("b", "least"), ("a", "least"))).where("a <> b").distinct().checkpoint()
        seen = now.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if seen == state:
            return now.toDF("node", "root").union(now.select("b", "b").distinct())
        state = seen
