"""Connected components of a graph that is given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidelog.session import cut_lineage


def _to_least(neighbours: DataFrame, kept: str) -> DataFrame:
    """Links from the neighbours of every node ``a`` for which ``kept`` holds to the least node
    around ``a``, and from ``a`` itself. Minima are combined before they move, and the join may
    split a node with very many neighbours."""
    least = neighbours.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    moved = neighbours.where(kept).join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.union(least.select("a", F.col("least").alias("b"))).where("a != b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for every node of ``links``.

    ``links`` has the two nodes of a link as ``a`` and ``b``; direction, repeats and links of a
    node with itself do not matter, links with a null are ignored. In turn, every node's larger
    and smaller neighbours are linked to the least node around it, until nothing changes; the
    number of rounds grows with the logarithm of the longest chain.
    """
    links = cut_lineage(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = lambda rows: rows.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    before, now = None, state(links)
    while now != before:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        outward = _to_least(both, "b > a")
        links = cut_lineage(_to_least(outward, "true"))
        before, now = now, state(links)
    stars = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.union(links.select("b", "b").distinct())
