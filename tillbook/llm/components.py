"""Connected components of a graph held in a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """For each node of ``links`` (long ``a``, ``b``): ``id`` and ``component``, the smallest
    node id that it is connected to.

    Each round links every node to the smallest neighbour it knows of, first among the
    larger nodes around it, then among the smaller ones, until each component is a star
    around its smallest node. The number of rounds grows with the logarithm of the longest
    path. Nodes that many others link to are reduced by partial aggregates before they are
    shuffled.
    """
    edges = stored(
        links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
        "components",
    )
    before = _checksum(edges)
    while True:
        both = edges.union(edges.select("b", "a"))
        smallest = both.groupBy("a").agg(F.min("b").alias("least")).select(
            "a", F.least("a", "least").alias("least")
        )
        larger = both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        larger = larger.distinct()
        smallest = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = (
            larger.join(smallest, "a")
            .select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
            .where("a != b")
            .distinct()
        )
        edges = stored(smaller, "components")
        now = _checksum(edges)
        if now == before:
            break
        before = now
    stars = edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
    return stars.union(edges.select(F.col("b").alias("id"), F.col("b").alias("component"))).distinct()


def _checksum(edges: DataFrame) -> tuple:
    """Equal for equal sets of edges."""
    hashed = F.xxhash64("a", "b")
    return tuple(edges.agg(F.count("*"), F.bit_xor(hashed), F.sum(F.shiftright(hashed, 16))).first())
