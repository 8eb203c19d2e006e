"""Connected components of an edge table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsrate.session import cut_lineage


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node, component`` for every node with an edge; component is its smallest reachable node.

    ``edges`` has two integer columns; direction, repeats, self-loops and nulls don't matter.
    Each round points a node's larger neighbours at its smallest neighbour, then its smaller ones,
    until only stars around the smallest nodes are left. Every step is an aggregate with partial
    sums and a plain join, so a node with very many edges is never gathered in one task.
    """
    a, b = (F.col(c) for c in edges.columns)
    stars = cut_lineage(
        edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
        .filter(a.isNotNull() & b.isNotNull() & (F.col("u") != F.col("v")))
        .distinct()
    )
    before = _signature(stars)
    while before[0]:
        both = stars.union(stars.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = (
            both.join(low, "u").filter(F.col("v") > F.col("u"))
            .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        )
        low = large.groupBy("u").agg(F.min("v").alias("m"))
        pairs = large.join(low, "u").select(
            F.explode(F.array(F.struct("u", F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e")
        )
        stars = cut_lineage(pairs.select("e.u", "e.v").filter("u != v").distinct())
        after = _signature(stars)
        if after == before:
            break
        before = after
    roots = stars.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return stars.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots)


def _signature(edges: DataFrame) -> tuple[int, int]:
    """Row count and an order-free checksum, to see whether a round changed anything."""
    n, total = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
    return n, int(total or 0)
