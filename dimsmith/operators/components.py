"""Connected components of a link table that may outgrow any one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimsmith.workspace import Warehouse


def _nearest_root(edges: DataFrame) -> DataFrame:
    """Per vertex, the smallest vertex among it and its neighbours."""
    return edges.groupBy("u").agg(F.least("u", F.min("v")).alias("root"))


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select("u", "v").union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))


def connected_components(links: DataFrame, left: str, right: str, store: Warehouse) -> DataFrame:
    """One row (``vertex``, ``component``) per linked vertex; a component is named by its smallest vertex.

    Alternates two steps until nothing changes: every vertex hangs its larger
    neighbours, then its smaller ones, on the smallest vertex it knows. The
    number of rounds grows with the logarithm of the longest path. Minima are
    aggregated before the shuffle and every round is stored, so a vertex with
    very many links is no burden and a lost executor costs one round at most.
    Links to oneself, repeated links and links with a null end are ignored.
    """
    u, v = F.col(left), F.col(right)
    edges = links.filter(u != v).select(F.greatest(u, v).alias("u"), F.least(u, v).alias("v")).distinct()
    edges = store.write(edges, "links-0")
    turn, before = 0, None
    while True:
        turn += 1
        around = _both_ways(edges)
        large = (around.join(_nearest_root(around), "u").filter("v > u")
                 .select(F.col("v").alias("u"), F.col("root").alias("v")).distinct())
        small = large.join(_nearest_root(large), "u")
        hung = (small.select(F.col("v").alias("u"), F.col("root").alias("v"))
                .union(small.select("u", F.col("root").alias("v"))).filter("u != v").distinct())
        edges = store.write(hung, f"links-{turn}")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first()
        if now == before:
            break
        before = now
    stars = edges.select(F.col("u").alias("vertex"), F.col("v").alias("component"))
    return stars.union(edges.select("v", "v").distinct())
