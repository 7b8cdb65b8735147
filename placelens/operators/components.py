"""Connected components of a large graph, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from placelens.sources.tables import publish


def _large_star(links: DataFrame) -> DataFrame:
    """Join each node's larger neighbours to the smallest node among it and its neighbours."""
    both = links.union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))


def _small_star(links: DataFrame) -> DataFrame:
    """Join each node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("u").agg(F.min("v").alias("m"))
    rest = links.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return rest.union(least.select("u", F.col("m").alias("v")))


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (u, v); root is the component's smallest node.

    Each step joins links with one minimum for each node, so no node's neighbours are
    gathered in one task. Every round is written to the shared checkpoint folder and
    read back, which cuts the lineage. Links from a node to itself are ignored; without
    links the result is empty.
    """
    spark = links.sparkSession
    high, low = F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")
    now = publish(links.where("u != v").select(high, low).distinct(), spark, "component_links")
    seen = None
    while True:
        state = now.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if state == seen or not state[0]:
            break
        seen = state
        now = publish(_small_star(_large_star(now).distinct()).distinct(), spark, "component_links")
    member = now.select(F.col("u").alias("node"), F.col("v").alias("root"))
    return member.union(now.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct())
