"""Connected components of an edge table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamstats.llm.staging import staged


def _smallest_neighbor(links: DataFrame) -> DataFrame:
    """Per node, the smallest node among itself and its neighbors."""
    return links.groupBy("node").agg(F.min("other").alias("low")).select("node", F.least("node", "low").alias("low"))


def _are_stars(pairs: DataFrame) -> bool:
    """Whether every node hangs on one smaller node, which itself hangs on none."""
    ends = pairs.select("node", F.lit(1).alias("hangs")).union(pairs.select("other", F.lit(0)))
    roles = ends.groupBy("node").agg(F.sum("hangs").alias("hangs"), F.min("hangs").alias("least"))
    return roles.where("hangs > 1 or (hangs = 1 and least = 0)").isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node with an edge; ``edges`` has long a, b.

    The component is named by its smallest node. Each round first ties every
    larger neighbor of a node to the smallest node it can see, then every
    smaller one, until only stars are left. Minima are aggregated before they
    move, and the joins shuffle both sides, so Spark splits a hub's edges.
    """
    pairs = staged(
        edges.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other"))
        .filter("node <> other")
        .distinct(),
        "links",
    )
    while not _are_stars(pairs):
        both = pairs.union(pairs.select(F.col("other"), F.col("node")))
        large = (
            both.filter("other > node")
            .join(_smallest_neighbor(both), "node")
            .select(F.col("other").alias("node"), F.col("low").alias("other"))
        )
        large = staged(large, "links")
        low = _smallest_neighbor(large)
        small = (
            large.join(low, "node")
            .select(F.explode(F.array(F.struct("node", "low"), F.struct(F.col("other").alias("node"), "low"))).alias("e"))
            .select("e.node", F.col("e.low").alias("other"))
            .filter("node <> other")
            .distinct()
        )
        pairs = staged(small, "links")
    labels = pairs.groupBy("node").agg(F.min("other").alias("component"))
    roots = pairs.select(F.col("other").alias("node"), F.col("other").alias("component")).distinct()
    return labels.union(roots)
