"""Connected components of a graph of any size, by alternating star steps.

Each round first points every node's larger neighbours at its smallest
neighbour, then every node's smaller neighbours likewise.  Paths shorten by a
constant factor a round, so a chain of a thousand nodes needs about ten
rounds.  A hub is a key of a map-side-combined `min` and of a join that
adaptive execution can split; its neighbours are never gathered in one row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterlink.session import cut_lineage


def _large_star(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("to").alias("node"), F.col("node").alias("to")))
    least = both.groupBy("node").agg(F.min("to").alias("least"))
    return (
        both.join(least, "node")
        .where(F.col("to") > F.col("node"))
        .select(F.col("to").alias("node"), F.least("least", "node").alias("to"))
        .distinct()
    )


def _small_star(links: DataFrame) -> DataFrame:
    least = links.groupBy("node").agg(F.min("to").alias("least"))
    between = (
        links.join(least, "node")
        .where(F.col("to") != F.col("least"))
        .select(F.col("to").alias("node"), F.col("least").alias("to"))
    )
    return between.unionByName(least.withColumnRenamed("least", "to")).distinct()


def component_roots(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, component) for every node that is not its component's smallest one.

    `edges` are undirected pairs; loops, repeated pairs and pairs with a NULL
    are harmless.  Each round is checkpointed, and the one before is released.
    """
    links = cut_lineage(
        edges.where(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("to"))
        .distinct()
    )
    before = None
    while True:
        links = cut_lineage(_small_star(_large_star(links)))
        now = links.agg(
            F.count("*"), F.sum(F.xxhash64("node", "to").cast("decimal(38,0)"))
        ).first()
        if now == before:
            return links.select("node", F.col("to").alias("component"))
        before = now


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """node -> smallest node of its component, for the distinct `nodes.node`."""
    return nodes.join(component_roots(edges), "node", "left").select(
        "node", F.coalesce("component", "node").alias("component")
    )
