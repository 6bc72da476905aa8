"""Connected components of an edge table, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heliotrope.session import drop_tables, write_table

MAX_ROUNDS = 64


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the node's smallest neighbour."""
    both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    low = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return both.filter("v > u").join(low, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    low = edges.groupBy("u").agg(F.min("v").alias("m"))
    linked = edges.join(low, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return linked.union(low.select("u", F.col("m").alias("v"))).filter("u != v").distinct()


def components(edges: DataFrame, folder: str) -> DataFrame:
    """(node, component) for every node of ``edges`` (columns ``u``, ``v``).

    The component is its smallest node.  Each round writes its edges below
    ``folder``, so lineage stays short; rounds grow with the logarithm of the
    longest chain.  No group is ever gathered in one task.
    """
    edges = edges.filter("u != v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()
    state = None
    for step in range(MAX_ROUNDS):
        edges = write_table(_small_star(_large_star(edges)), f"{folder}/round-{step}")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if step:
            drop_tables(edges.sparkSession, f"{folder}/round-{step - 1}")
        if now == state:
            break
        state = now
    else:
        raise RuntimeError(f"components of {folder} are not complete after {MAX_ROUNDS} rounds")
    labels = edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return labels.union(edges.select("v", "v").distinct())
