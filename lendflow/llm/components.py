"""Connected components of a graph of any size, as joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from lendflow.session import stored


def _least(edges: DataFrame, node: str) -> DataFrame:
    """The smallest neighbour (least) of each node that has a smaller one. The node's column gets the given name."""
    return edges.groupBy(F.col("v").alias(node)).agg(F.min("u").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to its smallest neighbour, or to itself if it has no smaller one."""
    return edges.join(_least(edges, "u"), "u", "left").select(F.coalesce("least", "u").alias("u"), "v").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    return edges.join(_least(edges, "v"), "v").select(F.col("least").alias("u"), F.expr("IF(u = least, v, u)").alias("v")).distinct()


def components(edges: DataFrame) -> DataFrame:
    """Each node of the edges (u, v) with the smallest node that it is connected with: node, root.

    Large-star and small-star steps alternate until nothing changes; each step only moves links towards smaller nodes,
    so the number of edges never grows, and the number of steps grows with the logarithm of the graph. An edge always
    leads from its smaller node u to v, so that either step is one grouping and one join.
    """
    edges = edges.where("u != v").select(F.least("u", "v").alias("u"), F.greatest("u", "v").alias("v")).distinct()
    before = None
    while True:
        edges = stored(_small_star(_large_star(edges)), "components")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return edges.select(F.col("v").alias("node"), F.col("u").alias("root")).unionByName(edges.select(F.col("u").alias("node"), F.col("u").alias("root")).distinct())
