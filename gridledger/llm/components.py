"""Connected components of a link table, by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridledger.llm.scratch import written


def _large_star(edges: DataFrame) -> DataFrame:
    """Every larger neighbour of a node is linked to the node's smallest neighbour instead."""
    both = edges.unionByName(edges.select(F.col("parent").alias("child"), F.col("child").alias("parent")))
    least = both.groupBy("child").agg(F.min("parent").alias("root"))
    return (both.join(least, "child").where("parent > child")
            .select(F.col("parent").alias("child"), F.least("root", "child").alias("parent")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """A node and its smaller neighbours are all linked to the smallest of them."""
    least = edges.groupBy("child").agg(F.min("parent").alias("root"))
    moved = edges.join(least, "child").where("parent > root").select(
        F.col("parent").alias("child"), F.col("root").alias("parent"))
    return moved.unionByName(least.withColumnRenamed("root", "parent")).distinct()


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """The smallest node reachable from each node that has a link: columns node, component.

    ``a`` and ``b`` name two long columns of ``links``. Links with a null end and links of a node
    to itself count for nothing; repeats and either direction are allowed. Smallest neighbours
    come from partial aggregates and meet the links in joins, so a node with very many links is
    split over tasks. Each round's links are written to the shared folder.
    """
    edges = links.select(F.greatest(a, b).alias("child"), F.least(a, b).alias("parent")).where(
        F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b))).distinct()
    before = None
    while True:
        edges = written(edges, "links")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("child", "parent").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("child").alias("node"), F.col("parent").alias("component")).unionByName(
                edges.select(F.col("parent").alias("node"), F.col("parent").alias("component")).distinct())
        before = state
        edges = _small_star(_large_star(edges))
