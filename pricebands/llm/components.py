"""Connected components of links between ids, as Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _nearest(edges: DataFrame) -> DataFrame:
    return edges.groupBy("a").agg(F.min("b").alias("low"))


def _big_star(edges: DataFrame) -> DataFrame:
    """Links each larger neighbour of a node to the smallest id around that node."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    return (both.join(_nearest(both), "a").where("b > a")
            .select(F.col("b").alias("a"), F.least("a", "low").alias("b")))


def _small_star(edges: DataFrame) -> DataFrame:
    """Links a node and its smaller neighbours to the smallest of them."""
    low = _nearest(edges)
    moved = edges.join(low, "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return low.withColumnRenamed("low", "b").unionByName(moved)


def components(links: DataFrame) -> DataFrame:
    """``a``, ``b`` for each id ``a`` that is linked to a smaller one; ``b`` is the smallest reachable.

    ``links`` has two columns of ids. Alternating big and small stars shortens
    every path until each component is one star; the number of rounds grows
    with the logarithm of its size. Minima are aggregated before they move, so
    a node with very many links is no single task's work. Each round is
    checkpointed to the shared folder.
    """
    one, two = links.columns
    edges = (links.select(F.greatest(one, two).alias("a"), F.least(one, two).alias("b"))
             .where("a > b").distinct().checkpoint())
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges
        before = state
        edges = _small_star(_big_star(edges).distinct()).distinct().checkpoint()
