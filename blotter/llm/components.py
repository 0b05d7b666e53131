"""Connected components of a link table, without gathering links or components anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.session import stage, unstage


def component_roots(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach.

    ``links`` has two bigint columns ``a`` and ``b``; direction, repeats and self-links don't
    matter. Returns (``node``, ``root``), one row per node that is not the smallest of its
    component, so nodes without links and the roots themselves are absent.

    Every round hangs the larger neighbours of a node below its smallest neighbour, then does
    the same for the smaller ones. Both steps keep the components intact and the rounds grow
    with the logarithm of a component's size; the links are written to the shared folder
    between rounds.
    """
    current = stage(_downward(links), "component-links")
    mark = _mark(current)
    while True:
        following = stage(_small_star(_large_star(current)), "component-links")
        unstage(current)
        current, before, mark = following, mark, _mark(following)
        if mark == before:
            return current.select(F.col("a").alias("node"), F.col("b").alias("root"))


def _downward(links: DataFrame) -> DataFrame:
    """The links as distinct rows from the larger node ``a`` to the smaller node ``b``."""
    return (links.filter(F.col("a") != F.col("b"))
            .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())


def _large_star(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest of the node and its neighbours."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("least"))
    return _downward(both.filter(F.col("b") > F.col("a")).join(least, "a")
                     .select(F.col("b").alias("a"), F.least("least", "a").alias("b")))


def _small_star(links: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    hung = links.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return _downward(hung.unionByName(least.withColumnRenamed("least", "b")))


def _mark(links: DataFrame) -> tuple:
    """A row count and an order-free digest: equal marks mean that a round changed nothing."""
    digest = F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))
    return tuple(links.agg(F.count("*"), digest).first())
