"""Connected components of links between rows, by union-find style star contraction in Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from shelfwise.llm.columns import written


def _towards_smallest(links: DataFrame) -> DataFrame:
    """Each node's larger neighbours are linked to its smallest neighbour instead."""
    both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    root = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
    return both.where("b > a").join(root, "a").select(F.col("b").alias("a"), F.col("root").alias("b")).distinct()


def _through_smallest(links: DataFrame) -> DataFrame:
    """Each node and its smaller neighbours are linked to the smallest of them."""
    root = links.groupBy("a").agg(F.min("b").alias("root"))
    moved = links.join(root, "a").where("b <> root").select(F.col("b").alias("a"), F.col("root").alias("b"))
    return moved.unionAll(root.select("a", F.col("root").alias("b"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Columns node and root (the component's smallest node) for every node that a link touches.

    ``links`` has two columns of the same orderable type; direction, repeats and
    links of a node with itself do not matter. The links are contracted until
    each component is a star around its smallest node, which takes a number of
    passes that grows with the logarithm of the components' size.
    """
    a, b = (F.col(c) for c in links.columns)
    links = written(links.where(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct(), "links")
    state = None
    while True:
        mark = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == state:
            break
        state = mark
        links = written(_through_smallest(_towards_smallest(links)), "links")
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionAll(links.select("b", "b").distinct())
