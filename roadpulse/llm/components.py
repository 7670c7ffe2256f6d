"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from roadpulse.llm.tables import stored


def _both_ways(links: DataFrame) -> DataFrame:
    return links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))


def components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``links`` (``a, b long``) but the roots;
    the root is the component's smallest node.

    Each round hangs every node's neighbours onto the smallest of them, first the
    larger ones, then the smaller ones, until all components are stars.  The
    number of rounds grows with the logarithm of the largest component."""
    links = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    while not links.join(links.select(F.col("a").alias("b")), "b", "left_semi").isEmpty() or not _single(links):
        around = _both_ways(links)
        least = around.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        larger = around.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = stored(smaller.union(least.select("a", F.col("m").alias("b"))).distinct(), "links")
    return links.select(F.col("a").alias("node"), F.col("b").alias("root"))


def _single(links: DataFrame) -> bool:
    """Whether no node hangs on two others."""
    return links.groupBy("a").agg(F.count(F.lit(1)).alias("n")).where("n > 1").isEmpty()
