"""Connected components of a table of links, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rivulet.llm.common import staged


def components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``links(a, b)``; the root is the smallest node it reaches.

    Every round hangs the neighbours of a node on the smallest of them, first
    the larger ones, then the smaller ones, until no link changes.  The rounds
    grow with the logarithm of the longest chain.  Smallest neighbours are
    partial aggregates, so a node with very many links is no burden; each
    round is written to the shared folder.  No links give no rows.
    """
    links = staged(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct(), "links")
    mark = F.struct(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")))
    before, now = None, links.select(mark).first()[0]
    while now != before:
        links = staged(_star(_star(links, larger=True), larger=False), "links")
        before, now = now, links.select(mark).first()[0]
    roots = links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return roots.union(links.select("b", "b").distinct())


def _star(links: DataFrame, larger: bool) -> DataFrame:
    """Hang neighbours of every node on the smallest node around it: the larger ones, or the smaller ones and itself."""
    around = links.union(links.select("b", "a")) if larger else links
    around = around.toDF("node", "next")
    least = around.groupBy("node").agg(F.min("next").alias("least")).withColumn("least", F.least("node", "least"))
    hung = around.join(least, "node").select(
        "node", "least", "next"
    )
    if larger:
        hung = hung.where("next > node").select(F.col("next").alias("a"), F.col("least").alias("b"))
    else:
        hung = hung.select(F.explode(F.array("node", "next")).alias("a"), F.col("least").alias("b"))
    return hung.where("a != b").distinct()
