"""Connected components of a table of links, by DataFrame joins alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowtide.llm.scratch import settled


def _smallest(links: DataFrame) -> DataFrame:
    """Each node with its smallest neighbour, or itself if that is smaller still."""
    return links.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is linked to, for every node of ``links`` (a, b).

    Links count both ways; repeated ones, those of a node to itself and those with a null
    do no harm. Each round hangs a node's larger neighbours, then its smaller ones, on the
    smallest, which halves the way to it; the last round leaves stars. A node with many
    links is summed up before the shuffle and never gathered in one task.
    """
    links = links.select("a", "b").where("a is not null and b is not null")
    links = settled(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    nodes, links, state = links, links.where("a > b"), None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = both.where("b > a").join(_smallest(both), "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        larger = settled(larger.distinct(), "links")
        least = _smallest(larger)
        links = larger.join(least, "a").where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = settled(links.unionByName(least.withColumnRenamed("least", "b")).distinct(), "links")
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == state:
            break
        state = now
    ends = nodes.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    return ends.join(links.select(F.col("a").alias("node"), "b"), "node", "left").select(
        "node", F.coalesce("b", "node").alias("component")
    )
