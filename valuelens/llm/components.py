"""Connected groups of linked documents, found by joins alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from valuelens.llm.staging import stage


def connected(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) for all ends of the links ``a``, ``b``.

    Each step hangs every node's neighbours onto the smallest one it knows,
    first the larger neighbours and then the smaller ones, so long chains halve
    and the number of links never grows. A node with very many links is one
    group of a sum-like aggregate, not a list in one task.
    """
    edges = stage(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                  .distinct(), "links")
    while True:
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("to"))
        large = (both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("to").alias("b"))
                 .where("a != b").distinct())
        lowest = large.groupBy("a").agg(F.min("b").alias("to"))
        small = (large.join(lowest, "a").select(F.explode(F.array(
            F.struct(F.col("a"), F.col("to").alias("b")), F.struct(F.col("b").alias("a"), F.col("to").alias("b")))).alias("e"))
            .select("e.a", "e.b").where("a != b").distinct())
        after = stage(small, "links")
        if not after.exceptAll(edges).take(1) and not edges.exceptAll(after).take(1):
            roots = after.select(F.col("b").alias("node")).distinct().withColumn("component", F.col("node"))
            return after.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(roots)
        edges = after
