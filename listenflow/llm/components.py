"""Connected components of a large graph of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listenflow.session import run_dir


def stored(rows: DataFrame, name: str) -> DataFrame:
    """Write rows to a new folder under the cluster's shared one and read them back.

    Later steps start from the written table, so neither a lost executor nor a second
    use computes it again.
    """
    path = run_dir(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def smallest_reachable(links: DataFrame) -> DataFrame:
    """For links (a, b): every linked ``node`` with ``component``, the smallest node it can reach.

    Each round links every node and its neighbours to the smallest of them, first over
    larger and then over smaller neighbours. That keeps components connected and turns
    them into stars in a logarithmic number of rounds; a node with many links is
    pre-aggregated and never gathered in one task. Without links the result is empty.
    """
    links = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
                   "links")
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        down = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = down.groupBy("a").agg(F.min("b").alias("least"))
        small = (down.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
                 .union(least.select("a", F.col("least").alias("b"))).distinct())
        new = stored(small, "links")
        if new.count() == links.count() and new.join(links, ["a", "b"], "left_anti").isEmpty():
            return new.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                new.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        links = new
