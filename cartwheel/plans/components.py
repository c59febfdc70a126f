"""Connected components of a graph given as a table of links.

Rounds of two steps shorten every path: first each node's larger neighbours, then
its smaller ones, are linked to the smallest node nearby. The number of rounds
grows with the logarithm of the longest path. Each round is written to the shared
folder, so a lost executor costs one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.session import scratch_dir


def _store(spark: SparkSession, links: DataFrame) -> DataFrame:
    path = scratch_dir(spark, "links")
    links.write.parquet(path)
    return spark.read.schema(links.schema).parquet(path)


def _link_larger(links: DataFrame) -> DataFrame:
    """Links each node's larger neighbours to the smallest of the node and its neighbours."""
    both = links.union(links.select("b", "a")).toDF("node", "near")
    least = both.groupBy("node").agg(F.min("near").alias("least"))
    least = least.select("node", F.least("node", "least").alias("least"))
    return both.where("near > node").join(least, "node").select(F.col("near").alias("a"), F.col("least").alias("b"))


def _link_smaller(links: DataFrame) -> DataFrame:
    """Links each node and its smaller neighbours to the smallest of these."""
    down = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("near"))
    least = down.groupBy("node").agg(F.min("near").alias("least"))
    moved = down.join(least, "node").where("near != least").select("near", "least")
    return moved.union(least.select("node", "least")).toDF("a", "b")


def connect(spark: SparkSession, links: DataFrame) -> DataFrame:
    """``node, component`` for every node in ``links`` (two columns of one type): the smallest node it is connected to."""
    links = _store(spark, links.toDF("a", "b").where("a != b"))
    before = None
    while True:
        links = _store(spark, _link_smaller(_link_larger(links)).distinct())
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return links.toDF("node", "component")
