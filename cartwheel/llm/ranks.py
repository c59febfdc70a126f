"""Numbers the rows of sorted groups, however large a group is."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwheel.llm.text import store


def number_rows(spark: SparkSession, rows: DataFrame, within: list[str], order: list[Column], name: str = "rank") -> DataFrame:
    """``rows`` with their place in the order of their group, from 0.

    Rows are dealt to tasks by ranges of group and order, so a large group takes
    several tasks. Each task numbers its own range, after the rows of earlier
    ranges. Null is a group of its own.
    """
    dealt = rows.repartitionByRange(*[F.col(c) for c in within], *order).withColumn("_range", F.spark_partition_id())
    dealt = store(spark, dealt, "sorted-ranges")
    ranges = dealt.groupBy(*within, "_range").agg(F.count("*").alias("_rows"))
    earlier = F.sum("_rows").over(Window.partitionBy(*within).orderBy("_range")) - F.col("_rows")
    ranges = ranges.select(*[F.col(c).alias(f"_of_{c}") for c in within], F.col("_range").alias("_of_range"), earlier.alias("_earlier"))
    same = F.col("_range") == F.col("_of_range")
    for column in within:
        same &= F.col(column).eqNullSafe(F.col(f"_of_{column}"))
    place = F.row_number().over(Window.partitionBy(*within, "_range").orderBy(*order)) - 1
    numbered = dealt.withColumn("_place", place).join(ranges, same)
    return numbered.select(*rows.columns, (F.col("_earlier") + F.col("_place")).cast("long").alias(name))
