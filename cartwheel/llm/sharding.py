"""Training shards in random order, by a shuffle in two passes.

First every record is scattered, by seeded hashes of its id, to a shard and to
one of the shard's buckets, which are small enough for a task's memory. Then
each bucket is put in a random order of its own (a Fisher-Yates permutation) and
written, so the shard read from start to end is a uniform shuffle.

The shard is the one whose hash with the id is the largest. So the id and the
number of shards decide alone, and one more shard takes records from all others
without moving any between them.

The files keep each row of the input whole, as ``record``, beside ``shard``,
``slot`` (its place in the shard, without gaps) and ``grown_shard`` (its shard if
there were one more). A null text has no bytes. Rows without an id share a shard;
rows that repeat an id do too. An empty table gives an empty result.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwheel.llm.text import store, whole_text
from cartwheel.session import scratch_dir

BUCKET_BYTES = 32 << 20


def shard_of(key: Column, shards: int, seed: int) -> Column:
    """The shard whose seeded hash with the key is the largest."""
    draws = [F.struct(F.xxhash64(key, F.lit(seed), F.lit(s)).alias("draw"), F.lit(s).alias("shard")) for s in range(shards)]
    return (F.greatest(*draws) if shards > 1 else draws[0])["shard"]


def record_size(text: Column) -> Column:
    """Bytes of the text in UTF-8 and one for the record's end."""
    return (F.octet_length(text) + 1).cast("long")


def write_shards(
    spark: SparkSession, docs: DataFrame, shards: int, path: str, seed: int = 7, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Shuffle ``docs`` (``doc_id, text`` and any more columns) into ``shards`` shards under ``path``; the rows read back."""
    total = docs.agg(F.sum(record_size(whole_text()))).first()[0] or 0
    buckets = max(1, math.ceil(total / shards / bucket_bytes))
    place = ["shard", "bucket"]

    def placed(rows: DataFrame) -> DataFrame:
        key = F.col("record.doc_id")
        return rows.select(
            "record",
            shard_of(key, shards, seed).alias("shard"),
            shard_of(key, shards + 1, seed).alias("grown_shard"),
            F.pmod(F.xxhash64(key, F.lit(seed), F.lit("bucket")), F.lit(buckets)).alias("bucket"),
        )

    ids = placed(docs.select(F.struct("doc_id").alias("record")))
    sizes = ids.groupBy(place).agg(F.count("*").alias("rows"))
    before = F.sum("rows").over(Window.partitionBy("shard").orderBy("bucket")) - F.col("rows")
    order = F.shuffle(F.sequence(F.lit(0), (F.col("rows") - 1).cast("int")), seed)
    orders = store(spark, sizes.select(*place, before.alias("first_slot"), order.alias("order")), "shard-orders")

    rows = placed(docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("record")))
    text = F.col("record.text")
    by_id = Window.partitionBy(place).orderBy("record.doc_id", F.xxhash64(text))
    (
        rows.repartition(shards * buckets, *place)
        .withColumn("row", F.row_number().over(by_id))
        .join(orders, place)
        .withColumn("slot", F.col("first_slot") + F.get("order", F.col("row") - 1))
        .select("record", "slot", "grown_shard", "shard")
        .sortWithinPartitions("shard", "slot")
        .write.partitionBy("shard")
        .parquet(path)
    )
    schema = rows.select("record", F.lit(0).cast("long").alias("slot"), "grown_shard", "shard").schema
    return spark.read.schema(schema).parquet(path)


def shard_documents(spark: SparkSession, docs: DataFrame, shards: int) -> DataFrame:
    """Shards of ``docs`` in a new folder of the session's shared location."""
    return write_shards(spark, docs, shards, scratch_dir(spark, "shards"))
