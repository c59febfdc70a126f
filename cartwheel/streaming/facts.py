"""Fact tables kept up to date while lake rows stream in.

The sales table is a plain projection of purchases. Each row names the stream and
the micro-batch that added it. A batch leaves out what other writers have stored
and, when it is retried, what it has stored itself; so no sale is added twice, and
purchases of one stream all count, however alike they are. Campaign reach needs
distinct counts, which a streaming aggregation cannot keep; instead each
micro-batch stores its staged clicks in a folder of its own and then recomputes, from all
stored clicks, only the day partitions that the batch touched and swaps them in.
Late clicks of any age therefore update their day, and the work per batch
grows with the days it touches, not with the history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from cartwheel.operators import facts, journeys
from cartwheel.operators.staging import stage_events
from cartwheel.plans.incremental import append_missing_sales
from cartwheel.sources import store
from cartwheel.streaming.ingest import batch_name

STREAMED_SALES_SCHEMA = T.StructType([*facts.SALES_TRANSACTIONS_SCHEMA.fields, T.StructField("batch", T.StringType())])

CLICK_COLUMNS = ["event_type", "event_id", "user_id", "date_key", "location", "ad_source", "campaign_id"]


def stream_sales_transactions(
    lake_stream: DataFrame, table_path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Append one sales row per streamed purchase to the table at ``table_path``, which ``refresh_fact`` may have built."""
    sales = facts.fct_sales_transactions(stage_events(lake_stream, ["purchase"]))

    def run_batch(batch: DataFrame, batch_id: int) -> None:
        name = batch_name(batch, batch_id)
        rows = batch.withColumn("batch", F.lit(name))
        since = batch.agg(F.min("transaction_time")).first()[0]
        target = store.read_table(batch.sparkSession, table_path, STREAMED_SALES_SCHEMA)
        others = None
        if target is not None:
            rows = rows.exceptAll(target.where(F.col("batch") == name))
            own = F.col("batch").startswith(name.removesuffix(str(batch_id)))
            others = target.where(~F.coalesce(own, F.lit(False)))
        append_missing_sales(rows, table_path, others, since)

    writer = sales.writeStream.foreachBatch(run_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def stream_ad_campaigns(
    lake_stream: DataFrame,
    table_path: str,
    clicks_path: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep ``fct_ad_campaigns`` at ``table_path`` current as clicks stream in.

    ``clicks_path`` stores the staged clicks, partitioned by click date and
    batch id; it is the only state besides the checkpoint.
    """
    clicks = stage_events(lake_stream, ["ad_click"]).select(*CLICK_COLUMNS)

    def run_batch(batch: DataFrame, batch_id: int) -> None:
        spark: SparkSession = batch.sparkSession
        name = batch_name(batch, batch_id)
        staged = batch.withColumn("batch", F.lit(name))
        (
            staged.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("date_key", "batch")
            .parquet(clicks_path)
        )
        stored = spark.read.schema(staged.schema).parquet(clicks_path)
        # The calendar bounds the days; as literals they prune the scan. NULL dates form their own partition.
        days = [row[0] for row in stored.where(F.col("batch") == name).select("date_key").distinct().collect()]
        touched = stored.where(F.col("date_key").isin([d for d in days if d]) | (F.col("date_key").isNull() & F.lit(None in days)))
        store.replace_partitions(facts.fct_ad_campaigns(touched), table_path, ["click_date"])

    writer = clicks.writeStream.foreachBatch(run_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def stream_visits(
    lake_stream: DataFrame,
    pieces_path: str,
    checkpoint: str,
    gap_minutes: int = journeys.DEFAULT_GAP_MINUTES,
    available_now: bool = True,
) -> StreamingQuery:
    """Follow shoppers' visits: each micro-batch adds the pieces of visits that its events make up.

    ``read_visits`` joins them. A late event can lengthen a visit that had ended, or
    join two, so pieces are kept rather than finished visits, and nothing stored is
    read or rewritten when events arrive. A retried batch replaces its own pieces.
    """

    def run_batch(batch: DataFrame, batch_id: int) -> None:
        pieces = journeys.visit_pieces(batch, gap_minutes).withColumn("batch", F.lit(batch_name(batch, batch_id)))
        store.replace_partitions(pieces, pieces_path, ["batch"])

    events = stage_events(lake_stream).select("event_type", "user_id", "occurred_at", "price")
    writer = events.writeStream.foreachBatch(run_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_visits(spark: SparkSession, pieces_path: str, gap_minutes: int = journeys.DEFAULT_GAP_MINUTES) -> DataFrame:
    """All visits as of the last finished micro-batch; ``gap_minutes`` is that of the stream."""
    return journeys.join_visits(spark.read.parquet(pieces_path), gap_minutes)
