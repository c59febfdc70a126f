"""Message stores: reading deliveries and encoding events back into messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel import schemas
from cartwheel.functions.codec import encode_utf8_base64


def read_messages(
    spark: SparkSession,
    path: str,
    streaming: bool = False,
    fmt: str = "parquet",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Scan delivered messages with a fixed schema: ``message_id, publish_time, data``.

    ``fmt="parquet"`` reads a message table; ``fmt="json"`` reads push
    envelopes ``{"message": {"data", "messageId", "publishTime"}}``. With
    ``streaming=True`` the same folder is read as a file stream, each new
    file becoming part of a micro-batch. Nothing is decoded, filtered or
    deduplicated. ``files_per_batch`` bounds the files of one micro-batch.
    """
    reader = spark.readStream if streaming else spark.read
    if streaming and files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if fmt == "parquet":
        return reader.schema(schemas.MESSAGE_SCHEMA).parquet(path)
    if fmt == "json":
        raw = reader.schema(schemas.ENVELOPE_SCHEMA).json(path)
        return raw.select(
            F.col("message.messageId").try_cast("long").alias("message_id"),
            F.col("message.publishTime").try_cast("timestamp").alias("publish_time"),
            F.col("message.data").alias("data"),
        )
    raise ValueError(f"unsupported message format: {fmt}")


def event_json(events: DataFrame) -> F.Column:
    """One JSON object per row holding its non-NULL event fields (price as a number)."""
    return F.to_json(F.struct(*[F.col(name) for name in schemas.EVENT_FIELDS]))


def encode_messages(events: DataFrame) -> DataFrame:
    """Turn stored events into base64 JSON message bodies for replay or backfill.

    One row per input row: its object key and ``data``, the base64 (one
    line, padded) of the UTF-8 JSON of the row's non-NULL event fields.
    Absent fields are omitted, so ingesting these messages into an empty
    lake stores the same rows again.
    """
    return events.select(
        "event_type",
        "year",
        "month",
        "day",
        "event_id",
        encode_utf8_base64(event_json(events)).alias("data"),
    )
