"""Continuous ingestion of the message stream.

Each micro-batch runs the batch ingestion job. Validation is stateless and
the lake is the only state: a new event replaces its stored object, so a
redelivered message or a replayed micro-batch leaves the lake as it was,
and quarantine records are written under the names of the stream and of its
micro-batch, so a retried batch writes them once and streams that share a
quarantine keep out of each other's way. There is no watermark; events of any age are
accepted. The checkpoint records which input files each batch covered, so
a restart resumes where the last committed batch ended.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cartwheel.plans.ingestion import ingest
from cartwheel.sources.messages import read_messages


def batch_name(batch: DataFrame, batch_id: int) -> str:
    """Name of a micro-batch that no other stream uses; a restart from the same checkpoint gives it again."""
    stream = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
    return f"stream-{stream}-{batch_id}"


def ingest_stream(
    spark: SparkSession,
    source: str,
    lake_path: str,
    quarantine_path: str | None,
    checkpoint: str,
    now: datetime | str | None = None,
    available_now: bool = True,
    files_per_batch: int | None = None,
    fmt: str = "parquet",
) -> StreamingQuery:
    """Start ingesting the message files arriving in ``source``; returns the running query.

    With ``available_now`` the query processes what is there and stops;
    otherwise it keeps polling. ``now`` fixes the processing date of the
    quarantine records (the batch's wall-clock time when None).
    """
    messages = read_messages(spark, source, streaming=True, fmt=fmt, files_per_batch=files_per_batch)

    def run_batch(batch: DataFrame, batch_id: int) -> None:
        ingest(batch.sparkSession, batch, lake_path, quarantine_path, now=now, batch_id=batch_name(batch, batch_id))

    writer = messages.writeStream.foreachBatch(run_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
