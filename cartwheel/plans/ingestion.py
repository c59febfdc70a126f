"""Batch ingestion of delivered messages into the lake and the quarantine.

One job: messages are decoded, parsed and validated in a single narrow
stage; valid events are reduced to the latest delivery per lake object and added
to the lake's arrivals, where readers take them in the place of stored objects
with the same key; rejected messages are appended to the quarantine under this
batch's folder. No stored file is rewritten or removed, so a job that stops
midway loses nothing. Replaying the same messages leaves the lake's content
unchanged, and a retried batch writes its quarantine records once.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel import schemas
from cartwheel.operators import ingest as checks
from cartwheel.sources import lake as lake_io
from cartwheel.sources import quarantine as quarantine_io


@dataclass
class IngestResult:
    """What one ingestion run did."""

    rejected: int | None


def merge_into_lake(spark: SparkSession, winners: DataFrame, lake_path: str) -> None:
    """Add ``winners`` to the lake, each in the place of a stored object with the same key.

    ``winners`` holds one new object per key (``body``, ``publish_time``, the
    event fields, the path keys and the message text ``data``). Of several
    versions of an object readers take the one published last, so deliveries may
    be ingested in any order, by any number of writers, and again.
    """
    fields = [name for name in schemas.EVENT_FIELDS if name != "event_type"]
    lake_io.add_arrivals(spark, winners.select("body", *fields, "publish_time", "data", *schemas.PARTITION_KEYS), lake_path)


def ingest(
    spark: SparkSession,
    messages: DataFrame,
    lake_path: str,
    quarantine_path: str | None = None,
    now: datetime | str | None = None,
    batch_id: str | int | None = None,
) -> IngestResult:
    """Ingest ``messages`` (``message_id, publish_time, data``) into the lake and the quarantine.

    Among deliveries of one object key the latest ``publish_time`` wins
    (ties to the greater body text); the winner replaces a stored object of
    the same key. Rejected messages go to the quarantine under the UTC
    processing date of ``now``; with no quarantine configured they are
    dropped and the job still succeeds.
    """
    assessed = checks.assess_messages(messages)
    winners = checks.latest_per_object(checks.valid_events(assessed)).withColumnRenamed("payload", "body")
    merge_into_lake(spark, winners, lake_path)
    rejected = quarantine_io.write_quarantine(
        checks.rejected_records(assessed), quarantine_path, now=now, batch_id=batch_id
    )
    return IngestResult(rejected=rejected)


def write_new_lake(spark: SparkSession, messages: DataFrame, lake_path: str) -> DataFrame:
    """Store the deduplicated valid events of ``messages`` in an empty lake; returns its objects."""
    winners = checks.latest_per_object(checks.valid_events(checks.assess_messages(messages)))
    lake_io.write_lake(winners.withColumnRenamed("payload", "body"), lake_path)
    return lake_io.read_bodies(spark, lake_path)


def recovered_objects(records: DataFrame) -> DataFrame:
    """The lake objects that quarantined events would have become, one per key, without a publish time.

    Of several records with one key the latest counts: the one with the greatest
    object name, whose prefix is the processing time.
    """
    ordered = checks.replay_quarantine(records).withColumn("publish_time", F.col("object_name")).withColumn("data", F.col("payload"))
    winners = checks.latest_per_object(ordered.withColumn("message_id", F.lit(None).cast("long")))
    return winners.drop("publish_time", "data", "message_id").withColumnRenamed("payload", "body")


def store_recovered(spark: SparkSession, objects: DataFrame, lake_path: str) -> None:
    """Put recovered objects into the lake, in the place of all versions up to now."""
    no_text = F.lit(None).cast("string")
    merge_into_lake(spark, objects.withColumn("publish_time", F.current_timestamp()).withColumn("data", no_text), lake_path)


def recover_quarantine(spark: SparkSession, records: DataFrame, lake_path: str) -> DataFrame:
    """Store quarantined events that pass validation today in the lake; returns those records.

    Each replaces a stored object with its key. Records that still fail stay where they are.
    """
    store_recovered(spark, recovered_objects(records), lake_path)
    return checks.recovered_events(records)
