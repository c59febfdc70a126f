"""The quarantine: rejected messages as ``{error, payload}`` JSON records.

Records go under ``year=/month=/day=`` folders of the processing date, one
``batch=`` folder per write. A write replaces only its own batch folder, so
a retried write (a failed job run again, or a replayed stream micro-batch)
never adds its records twice, also when it is retried on a later day: the
batch then keeps the date of its first write.

Stored records are not rewritten to erase a user's data. Digests of the payloads
to hide are added under ``_erased``, and readers leave those records out.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartwheel.functions.codec import lower_ascii
from cartwheel.functions.timeparse import partition_date
from cartwheel.sources.store import add_rows, read_table

STORE_SCHEMA = T.StructType(
    [
        T.StructField("error", T.StringType()),
        T.StructField("payload", T.StringType()),
        T.StructField("year", T.StringType()),
        T.StructField("month", T.StringType()),
        T.StructField("day", T.StringType()),
        T.StructField("batch", T.StringType()),
    ]
)

ERASED = "_erased"
ERASED_SCHEMA = T.StructType([T.StructField("payload_digest", T.StringType())])

RECORD_COLUMNS = ["error", "payload", "year", "month", "day"]


def as_utc(moment: datetime | str | None) -> datetime:
    """A timezone-aware UTC datetime; naive values and ISO text are taken as UTC, None is now."""
    if moment is None:
        return datetime.now(timezone.utc)
    if isinstance(moment, str):
        moment = datetime.fromisoformat(moment)
    if moment.tzinfo is None:
        return moment.replace(tzinfo=timezone.utc)
    return moment.astimezone(timezone.utc)


def batch_label(now: datetime) -> str:
    """Name of a write that was given none: its processing time and a part that no other write has."""
    return f"{now.strftime('%Y%m%dT%H%M%S%f')}-{uuid4().hex[:12]}"


def write_quarantine(
    rejected: DataFrame,
    path: str | None,
    now: datetime | str | None = None,
    batch_id: str | int | None = None,
) -> int | None:
    """Append ``error, payload`` records under the processing date of ``now`` (UTC).

    Returns the number of records written, or None when no quarantine is
    configured (``path`` is None): then nothing is written and the caller
    goes on. Writing the same ``batch_id`` again replaces that batch's records,
    so a job that may be retried names its batch; without a name every write
    adds its records.
    """
    if path is None:
        return None
    spark = rejected.sparkSession
    moment = as_utc(now)
    day = (f"{moment.year:04d}", f"{moment.month:02d}", f"{moment.day:02d}")
    batch = str(batch_id) if batch_id is not None else batch_label(moment)
    if batch_id is not None:
        day = _day_of_batch(spark, path, batch) or day
    keys = dict(zip(("year", "month", "day", "batch"), (*day, batch), strict=True))
    records = rejected.select("error", "payload", *[F.lit(value).alias(name) for name, value in keys.items()])
    (
        records.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*keys)
        .json(path)
    )
    written = spark.read.schema(STORE_SCHEMA).json(path)
    for name, value in keys.items():
        written = written.where(F.col(name) == value)
    return written.count()


def _day_of_batch(spark: SparkSession, path: str, batch: str) -> tuple[str, str, str] | None:
    """The processing date under which a batch was written before, if it was."""
    stored = _stored_records(spark, path)
    first = stored.where(F.col("batch") == batch).select("year", "month", "day").first() if stored is not None else None
    return tuple(first) if first else None


def _stored_records(spark: SparkSession, path: str) -> DataFrame | None:
    """All records as stored, or None when there is no quarantine at ``path`` yet."""
    return read_table(spark, path, STORE_SCHEMA, "json")


def _payload_digest() -> F.Column:
    return F.sha2("payload", 256)


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """Quarantine records ``error, payload, year, month, day`` (batch folders are merged)."""
    records = spark.read.schema(STORE_SCHEMA).json(path).select(*RECORD_COLUMNS)
    erased = read_table(spark, f"{path}/{ERASED}", ERASED_SCHEMA)
    return records if erased is None else records.join(erased, _payload_digest() == F.col("payload_digest"), "left_anti")


def erase_from_quarantine(spark: SparkSession, path: str, user_id: str) -> None:
    """Hide every record whose payload contains the user id in any letter case, malformed payloads included."""
    found = read_quarantine(spark, path).where(lower_ascii(F.col("payload")).contains(lower_ascii(F.lit(user_id))))
    add_rows(found.select(_payload_digest().alias("payload_digest")).distinct(), f"{path}/{ERASED}")


def retention_cutoff(now: datetime | str | None, days: int) -> datetime:
    """Records dated on or before this UTC date are expired."""
    return (as_utc(now) - timedelta(days=days)).date()


def expire_quarantine(records: DataFrame, now: datetime | str | None = None, days: int = 14) -> DataFrame:
    """Quarantine records younger than the retention: dated after the UTC date of ``now - days``.

    The date is the one named by ``year, month, day``; on a stored
    quarantine this filter prunes whole day folders at the scan.
    """
    cutoff = retention_cutoff(now, days)
    return records.where(partition_date(F.col("year"), F.col("month"), F.col("day")) > F.lit(cutoff))


def expire_quarantine_store(
    spark: SparkSession, source: str, target: str, now: datetime | str | None = None, days: int = 14
) -> DataFrame:
    """Write the unexpired day partitions of the store at ``source`` as a new store at ``target``.

    The expired partitions are not carried over; ``source`` itself is left
    untouched for the storage's own lifecycle rule to remove, so readers
    switch to ``target`` as a whole. Returns ``target`` read back.
    """
    kept = expire_quarantine(spark.read.schema(STORE_SCHEMA).json(source), now, days)
    (
        kept.write.mode("errorifexists")
        .partitionBy("year", "month", "day", "batch")
        .json(target)
    )
    return read_quarantine(spark, target)
