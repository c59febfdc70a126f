"""The event lake: partitioned ``event_type=/year=/month=/day=`` folders of Parquet files.

Every stored object keeps the event fields of its one-line JSON body, read with the
fixed schema, and its write time ``stored_at``. The body itself (unknown fields
included) is stored only where the JSON of the fields does not give it again;
readers get it whole in any case. Models read only the columns they need, with
filters pushed to the scan, instead of parsing JSON on every read. Writes
are rebalanced by partition, so files have a useful size instead of one
object per event.

Nothing stored is ever rewritten. What changes the lake later is added beside it:

- ``_arrivals``: objects that arrived since, in the same layout. The latest
  version of an object counts, wherever it is stored.
- ``_replaced_days``: written days that were rebuilt, with the time. Objects stored
  before it no longer count.
- ``_erased_users``: user ids whose data must not be found any more.
- ``_generations``: compacted copies. ``fold_arrivals`` writes one while messages
  arrive, and readers then start from it.

Arrivals are numbered by the generation that their writer saw. Readers take those
of their own generation and of the one before, so what arrives during a compaction
is never missed. Only days with arrivals are merged; all others are plain scans.
"""

from __future__ import annotations

import re
from datetime import datetime, timezone
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartwheel import schemas
from cartwheel.functions.codec import encode_utf8_base64, lower_ascii, one_line
from cartwheel.sources.store import add_rows, own_folder, read_table, staged

FILE_SCHEMA = T.StructType(
    [T.StructField("body", T.StringType())]
    + [f for f in schemas.EVENT_SCHEMA.fields if f.name != "event_type"]
    + [T.StructField("stored_at", T.TimestampType()), T.StructField("publish_time", T.TimestampType())]
    + [T.StructField("data", T.StringType())]
    + [T.StructField(name, T.StringType()) for name in schemas.PARTITION_KEYS]
)

STORED_COLUMNS = ["body"] + schemas.EVENT_FIELDS + schemas.DATE_KEYS + ["stored_at"]

# Upper bound on objects per lake file; large partitions are split into several files.
MAX_RECORDS_PER_FILE = 2_000_000

# Zstandard stores the ids that fill most of a body in about half of Snappy's space.
FILE_OPTIONS = {"maxRecordsPerFile": MAX_RECORDS_PER_FILE, "compression": "zstd"}


ARRIVALS, REPLACED_DAYS, ERASED_USERS, GENERATIONS = "_arrivals", "_replaced_days", "_erased_users", "_generations"

ARRIVAL_SCHEMA = T.StructType([*FILE_SCHEMA.fields, T.StructField("generation", T.IntegerType())])
REPLACED_SCHEMA = T.StructType([T.StructField(name, T.StringType()) for name in schemas.DATE_KEYS] + [T.StructField("replaced_at", T.TimestampType())])
ERASED_SCHEMA = T.StructType([T.StructField("erased_id", T.StringType()), T.StructField("erased_at", T.TimestampType())])
GENERATION_SCHEMA = T.StructType([T.StructField("generation", T.IntegerType()), T.StructField("folder", T.StringType())])

_ARRIVAL_FOLDER = re.compile(r"/generation=(\d+)/.*/year=(\d{4})/month=(\d{2})/day=(\d{2})/")

# Key of an event without an id: such events share one lake object per type and day.
MISSING_ID_KEY = "unknown"


def object_key(event_id: Column) -> Column:
    """Lake object key of an event id; a missing id is keyed as ``unknown``."""
    return F.coalesce(event_id, F.lit(MISSING_ID_KEY))


def _fields_json() -> Column:
    """The JSON of an object's non-NULL event fields; an empty event type is NULL, as its folder reads back."""
    fields = [F.nullif(F.col(name), F.lit("")).alias(name) if name == "event_type" else F.col(name) for name in schemas.EVENT_FIELDS]
    return F.to_json(F.struct(*fields))


def _whole_body() -> Column:
    """The body of a stored object."""
    return F.coalesce(F.col("body"), _fields_json())


def _generation(spark: SparkSession, path: str) -> tuple[int, str]:
    """Number and folder of the lake's latest complete copy; the lake folder itself before any compaction."""
    written = read_table(spark, f"{path}/{GENERATIONS}/written", GENERATION_SCHEMA)
    latest = written.orderBy(F.desc("generation")).first() if written is not None else None
    return (latest.generation, f"{path}/{GENERATIONS}/{latest.folder}") if latest else (0, path)


def _on_days(days: set[tuple[str, str, str]]) -> Column:
    """True for the written days (``year, month, day``); their folders are found without reading the others."""
    return F.concat_ws("-", *schemas.DATE_KEYS).isin(["-".join(day) for day in sorted(days)])


def _latest_versions(objects: DataFrame) -> DataFrame:
    """One row per object key: the version published last, of equal times the one with the greater message text."""
    sent = F.coalesce(F.col("data"), encode_utf8_base64(_whole_body()))
    carried = ["stored_at", *[name for name in FILE_SCHEMA.fieldNames() if name not in ["publish_time", "stored_at", *schemas.PARTITION_KEYS]]]
    version = F.struct("publish_time", sent.alias("_sent"), *carried)
    latest = objects.groupBy(*schemas.PARTITION_KEYS, object_key(F.col("event_id")).alias("_key")).agg(F.max(version).alias("_latest"))
    return latest.select(*schemas.PARTITION_KEYS, *[F.col(f"_latest.{name}").alias(name) for name in ["publish_time", *carried]])


def _key_hash() -> Column:
    return F.xxhash64(*schemas.PARTITION_KEYS, object_key(F.col("event_id")))


def repeated_keys(objects: DataFrame) -> DataFrame:
    """``key_hash`` of the object keys with more than one version; rarely, of two keys that share a hash."""
    return objects.groupBy(_key_hash().alias("key_hash")).count().where("count > 1").select("key_hash")


def _merge_versions(spark: SparkSession, objects: DataFrame, busy: Column) -> DataFrame:
    """``objects`` with the latest version only of each object that is stored where ``busy`` holds.

    Most objects have a single version. So only hashes of the keys are shuffled to find
    the others, and these alone are compared with their texts. The hashes are stored
    first: Spark then knows how few they are and joins them without a shuffle.
    """
    repeated = staged(spark, repeated_keys(objects.where(busy)), "repeated-objects")
    same = _key_hash() == F.col("key_hash")
    latest = _latest_versions(objects.where(busy).join(repeated, same, "left_semi"))
    # Apart, so that the other days are not shuffled where there are too many hashes to send to every task.
    return objects.where(~busy).unionByName(objects.where(busy).join(repeated, same, "left_anti")).unionByName(latest)


def _without_replaced(spark: SparkSession, path: str, objects: DataFrame) -> DataFrame:
    """``objects`` without those that the rebuild of their day has replaced."""
    replaced = read_table(spark, f"{path}/{REPLACED_DAYS}", REPLACED_SCHEMA)
    if replaced is None:
        return objects
    rebuilt = replaced.groupBy(*schemas.DATE_KEYS).agg(F.max("replaced_at").alias("at")).collect()  # bounded by the calendar
    for row in rebuilt:
        objects = objects.where(~_on_days({(row.year, row.month, row.day)}) | (F.col("stored_at") >= F.lit(row["at"])))
    return objects


def read_objects(spark: SparkSession, path: str, days: set[tuple[str, str, str]] | None = None) -> DataFrame:
    """The latest version of every lake object with its body and all stored columns, of all written days or of ``days``."""
    return _stored_objects(spark, path, days).withColumn("body", _whole_body())


def _stored_objects(spark: SparkSession, path: str, days: set[tuple[str, str, str]] | None = None) -> DataFrame:
    """``read_objects`` with the body as it is stored: NULL where the fields give it.

    Objects of days without arrivals are scanned as they are. Filters on the
    partition columns reach all scans.
    """
    generation, folder = _generation(spark, path)
    stored = spark.read.schema(FILE_SCHEMA).parquet(folder)
    arrivals = read_table(spark, f"{path}/{ARRIVALS}", ARRIVAL_SCHEMA)
    places = [_ARRIVAL_FOLDER.search(file) for file in arrivals.inputFiles()] if arrivals is not None else []
    busy = {place.groups()[1:] for place in places if place and int(place[1]) >= generation - 1}
    if days is not None:
        stored, busy = stored.where(_on_days(days)), busy & days
    if busy:
        stored = stored.unionByName(arrivals.where((F.col("generation") >= generation - 1) & _on_days(busy)).drop("generation"))
    objects = _without_replaced(spark, path, stored)
    if busy:
        objects = _merge_versions(spark, objects, _on_days(busy))
    erased = read_table(spark, f"{path}/{ERASED_USERS}", ERASED_SCHEMA)
    if erased is not None:
        published = F.coalesce("publish_time", "stored_at")
        objects = objects.join(erased, (lower_ascii(F.col("user_id")) == F.col("erased_id")) & (published < F.col("erased_at")), "left_anti")
    return objects


def read_stored(spark: SparkSession, path: str) -> DataFrame:
    """Lake objects with their body: ``body``, the event fields, path columns and ``stored_at``."""
    return read_objects(spark, path).select(*STORED_COLUMNS)


def read_lake(spark: SparkSession, path: str, days: set[tuple[str, str, str]] | None = None) -> DataFrame:
    """Lake rows: the thirteen event fields, ``year, month, day`` as text and ``stored_at``; of all written days or of ``days``."""
    return read_objects(spark, path, days).select(*schemas.LAKE_COLUMNS, "stored_at")


def read_bodies(spark: SparkSession, path: str) -> DataFrame:
    """Stored bodies with their object key: ``event_type, year, month, day, event_id, body``."""
    return read_objects(spark, path).select(*schemas.OBJECT_KEY, "body")


def raw_events(lake: DataFrame, event_type: str) -> DataFrame:
    """Rows of exactly ``event_type`` (case-sensitive) with the event schema and path columns."""
    return lake.where(F.col("event_type") == F.lit(event_type)).select(*schemas.LAKE_COLUMNS)


def read_raw(spark: SparkSession, path: str, event_type: str) -> DataFrame:
    """One event type's rows from a lake folder; the type filter prunes the other folders."""
    return raw_events(read_lake(spark, path), event_type)


_BODY_FIELDS = [name for name in schemas.EVENT_FIELDS if name != "event_type"]


def _with_body_fields(objects: DataFrame) -> DataFrame:
    """``objects`` with the event fields of their body, read with the fixed schema (``event_type`` excluded)."""
    # The generator keeps the parse in one place; otherwise it would run once for every field.
    parsed = objects.select("*", F.explode(F.array(F.from_json(one_line(F.col("body")), schemas.EVENT_SCHEMA))).alias("_parsed"))
    return parsed.select(*objects.columns, *[F.col("_parsed").getField(name).alias(name) for name in _BODY_FIELDS])


def write_lake(objects: DataFrame, path: str) -> None:
    """Add objects under their four partition keys; stored ones are not changed.

    ``objects`` holds ``body, event_type, year, month, day`` and optionally
    ``stored_at`` (the write time is used when absent), one row per object
    key. The event fields are taken from ``objects`` when it has them and
    read from the body otherwise; lake rows without a body get the JSON of their
    fields. The text of the message, ``data``, is stored only where encoding the
    body does not give it again.

    What follows from other columns is computed after each partition's rows were
    brought together, so that it is not shuffled.
    """
    if "data" in objects.columns:
        objects = objects.withColumn("data", F.when(F.col("data") != encode_utf8_base64(one_line(F.col("body"))), F.col("data")))
    write_objects(objects.hint("rebalance", *schemas.PARTITION_KEYS), path)


def write_objects(objects: DataFrame, path: str) -> None:
    """``write_lake`` for rows that are already distributed: each task adds a file to every partition it has rows of."""
    if "body" not in objects.columns:
        objects = snapshot_objects(objects)
    if not all(name in objects.columns for name in _BODY_FIELDS):
        objects = _with_body_fields(objects.drop(*_BODY_FIELDS))
    stored_at = F.col("stored_at") if "stored_at" in objects.columns else F.current_timestamp()
    published = F.col("publish_time") if "publish_time" in objects.columns else F.lit(None)
    sent = F.col("data") if "data" in objects.columns else F.lit(None)
    body = one_line(F.col("body"))
    rows = objects.select(
        F.when(~body.eqNullSafe(_fields_json()), body).alias("body"),
        *_BODY_FIELDS,
        stored_at.alias("stored_at"),
        published.cast("timestamp").alias("publish_time"),
        sent.cast("string").alias("data"),
        *schemas.PARTITION_KEYS,
    )
    (
        rows.write.mode("append")
        .options(**FILE_OPTIONS)
        .partitionBy(*schemas.PARTITION_KEYS)
        .parquet(path)
    )


def add_arrivals(spark: SparkSession, objects: DataFrame, path: str) -> None:
    """Add objects that arrived after the lake was written; readers take them in the place of older versions.

    If the lake was compacted more than once while they were written, readers
    have moved past their number, and they are written again under the new one.
    """
    generation = _generation(spark, path)[0]
    while True:
        write_lake(objects, own_folder(f"{path}/{ARRIVALS}/generation={generation}"))
        latest = _generation(spark, path)[0]
        if latest <= generation + 1:
            return
        generation = latest


def replace_day(spark: SparkSession, objects: DataFrame, path: str, day: tuple[str, str, str]) -> None:
    """Put ``objects`` in the place of everything that the lake holds for one written day.

    The objects are added first, then the day's older ones stop counting. A run
    that stops in between leaves the old day with the new versions, and can be repeated.
    """
    now = datetime.now(timezone.utc)
    add_arrivals(spark, objects.where(_on_days({day})).withColumn("stored_at", F.lit(now)), path)
    add_rows(spark.createDataFrame([(*day, now)], REPLACED_SCHEMA), f"{path}/{REPLACED_DAYS}")


def erase_from_lake(spark: SparkSession, path: str, user_id: str) -> None:
    """Hide every object of a user published up to now, also if it is delivered again.

    The stored files are left behind by the next ``fold_arrivals`` or ``compact_lake``.
    """
    row = spark.createDataFrame([(user_id,)], "user_id string").select(lower_ascii(F.col("user_id")).alias("erased_id"), F.lit(datetime.now(timezone.utc)).alias("erased_at"))
    add_rows(row, f"{path}/{ERASED_USERS}")


def snapshot_objects(rows: DataFrame) -> DataFrame:
    """Lake objects for lake rows: each body is the JSON of the row's non-NULL event fields.

    Used to load a lake snapshot table (event fields, path columns and
    ``stored_at``) into lake storage, for a restore or a migration.
    """
    body = F.to_json(F.struct(*[F.col(name) for name in schemas.EVENT_FIELDS]))
    extra = ["stored_at"] if "stored_at" in rows.columns else []
    return rows.select(body.alias("body"), *_BODY_FIELDS, *schemas.PARTITION_KEYS, *extra)


def read_json_lake(spark: SparkSession, path: str) -> DataFrame:
    """Lake rows, as from ``read_lake``, of a lake that holds newline-delimited JSON objects.

    The folders are the same; a file's modification time stands for ``stored_at``.
    """
    partitions = [T.StructField(name, T.StringType()) for name in schemas.PARTITION_KEYS]
    fields = [f for f in schemas.EVENT_SCHEMA.fields if f.name != "event_type"]
    rows = spark.read.schema(T.StructType(fields + partitions)).json(path)
    return rows.select(*schemas.LAKE_COLUMNS, F.col("_metadata.file_modification_time").alias("stored_at"))


def adopt_json_lake(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Store a lake of newline-delimited JSON objects as a lake of this library at ``target``, and read it back.

    Every line is kept whole as the object's body, unknown members included. The
    folder names give the path columns, and ``source`` stays as it is.
    """
    line = T.StructType([T.StructField(name, T.StringType()) for name in ["body", *schemas.PARTITION_KEYS]])
    stored_at = F.col("_metadata.file_modification_time").alias("stored_at")
    objects = spark.read.schema(line).text(source).select("body", *schemas.PARTITION_KEYS, stored_at)
    write_lake(objects.where(F.trim("body") != ""), target)
    return read_lake(spark, target)


def _write_compacted(objects: DataFrame, target: str) -> None:
    (
        objects.hint("rebalance", *schemas.PARTITION_KEYS)
        .write.mode("errorifexists")
        .options(**FILE_OPTIONS)
        .partitionBy(*schemas.PARTITION_KEYS)
        .parquet(target)
    )


def fold_arrivals(spark: SparkSession, path: str) -> None:
    """Compact the lake in its place, while messages may arrive and readers read.

    The next generation is written in full and then announced, so readers see the
    old files or all of the new ones. One compaction may run at a time. The files
    of earlier generations are left to the storage's lifecycle rule.
    """
    generation = _generation(spark, path)[0]
    folder = f"generation-{uuid4().hex[:12]}"
    _write_compacted(_stored_objects(spark, path), f"{path}/{GENERATIONS}/{folder}")
    row = spark.createDataFrame([(generation + 1, folder)], GENERATION_SCHEMA)
    add_rows(row, f"{path}/{GENERATIONS}/written")


def compact_lake(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Write a lake, arrivals included, as a new lake of few large files per partition, no object changed.

    ``source`` stays as it is, and what arrives there from now on is not in
    ``target``; use ``fold_arrivals`` for a lake that is in use. Every column,
    ``stored_at`` included, is carried over. Returns ``target`` read back.
    """
    _write_compacted(_stored_objects(spark, source), target)
    return read_lake(spark, target)
