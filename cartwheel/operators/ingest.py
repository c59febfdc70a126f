"""Message validation: decode, parse, validate, key and deduplicate.

Every step is a column expression over a whole table or micro-batch, so
decoding through keying is one narrow stage; only deduplication shuffles.
The first failing step decides a message's verdict.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel import schemas
from cartwheel.functions.codec import decode_base64_utf8, parse_wrapped, wrapped_fields, wrapped_is_object
from cartwheel.functions.timeparse import is_iso_timestamp, written_day, written_month, written_year
from cartwheel.sources.lake import object_key

VALID = "valid"
DECODE_ERROR = "decode_error"
PARSE_ERROR = "parse_error"
MISSING_FIELD = "missing_field"
BAD_TIMESTAMP = "bad_timestamp"

# Error text of a message without a usable timestamp or event type.
MISSING_FIELD_ERROR = "Missing 'timestamp' or 'event_type'"
DECODE_ERROR_TEXT = "Message data is not base64 of UTF-8 text"
PARSE_ERROR_TEXT = "Payload is not a single JSON object"
# Placeholder payload of a message that could not be decoded.
UNKNOWN_PAYLOAD = "Unknown payload"


def assess_messages(messages: DataFrame) -> DataFrame:
    """Decode, parse and judge every message in one pass.

    Keeps the input columns and adds ``payload, decoded, is_object``, the
    thirteen event fields, ``status, error`` and, for valid events, the
    path keys ``year, month, day`` of the date as written.
    """
    decoded = messages.withColumn("payload", decode_base64_utf8(F.col("data")))
    return judge_payloads(decoded, messages.columns + ["payload"])


def judge_payloads(texts: DataFrame, keep: list[str]) -> DataFrame:
    """Parse and validate the ``payload`` texts of ``texts`` (NULL meaning undecodable).

    Returns the ``keep`` columns with ``payload, decoded, is_object``, the
    event fields, ``status, error, year, month, day``.
    """
    # The parse runs inside a one-row generator: filters on the verdict stop
    # above it instead of being pushed down with the parse inlined into them.
    parsed = texts.select(
        *keep,
        F.explode(F.array(parse_wrapped(F.col("payload"), schemas.EVENT_SCHEMA))).alias("_parsed"),
    )
    parsed = parsed.withColumn("_fields", wrapped_fields(F.col("_parsed")))
    fields = parsed.select(
        *[name for name in keep if name != "payload"],
        "payload",
        F.col("payload").isNotNull().alias("decoded"),
        wrapped_is_object(F.col("_parsed")).alias("is_object"),
        *[F.col("_fields").getField(name).alias(name) for name in schemas.EVENT_FIELDS],
    )
    missing = (F.coalesce(F.col("timestamp"), F.lit("")) == "") | (
        F.coalesce(F.col("event_type"), F.lit("")) == ""
    )
    status = (
        F.when(~F.col("decoded"), F.lit(DECODE_ERROR))
        .when(~F.col("is_object"), F.lit(PARSE_ERROR))
        .when(missing, F.lit(MISSING_FIELD))
        .when(~is_iso_timestamp(F.col("timestamp")), F.lit(BAD_TIMESTAMP))
        .otherwise(F.lit(VALID))
    )
    judged = fields.withColumn("status", status)
    error = (
        F.when(F.col("status") == DECODE_ERROR, F.lit(DECODE_ERROR_TEXT))
        .when(F.col("status") == PARSE_ERROR, F.lit(PARSE_ERROR_TEXT))
        .when(F.col("status") == MISSING_FIELD, F.lit(MISSING_FIELD_ERROR))
        .when(
            F.col("status") == BAD_TIMESTAMP,
            F.concat(F.lit("Invalid isoformat string: '"), F.col("timestamp"), F.lit("'")),
        )
    )
    is_valid = F.col("status") == VALID
    return judged.select(
        "*",
        error.alias("error"),
        F.when(is_valid, written_year(F.col("timestamp"))).alias("year"),
        F.when(is_valid, written_month(F.col("timestamp"))).alias("month"),
        F.when(is_valid, written_day(F.col("timestamp"))).alias("day"),
    )


def decode_messages(messages: DataFrame) -> DataFrame:
    """``message_id, publish_time, decoded, payload``: the UTF-8 text of each base64 body."""
    decoded = messages.withColumn("payload", decode_base64_utf8(F.col("data")))
    return decoded.select(
        "message_id", "publish_time", F.col("payload").isNotNull().alias("decoded"), "payload"
    )


def parse_events(messages: DataFrame) -> DataFrame:
    """For every decodable message: ``message_id, is_object`` and the thirteen typed event fields."""
    assessed = assess_messages(messages).where(F.col("decoded"))
    return assessed.select("message_id", "is_object", *schemas.EVENT_FIELDS)


def validate_events(messages: DataFrame) -> DataFrame:
    """Every message's verdict: ``message_id, publish_time, status, error, event_type, timestamp``."""
    return assess_messages(messages).select(
        "message_id", "publish_time", "status", "error", "event_type", "timestamp"
    )


def valid_events(assessed: DataFrame) -> DataFrame:
    """The valid rows of an assessed batch."""
    return assessed.where(F.col("status") == VALID)


def add_partition_keys(messages: DataFrame) -> DataFrame:
    """Valid events with the lake path keys of the date as written, offsets ignored."""
    return valid_events(assess_messages(messages)).select(
        "message_id", "event_id", "event_type", "timestamp", "year", "month", "day"
    )


def latest_per_object(valid: DataFrame) -> DataFrame:
    """One row per lake object key, the latest ``publish_time`` winning, ties to the greater body text.

    An aggregation rather than a window: ``max`` of a struct is combined on
    the map side, so a key holding a large share of all rows (id-less events
    of a busy day) is reduced before the shuffle instead of being sorted in
    one task.
    """
    carried = ["publish_time", "data", "message_id", "payload"] + [
        name for name in schemas.EVENT_FIELDS if name != "event_type"
    ]
    winner = F.max(F.struct(*[F.col(name) for name in carried])).alias("_winner")
    grouped = valid.groupBy(
        "event_type", "year", "month", "day", object_key(F.col("event_id")).alias("_key")
    ).agg(winner)
    return grouped.select(
        "event_type", "year", "month", "day", *[F.col(f"_winner.{name}").alias(name) for name in carried]
    )


def deduplicate_events(messages: DataFrame) -> DataFrame:
    """One valid event per lake object key among the deliveries, the last arrival winning."""
    winners = latest_per_object(valid_events(assess_messages(messages)))
    return winners.select(
        "event_type",
        "year",
        "month",
        "day",
        "event_id",
        "message_id",
        "publish_time",
        *[name for name in schemas.EVENT_FIELDS if name not in ("event_id", "event_type")],
    )


def rejected_records(assessed: DataFrame) -> DataFrame:
    """Rejected rows of an assessed batch as ``message_id, status, error, payload``.

    The payload is the decoded text, or ``Unknown payload`` when the body
    could not be decoded.
    """
    return assessed.where(F.col("status") != VALID).select(
        "message_id",
        "status",
        "error",
        F.coalesce(F.col("payload"), F.lit(UNKNOWN_PAYLOAD)).alias("payload"),
    )


def route_rejected(messages: DataFrame) -> DataFrame:
    """Quarantine records for every rejected message."""
    return rejected_records(assess_messages(messages))


def replay_quarantine(records: DataFrame) -> DataFrame:
    """Quarantine records whose payload passes parsing and validation today.

    Each payload other than ``Unknown payload`` is judged as decoded message
    text; records that pass (such as events rejected by a storage failure)
    are returned with their object key fields, the others not at all.
    """
    texts = records.where(F.col("payload") != F.lit(UNKNOWN_PAYLOAD)).select("object_name", "payload")
    judged = judge_payloads(texts, ["object_name", "payload"])
    return valid_events(judged)


def recovered_events(records: DataFrame) -> DataFrame:
    """``object_name, event_id, event_type, timestamp, year, month, day`` of replayable records."""
    return replay_quarantine(records).select(
        "object_name", "event_id", "event_type", "timestamp", "year", "month", "day"
    )
