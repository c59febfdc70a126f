"""What became of delivered messages, and what their events bring with them.

Every message leaves one trace: where its event lies in the lake, which later
message took that place, or why it was rejected. The others warn before the facts
go wrong: of event ids that the lake holds twice, and of fields that no table reads.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwheel import schemas
from cartwheel.operators.ingest import VALID, assess_messages, latest_per_object, valid_events
from cartwheel.sources.lake import object_key

STORED = "stored"
REPLACED = "replaced"

OBJECT = [*schemas.PARTITION_KEYS, "object_id"]


def _object_path() -> Column:
    folders = [F.concat(F.lit(f"{name}="), F.col(name)) for name in schemas.PARTITION_KEYS]
    return F.concat_ws("/", *folders, F.concat("object_id", F.lit(".json")))


def _lake_objects(lake: DataFrame) -> DataFrame:
    return lake.withColumn("object_id", object_key(F.col("event_id")))


def trace_messages(messages: DataFrame, lake: DataFrame) -> DataFrame:
    """One row per message id: ``message_id, deliveries, outcome, object_path, replaced_by, was_in_lake``.

    ``lake`` is the lake before the messages are ingested. The outcome is ``stored``,
    ``replaced`` or the verdict of a rejected message, for which the rest is NULL.
    """
    latest = F.max(F.struct("publish_time", "data")).alias("latest")
    single = messages.groupBy("message_id").agg(F.count("*").alias("deliveries"), latest)
    judged = assess_messages(single.select("message_id", "deliveries", "latest.*"))
    judged = judged.withColumn("object_id", object_key(F.col("event_id")))
    # The generator keeps the verdict's long expression from being repeated wherever its result is used.
    columns = ["message_id", "deliveries", "publish_time", "data", "status", *OBJECT]
    judged = judged.select(F.inline(F.array(F.struct(*columns))))

    # Combined before the shuffle, so that one path may hold any share of the messages.
    winner = F.max(F.struct("publish_time", "data", "message_id"))["message_id"].alias("winner")
    winners = valid_events(judged).groupBy(*OBJECT).agg(winner)
    held = _lake_objects(lake).select(*OBJECT).join(winners, OBJECT, "left_semi").distinct()
    winners = winners.join(held.withColumn("held", F.lit(True)), OBJECT, "left")

    # Rejected messages have no path keys and so find no winner.
    traced = judged.select("message_id", "deliveries", "status", *OBJECT).join(winners, OBJECT, "left")
    valid, won = F.col("status") == VALID, F.col("winner") == F.col("message_id")
    return traced.select(
        "message_id",
        "deliveries",
        F.when(~valid, F.col("status")).when(won, STORED).otherwise(REPLACED).alias("outcome"),
        F.when(valid, _object_path()).alias("object_path"),
        F.when(valid & ~won, F.col("winner")).alias("replaced_by"),
        F.when(valid, F.coalesce("held", F.lit(False))).alias("was_in_lake"),
    )


def reused_event_ids(messages: DataFrame, lake: DataFrame) -> DataFrame:
    """Objects that ingesting ``messages`` writes and whose event id another object of the lake carries too.

    Adds how many ``other_objects`` carry it, and how many of them have the same type.
    Only lake rows with a written id are compared, at most one for each type and day.
    """
    written = latest_per_object(valid_events(assess_messages(messages))).withColumn("object_id", object_key(F.col("event_id")))
    written = written.select(*OBJECT, "event_id", F.lit(True).alias("written"))
    held = _lake_objects(lake).join(written.select("object_id"), "object_id", "left_semi")
    both = written.union(held.select(*OBJECT, "event_id", F.lit(False)))
    after = both.groupBy(*OBJECT).agg(F.max(F.struct("written", "event_id")).alias("object"))
    after = after.select(*schemas.PARTITION_KEYS, "object.*").where(F.col("event_id").isNotNull())
    others = F.count("*").over(Window.partitionBy("event_id")) - 1
    same_type = F.count("*").over(Window.partitionBy("event_id", "event_type")) - 1
    counted = after.withColumns({"other_objects": others, "same_type_objects": same_type})
    return counted.where("written and other_objects > 0").select(*schemas.OBJECT_KEY, "other_objects", "same_type_objects")


def payload_fields(messages: DataFrame) -> DataFrame:
    """Fields that valid messages carry, by event type and JSON type, and whether the event schema knows them.

    Of a name that an object repeats the last value counts, for which the session's
    reader of JSON variants is set to accept repeated names.
    """
    messages.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    valid = valid_events(assess_messages(messages.dropDuplicates(["message_id"])))
    members = F.try_parse_json("payload").cast("map<string,variant>")
    fields = valid.select("event_type", "publish_time", F.explode(members).alias("field", "value"))
    found = F.coalesce(F.schema_of_variant("value"), F.lit("VOID"))
    json_type = F.lit("number")
    for name, start in {"string": "STRING", "boolean": "BOOLEAN", "object": "OBJECT", "array": "ARRAY", "null": "VOID"}.items():
        json_type = F.when(found.startswith(start), name).otherwise(json_type)
    expected = F.when(F.col("field") == "price", "number").otherwise("string")
    status = (
        F.when(~F.col("field").isin(schemas.EVENT_FIELDS), "new")
        .when(~F.col("json_type").isin("null") & (F.col("json_type") != expected), "mistyped")
        .otherwise("known")
    )
    counted = fields.groupBy("event_type", "field", json_type.alias("json_type")).agg(
        F.count("*").alias("messages"), F.min("publish_time").alias("first_seen"), F.max("publish_time").alias("last_seen")
    )
    return counted.select("event_type", "field", "json_type", status.alias("status"), "messages", "first_seen", "last_seen")
