"""Fixed schemas shared by every reader and writer.

Every source is read with an explicit schema: the lake and the message
store are schemaless files, and inference would both cost a pass over the
data and turn zero-padded partition values such as ``month=01`` into
integers.
"""

from pyspark.sql import types as T

# The thirteen event fields, in the order of the event schema.
EVENT_FIELDS = [
    "event_id",
    "event_type",
    "session_id",
    "user_id",
    "timestamp",
    "device",
    "location",
    "product_id",
    "product_name",
    "category",
    "price",
    "ad_source",
    "campaign_id",
]

EVENT_SCHEMA = T.StructType(
    [
        T.StructField(name, T.DoubleType() if name == "price" else T.StringType())
        for name in EVENT_FIELDS
    ]
)

# Lake folders are event_type=/year=/month=/day=; the date is the one written
# in the event's timestamp.
PARTITION_KEYS = ["event_type", "year", "month", "day"]
DATE_KEYS = ["year", "month", "day"]

# One lake object per (event_type, year, month, day, event key).
OBJECT_KEY = PARTITION_KEYS + ["event_id"]

LAKE_SCHEMA = T.StructType(
    EVENT_SCHEMA.fields
    + [T.StructField(name, T.StringType()) for name in DATE_KEYS]
    + [T.StructField("stored_at", T.TimestampType())]
)

LAKE_COLUMNS = EVENT_FIELDS + DATE_KEYS

# A delivered message: broker id, publish time and the base64 body.
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("message_id", T.LongType()),
        T.StructField("publish_time", T.TimestampType()),
        T.StructField("data", T.StringType()),
    ]
)

# Push-delivery envelope: {"message": {"data": ..., "messageId": ..., "publishTime": ...}}.
ENVELOPE_SCHEMA = T.StructType(
    [
        T.StructField(
            "message",
            T.StructType(
                [
                    T.StructField("data", T.StringType()),
                    T.StructField("messageId", T.StringType()),
                    T.StructField("publishTime", T.StringType()),
                ]
            ),
        )
    ]
)

QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("object_name", T.StringType()),
        T.StructField("error", T.StringType()),
        T.StructField("payload", T.StringType()),
        T.StructField("year", T.StringType()),
        T.StructField("month", T.StringType()),
        T.StructField("day", T.StringType()),
    ]
)

CATALOG_SCHEMA = T.StructType(
    [
        T.StructField("product_id", T.StringType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("price", T.DoubleType()),
    ]
)

# The four event types that the models read.
PAGE_VIEW = "page_view"
ADD_TO_CART = "add_to_cart"
PURCHASE = "purchase"
AD_CLICK = "ad_click"
EVENT_TYPES = [AD_CLICK, PAGE_VIEW, ADD_TO_CART, PURCHASE]

# Accepted device values.
DEVICES = ["mobile", "desktop", "tablet"]
