"""Typed staging views over lake rows.

Staging maps lake rows one to one, adding ``occurred_at`` (the event time
as a UTC instant) and ``date_key`` (its UTC date). It is never stored;
Catalyst inlines it into every model that reads it, so the event-type
filter and the column selection reach the lake scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel import schemas
from cartwheel.functions.timeparse import to_instant, utc_date

PRODUCT_COLUMNS = [
    "event_id",
    "session_id",
    "user_id",
    "product_id",
    "product_name",
    "category",
    "price",
    "location",
    "device",
    "occurred_at",
    "date_key",
]

AD_CLICK_COLUMNS = [
    "event_id",
    "session_id",
    "user_id",
    "occurred_at",
    "date_key",
    "device",
    "location",
    "ad_source",
    "campaign_id",
]

# Defaults of a click without ad source or campaign.
UNKNOWN_SOURCE = "unknown"
ORGANIC_CAMPAIGN = "organic"


def stage_events(lake: DataFrame, event_types: list[str] | None = None) -> DataFrame:
    """Lake rows of the given types (exact match) with ``occurred_at`` and ``date_key`` added."""
    types = event_types or schemas.EVENT_TYPES
    selected = lake.where(F.col("event_type").isin(*types))
    timed = selected.withColumn("occurred_at", to_instant(F.col("timestamp")))
    return timed.withColumn("date_key", utc_date(F.col("occurred_at")))


def stg_page_views(lake: DataFrame) -> DataFrame:
    """Page views with event time and UTC date."""
    return stage_events(lake, [schemas.PAGE_VIEW]).select(*PRODUCT_COLUMNS)


def stg_add_to_cart(lake: DataFrame) -> DataFrame:
    """Cart adds with event time and UTC date."""
    return stage_events(lake, [schemas.ADD_TO_CART]).select(*PRODUCT_COLUMNS)


def stg_purchase(lake: DataFrame) -> DataFrame:
    """Purchases with event time and UTC date."""
    return stage_events(lake, [schemas.PURCHASE]).select(*PRODUCT_COLUMNS)


def with_ad_defaults(events: DataFrame) -> DataFrame:
    """Replace a NULL ad source by ``unknown`` and a NULL campaign by ``organic``."""
    return events.withColumns(
        {
            "ad_source": F.coalesce(F.col("ad_source"), F.lit(UNKNOWN_SOURCE)),
            "campaign_id": F.coalesce(F.col("campaign_id"), F.lit(ORGANIC_CAMPAIGN)),
        }
    )


def stg_ad_clicks(lake: DataFrame) -> DataFrame:
    """Ad clicks with event time, UTC date and defaulted ad source and campaign."""
    return with_ad_defaults(stage_events(lake, [schemas.AD_CLICK])).select(*AD_CLICK_COLUMNS)
