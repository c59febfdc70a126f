"""The four fact tables, built from staged events (see ``staging.stage_events``).

Each takes staged events of any of the four types and keeps those it
needs, so one lake scan can feed a fact, and a date slice of staged events
builds the matching slice of a fact for incremental refreshes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartwheel import schemas
from cartwheel.functions.money import exact_sum, from_units, to_units
from cartwheel.operators.staging import with_ad_defaults


def _type() -> F.Column:
    return F.col("event_type")


def fct_user_sessions(events: DataFrame) -> DataFrame:
    """Activity, revenue and flags per user per UTC day.

    A session is a (``date_key``, ``user_id``) group over all four event
    types: ``session_id`` is ignored and midnight splits a visit. Revenue is
    the price of purchases and 0 for other events. Every aggregate is
    combined on the map side, so a shopper holding a large share of all
    events is reduced before the shuffle.
    """
    rows = events.where(_type().isin(*schemas.EVENT_TYPES))
    grouped = rows.groupBy(F.col("date_key").alias("session_date"), "user_id").agg(*_activity())
    return grouped.select("session_date", "user_id", *_activity_columns())


def _activity() -> list[F.Column]:
    """Aggregates of any group of events: first and last time, events per type and purchase revenue."""
    revenue = F.when(_type() == schemas.PURCHASE, F.col("price")).otherwise(F.lit(0.0))
    return [
        F.min("occurred_at").alias("session_start_at"),
        F.max("occurred_at").alias("session_end_at"),
        F.count_if(_type() == schemas.PAGE_VIEW).alias("total_page_views"),
        F.count_if(_type() == schemas.ADD_TO_CART).alias("total_cart_adds"),
        F.count_if(_type() == schemas.PURCHASE).alias("total_purchases"),
        F.count_if(_type() == schemas.AD_CLICK).alias("total_ad_clicks"),
        exact_sum(revenue).alias("total_session_revenue"),
        F.count(F.lit(1)).alias("_events"),
    ]


def _activity_columns() -> list[F.Column | str]:
    """The columns that ``_activity`` gives, with duration and flags."""
    return [
        "session_start_at",
        "session_end_at",
        F.timestamp_diff("SECOND", "session_start_at", "session_end_at").alias("session_duration_seconds"),
        "total_page_views",
        "total_cart_adds",
        "total_purchases",
        "total_ad_clicks",
        "total_session_revenue",
        (F.col("total_purchases") > 0).alias("is_buyer"),
        (F.col("total_ad_clicks") > 0).alias("is_ad_traffic"),
        ((F.col("_events") == 1) & (F.col("total_purchases") == 0)).alias("is_bounce"),
    ]


def session_funnel_by_visit(events: DataFrame) -> DataFrame:
    """How far each visit (``session_id``) got, with the measures of ``fct_user_sessions``.

    ``user_days`` counts the rows of ``fct_user_sessions`` that the visit
    touches. Events without a session form one visit.
    """
    rows = events.where(_type().isin(*schemas.EVENT_TYPES))
    user_days = F.count_distinct(F.struct("date_key", "user_id")).alias("user_days")
    journey = (
        F.when(F.col("total_purchases") > 0, "purchase")
        .when(F.col("total_cart_adds") > 0, "cart_abandon")
        .when(F.col("total_page_views") > 0, "browse")
        .otherwise("ad_click_only")
    )
    visits = rows.groupBy("session_id").agg(user_days, *_activity())
    return visits.select("session_id", journey.alias("journey"), "user_days", *_activity_columns())


def fct_daily_product_performance(events: DataFrame) -> DataFrame:
    """View, cart and purchase funnel per UTC day, location and product, anchored on views.

    One row per page-view group of (``date_key, location, product_id,
    product_name, category``). Carts and purchases are matched on the first
    three keys only, where NULL never matches: carts and purchases without a
    view that day are dropped, and a product shown under two names in a
    cell gives two rows carrying the same cart and purchase figures.

    Plan: one scan of all three types, one map-side-combined aggregation to
    cells (views keep their name and category, carts and purchases do not),
    then a window over (date, location, product) that hands each view group
    its cell's cart and purchase totals. This replaces three aggregations
    and two outer joins, and only aggregated rows are shuffled.
    """
    funnel_types = [schemas.PAGE_VIEW, schemas.ADD_TO_CART, schemas.PURCHASE]
    rows = events.where(_type().isin(*funnel_types))
    is_view = _type() == schemas.PAGE_VIEW
    cells = rows.groupBy(
        "date_key",
        "location",
        "product_id",
        "event_type",
        F.when(is_view, F.col("product_name")).alias("product_name"),
        F.when(is_view, F.col("category")).alias("category"),
    ).agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum(to_units(F.col("price"))).alias("_units"),
    )
    cell = Window.partitionBy("date_key", "location", "product_id")
    keys_present = (
        F.col("date_key").isNotNull() & F.col("location").isNotNull() & F.col("product_id").isNotNull()
    )

    def cell_total(event_type: str, value: str) -> F.Column:
        return F.when(keys_present, F.sum(F.when(_type() == event_type, F.col(value))).over(cell))

    spread = cells.select(
        "*",
        cell_total(schemas.ADD_TO_CART, "_n").alias("_adds"),
        cell_total(schemas.PURCHASE, "_n").alias("_purchases"),
        cell_total(schemas.PURCHASE, "_units").alias("_revenue_units"),
    ).where(is_view)
    total_purchases = F.coalesce(F.col("_purchases"), F.lit(0)).cast("long")
    return spread.select(
        "date_key",
        "location",
        "product_id",
        "product_name",
        "category",
        F.col("_n").alias("total_views"),
        F.coalesce(F.col("_adds"), F.lit(0)).cast("long").alias("total_adds"),
        total_purchases.alias("total_purchases"),
        F.coalesce(from_units(F.col("_revenue_units")), F.lit(0.0)).alias("daily_revenue"),
        F.when(total_purchases > 0, total_purchases / F.col("_n")).alias("view_to_purchase_rate"),
    )


def _ad_clicks(events: DataFrame) -> DataFrame:
    return with_ad_defaults(events.where(_type() == schemas.AD_CLICK))


def _campaign_keys() -> list:
    return [F.col("date_key").alias("click_date"), "ad_source", "campaign_id", "location"]


def fct_ad_campaigns(events: DataFrame) -> DataFrame:
    """Distinct clicks and distinct users per UTC day, ad source, campaign and location (exact)."""
    return _ad_clicks(events).groupBy(*_campaign_keys()).agg(
        F.count_distinct("event_id").alias("total_clicks"),
        F.count_distinct("user_id").alias("unique_users_reached"),
    )


# Relative standard deviation of the reach sketches: about 1.6% with 4,096 registers.
APPROX_RSD = 0.02


def fct_ad_campaigns_approx(events: DataFrame, rsd: float = APPROX_RSD) -> DataFrame:
    """Campaign reach with HyperLogLog++ distinct counts, for very large click volumes.

    Same groups as ``fct_ad_campaigns``; each count is an estimate. Sketches
    merge on the map side, so no distinct values are shuffled.
    """
    return _ad_clicks(events).groupBy(*_campaign_keys()).agg(
        F.approx_count_distinct("event_id", rsd).cast("long").alias("total_clicks"),
        F.approx_count_distinct("user_id", rsd).cast("long").alias("unique_users_reached"),
    )


def fct_sales_transactions(events: DataFrame) -> DataFrame:
    """One row per purchase event: id, user, time, product name, revenue and location."""
    return events.where(_type() == schemas.PURCHASE).select(
        F.col("event_id").alias("transaction_id"),
        "user_id",
        F.col("occurred_at").alias("transaction_time"),
        "product_name",
        F.col("price").alias("revenue"),
        "location",
    )


USER_SESSIONS_SCHEMA = T.StructType(
    [
        T.StructField("session_date", T.DateType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("session_start_at", T.TimestampType()),
        T.StructField("session_end_at", T.TimestampType()),
        T.StructField("session_duration_seconds", T.LongType()),
        T.StructField("total_page_views", T.LongType()),
        T.StructField("total_cart_adds", T.LongType()),
        T.StructField("total_purchases", T.LongType()),
        T.StructField("total_ad_clicks", T.LongType()),
        T.StructField("total_session_revenue", T.DoubleType()),
        T.StructField("is_buyer", T.BooleanType()),
        T.StructField("is_ad_traffic", T.BooleanType()),
        T.StructField("is_bounce", T.BooleanType()),
    ]
)

PRODUCT_PERFORMANCE_SCHEMA = T.StructType(
    [
        T.StructField("date_key", T.DateType()),
        T.StructField("location", T.StringType()),
        T.StructField("product_id", T.StringType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("total_views", T.LongType()),
        T.StructField("total_adds", T.LongType()),
        T.StructField("total_purchases", T.LongType()),
        T.StructField("daily_revenue", T.DoubleType()),
        T.StructField("view_to_purchase_rate", T.DoubleType()),
    ]
)

AD_CAMPAIGNS_SCHEMA = T.StructType(
    [
        T.StructField("click_date", T.DateType()),
        T.StructField("ad_source", T.StringType()),
        T.StructField("campaign_id", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("total_clicks", T.LongType()),
        T.StructField("unique_users_reached", T.LongType()),
    ]
)

SALES_TRANSACTIONS_SCHEMA = T.StructType(
    [
        T.StructField("transaction_id", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("transaction_time", T.TimestampType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("revenue", T.DoubleType()),
        T.StructField("location", T.StringType()),
    ]
)


def dim_users(events: DataFrame) -> DataFrame:
    """One row per user: first and last activity, visits, the ad that first brought the user, latest device and place.

    Events without a readable time count only as visits.
    """
    rows = with_ad_defaults(events.where(F.col("user_id").isNotNull()))
    timed = F.col("occurred_at").isNotNull()

    def latest(name: str) -> Column:
        return F.max(F.when(timed & F.col(name).isNotNull(), F.struct("occurred_at", name))).alias(name)

    # Grouping by visit first spares distinct counts, which copy and sort every row once for each of them.
    visits = rows.groupBy("user_id", "session_id").agg(
        F.sort_array(F.collect_set("date_key")).alias("days"),
        F.min("occurred_at").alias("first_seen_at"),
        F.max("occurred_at").alias("last_seen_at"),
        F.min(F.when(timed & (F.col("event_type") == schemas.AD_CLICK), F.struct("occurred_at", "ad_source", "campaign_id"))).alias("click"),
        latest("device"),
        latest("location"),
    )
    return visits.groupBy("user_id").agg(
        F.min("first_seen_at").alias("first_seen_at"),
        F.max("last_seen_at").alias("last_seen_at"),
        F.count("session_id").alias("total_visits"),
        F.size(F.array_distinct(F.flatten(F.collect_set("days")))).cast("long").alias("active_days"),
        F.min("click")["ad_source"].alias("first_ad_source"),
        F.min("click")["campaign_id"].alias("first_campaign_id"),
        F.max("device")["device"].alias("last_device"),
        F.max("location")["location"].alias("last_location"),
    )
