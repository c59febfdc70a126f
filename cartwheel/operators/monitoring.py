"""Operational views of the lake, the quarantine and the message stream."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.functions.money import exact_sum
from cartwheel.functions.timeparse import to_instant, utc_date
from cartwheel.operators.ingest import UNKNOWN_PAYLOAD


def late_arrival_counts(lake: DataFrame) -> DataFrame:
    """Stored events per UTC arrival day and lag in days behind the event's UTC date.

    Sizes the lookback of incremental refreshes: events dated after their
    arrival give negative lags, unreadable times a NULL lag.
    """
    dated = lake.select(
        utc_date(F.col("stored_at")).alias("arrival_date"),
        utc_date(to_instant(F.col("timestamp"))).alias("_date_key"),
        "user_id",
    )
    return dated.groupBy(
        "arrival_date", F.datediff("arrival_date", "_date_key").alias("lag_days")
    ).agg(F.count(F.lit(1)).alias("events"), F.count_distinct("user_id").alias("distinct_users"))


def lake_partition_stats(lake: DataFrame) -> DataFrame:
    """Objects, distinct users and first and last write time per lake partition."""
    return lake.groupBy("event_type", "year", "month", "day").agg(
        F.count(F.lit(1)).alias("objects"),
        F.count_distinct("user_id").alias("distinct_users"),
        F.min("stored_at").alias("first_stored_at"),
        F.max("stored_at").alias("last_stored_at"),
    )


def quarantine_error_summary(records: DataFrame) -> DataFrame:
    """Rejected records per processing day and error text, with distinct and undecodable payloads."""
    return records.groupBy("year", "month", "day", "error").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct("payload").alias("distinct_payloads"),
        F.count_if(F.col("payload") == F.lit(UNKNOWN_PAYLOAD)).alias("undecodable"),
    )


def delivery_stats(messages: DataFrame) -> DataFrame:
    """Per UTC publish day: deliveries, distinct message ids, redeliveries, distinct and NULL bodies."""
    grouped = messages.groupBy(utc_date(F.col("publish_time")).alias("publish_date")).agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count_distinct("message_id").alias("distinct_messages"),
        F.count_distinct("data").alias("distinct_bodies"),
        F.count_if(F.col("data").isNull()).alias("null_bodies"),
    )
    return grouped.select(
        "publish_date",
        "deliveries",
        "distinct_messages",
        (F.col("deliveries") - F.col("distinct_messages")).alias("redeliveries"),
        "distinct_bodies",
        "null_bodies",
    )


def revenue_reconciliation(sessions: DataFrame, sales: DataFrame, product_perf: DataFrame) -> DataFrame:
    """Daily revenue as the user-day table, the sales table and the product funnel count it.

    The three tables are reduced to one value per source and date and then
    combined by one aggregation on the date, not by outer joins. A source
    without rows for a date gives NULL.
    """
    parts = [
        sessions.select(
            F.col("session_date").alias("revenue_date"),
            F.lit(0).alias("_source"),
            F.col("total_session_revenue").alias("_amount"),
        ),
        sales.select(
            utc_date(F.col("transaction_time")).alias("revenue_date"),
            F.lit(1).alias("_source"),
            F.col("revenue").alias("_amount"),
        ),
        product_perf.select(
            F.col("date_key").alias("revenue_date"),
            F.lit(2).alias("_source"),
            F.col("daily_revenue").alias("_amount"),
        ),
    ]
    rows = parts[0].unionByName(parts[1]).unionByName(parts[2]).where(F.col("revenue_date").isNotNull())
    source = F.col("_source")
    return rows.groupBy("revenue_date").agg(
        exact_sum(F.when(source == 0, F.col("_amount"))).alias("session_revenue"),
        exact_sum(F.when(source == 1, F.col("_amount"))).alias("sales_revenue"),
        exact_sum(F.when(source == 2, F.col("_amount"))).alias("funnel_revenue"),
    )
