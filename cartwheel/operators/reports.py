"""Reports, rebuilt in full from the fact tables or staged events on every run."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwheel import schemas
from cartwheel.functions.money import exact_sum, from_units, safe_divide, to_units
from cartwheel.functions.timeparse import utc_date, utc_hour
from cartwheel.operators.staging import with_ad_defaults

# Spend thresholds of the customer segments, exclusive.
VIP_REVENUE = 500
REGULAR_REVENUE = 100


def rpt_top_products(product_perf: DataFrame) -> DataFrame:
    """Units sold, revenue and average price per product name and category, best earners first."""
    grouped = product_perf.groupBy("product_name", "category").agg(
        F.sum("total_purchases").alias("units_sold"),
        exact_sum(F.col("daily_revenue")).alias("total_revenue"),
    )
    return grouped.select(
        "product_name",
        "category",
        "units_sold",
        "total_revenue",
        safe_divide(F.col("total_revenue"), F.col("units_sold")).alias("avg_price_point"),
    ).orderBy(F.desc("total_revenue"))


def rpt_regional_performance(product_perf: DataFrame) -> DataFrame:
    """Page-view traffic, revenue and revenue per view per location, by revenue descending."""
    grouped = product_perf.groupBy("location").agg(
        F.sum("total_views").alias("traffic"),
        exact_sum(F.col("daily_revenue")).alias("total_revenue"),
    )
    return grouped.select(
        "location",
        "traffic",
        "total_revenue",
        safe_divide(F.col("total_revenue"), F.col("traffic")).alias("revenue_per_view"),
    ).orderBy(F.desc("total_revenue"))


def rpt_customer_ltv(sessions: DataFrame, limit: int = 1000) -> DataFrame:
    """The ``limit`` highest-spending buyers with first purchase day, orders, revenue and segment.

    Only buyer days count, so ``first_seen_date`` is the first purchase
    day. Ties on revenue go to the smaller ``user_id``. The top-k is taken
    per partition and merged, never by sorting all buyers in one task.
    """
    buyers = sessions.where(F.col("is_buyer"))
    grouped = buyers.groupBy("user_id").agg(
        F.min("session_date").alias("first_seen_date"),
        F.sum("total_purchases").alias("lifetime_orders"),
        exact_sum(F.col("total_session_revenue")).alias("lifetime_revenue"),
    )
    revenue = F.col("lifetime_revenue")
    segment = (
        F.when(revenue > VIP_REVENUE, F.lit("VIP"))
        .when(revenue > REGULAR_REVENUE, F.lit("Regular"))
        .otherwise(F.lit("One-Time"))
    )
    return (
        grouped.select(
            "user_id",
            "first_seen_date",
            "lifetime_orders",
            "lifetime_revenue",
            safe_divide(revenue, F.col("lifetime_orders")).alias("avg_order_value"),
            segment.alias("customer_segment"),
        )
        .orderBy(F.desc_nulls_last("lifetime_revenue"), F.asc_nulls_last("user_id"))
        .limit(limit)
    )


def rpt_user_engagement(sessions: DataFrame) -> DataFrame:
    """Daily bounce rate and mean time spent by buyers, browsers and everyone, newest day first."""
    duration = F.col("session_duration_seconds")
    grouped = sessions.groupBy("session_date").agg(
        safe_divide(F.count_if(F.col("is_bounce")), F.count(F.lit(1))).alias("bounce_rate"),
        F.avg(F.when(F.col("is_buyer"), duration)).alias("avg_time_buyers"),
        F.avg(F.when(~F.col("is_buyer"), duration)).alias("avg_time_browsers"),
        F.avg(duration).alias("avg_time_overall"),
    )
    return grouped.orderBy(F.desc("session_date"))


def rpt_peak_traffic_hours(views: DataFrame) -> DataFrame:
    """Page views per UTC weekday and hour with a global rank (ties share a rank and leave gaps).

    The rank window has no partition, but it runs after the aggregation on
    at most 7 x 24 slots, so a single task is safe at any scale.
    """
    day = utc_date(F.col("occurred_at"))
    slots = views.groupBy(
        F.dayofweek(day).alias("_weekday"),
        F.date_format(day, "EEEE").alias("day_name"),
        utc_hour(F.col("occurred_at")).alias("hour_of_day"),
    ).agg(F.count(F.lit(1)).alias("total_events"))
    ranked = slots.withColumn(
        "traffic_rank", F.rank().over(Window.orderBy(F.desc("total_events"))).cast("long")
    )
    return ranked.orderBy("_weekday", "hour_of_day").select(
        "day_name", "hour_of_day", "total_events", "traffic_rank"
    )


def user_retention(sessions: DataFrame) -> DataFrame:
    """Shoppers by the week of their first activity, and the share active in each later week.

    Weeks begin on Sunday. Rows without a user or date are left out.
    """
    day = F.col("session_date")
    weeks = (
        sessions.where(F.col("user_id").isNotNull() & day.isNotNull())
        .select("user_id", F.date_sub(day, F.dayofweek(day) - 1).alias("week"))
        .distinct()
    )
    first = weeks.groupBy("user_id").agg(F.min("week").alias("cohort_week"))
    later = F.floor(F.date_diff("week", "cohort_week") / 7).cast("long")
    active = weeks.join(first, "user_id").groupBy("cohort_week", later.alias("weeks_later")).agg(F.count("*").alias("active_users"))
    sizes = first.groupBy("cohort_week").agg(F.count("*").alias("cohort_users"))
    return active.join(sizes, "cohort_week").select(
        "cohort_week", "weeks_later", "cohort_users", "active_users", safe_divide(F.col("active_users"), F.col("cohort_users")).alias("retention")
    )


def campaign_attribution(events: DataFrame) -> DataFrame:
    """Sales per ad campaign, each purchase credited to the buyer's latest click up to its time.

    Purchases without such a click form a row without source and campaign. The
    search runs within a user's day, and each day starts from the last click of
    the days before, so a very active user is spread over as many tasks as days.
    """
    is_click = F.col("event_type") == schemas.AD_CLICK
    rows = with_ad_defaults(events.where(F.col("event_type").isin(schemas.AD_CLICK, schemas.PURCHASE))).select(
        "user_id", "date_key", "occurred_at", "price", "ad_source", "campaign_id", is_click.alias("is_click")
    )
    rows = rows.withColumn("click", F.when(F.col("is_click"), F.struct("occurred_at", "ad_source", "campaign_id")))
    placed = F.col("user_id").isNotNull() & F.col("occurred_at").isNotNull()

    days_before = Window.partitionBy("user_id").orderBy("date_key").rowsBetween(Window.unboundedPreceding, -1)
    days = rows.where(placed).groupBy("user_id", "date_key").agg(F.max("click").alias("last_click"))
    days = days.select("user_id", "date_key", F.max("last_click").over(days_before).alias("earlier_click"))
    up_to_now = Window.partitionBy("user_id", "date_key").orderBy("occurred_at")
    searched = rows.where(placed).join(days, ["user_id", "date_key"])
    searched = searched.withColumn("credit", F.coalesce(F.max("click").over(up_to_now), "earlier_click"))
    others = rows.where(~placed).withColumn("credit", F.lit(None).cast(searched.schema["credit"].dataType))

    columns = ["user_id", "price", "credit"]
    purchases = searched.where(~F.col("is_click")).select(columns).union(others.where(~F.col("is_click")).select(columns))
    sales = purchases.groupBy(F.col("credit.ad_source"), F.col("credit.campaign_id")).agg(
        F.count("*").alias("purchases"), F.count_distinct("user_id").alias("buyers"), F.sum(to_units(F.col("price"))).alias("units")
    )
    clicks = rows.where(F.col("is_click")).groupBy("ad_source", "campaign_id").agg(F.count("*").alias("clicks"))
    total = {name: F.coalesce(F.sum(name), F.lit(0)) for name in ("clicks", "purchases", "buyers", "units")}
    both = clicks.unionByName(sales, allowMissingColumns=True).groupBy("ad_source", "campaign_id")
    return both.agg(
        *[total[name].alias(name) for name in ("clicks", "purchases", "buyers")], from_units(total["units"]).alias("revenue")
    ).withColumn("revenue_per_click", safe_divide(F.col("revenue"), F.col("clicks")))


def dashboard_sales(sales: DataFrame) -> DataFrame:
    """Sales, buyers and revenue by every choice of day, location and product, down to the grand total.

    ``by_date``, ``by_location`` and ``by_product`` tell a subtotal from a group of missing
    values. Each buyer's sales are added up once, before the subtotals are formed.
    """
    keys = {"by_date": "sale_date", "by_location": "location", "by_product": "product_name"}
    day = utc_date(F.col("transaction_time")).alias("sale_date")
    buyers = sales.groupBy(day, "location", "product_name", "user_id").agg(F.count("*").alias("sales"), F.sum(to_units(F.col("revenue"))).alias("units"))
    totals = buyers.cube(*keys.values()).agg(
        *[(F.grouping(column) == 0).alias(flag) for flag, column in keys.items()],
        F.sum("sales").alias("sales"),
        F.count_distinct("user_id").alias("buyers"),
        F.coalesce(from_units(F.sum("units")), F.lit(0.0)).alias("revenue"),
    )
    return totals.select(*keys, *keys.values(), "sales", "buyers", "revenue")
