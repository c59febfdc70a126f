"""Data-quality checks and funnel audits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartwheel import schemas
from cartwheel.operators.staging import stage_events

CHECK_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("check_name", T.StringType()),
        T.StructField("failing_rows", T.LongType()),
        T.StructField("passed", T.BooleanType()),
    ]
)

# Grain of each fact table; NULL keys compare equal.
FACT_GRAINS = {
    "fct_user_sessions": ["session_date", "user_id"],
    "fct_daily_product_performance": ["date_key", "location", "product_id"],
    "fct_ad_campaigns": ["click_date", "ad_source", "campaign_id", "location"],
    "fct_sales_transactions": ["transaction_id"],
}

STAGING_VIEWS = {
    "stg_page_views": schemas.PAGE_VIEW,
    "stg_add_to_cart": schemas.ADD_TO_CART,
    "stg_purchase": schemas.PURCHASE,
    "stg_ad_clicks": schemas.AD_CLICK,
}


def _lake_checks(lake: DataFrame) -> DataFrame:
    counts = lake.agg(
        F.count_if(~F.coalesce(F.col("event_type").isin(*schemas.EVENT_TYPES), F.lit(False))).alias(
            "accepted_event_type"
        ),
        F.count_if(F.col("device").isNotNull() & ~F.col("device").isin(*schemas.DEVICES)).alias(
            "accepted_device"
        ),
        F.count_if(F.col("event_id").isNull()).alias("event_id_not_null"),
    )
    return counts.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit("lake_events").alias("table_name"), F.lit(name).alias("check_name"), F.col(name).alias("failing_rows"))
                    for name in ["accepted_event_type", "accepted_device", "event_id_not_null"]
                ]
            )
        ).alias("c")
    ).select("c.*")


def _staging_checks(lake: DataFrame) -> DataFrame:
    """Rows whose non-NULL event id repeats within a staging view, for all four views in one pass."""
    ids = lake.where(F.col("event_type").isin(*schemas.EVENT_TYPES) & F.col("event_id").isNotNull())
    repeats = ids.groupBy("event_type", "event_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    totals = repeats.agg(
        *[
            F.coalesce(F.sum(F.when(F.col("event_type") == event_type, F.col("n"))), F.lit(0)).alias(view)
            for view, event_type in STAGING_VIEWS.items()
        ]
    )
    return totals.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(view).alias("table_name"), F.lit("unique_event_id").alias("check_name"), F.col(view).alias("failing_rows"))
                    for view in STAGING_VIEWS
                ]
            )
        ).alias("c")
    ).select("c.*")


def grain_check(table: DataFrame, table_name: str, grain: list[str], skip_null: bool = False) -> DataFrame:
    """One row: the rows of ``table`` whose grain occurs more than once (NULL equal to NULL).

    With ``skip_null``, rows with a NULL in any grain column are not checked.
    """
    rows = table.select(*grain)
    if skip_null:
        for column in grain:
            rows = rows.where(F.col(column).isNotNull())
    repeats = rows.groupBy(*grain).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    return repeats.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("failing_rows")).select(
        F.lit(table_name).alias("table_name"), F.lit("unique_grain").alias("check_name"), "failing_rows"
    )


def check_quality(lake: DataFrame, facts: dict[str, DataFrame]) -> DataFrame:
    """The quality gate: ``table_name, check_name, failing_rows, passed``, one row per check.

    Checks accepted event types and devices and present event ids on the
    lake, unique event ids in each staging view, and a unique grain in each
    fact table given in ``facts``. Every check yields its row, also when
    nothing fails.
    """
    parts = [_lake_checks(lake), _staging_checks(lake)]
    for name, grain in FACT_GRAINS.items():
        if name in facts:
            parts.append(grain_check(facts[name], name, grain, skip_null=name == "fct_sales_transactions"))
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result.select(
        "table_name",
        "check_name",
        F.col("failing_rows").cast("long").alias("failing_rows"),
        (F.col("failing_rows") == 0).alias("passed"),
    )


def audit_journeys(lake: DataFrame) -> DataFrame:
    """Per visit (``session_id``), flags for events that break the shopping funnel.

    A cart needs an earlier or simultaneous view; a purchase needs both; an
    ad click needs a source and a campaign; a visit should have one user and
    one product. Times are UTC instants and NULL times are ignored. Distinct
    counts above one are tested as ``min <> max``, which combines on the
    map side.
    """
    events = stage_events(lake).where(F.col("session_id").isNotNull())
    t = F.col("event_type")

    def first(event_type: str) -> F.Column:
        return F.min(F.when(t == event_type, F.col("occurred_at")))

    def has(event_type: str) -> F.Column:
        return F.max((t == event_type).cast("int")) == 1

    grouped = events.groupBy("session_id").agg(
        (F.min("user_id") != F.max("user_id")).alias("_several_users"),
        (F.min("product_id") != F.max("product_id")).alias("_several_products"),
        has(schemas.PAGE_VIEW).alias("_has_view"),
        has(schemas.ADD_TO_CART).alias("_has_cart"),
        has(schemas.PURCHASE).alias("_has_purchase"),
        first(schemas.PAGE_VIEW).alias("_first_view"),
        first(schemas.ADD_TO_CART).alias("_first_cart"),
        first(schemas.PURCHASE).alias("_first_purchase"),
        F.max(
            ((t == schemas.AD_CLICK) & (F.col("ad_source").isNull() | F.col("campaign_id").isNull())).cast("int")
        ).alias("_bad_click"),
    )
    def before(earlier: str, later: str) -> F.Column:
        return F.coalesce(F.col(earlier) < F.col(later), F.lit(False))

    flags = grouped.select(
        "session_id",
        F.coalesce(F.col("_several_users"), F.lit(False)).alias("several_users"),
        F.coalesce(F.col("_several_products"), F.lit(False)).alias("several_products"),
        (F.col("_has_cart") & (~F.col("_has_view") | before("_first_cart", "_first_view"))).alias(
            "cart_without_view"
        ),
        (
            F.col("_has_purchase")
            & (
                ~F.col("_has_view")
                | ~F.col("_has_cart")
                | before("_first_purchase", "_first_view")
                | before("_first_purchase", "_first_cart")
            )
        ).alias("purchase_without_view_and_cart"),
        (F.col("_bad_click") == 1).alias("ad_click_incomplete"),
    )
    return flags.withColumn(
        "passes",
        ~(
            F.col("several_users")
            | F.col("several_products")
            | F.col("cart_without_view")
            | F.col("purchase_without_view_and_cart")
            | F.col("ad_click_incomplete")
        ),
    )


def product_name_conflicts(views: DataFrame) -> DataFrame:
    """Day, location and product cells whose page views show more than one (name, category) pair.

    Such cells double-count sales in the product funnel. NULL counts as a
    value; cells with a NULL key are left out.
    """
    keyed = views.where(
        F.col("date_key").isNotNull() & F.col("location").isNotNull() & F.col("product_id").isNotNull()
    )
    pairs = keyed.groupBy("date_key", "location", "product_id", "product_name", "category").agg(
        F.count(F.lit(1)).alias("n")
    )
    cells = pairs.groupBy("date_key", "location", "product_id").agg(
        F.count(F.lit(1)).alias("variants"), F.sum("n").alias("views")
    )
    return cells.where(F.col("variants") > 1)


def unmatched_purchases(purchases: DataFrame, views: DataFrame) -> DataFrame:
    """Purchases that no page view matches on date, location and product (exact; NULL never matches).

    The view side is reduced to its distinct cells before the anti join.
    """
    keys = ["date_key", "location", "product_id"]
    cells = views.select(*keys).distinct()
    unmatched = purchases.join(cells, on=keys, how="left_anti")
    return unmatched.select("event_id", "user_id", "occurred_at", "date_key", "location", "product_id", "price")
