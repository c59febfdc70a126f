"""The product dimension: one row per product, so that joins to it never double a sale."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartwheel import schemas

CATALOG_VALUES = {"product_name": "product_name", "category": "category", "list_price": "price"}


def dim_products(events: DataFrame, catalog: DataFrame) -> DataFrame:
    """Name, category and list price of every product in the catalog or in views, cart adds and purchases.

    The catalog's values hold, missing ones included. A product that it lacks has the
    latest values of its events. Adds when events named it, and the range of their prices.
    """
    kinds = [schemas.PAGE_VIEW, schemas.ADD_TO_CART, schemas.PURCHASE]
    named = events.where(F.col("event_type").isin(kinds) & F.col("product_id").isNotNull())

    def latest(name: str) -> Column:
        timed = F.col("occurred_at").isNotNull() & F.col(name).isNotNull()
        return F.max(F.when(timed, F.struct("occurred_at", name)))[name].alias(f"latest_{name}")

    seen = named.groupBy("product_id").agg(
        *[latest(name) for name in CATALOG_VALUES.values()],
        F.min("occurred_at").alias("first_seen_at"),
        F.max("occurred_at").alias("last_seen_at"),
        F.min("price").alias("lowest_price"),
        F.max("price").alias("highest_price"),
    )
    both = catalog.withColumn("listed", F.lit(True)).join(seen, "product_id", "full")
    listed = F.coalesce("listed", F.lit(False))
    values = [F.when(listed, F.col(name)).otherwise(F.col(f"latest_{name}")).alias(column) for column, name in CATALOG_VALUES.items()]
    return both.select("product_id", listed.alias("in_catalog"), *values, "first_seen_at", "last_seen_at", "lowest_price", "highest_price")
