"""Product catalog lookups on stored events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _catalog_side(catalog: DataFrame) -> DataFrame:
    return catalog.select(
        "product_id",
        F.col("product_name").alias("catalog_name"),
        F.col("category").alias("catalog_category"),
        F.col("price").alias("list_price"),
    )


def enrich_events(lake: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every lake row with the catalog's name, category and list price for its product.

    The match on ``product_id`` is exact; rows without a product or with an
    unknown one keep NULL catalog values. The catalog has one row per
    product, so the row count is unchanged.
    """
    joined = lake.join(_catalog_side(catalog), on="product_id", how="left")
    return joined.select(
        "event_id",
        "event_type",
        "year",
        "month",
        "day",
        "product_id",
        "product_name",
        "category",
        "price",
        "catalog_name",
        "catalog_category",
        "list_price",
    )


def catalog_mismatches(lake: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per catalog product with events: how many events disagree with its name, category or price.

    A NULL on one side only counts as a difference.
    """
    joined = lake.select("product_id", "product_name", "category", "price").join(
        _catalog_side(catalog), on="product_id", how="inner"
    )
    return joined.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(~F.col("product_name").eqNullSafe(F.col("catalog_name"))).alias("name_differs"),
        F.count_if(~F.col("category").eqNullSafe(F.col("catalog_category"))).alias("category_differs"),
        F.count_if(~F.col("price").eqNullSafe(F.col("list_price"))).alias("price_differs"),
    )
