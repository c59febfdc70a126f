"""Snapshot tables kept as ``<root>/<name>.parquet``, read with their fixed schemas.

A warehouse folder holds one Parquet table per name: ``lake_events`` (the
lake's rows with their path columns and write time), ``event_messages``,
``quarantine_records`` and ``product_catalog``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cartwheel import schemas

SCHEMAS = {
    "lake_events": schemas.LAKE_SCHEMA,
    "event_messages": schemas.MESSAGE_SCHEMA,
    "quarantine_records": schemas.QUARANTINE_SCHEMA,
    "product_catalog": schemas.CATALOG_SCHEMA,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` under ``root`` with its declared schema (column pruning reaches the scan)."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(root, name))


def lake_events(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, "lake_events")


def event_messages(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, "event_messages")


def quarantine_records(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, "quarantine_records")


def product_catalog(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, "product_catalog")
