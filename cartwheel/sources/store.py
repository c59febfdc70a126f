"""Stored Parquet tables for facts, reports and check results."""

from __future__ import annotations

from uuid import uuid4

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from cartwheel.session import scratch_dir


def _gathered(df: DataFrame, partition_by: list[str] | None) -> DataFrame:
    """``df`` with each partition's rows brought together, so that a partition gets few files."""
    return df.hint("rebalance", *partition_by) if partition_by else df


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Replace a whole table, partitioned by ``partition_by`` when given."""
    df = _gathered(df, partition_by)
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def append_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Add rows to a table; stored rows are not changed."""
    df = _gathered(df, partition_by)
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def own_folder(path: str) -> str:
    """A new folder below ``path`` for one write, read together with all others as one table.

    Writers that append to one folder at the same time remove each other's
    temporary files; with a folder of its own each is safe.
    """
    return f"{path}/write={uuid4().hex}"


def add_rows(df: DataFrame, path: str) -> None:
    """Add a few rows to a table that other jobs may add to at the same time."""
    df.coalesce(1).write.parquet(own_folder(path))


def replace_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Replace exactly the partitions present in ``df``; every other partition stays as stored.

    Each partition folder is swapped as a whole when the job commits, so a
    reader sees the old or the new content of a partition, never a mix.
    """
    (
        _gathered(df, partition_by)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def staged(spark: SparkSession, rows: DataFrame, label: str) -> DataFrame:
    """``rows`` written to the session's shared scratch folder and read back."""
    path = scratch_dir(spark, label)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def read_table(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame | None:
    """The stored table at ``path``, or None when nothing is stored there."""
    try:
        df = spark.read.schema(schema).format(fmt).load(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return df.select(*schema.fieldNames())


def stored_rows(spark: SparkSession, path: str, schema: T.StructType) -> int | None:
    """Row count of the stored table, or None when nothing is stored."""
    df = read_table(spark, path, schema)
    return None if df is None else df.count()
