"""Jobs that correct stored data: erase a shopper, repair after an outage, rebuild a day.

Each changes the lake by adding to it and then brings the four fact tables in
line for exactly the UTC dates that changed, however old these are. All can be
run again after a stop, and a second run changes nothing.
"""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartwheel import schemas
from cartwheel.functions.codec import lower_ascii
from cartwheel.functions.money import exact_sum
from cartwheel.functions.timeparse import to_instant, utc_date
from cartwheel.operators import ingest as checks
from cartwheel.plans.incremental import FACTS, fact_date, on_dates, refresh_days
from cartwheel.plans.ingestion import recovered_objects, store_recovered
from cartwheel.sources import lake as lake_io
from cartwheel.sources import quarantine, store

ERASURE_SCHEMA = T.StructType(
    [T.StructField("table_name", T.StringType()), T.StructField("rows_before", T.LongType()), T.StructField("rows_after", T.LongType())]
)


def _event_date() -> F.Column:
    return utc_date(to_instant(F.col("timestamp")))


def _row_counts(spark: SparkSession, lake_path: str, quarantine_path: str, warehouse: str) -> dict[str, int]:
    counts = {"lake": lake_io.read_lake(spark, lake_path).count(), "quarantine": quarantine.read_quarantine(spark, quarantine_path).count()}
    return counts | {name: store.stored_rows(spark, f"{warehouse}/{name}", spec.schema) for name, spec in FACTS.items()}


def erase_user(spark: SparkSession, user_id: str, lake_path: str, quarantine_path: str, warehouse: str) -> DataFrame:
    """Erase one shopper from the lake, the quarantine and the facts: ``table_name, rows_before, rows_after``.

    The case of A-Z in ids does not matter. Quarantine records go if their payload
    contains the id anywhere. Readers stop finding the data at once; the bytes are
    gone when the lake is next compacted and its old files have expired.
    """
    before = _row_counts(spark, lake_path, quarantine_path, warehouse)
    theirs = lake_io.read_lake(spark, lake_path).where(lower_ascii(F.col("user_id")) == lower_ascii(F.lit(user_id)))
    days = {row[0] for row in theirs.select(_event_date()).distinct().collect()}  # bounded by the calendar
    if days:
        lake_io.erase_from_lake(spark, lake_path, user_id)
    quarantine.erase_from_quarantine(spark, quarantine_path, user_id)
    # Facts may hold days whose lake rows an earlier run has hidden before it stopped.
    days |= _days_of_user(spark, warehouse, user_id)
    refresh_days(spark, lake_io.read_lake(spark, lake_path), warehouse, days)
    after = _row_counts(spark, lake_path, quarantine_path, warehouse)
    return spark.createDataFrame([(name, before[name], after[name]) for name in before], ERASURE_SCHEMA)


def _days_of_user(spark: SparkSession, warehouse: str, user_id: str) -> set[date | None]:
    """The UTC dates on which a stored fact still names the user."""
    days: set[date | None] = set()
    for name, spec in FACTS.items():
        if "user_id" in spec.schema.fieldNames():
            rows = store.read_table(spark, f"{warehouse}/{name}", spec.schema)
            theirs = rows.where(lower_ascii(F.col("user_id")) == lower_ascii(F.lit(user_id)))
            days |= {row[0] for row in theirs.select(fact_date(spec)).distinct().collect()}
    return days


def backfill_day(spark: SparkSession, messages: DataFrame, lake_path: str, day: date) -> None:
    """Rebuild one written day of the lake from ``messages``, a complete export of that day.

    Objects of every event type that the export lacks are gone afterwards. Other
    days are neither read nor written.
    """
    written = (f"{day.year:04d}", f"{day.month:02d}", f"{day.day:02d}")
    valid = checks.valid_events(checks.assess_messages(messages))
    of_day = valid.where(F.substring("timestamp", 1, len("2026-01-19")) == "-".join(written))
    objects = checks.latest_per_object(of_day).withColumnRenamed("payload", "body")
    lake_io.replace_day(spark, objects, lake_path, written)


def _recovered_dates(spark: SparkSession, objects: DataFrame, lake_path: str) -> DataFrame:
    """Per UTC date of a recovered or replaced event: ``event_date, recovered_events, added_events``."""
    days = {tuple(row) for row in objects.select(*schemas.DATE_KEYS).distinct().collect()}  # bounded by the calendar
    key = [*schemas.PARTITION_KEYS, lake_io.object_key(F.col("event_id")).alias("_key")]
    held = lake_io.read_objects(spark, lake_path, days).select(*key, _event_date().alias("held_date"), F.lit(True).alias("held"))
    joined = objects.select(*key, _event_date().alias("event_date")).join(held, [*schemas.PARTITION_KEYS, "_key"], "left")
    new = F.when(F.col("held").isNull(), 1).otherwise(0)
    dates = joined.select("event_date", F.lit(1).alias("recovered"), new.alias("added"))
    dates = dates.union(joined.where("held").select("held_date", F.lit(0), F.lit(0)))
    return dates.groupBy("event_date").agg(F.sum("recovered").alias("recovered_events"), F.sum("added").alias("added_events"))


def _facts_on(spark: SparkSession, warehouse: str, days: Collection[date | None]) -> dict[str, DataFrame]:
    tables = {name: store.read_table(spark, f"{warehouse}/{name}", spec.schema) for name, spec in FACTS.items()}
    return {name: table.where(on_dates(fact_date(FACTS[name]), days)) for name, table in tables.items()}


def _restated(old: dict[str, DataFrame], new: dict[str, DataFrame]) -> DataFrame:
    """``event_date, restated_rows``: rows of the new facts without an equal row in the old ones."""
    changed = []
    for name, spec in FACTS.items():
        before = old[name].withColumnsRenamed({c: f"_old_{c}" for c in old[name].columns})
        same = [F.col(c).eqNullSafe(F.col(f"_old_{c}")) for c in new[name].columns]
        changed.append(new[name].join(before, same, "left_anti").select(fact_date(spec).alias("event_date")))
    rows = changed[0]
    for more in changed[1:]:
        rows = rows.union(more)
    return rows.groupBy("event_date").agg(F.count("*").alias("restated_rows"))


def repair_after_outage(spark: SparkSession, records: DataFrame, lake_path: str, warehouse: str) -> DataFrame:
    """Put quarantined events that are valid today into the lake and restate the facts of their days.

    ``records`` are quarantine records with their ``object_name``. Those that
    still fail stay where they are. Returns for every UTC date of a recovered or
    replaced event how many events came back, how many of them the lake did not
    hold, the sales revenue before and after, and the restated rows of all facts.
    """
    objects = store.staged(spark, recovered_objects(records), "recovered-objects")
    dates = store.staged(spark, _recovered_dates(spark, objects, lake_path), "recovered-dates")
    days = {row[0] for row in dates.select("event_date").collect()}  # bounded by the calendar
    old = {name: store.staged(spark, rows, f"{name}-before") for name, rows in _facts_on(spark, warehouse, days).items()}
    store_recovered(spark, objects, lake_path)
    refresh_days(spark, lake_io.read_lake(spark, lake_path), warehouse, days)
    new = _facts_on(spark, warehouse, days)
    report = dates
    for name, figures in {
        "revenue_before": _revenue(old, "revenue_before"),
        "revenue_after": _revenue(new, "revenue_after"),
        "restated_rows": _restated(old, new),
    }.items():
        figures = figures.withColumnRenamed("event_date", "_date")
        report = report.join(figures, F.col("event_date").eqNullSafe(F.col("_date")), "left").drop("_date")
        report = report.withColumn(name, F.coalesce(name, F.lit(0).cast(report.schema[name].dataType)))
    return report


def _revenue(facts: dict[str, DataFrame], name: str) -> DataFrame:
    day = fact_date(FACTS["fct_sales_transactions"]).alias("event_date")
    return facts["fct_sales_transactions"].groupBy(day).agg(exact_sum(F.col("revenue")).alias(name))
