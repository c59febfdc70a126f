"""Incremental maintenance of the fact tables.

Two strategies. ``append`` keeps the rows from the latest stored day on
(or, for sales, strictly after the latest stored time) and appends them:
re-runs repeat the latest day and late events are never loaded. ``replace``
recomputes every day partition from ``lookback_days`` before the latest
stored day and swaps those partitions in whole, so late events within the
lookback are counted once and a re-run changes nothing; sales append only
the rows that the table does not hold yet.

A missing or empty target is built in full. Every slice reads the lake
through a filter on the written-date path columns, one day wider than the
UTC date range because offsets move an event's UTC date by at most a day,
so a stored lake is pruned to the partitions a refresh needs.
"""

from __future__ import annotations

from collections.abc import Callable, Collection
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartwheel.functions.timeparse import partition_date, utc_date
from cartwheel.operators import facts
from cartwheel.operators.staging import stage_events
from cartwheel.session import scratch_dir
from cartwheel.sources import store

APPEND = "append"
REPLACE = "replace"
DEFAULT_LOOKBACK_DAYS = 13


@dataclass(frozen=True)
class FactSpec:
    """How a fact table is built, keyed and stored."""

    name: str
    build: Callable[[DataFrame], DataFrame]
    schema: T.StructType
    date_column: str | None
    time_column: str | None = None


FACTS = {
    "fct_user_sessions": FactSpec(
        "fct_user_sessions", facts.fct_user_sessions, facts.USER_SESSIONS_SCHEMA, "session_date"
    ),
    "fct_daily_product_performance": FactSpec(
        "fct_daily_product_performance",
        facts.fct_daily_product_performance,
        facts.PRODUCT_PERFORMANCE_SCHEMA,
        "date_key",
    ),
    "fct_ad_campaigns": FactSpec(
        "fct_ad_campaigns", facts.fct_ad_campaigns, facts.AD_CAMPAIGNS_SCHEMA, "click_date"
    ),
    "fct_sales_transactions": FactSpec(
        "fct_sales_transactions",
        facts.fct_sales_transactions,
        facts.SALES_TRANSACTIONS_SCHEMA,
        None,
        "transaction_time",
    ),
}


def events_from(lake: DataFrame, start: date | None) -> DataFrame:
    """Staged events with ``date_key >= start`` (all when ``start`` is None), pruned by path date."""
    if start is not None:
        written = partition_date(F.col("year"), F.col("month"), F.col("day"))
        lake = lake.where(written >= F.lit(start - timedelta(days=1)))
    events = stage_events(lake)
    if start is not None:
        events = events.where(F.col("date_key") >= F.lit(start))
    return events


def incremental_by_date(events: DataFrame, target: DataFrame, target_col: str, lookback_days: int = 0) -> DataFrame:
    """Events dated on or after the target's latest date minus ``lookback_days``."""
    mark = target.agg(F.max(target_col)).first()[0]
    if mark is None:
        return events
    return events.where(F.col("date_key") >= F.lit(mark - timedelta(days=lookback_days)))


def incremental_by_timestamp(rows: DataFrame, target: DataFrame, source_col: str, target_col: str) -> DataFrame:
    """Rows strictly later than the target's latest time."""
    mark = target.agg(F.max(target_col)).first()[0]
    if mark is None:
        return rows
    return rows.where(F.col(source_col) > F.lit(mark))


def _write_full(spec: FactSpec, built: DataFrame, path: str) -> None:
    store.write_table(built, path, [spec.date_column] if spec.date_column else None)


def refresh_fact(
    spark: SparkSession,
    fact: str,
    lake: DataFrame,
    path: str,
    strategy: str = REPLACE,
    lookback_days: int = DEFAULT_LOOKBACK_DAYS,
) -> DataFrame:
    """Bring the stored fact at ``path`` up to date with ``lake``; returns the stored table.

    A missing or empty target is built in full. Otherwise the mark is read
    from the stored table and the slice computed from it is appended
    (``append``) or swapped in as whole day partitions (``replace``).
    """
    spec = FACTS[fact]
    if strategy not in (APPEND, REPLACE):
        raise ValueError(f"unknown strategy: {strategy}")
    target = store.read_table(spark, path, spec.schema)
    mark = None if target is None else target.agg(F.max(spec.date_column or spec.time_column)).first()[0]
    if mark is None:
        _write_full(spec, spec.build(stage_events(lake)), path)
    elif spec.date_column is not None:
        start = mark if strategy == APPEND else mark - timedelta(days=lookback_days)
        built = spec.build(events_from(lake, start))
        if strategy == APPEND:
            store.append_table(built, path, [spec.date_column])
        else:
            _replace_days(spark, spec, built, path, target.where(F.col(spec.date_column) >= F.lit(start)))
    else:
        _refresh_sales(spark, spec, lake, path, target, mark, strategy, lookback_days)
    return store.read_table(spark, path, spec.schema)


def _replace_days(spark: SparkSession, spec: FactSpec, built: DataFrame, path: str, outdated: DataFrame) -> None:
    """Put ``built`` in the place of all days with ``outdated`` rows; days without rows any more get an empty file."""
    column = spec.date_column
    staged_path = scratch_dir(spark, f"{spec.name}-days")
    built.write.parquet(staged_path)
    staged = spark.read.schema(spec.schema).parquet(staged_path)
    emptied = outdated.select(column).distinct().subtract(staged.select(column)).collect()
    store.replace_partitions(staged, path, [column])
    for (day,) in emptied:
        folder = day.isoformat() if day else "__HIVE_DEFAULT_PARTITION__"
        staged.limit(0).drop(column).write.mode("overwrite").parquet(f"{path}/{column}={folder}")


def on_dates(column: Column, days: Collection[date | None]) -> Column:
    """True where ``column`` is one of ``days``, of which None stands for NULL."""
    known = column.isin([day for day in days if day])
    return F.coalesce(known, F.lit(None in days))


def fact_date(spec: FactSpec) -> Column:
    """The UTC date that a fact's row belongs to."""
    return F.col(spec.date_column) if spec.date_column else utc_date(F.col(spec.time_column))


def refresh_days(spark: SparkSession, lake: DataFrame, warehouse: str, days: Collection[date | None]) -> None:
    """Bring all stored facts under ``warehouse`` in line with ``lake`` for the given UTC dates, however old.

    ``days`` is bounded by the calendar. Only written days next to them are read,
    unless events without a usable time are among them. Other days' rows stay as
    they are; sales are not stored by day, so that table is written anew.
    """
    if not days:
        return
    if None not in days:
        near = {day + timedelta(days=shift) for day in days for shift in (-1, 0, 1)}
        lake = lake.where(partition_date(F.col("year"), F.col("month"), F.col("day")).isin(sorted(near)))
    events = stage_events(lake).where(on_dates(F.col("date_key"), days))
    for spec in FACTS.values():
        path = f"{warehouse}/{spec.name}"
        target = store.read_table(spark, path, spec.schema)
        affected = on_dates(fact_date(spec), days)
        if spec.date_column:
            _replace_days(spark, spec, spec.build(events), path, target.where(affected))
            continue
        staged_path = scratch_dir(spark, f"{spec.name}-restated")
        target.where(~affected).unionByName(spec.build(events)).write.parquet(staged_path)
        store.write_table(spark.read.schema(spec.schema).parquet(staged_path), path)


def append_missing_sales(rows: DataFrame, path: str, target: DataFrame | None, since) -> None:
    """Append the sales in ``rows`` (none before ``since``) that the table at ``path`` does not hold."""
    if target is not None:
        held = target.where(F.col("transaction_time").isNull() | (F.col("transaction_time") >= F.lit(since)))
        held = held.select("transaction_id", "transaction_time")
        same = [rows[name].eqNullSafe(held[name]) for name in held.columns]
        rows = rows.join(held, on=same, how="left_anti")
    store.append_table(rows, path)


def _refresh_sales(
    spark: SparkSession,
    spec: FactSpec,
    lake: DataFrame,
    path: str,
    target: DataFrame,
    mark,
    strategy: str,
    lookback_days: int,
) -> None:
    """Append sales later than the mark (``append``) or missing sales within the lookback (``replace``)."""
    time_col = spec.time_column
    start = mark if strategy == APPEND else mark - timedelta(days=lookback_days)
    # One spare day keeps the date prefilter wide of any time-zone rendering of the mark.
    rows = spec.build(events_from(lake, start.date() - timedelta(days=1))).where(F.col(time_col) > F.lit(start))
    if strategy == REPLACE:
        append_missing_sales(rows, path, target, start)
    else:
        store.append_table(rows, path)
