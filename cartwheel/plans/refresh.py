"""The gated daily refresh, and the whole daily run from messages to reports.

Facts are refreshed first and written even when a check fails; the quality
gate then runs on the stored facts and the lake, its results are stored,
and the five reports are rebuilt from the stored facts only when every
check passes. Reports left from an earlier run stay untouched otherwise.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartwheel.operators import quality, reports
from cartwheel.operators.staging import stg_page_views
from cartwheel.plans import incremental
from cartwheel.plans.ingestion import ingest
from cartwheel.sources import lake as lake_io
from cartwheel.sources import store

FACT_NAMES = [
    "fct_user_sessions",
    "fct_daily_product_performance",
    "fct_ad_campaigns",
    "fct_sales_transactions",
]
REPORT_NAMES = [
    "rpt_top_products",
    "rpt_regional_performance",
    "rpt_customer_ltv",
    "rpt_user_engagement",
    "rpt_peak_traffic_hours",
]
CHECKS_TABLE = "quality_checks"

RUN_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("written", T.BooleanType()),
        T.StructField("stored_rows", T.LongType()),
    ]
)


class QualityGateFailed(RuntimeError):
    """Raised by ``require_quality`` when a check has failing rows."""


@dataclass
class RunReport:
    """Per table: whether this run wrote it, and its stored row count afterwards."""

    rows: list[tuple[str, bool, int | None]] = field(default_factory=list)
    checks_passed: bool = True

    def to_frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(self.rows, RUN_SCHEMA)


def _report_frames(spark: SparkSession, warehouse: str, lake: DataFrame) -> dict[str, DataFrame]:
    sessions = store.read_table(spark, f"{warehouse}/fct_user_sessions", incremental.FACTS["fct_user_sessions"].schema)
    perf = store.read_table(
        spark,
        f"{warehouse}/fct_daily_product_performance",
        incremental.FACTS["fct_daily_product_performance"].schema,
    )
    return {
        "rpt_top_products": reports.rpt_top_products(perf),
        "rpt_regional_performance": reports.rpt_regional_performance(perf),
        "rpt_customer_ltv": reports.rpt_customer_ltv(sessions),
        "rpt_user_engagement": reports.rpt_user_engagement(sessions),
        "rpt_peak_traffic_hours": reports.rpt_peak_traffic_hours(stg_page_views(lake)),
    }


def run_quality_gate(spark: SparkSession, lake: DataFrame, warehouse: str) -> tuple[bool, DataFrame]:
    """Run the checks on the stored facts and the lake, store the results; True when all pass."""
    stored = {
        name: store.read_table(spark, f"{warehouse}/{name}", incremental.FACTS[name].schema) for name in FACT_NAMES
    }
    results = quality.check_quality(lake, {k: v for k, v in stored.items() if v is not None})
    store.write_table(results, f"{warehouse}/{CHECKS_TABLE}")
    saved = store.read_table(spark, f"{warehouse}/{CHECKS_TABLE}", quality.CHECK_SCHEMA)
    passed = saved.where(~F.col("passed")).limit(1).count() == 0
    return passed, saved


def require_quality(checks: DataFrame) -> None:
    """Raise ``QualityGateFailed`` listing the failing checks, if any."""
    failing = checks.where(~F.col("passed")).collect()
    if failing:
        names = ", ".join(f"{r.table_name}.{r.check_name}={r.failing_rows}" for r in failing)
        raise QualityGateFailed(f"quality checks failed: {names}")


def refresh_all(
    spark: SparkSession,
    lake: DataFrame,
    warehouse: str,
    strategy: str = incremental.REPLACE,
    lookback_days: int = incremental.DEFAULT_LOOKBACK_DAYS,
) -> RunReport:
    """Refresh the four facts under ``warehouse``, run the gate, and rebuild reports if it passes."""
    report = RunReport()
    for name in FACT_NAMES:
        incremental.refresh_fact(spark, name, lake, f"{warehouse}/{name}", strategy, lookback_days)
    passed, _ = run_quality_gate(spark, lake, warehouse)
    report.checks_passed = passed
    for name in FACT_NAMES:
        report.rows.append(
            (name, True, store.stored_rows(spark, f"{warehouse}/{name}", incremental.FACTS[name].schema))
        )
    frames = _report_frames(spark, warehouse, lake)
    for name in REPORT_NAMES:
        path = f"{warehouse}/{name}"
        if passed:
            store.write_table(frames[name], path)
        schema = frames[name].schema
        report.rows.append((name, passed, store.stored_rows(spark, path, schema)))
    return report


def daily_run(
    spark: SparkSession,
    messages: DataFrame,
    lake_path: str,
    quarantine_path: str | None,
    warehouse: str,
    now: datetime | str | None = None,
    lookback_days: int = incremental.DEFAULT_LOOKBACK_DAYS,
    run_id: str | None = None,
) -> RunReport:
    """Ingest the day's messages, refresh the facts with ``replace``, check, and publish reports.

    A rerun after a failure repeats ingestion without changing the lake
    (new events replace their own objects), writes the quarantine records of
    ``run_id`` once, and adds no sale twice.
    """
    result = ingest(spark, messages, lake_path, quarantine_path, now=now, batch_id=run_id)
    lake = lake_io.read_lake(spark, lake_path)
    refreshed = refresh_all(spark, lake, warehouse, incremental.REPLACE, lookback_days)
    rows = [
        ("lake", True, lake.count()),
        ("quarantine", bool(result.rejected), result.rejected),
    ] + refreshed.rows
    return RunReport(rows=rows, checks_passed=refreshed.checks_passed)
