"""Entry points over a warehouse folder of snapshot tables.

Each job takes a session and the folder that holds the tables as
``<name>.parquet`` (``lake_events``, ``event_messages``,
``quarantine_records``, ``product_catalog``) and returns its result as a
DataFrame. Jobs that store tables write them under a fresh folder in the
session's checkpoint location and return what they read back.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from cartwheel.operators import enrich, facts, ingest, journeys, monitoring, products, quality, reach, reports, staging, tracing
from cartwheel.plans import shoppers, visit_scores
from cartwheel.plans.incremental import FACTS
from cartwheel.plans.ingestion import recover_quarantine, write_new_lake
from cartwheel.plans.refresh import require_quality
from cartwheel.plans.refresh import refresh_all as run_refresh_all
from cartwheel.session import scratch_dir, use_utc
from cartwheel.sources import lake as lake_io
from cartwheel.sources import messages as message_io
from cartwheel.sources import quarantine, store, tables


def _lake(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return tables.lake_events(spark, root)


def _messages(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return tables.event_messages(spark, root)


def _events(spark: SparkSession, root: str) -> DataFrame:
    return staging.stage_events(_lake(spark, root))


def _stored(spark: SparkSession, rows: DataFrame, name: str) -> DataFrame:
    """``rows`` written as table ``name`` under a fresh folder, facts by day, and read back."""
    path = scratch_dir(spark, name)
    day = FACTS[name].date_column if name in FACTS else None
    store.write_table(rows, path, [day] if day else None)
    return store.read_table(spark, path, rows.schema)


# Message ingestion steps


def read_messages(spark: SparkSession, root: str) -> DataFrame:
    """Delivered messages as they are: ``message_id, publish_time, data``."""
    use_utc(spark)
    return message_io.read_messages(spark, tables.table_path(root, "event_messages"))


def decode_messages(spark: SparkSession, root: str) -> DataFrame:
    return ingest.decode_messages(_messages(spark, root))


def parse_events(spark: SparkSession, root: str) -> DataFrame:
    return ingest.parse_events(_messages(spark, root))


def validate_events(spark: SparkSession, root: str) -> DataFrame:
    return ingest.validate_events(_messages(spark, root))


def add_partition_keys(spark: SparkSession, root: str) -> DataFrame:
    return ingest.add_partition_keys(_messages(spark, root))


def deduplicate_events(spark: SparkSession, root: str) -> DataFrame:
    return ingest.deduplicate_events(_messages(spark, root))


def route_rejected(spark: SparkSession, root: str) -> DataFrame:
    return ingest.route_rejected(_messages(spark, root))


def encode_messages(spark: SparkSession, root: str) -> DataFrame:
    return message_io.encode_messages(_lake(spark, root))


def replay_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Store quarantined events that pass today in an empty lake; the records they come from."""
    use_utc(spark)
    return recover_quarantine(spark, tables.quarantine_records(spark, root), scratch_dir(spark, "recovered-lake"))


# Lake reads and lookups


def raw_page_view(spark: SparkSession, root: str) -> DataFrame:
    return lake_io.raw_events(_lake(spark, root), "page_view")


def raw_add_to_cart(spark: SparkSession, root: str) -> DataFrame:
    return lake_io.raw_events(_lake(spark, root), "add_to_cart")


def raw_purchase(spark: SparkSession, root: str) -> DataFrame:
    return lake_io.raw_events(_lake(spark, root), "purchase")


def raw_ad_click(spark: SparkSession, root: str) -> DataFrame:
    return lake_io.raw_events(_lake(spark, root), "ad_click")


def enrich_events(spark: SparkSession, root: str) -> DataFrame:
    return enrich.enrich_events(_lake(spark, root), tables.product_catalog(spark, root))


def catalog_mismatches(spark: SparkSession, root: str) -> DataFrame:
    return enrich.catalog_mismatches(_lake(spark, root), tables.product_catalog(spark, root))


# Staging views


def stg_page_views(spark: SparkSession, root: str) -> DataFrame:
    return staging.stg_page_views(_lake(spark, root))


def stg_add_to_cart(spark: SparkSession, root: str) -> DataFrame:
    return staging.stg_add_to_cart(_lake(spark, root))


def stg_purchase(spark: SparkSession, root: str) -> DataFrame:
    return staging.stg_purchase(_lake(spark, root))


def stg_ad_clicks(spark: SparkSession, root: str) -> DataFrame:
    return staging.stg_ad_clicks(_lake(spark, root))


# Facts, built in full


def fct_user_sessions(spark: SparkSession, root: str) -> DataFrame:
    return _stored(spark, facts.fct_user_sessions(_events(spark, root)), "fct_user_sessions")


def fct_daily_product_performance(spark: SparkSession, root: str) -> DataFrame:
    return _stored(spark, facts.fct_daily_product_performance(_events(spark, root)), "fct_daily_product_performance")


def fct_ad_campaigns(spark: SparkSession, root: str) -> DataFrame:
    return _stored(spark, facts.fct_ad_campaigns(_events(spark, root)), "fct_ad_campaigns")


def fct_ad_campaigns_approx(spark: SparkSession, root: str) -> DataFrame:
    return facts.fct_ad_campaigns_approx(_events(spark, root))


def fct_sales_transactions(spark: SparkSession, root: str) -> DataFrame:
    return _stored(spark, facts.fct_sales_transactions(_events(spark, root)), "fct_sales_transactions")


# Reports over full fact builds


def rpt_top_products(spark: SparkSession, root: str) -> DataFrame:
    return _stored(spark, reports.rpt_top_products(facts.fct_daily_product_performance(_events(spark, root))), "rpt_top_products")


def rpt_regional_performance(spark: SparkSession, root: str) -> DataFrame:
    return _stored(spark, reports.rpt_regional_performance(facts.fct_daily_product_performance(_events(spark, root))), "rpt_regional_performance")


def rpt_customer_ltv(spark: SparkSession, root: str, limit: int = 1000) -> DataFrame:
    return _stored(spark, reports.rpt_customer_ltv(facts.fct_user_sessions(_events(spark, root)), limit), "rpt_customer_ltv")


def rpt_user_engagement(spark: SparkSession, root: str) -> DataFrame:
    return _stored(spark, reports.rpt_user_engagement(facts.fct_user_sessions(_events(spark, root))), "rpt_user_engagement")


def rpt_peak_traffic_hours(spark: SparkSession, root: str) -> DataFrame:
    return _stored(spark, reports.rpt_peak_traffic_hours(staging.stg_page_views(_lake(spark, root))), "rpt_peak_traffic_hours")


def session_funnel_by_visit(spark: SparkSession, root: str) -> DataFrame:
    return facts.session_funnel_by_visit(_events(spark, root))


def user_retention(spark: SparkSession, root: str) -> DataFrame:
    return reports.user_retention(facts.fct_user_sessions(_events(spark, root)))


def campaign_attribution(spark: SparkSession, root: str) -> DataFrame:
    return reports.campaign_attribution(_events(spark, root))


# Range of days for which campaign reach is asked when none is given.
DEFAULT_REACH_DAYS = (date(2026, 4, 1), date(2026, 4, 30))


def campaign_reach(
    spark: SparkSession, root: str, first_day: date = DEFAULT_REACH_DAYS[0], last_day: date = DEFAULT_REACH_DAYS[1]
) -> DataFrame:
    """Users reached per campaign over a range of days, answered from stored daily summaries."""
    daily = reach.daily_reach(staging.stg_ad_clicks(_lake(spark, root)))
    path = scratch_dir(spark, "daily-reach")
    store.write_table(daily, path, ["date_key"])
    return reach.reach_between(store.read_table(spark, path, daily.schema), first_day, last_day)


def ordered_purchase_paths(spark: SparkSession, root: str) -> DataFrame:
    return journeys.ordered_purchase_paths(_events(spark, root))


def products_bought_together(spark: SparkSession, root: str) -> DataFrame:
    return journeys.products_bought_together(_events(spark, root))


def dim_users(spark: SparkSession, root: str) -> DataFrame:
    return _stored(spark, facts.dim_users(_events(spark, root)), "dim_users")


def dim_products(spark: SparkSession, root: str) -> DataFrame:
    return _stored(spark, products.dim_products(_events(spark, root), tables.product_catalog(spark, root)), "dim_products")


def dashboard_sales(spark: SparkSession, root: str) -> DataFrame:
    return _stored(spark, reports.dashboard_sales(facts.fct_sales_transactions(_events(spark, root))), "dashboard_sales")


def stitch_users(spark: SparkSession, root: str) -> DataFrame:
    return _stored(spark, shoppers.stitch_users(spark, _events(spark, root)), "shoppers")


# Visits before this moment teach the model, later ones are scored, when no other is given.
DEFAULT_SCORE_CUT = datetime(2026, 4, 15)


def score_visits(spark: SparkSession, root: str, cut: datetime = DEFAULT_SCORE_CUT) -> DataFrame:
    """Chance of a purchase for newer visits, by a model of past ones that is stored; no rows if there are no past ones."""
    visits = _stored(spark, visit_scores.describe_visits(_events(spark, root)), "visits")
    model = scratch_dir(spark, "visit-model")
    if not visit_scores.fit_visits(visits, cut, model):
        return spark.createDataFrame([], "session_id string, bought boolean, score double")
    return visit_scores.score_visits(visits, cut, model)


# Quality and monitoring


def check_quality(spark: SparkSession, root: str, strict: bool = False) -> DataFrame:
    """The stored results of all checks; with ``strict``, failing checks raise ``QualityGateFailed``."""
    events = _events(spark, root)
    built = {
        "fct_user_sessions": facts.fct_user_sessions(events),
        "fct_daily_product_performance": facts.fct_daily_product_performance(events),
        "fct_ad_campaigns": facts.fct_ad_campaigns(events),
        "fct_sales_transactions": facts.fct_sales_transactions(events),
    }
    results = _stored(spark, quality.check_quality(_lake(spark, root), built), "quality_checks")
    if strict:
        require_quality(results)
    return results


def audit_journeys(spark: SparkSession, root: str) -> DataFrame:
    return quality.audit_journeys(_lake(spark, root))


def product_name_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return quality.product_name_conflicts(staging.stg_page_views(_lake(spark, root)))


def unmatched_purchases(spark: SparkSession, root: str) -> DataFrame:
    lake = _lake(spark, root)
    return quality.unmatched_purchases(staging.stg_purchase(lake), staging.stg_page_views(lake))


def revenue_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    events = _events(spark, root)
    return monitoring.revenue_reconciliation(
        facts.fct_user_sessions(events),
        facts.fct_sales_transactions(events),
        facts.fct_daily_product_performance(events),
    )


def late_arrival_counts(spark: SparkSession, root: str) -> DataFrame:
    return monitoring.late_arrival_counts(_lake(spark, root))


def lake_partition_stats(spark: SparkSession, root: str) -> DataFrame:
    return monitoring.lake_partition_stats(_lake(spark, root))


def quarantine_error_summary(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return monitoring.quarantine_error_summary(tables.quarantine_records(spark, root))


def delivery_stats(spark: SparkSession, root: str) -> DataFrame:
    return monitoring.delivery_stats(_messages(spark, root))


def trace_messages(spark: SparkSession, root: str) -> DataFrame:
    return tracing.trace_messages(_messages(spark, root), _lake(spark, root))


def reused_event_ids(spark: SparkSession, root: str) -> DataFrame:
    return tracing.reused_event_ids(_messages(spark, root), _lake(spark, root))


def payload_fields(spark: SparkSession, root: str) -> DataFrame:
    return tracing.payload_fields(_messages(spark, root))


# Jobs that store tables under a fresh folder of the checkpoint location


def write_lake(spark: SparkSession, root: str) -> DataFrame:
    """Store the deduplicated valid messages in an empty lake; its objects read back."""
    return write_new_lake(spark, _messages(spark, root), scratch_dir(spark, "lake"))


# Processing time of the quarantine job when none is given.
DEFAULT_QUARANTINE_TIME = "2026-05-08T00:00:00"


def write_quarantine(spark: SparkSession, root: str, now: str = DEFAULT_QUARANTINE_TIME) -> DataFrame:
    """Append the rejected messages to an empty quarantine; the records read back."""
    path = scratch_dir(spark, "quarantine")
    quarantine.write_quarantine(ingest.route_rejected(_messages(spark, root)), path, now=now)
    return quarantine.read_quarantine(spark, path)


# Default moment from which the retention period is counted back.
DEFAULT_RETENTION_TIME = "2026-04-30T12:00:00"


def expire_quarantine(spark: SparkSession, root: str, now: str = DEFAULT_RETENTION_TIME, days: int = 14) -> DataFrame:
    """A new quarantine store without the expired day partitions; its records, all columns unchanged."""
    use_utc(spark)
    kept = quarantine.expire_quarantine(tables.quarantine_records(spark, root), now, days)
    path = scratch_dir(spark, "quarantine-retained")
    store.write_table(kept, path, ["year", "month", "day"])
    return store.read_table(spark, path, kept.schema)


def refresh_all(spark: SparkSession, root: str) -> DataFrame:
    """A first daily run into an empty warehouse: ``table_name, written, stored_rows``."""
    report = run_refresh_all(spark, _lake(spark, root), scratch_dir(spark, "warehouse"))
    return report.to_frame(spark)
