"""The models on the golden event table: exact expected rows, including report order."""

from __future__ import annotations

import datetime as dt

import pytest

from cartwheel.operators import facts, quality, reports, staging
from tests.builders import GOLDEN, lake_rows

D19, D20 = dt.date(2026, 1, 19), dt.date(2026, 1, 20)


@pytest.fixture(scope="module")
def lake(spark):
    return lake_rows(spark, GOLDEN)


@pytest.fixture(scope="module")
def events(lake):
    return staging.stage_events(lake)


def test_user_sessions(events):
    rows = facts.fct_user_sessions(events).drop("session_start_at", "session_end_at").collect()
    got = sorted(tuple(r) for r in rows)
    assert got == [
        (D19, "u1", 299, 2, 1, 1, 1, 250.0, True, True, False),
        (D19, "u2", 60, 1, 1, 0, 0, 0.0, False, False, False),
        (D20, "u1", 120, 1, 1, 1, 0, 300.0, True, False, False),
        (D20, "u2", 0, 0, 0, 1, 0, 100.0, True, False, False),
        (D20, "u3", 0, 0, 0, 0, 1, 0.0, False, True, True),
        (D20, "u4", 0, 0, 0, 1, 0, 500.0, True, False, False),
    ]


def test_product_performance(events):
    got = sorted(tuple(r) for r in facts.fct_daily_product_performance(events).collect())
    assert got == [
        (D19, "DE", "p2", "Mug", "Kitchen", 1, 1, 0, 0.0, None),
        (D19, "US", "p1", "Lamp", "Home", 2, 1, 1, 250.0, 0.5),
        (D20, "US", "p1", "Lamp", "Home", 1, 1, 1, 300.0, 1.0),
    ]


def test_ad_campaigns_default_source_and_campaign(events):
    got = sorted(tuple(r) for r in facts.fct_ad_campaigns(events).collect())
    assert got == [(D19, "google", "camp_100", "US", 1, 1), (D20, "unknown", "organic", "UK", 1, 1)]


def test_sales_keep_every_purchase(events):
    sales = facts.fct_sales_transactions(events)
    assert sorted(r.transaction_id for r in sales.collect()) == ["e05", "e08", "e12", "e13"]
    assert sum(r.revenue for r in sales.collect()) == 1150.0


def test_top_products_order_and_zero_divisor(events):
    perf = facts.fct_daily_product_performance(events)
    assert [tuple(r) for r in reports.rpt_top_products(perf).collect()] == [
        ("Lamp", "Home", 2, 550.0, 275.0),
        ("Mug", "Kitchen", 0, 0.0, None),
    ]


def test_regional_performance(events):
    rows = [tuple(r) for r in reports.rpt_regional_performance(facts.fct_daily_product_performance(events)).collect()]
    assert rows[0][:3] == ("US", 3, 550.0) and rows[0][3] == pytest.approx(550 / 3)
    assert rows[1] == ("DE", 1, 0.0, 0.0)
    assert len(rows) == 2


def test_customer_ltv_segments_and_limit(events):
    sessions = facts.fct_user_sessions(events)
    assert [tuple(r) for r in reports.rpt_customer_ltv(sessions).collect()] == [
        ("u1", D19, 2, 550.0, 275.0, "VIP"),
        ("u4", D20, 1, 500.0, 500.0, "Regular"),
        ("u2", D20, 1, 100.0, 100.0, "One-Time"),
    ]
    assert [r.user_id for r in reports.rpt_customer_ltv(sessions, limit=2).collect()] == ["u1", "u4"]


def test_user_engagement_newest_first(events):
    rows = [tuple(r) for r in reports.rpt_user_engagement(facts.fct_user_sessions(events)).collect()]
    assert rows == [(D20, 0.25, 40.0, 0.0, 30.0), (D19, 0.0, 299.0, 60.0, 179.5)]


def test_peak_traffic_ties_share_rank(lake):
    rows = [tuple(r) for r in reports.rpt_peak_traffic_hours(staging.stg_page_views(lake)).collect()]
    assert rows == [("Monday", 10, 2, 1), ("Monday", 23, 1, 2), ("Tuesday", 11, 1, 2)]


def test_journey_audit(lake):
    flags = {r.session_id: r for r in quality.audit_journeys(lake).collect()}
    assert sorted(s for s, r in flags.items() if not r.passes) == ["s3", "s5"]
    assert flags["s3"].ad_click_incomplete
    assert flags["s5"].purchase_without_view_and_cart
    assert flags["s2"].passes


def test_revenue_law_sessions_equal_sales(events):
    sessions = sum(r.total_session_revenue for r in facts.fct_user_sessions(events).collect())
    sales = sum(r.revenue for r in facts.fct_sales_transactions(events).collect())
    assert sessions == sales == 1150.0


def test_unmatched_purchases_explain_funnel_gap(lake):
    purchases, views = staging.stg_purchase(lake), staging.stg_page_views(lake)
    unmatched = quality.unmatched_purchases(purchases, views)
    assert sorted(r.event_id for r in unmatched.collect()) == ["e08", "e13"]


def test_quality_gate_flags_a_repeated_grain(spark, lake, events):
    clean = quality.check_quality(lake, {"fct_user_sessions": facts.fct_user_sessions(events)})
    assert all(r.passed for r in clean.collect())
    doubled = facts.fct_user_sessions(events).unionByName(facts.fct_user_sessions(events).limit(1))
    failing = {
        (r.table_name, r.check_name): r.failing_rows
        for r in quality.check_quality(lake, {"fct_user_sessions": doubled}).collect()
        if not r.passed
    }
    assert failing == {("fct_user_sessions", "unique_grain"): 2}
