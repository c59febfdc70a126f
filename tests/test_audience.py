"""Visits and returning shoppers on hand-made events."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from cartwheel.operators import facts, reports
from cartwheel.operators.staging import stage_events
from tests.builders import GOLDEN, lake_rows


def test_visits_add_up_to_user_days(spark):
    events = stage_events(lake_rows(spark, GOLDEN))
    visits = {r.session_id: r for r in facts.session_funnel_by_visit(events).collect()}
    journeys = {"s1": "purchase", "s2": "purchase", "s3": "ad_click_only", "s4": "purchase", "s5": "purchase"}
    assert {name: r.journey for name, r in visits.items()} == journeys
    assert (visits["s1"].user_days, visits["s2"].user_days) == (1, 2)
    total = facts.fct_user_sessions(events).agg(F.sum("total_session_revenue")).first()[0]
    assert sum(r.total_session_revenue for r in visits.values()) == total


def test_cohorts_by_sunday_weeks(spark):
    days = [("a", "2026-01-17"), ("a", "2026-01-18"), ("b", "2026-01-11"), ("c", "2026-01-18"), (None, "2026-01-18"), ("c", None)]
    sessions = spark.createDataFrame(days, "user_id string, day string").select("user_id", F.col("day").cast("date").alias("session_date"))
    rows = {tuple(r) for r in reports.user_retention(sessions).collect()}
    first, second = dt.date(2026, 1, 11), dt.date(2026, 1, 18)
    assert rows == {(first, 0, 2, 2, 1.0), (first, 1, 2, 1, 0.5), (second, 0, 1, 1, 1.0)}


def test_purchases_go_to_the_latest_click_before_them(spark):
    def row(kind, user, time, source=None, campaign=None, price=None):
        return {"event_type": kind, "user_id": user, "timestamp": time, "ad_source": source, "campaign_id": campaign, "price": price}

    events = [
        row("ad_click", "u", "2026-01-01T10:00:00", "google", "a"),
        row("ad_click", "u", "2026-01-03T10:00:00", "google", "b"),
        row("ad_click", "u", "2026-01-03T10:00:00", "tiktok", "a"),
        row("ad_click", "v", "2026-01-09T10:00:00"),
        row("purchase", "u", "2026-01-02T00:00:00", price=2.5),  # the click of an earlier day
        row("purchase", "u", "2026-01-03T10:00:00", price=4.0),  # two clicks at the very time
        row("purchase", "v", "2026-01-09T09:59:59", price=8.0),  # the click came later
        row("purchase", None, "2026-01-09T12:00:00"),
        row("purchase", "u", "unreadable", price=1.0),
    ]
    got = {(r.ad_source, r.campaign_id): tuple(r)[2:] for r in reports.campaign_attribution(stage_events(lake_rows(spark, events))).collect()}
    assert got == {
        ("google", "a"): (1, 1, 1, 2.5, 2.5),
        ("google", "b"): (1, 0, 0, 0.0, 0.0),
        ("tiktok", "a"): (1, 1, 1, 4.0, 4.0),
        ("unknown", "organic"): (1, 0, 0, 0.0, 0.0),
        (None, None): (0, 3, 2, 9.0, None),
    }


def test_user_dimension_counts_visits_and_days_without_copying_rows(spark):
    events = stage_events(lake_rows(spark, GOLDEN))
    users = facts.dim_users(events)
    assert "Expand" not in users._jdf.queryExecution().executedPlan().toString()
    counted = events.where("user_id is not null").groupBy("user_id").agg(F.count_distinct("session_id"), F.count_distinct("date_key"))
    assert sorted(users.select("user_id", "total_visits", "active_days").collect()) == sorted(counted.collect())
