"""Visits, purchase paths, common purchases and campaign reach on hand-made events."""

from __future__ import annotations

import datetime as dt
import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from cartwheel import schemas
from cartwheel.operators import journeys, reach
from cartwheel.operators.staging import stage_events, stg_ad_clicks
from cartwheel.streaming.facts import read_visits, stream_visits
from tests.builders import lake_rows

START = dt.datetime(2026, 1, 19, 23, 0)


def event(kind, user, minutes, product=None, price=None, **more):
    time = (START + dt.timedelta(minutes=minutes)).isoformat()
    return {"event_type": kind, "user_id": user, "timestamp": time, "product_id": product, "price": price, **more}


def plain_visits(events, gap=30):
    """Visits by going through each user's events in order."""
    visits = []
    known = [e for e in events if e["user_id"] is not None and e["timestamp"] != "unreadable"]
    for e in sorted(known, key=lambda e: (e["user_id"], dt.datetime.fromisoformat(e["timestamp"]))):
        at = dt.datetime.fromisoformat(e["timestamp"])
        paid = (e["price"] or 0.0) if e["event_type"] == "purchase" else 0.0
        if visits and visits[-1][0] == e["user_id"] and at - visits[-1][2] <= dt.timedelta(minutes=gap):
            last = visits[-1]
            visits[-1] = (last[0], last[1], at, last[3] + 1, last[4] + paid)
        else:
            visits.append((e["user_id"], at, at, 1, paid))
    return visits


def test_streamed_visits_equal_plain_ones_in_any_order(spark, workdir):
    draw = random.Random(3)
    kinds = schemas.EVENT_TYPES
    events = [event(draw.choice(kinds), draw.choice("uvU"), draw.randrange(0, 4000), price=2.5) for _ in range(300)]
    events += [event("page_view", "w", 0), event("page_view", "w", 30), event("purchase", "w", 60.5), event("purchase", "w", 90.5)]
    events += [event("page_view", None, 5), {"event_type": "purchase", "user_id": "u", "timestamp": "unreadable"}]
    draw.shuffle(events)
    source = f"{workdir}/events"
    for part in (events[:100], events[100:]):
        lake_rows(spark, part).repartition(2).write.mode("append").parquet(source)
        stream = spark.readStream.schema(schemas.LAKE_SCHEMA).option("maxFilesPerTrigger", 1).parquet(source)
        stream_visits(stream, f"{workdir}/pieces", f"{workdir}/ck").awaitTermination()
    visits = read_visits(spark, f"{workdir}/pieces")
    got = [(r.user_id, r.visit_start_at, r.visit_end_at, r.events, r.revenue) for r in visits.collect()]
    assert sorted(got) == sorted(plain_visits(events))
    assert visits.where("events != page_views + cart_adds + purchases + ad_clicks").count() == 0


def test_paths_count_only_in_order(spark):
    events = [
        event("page_view", "a", 0, "p"), event("add_to_cart", "a", 0, "p"), event("purchase", "a", 10, "p"),
        event("add_to_cart", "b", 0, "p"), event("page_view", "b", 1, "p"), event("purchase", "b", 2, "p"),
        event("page_view", "c", 0, "p"), event("purchase", "c", 1, "p"), event("add_to_cart", "c", 2, "p"), event("purchase", "c", 5, "p"),
        event("page_view", "a", 0, "q"), event("purchase", "d", 0, "r"), event("page_view", None, 0, "s"),
    ]
    rows = journeys.ordered_purchase_paths(stage_events(lake_rows(spark, events))).collect()
    assert {tuple(r) for r in rows} == {("p", 3, 2, 2, 450.0), ("q", 1, 0, 0, None)}


@pytest.mark.parametrize("per_task", [1000, 3])
def test_pairs_of_a_shopper_with_many_products(spark, per_task):
    baskets = {"hot": [f"p{i:02}" for i in range(12)], "u": ["p01", "p02"], "v": ["p02"]}
    events = [event("purchase", user, i, product) for user, products in baskets.items() for i, product in enumerate(products * 2)]
    rows = journeys.products_bought_together(stage_events(lake_rows(spark, events)), per_task).collect()
    both = {(r.product_a, r.product_b): r.buyers_both for r in rows}
    assert both == {pair: 2 if pair == ("p01", "p02") else 1 for pair in combinations(baskets["hot"], 2)}
    assert next(r.lift for r in rows if r.buyers_both == 2) == pytest.approx(2 * 3 / (2 * 3))


def test_reach_of_a_range_counts_returning_users_once(spark):
    clicks = [event("ad_click", f"u{n % 700}", n * 7, ad_source="google", campaign_id="c") for n in range(2000)]
    clicks += [event("ad_click", None, 5), event("ad_click", "x", 5), event("ad_click", "x", 2000)]
    staged = stg_ad_clicks(lake_rows(spark, clicks))
    daily = reach.daily_reach(staged)
    first, last = dt.date(2026, 1, 20), dt.date(2026, 1, 27)
    got = {(r.ad_source, r.campaign_id): r for r in reach.reach_between(daily, first, last).collect()}
    inside = staged.where(F.col("date_key").between(first, last) & (F.col("ad_source") == "google"))
    exact = inside.agg(F.count("*"), F.count_distinct("date_key"), F.count_distinct("user_id")).first()
    row = got["google", "c"]
    assert (row.clicks, row.active_days) == tuple(exact)[:2]
    assert row.users_reached == pytest.approx(exact[2], rel=0.1)
    assert got["unknown", "organic"].users_reached == 1
    assert reach.reach_between(daily, dt.date(2030, 1, 1), dt.date(2030, 1, 2)).count() == 0
