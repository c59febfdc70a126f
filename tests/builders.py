"""Small hand-made inputs for tests: lake rows and base64 messages."""

from __future__ import annotations

import base64
import datetime as dt
import json

from cartwheel import schemas

PRODUCTS = {"p1": ("Lamp", "Home"), "p2": ("Mug", "Kitchen")}


def lake_rows(spark, events, stored_at: dt.datetime | None = None):
    """Lake rows from dicts of event fields; path columns from the written timestamp."""
    stored = stored_at or dt.datetime(2026, 2, 1)
    rows = []
    for event in events:
        ts = event.get("timestamp")
        row = [event.get(name) for name in schemas.EVENT_FIELDS]
        row += [ts[0:4] if ts else None, ts[5:7] if ts else None, ts[8:10] if ts else None]
        row.append(event.get("stored_at", stored))
        rows.append(tuple(row))
    return spark.createDataFrame(rows, schemas.LAKE_SCHEMA)


def golden_event(event_id, user, session, event_type, time, location, product=None, price=None, source=None, campaign=None):
    name, category = PRODUCTS.get(product, (None, None))
    return {
        "event_id": event_id,
        "user_id": user,
        "session_id": session,
        "event_type": event_type,
        "timestamp": f"2026-{time}",
        "device": "mobile",
        "location": location,
        "product_id": product,
        "product_name": name,
        "category": category,
        "price": price,
        "ad_source": source,
        "campaign_id": campaign,
    }


# Thirteen events over two UTC days in 2026; 01-19 is a Monday.
GOLDEN = [
    golden_event("e01", "u1", "s1", "ad_click", "01-19T10:00:00.9", "US", source="google", campaign="camp_100"),
    golden_event("e02", "u1", "s1", "page_view", "01-19T10:01:00", "US", "p1", 250.0),
    golden_event("e03", "u1", "s1", "page_view", "01-19T10:02:00", "US", "p1", 250.0),
    golden_event("e04", "u1", "s1", "add_to_cart", "01-19T10:03:00", "US", "p1", 250.0),
    golden_event("e05", "u1", "s1", "purchase", "01-19T10:05:00.1", "US", "p1", 250.0),
    golden_event("e06", "u2", "s2", "page_view", "01-19T23:58:00", "DE", "p2", 100.0),
    golden_event("e07", "u2", "s2", "add_to_cart", "01-19T23:59:00", "DE", "p2", 100.0),
    golden_event("e08", "u2", "s2", "purchase", "01-20T08:00:00", "DE", "p2", 100.0),
    golden_event("e09", "u3", "s3", "ad_click", "01-20T09:00:00", "UK"),
    golden_event("e10", "u1", "s4", "page_view", "01-20T11:00:00", "US", "p1", 300.0),
    golden_event("e11", "u1", "s4", "add_to_cart", "01-20T11:01:00", "US", "p1", 300.0),
    golden_event("e12", "u1", "s4", "purchase", "01-20T11:02:00", "US", "p1", 300.0),
    golden_event("e13", "u4", "s5", "purchase", "01-20T12:00:00", "JP", "p1", 500.0),
]

# Events arriving after the golden table was built: on the latest day, late, tied with the sales mark, new.
ARRIVALS = [
    golden_event("e14", "u3", None, "page_view", "01-20T09:01:00", "UK", "p2", 100.0),
    golden_event("e15", "u5", None, "purchase", "01-19T15:00:00", "US", "p1", 50.0),
    golden_event("e16", "u5", None, "purchase", "01-20T12:00:00", "US", "p1", 50.0),
    golden_event("e17", "u5", None, "purchase", "01-21T09:00:00", "US", "p1", 50.0),
]


def b64(text: str | bytes) -> str:
    raw = text.encode("utf-8") if isinstance(text, str) else text
    return base64.b64encode(raw).decode("ascii")


def message_rows(spark, bodies, start: dt.datetime = dt.datetime(2026, 5, 1)):
    """Messages with ids 1.. and publish times a second apart; each body is a dict, text, bytes or None."""
    rows = []
    for index, body in enumerate(bodies):
        if body is None:
            data = None
        elif isinstance(body, dict):
            data = b64(json.dumps(body))
        elif isinstance(body, bytes):
            data = b64(body)
        else:
            data = b64(body)
        rows.append((index + 1, start + dt.timedelta(seconds=index), data))
    return spark.createDataFrame(rows, schemas.MESSAGE_SCHEMA)
