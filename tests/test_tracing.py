"""Traces of messages, reused event ids and payload fields on messages made up for the test."""

from __future__ import annotations

import datetime as dt

from cartwheel import schemas
from cartwheel.operators.tracing import payload_fields, reused_event_ids, trace_messages
from tests.builders import b64, lake_rows, message_rows


def body(event_id, kind="page_view", day="2026-01-19", **more):
    return {"event_id": event_id, "event_type": kind, "timestamp": f"{day}T10:00:00", **more}


def test_each_message_has_one_trace(spark):
    lake = lake_rows(spark, [body("a"), body(None, "ad_click"), body("c", "purchase")])
    messages = message_rows(spark, [body("a"), body("a", device="mobile"), body(None), body("unknown"), body("c"), "no object", None, {"event_id": "x"}])
    twice = messages.union(messages.where("message_id = 1"))
    path = "event_type=page_view/year=2026/month=01/day=19/{}.json".format
    assert {tuple(r) for r in trace_messages(twice, lake).collect()} == {
        (1, 2, "replaced", path("a"), 2, True),
        (2, 1, "stored", path("a"), None, True),
        (3, 1, "replaced", path("unknown"), 4, False),
        (4, 1, "stored", path("unknown"), None, False),
        (5, 1, "stored", path("c"), None, False),
        (6, 1, "parse_error", None, None, None),
        (7, 1, "decode_error", None, None, None),
        (8, 1, "missing_field", None, None, None),
    }


def test_equal_bodies_at_one_time_leave_the_greater_message(spark):
    at, data = dt.datetime(2026, 5, 1), b64('{"event_id":"a","event_type":"purchase","timestamp":"2026-01-19"}')
    messages = spark.createDataFrame([(1, at, data), (2, at, data)], schemas.MESSAGE_SCHEMA)
    rows = trace_messages(messages, lake_rows(spark, [])).select("message_id", "outcome", "replaced_by").collect()
    assert {tuple(r) for r in rows} == {(1, "replaced", 2), (2, "stored", None)}


def test_only_written_objects_with_reused_ids_are_found(spark):
    lake = lake_rows(
        spark,
        [body("a"), body("a", day="2026-01-20"), body("a", "purchase"), body("b"), body("old"), body("old", "purchase"), body("unknown", "purchase"), body(None)],
    )
    messages = message_rows(spark, [body("a"), body("b"), body("new"), body("new", "ad_click"), body("unknown"), body(None, "purchase"), body("B", "purchase")])
    found = {(r.event_type, r.day, r.event_id, r.other_objects, r.same_type_objects) for r in reused_event_ids(messages, lake).collect()}
    # The stored purchase with the id "unknown" gives way to one without an id, which has the same path.
    assert found == {("page_view", "19", "a", 2, 1), ("page_view", "19", "new", 1, 0), ("ad_click", "19", "new", 1, 0)}


def test_fields_by_type(spark):
    start = '{"event_type":"purchase","timestamp":"2026-01-19",'
    texts = [
        start + '"price":1.5,"coupon":{"a":1,"a":2},"device":null}',
        start + '"price":"1.5", "c\\u006fupon" : {}, "device":7, "device":"mobile", "Device":[1], "gift":true}',
        '{"event_type":"purchase","unread":1}',
    ]
    messages = message_rows(spark, texts)
    rows = payload_fields(messages.union(messages)).collect()
    first, second = dt.datetime(2026, 5, 1), dt.datetime(2026, 5, 1, 0, 0, 1)
    found = {tuple(r)[1:] for r in rows if r.field not in ("event_type", "timestamp")}
    assert found == {
        ("price", "number", "known", 1, first, first),
        ("price", "string", "mistyped", 1, second, second),
        ("coupon", "object", "new", 2, first, second),
        ("device", "null", "known", 1, first, first),
        ("device", "string", "known", 1, second, second),
        ("Device", "array", "new", 1, second, second),
        ("gift", "boolean", "new", 1, second, second),
    }
    assert {r.messages for r in rows if r.field == "timestamp"} == {2}
