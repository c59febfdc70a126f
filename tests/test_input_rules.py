"""Edges of what counts as a valid timestamp, message body and amount. All inputs are made up."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cartwheel.functions.money import exact_sum
from cartwheel.functions.timeparse import to_instant
from cartwheel.operators.ingest import assess_messages
from tests.builders import b64, message_rows

TIMES = {
    "2026-01-19T12:30": dt.datetime(2026, 1, 19, 12, 30),
    "2026-01-19 12:30Z": dt.datetime(2026, 1, 19, 12, 30),
    "2026-01-19T12:30:05.25+19:00": dt.datetime(2026, 1, 18, 17, 30, 5, 250000),
    "2026-01-19T12:30-00:30": dt.datetime(2026, 1, 19, 13, 0),
    "2026-01-19T12:30:05": dt.datetime(2026, 1, 19, 12, 30, 5),
    "2026-01-19T12:30:05.123456789Z": dt.datetime(2026, 1, 19, 12, 30, 5, 123456),
    "2026-01-19 12:30:05-05:30": dt.datetime(2026, 1, 19, 18, 0, 5),
    "2026-01-19": dt.datetime(2026, 1, 19),
    "2026-01-19T12:00:00Z\n": None,
    "2026-01-19T25:00": None,
    "2026-02-30T00:00:00": None,
    "2026-1-9": None,
    "now": None,
}


@pytest.fixture(params=["UTC", "Asia/Kolkata"])
def zone(spark, request):
    spark.conf.set("spark.sql.session.timeZone", request.param)
    yield
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_times_with_and_without_seconds_and_offsets(spark, zone):
    rows = spark.createDataFrame([(t,) for t in TIMES], "t string").select("t", F.unix_micros(to_instant(F.col("t"))).alias("at"))
    epoch = dt.datetime(1970, 1, 1)
    expected = {t: None if at is None else (at - epoch) // dt.timedelta(microseconds=1) for t, at in TIMES.items()}
    assert {r.t: r["at"] for r in rows.collect()} == expected


def test_bodies_with_anything_after_them_are_rejected(spark):
    event = '{"event_type":"page_view","timestamp":"2026-01-19T12:30"}'
    messages = message_rows(spark, [event, event + "]", event + ',{"payload_end_mark_":1}] ', event + " x"])
    broken = messages.where("message_id = 1").select(F.lit(9).cast("long").alias("message_id"), "publish_time", F.lit(b64(event) + "\n").alias("data"))
    statuses = {r.message_id: r.status for r in assess_messages(messages.union(broken)).collect()}
    assert statuses == {1: "valid", 2: "parse_error", 3: "parse_error", 4: "parse_error", 9: "decode_error"}


def test_large_prices_count(spark):
    amounts = spark.createDataFrame([(2e14,), (1.0,), (0.1,), (None,), (float("nan"),)], "price double")
    assert amounts.agg(exact_sum(F.col("price"))).first()[0] == pytest.approx(200000000000001.1, abs=0.01)
