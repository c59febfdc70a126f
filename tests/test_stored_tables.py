"""Stored tables keep every row when jobs are repeated, retried or run out of order."""

from __future__ import annotations

import datetime as dt
import json
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from cartwheel import jobs, schemas
from cartwheel.operators import facts
from cartwheel.plans import incremental
from cartwheel.plans.ingestion import ingest, recover_quarantine
from cartwheel.plans.refresh import QualityGateFailed
from cartwheel.sources import lake as lake_io
from cartwheel.sources import quarantine
from cartwheel.streaming.facts import stream_sales_transactions
from tests.builders import ARRIVALS, GOLDEN, golden_event, lake_rows, message_rows


def test_later_publication_wins_in_any_order_of_delivery(spark, workdir):
    old, new = ({**GOLDEN[1], "device": device} for device in ("old", "new"))
    messages = message_rows(spark, [old, new])
    for message_id in (1, 2, 1):
        ingest(spark, messages.where(F.col("message_id") == message_id), f"{workdir}/lake")
    assert [r.device for r in lake_io.read_lake(spark, f"{workdir}/lake").collect()] == ["new"]


def test_quarantine_keeps_both_runs_of_one_moment(spark, workdir):
    rejected = spark.createDataFrame([("e", "p")], "error string, payload string")
    for run in ("a", "b", "b", None, None):
        quarantine.write_quarantine(rejected, f"{workdir}/failed", now="2026-05-08T00:00:00", batch_id=run)
    assert quarantine.read_quarantine(spark, f"{workdir}/failed").count() == 4


def test_expired_days_are_not_carried_over(spark, workdir):
    rejected = spark.createDataFrame([("e", "p")], "error string, payload string")
    for day in ("2026-04-01", "2026-04-28"):
        quarantine.write_quarantine(rejected, f"{workdir}/failed", now=day)
    kept = quarantine.expire_quarantine_store(spark, f"{workdir}/failed", f"{workdir}/kept", now="2026-04-30")
    assert [(r.month, r.day) for r in kept.collect()] == [("04", "28")]


def test_valid_quarantined_events_reach_the_lake(spark, workdir):
    columns = "object_name string, error string, payload string"
    rows = [("failed/1", "storage", json.dumps(GOLDEN[1])), ("failed/2", "bad", "{"), ("failed/3", "none", "Unknown payload")]
    recovered = recover_quarantine(spark, spark.createDataFrame(rows, columns), f"{workdir}/lake")
    assert [r.object_name for r in recovered.collect()] == ["failed/1"]
    assert [r.event_id for r in lake_io.read_lake(spark, f"{workdir}/lake").collect()] == ["e02"]


def test_streamed_sales_join_the_stored_ones(spark, workdir):
    incremental.refresh_fact(spark, "fct_sales_transactions", lake_rows(spark, GOLDEN), f"{workdir}/sales")
    lake_rows(spark, ARRIVALS + GOLDEN).write.parquet(f"{workdir}/stream")
    for run in ("first", "again"):
        stream = spark.readStream.schema(schemas.LAKE_SCHEMA).parquet(f"{workdir}/stream")
        stream_sales_transactions(stream, f"{workdir}/sales", f"{workdir}/{run}").awaitTermination()
    assert spark.read.parquet(f"{workdir}/sales").count() == 4 + 3


def test_replaced_days_without_events_are_emptied(spark, workdir):
    moved = [{**event, "timestamp": "2026-01-20T09:00:00"} if event["timestamp"] < "2026-01-20" else event for event in GOLDEN]
    for rows in (GOLDEN, moved):
        stored = incremental.refresh_fact(spark, "fct_user_sessions", lake_rows(spark, rows), f"{workdir}/sessions")
    assert {r.session_date for r in stored.select("session_date").collect()} == {dt.date(2026, 1, 20)}


def test_json_lake_reads_like_the_parquet_lake(spark, workdir):
    folder = f"{workdir}/lake/event_type=page_view/year=2026/month=01/day=05"
    event = golden_event("e1", "u1", "s1", "page_view", "01-05T10:00:00", "US", "p1", 2.5)
    spark.createDataFrame([(json.dumps(event),)], "value string").write.text(folder)
    row = lake_io.raw_events(lake_io.read_json_lake(spark, f"{workdir}/lake"), "page_view").first()
    assert (row.event_id, row.month, row.day, row.price) == ("e1", "01", "05", 2.5)


def test_failed_checks_are_stored_and_raised(spark, workdir):
    lake_rows(spark, [GOLDEN[1], GOLDEN[1]]).write.parquet(f"{workdir}/lake_events.parquet")
    failing = {(r.table_name, r.check_name) for r in jobs.check_quality(spark, workdir).where("not passed").collect()}
    assert ("stg_page_views", "unique_event_id") in failing
    with pytest.raises(QualityGateFailed):
        jobs.check_quality(spark, workdir, strict=True)


def test_approximate_reach_of_large_campaigns(spark):
    clicks = spark.range(20_000).select(
        F.lit("ad_click").alias("event_type"),
        F.col("id").cast("string").alias("event_id"),
        (F.col("id") % 5000).cast("string").alias("user_id"),
        F.lit(dt.date(2026, 1, 19)).alias("date_key"),
        *[F.lit("x").alias(name) for name in ("location", "ad_source", "campaign_id")],
    )
    exact, near = facts.fct_ad_campaigns(clicks).first(), facts.fct_ad_campaigns_approx(clicks).first()
    for name in exact.asDict():
        if isinstance(exact[name], int):
            assert near[name] == pytest.approx(exact[name], rel=0.08)


def test_a_lake_of_json_lines_is_taken_over_whole(spark, workdir):
    folder = Path(workdir) / "old/event_type=refund/year=2026/month=01/day=09"
    folder.mkdir(parents=True)
    bodies = ['{"event_id": "a", "event_type": "refund", "price": "x", "note": "kept"}', '{"event_id": null, "user_id": " U "}']
    (folder / "objects.json").write_text("\n".join(bodies) + "\n\n")
    rows = lake_io.adopt_json_lake(spark, f"{workdir}/old", f"{workdir}/new").collect()
    assert {(r.event_id, r.user_id, r.price, r.event_type, r.month, r.day) for r in rows} == {
        ("a", None, None, "refund", "01", "09"),
        (None, " U ", None, "refund", "01", "09"),
    }
    assert {r.body for r in lake_io.read_bodies(spark, f"{workdir}/new").collect()} == set(bodies)
