"""Erasure, repair and backfill leave the lake and the facts as if built from the corrected events."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cartwheel import schemas
from cartwheel.operators.staging import stage_events
from cartwheel.plans import corrections
from cartwheel.plans.incremental import FACTS, refresh_fact
from cartwheel.plans.ingestion import ingest
from cartwheel.sources import lake as lake_io
from cartwheel.sources import quarantine, store
from tests.builders import GOLDEN, golden_event, lake_rows, message_rows


def rows(df):
    return Counter(tuple(row) for row in df.collect())


def lake_now(spark, path):
    return lake_io.read_lake(spark, path).select(*schemas.LAKE_COLUMNS)


def assert_facts_match_lake(spark, lake, warehouse):
    events = stage_events(lake_io.read_lake(spark, lake))
    for name, spec in FACTS.items():
        assert rows(store.read_table(spark, f"{warehouse}/{name}", spec.schema)) == rows(spec.build(events)), name


@pytest.fixture()
def shop(spark, workdir):
    """A lake of the golden events, one of them without a user, and facts built from it."""
    lake, warehouse = f"{workdir}/lake", f"{workdir}/warehouse"
    events = [*GOLDEN, golden_event("e90", None, None, "page_view", "01-18T09:00:00", "US", "p1", 1.0)]
    lake_io.write_lake(lake_io.snapshot_objects(lake_rows(spark, events)), lake)
    for name in FACTS:
        refresh_fact(spark, name, lake_io.read_lake(spark, lake), f"{warehouse}/{name}")
    return lake, warehouse


def test_erased_user_is_gone_everywhere(spark, shop, workdir):
    lake, warehouse = shop
    failed = f"{workdir}/failed"
    rejects = [("x", '{"user_id": "U1"'), ("x", '{"user_id": "u2"'), ("x", "Unknown payload")]
    quarantine.write_quarantine(spark.createDataFrame(rejects, "error string, payload string"), failed)
    kept = rows(lake_now(spark, lake).where("user_id is null or user_id != 'u1'"))
    counts = {r.table_name: (r.rows_before, r.rows_after) for r in corrections.erase_user(spark, "U1", lake, failed, warehouse).collect()}
    assert counts["lake"] == (14, 6) and counts["quarantine"] == (3, 2)
    assert rows(lake_now(spark, lake)) == kept
    assert_facts_match_lake(spark, lake, warehouse)
    for user in ("u1", "nobody"):
        again = corrections.erase_user(spark, user, lake, failed, warehouse).collect()
        assert all(row.rows_before == row.rows_after for row in again)
    ingest(spark, message_rows(spark, [GOLDEN[0]]), lake)  # an old message of the user, delivered again
    lake_io.fold_arrivals(spark, lake)
    assert rows(lake_now(spark, lake)) == kept


def test_repair_restates_affected_days(spark, shop):
    lake, warehouse = shop
    replaced = dict(GOLDEN[4], price=200.0, timestamp="2026-01-19T23:30:00-05:00")
    added = golden_event("e91", "u9", "s9", "purchase", "01-19T12:00:00", "US", "p1", 10.0)
    records = [("o1", dict(added, price=5.0)), ("o2", added), ("o3", replaced), ("o4", {"event_type": "purchase"})]
    table = spark.createDataFrame([(name, "storage", json.dumps(body), "2026", "01", "20") for name, body in records], schemas.QUARANTINE_SCHEMA)
    report = {r.event_date: tuple(r)[1:] for r in corrections.repair_after_outage(spark, table, lake, warehouse).collect()}
    first, second = dt.date(2026, 1, 19), dt.date(2026, 1, 20)
    assert report[first][:4] == (1, 1, 250.0, 10.0)
    assert report[second][:4] == (1, 0, 900.0, 1100.0)
    # On the first day: users u1 and u9, one product cell and one sale; on the second: user u1, its product cell and its sale.
    assert report[first][4] == 4 and report[second][4] == 3
    assert_facts_match_lake(spark, lake, warehouse)
    again = corrections.repair_after_outage(spark, table, lake, warehouse).collect()
    assert all(r.restated_rows == 0 and r.added_events == 0 and r.revenue_before == r.revenue_after for r in again)


def test_backfill_replaces_exactly_one_day(spark, shop):
    lake, _ = shop
    export = [
        dict(GOLDEN[1], user_id="rebuilt", extra="kept"),
        golden_event(None, "u7", None, "wishlist_add", "01-19T05:00:00", "US"),
        golden_event("e92", "u7", None, "page_view", "01-20T05:00:00", "US"),
        "{bad",
    ]
    others = rows(lake_now(spark, lake).where("day != '19'"))
    for messages in (export, export[::-1] + export):
        corrections.backfill_day(spark, message_rows(spark, messages), lake, dt.date(2026, 1, 19))
        after = lake_now(spark, lake)
        assert rows(after.where("day != '19'")) == others
        assert {(r.event_type, r.event_id, r.user_id) for r in after.where("day = '19'").collect()} == {
            ("page_view", "e02", "rebuilt"),
            ("wishlist_add", None, "u7"),
        }
    assert lake_io.read_bodies(spark, lake).where("event_id = 'e02'").first().body.count("kept") == 1
    corrections.backfill_day(spark, message_rows(spark, ["{bad"]), lake, dt.date(2026, 1, 19))
    assert rows(lake_now(spark, lake)) == others


def test_quiet_days_are_read_without_a_shuffle(spark, shop):
    lake, _ = shop
    ingest(spark, message_rows(spark, [golden_event("e93", "u1", None, "page_view", "01-20T05:00:00", "US")]), lake)

    def plan(day: str) -> str:
        return lake_io.read_lake(spark, lake, {("2026", "01", day)})._jdf.queryExecution().toString()

    assert "Exchange" not in plan("19") and "Exchange" in plan("20")


def test_later_delivery_of_a_loser_changes_nothing(spark, workdir):
    lake = f"{workdir}/lake"
    first, second = ({"event_type": "page_view", "event_id": "a", "timestamp": "2026-01-19", "user_id": u} for u in ("x", "y"))
    both = message_rows(spark, [first, second]).withColumn("publish_time", F.lit(dt.datetime(2026, 5, 1)))
    ingest(spark, both, lake)
    winner = rows(lake_now(spark, lake))
    for number in (1, 2, 1):
        ingest(spark, both.where(f"message_id = {number}"), lake)
        assert rows(lake_now(spark, lake)) == winner


def test_arrivals_during_a_compaction_are_kept(spark, shop, monkeypatch):
    lake, _ = shop
    late = golden_event("e94", "u1", None, "page_view", "01-20T05:00:00", "US")
    write = lake_io._write_compacted

    def write_while_events_arrive(objects, target):
        ingest(spark, message_rows(spark, [late]), lake)
        write(objects, target)

    monkeypatch.setattr(lake_io, "_write_compacted", write_while_events_arrive)
    before = rows(lake_now(spark, lake))
    lake_io.fold_arrivals(spark, lake)
    assert rows(lake_now(spark, lake)) - before == rows(lake_rows(spark, [late]).select(*schemas.LAKE_COLUMNS))
    monkeypatch.undo()
    lake_io.fold_arrivals(spark, lake)
    assert lake_now(spark, lake).count() == sum(before.values()) + 1
