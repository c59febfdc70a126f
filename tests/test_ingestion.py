"""Message validation, routing and lake storage on hand-made messages.

All message bodies here are made up for the tests, including the malformed ones.
"""

from __future__ import annotations

import datetime as dt
import json
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from cartwheel import schemas
from cartwheel.operators import ingest, staging
from cartwheel.plans.ingestion import ingest as run_ingest
from cartwheel.plans.ingestion import write_new_lake
from cartwheel.sources import lake as lake_io
from cartwheel.sources import messages as message_io
from cartwheel.sources import quarantine
from tests.builders import GOLDEN, b64, lake_rows, message_rows


def event(**fields):
    base = {"event_id": "id-1", "event_type": "page_view", "timestamp": "2026-01-19T12:00:00", "user_id": "u1"}
    base.update(fields)
    return {k: v for k, v in base.items() if v is not ...}


CASES = [
    (None, "decode_error"),
    (b"\xff", "decode_error"),
    ("{bad", "parse_error"),
    ("[1]", "parse_error"),
    ("null", "parse_error"),
    ("{'event_type': 'page_view', 'timestamp': '2026-01-19'}", "parse_error"),
    ('{"event_type":"page_view","timestamp":"2026-01-19"} trailing', "parse_error"),
    ('{"event_type":"page_view","timestamp":"2026-01-19","price":NaN}', "parse_error"),
    ("{}", "missing_field"),
    (event(timestamp=None), "missing_field"),
    (event(timestamp=""), "missing_field"),
    (event(timestamp=...), "missing_field"),
    (event(event_type=None), "missing_field"),
    (event(event_type=""), "missing_field"),
    (event(timestamp="now"), "bad_timestamp"),
    (event(timestamp="2026"), "bad_timestamp"),
    (event(timestamp="2026-1-9"), "bad_timestamp"),
    (event(timestamp="2026-02-30T00:00:00"), "bad_timestamp"),
    (event(timestamp="2026-01-19"), "valid"),
    (event(timestamp="2026-01-19T23:30:00-05:00"), "valid"),
    (event(event_type="refund"), "valid"),
    (event(price="x", app_version="9.1"), "valid"),
]


@pytest.fixture(scope="module")
def verdicts(spark):
    messages = message_rows(spark, [body for body, _ in CASES])
    return {r.message_id: r for r in ingest.validate_events(messages).collect()}


def test_every_case_gets_its_verdict(verdicts):
    got = [verdicts[i + 1].status for i in range(len(CASES))]
    assert got == [status for _, status in CASES]


def test_missing_field_error_text(verdicts):
    for index, (_, status) in enumerate(CASES):
        row = verdicts[index + 1]
        if status == "missing_field":
            assert row.error == "Missing 'timestamp' or 'event_type'"
        elif status == "valid":
            assert row.error is None
        else:
            assert row.error


def test_rejected_plus_valid_is_input(spark):
    messages = message_rows(spark, [body for body, _ in CASES])
    rejected = ingest.route_rejected(messages).collect()
    valid = ingest.validate_events(messages).where(F.col("status") == "valid").count()
    assert len(rejected) + valid == len(CASES)
    undecodable = [r.payload for r in rejected if r.status == "decode_error"]
    assert undecodable == ["Unknown payload", "Unknown payload"]
    assert all(r.payload is not None for r in rejected)


def test_partition_keys_use_the_written_date(spark):
    messages = message_rows(spark, [event(timestamp="2026-01-19T23:30:00-05:00"), event(event_id="d", timestamp="2026-01-19")])
    keys = {r.event_id: (r.year, r.month, r.day) for r in ingest.add_partition_keys(messages).collect()}
    assert keys == {"id-1": ("2026", "01", "19"), "d": ("2026", "01", "19")}


def test_strict_parse_fields(spark):
    messages = message_rows(spark, [json.dumps({"event_id": 7, "Event_Type": "x", "price": "x", "user_id": {"a": [1]}})])
    row = ingest.parse_events(messages).collect()[0]
    assert row.is_object and row.event_id == "7" and row.event_type is None and row.price is None
    assert json.loads(row.user_id) == {"a": [1]}


def test_deduplicate_last_arrival_wins(spark):
    bodies = [
        event(user_id="first"),
        event(user_id="second"),
        event(event_type="purchase"),
        event(timestamp="2026-01-20T00:00:01"),
        event(event_id=..., user_id="a"),
        event(event_id=..., user_id="b"),
    ]
    rows = ingest.deduplicate_events(message_rows(spark, bodies)).collect()
    keyed = {(r.event_type, r.day, r.event_id): r.user_id for r in rows}
    assert keyed == {
        ("page_view", "19", "id-1"): "second",
        ("purchase", "19", "id-1"): "u1",
        ("page_view", "20", "id-1"): "u1",
        ("page_view", "19", None): "b",
    }


def test_ingest_stores_bodies_and_replay_changes_nothing(spark, workdir):
    lake, failed = f"{workdir}/lake", f"{workdir}/quarantine"
    bodies = [event(price="x", app_version="9.1"), event(event_id="p", event_type="purchase", timestamp="2026-01-19T12:00:00"), event(timestamp=...), "{bad"]
    messages = message_rows(spark, bodies)
    first = run_ingest(spark, messages, lake, failed, now="2026-05-08T00:00:00", batch_id="run-1")
    assert first.rejected == 2
    stored = {(r.event_type, r.year, r.month, r.day, r.event_id): r.body for r in lake_io.read_bodies(spark, lake).collect()}
    assert set(stored) == {("page_view", "2026", "01", "19", "id-1"), ("purchase", "2026", "01", "19", "p")}
    assert json.loads(stored[("page_view", "2026", "01", "19", "id-1")])["app_version"] == "9.1"
    assert lake_io.read_lake(spark, lake).where(F.col("event_id") == "id-1").first().price is None
    before = sorted(tuple(r) for r in lake_io.read_lake(spark, lake).drop("stored_at").collect())
    run_ingest(spark, messages, lake, failed, now="2026-05-08T00:00:00", batch_id="run-1")
    after = sorted(tuple(r) for r in lake_io.read_lake(spark, lake).drop("stored_at").collect())
    assert before == after
    records = quarantine.read_quarantine(spark, failed).collect()
    assert len(records) == 2
    assert {(r.year, r.month, r.day) for r in records} == {("2026", "05", "08")}


def test_new_event_replaces_stored_object(spark, workdir):
    lake = f"{workdir}/lake"
    run_ingest(spark, message_rows(spark, [event(user_id="old"), event(event_id="other")]), lake)
    run_ingest(spark, message_rows(spark, [event(user_id="new")], start=dt.datetime(2026, 5, 2)), lake)
    users = {r.event_id: r.user_id for r in lake_io.read_lake(spark, lake).collect()}
    assert users == {"id-1": "new", "other": "u1"}


def test_encode_then_ingest_gives_the_lake_back(spark, workdir):
    rows = lake_rows(spark, GOLDEN)
    encoded = message_io.encode_messages(rows)
    assert encoded.where(F.col("data").contains("\n")).count() == 0
    messages = encoded.select(F.monotonically_increasing_id().alias("message_id"), F.current_timestamp().alias("publish_time"), "data")
    lake = f"{workdir}/lake"
    run_ingest(spark, messages, lake)
    back = sorted(tuple(r) for r in lake_io.read_lake(spark, lake).select(*schemas.LAKE_COLUMNS).collect())
    assert back == sorted(tuple(r) for r in rows.select(*schemas.LAKE_COLUMNS).collect())


def test_written_lake_body_reads_back_as_the_event(spark, workdir):
    messages = message_rows(spark, [event(referrer="x" * 5000), event(event_id="n", product_name="Café\nLamp")])
    objects = write_new_lake(spark, messages, f"{workdir}/lake").collect()
    assert len(objects) == 2
    assert all("\n" not in r.body for r in objects)
    assert {r.event_id for r in objects} == {"id-1", "n"}


def test_compaction_keeps_every_row(spark, workdir):
    source, target = f"{workdir}/lake", f"{workdir}/compacted"
    lake_io.write_lake(lake_io.snapshot_objects(lake_rows(spark, GOLDEN)), source)
    before = sorted(tuple(r) for r in lake_io.read_lake(spark, source).collect())
    after = sorted(tuple(r) for r in lake_io.compact_lake(spark, source, target).collect())
    assert before == after


def test_only_objects_with_several_versions_are_compared(spark, workdir):
    lake = f"{workdir}/lake"
    write_new_lake(spark, message_rows(spark, [event(event_id=f"id-{n}") for n in range(5)]), lake)
    run_ingest(spark, message_rows(spark, [event(event_id="id-3", user_id="u2"), event(event_id="new")], dt.datetime(2026, 5, 2)), lake)
    users = {r.event_id: r.user_id for r in lake_io.read_lake(spark, lake).collect()}
    assert users == {"id-0": "u1", "id-1": "u1", "id-2": "u1", "id-3": "u2", "id-4": "u1", "new": "u1"}
    stored = spark.read.schema(lake_io.FILE_SCHEMA).parquet(lake)
    arrivals = spark.read.schema(lake_io.FILE_SCHEMA).parquet(f"{lake}/{lake_io.ARRIVALS}").drop("generation", "write")
    assert lake_io.repeated_keys(stored.unionByName(arrivals)).count() == 1


def test_days_without_arrivals_stay_out_of_the_comparison_of_versions(spark, workdir):
    lake = f"{workdir}/lake"
    write_new_lake(spark, message_rows(spark, [event(), event(event_id="id-2", timestamp="2026-01-20T12:00:00")]), lake)
    run_ingest(spark, message_rows(spark, [event(user_id="u2")]), lake)
    objects = lake_io.read_lake(spark, lake)
    joins = [line for line in objects._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Join LeftAnti" in line]
    assert joins and not any("concat_ws" in line for line in joins)  # the days are chosen before the join, not by it
    assert {r.event_id for r in objects.collect()} == {"id-1", "id-2"}


def test_lake_rows_without_a_body_are_stored_with_the_json_of_their_fields(spark, workdir):
    rows = lake_rows(spark, GOLDEN)
    lake_io.write_lake(rows, f"{workdir}/rows")
    lake_io.write_lake(lake_io.snapshot_objects(rows), f"{workdir}/objects")
    found, expected = (sorted(lake_io.read_bodies(spark, f"{workdir}/{name}").collect(), key=str) for name in ("rows", "objects"))
    assert found == expected and all(json.loads(r.body)["event_type"] == r.event_type for r in found)


def test_a_body_is_stored_only_where_the_fields_do_not_give_it(spark, workdir):
    plain = '{"event_id":"id-1","event_type":"page_view","user_id":"u1","timestamp":"2026-01-19T12:00:00","price":2.5}'
    bodies = [plain, plain.replace("id-1", "id-2").replace("}", ',"unknown":1}'), plain.replace("id-1", "id-3").replace(":2.5", ":2.50")]
    lake = f"{workdir}/lake"
    write_new_lake(spark, message_rows(spark, bodies), lake)
    run_ingest(spark, message_rows(spark, [plain.replace("id-1", "id-2")]), lake)
    stored = spark.read.schema(lake_io.FILE_SCHEMA).parquet(lake)
    assert {r.event_id: r.body for r in stored.collect()} == {"id-1": None, "id-2": bodies[1], "id-3": bodies[2]}
    lake_io.compact_lake(spark, lake, f"{workdir}/compacted")
    for path in (lake, f"{workdir}/compacted"):
        found = {r.event_id: r.body for r in lake_io.read_bodies(spark, path).collect()}
        assert set(found) == {"id-1", "id-2", "id-3"} and found["id-1"] == plain and found["id-3"] == bodies[2]


def test_quarantine_retry_writes_once_and_no_path_writes_nothing(spark, workdir):
    messages = message_rows(spark, ["{bad", None])
    rejected = ingest.route_rejected(messages)
    path = f"{workdir}/quarantine"
    assert quarantine.write_quarantine(rejected, path, now="2026-05-08T00:00:00", batch_id=7) == 2
    assert quarantine.write_quarantine(rejected, path, now="2026-05-08T00:00:00", batch_id=7) == 2
    assert quarantine.read_quarantine(spark, path).count() == 2
    assert quarantine.write_quarantine(rejected, None) is None


def test_expiry_keeps_records_after_the_cutoff(spark):
    records = spark.createDataFrame(
        [("a", "e", "p", "2026", "04", "16"), ("b", "e", "p", "2026", "04", "17"), ("c", "e", "p", "2026", "04", "30")],
        schemas.QUARANTINE_SCHEMA,
    )
    kept = quarantine.expire_quarantine(records, "2026-04-30T12:00:00", 14)
    assert sorted(r.object_name for r in kept.collect()) == ["b", "c"]


def test_staging_applies_offsets(spark):
    lake = lake_rows(spark, [dict(event_type="page_view", event_id="x", timestamp="2026-01-19T23:30:00-05:00")])
    row = staging.stg_page_views(lake).collect()[0]
    assert row.date_key == dt.date(2026, 1, 20)
    assert row.occurred_at == dt.datetime(2026, 1, 20, 4, 30)


def test_replay_recovers_valid_payloads(spark):
    records = spark.createDataFrame(
        [
            ("o1", "storage failure", json.dumps(event()), "2026", "04", "01"),
            ("o2", "Missing", json.dumps(event(timestamp=...)), "2026", "04", "01"),
            ("o3", "decode", "Unknown payload", "2026", "04", "01"),
        ],
        schemas.QUARANTINE_SCHEMA,
    )
    got = [tuple(r) for r in ingest.recovered_events(records).collect()]
    assert got == [("o1", "id-1", "page_view", "2026-01-19T12:00:00", "2026", "01", "19")]


def test_base64_must_be_padded_and_clean(spark):
    good = b64('{"a":1}')
    rows = spark.createDataFrame(
        [(1, None, good), (2, None, good.rstrip("=")), (3, None, good[:4] + " " + good[4:]), (4, None, "")],
        schemas.MESSAGE_SCHEMA,
    )
    decoded = {r.message_id: r.decoded for r in ingest.decode_messages(rows).collect()}
    assert decoded == {1: True, 2: False, 3: False, 4: True}


def test_ingestion_leaves_stored_files_alone(spark, workdir):
    lake = f"{workdir}/lake"
    run_ingest(spark, message_rows(spark, [event(user_id="old"), event(event_id=..., user_id="a")]), lake)
    files = {p: p.stat().st_mtime_ns for p in Path(lake).rglob("*.parquet")}
    later = message_rows(spark, [event(user_id="new"), event(event_id=..., user_id="b")], start=dt.datetime(2026, 5, 2))
    for _ in range(2):  # the second time as after a stop between the write and its acknowledgement
        run_ingest(spark, later, lake)
    assert all(p.stat().st_mtime_ns == time for p, time in files.items())
    users = [(None, "b"), ("id-1", "new")]
    assert sorted(((r.event_id, r.user_id) for r in lake_io.read_lake(spark, lake).collect()), key=str) == sorted(users, key=str)
    compacted = lake_io.compact_lake(spark, lake, f"{workdir}/compacted")
    assert {(r.event_id, r.user_id) for r in compacted.collect()} == set(users)
    assert spark.read.parquet(f"{workdir}/compacted").count() == 2
