"""Streaming jobs give the batch results, also across a restart from the checkpoint."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from cartwheel import schemas
from cartwheel.operators import facts
from cartwheel.operators.staging import stage_events
from cartwheel.plans.ingestion import ingest
from cartwheel.sources import lake as lake_io
from cartwheel.sources import quarantine, store
from cartwheel.streaming.facts import stream_ad_campaigns, stream_sales_transactions
from cartwheel.streaming.ingest import ingest_stream
from tests.builders import ARRIVALS, GOLDEN, lake_rows, message_rows


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_stream_ingestion_equals_batch_across_restart(spark, workdir):
    bodies = [dict(e, price=e["price"]) for e in GOLDEN] + ["{bad", None] + [GOLDEN[0]]
    messages = message_rows(spark, bodies)
    source = f"{workdir}/messages"
    messages.where("message_id <= 8").coalesce(1).write.parquet(source)
    lake, failed, checkpoint = f"{workdir}/lake", f"{workdir}/failed", f"{workdir}/ck"
    ingest_stream(spark, source, lake, failed, checkpoint, now="2026-05-08", files_per_batch=1).awaitTermination()
    messages.where("message_id > 8").coalesce(1).write.mode("append").parquet(source)
    ingest_stream(spark, source, lake, failed, checkpoint, now="2026-05-08", files_per_batch=1).awaitTermination()
    batch_lake, batch_failed = f"{workdir}/batch-lake", f"{workdir}/batch-failed"
    ingest(spark, messages, batch_lake, batch_failed, now="2026-05-08")
    columns = schemas.LAKE_COLUMNS
    assert rows(lake_io.read_lake(spark, lake).select(*columns)) == rows(lake_io.read_lake(spark, batch_lake).select(*columns))
    assert rows(quarantine.read_quarantine(spark, failed)) == rows(quarantine.read_quarantine(spark, batch_failed))


def _lake_source(spark, workdir):
    source = f"{workdir}/lake-stream"
    lake_rows(spark, GOLDEN, dt.datetime(2026, 2, 1)).coalesce(1).write.parquet(source)
    return source


def _more(spark, source):
    lake_rows(spark, ARRIVALS, dt.datetime(2026, 2, 2)).coalesce(1).write.mode("append").parquet(source)


def test_stream_sales_and_campaigns_equal_batch(spark, workdir):
    source = _lake_source(spark, workdir)
    sales, campaigns, clicks = f"{workdir}/sales", f"{workdir}/campaigns", f"{workdir}/clicks"
    for step in range(2):
        if step:
            _more(spark, source)
        stream = spark.readStream.schema(schemas.LAKE_SCHEMA).option("maxFilesPerTrigger", 1).parquet(source)
        stream_sales_transactions(stream, sales, f"{workdir}/ck-sales").awaitTermination()
        stream = spark.readStream.schema(schemas.LAKE_SCHEMA).option("maxFilesPerTrigger", 1).parquet(source)
        stream_ad_campaigns(stream, campaigns, clicks, f"{workdir}/ck-campaigns").awaitTermination()
    events = stage_events(lake_rows(spark, GOLDEN + ARRIVALS))
    assert rows(spark.read.schema(facts.SALES_TRANSACTIONS_SCHEMA).parquet(sales)) == rows(facts.fct_sales_transactions(events))
    stored = store.read_table(spark, campaigns, facts.AD_CAMPAIGNS_SCHEMA)
    assert rows(stored) == rows(facts.fct_ad_campaigns(events))


def test_alike_purchases_of_two_batches_both_count(spark, workdir):
    source, sales = f"{workdir}/lake-stream", f"{workdir}/sales"
    for day in (19, 20):  # one id and instant, stored under two written days
        time = {19: "01-19T23:30:00-02:00", 20: "01-20T01:30:00Z"}[day]
        lake_rows(spark, [dict(GOLDEN[4], timestamp=f"2026-{time}")]).coalesce(1).write.mode("append").parquet(source)
    stream = spark.readStream.schema(schemas.LAKE_SCHEMA).option("maxFilesPerTrigger", 1).parquet(source)
    stream_sales_transactions(stream, sales, f"{workdir}/ck").awaitTermination()
    assert store.read_table(spark, sales, facts.SALES_TRANSACTIONS_SCHEMA).count() == 2


def test_streams_share_a_quarantine(spark, workdir):
    lake, failed = f"{workdir}/lake", f"{workdir}/failed"
    for stream in ("a", "b"):
        message_rows(spark, [f"{{bad {stream}"]).write.parquet(f"{workdir}/{stream}")
        ingest_stream(spark, f"{workdir}/{stream}", lake, failed, f"{workdir}/ck-{stream}").awaitTermination()
    assert {r.payload for r in quarantine.read_quarantine(spark, failed).collect()} == {"{bad a", "{bad b"}


def test_retry_after_midnight_keeps_the_first_date(spark, workdir):
    rejected = spark.createDataFrame([("e", "p")], "error string, payload string")
    for now in ("2026-05-08T23:59:00", "2026-05-09T00:01:00"):
        quarantine.write_quarantine(rejected, f"{workdir}/failed", now=now, batch_id="stream-x-1")
    assert [r.day for r in quarantine.read_quarantine(spark, f"{workdir}/failed").collect()] == ["08"]
