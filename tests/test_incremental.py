"""Incremental refreshes after late, tied and new arrivals, for both strategies."""

from __future__ import annotations

from collections import Counter

import pytest

from cartwheel.operators import facts
from cartwheel.operators.staging import stage_events
from cartwheel.plans import incremental
from cartwheel.plans.refresh import refresh_all
from tests.builders import ARRIVALS, GOLDEN, lake_rows


def rows(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def lakes(spark):
    return lake_rows(spark, GOLDEN), lake_rows(spark, GOLDEN + ARRIVALS)


def _refresh(spark, workdir, fact, strategy, before, after, lookback=13):
    path = f"{workdir}/{fact}"
    incremental.refresh_fact(spark, fact, before, path, strategy, lookback)
    return incremental.refresh_fact(spark, fact, after, path, strategy, lookback)


def test_append_repeats_the_mark_day_and_skips_late_events(spark, workdir, lakes):
    sessions = _refresh(spark, workdir, "fct_user_sessions", incremental.APPEND, *lakes)
    assert sessions.count() == 12
    keys = Counter((r.session_date.isoformat(), r.user_id) for r in sessions.collect())
    assert sorted(k for k, n in keys.items() if n == 2) == [("2026-01-20", u) for u in ["u1", "u2", "u3", "u4"]]
    assert ("2026-01-19", "u5") not in keys
    sales = _refresh(spark, workdir, "fct_sales_transactions", incremental.APPEND, *lakes)
    assert sorted(r.transaction_id for r in sales.collect()) == ["e05", "e08", "e12", "e13", "e17"]


def test_replace_equals_a_full_build(spark, workdir, lakes):
    full_events = stage_events(lakes[1])
    for fact, build in [
        ("fct_user_sessions", facts.fct_user_sessions),
        ("fct_daily_product_performance", facts.fct_daily_product_performance),
        ("fct_ad_campaigns", facts.fct_ad_campaigns),
        ("fct_sales_transactions", facts.fct_sales_transactions),
    ]:
        refreshed = _refresh(spark, workdir, fact, incremental.REPLACE, *lakes)
        assert rows(refreshed) == rows(build(full_events)), fact
    assert _refresh(spark, workdir, "fct_user_sessions", incremental.REPLACE, *lakes).count() == 9
    assert _refresh(spark, workdir, "fct_sales_transactions", incremental.REPLACE, *lakes).count() == 7


def test_replace_twice_changes_nothing(spark, workdir, lakes):
    before, after = lakes
    path = f"{workdir}/sales"
    for lake in (before, after, after):
        table = incremental.refresh_fact(spark, "fct_sales_transactions", lake, path, incremental.REPLACE)
    assert table.count() == 7
    sessions_path = f"{workdir}/sessions"
    for lake in (before, after):
        first = rows(incremental.refresh_fact(spark, "fct_user_sessions", lake, sessions_path))
    again = rows(incremental.refresh_fact(spark, "fct_user_sessions", after, sessions_path))
    assert first == again


def test_short_lookback_misses_late_events(spark, workdir, lakes):
    sessions = _refresh(spark, workdir, "fct_user_sessions", incremental.REPLACE, *lakes, lookback=0)
    assert ("2026-01-19", "u5") not in {(r.session_date.isoformat(), r.user_id) for r in sessions.collect()}


def test_refresh_all_gates_reports(spark, workdir, lakes):
    report = {name: (written, stored) for name, written, stored in refresh_all(spark, lakes[0], workdir).rows}
    assert report["rpt_top_products"] == (True, 2)
    assert report["fct_user_sessions"] == (True, 6)
    duplicated = lake_rows(spark, GOLDEN + [dict(GOLDEN[1], timestamp="2026-01-21T10:00:00")])
    gated = {name: (written, stored) for name, written, stored in refresh_all(spark, duplicated, workdir).rows}
    assert gated["rpt_top_products"] == (False, 2)
    assert gated["fct_user_sessions"][0] is True


def test_slices_start_at_what_the_target_holds(spark):
    events = stage_events(lake_rows(spark, GOLDEN + ARRIVALS))
    held = stage_events(lake_rows(spark, GOLDEN))

    def ids(rows):
        return {r.event_id for r in rows.select("event_id").collect()}

    on_last_day = {"e08", "e09", "e10", "e11", "e12", "e13", "e14", "e16", "e17"}
    assert ids(incremental.incremental_by_date(events, held, "date_key")) == on_last_day
    assert ids(incremental.incremental_by_date(events, held, "date_key", lookback_days=1)) == ids(events)
    # An event at exactly the latest stored time is not later than it.
    assert ids(incremental.incremental_by_timestamp(events, held, "occurred_at", "occurred_at")) == {"e17"}
    for slice_of in (incremental.incremental_by_date(events, held.limit(0), "date_key"), incremental.incremental_by_timestamp(events, held.limit(0), "occurred_at", "occurred_at")):
        assert ids(slice_of) == ids(events)
