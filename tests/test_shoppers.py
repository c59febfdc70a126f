"""Shoppers behind several user ids, and visits scored by their chance to buy, on made-up events."""

from __future__ import annotations

import datetime as dt
import random

from cartwheel.operators.staging import stage_events
from cartwheel.plans.shoppers import stitch_users
from cartwheel.plans.visit_scores import describe_visits, fit_visits, score_visits
from tests.builders import lake_rows


def event(kind, user, session, at="2026-01-19T10:00:00"):
    return {"event_type": kind, "user_id": user, "session_id": session, "timestamp": at}


def plain_shoppers(pairs):
    """Groups of ids found by merging sets, one visit after the other."""
    groups = [{user} for user in {user for user, _ in pairs}]
    for session in {session for _, session in pairs} - {None}:
        users = {user for user, own in pairs if own == session}
        joined = set().union(*(g for g in groups if g & users))
        groups = [g for g in groups if not g & users] + [joined]
    sessions = [{s for u, s in pairs if u in g and s is not None} for g in groups]
    return {(u, min(g), len(g), len(own)) for g, own in zip(groups, sessions, strict=True) for u in g}


def test_linked_ids_are_one_shopper(spark):
    draw = random.Random(5)
    pairs = [(f"u{draw.randrange(60):02}", f"s{draw.randrange(70)}") for _ in range(110)]
    pairs += [(f"chain{i:02}", f"link{i + step}") for i in range(40) for step in (0, 1)]
    pairs += [("alone", None), ("Case", "x"), ("case", "y"), ("é", "x")]
    events = [event("page_view", *pair) for pair in pairs * 2] + [event("page_view", None, "x"), event("refund", "other", "x")]
    rows = stitch_users(spark, stage_events(lake_rows(spark, events))).collect()
    assert len(rows) == len({r.user_id for r in rows})
    assert {tuple(r) for r in rows} == plain_shoppers(pairs)


def test_no_events_give_no_shoppers(spark):
    assert stitch_users(spark, stage_events(lake_rows(spark, []))).count() == 0


def test_scores_learn_from_past_visits_and_ignore_what_follows_a_purchase(spark, workdir):
    events = []
    for month in ("01", "03"):
        for n in range(60):
            at = f"2026-{month}-19T10:{{:02}}:00".format
            events.append(event("page_view", "u", f"{month}-{n}", at(0)))
            if n % 2:
                events.append(event("add_to_cart", "u", f"{month}-{n}", at(1)))
            if n % 4 == 1:
                events.append(event("purchase", "u", f"{month}-{n}", at(2)))
    events += [event("purchase", "u", "late", "2026-03-19T10:00:00"), event("add_to_cart", "u", "late", "2026-03-19T10:05:00")]
    events += [event("page_view", "u", "across", "2026-01-31T10:00:00"), event("purchase", "u", "across", "2026-02-02T10:00:00")]
    visits, cut = describe_visits(stage_events(lake_rows(spark, events))), dt.datetime(2026, 2, 1)
    assert fit_visits(visits, cut, f"{workdir}/model")
    scores = {r.session_id: r for r in score_visits(visits, cut, f"{workdir}/model").collect()}
    assert set(scores) == {f"03-{n}" for n in range(60)} | {"late"}
    assert abs(scores["03-1"].score - 0.5) < 0.05 and scores["03-0"].score < 0.05 and scores["late"].score < 0.05
    assert scores["late"].bought and scores["03-5"].bought and not scores["03-3"].bought
    assert not fit_visits(visits, dt.datetime(2020, 1, 1), f"{workdir}/none")
