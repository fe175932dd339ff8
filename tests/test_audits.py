"""Audits of the live view and of announcements against plain Python over the test tables."""

import os
from collections import Counter, defaultdict

import pytest

from orderlake.plans import live_view, mail


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_status_transitions_are_those_of_the_upserted_view(spark, data_root, folder):
    data = os.path.join(data_root, folder)
    before = {r.order_id: r.status for r in spark.read.parquet(f"{data}/live_items.parquet").collect()}
    after = {r.order_id: r.status for r in live_view.update_live_view(spark, data).collect()}
    moved = Counter((old, after[o]) for o, old in before.items() if after[o] != old)
    got = live_view.live_status_transitions(spark, data).collect()
    assert {(r.old_status, r.new_status): r["items"] for r in got} == moved


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_freshness_matches_plain_python(spark, data_root, folder):
    data = os.path.join(data_root, folder)
    sent = {r.event_id: r.sent_at for r in spark.read.parquet(f"{data}/arrival_events.parquet").select("event_id", "sent_at").collect()}
    first = {}
    for r in mail.decode_arrival_events(spark, data).collect():
        if r.key is not None:
            first[r.key] = min(first.get(r.key, sent[r.event_id]), sent[r.event_id])
    days = defaultdict(list)
    for r in spark.read.parquet(f"{data}/mailbox_messages.parquet").where("content IS NOT NULL").drop("content").collect():
        at = first.get(f"raw/{r.ingest_date:%Y/%m/%d}/{r.uid}.eml")
        days[r.ingest_date].append(at and (at - r.received_at).total_seconds())
    for r in mail.ingest_freshness(spark, data).collect():
        delays = days.pop(r.ingest_date)
        known = [d for d in delays if d is not None]
        assert (r.messages, r.unannounced, r.within_target) == (len(delays), len(delays) - len(known), sum(d < 300 for d in known))
        assert r.slowest_seconds == (pytest.approx(max(known)) if known else None)
    assert not days
