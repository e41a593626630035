"""Exact reach, minute sketches, their merges and the stored sketch table."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest

from adpulse.operators import reach
from adpulse.plans import files, streams
from adpulse.sources.tables import TOPIC_MESSAGES
from tests import rows as R
from tests.support import sql_rows


def _within(estimate: int, exact: int) -> bool:
    if exact < 100:
        return estimate == exact
    return abs(estimate - exact) <= 0.025 * exact


def test_overlapping_audiences(spark):
    # Two viewers in the morning, one of them back at noon with two new ones.
    seen = [("ann", "09:10"), ("bob", "09:20"), ("bob", "09:50"), ("bob", "12:05"), ("cem", "12:30"), ("dee", "12:59")]
    imp = R.impressions(spark, [{"impression_id": str(i), "ad_id": "poster", "user_id": u,
                                 "served_at": R.at(f"2025-03-04 {t}:00")} for i, (u, t) in enumerate(seen)])
    sketches = reach.build_sketches(imp, grain="hour")
    assert sorted(r.users_estimate for r in sketches.collect()) == [2, 3]

    def viewers(start: str, end: str, ad: str = "poster") -> int:
        found = reach.range_reach(sketches, f"2025-03-04T{start}:00Z", f"2025-03-04T{end}:00Z", ad_id=ad, grain="hour")
        return found.collect()[0].reach

    assert viewers("09:00", "12:00") == 4
    # Reversed ranges and ads without data give 0.
    assert viewers("12:00", "09:00") == 0 and viewers("09:00", "12:00", "none") == 0


def test_exact_reach_floors_both_ends(spark):
    imp = R.impressions(spark, [
        {"impression_id": "1", "ad_id": "a", "user_id": "u1", "served_at": R.at("2024-08-18 14:00:00")},
        {"impression_id": "2", "ad_id": "a", "user_id": "u2", "served_at": R.at("2024-08-18 14:10:59.999999")},
        {"impression_id": "3", "ad_id": "a", "user_id": "u3", "served_at": R.at("2024-08-18 14:11:00")},
        {"impression_id": "4", "ad_id": "a", "user_id": None, "served_at": R.at("2024-08-18 14:05:00")},
    ])
    out = reach.exact_reach(imp, "2024-08-18T14:00:30Z", "2024-08-18T14:10:00Z", ad_id="a").collect()[0]
    assert out.reach == 2 and out.range_start.minute == 0 and out.range_end.minute == 10


def test_impression_feed_to_range_lookup(spark, scratch):
    # A made-up feed: the viewers of one poster in three different minutes.
    minutes = {"01": ["pia", "quin"], "04": ["quin", "rob", "sam"], "07": ["sam"]}
    sent = [(user, minute) for minute, users in minutes.items() for user in users]
    values = [json.dumps({"user_id": u, "event_id": "poster", "timestamp": f"2025-03-04T20:{m}:30Z"}) for u, m in sent]
    R.messages(spark, "impressions", values, ["poster"] * len(values)).write.parquet(f"{scratch}/topic")
    broker = streams.Broker(files=f"{scratch}/topic")
    log = streams.ingest_sketches(spark, broker, f"{scratch}/out", f"{scratch}/checkpoint")
    assert sorted(r.users_estimate for r in log.merged(spark).collect()) == [1, 2, 3]
    for end, viewers in (("20:02", 2), ("20:09", 4)):
        hit = reach.range_reach(log.stored(spark), "2025-03-04T20:00:00Z", f"2025-03-04T{end}:00Z", ad_id="poster")
        assert hit.collect()[0].reach == viewers


def test_topic_schema_is_the_broker_shape():
    assert [f.name for f in TOPIC_MESSAGES.fields][:3] == ["key", "value", "topic"]


def test_campaign_rollup_merges_reach_across_ads(spark, mid_dir):
    from adpulse.plans import breakdowns

    got = {(r.campaign_id, r.day_start): r for r in breakdowns.campaign_daily_rollup(spark, mid_dir).collect()}
    want = sql_rows(mid_dir, """
        WITH i AS (
          SELECT c.campaign_id, date_trunc('day', timezone('UTC', i.served_at)) AS d,
                 COUNT(DISTINCT i.impression_id) AS imps, COUNT(DISTINCT i.user_id) AS users
          FROM impression_log i JOIN ad_catalog c ON c.ad_id = i.ad_id GROUP BY 1, 2
        ), k AS (
          SELECT c.campaign_id, date_trunc('day', timezone('UTC', k.click_timestamp)) AS d, COUNT(*) AS clicks
          FROM click_log k JOIN ad_catalog c ON c.ad_id = k.ad_id
          WHERE k.click_id IS NOT NULL AND k.click_timestamp IS NOT NULL GROUP BY 1, 2
        )
        SELECT COALESCE(i.campaign_id, k.campaign_id), COALESCE(i.d, k.d), COALESCE(imps, 0), COALESCE(clicks, 0),
               COALESCE(users, 0)
        FROM i FULL JOIN k ON i.campaign_id = k.campaign_id AND i.d = k.d""")
    assert len(got) == len(want)
    for campaign, day, imps, clicks, users in want:
        row = got[(campaign, day)]
        assert (row.impressions, row.clicks) == (imps, clicks)
        assert _within(row.reach_estimate, users)


def test_sketch_log_compaction_keeps_every_bucket(spark, mid_dir, scratch):
    log = streams.ingest_sketches(spark, streams.Broker(files=f"{mid_dir}/topic_messages.parquet"), f"{scratch}/out",
                                  f"{scratch}/cp")
    compacted = log.compact(spark, f"{scratch}/compacted")
    merged = {(r.ad_id, r.bucket_start): r.users_estimate for r in log.merged(spark).collect()}
    assert {(r.ad_id, r.bucket_start): r.users_estimate for r in compacted.collect()} == merged
