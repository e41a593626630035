"""Fraud signals checked against a plain Python recount."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from adpulse.operators.fraud import score_clicks
from tests import rows as R


def test_signals_match_a_brute_force_recount(spark):
    # Made-up traffic: a user hammering one ad, a busy address, a click one
    # millisecond after its impression, and a click without client text.
    t0 = R.at("2024-08-10 01:00:00")
    clicks, imps = [], []
    for i in range(4):
        clicks.append({"click_id": i, "ad_id": "a", "user_id": "bot", "ip": "1.1.1.1",
                       "click_timestamp": t0 + dt.timedelta(seconds=10 * i), "user_agent": "ua"})
    for i in range(25):
        clicks.append({"click_id": 100 + i, "ad_id": "b", "user_id": f"u{i}", "ip": "2.2.2.2",
                       "click_timestamp": t0 + dt.timedelta(seconds=2 * i), "user_agent": "ua"})
    clicks.append({"click_id": 200, "ad_id": "c", "user_id": "v", "ip": "3.3.3.3", "impression_id": "i1",
                   "click_timestamp": t0 + dt.timedelta(milliseconds=1), "user_agent": " "})
    clicks.append({"click_id": 201, "ad_id": None, "user_id": None, "ip": "4.4.4.4", "click_timestamp": None})
    imps.append({"impression_id": "i1", "ad_id": "c", "user_id": "v", "served_at": t0})
    imps += [{"impression_id": f"b{i}", "ad_id": "b", "user_id": f"u{i}", "served_at": t0} for i in range(25)]

    got = {r.click_id: r for r in score_clicks(R.clicks(spark, clicks), R.impressions(spark, imps)).collect()}
    assert len(got) == len(clicks)

    def minute(t):
        return t.replace(second=0, microsecond=0)

    per_user = Counter((c["user_id"], c["ad_id"], minute(c["click_timestamp"])) for c in clicks
                       if c["user_id"] and c["ad_id"] and c["click_timestamp"])
    per_ip = Counter((c["ip"], minute(c["click_timestamp"])) for c in clicks if c["click_timestamp"])
    views = Counter((i["user_id"], i["ad_id"]) for i in imps)
    user_clicks = Counter((c["user_id"], c["ad_id"]) for c in clicks if c["user_id"] and c["ad_id"])
    served = {i["impression_id"]: i["served_at"] for i in imps}
    for c in clicks:
        r = got[c["click_id"]]
        ts = c["click_timestamp"]
        assert r.rapid_repeat == bool(ts and per_user.get((c["user_id"], c["ad_id"], minute(ts)), 0) >= 3)
        assert r.ip_burst == bool(ts and per_ip[(c["ip"], minute(ts))] >= 20)
        fast = c.get("impression_id") in served and ts is not None and \
            dt.timedelta(0) <= ts - served[c["impression_id"]] < dt.timedelta(seconds=1)
        assert r.too_fast == fast
        assert r.no_user_agent == (not (c.get("user_agent") or "").strip())
        assert r.clicks_exceed_views == bool(
            c["user_id"] and c["ad_id"] and user_clicks[(c["user_id"], c["ad_id"])] > views[(c["user_id"], c["ad_id"])])
        assert r.suspect == (r.fraud_score >= 2)
    assert got[0].suspect and got[100].suspect and got[200].suspect


def test_retries_and_second_clicks_change_no_verdict(spark):
    # Made-up clicks; each is then logged again and followed by a second click.
    t0 = R.at("2025-03-04 01:00:00")
    clicks = [{"click_id": i, "ad_id": "a", "user_id": f"u{i % 3}", "ip": "1.1.1.1", "impression_id": f"i{i}", "user_agent": "ua",
               "click_timestamp": t0 + dt.timedelta(seconds=5 * i)} for i in range(8)]
    imps = [{"impression_id": f"i{i}", "ad_id": "a", "user_id": f"u{i % 3}", "served_at": t0 - dt.timedelta(seconds=9)} for i in range(8)]
    again = [{**c, "click_id": 100 + c["click_id"], "click_timestamp": c["click_timestamp"] + dt.timedelta(seconds=2)} for c in clicks]

    def verdicts(rows: list[dict]) -> set[tuple]:
        scored = score_clicks(R.clicks(spark, rows), R.impressions(spark, imps + imps[:2])).collect()
        return {tuple(r) for r in scored if r.click_id < 100}

    assert verdicts(clicks) == verdicts(clicks * 2 + again)
