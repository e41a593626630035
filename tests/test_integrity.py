"""Signing, signature checks, impression matching, dedupe and trust."""

from __future__ import annotations

import hashlib
import hmac
from collections import Counter

from pyspark.sql import functions as F

from adpulse.operators import frequency, integrity
from adpulse.plans import integrity as jobs
from adpulse.sources import tables
from tests import rows as R

KEY = "impression-signing-key-2026"


def _py_sig(text: str, key: bytes) -> str:
    return hmac.new(key, text.encode("utf-8"), hashlib.sha256).hexdigest()


def test_hmac_matches_the_standard_library(spark):
    texts = ["", "abc", "0" * 32, "ünïcødé", "x" * 200]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    for key in (KEY.encode(), b"k" * 64, b"long" * 40):
        got = [r.s for r in df.select(integrity.sign("t", key).alias("s")).collect()]
        assert got == [_py_sig(t, key) for t in texts]


def test_signature_check_against_python(spark, each_dir):
    mid_dir = each_dir
    rows = jobs.click_signature_check(spark, mid_dir).collect()
    for r in rows:
        want = r.impression_id is not None and r.signature is not None and \
            r.signature == _py_sig(r.impression_id, KEY.encode())
        assert r.valid == want
    assert 0 < sum(r.valid for r in rows) < len(rows)


def test_signing_gives_one_row_per_id(spark, mid_dir):
    signed = jobs.impression_signing(spark, mid_dir)
    assert signed.count() == signed.select("impression_id").distinct().count()
    assert all(r.signature == _py_sig(r.impression_id, KEY.encode()) for r in signed.limit(50).collect())


def test_match_and_unmatched_split_the_log(spark, each_dir):
    mid_dir = each_dir
    matched = jobs.click_impression_match(spark, mid_dir)
    unmatched = jobs.unmatched_click_report(spark, mid_dir)
    assert matched.count() + unmatched.count() == tables.clicks(spark, mid_dir).count()
    assert {r.reason for r in unmatched.select("reason").distinct().collect()} <= {
        "no_impression_id", "no_time", "unknown_impression", "before_impression", "expired"}


def test_match_edges(spark):
    served = R.at("2024-08-10 01:00:00")
    imps = R.impressions(spark, [{"impression_id": "i1", "ad_id": "a", "served_at": served}] * 2)
    times = {"exact": "01:00:00", "edge": "01:10:00", "late": "01:10:00.000001", "early": "00:59:59"}
    clicks = R.clicks(spark, [{"click_id": n, "impression_id": "i1", "click_timestamp": R.at(f"2024-08-10 {t}")}
                              for n, t in enumerate(times.values())]
                      + [{"click_id": 9, "impression_id": "i2", "click_timestamp": served},
                         {"click_id": 10, "impression_id": None, "click_timestamp": served},
                         {"click_id": 11, "impression_id": "i1", "click_timestamp": None}])
    got = {r.click_id: r.match_status for r in integrity.annotate_matches(clicks, imps).collect()}
    assert got == {0: "matched", 1: "matched", 2: "expired", 3: "before_impression", 9: "unknown_impression",
                   10: "no_impression_id", 11: "no_time"}


def test_dedupe_is_idempotent_and_keeps_the_earliest(spark, each_dir):
    mid_dir = each_dir
    once = jobs.click_dedupe(spark, mid_dir)
    twice = integrity.dedupe_clicks(once)
    assert Counter(once.collect()) == Counter(twice.collect())
    rows = R.clicks(spark, [
        {"click_id": 2, "impression_id": "i", "click_timestamp": R.at("2024-08-10 01:00:00")},
        {"click_id": 1, "impression_id": "i", "click_timestamp": R.at("2024-08-10 01:00:00")},
        {"click_id": 0, "impression_id": "i", "click_timestamp": None},
        {"click_id": 5, "impression_id": None}, {"click_id": 5, "impression_id": None},
    ])
    assert Counter(r.click_id for r in integrity.dedupe_clicks(rows).collect()) == Counter([1, 5, 5])


def test_integrity_summary_laws(spark, each_dir):
    mid_dir = each_dir
    summary = jobs.click_integrity_summary(spark, mid_dir).collect()
    for r in summary:
        assert r.trusted <= r.matched <= r.logged_rows and r.trusted <= r.signed
        assert r.distinct_rows <= r.logged_rows
    trusted = jobs.trusted_click_counts(spark, mid_dir).agg(F.sum("click_count")).first()[0]
    assert trusted == sum(r.trusted for r in summary)


def test_derived_ids_follow_content(spark):
    base = {"impression_id": "x", "ad_id": "a", "user_id": "u", "served_at": R.at("2024-08-10 01:00:00.000001"),
            "placement": None, "device": "mobile", "page_url": "p"}
    rows = [base, dict(base, impression_id="y"), dict(base, served_at=R.at("2024-08-10 01:00:00.000002")),
            dict(base, placement="mobile", device=None)]
    ids = [r.derived_id for r in integrity.assign_impression_ids(R.impressions(spark, rows), jobs.IMPRESSION_BY).collect()]
    assert ids[0] == ids[1] and len({ids[0], ids[2], ids[3]}) == 3 and all(len(i) == 64 for i in ids)


def test_bloom_filter_has_no_false_negatives(spark, each_dir):
    mid_dir = each_dir
    flags = jobs.seen_impression_filter(spark, mid_dir)
    served = tables.impressions(spark, mid_dir).select("impression_id").distinct().withColumn("known", F.lit(True))
    joined = flags.join(served, "impression_id", "left").collect()
    assert all(r.maybe_served for r in joined if r.known)
    assert all(not r.maybe_served for r in joined if r.impression_id is None)
    assert len(joined) == tables.clicks(spark, mid_dir).count()


def test_bloom_false_positive_rate(spark):
    shape = frequency.BloomShape.for_items(5000, 0.01)
    members = spark.range(5000).select(F.concat(F.lit("m"), F.col("id").cast("string")).alias("v"))
    probes = spark.range(20000).select(F.concat(F.lit("p"), F.col("id").cast("string")).alias("v"))
    bloom = frequency.build_bloom_filter(members, "v", shape)
    hits = frequency.might_contain(probes, "v", bloom, shape).where("maybe_member").count()
    assert hits / 20000 <= 0.015
    assert frequency.might_contain(members, "v", bloom, shape).where("maybe_member").count() == 5000


def test_a_replayed_impression_is_trimmed_before_the_shuffle(spark):
    # Made-up traffic where one impression id carries a third of all clicks.
    t0 = R.at("2024-08-10 01:00:00")
    rows = [{"click_id": i, "ad_id": "a", "impression_id": "hot" if i % 3 == 0 else f"i{i}",
             "click_timestamp": t0} for i in range(3000)]
    kept = integrity.dedupe_clicks(R.clicks(spark, rows))
    plan = kept._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan
    got = [r for r in kept.collect() if r.impression_id == "hot"]
    assert [r.click_id for r in got] == [0]
    assert kept.count() == 2001


def test_match_impressions_selects_either_side(spark, mid_dir):
    clicks, imps = tables.clicks(spark, mid_dir), tables.impressions(spark, mid_dir)
    matched = integrity.match_impressions(clicks, imps, keep="matched")
    unmatched = integrity.match_impressions(clicks, imps, keep="unmatched")
    assert matched.count() + unmatched.count() == clicks.count()
    assert "reason" in unmatched.columns
