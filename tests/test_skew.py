"""Hot-key detection, salting and merging salted counts."""

from __future__ import annotations

from pyspark.sql import functions as F

from adpulse.operators import frequency, skew
from adpulse.plans import skew as skew_jobs
from adpulse.sources import tables
from tests import rows as R


def test_salts_stay_in_range_and_follow_the_click_id(spark):
    # One made-up ad clicked 20 times, spread over 10 sub-keys.
    df = R.clicks(spark, [{"click_id": i % 13, "ad_id": "ad42"} for i in range(20)])
    salted = skew.salt_keys(df, n=10).collect()
    salts = [int(r.salted_key.split(":")[1]) for r in salted]
    assert all(0 <= s < 10 for s in salts)
    by_id = {}
    for r in salted:
        by_id.setdefault(r.click_id, set()).add(r.salted_key)
    assert all(len(v) == 1 for v in by_id.values())


def test_unsalting_takes_the_text_before_the_first_colon(spark):
    df = spark.createDataFrame([("abc:1",), ("abc",), ("abc:1:2",), (":x",)], "text string")
    out = skew.split_salted_text(df).collect()
    assert [(r.ad_id, r.salt) for r in out] == [("abc", "1"), ("abc", None), ("abc", "1:2"), ("", "x")]


def test_salting_keeps_totals(spark, each_dir):
    mid_dir = each_dir
    merged = {r.ad_id: r.click_count for r in skew_jobs.salted_count_merge(spark, mid_dir).collect()}
    plain = tables.clicks(spark, mid_dir).where(F.col("ad_id").isNotNull()).groupBy("ad_id").count().collect()
    assert merged == {r.ad_id: r["count"] for r in plain}


def test_only_hot_ads_are_salted(spark, each_dir):
    mid_dir = each_dir
    hot = {r.ad_id for r in skew_jobs.hot_ad_detection(spark, mid_dir).collect()}
    assert "ad000007" in hot
    for r in skew_jobs.hot_ad_salting(spark, mid_dir).collect():
        assert r.partition_key.split(":")[0] == r.ad_id
        assert (r.partition_key != r.ad_id) == (r.ad_id in hot)


def test_count_min_never_underestimates(spark, mid_dir):
    clicks = tables.clicks(spark, mid_dir)
    shape = frequency.CountMinShape.for_error(0.001, 0.99)
    sketch = frequency.count_min_sketch(clicks, "ad_id", shape)
    est = frequency.estimate_counts(clicks.select("ad_id").where("ad_id is not null").distinct(), sketch, "ad_id", shape)
    exact = clicks.where("ad_id is not null").groupBy("ad_id").count()
    joined = est.join(exact, "ad_id").collect()
    total = sum(r["count"] for r in joined)
    assert all(r.est_count >= r["count"] for r in joined)
    assert sum(r.est_count > r["count"] + 0.001 * total for r in joined) <= max(1, 0.01 * len(joined) * 3)
    heavy = {r.ad_id for r in skew_jobs.approx_hot_ads_sketch(spark, mid_dir).collect()}
    assert heavy == {r.ad_id for r in skew_jobs.hot_ad_detection(spark, mid_dir).collect()}


def test_hot_keys_per_window_and_windowed_merge(spark):
    # Made-up clicks: ad "b" is hot only in the second window.
    t = "2024-08-10 01:0{}:00"
    rows = [{"click_id": i, "ad_id": "a", "click_timestamp": R.at(t.format(0))} for i in range(9)]
    rows += [{"click_id": 100 + i, "ad_id": "b", "click_timestamp": R.at(t.format(6))} for i in range(3)]
    rows += [{"click_id": 200, "ad_id": "a", "click_timestamp": R.at(t.format(7))}]
    clicks = R.clicks(spark, rows)
    overall = {r.ad_id for r in skew.hot_keys(clicks, 0.5).collect()}
    windowed = {(r.window_start.minute, r.ad_id) for r in skew.hot_keys(clicks, 0.5, size="5 minutes").collect()}
    assert overall == {"a"} and windowed == {(0, "a"), (5, "b")}
    salted = skew.salt_keys(clicks, n=4, name="partition_key")
    merged = {(r.window_start.minute, r.ad_id): r.click_count
              for r in skew.merge_salted_counts(salted, size="5 minutes").collect()}
    assert merged == {(0, "a"): 9, (5, "b"): 3, (5, "a"): 1}


def test_salts_spread_over_all_choices(spark, mid_dir):
    rows = skew_jobs.hot_ad_salting(spark, mid_dir).where("ad_id = 'ad000007'").collect()
    salts = {}
    for r in rows:
        s = int(r.partition_key.split(":")[1])
        salts[s] = salts.get(s, 0) + 1
    assert sorted(salts) == list(range(10))
    # No sub-key holds more than twice its fair share.
    assert max(salts.values()) <= 2 * len(rows) / 10
