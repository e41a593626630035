"""Window counts, ranks, top ads, leaderboard and rollups."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from adpulse.operators.counts import click_metrics, period_counts, rollup_counts, window_counts
from adpulse.operators.ranking import leaderboard, rank_ads, top_ads
from adpulse.plans import counting
from tests import rows as R


def _ranked(df):
    return sorted((r.window_start.strftime("%H:%M"), r.ad_id, r.click_count, r.rank) for r in df.collect())


def test_ordered_clicks_rank_and_top_two(spark):
    counts = window_counts(R.day_clicks(spark, R.ORDERED_CLICKS), size="5 minutes")
    assert _ranked(rank_ads(counts)) == [
        ("00:00", "desk", 2, 2), ("00:00", "lamp", 5, 1), ("00:00", "sofa", 1, 3),
        ("00:05", "desk", 1, 2), ("00:05", "lamp", 1, 2), ("00:05", "sofa", 3, 1),
    ]
    # The rank-3 row goes; the tie for second place stays.
    top = _ranked(top_ads(counts, 2))
    assert len(top) == 5 and ("00:00", "sofa", 1, 3) not in top


def test_windows_are_half_open_and_skip_nulls(spark):
    rows = [
        {"ad_id": "a", "click_timestamp": R.at("2024-08-09 00:02:00")},
        {"ad_id": "a", "click_timestamp": R.at("2024-08-09 00:01:59.999999")},
        {"ad_id": None, "click_timestamp": R.at("2024-08-09 00:01:00")},
        {"ad_id": "a", "click_timestamp": None},
    ]
    got = window_counts(R.clicks(spark, rows), size="2 minutes").collect()
    assert sorted((r.window_start.minute, r.click_count) for r in got) == [(0, 1), (2, 1)]


def test_every_ad_ties(spark):
    pairs = [("a", "00:01"), ("b", "00:02"), ("c", "00:03")]
    ranked = rank_ads(window_counts(R.day_clicks(spark, pairs), size="5 minutes")).collect()
    assert {r.rank for r in ranked} == {1}


def test_leaderboard_breaks_ties_by_ad(spark):
    pairs = [("b", "00:01"), ("a", "00:02"), ("c", "00:03"), ("c", "00:04")]
    counts = window_counts(R.day_clicks(spark, pairs), size="1 day")
    assert [r.ad_id for r in leaderboard(counts).collect()] == ["c", "a", "b"]


def test_top_ads_uses_a_group_limit(spark, mid_dir):
    plan = counting.top_ads_per_day(spark, mid_dir)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_rollups_keep_totals(spark, mid_dir):
    rolled = counting.click_count_rollups(spark, mid_dir)
    per_grain = rolled.groupBy("grain", "ad_id").agg(F.sum("click_count").alias("n")).collect()
    totals = {}
    for r in per_grain:
        totals.setdefault(r.ad_id, set()).add(r.n)
    assert all(len(v) == 1 for v in totals.values())
    assert {r.grain for r in per_grain} == {"hour", "day", "month"}


def test_month_rollup_crosses_month_end(spark):
    pairs = [("a", "2024-01-31 23:59:59"), ("a", "2024-02-01 00:00:00")]
    df = R.clicks(spark, [{"ad_id": a, "click_timestamp": R.at(t)} for a, t in pairs])
    rolled = rollup_counts(period_counts(df, "minute"), grains=("month",)).collect()
    assert sorted((r.period_start.month, r.click_count) for r in rolled) == [(1, 1), (2, 1)]


def test_click_metrics_includes_both_end_days(spark):
    times = ["2024-03-09 00:00:00", "2024-03-22 23:59:59", "2024-03-23 00:00:00", "2024-03-08 23:59:59"]
    df = R.clicks(spark, [{"ad_id": "a", "click_timestamp": R.at(t)} for t in times])
    out = click_metrics(period_counts(df, "minute"), "2024-03-09T00:00:00Z", "2024-03-22T00:00:00Z", "day", ["a"])
    assert Counter(r.period_start.day for r in out.collect()) == Counter({9: 1, 22: 1})


def test_next_period_handles_calendar_months(spark):
    from adpulse.functions.time import next_period

    df = spark.createDataFrame([(R.at("2024-01-31 23:59:59"),), (R.at("2024-12-05 00:00:00"),)], "ts timestamp")
    got = [r.n for r in df.select(next_period("ts", "month").alias("n")).collect()]
    assert got == [R.at("2024-02-01 00:00:00"), R.at("2025-01-01 00:00:00")]
    assert [r.n for r in df.select(next_period("ts", "hour").alias("n")).collect()][0] == R.at("2024-02-01 00:00:00")


def test_advertiser_query_by_month(spark, mid_dir):
    days = counting.advertiser_click_metrics(spark, mid_dir)
    months = counting.advertiser_click_metrics(spark, mid_dir, start="2026-03-01T00:00:00Z", end="2026-03-31T00:00:00Z",
                                               grain="month")
    by_month = {r.ad_id: r.click_count for r in months.collect()}
    assert set(by_month) >= {r.ad_id for r in days.collect()}
    assert all(r.period_start == R.at("2026-03-01 00:00:00") for r in months.collect())


def test_profile_bands_split_every_row(spark, mid_dir):
    from adpulse.plans import breakdowns

    for r in breakdowns.late_arrival_profile(spark, mid_dir).collect():
        assert r.early + r.within_1m + r.within_10m + r.within_60m + r.later == r.clicks
    for r in breakdowns.click_latency_profile(spark, mid_dir).collect():
        assert r.under_1s + r.under_10s + r.under_60s + r.longer == r.matched_clicks


def test_ctr_anomaly_flags_a_broken_hour(spark):
    import datetime as dt

    from adpulse.operators.breakdowns import ctr_anomalies

    # Made-up traffic: 30 steady hours with CTR near 0.1, then an hour where
    # clicks jump to 0.9 of impressions.
    t0 = R.at("2024-08-10 00:00:00")
    imps, clicks = [], []
    for h in range(31):
        ts = t0 + dt.timedelta(hours=h)
        imps += [{"impression_id": f"{h}-{i}", "ad_id": "a", "served_at": ts} for i in range(100)]
        n = 90 if h == 30 else 9 + h % 3
        clicks += [{"click_id": h * 1000 + i, "ad_id": "a", "click_timestamp": ts} for i in range(n)]
    out = {r.hour_start: r for r in ctr_anomalies(R.clicks(spark, clicks), R.impressions(spark, imps)).collect()}
    flagged = [h for h, r in out.items() if r.anomaly]
    assert flagged == [t0 + dt.timedelta(hours=30)]
    assert out[t0].trailing_mean is None and not out[t0].anomaly


def test_window_helpers_agree_with_spark_windows(spark):
    from adpulse.functions.time import window_bounds
    from adpulse.operators.counts import flatten_window

    df = R.clicks(spark, [{"ad_id": "a", "click_timestamp": R.at("2024-08-10 01:07:30")}])
    start, end = window_bounds("click_timestamp", "5 minutes")
    flat = flatten_window(df.select(F.window("click_timestamp", "5 minutes").alias("window"), "ad_id"))
    got = df.select(start.alias("s"), end.alias("e")).first()
    row = flat.first()
    assert (got.s, got.e) == (row.window_start, row.window_end) == (R.at("2024-08-10 01:05:00"), R.at("2024-08-10 01:10:00"))
    assert flat.columns == ["window_start", "window_end", "ad_id"]
