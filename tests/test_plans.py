"""Plan shape: built-in expressions only, filters and columns pushed into
the scan."""

from __future__ import annotations

import pytest

from adpulse.plans import counting, skew


def _plan(df) -> str:
    spark = df.sparkSession
    before = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", before)


def test_window_counts_read_two_columns(spark, small_dir):
    plan = _plan(counting.ad_window_counts(spark, small_dir))
    assert "ReadSchema: struct<ad_id:string,click_timestamp:timestamp>" in plan


def test_hot_list_is_broadcast(spark, small_dir):
    assert "BroadcastHashJoin" in _plan(skew.hot_ad_salting(spark, small_dir))


def test_advertiser_query_pushes_its_time_range(spark, small_dir):
    plan = _plan(counting.advertiser_click_metrics(spark, small_dir))
    scans = [p for p in plan.split("PushedFilters: [")[1:] if "click_timestamp" in p.split("]", 1)[0]]
    assert any("GreaterThanOrEqual(click_timestamp" in p.split("]", 1)[0] for p in scans)


def test_fatigue_curve_trims_views_before_the_shuffle(spark, small_dir):
    from adpulse.plans import breakdowns

    df = breakdowns.ad_fatigue_curve(spark, small_dir)
    df.collect()
    assert _plan(df).count("WindowGroupLimit") >= 2
