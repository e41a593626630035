"""Randomised small inputs (with nulls and repeats) checked against plain
Python recounts. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from adpulse.operators.counts import window_counts
from adpulse.operators.integrity import dedupe_clicks
from tests import rows as R

BASE = dt.datetime(2024, 8, 10)
click = st.fixed_dictionaries({
    "click_id": st.one_of(st.none(), st.integers(0, 5)),
    "ad_id": st.one_of(st.none(), st.sampled_from(["a", "b", "A", " a"])),
    "impression_id": st.one_of(st.none(), st.sampled_from(["i1", "i2", "i3"])),
    "click_timestamp": st.one_of(st.none(), st.integers(0, 7200).map(lambda s: BASE + dt.timedelta(seconds=s))),
})
SETTINGS = settings(max_examples=15, deadline=None, derandomize=True,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(st.lists(click, max_size=25))
def test_window_counts_match_a_recount(spark, rows):
    got = Counter()
    if rows:
        for r in window_counts(R.clicks(spark, rows), size="5 minutes").collect():
            got[(r.window_start, r.ad_id)] = r.click_count
    want = Counter()
    for r in rows:
        if r["ad_id"] is not None and r["click_timestamp"] is not None:
            t = r["click_timestamp"]
            want[(t - dt.timedelta(minutes=t.minute % 5, seconds=t.second), r["ad_id"])] += 1
    assert got == want


@SETTINGS
@given(st.lists(click, max_size=25))
def test_dedupe_matches_a_recount(spark, rows):
    got = Counter()
    if rows:
        got = Counter((r.impression_id, r.click_timestamp, r.click_id) for r in dedupe_clicks(R.clicks(spark, rows)).collect())
    def order(r):
        t, c = r["click_timestamp"], r["click_id"]
        return (t is None, t or BASE, c is None, c or 0, r["ad_id"] is None, r["ad_id"] or "")
    want = Counter()
    best = {}
    for r in rows:
        if r["impression_id"] is None:
            want[(None, r["click_timestamp"], r["click_id"])] += 1
        elif r["impression_id"] not in best or order(r) < order(best[r["impression_id"]]):
            best[r["impression_id"]] = r
    for r in best.values():
        want[(r["impression_id"], r["click_timestamp"], r["click_id"])] += 1
    assert got == want


stamp = st.tuples(
    st.datetimes(min_value=dt.datetime(2000, 1, 1), max_value=dt.datetime(2099, 12, 31)),
    st.integers(-12 * 60, 14 * 60).map(lambda m: m - m % 15),
    st.integers(0, 6),
)


@SETTINGS
@given(st.lists(stamp, min_size=1, max_size=20))
def test_rfc3339_parsing_matches_python(spark, stamps):
    from pyspark.sql import functions as F

    from adpulse.functions.time import parse_rfc3339

    texts, want = [], []
    for local, offset_minutes, digits in stamps:
        local = local.replace(microsecond=local.microsecond - local.microsecond % 10 ** (6 - digits))
        zone = dt.timezone(dt.timedelta(minutes=offset_minutes))
        text = local.replace(tzinfo=zone).isoformat(timespec="microseconds" if digits else "seconds")
        if digits and digits < 6:
            head, _, tail = text.partition(".")
            text = head + "." + tail[:digits] + tail[6:]
        texts.append(text.replace("+00:00", "Z"))
        want.append(local.replace(tzinfo=zone).astimezone(dt.timezone.utc).replace(tzinfo=None))
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.ts for r in df.select(parse_rfc3339(F.col("t")).alias("ts")).collect()]
    assert got == want
