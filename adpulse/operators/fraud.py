"""Fraud signals for clicks, beyond signatures, impression matching and
duplicate removal.

Each signal is a grouped count over a time bucket (or the whole span), so a
busy address or a bot user never forces all its rows into one sorted window
partition: counts are combined map-side and joined back per key, where
adaptive execution splits any skewed join partition. Clicks without an
impression id or user join on spread, never-matching keys instead of null,
so they do not all land in one partition.

Signals:

* ``rapid_repeat``: the same user clicked the same ad at least
  ``repeat_limit`` times in one minute;
* ``ip_burst``: the click's address sent at least ``burst_limit`` clicks in
  one minute;
* ``too_fast``: the click came less than ``min_dwell`` after its impression
  was served;
* ``no_user_agent``: no client text;
* ``clicks_exceed_views``: the user clicked the ad more often than the ad was
  served to the user over the whole span.

``fraud_score`` adds the signals with weights; a click is ``suspect`` when
its score reaches ``threshold``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.functions.hashing import spread_nulls
from adpulse.functions.time import floor_time, interval_micros
from adpulse.operators.integrity import dedupe_clicks

WEIGHTS = {
    "rapid_repeat": 2,
    "ip_burst": 2,
    "too_fast": 2,
    "no_user_agent": 1,
    "clicks_exceed_views": 1,
}


def _bucket_counts(clicks: DataFrame, keys: list[str], name: str) -> DataFrame:
    present = None
    for k in keys:
        cond = F.col(k).isNotNull()
        present = cond if present is None else present & cond
    return (
        clicks.where(present & F.col("click_timestamp").isNotNull())
        .groupBy(*keys, floor_time("click_timestamp", "minute").alias("_minute"))
        .agg(F.count(F.lit(1)).alias(name))
    )


def score_clicks(
    clicks: DataFrame,
    impressions: DataFrame,
    repeat_limit: int = 3,
    burst_limit: int = 20,
    min_dwell: str = "1 second",
    threshold: int = 2,
) -> DataFrame:
    """Every click with its fraud signals, score and verdict."""
    dwell_us = interval_micros(min_dwell)
    # Row-level signals are computed before any join, so long client text
    # never travels through a shuffle.
    base = clicks.select(
        "click_id", "ad_id", "user_id", "click_timestamp", "received_at", "ip", "impression_id",
        floor_time("click_timestamp", "minute").alias("_minute"),
        F.coalesce(F.length(F.trim("user_agent")) == 0, F.lit(True)).alias("no_user_agent"),
    )

    # Retried rows and second clicks on an impression say nothing about fraud.
    once = dedupe_clicks(
        clicks.select("click_id", "ad_id", "user_id", "click_timestamp", "ip", "impression_id").distinct()
    )
    repeats = _bucket_counts(once, ["user_id", "ad_id"], "_user_ad_minute")
    bursts = _bucket_counts(once, ["ip"], "_ip_minute")
    out = base.join(repeats, on=["user_id", "ad_id", "_minute"], how="left")
    out = out.join(bursts, on=["ip", "_minute"], how="left")

    served = impressions.where(F.col("impression_id").isNotNull()).groupBy(
        F.col("impression_id").alias("_imp_key")).agg(F.min("served_at").alias("_served_at"))
    # Enough of the row to spread keyless clicks; a narrow hash lets the
    # unused click columns be pruned from the scan.
    row = [F.col(c) for c in ("click_id", "click_timestamp", "received_at", "ip")]
    out = out.withColumn("_imp_key", spread_nulls("impression_id", *row))
    out = out.join(served, on="_imp_key", how="left")

    views = (
        impressions.where(F.col("user_id").isNotNull())
        .groupBy("user_id", "ad_id").agg(F.count_distinct("impression_id").alias("_views"))
    )
    user_clicks = (
        once.where(F.col("user_id").isNotNull() & F.col("ad_id").isNotNull())
        .groupBy("user_id", "ad_id").agg(F.count(F.lit(1)).alias("_user_clicks"))
    )
    ratio = user_clicks.join(views, on=["user_id", "ad_id"], how="left").select(
        F.col("user_id").alias("_user_key"), F.col("ad_id").alias("_ad_key"),
        (F.col("_user_clicks") > F.coalesce("_views", F.lit(0))).alias("clicks_exceed_views"),
    )
    out = out.withColumn("_row_user", spread_nulls("user_id", *row))
    out = out.join(ratio, (F.col("_row_user") == F.col("_user_key")) & (F.col("ad_id") == F.col("_ad_key")), "left")

    dwell = F.unix_micros("click_timestamp") - F.unix_micros("_served_at")
    flags = {
        "rapid_repeat": F.coalesce(F.col("_user_ad_minute") >= F.lit(repeat_limit), F.lit(False)),
        "ip_burst": F.coalesce(F.col("_ip_minute") >= F.lit(burst_limit), F.lit(False)),
        "too_fast": F.coalesce((dwell >= 0) & (dwell < F.lit(dwell_us)), F.lit(False)),
        "no_user_agent": F.col("no_user_agent"),
        "clicks_exceed_views": F.coalesce(F.col("clicks_exceed_views"), F.lit(False)),
    }
    out = out.select(
        "click_id", "ad_id", "user_id", "click_timestamp", "ip", "impression_id",
        *[v.alias(k) for k, v in flags.items()],
    )
    score = sum((F.col(k).cast("int") * F.lit(w) for k, w in WEIGHTS.items()), F.lit(0))
    return out.withColumn("fraud_score", score.cast("int")).withColumn("suspect", F.col("fraud_score") >= F.lit(threshold))
