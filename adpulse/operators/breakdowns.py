"""Breakdowns of traffic: by country, by viewing frequency, and by where
the ad was shown."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adpulse.functions.time import floor_time, utc_day

UNKNOWN_COUNTRY = "unknown"


def normalised_country(col: Column | str) -> Column:
    """Two-letter code, trimmed and upper-cased; anything else is 'unknown'."""
    code = F.upper(F.trim(F.col(col) if isinstance(col, str) else col))
    return F.when(code.rlike("^[A-Z]{2}$"), code).otherwise(F.lit(UNKNOWN_COUNTRY))


def country_counts(clicks: DataFrame) -> DataFrame:
    """Clicks and distinct users per UTC day, ad and normalised country."""
    rows = clicks.where(F.col("ad_id").isNotNull() & F.col("click_timestamp").isNotNull())
    return rows.groupBy(utc_day("click_timestamp").alias("day_start"), "ad_id",
                        normalised_country("country").alias("country")).agg(
        F.count(F.lit(1)).alias("click_count"), F.count_distinct("user_id").alias("unique_users"))


def frequency_distribution(impressions: DataFrame, cap: int = 5) -> DataFrame:
    """Per UTC day and ad: how many users saw it once, twice, ... and ``cap``
    or more times (distinct impressions per user). The first aggregation is
    keyed by user, so one popular ad is spread over many tasks."""
    per_user = (
        impressions.where(F.col("user_id").isNotNull())
        .groupBy(utc_day("served_at").alias("day_start"), "ad_id", "user_id")
        .agg(F.count_distinct("impression_id").alias("views"))
    )
    return per_user.groupBy("day_start", "ad_id", F.least("views", F.lit(cap)).cast("int").alias("frequency")).agg(
        F.count(F.lit(1)).alias("users")
    )


def placement_rates(clicks: DataFrame, impressions: DataFrame) -> DataFrame:
    """Impressions, clicks and CTR per placement and device. A click is
    credited to the placement and device of the impression it names; clicks
    naming no served impression are left out. Repeated impression rows are
    copies; taking the least value keeps the choice deterministic anyway."""
    served = (
        impressions.where(F.col("impression_id").isNotNull())
        .groupBy("impression_id").agg(F.min("placement").alias("placement"), F.min("device").alias("device"))
    )
    views = served.groupBy("placement", "device").agg(F.count(F.lit(1)).alias("impressions"))
    keyed_clicks = clicks.where(F.col("impression_id").isNotNull()).select("impression_id")
    credited = keyed_clicks.join(served, on="impression_id", how="inner")
    clicked = credited.groupBy(F.col("placement").alias("c_placement"), F.col("device").alias("c_device")).agg(
        F.count(F.lit(1)).alias("clicks"))
    # A missing placement or device is a group of its own, so match nulls too.
    same = F.col("placement").eqNullSafe(F.col("c_placement")) & F.col("device").eqNullSafe(F.col("c_device"))
    joined = views.join(clicked, same, how="full")
    imps = F.coalesce("impressions", F.lit(0)).cast("bigint")
    clks = F.coalesce("clicks", F.lit(0)).cast("bigint")
    return joined.select(
        F.when(F.col("impressions").isNotNull(), F.col("placement")).otherwise(F.col("c_placement")).alias("placement"),
        F.when(F.col("impressions").isNotNull(), F.col("device")).otherwise(F.col("c_device")).alias("device"),
        imps.alias("impressions"), clks.alias("clicks"),
        F.try_divide(clks.cast("double"), imps.cast("double")).alias("ctr"),
    )


# Arrival-delay bands for choosing watermark delays, in seconds after the
# click time: within 1 minute, up to 10 minutes, up to an hour, later.
ARRIVAL_BANDS = (("within_1m", 60), ("within_10m", 600), ("within_60m", 3600))


def arrival_profile(clicks: DataFrame) -> DataFrame:
    """Per UTC hour of arrival: clicks by how long after their click time
    they arrived. ``early`` counts arrivals stamped before the click time
    (clock skew); each click falls in exactly one column."""
    rows = clicks.where(F.col("click_timestamp").isNotNull() & F.col("received_at").isNotNull())
    delay = (F.unix_micros("received_at") - F.unix_micros("click_timestamp")).alias("_delay")
    hour = floor_time("received_at", "hour").alias("hour_start")
    staged = rows.select(hour, delay)
    cols = [F.count(F.lit(1)).alias("clicks"), F.count_if(F.col("_delay") < 0).alias("early")]
    low = 0
    for name, seconds in ARRIVAL_BANDS:
        high = seconds * 1_000_000
        cols.append(F.count_if((F.col("_delay") >= low) & (F.col("_delay") <= high)).alias(name))
        low = high + 1
    cols.append(F.count_if(F.col("_delay") >= low).alias("later"))
    return staged.groupBy("hour_start").agg(*cols)


# Impression-to-click latency bands for choosing the matching ttl, in seconds.
LATENCY_BANDS = (("under_1s", 1), ("under_10s", 10), ("under_60s", 60))


def click_latency(matched: DataFrame) -> DataFrame:
    """Per ad: matched clicks (with ``served_at``) by time from impression to
    click. Each click falls in exactly one column; ``longer`` holds the rest
    up to the matching ttl."""
    latency = F.unix_micros("click_timestamp") - F.unix_micros("served_at")
    rows = matched.where(F.col("ad_id").isNotNull()).select("ad_id", latency.alias("_latency"))
    cols = [F.count(F.lit(1)).alias("matched_clicks")]
    low = 0
    for name, seconds in LATENCY_BANDS:
        high = seconds * 1_000_000
        cols.append(F.count_if((F.col("_latency") >= low) & (F.col("_latency") < high)).alias(name))
        low = high
    cols.append(F.count_if(F.col("_latency") >= low).alias("longer"))
    return rows.groupBy("ad_id").agg(*cols)


def ctr_anomalies(clicks: DataFrame, impressions: DataFrame, history_days: int = 7, threshold: float = 3.0,
                  min_history: int = 24, min_impressions: int = 20) -> DataFrame:
    """Per ad and UTC hour: impressions, clicks and CTR, with the mean and
    standard deviation of the same ad's hourly CTR over the preceding
    ``history_days`` (the hour itself excluded). An hour is an anomaly when
    it has at least ``min_impressions``, the history holds at least
    ``min_history`` hours with impressions, and the CTR lies more than
    ``threshold`` standard deviations from the mean, which catches broken
    click or impression tracking early.

    The window is partitioned by ad and holds one row per hour, so its size
    grows with the time span, never with traffic: a hot ad has no more rows
    than any other."""
    hour_i = floor_time("served_at", "hour").alias("hour_start")
    hour_c = floor_time("click_timestamp", "hour").alias("hour_start")
    imp = impressions.where(F.col("ad_id").isNotNull()).groupBy("ad_id", hour_i).agg(
        F.count_distinct("impression_id").alias("impressions"))
    clk = (
        clicks.where(F.col("ad_id").isNotNull() & F.col("click_id").isNotNull() & F.col("click_timestamp").isNotNull())
        .groupBy("ad_id", hour_c).agg(F.count(F.lit(1)).alias("clicks"))
    )
    hours = imp.join(clk, ["ad_id", "hour_start"], "full").select(
        "ad_id", "hour_start",
        F.coalesce("impressions", F.lit(0)).cast("bigint").alias("impressions"),
        F.coalesce("clicks", F.lit(0)).cast("bigint").alias("clicks"),
    )
    ctr = F.try_divide(F.col("clicks").cast("double"), F.col("impressions").cast("double"))
    hours = hours.withColumn("ctr", ctr)
    span = history_days * 86_400
    past = Window.partitionBy("ad_id").orderBy(F.unix_seconds("hour_start")).rangeBetween(-span, -1)
    out = (
        hours.withColumn("trailing_mean", F.avg("ctr").over(past))
        .withColumn("trailing_std", F.stddev_samp("ctr").over(past))
        .withColumn("history_hours", F.count("ctr").over(past))
    )
    z = F.try_divide(F.col("ctr") - F.col("trailing_mean"), F.col("trailing_std"))
    anomaly = (
        (F.col("impressions") >= F.lit(min_impressions))
        & (F.col("history_hours") >= F.lit(min_history))
        & (F.abs(z) > F.lit(threshold))
    )
    return out.select(
        "hour_start", "ad_id", "impressions", "clicks", "ctr", "trailing_mean", "trailing_std",
        z.alias("z_score"), F.coalesce(anomaly, F.lit(False)).alias("anomaly"),
    )


def fatigue_curve(clicks: DataFrame, impressions: DataFrame, views: int = 3) -> DataFrame:
    """Per ad and view number (1 to ``views``; ``views + 1`` stands for every
    later view): distinct impressions served to known users, clicks that
    name them, and CTR, to tune frequency caps.

    Only the first ``views`` views of each user and ad need a number, so the
    ranking is a row-number filter that Spark trims to ``views`` rows per
    user and ad inside every task before the shuffle; a user who saw an ad a
    million times sends no more. Every other impression is a later view."""
    served = (
        impressions.where(F.col("user_id").isNotNull() & F.col("impression_id").isNotNull())
        .groupBy("impression_id").agg(F.min("ad_id").alias("ad_id"), F.min("user_id").alias("user_id"),
                                      F.min("served_at").alias("served_at"))
    )
    order = Window.partitionBy("user_id", "ad_id").orderBy(F.col("served_at").asc_nulls_last(), "impression_id")
    first_views = (
        served.withColumn("_n", F.row_number().over(order)).where(F.col("_n") <= F.lit(views))
        .select("impression_id", F.col("_n").alias("_view"))
    )
    numbered = served.join(first_views, "impression_id", "left").select(
        "impression_id", "ad_id", F.coalesce("_view", F.lit(views + 1)).cast("int").alias("view_number")
    )
    clicked = (
        clicks.where(F.col("impression_id").isNotNull() & F.col("click_id").isNotNull())
        .groupBy("impression_id").agg(F.count(F.lit(1)).alias("_clicks"))
    )
    rows = numbered.join(clicked, "impression_id", "left")
    out = rows.where(F.col("ad_id").isNotNull()).groupBy("ad_id", "view_number").agg(
        F.count(F.lit(1)).alias("impressions"), F.coalesce(F.sum("_clicks"), F.lit(0)).cast("bigint").alias("clicks")
    )
    return out.withColumn("ctr", F.try_divide(F.col("clicks").cast("double"), F.col("impressions").cast("double")))
