"""Who an ad reaches: growth over time, overlap within a campaign, and views
on other devices before a click. All numbers are exact."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adpulse.functions.time import utc_day


def reach_growth(impressions: DataFrame) -> DataFrame:
    """Per UTC day and ad: users reached, users new to the ad, and everyone
    reached so far.

    Impressions shrink to one row per ad, user and day first. A user counts
    as new once, so the running sum of new users is the total reach."""
    days = (
        impressions.where(F.col("user_id").isNotNull())
        .select("ad_id", "user_id", utc_day("served_at").alias("day_start")).distinct()
    )
    first_day = F.min("day_start").over(Window.partitionBy("ad_id", "user_id"))
    daily = days.withColumn("new", F.col("day_start") == first_day).groupBy("day_start", "ad_id").agg(
        F.count(F.lit(1)).alias("reach"), F.count_if("new").alias("new_users")
    )
    so_far = Window.partitionBy("ad_id").orderBy("day_start")
    return daily.withColumn("total_reach", F.sum("new_users").over(so_far))


def exclusive_reach(impressions: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per catalog ad: its users, those whom no other ad of its campaign
    reached, and the users of the whole campaign.

    Each user counts towards the campaign with the first of its ads, so the
    campaign's reach is a sum over its ads."""
    pairs = impressions.where(F.col("user_id").isNotNull()).select("ad_id", "user_id").distinct()
    seen = Window.partitionBy("campaign_id", "user_id")
    ads = (
        pairs.join(catalog.select("ad_id", "campaign_id"), "ad_id")
        .withColumn("ads", F.count(F.lit(1)).over(seen)).withColumn("first_ad", F.min("ad_id").over(seen))
        .groupBy("campaign_id", "ad_id").agg(
            F.count(F.lit(1)).alias("reach"), F.count_if(F.col("ads") == 1).alias("exclusive_reach"),
            F.count_if(F.col("ad_id") == F.col("first_ad")).alias("counted"),
        )
    )
    campaign = F.sum("counted").over(Window.partitionBy("campaign_id"))
    return ads.withColumn("campaign_reach", campaign).drop("counted")


def cross_device_clicks(events: DataFrame) -> DataFrame:
    """Per UTC day and ad: clicks, and those whose user had viewed the ad on
    another device earlier that day.

    Of each user's views of an ad in a day, only the first one and the first
    one on any other device matter, so a click meets one row and never every
    view."""
    keys = ["day_start", "ad_id", "user_id"]
    dated = events.withColumn("day_start", utc_day("event_time"))
    by_device = (
        dated.where((F.col("kind") == "view") & F.col("device").isNotNull())
        .groupBy(*keys, "device").agg(F.min("event_time").alias("viewed"))
    )
    order = Window.partitionBy(*keys).orderBy("viewed", "device")
    first_two = by_device.withColumn("nth", F.row_number().over(order)).where("nth <= 2").groupBy(*keys).agg(
        F.min_by("device", "nth").alias("first_device"), F.min("viewed").alias("first_view"),
        F.max(F.when(F.col("nth") == 2, F.col("viewed"))).alias("other_view"),
    )
    clicks = dated.where(F.col("kind") == "click").dropDuplicates(["event_id"]).select(*keys, "device", "event_time")
    elsewhere = F.when(F.col("device") != F.col("first_device"), F.col("first_view")).when(
        F.col("device") == F.col("first_device"), F.col("other_view")
    )
    return clicks.join(first_two, keys, "left").groupBy("day_start", "ad_id").agg(
        F.count(F.lit(1)).alias("clicks"), F.count_if(elsewhere < F.col("event_time")).alias("cross_device_clicks")
    )
