"""Audience reports: reach growth, exclusive reach and cross-device clicks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adpulse.operators import audience
from adpulse.sources import tables


def ad_reach_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC day and ad: users reached, users new to the ad, and everyone
    reached since the start of the log."""
    return audience.reach_growth(tables.impressions(spark, folder)).select(
        "day_start", "ad_id", "reach", "new_users", "total_reach"
    )


def ad_exclusive_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Per ad: what it adds to its campaign's reach."""
    return audience.exclusive_reach(tables.impressions(spark, folder), tables.catalog(spark, folder)).select(
        "campaign_id", "ad_id", "reach", "exclusive_reach", "campaign_reach"
    )


def device_conversion_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC day and ad: clicks that followed a view on another device."""
    return audience.cross_device_clicks(tables.read_table(spark, folder, "device_events"))


AD_REACH_GROWTH_SQL = """
WITH d AS (
  SELECT DISTINCT date_trunc('day', timezone('UTC', served_at)) AS day_start, ad_id, user_id
  FROM impression_log WHERE user_id IS NOT NULL
), f AS (SELECT ad_id, user_id, MIN(day_start) AS first_day FROM d GROUP BY 1, 2)
SELECT r.day_start, r.ad_id, r.reach,
       (SELECT COUNT(*) FROM f WHERE f.ad_id = r.ad_id AND f.first_day = r.day_start) AS new_users,
       (SELECT COUNT(*) FROM f WHERE f.ad_id = r.ad_id AND f.first_day <= r.day_start) AS total_reach
FROM (SELECT day_start, ad_id, COUNT(*) AS reach FROM d GROUP BY 1, 2) r
"""

AD_EXCLUSIVE_REACH_SQL = """
WITH p AS (
  SELECT DISTINCT c.campaign_id, i.ad_id, i.user_id
  FROM impression_log i JOIN ad_catalog c ON c.ad_id = i.ad_id WHERE i.user_id IS NOT NULL
), u AS (SELECT campaign_id, user_id, COUNT(*) AS ads FROM p GROUP BY 1, 2),
c AS (SELECT campaign_id, COUNT(*) AS campaign_reach FROM u GROUP BY 1)
SELECT p.campaign_id, p.ad_id, COUNT(*) AS reach, COUNT(*) FILTER (WHERE u.ads = 1) AS exclusive_reach, ANY_VALUE(c.campaign_reach) AS campaign_reach
FROM p JOIN u ON p.campaign_id = u.campaign_id AND p.user_id = u.user_id JOIN c ON c.campaign_id = p.campaign_id
GROUP BY 1, 2
"""

DEVICE_CONVERSION_PATHS_SQL = """
WITH e AS (SELECT DISTINCT *, date_trunc('day', timezone('UTC', event_time)) AS day_start FROM device_events)
SELECT day_start, ad_id, COUNT(*) AS clicks,
       COUNT(*) FILTER (WHERE event_id IN (
         SELECT k.event_id FROM e k JOIN e v ON v.ad_id = k.ad_id AND v.user_id = k.user_id AND v.day_start = k.day_start
         WHERE k.kind = 'click' AND v.kind = 'view' AND v.event_time < k.event_time AND v.device <> k.device
       )) AS cross_device_clicks
FROM e WHERE kind = 'click' GROUP BY 1, 2
"""
