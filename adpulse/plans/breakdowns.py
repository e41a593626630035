"""Traffic breakdowns: by country, by viewing frequency, by placement."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.operators import breakdowns, integrity
from adpulse.operators import catalog as cat_ops
from adpulse.plans.reach import store_minute_sketches
from adpulse.sources import tables
from adpulse.sources.workspace import run_folder


def country_click_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Clicks and distinct users per UTC day, ad and normalised country."""
    return breakdowns.country_counts(tables.clicks(spark, folder))


def user_frequency_report(spark: SparkSession, folder: str, cap: int = 5) -> DataFrame:
    """Per UTC day and ad, users by how many impressions they were served
    (1, 2, ... and ``cap`` or more), for frequency capping."""
    return breakdowns.frequency_distribution(tables.impressions(spark, folder), cap)


def placement_ctr(spark: SparkSession, folder: str) -> DataFrame:
    """Impressions, credited clicks and CTR per placement and device."""
    return breakdowns.placement_rates(tables.clicks(spark, folder), tables.impressions(spark, folder))


def campaign_daily_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Per campaign and UTC day: clicks, impressions, CTR and reach merged
    from the stored minute sketches of the campaign's ads."""
    sketches = store_minute_sketches(spark, tables.impressions(spark, folder), run_folder(spark, "campaign_sketches"))
    return cat_ops.campaign_daily_rollup(
        tables.clicks(spark, folder), tables.impressions(spark, folder), tables.catalog(spark, folder), sketches
    )


def late_arrival_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC hour of arrival, clicks by how late they arrived after their
    click time, for choosing watermark delays from data."""
    return breakdowns.arrival_profile(tables.clicks(spark, folder))


def click_latency_profile(spark: SparkSession, folder: str, ttl: str = "10 minutes") -> DataFrame:
    """Per ad, matched clicks by time from impression to click, for choosing
    the matching ttl."""
    annotated = integrity.annotate_matches(tables.clicks(spark, folder), tables.impressions(spark, folder), ttl)
    return breakdowns.click_latency(annotated.where(F.col("match_status") == integrity.MATCHED))


def ctr_anomaly_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per ad and UTC hour, CTR against the ad's trailing 7-day hourly CTR,
    with hours far outside it flagged."""
    return breakdowns.ctr_anomalies(tables.clicks(spark, folder), tables.impressions(spark, folder))


def ad_fatigue_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Per ad, CTR by how many times the user had already been served it
    (first, second, third view, and later)."""
    return breakdowns.fatigue_curve(tables.clicks(spark, folder), tables.impressions(spark, folder)).select(
        "ad_id", "view_number", "impressions", "clicks", "ctr"
    )


COUNTRY_CLICK_COUNTS_SQL = """
SELECT date_trunc('day', timezone('UTC', click_timestamp)) AS day_start, ad_id,
       CASE WHEN regexp_matches(upper(trim(country)), '^[A-Z]{2}$') THEN upper(trim(country)) ELSE 'unknown' END
         AS country,
       COUNT(*) AS click_count, COUNT(DISTINCT user_id) AS unique_users
FROM click_log WHERE ad_id IS NOT NULL AND click_timestamp IS NOT NULL
GROUP BY 1, 2, 3
"""

USER_FREQUENCY_REPORT_SQL = """
WITH u AS (
  SELECT date_trunc('day', timezone('UTC', served_at)) AS day_start, ad_id, user_id,
         COUNT(DISTINCT impression_id) AS views
  FROM impression_log WHERE user_id IS NOT NULL GROUP BY 1, 2, 3
)
SELECT day_start, ad_id, CAST(LEAST(views, 5) AS INTEGER) AS frequency, COUNT(*) AS users FROM u GROUP BY 1, 2, 3
"""

PLACEMENT_CTR_SQL = """
WITH served AS (
  SELECT impression_id, MIN(placement) AS placement, MIN(device) AS device
  FROM impression_log GROUP BY 1
), v AS (SELECT placement, device, COUNT(*) AS impressions FROM served GROUP BY 1, 2),
c AS (SELECT s.placement, s.device, COUNT(*) AS clicks FROM click_log k JOIN served s ON k.impression_id = s.impression_id
      GROUP BY 1, 2)
SELECT COALESCE(v.placement, c.placement) AS placement, COALESCE(v.device, c.device) AS device,
       COALESCE(impressions, 0) AS impressions, COALESCE(clicks, 0) AS clicks,
       CASE WHEN COALESCE(impressions, 0) = 0 THEN NULL ELSE COALESCE(clicks, 0)::DOUBLE / impressions END AS ctr
FROM v FULL JOIN c ON v.placement IS NOT DISTINCT FROM c.placement AND v.device IS NOT DISTINCT FROM c.device
"""

LATE_ARRIVAL_PROFILE_SQL = """
WITH c AS (
  SELECT date_trunc('hour', timezone('UTC', received_at)) AS hour_start,
         epoch_us(received_at) - epoch_us(click_timestamp) AS d
  FROM click_log WHERE click_timestamp IS NOT NULL AND received_at IS NOT NULL
)
SELECT hour_start, COUNT(*) AS clicks, COUNT(*) FILTER (WHERE d < 0) AS early,
       COUNT(*) FILTER (WHERE d BETWEEN 0 AND 60000000) AS within_1m,
       COUNT(*) FILTER (WHERE d BETWEEN 60000001 AND 600000000) AS within_10m,
       COUNT(*) FILTER (WHERE d BETWEEN 600000001 AND 3600000000) AS within_60m,
       COUNT(*) FILTER (WHERE d > 3600000000) AS later
FROM c GROUP BY 1
"""

CLICK_LATENCY_PROFILE_SQL = """
WITH served AS (SELECT impression_id, MIN(served_at) AS served_at FROM impression_log GROUP BY 1),
m AS (
  SELECT c.ad_id, epoch_us(c.click_timestamp) - epoch_us(s.served_at) AS l
  FROM click_log c JOIN served s ON c.impression_id = s.impression_id
  WHERE c.click_timestamp >= s.served_at AND c.click_timestamp <= s.served_at + INTERVAL 10 MINUTE
    AND c.ad_id IS NOT NULL
)
SELECT ad_id, COUNT(*) AS matched_clicks,
       COUNT(*) FILTER (WHERE l < 1000000) AS under_1s,
       COUNT(*) FILTER (WHERE l >= 1000000 AND l < 10000000) AS under_10s,
       COUNT(*) FILTER (WHERE l >= 10000000 AND l < 60000000) AS under_60s,
       COUNT(*) FILTER (WHERE l >= 60000000) AS longer
FROM m GROUP BY 1
"""

CTR_ANOMALY_REPORT_SQL = """
WITH i AS (
  SELECT ad_id, date_trunc('hour', timezone('UTC', served_at)) AS hour_start, COUNT(DISTINCT impression_id) AS n
  FROM impression_log WHERE ad_id IS NOT NULL GROUP BY 1, 2
), c AS (
  SELECT ad_id, date_trunc('hour', timezone('UTC', click_timestamp)) AS hour_start, COUNT(*) AS n
  FROM click_log WHERE ad_id IS NOT NULL AND click_id IS NOT NULL AND click_timestamp IS NOT NULL GROUP BY 1, 2
), h AS (
  SELECT COALESCE(i.ad_id, c.ad_id) AS ad_id, COALESCE(i.hour_start, c.hour_start) AS hour_start,
         COALESCE(i.n, 0) AS impressions, COALESCE(c.n, 0) AS clicks,
         CASE WHEN COALESCE(i.n, 0) = 0 THEN NULL ELSE COALESCE(c.n, 0)::DOUBLE / i.n END AS ctr
  FROM i FULL JOIN c ON i.ad_id = c.ad_id AND i.hour_start = c.hour_start
), w AS (
  SELECT *,
         AVG(ctr) OVER p AS trailing_mean, STDDEV_SAMP(ctr) OVER p AS trailing_std, COUNT(ctr) OVER p AS history_hours
  FROM h
  WINDOW p AS (PARTITION BY ad_id ORDER BY epoch(hour_start) RANGE BETWEEN 604800 PRECEDING AND 1 PRECEDING)
)
SELECT hour_start, ad_id, impressions, clicks, ctr, trailing_mean, trailing_std,
       CASE WHEN trailing_std = 0 THEN NULL ELSE (ctr - trailing_mean) / trailing_std END AS z_score,
       COALESCE(impressions >= 20 AND history_hours >= 24
                AND abs(CASE WHEN trailing_std = 0 THEN NULL ELSE (ctr - trailing_mean) / trailing_std END) > 3,
                false) AS anomaly
FROM w
"""

AD_FATIGUE_CURVE_SQL = """
WITH served AS (
  SELECT impression_id, MIN(ad_id) AS ad_id, MIN(user_id) AS user_id, MIN(served_at) AS served_at
  FROM impression_log WHERE user_id IS NOT NULL AND impression_id IS NOT NULL GROUP BY 1
), numbered AS (
  SELECT impression_id, ad_id,
         LEAST(ROW_NUMBER() OVER (PARTITION BY user_id, ad_id ORDER BY served_at ASC NULLS LAST, impression_id), 4)
           AS view_number
  FROM served
), clicked AS (
  SELECT impression_id, COUNT(*) AS n FROM click_log
  WHERE impression_id IS NOT NULL AND click_id IS NOT NULL GROUP BY 1
)
SELECT n.ad_id, CAST(n.view_number AS INTEGER) AS view_number, COUNT(*) AS impressions,
       COALESCE(SUM(c.n), 0) AS clicks, COALESCE(SUM(c.n), 0)::DOUBLE / COUNT(*) AS ctr
FROM numbered n LEFT JOIN clicked c ON n.impression_id = c.impression_id
WHERE n.ad_id IS NOT NULL
GROUP BY 1, 2
"""
