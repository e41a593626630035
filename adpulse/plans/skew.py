"""Hot ads: detection, salting, merging salted counts, and the salted topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.functions.messages import payload_text
from adpulse.operators import frequency, skew
from adpulse.sources import tables
from adpulse.sources.topics import Broker, read_topic

MIN_SHARE = 0.05
SUB_KEYS = 10


def hot_ad_detection(spark: SparkSession, folder: str, min_share: float = MIN_SHARE) -> DataFrame:
    """Ads holding at least ``min_share`` of all clicks."""
    return skew.hot_keys(tables.clicks(spark, folder), min_share).select("ad_id", "click_count", "share")


def salted_click_keys(spark: SparkSession, folder: str, n: int = SUB_KEYS) -> DataFrame:
    """Every click with '<ad>:<s>', s in [0, n) fixed by the click id."""
    salted = skew.salt_keys(tables.clicks(spark, folder), n=n)
    return salted.select("click_id", "ad_id", "salted_key")


def salt_hot_clicks(clicks: DataFrame, min_share: float = MIN_SHARE, n: int = SUB_KEYS) -> DataFrame:
    """Clicks with an ad, keyed by ad for ordinary ads and by a salted key for hot ones."""
    hot = skew.hot_keys(clicks, min_share)
    keyed = clicks.where(F.col("ad_id").isNotNull())
    return skew.salt_hot_keys(keyed, hot, n=n).select("click_id", "ad_id", "partition_key")


def hot_ad_salting(spark: SparkSession, folder: str, min_share: float = MIN_SHARE, n: int = SUB_KEYS) -> DataFrame:
    """Clicks of hot ads spread over ``n`` sub-keys; other ads unchanged."""
    return salt_hot_clicks(tables.clicks(spark, folder), min_share, n)


def salted_count_merge(spark: SparkSession, folder: str, min_share: float = MIN_SHARE, n: int = SUB_KEYS) -> DataFrame:
    """Counts per salted sub-key added back up per ad."""
    return skew.merge_salted_counts(salt_hot_clicks(tables.clicks(spark, folder), min_share, n))


def salted_topic_ad_totals(spark: SparkSession, folder: str, topic: str = "clicks-salted") -> DataFrame:
    """Salted click messages per ad after removing salt, with the distinct
    salts seen."""
    values = read_topic(spark, Broker(files=tables.table_path(folder, "topic_messages")), topic)
    return skew.salted_totals(values.select(payload_text().alias("text"))).select("ad_id", "click_count", "salt_count")


def approx_hot_ads_sketch(spark: SparkSession, folder: str, min_share: float = MIN_SHARE, eps: float = 0.001,
                          confidence: float = 0.99) -> DataFrame:
    """Heavy-hitter ads from a count-min sketch of the click log."""
    return frequency.heavy_hitters(tables.clicks(spark, folder), "ad_id", min_share, eps, confidence).select(
        "ad_id", "est_count"
    )


HOT_AD_DETECTION_SQL = """
WITH c AS (SELECT ad_id, COUNT(*) AS click_count FROM click_log WHERE ad_id IS NOT NULL GROUP BY 1)
SELECT ad_id, click_count, click_count::DOUBLE / (SELECT SUM(click_count) FROM c)::DOUBLE AS share
FROM c WHERE click_count::DOUBLE / (SELECT SUM(click_count) FROM c)::DOUBLE >= 0.05
"""

SALTED_COUNT_MERGE_SQL = """
SELECT ad_id, COUNT(*) AS click_count FROM click_log WHERE ad_id IS NOT NULL GROUP BY 1
"""

SALTED_TOPIC_AD_TOTALS_SQL = """
WITH m AS (SELECT decode(value) AS text FROM topic_messages WHERE topic = 'clicks-salted'),
s AS (
  SELECT split_part(text, ':', 1) AS ad_id,
         CASE WHEN strpos(text, ':') > 0 THEN substr(text, strpos(text, ':') + 1) END AS salt
  FROM m
)
SELECT ad_id, COUNT(*) AS click_count, CAST(COUNT(DISTINCT salt) AS INTEGER) AS salt_count FROM s GROUP BY 1
"""
