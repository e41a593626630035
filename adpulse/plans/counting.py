"""Window counts, ranks, top ads, leaderboards and rollups of click_log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adpulse.functions.time import floor_time, next_period, utc_literal
from adpulse.operators import catalog as cat_ops
from adpulse.operators.counts import click_metrics, period_counts, rollup_counts, window_counts
from adpulse.operators.ranking import leaderboard, rank_ads, top_ads
from adpulse.sources import tables
from adpulse.sources.files import read_stored, write_snapshot
from adpulse.sources.workspace import run_folder

WINDOW_COLUMNS = ["window_start", "window_end", "ad_id", "click_count"]
# Stored rollups, partitioned by grain so a query of one grain reads one folder.
ROLLUP_TABLE = T.StructType([
    T.StructField("period_start", T.TimestampType()),
    T.StructField("ad_id", T.StringType()),
    T.StructField("click_count", T.LongType()),
    T.StructField("grain", T.StringType()),
])
RANK_COLUMNS = WINDOW_COLUMNS + ["rank"]


def ad_window_counts(spark: SparkSession, folder: str, size: str = "5 minutes") -> DataFrame:
    """Clicks per ad in five-minute tumbling windows over the whole log."""
    return window_counts(tables.clicks(spark, folder), size=size).select(*WINDOW_COLUMNS)


def ad_window_ranks(spark: SparkSession, folder: str, size: str = "5 minutes") -> DataFrame:
    """Dense rank of each ad inside its five-minute window, most clicks first."""
    return rank_ads(window_counts(tables.clicks(spark, folder), size=size)).select(*RANK_COLUMNS)


def top_ads_per_window(spark: SparkSession, folder: str, n: int = 2, size: str = "5 minutes") -> DataFrame:
    """Ads ranked first or second in each five-minute window, ties kept."""
    return top_ads(window_counts(tables.clicks(spark, folder), size=size), n).select(*RANK_COLUMNS)


def top_ads_per_day(spark: SparkSession, folder: str, n: int = 2) -> DataFrame:
    """Top two ads by clicks for each UTC day, ties kept."""
    return top_ads(window_counts(tables.clicks(spark, folder), size="1 day"), n).select(*RANK_COLUMNS)


def window_leaderboard_order(spark: SparkSession, folder: str) -> DataFrame:
    """Daily counts per ad, sorted by day, then count (descending), then ad."""
    return leaderboard(window_counts(tables.clicks(spark, folder), size="1 day")).select(*WINDOW_COLUMNS)


def minute_click_counts(clicks: DataFrame) -> DataFrame:
    """Clicks per ad and UTC minute: the finest stored counts."""
    return period_counts(clicks, "minute")


def click_count_rollups(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Minute counts rolled up to hours, days and months, stored as a table
    partitioned by grain so that a query of one grain reads one folder."""
    rollups = rollup_counts(minute_click_counts(tables.clicks(spark, folder)))
    target = output or run_folder(spark, "click_count_rollups")
    write_snapshot(rollups, target, partition_by=["grain"])
    return read_stored(spark, target, ROLLUP_TABLE).select("grain", "period_start", "ad_id", "click_count")


def advertiser_click_metrics(
    spark: SparkSession,
    folder: str,
    ad_id: str = "ad000007",
    start: str = "2026-03-09T00:00:00Z",
    end: str = "2026-03-22T00:00:00Z",
    grain: str = "day",
) -> DataFrame:
    """Clicks per day for each ad of the advertiser that owns ``ad_id``,
    read from minute counts, both end days included.

    The clicks are narrowed before counting: a plain range on the stored
    time column (pushed into the Parquet scan) and a semi-join with the
    advertiser's ads, which adaptive execution broadcasts when small."""
    ads = cat_ops.advertiser_ads(tables.catalog(spark, folder), ad_id)
    first = floor_time(utc_literal(start), grain)
    after_last = next_period(utc_literal(end), grain)
    clicks = tables.clicks(spark, folder).where(
        (F.col("click_timestamp") >= first) & (F.col("click_timestamp") < after_last)
    ).join(ads.select("ad_id"), on="ad_id", how="left_semi")
    counts = minute_click_counts(clicks)
    return click_metrics(counts, start, end, grain=grain).select("period_start", "ad_id", "click_count")


_CLICKS_CTE = """
WITH c AS (
  SELECT ad_id, timezone('UTC', click_timestamp) AS ts
  FROM click_log WHERE ad_id IS NOT NULL AND click_timestamp IS NOT NULL
)"""

AD_WINDOW_COUNTS_SQL = _CLICKS_CTE + """
SELECT time_bucket(INTERVAL '5 minutes', ts, TIMESTAMP '1970-01-01') AS window_start,
       time_bucket(INTERVAL '5 minutes', ts, TIMESTAMP '1970-01-01') + INTERVAL '5 minutes' AS window_end,
       ad_id, COUNT(*) AS click_count
FROM c GROUP BY 1, 2, 3
"""

AD_WINDOW_RANKS_SQL = """
WITH w AS (""" + AD_WINDOW_COUNTS_SQL + """)
SELECT *, CAST(DENSE_RANK() OVER (PARTITION BY window_start ORDER BY click_count DESC) AS INTEGER) AS rank FROM w
"""

TOP_ADS_PER_WINDOW_SQL = "SELECT * FROM (" + AD_WINDOW_RANKS_SQL + ") WHERE rank <= 2"

DAILY_COUNTS_SQL = _CLICKS_CTE + """
SELECT time_bucket(INTERVAL '1 day', ts, TIMESTAMP '1970-01-01') AS window_start,
       time_bucket(INTERVAL '1 day', ts, TIMESTAMP '1970-01-01') + INTERVAL '1 day' AS window_end,
       ad_id, COUNT(*) AS click_count
FROM c GROUP BY 1, 2, 3
"""

TOP_ADS_PER_DAY_SQL = """
SELECT * FROM (
  SELECT *, CAST(DENSE_RANK() OVER (PARTITION BY window_start ORDER BY click_count DESC) AS INTEGER) AS rank
  FROM (""" + DAILY_COUNTS_SQL + """)
) WHERE rank <= 2
"""

WINDOW_LEADERBOARD_ORDER_SQL = "SELECT * FROM (" + DAILY_COUNTS_SQL + ") ORDER BY window_start, click_count DESC, ad_id"

CLICK_COUNT_ROLLUPS_SQL = _CLICKS_CTE + """
SELECT 'hour' AS grain, date_trunc('hour', ts) AS period_start, ad_id, COUNT(*) AS click_count FROM c GROUP BY 1, 2, 3
UNION ALL
SELECT 'day', date_trunc('day', ts), ad_id, COUNT(*) FROM c GROUP BY 1, 2, 3
UNION ALL
SELECT 'month', date_trunc('month', ts), ad_id, COUNT(*) FROM c GROUP BY 1, 2, 3
"""

ADVERTISER_CLICK_METRICS_SQL = _CLICKS_CTE + """
, ads AS (
  SELECT ad_id FROM ad_catalog
  WHERE advertiser_id IN (SELECT advertiser_id FROM ad_catalog WHERE ad_id = 'ad000007')
)
SELECT date_trunc('day', ts) AS period_start, ad_id, COUNT(*) AS click_count
FROM c WHERE ad_id IN (SELECT ad_id FROM ads)
  AND ts >= TIMESTAMP '2026-03-09 00:00:00' AND ts < TIMESTAMP '2026-03-23 00:00:00'
GROUP BY 1, 2
"""
