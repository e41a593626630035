"""Ranking ads inside each window and the sorted leaderboard."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adpulse.operators.counts import window_counts


def rank_ads(counts: DataFrame, window_col: str = "window_start", count_col: str = "click_count") -> DataFrame:
    """Dense rank of each ad's count inside its window, highest first: ties
    share a rank and the next rank follows without a gap."""
    w = Window.partitionBy(window_col).orderBy(F.col(count_col).desc())
    return counts.withColumn("rank", F.dense_rank().over(w))


def top_ads(counts: DataFrame, n: int = 2, window_col: str = "window_start", count_col: str = "click_count") -> DataFrame:
    """Rows whose rank is at most ``n``; ties can give more than ``n`` rows.

    ``n`` stays a literal so Spark inserts a group limit on both sides of the
    shuffle and each task only ships its local top ranks."""
    return rank_ads(counts, window_col, count_col).where(F.col("rank") <= F.lit(int(n)))


def top_ads_in_windows(clicks: DataFrame, n: int = 2, size: str = "5 minutes", ts: str = "click_timestamp") -> DataFrame:
    """Count clicks per tumbling window and keep the top ``n`` ranks."""
    return top_ads(window_counts(clicks, size=size, ts=ts), n)


def leaderboard(counts: DataFrame, window_col: str = "window_start", count_col: str = "click_count",
                key: str = "ad_id") -> DataFrame:
    """Window ascending, then count descending, then ad ascending."""
    return counts.orderBy(F.col(window_col).asc(), F.col(count_col).desc(), F.col(key).asc())
