"""Click fraud scoring over the click and impression logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adpulse.operators.fraud import score_clicks
from adpulse.sources import tables


def click_fraud_detection(spark: SparkSession, folder: str) -> DataFrame:
    """Every click with rule-based fraud signals, a score and a verdict."""
    return score_clicks(tables.clicks(spark, folder), tables.impressions(spark, folder))
