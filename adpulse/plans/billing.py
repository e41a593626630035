"""Charges for trusted clicks, and daily spend against budgets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adpulse.operators import billing, integrity
from adpulse.plans.integrity import SIGNING_KEY, TRUST_CTE, TTL
from adpulse.sources import tables
from adpulse.sources.files import write_snapshot
from adpulse.sources.workspace import run_folder


def click_billing(spark: SparkSession, folder: str, key: str = SIGNING_KEY, ttl: str = TTL,
                  output: str | None = None) -> DataFrame:
    """Every trusted click with its advertiser and its ad's bid at that time.

    The charges are stored as one table that a rerun replaces, so no click is
    charged twice."""
    trusted = integrity.trusted_clicks(tables.clicks(spark, folder), tables.impressions(spark, folder), key, ttl)
    charges = billing.price_clicks(trusted, tables.read_table(spark, folder, "ad_bids"), tables.catalog(spark, folder))
    target = output or run_folder(spark, "click_charges")
    write_snapshot(charges, target)
    return spark.read.schema(charges.schema).parquet(target)


def budget_pacing(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC day and ad: spend against the daily budget, from the stored
    charges."""
    return billing.pace_budgets(click_billing(spark, folder), tables.catalog(spark, folder))


_CHARGES_CTE = TRUST_CTE + """,
charges AS (
  SELECT k.impression_id, k.click_id, k.ad_id, (SELECT ANY_VALUE(a.advertiser_id) FROM ad_catalog a WHERE a.ad_id = k.ad_id) AS advertiser_id,
         timezone('UTC', k.click_timestamp) AS click_timestamp, b.bid_micros AS cost_micros
  FROM kept k ASOF LEFT JOIN (SELECT DISTINCT * FROM ad_bids) b ON k.ad_id = b.ad_id AND k.click_timestamp >= b.valid_from
  WHERE k.ad_id IS NOT NULL
)"""

CLICK_BILLING_SQL = _CHARGES_CTE + """
SELECT * FROM charges
"""

BUDGET_PACING_SQL = _CHARGES_CTE + """,
s AS (
  SELECT date_trunc('day', click_timestamp) AS day_start, ad_id, click_timestamp, cost_micros,
         SUM(cost_micros) OVER (PARTITION BY date_trunc('day', click_timestamp), ad_id ORDER BY click_timestamp) AS spent
  FROM charges WHERE cost_micros IS NOT NULL
), b AS (SELECT ad_id, CAST(ROUND(daily_budget * 1000000) AS BIGINT) AS budget_micros FROM ad_catalog)
SELECT s.day_start, s.ad_id, CAST(SUM(s.cost_micros) AS BIGINT) AS spend_micros, ANY_VALUE(b.budget_micros) AS budget_micros,
       MIN(s.click_timestamp) FILTER (WHERE s.spent >= b.budget_micros) AS exhausted_at,
       CASE WHEN ANY_VALUE(b.budget_micros) IS NOT NULL
            THEN CAST(GREATEST(SUM(s.cost_micros) - ANY_VALUE(b.budget_micros), 0) AS BIGINT) END AS overspend_micros
FROM s LEFT JOIN b ON s.ad_id = b.ad_id GROUP BY 1, 2
"""
