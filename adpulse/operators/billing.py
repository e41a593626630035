"""What clicks cost, and how daily spend runs against budgets."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adpulse.functions.time import floor_time, utc_day


def price_clicks(clicks: DataFrame, bids: DataFrame, catalog: DataFrame) -> DataFrame:
    """Each click with its advertiser and the bid that held at its time.

    A bid holds until the ad's next one, so every click meets at most one. A
    click before the ad's first bid has no cost; an ad that the catalog lacks
    has no advertiser. Both stay."""
    following = F.lead("valid_from").over(Window.partitionBy("ad_id").orderBy("valid_from"))
    held = bids.dropDuplicates(["ad_id", "valid_from"]).withColumn("valid_to", following).withColumnRenamed("ad_id", "bid_ad")
    at = F.col("click_timestamp")
    holds = (F.col("ad_id") == F.col("bid_ad")) & (at >= F.col("valid_from")) & (F.col("valid_to").isNull() | (at < F.col("valid_to")))
    return (
        clicks.where(F.col("ad_id").isNotNull()).join(held, holds, "left")
        .join(catalog.select("ad_id", "advertiser_id"), "ad_id", "left")
        .select("impression_id", "click_id", "ad_id", "advertiser_id", "click_timestamp", F.col("bid_micros").alias("cost_micros"))
    )


def pace_budgets(charges: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per UTC day and ad: spend, budget, when the budget ran out, and the
    spend beyond it.

    Spend is summed by minute first. Only the clicks of the minute in which
    the budget ran out are then put in order, so a hot ad's day is never
    sorted in one task."""
    keys = ["day_start", "ad_id"]
    priced = charges.where(F.col("cost_micros").isNotNull()).select(
        utc_day("click_timestamp").alias("day_start"), "ad_id", floor_time("click_timestamp", "minute").alias("minute"),
        "click_timestamp", "cost_micros",
    )
    budgets = catalog.select("ad_id", F.round(F.col("daily_budget") * 1_000_000).cast("bigint").alias("budget_micros"))
    spent = F.sum("spend").over(Window.partitionBy(*keys).orderBy("minute"))
    minutes = (
        priced.groupBy(*keys, "minute").agg(F.sum("cost_micros").alias("spend"))
        .withColumn("spent", spent).join(budgets, "ad_id", "left")
    )
    reached = F.when(F.col("spent") >= F.col("budget_micros"), F.struct("minute", (F.col("spent") - F.col("spend")).alias("before")))
    days = minutes.groupBy(*keys).agg(
        F.sum("spend").alias("spend_micros"), F.max("budget_micros").alias("budget_micros"), F.min(reached).alias("reached")
    )
    last_minute = days.where(F.col("reached").isNotNull()).select(*keys, "budget_micros", "reached.minute", "reached.before")
    # The default frame takes in clicks of the same time.
    inside = F.sum("cost_micros").over(Window.partitionBy(*keys).orderBy("click_timestamp"))
    exhausted = (
        priced.join(last_minute, [*keys, "minute"]).withColumn("spent", F.col("before") + inside)
        .where(F.col("spent") >= F.col("budget_micros")).groupBy(*keys).agg(F.min("click_timestamp").alias("exhausted_at"))
    )
    over = F.greatest(F.col("spend_micros") - F.col("budget_micros"), F.lit(0))
    return days.join(exhausted, keys, "left").select(
        *keys, "spend_micros", "budget_micros", "exhausted_at",
        F.when(F.col("budget_micros").isNotNull(), over).alias("overspend_micros"),
    )
