"""Reports that label traffic with the ad catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.functions.time import utc_day


def unknown_ads(impressions: DataFrame, clicks: DataFrame, catalog: DataFrame) -> DataFrame:
    """Ad ids seen in impressions or clicks that the catalog lacks, with
    their row counts. Traffic is aggregated per ad first, so the anti-join
    only sees one row per ad."""
    imp = impressions.where(F.col("ad_id").isNotNull()).groupBy("ad_id").agg(F.count(F.lit(1)).alias("impressions"))
    clk = clicks.where(F.col("ad_id").isNotNull()).groupBy("ad_id").agg(F.count(F.lit(1)).alias("clicks"))
    seen = imp.join(clk, on="ad_id", how="full")
    unknown = seen.join(catalog.select("ad_id"), on="ad_id", how="left_anti")
    return unknown.select(
        "ad_id",
        F.coalesce("impressions", F.lit(0)).cast("bigint").alias("impressions"),
        F.coalesce("clicks", F.lit(0)).cast("bigint").alias("clicks"),
    )


def advertiser_ads(catalog: DataFrame, ad_id: str) -> DataFrame:
    """Every catalog ad of the advertiser that owns ``ad_id``."""
    owner = catalog.where(F.col("ad_id") == ad_id).select("advertiser_id")
    return catalog.join(owner, on="advertiser_id", how="left_semi").select("ad_id", "advertiser_id")


def advertiser_daily_report(clicks: DataFrame, impressions: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per UTC day and ad: distinct impressions, clicks, CTR and exact reach,
    labelled with the advertiser (null for ads the catalog lacks)."""
    imp = (
        impressions.where(F.col("ad_id").isNotNull())
        .groupBy(utc_day("served_at").alias("day_start"), "ad_id")
        .agg(F.count_distinct("impression_id").alias("impressions"), F.count_distinct("user_id").alias("reach"))
    )
    clk = (
        clicks.where(F.col("ad_id").isNotNull() & F.col("click_id").isNotNull() & F.col("click_timestamp").isNotNull())
        .groupBy(utc_day("click_timestamp").alias("day_start"), "ad_id")
        .agg(F.count(F.lit(1)).alias("clicks"))
    )
    days = imp.join(clk, on=["day_start", "ad_id"], how="full")
    labelled = days.join(catalog.select("ad_id", "advertiser_id"), on="ad_id", how="left")
    imps = F.coalesce("impressions", F.lit(0)).cast("bigint")
    clks = F.coalesce("clicks", F.lit(0)).cast("bigint")
    return labelled.select(
        "day_start", "advertiser_id", "ad_id", imps.alias("impressions"), clks.alias("clicks"),
        F.try_divide(clks.cast("double"), imps.cast("double")).alias("ctr"),
        F.coalesce("reach", F.lit(0)).cast("bigint").alias("reach"),
    )


def campaign_daily_rollup(clicks: DataFrame, impressions: DataFrame, catalog: DataFrame,
                          sketches: DataFrame) -> DataFrame:
    """Per campaign and UTC day: clicks, distinct impressions, CTR and an
    estimate of distinct users across all the campaign's ads.

    Reach comes from merging the ads' minute sketches (``ad_id``,
    ``bucket_start``, ``sketch``) per campaign and day, so a user who saw
    several of the campaign's ads counts once; estimates are never added.
    Ads the catalog lacks belong to no campaign and are left out. The
    catalog holds one row per ad, so the joins never multiply traffic."""
    owners = catalog.select("ad_id", "campaign_id")
    imp = (
        impressions.join(owners, "ad_id", "inner")
        .groupBy("campaign_id", utc_day("served_at").alias("day_start"))
        .agg(F.count_distinct("impression_id").alias("impressions"))
    )
    clk = (
        clicks.where(F.col("click_id").isNotNull() & F.col("click_timestamp").isNotNull())
        .join(owners, "ad_id", "inner")
        .groupBy("campaign_id", utc_day("click_timestamp").alias("day_start"))
        .agg(F.count(F.lit(1)).alias("clicks"))
    )
    reach = (
        sketches.join(owners, "ad_id", "inner")
        .groupBy("campaign_id", utc_day("bucket_start").alias("day_start"))
        .agg(F.hll_union_agg("sketch").alias("sketch"))
        .select("campaign_id", "day_start", F.hll_sketch_estimate("sketch").alias("reach_estimate"))
    )
    keys = ["campaign_id", "day_start"]
    days = imp.join(clk, keys, "full").join(reach, keys, "left")
    imps = F.coalesce("impressions", F.lit(0)).cast("bigint")
    clks = F.coalesce("clicks", F.lit(0)).cast("bigint")
    return days.select(
        "campaign_id", "day_start", imps.alias("impressions"), clks.alias("clicks"),
        F.try_divide(clks.cast("double"), imps.cast("double")).alias("ctr"),
        F.coalesce("reach_estimate", F.lit(0)).cast("bigint").alias("reach_estimate"),
    )
