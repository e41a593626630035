"""What an advertiser's dashboard shows, and the stored tables it is answered from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adpulse.functions.time import floor_time, iso_z, utc_literal
from adpulse.operators import catalog as cat_ops
from adpulse.operators import reach, serving
from adpulse.operators.counts import period_counts
from adpulse.plans.serving import AD_STATS_SERVING_SQL, CUTOFF, live_clicks
from adpulse.sources import tables
from adpulse.sources.files import read_history
from adpulse.sources.tables import AD_CATALOG, CLICK_LOG, IMPRESSION_LOG
from adpulse.sources.topics import Broker
from adpulse.sources.versions import VersionedTable
from adpulse.sources.workspace import run_folder

BATCH_VIEW = T.StructType([
    T.StructField("ad_id", T.StringType()), T.StructField("click_count", T.LongType()), T.StructField("unique_users", T.LongType()),
    T.StructField("impressions", T.LongType()), T.StructField("cutoff", T.TimestampType()),
])
LIVE_COUNTS = T.StructType([
    T.StructField("window_start", T.TimestampType()), T.StructField("window_end", T.TimestampType()),
    T.StructField("ad_id", T.StringType()), T.StructField("click_count", T.LongType()),
])
DAILY_CLICKS = T.StructType([
    T.StructField("period_start", T.TimestampType()), T.StructField("ad_id", T.StringType()), T.StructField("click_count", T.LongType()),
])
DAILY_SKETCHES = T.StructType([
    T.StructField("bucket_start", T.TimestampType()), T.StructField("ad_id", T.StringType()), T.StructField("sketch", T.BinaryType()),
])
#: Ads of an advertiser named in the filter of a lookup; with more, the range of their ids is.
_NAMED_ADS = 1000


def by_ad(rows: DataFrame) -> DataFrame:
    """Lay rows out by ad, so that a lookup skips the files and row groups of other ads."""
    return rows.repartitionByRange("ad_id").sortWithinPartitions("ad_id")


def publish_batch_view(spark: SparkSession, click_history: str, impression_history: str, output: str, cutoff: str = CUTOFF) -> VersionedTable:
    """Publish the batch view of everything before ``cutoff`` as a new version at ``output``.

    Readers find the version before until the new one is whole."""
    clicks, impressions = read_history(spark, click_history, CLICK_LOG), read_history(spark, impression_history, IMPRESSION_LOG)
    view = VersionedTable(spark, output, BATCH_VIEW)
    view.publish(by_ad(serving.batch_view(clicks, impressions, cutoff)))
    return view


def view_changes(view: VersionedTable) -> DataFrame:
    """The current batch view with ``new_clicks``, what each ad gained since the version before."""
    before = view.read(back=1).select("ad_id", F.col("click_count").alias("_before"))
    new = F.col("click_count") - F.coalesce("_before", F.lit(0))
    return view.read().join(before, "ad_id", "left").select("ad_id", "click_count", "impressions", new.alias("new_clicks"), "cutoff")


def publish_live_counts(spark: SparkSession, broker: Broker, output: str, size: str = "1 hour") -> None:
    """Publish the live topic's clicks per ad and window at ``output``."""
    VersionedTable(spark, output, LIVE_COUNTS).publish(by_ad(serving.live_window_counts(live_clicks(spark, broker), size)))


def publish_daily_tables(spark: SparkSession, click_history: str, impression_history: str, clicks_output: str, sketches_output: str) -> None:
    """Publish clicks per ad and UTC day, and one sketch of distinct users per ad and UTC day."""
    daily = period_counts(read_history(spark, click_history, CLICK_LOG), "day")
    VersionedTable(spark, clicks_output, DAILY_CLICKS).publish(by_ad(daily))
    sketches = reach.build_sketches(read_history(spark, impression_history, IMPRESSION_LOG), "day")
    VersionedTable(spark, sketches_output, DAILY_SKETCHES).publish(by_ad(sketches))


def publish_tables(spark: SparkSession, click_history: str, impression_history: str, broker: Broker, output: str, cutoff: str = CUTOFF) -> None:
    """Publish all tables of the dashboard below ``output``. Each may also be refreshed on its own."""
    publish_batch_view(spark, click_history, impression_history, f"{output}/view", cutoff)
    publish_live_counts(spark, broker, f"{output}/live")
    publish_daily_tables(spark, click_history, impression_history, f"{output}/clicks", f"{output}/sketches")


def answer_dashboard(spark: SparkSession, catalog: str, stored: str, ad_id: str, start: str, end: str, cutoff: str = CUTOFF,
                     size: str = "1 hour") -> DataFrame:
    """One row for each ad of the advertiser that owns ``ad_id``: total clicks
    and click-through rate, and clicks and estimated reach from the UTC day of
    ``start`` to that of ``end``, both included.

    Only the catalog and the tables that ``publish_tables`` left at ``stored``
    are read, and of those only the parts that hold the advertiser's ads."""
    ads = cat_ops.advertiser_ads(read_history(spark, catalog, AD_CATALOG), ad_id).select("ad_id").distinct()
    named = [r["ad_id"] for r in ads.limit(_NAMED_ADS + 1).collect()]
    ends = ads.agg(F.min("ad_id"), F.max("ad_id")).first() if len(named) > _NAMED_ADS else None

    def own(name: str, schema: T.StructType) -> DataFrame:
        rows = VersionedTable(spark, f"{stored}/{name}", schema).read()
        if ends:
            return rows.where(F.col("ad_id").between(*ends)).join(ads, "ad_id", "left_semi")
        return rows.where(F.col("ad_id").isin(named))

    first, last = floor_time(utc_literal(start), "day"), floor_time(utc_literal(end), "day")
    totals = serving.combined_stats(own("view", BATCH_VIEW), own("live", LIVE_COUNTS), cutoff, size).drop("last_update")
    clicked = own("clicks", DAILY_CLICKS).where(F.col("period_start").between(first, last)).groupBy("ad_id").agg(F.sum("click_count").alias("range_clicks"))
    seen = own("sketches", DAILY_SKETCHES).where(F.col("bucket_start").between(first, last)).groupBy("ad_id").agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("range_reach"))
    rows = ads.join(totals, "ad_id", "left").join(clicked, "ad_id", "left").join(seen, "ad_id", "left")
    return rows.select(
        "ad_id", F.coalesce("total_clicks", F.lit(0)).cast("long").alias("total_clicks"), "ctr", F.lit(iso_z(cutoff)).alias("last_update"),
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("range_clicks", "range_reach")],
    )


def advertiser_dashboard(spark: SparkSession, folder: str, ad_id: str = "ad000007", start: str = "2026-03-09T00:00:00Z",
                         end: str = "2026-03-22T00:00:00Z") -> DataFrame:
    """The dashboard of the advertiser that owns ``ad_id``, from tables that are published first."""
    run = run_folder(spark, "dashboard")
    clicks, impressions = tables.table_path(folder, "click_log"), tables.table_path(folder, "impression_log")
    publish_tables(spark, clicks, impressions, Broker(files=tables.table_path(folder, "topic_messages")), run)
    return answer_dashboard(spark, tables.table_path(folder, "ad_catalog"), run, ad_id, start, end)


ADVERTISER_DASHBOARD_SQL = f"""
WITH stats AS ({AD_STATS_SERVING_SQL}),
c AS (SELECT ad_id, COUNT(*) AS n FROM click_log
      WHERE timezone('UTC', click_timestamp) >= TIMESTAMP '2026-03-09' AND timezone('UTC', click_timestamp) < TIMESTAMP '2026-03-23' GROUP BY 1),
i AS (SELECT ad_id, COUNT(DISTINCT user_id) AS n FROM impression_log
      WHERE timezone('UTC', served_at) >= TIMESTAMP '2026-03-09' AND timezone('UTC', served_at) < TIMESTAMP '2026-03-23' GROUP BY 1)
SELECT DISTINCT a.ad_id, COALESCE(s.total_clicks, 0) AS total_clicks, s.ctr, '2026-03-20T02:00:00Z' AS last_update,
       COALESCE(c.n, 0) AS range_clicks, COALESCE(i.n, 0) AS range_reach
FROM ad_catalog a LEFT JOIN stats s ON s.ad_id = a.ad_id LEFT JOIN c ON c.ad_id = a.ad_id LEFT JOIN i ON i.ad_id = a.ad_id
WHERE a.advertiser_id IN (SELECT advertiser_id FROM ad_catalog WHERE ad_id = 'ad000007')
"""
