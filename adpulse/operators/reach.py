"""Unique reach: exact distinct users and mergeable HyperLogLog sketches.

A sketch summarises the distinct users of one ad in one time bucket. Sketches
of any set of buckets merge into a sketch of the union, so reach over any
range is one merge and one estimate; estimates of separate buckets are never
added. Spark's ``hll_sketch_agg`` / ``hll_union_agg`` are Apache DataSketches
HLL sketches: ``lg_k = 14`` gives 2^14 registers and a relative standard error
near 1.04 / sqrt(2^14) = 0.8%; small sets are held as exact coupon lists.
Merging is idempotent and order-free, so replayed or repeated rows change
nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adpulse.functions.time import GRAIN_MICROS, as_utc, floor_time, utc_literal

LG_K = 14
DAY_PARTITION = "bucket_day"

# A stored minute sketch table, partitioned by the bucket's UTC date.
SKETCH_TABLE = T.StructType([
    T.StructField("ad_id", T.StringType()),
    T.StructField("bucket_start", T.TimestampType()),
    T.StructField("sketch", T.BinaryType()),
    T.StructField("users_estimate", T.LongType()),
    T.StructField(DAY_PARTITION, T.DateType()),
])
# Sketches merged into coarser periods (for example hours).
PERIOD_SKETCHES = T.StructType([
    T.StructField("ad_id", T.StringType()),
    T.StructField("hour_start", T.TimestampType()),
    T.StructField("sketch", T.BinaryType()),
    T.StructField("users_estimate", T.LongType()),
])


def utc_date(ts: str):
    """The UTC calendar date of a timestamp, as a DATE."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(GRAIN_MICROS["day"])).cast("int"))


def range_bounds(start, end, grain: str = "minute"):
    """Both ends floored to the bucket; the range includes both buckets."""
    return floor_time(utc_literal(start), grain), floor_time(utc_literal(end), grain)


def exact_reach(
    impressions: DataFrame,
    start,
    end,
    ad_id: str | None = None,
    grain: str = "minute",
    ts: str = "served_at",
    user: str = "user_id",
) -> DataFrame:
    """Exact distinct users per ad with a row whose bucket lies in the range.

    The bucket test is rewritten as a plain time range on ``ts`` (from the
    first bucket's start to the end of the last bucket), which Parquet can
    use to skip row groups. With ``ad_id`` the result is one row even when
    nothing matches (reach 0)."""
    first, last = range_bounds(start, end, grain)
    last_end = F.timestamp_micros(F.unix_micros(last) + F.lit(GRAIN_MICROS[grain]))
    rows = impressions.where((F.col(ts) >= first) & (F.col(ts) < last_end) & F.col(user).isNotNull())
    if ad_id is not None:
        one = rows.where(F.col("ad_id") == F.lit(ad_id)).agg(F.count_distinct(user).alias("reach"))
        return one.select(F.lit(ad_id).alias("ad_id"), first.alias("range_start"), last.alias("range_end"), F.col("reach"))
    return rows.groupBy("ad_id").agg(F.count_distinct(user).alias("reach")).select(
        "ad_id", first.alias("range_start"), last.alias("range_end"), "reach"
    )


def period_reach(impressions: DataFrame, grain: str = "day", ts: str = "served_at", user: str = "user_id",
                 period_name: str = "day_start") -> DataFrame:
    """Exact distinct users per ad and UTC period."""
    return (
        impressions.where(F.col(user).isNotNull())
        .groupBy(floor_time(ts, grain).alias(period_name), F.col("ad_id"))
        .agg(F.count_distinct(user).alias("reach"))
    )


def build_sketches(
    impressions: DataFrame,
    grain: str = "minute",
    lg_k: int = LG_K,
    ts: str = "served_at",
    user: str = "user_id",
    bucket_name: str = "bucket_start",
    extra_keys: tuple[str, ...] = (),
) -> DataFrame:
    """One sketch of distinct users per ad and bucket (and any
    ``extra_keys``, such as placement), with its estimate.

    The aggregation is partial before the shuffle, so each task sends at most
    one sketch per (ad, bucket) it saw."""
    return (
        impressions.where(F.col(user).isNotNull())
        .groupBy(F.col("ad_id"), floor_time(ts, grain).alias(bucket_name), *extra_keys)
        .agg(F.hll_sketch_agg(F.col(user), lg_k).alias("sketch"))
        .withColumn("users_estimate", F.hll_sketch_estimate("sketch"))
    )


def bucket_reach(sketches: DataFrame, bucket: str = "bucket_start") -> DataFrame:
    """The estimate of each stored sketch."""
    return sketches.select("ad_id", bucket, F.hll_sketch_estimate("sketch").alias("users_estimate"))


def merge_sketches(sketches: DataFrame, grain: str, bucket: str = "bucket_start", period_name: str | None = None,
                   extra_keys: tuple[str, ...] = ()) -> DataFrame:
    """Merge stored sketches into coarser periods (for example minute to
    hour), keeping any ``extra_keys``; the merged sketch keeps the same
    precision."""
    name = period_name or f"{grain}_start"
    return (
        sketches.groupBy(F.col("ad_id"), floor_time(bucket, grain).alias(name), *extra_keys)
        .agg(F.hll_union_agg("sketch").alias("sketch"))
        .withColumn("users_estimate", F.hll_sketch_estimate("sketch"))
    )


def utc_date_literal(value):
    """The UTC date of a parameter instant, as a DATE literal."""
    return F.lit(as_utc(value).date())


def range_reach(sketches: DataFrame, start, end, ad_id: str | None = None, grain: str = "minute",
                bucket: str = "bucket_start") -> DataFrame:
    """Merge each ad's sketches in the range and estimate once.

    With ``ad_id`` the result is one row; no sketch in range gives 0."""
    first, last = range_bounds(start, end, grain)
    rows = sketches.where((F.col(bucket) >= first) & (F.col(bucket) <= last))
    if DAY_PARTITION in sketches.columns:
        # Stored sketch tables are partitioned by day: prune whole folders.
        rows = rows.where(F.col(DAY_PARTITION).between(utc_date_literal(start), utc_date_literal(end)))
    if ad_id is not None:
        one = rows.where(F.col("ad_id") == F.lit(ad_id)).agg(F.hll_union_agg("sketch").alias("sketch"))
        return one.select(
            F.lit(ad_id).alias("ad_id"), first.alias("range_start"), last.alias("range_end"),
            F.coalesce(F.hll_sketch_estimate("sketch"), F.lit(0)).cast("bigint").alias("reach"),
        )
    return rows.groupBy("ad_id").agg(F.hll_union_agg("sketch").alias("sketch")).select(
        "ad_id", first.alias("range_start"), last.alias("range_end"),
        F.hll_sketch_estimate("sketch").alias("reach"),
    )


def merge_by_key(sketches: DataFrame, keys=("ad_id", "bucket_start")) -> DataFrame:
    """Merge every sketch of a key into one, with its estimate."""
    return (
        sketches.groupBy(*keys).agg(F.hll_union_agg("sketch").alias("sketch"))
        .withColumn("users_estimate", F.hll_sketch_estimate("sketch"))
    )


def upsert_sketches(stored: DataFrame, new_sketches: DataFrame, keys=("ad_id", "bucket_start")) -> DataFrame:
    """Merge newly built sketches into a stored sketch table: a bucket that
    already exists is merged, never added as a second row."""
    keys = list(keys)
    both = stored.select(*keys, "sketch").unionByName(new_sketches.select(*keys, "sketch"))
    return merge_by_key(both, keys)
