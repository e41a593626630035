"""Hot keys: find the ads that dominate, spread them over sub-keys, and add
the sub-key counts back up.

Salting matters where a single key would otherwise pin one topic partition,
one file or one task: the hot ad's rows get a suffix ``:<s>`` fixed by the
row's own id, so retries land on the same sub-key, and any count keyed by
the salted key is summed back per ad in a second, much smaller step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adpulse.functions.hashing import salted_key, unsalted_key
from adpulse.operators.counts import window_counts


def key_shares(events: DataFrame, key: str = "ad_id", count_name: str = "click_count") -> DataFrame:
    """Rows per key and the key's share of all rows with a key.

    The total is a scalar subquery over the per-key counts, which Spark runs
    once and reuses; no row is joined to every other."""
    counts = events.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias(count_name))
    total = counts.select(F.sum(count_name)).scalar()
    return counts.withColumn("share", F.col(count_name).cast("double") / total.cast("double"))


def hot_keys(events: DataFrame, min_share: float = 0.05, min_count: int | None = None, key: str = "ad_id",
             count_name: str = "click_count", size: str | None = None, ts: str = "click_timestamp") -> DataFrame:
    """Keys whose share of all rows is at least ``min_share`` (and, if given,
    whose count is at least ``min_count``). At most ``1 / min_share`` keys can
    qualify, which bounds the result's size.

    With ``size`` the shares are taken within each tumbling window of ``ts``
    instead: a key can be hot in a burst without being hot overall. Window
    totals come from a sum over each window's per-key counts, which hold at
    most one row per key."""
    if not 0 < min_share <= 1:
        raise ValueError("min_share must be in (0, 1]")
    if size is None:
        out = key_shares(events, key, count_name)
    else:
        counts = window_counts(events, size=size, key=key, ts=ts, count_name=count_name)
        total = F.sum(count_name).over(Window.partitionBy("window_start"))
        out = counts.withColumn("share", F.col(count_name).cast("double") / total.cast("double"))
    out = out.where(F.col("share") >= F.lit(min_share))
    if min_count is not None:
        out = out.where(F.col(count_name) >= F.lit(min_count))
    return out


def salt_keys(events: DataFrame, n: int = 10, by: str = "click_id", key: str = "ad_id",
              name: str = "salted_key") -> DataFrame:
    """Add ``<key>:<s>`` with ``s`` in [0, n) fixed by ``by``."""
    return events.withColumn(name, salted_key(key, by, n))


def salt_hot_keys(events: DataFrame, hot: DataFrame, n: int = 10, by: str = "click_id", key: str = "ad_id",
                  name: str = "partition_key") -> DataFrame:
    """Salt only the keys listed in ``hot``; other keys pass unchanged.

    Spark broadcasts ``hot`` where it is small enough; it works as a
    stream-static join too."""
    flags = hot.select(F.col(key).alias("_hot_key")).distinct()
    joined = events.join(flags, events[key] == flags["_hot_key"], "left")
    return joined.withColumn(
        name, F.when(F.col("_hot_key").isNotNull(), salted_key(key, by, n)).otherwise(F.col(key))
    ).drop("_hot_key")


def merge_salted_counts(salted: DataFrame, salted_col: str = "partition_key", key: str = "ad_id",
                        count_name: str = "click_count", size: str | None = None,
                        ts: str = "click_timestamp") -> DataFrame:
    """Count per salted sub-key, then sum the sub-key counts per key (and per
    tumbling window of ``ts`` when ``size`` is given).

    The first aggregation spreads a hot key over its sub-keys; the second
    works on at most ``n`` rows per key."""
    if size is None:
        per_sub = salted.groupBy(salted_col).agg(F.count(F.lit(1)).alias("_sub_count"))
        return per_sub.groupBy(unsalted_key(salted_col).alias(key)).agg(
            F.sum("_sub_count").cast("bigint").alias(count_name)
        )
    per_sub = window_counts(salted, size=size, key=salted_col, ts=ts, count_name="_sub_count")
    return per_sub.groupBy("window_start", "window_end", unsalted_key(salted_col).alias(key)).agg(
        F.sum("_sub_count").cast("bigint").alias(count_name)
    )


def split_salted_text(values: DataFrame, column: str = "text", key: str = "ad_id") -> DataFrame:
    """Split ``<ad>`` / ``<ad>:<salt>`` text into the ad and the salt (null
    when there is no colon). No trimming or case folding."""
    text = F.col(column)
    has_salt = F.instr(text, ":") > 0
    return values.withColumn(key, unsalted_key(text)).withColumn(
        "salt", F.when(has_salt, F.get(F.split(text, ":", 2), 1))
    )


def salted_totals(values: DataFrame, column: str = "text", key: str = "ad_id") -> DataFrame:
    """Messages per ad after removing salt, with the distinct salts seen."""
    split = split_salted_text(values, column, key)
    return split.groupBy(key).agg(
        F.count(F.lit(1)).alias("click_count"),
        F.count_distinct("salt").cast("int").alias("salt_count"),
    )
