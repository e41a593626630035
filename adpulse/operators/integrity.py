"""Click integrity: signed impressions, impression matching, deduplication
and the counts that survive every check.

Rows whose join key is null never take part in a join or a keyed window;
they are routed around it and unioned back, so they cannot pile up in the
one shuffle partition that a null key hashes to.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adpulse.functions.hashing import content_id, hmac_sha256_hex
from adpulse.functions.time import interval_micros

MATCHED = "matched"
NO_IMPRESSION_ID = "no_impression_id"
NO_TIME = "no_time"
UNKNOWN_IMPRESSION = "unknown_impression"
BEFORE_IMPRESSION = "before_impression"
EXPIRED = "expired"


def assign_impression_ids(impressions: DataFrame, by: Sequence[str], name: str = "derived_id") -> DataFrame:
    """Add an id computed only from the ``by`` columns: equal rows get equal
    ids on every run, rows that differ anywhere get different ids. Times
    enter as epoch microseconds, so the session time zone plays no part."""
    types = dict(impressions.dtypes)
    cols = [F.unix_micros(F.col(c)).alias(c) if types[c] == "timestamp" else F.col(c) for c in by]
    return impressions.withColumn(name, content_id(*cols))


def sign(ids: Column | str, key: bytes | str) -> Column:
    """The genuine signature of an impression id."""
    return hmac_sha256_hex(ids, key)


def sign_impressions(impressions: DataFrame, key: bytes | str, id_col: str = "impression_id") -> DataFrame:
    """One row per distinct impression id with its keyed signature."""
    ids = impressions.select(id_col).where(F.col(id_col).isNotNull()).distinct()
    return ids.withColumn("signature", sign(id_col, key))


def signature_valid(key: bytes | str, id_col: str = "impression_id", sig_col: str = "signature") -> Column:
    """True only when both id and signature are present and the signature is
    the genuine one, exactly; null counts as invalid."""
    return F.coalesce(F.col(sig_col) == sign(id_col, key), F.lit(False))


def check_signatures(clicks: DataFrame, key: bytes | str) -> DataFrame:
    """Every click with whether its impression signature is the genuine one."""
    return clicks.select("click_id", "impression_id", "signature", signature_valid(key).alias("valid"))


def served_times(impressions: DataFrame, id_col: str = "impression_id", ts: str = "served_at") -> DataFrame:
    """One row per served impression id. Repeated impression rows are copies
    of one impression, so they collapse to a single served time."""
    return impressions.where(F.col(id_col).isNotNull()).groupBy(id_col).agg(F.min(ts).alias("served_at"))


def annotate_matches(
    clicks: DataFrame,
    impressions: DataFrame,
    ttl: str = "10 minutes",
    id_col: str = "impression_id",
    ts: str = "click_timestamp",
) -> DataFrame:
    """Add ``served_at`` and ``match_status`` to every click.

    A click matches when its impression was served at most ``ttl`` earlier
    (both ends included). Otherwise the status is the first reason that
    applies: no_impression_id, no_time, unknown_impression,
    before_impression, expired. Matched and unmatched rows split the input
    exactly."""
    ttl_us = interval_micros(ttl)
    columns = clicks.columns
    keyed = clicks.where(F.col(id_col).isNotNull() & F.col(ts).isNotNull())
    rest = clicks.where(F.col(id_col).isNull() | F.col(ts).isNull())
    served = served_times(impressions, id_col)
    joined = keyed.join(served, on=id_col, how="left")
    late_edge = F.timestamp_micros(F.unix_micros("served_at") + F.lit(ttl_us))
    status = (
        F.when(F.col("served_at").isNull(), F.lit(UNKNOWN_IMPRESSION))
        .when(F.col(ts) < F.col("served_at"), F.lit(BEFORE_IMPRESSION))
        .when(F.col(ts) > late_edge, F.lit(EXPIRED))
        .otherwise(F.lit(MATCHED))
    )
    matched = joined.select(*columns, "served_at", status.alias("match_status"))
    unmatched = rest.select(
        *columns,
        F.lit(None).cast("timestamp").alias("served_at"),
        F.when(F.col(id_col).isNull(), F.lit(NO_IMPRESSION_ID)).otherwise(F.lit(NO_TIME)).alias("match_status"),
    )
    return matched.unionByName(unmatched)


def match_impressions(clicks: DataFrame, impressions: DataFrame, ttl: str = "10 minutes",
                      keep: str = "matched") -> DataFrame:
    """The clicks whose impression was served at most ``ttl`` earlier
    (``keep="matched"``), or the others with their reason
    (``keep="unmatched"``). Together they are exactly the input."""
    annotated = annotate_matches(clicks, impressions, ttl)
    if keep == "matched":
        return annotated.where(F.col("match_status") == MATCHED).select(*clicks.columns)
    if keep == "unmatched":
        return annotated.where(F.col("match_status") != MATCHED).select(
            *clicks.columns, F.col("match_status").alias("reason"))
    raise ValueError("keep must be 'matched' or 'unmatched'")


def _earliest_first(ts: str, tie: str, rest: Sequence[str] = ()) -> list[Column]:
    """Earliest time, then smallest ``tie``, then the remaining columns, all
    with nulls last: a total order, so the kept row is the same on every run
    and on every recomputation of a lost task."""
    return [F.col(c).asc_nulls_last() for c in (ts, tie, *rest)]


def _others(df: DataFrame, *skip: str) -> list[str]:
    return [c for c in df.columns if c not in skip]


def dedupe_clicks(clicks: DataFrame, key: str = "impression_id", ts: str = "click_timestamp",
                  tie: str = "click_id") -> DataFrame:
    """Keep the earliest click per key (then the smallest ``tie``; nulls
    last). Rows with a null key all pass through.

    ``row_number() == 1`` lets Spark cut each key to one row inside every
    task before the shuffle, so repeats never cross the network."""
    w = Window.partitionBy(key).orderBy(*_earliest_first(ts, tie, _others(clicks, key, ts, tie)))
    keyed = clicks.where(F.col(key).isNotNull())
    kept = keyed.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")
    return kept.unionByName(clicks.where(F.col(key).isNull()))


def annotate_checks(
    clicks: DataFrame,
    impressions: DataFrame,
    key: bytes | str,
    ttl: str = "10 minutes",
    ts: str = "click_timestamp",
) -> DataFrame:
    """Add ``served_at``, ``match_status``, ``signed`` and ``matched`` to
    every click."""
    annotated = annotate_matches(clicks, impressions, ttl, ts=ts)
    return annotated.withColumn("signed", signature_valid(key)).withColumn(
        "matched", F.col("match_status") == F.lit(MATCHED)
    )


def trusted_clicks(clicks: DataFrame, impressions: DataFrame, key: bytes | str, ttl: str = "10 minutes") -> DataFrame:
    """The clicks kept as trustworthy: signed correctly, matched to a recent
    impression, and the earliest of the trusted clicks on each impression.

    Keeping one row per impression is a row-number-equals-one filter, which
    Spark trims inside every task before the shuffle; an impression id that
    is replayed millions of times still sends one row per task."""
    return keep_trusted(annotate_checks(clicks, impressions, key, ttl), clicks.columns)


def keep_trusted(checked: DataFrame, columns: Sequence[str]) -> DataFrame:
    """From clicks annotated by ``annotate_checks``, the trusted ones, one per
    impression; pass the same annotated frame that other aggregates use so
    Spark computes the impression join once for all of them."""
    trusted = checked.where(F.col("signed") & F.col("matched")).select(*columns)
    return dedupe_clicks(trusted)
