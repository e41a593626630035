"""Signing, impression matching, deduplication, trusted counts and the
integrity summary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.functions.time import utc_day
from adpulse.operators import frequency, integrity
from adpulse.operators.counts import window_counts
from adpulse.sources import tables
from adpulse.sources.files import write_snapshot
from adpulse.sources.tables import CLICK_COLUMNS
from adpulse.sources.workspace import run_folder, shared_root

# Key under which the impression server signs impression ids (UTF-8 bytes).
SIGNING_KEY = "impression-signing-key-2026"
TTL = "10 minutes"
IMPRESSION_BY = ["ad_id", "user_id", "served_at", "placement", "device", "page_url"]


def impression_id_assignment(spark: SparkSession, folder: str) -> DataFrame:
    """Each impression with an id derived from its own content."""
    imp = tables.impressions(spark, folder)
    return integrity.assign_impression_ids(imp, IMPRESSION_BY).select("impression_id", "derived_id")


def impression_signing(spark: SparkSession, folder: str, key: str = SIGNING_KEY) -> DataFrame:
    """Each distinct served impression id with its keyed signature."""
    return integrity.sign_impressions(tables.impressions(spark, folder), key)


def click_signature_check(spark: SparkSession, folder: str, key: str = SIGNING_KEY) -> DataFrame:
    """Every click with whether its impression signature is genuine."""
    return integrity.check_signatures(tables.clicks(spark, folder), key)


def click_impression_match(spark: SparkSession, folder: str, ttl: str = TTL) -> DataFrame:
    """Clicks whose impression was served at most ``ttl`` earlier."""
    return integrity.match_impressions(tables.clicks(spark, folder), tables.impressions(spark, folder), ttl, "matched")


def unmatched_click_report(spark: SparkSession, folder: str, ttl: str = TTL) -> DataFrame:
    """Clicks that fail the impression check, each with its reason."""
    unmatched = integrity.match_impressions(tables.clicks(spark, folder), tables.impressions(spark, folder), ttl,
                                            "unmatched")
    return unmatched.select("click_id", "impression_id", "click_timestamp", "reason")


def click_dedupe(spark: SparkSession, folder: str) -> DataFrame:
    """The earliest click per impression; clicks without one pass through."""
    return integrity.dedupe_clicks(tables.clicks(spark, folder)).select(*CLICK_COLUMNS)


def trusted_click_counts(spark: SparkSession, folder: str, key: str = SIGNING_KEY, ttl: str = TTL,
                         output: str | None = None) -> DataFrame:
    """Hourly counts per ad of signed, matched, once-per-impression clicks,
    stored as a table."""
    kept = integrity.trusted_clicks(tables.clicks(spark, folder), tables.impressions(spark, folder), key, ttl)
    counts = window_counts(kept, size="1 hour")
    target = output or run_folder(spark, "trusted_click_counts")
    write_snapshot(counts, target)
    return spark.read.parquet(target).select("window_start", "window_end", "ad_id", "click_count")


def click_integrity_summary(spark: SparkSession, folder: str, key: str = SIGNING_KEY, ttl: str = TTL) -> DataFrame:
    """Per UTC day and ad: logged, distinct, signed, matched and trusted clicks.

    The per-row checks are summed in one aggregation; the trusted clicks are
    chosen separately (one per impression) and counted per day and ad, then
    joined on, so no impression's clicks are ever gathered into one task.
    Both branches start from one checkpointed annotated frame, so the join
    with the impression log is computed once."""
    clicks = tables.clicks(spark, folder)
    impressions = tables.impressions(spark, folder)
    present = F.col("ad_id").isNotNull() & F.col("click_timestamp").isNotNull()
    day = utc_day("click_timestamp").alias("day_start")
    # Both branches read the annotated clicks; checkpointing them into the
    # shared checkpoint folder computes the impression join once and cuts the
    # lineage, so a lost executor does not send the job back to the logs.
    shared_root(spark)
    annotated = integrity.annotate_checks(clicks, impressions, key, ttl).checkpoint()
    checked = annotated.where(present)
    base = checked.groupBy(day, "ad_id").agg(
        F.count(F.lit(1)).alias("logged_rows"),
        F.count_distinct(F.struct(*CLICK_COLUMNS)).alias("distinct_rows"),
        F.count_if(F.col("signed")).alias("signed"),
        F.count_if(F.col("matched")).alias("matched"),
    )
    kept = integrity.keep_trusted(annotated, CLICK_COLUMNS).where(present)
    trusted = kept.groupBy(day, "ad_id").agg(F.count(F.lit(1)).alias("trusted"))
    return base.join(trusted, on=["day_start", "ad_id"], how="left").select(
        "day_start", "ad_id", "logged_rows", "distinct_rows", "signed", "matched",
        F.coalesce("trusted", F.lit(0)).cast("bigint").alias("trusted"),
    )


def seen_impression_filter(spark: SparkSession, folder: str, fp_rate: float = 0.01) -> DataFrame:
    """Clicks flagged by a Bloom filter of all served impression ids.

    The filter is sized before it is built from the number of impression
    rows, an upper bound on the distinct ids that Parquet answers from its
    footers, so its size is known up front and never too small."""
    served = tables.impressions(spark, folder).select("impression_id")
    shape = frequency.BloomShape.for_items(served.count(), fp_rate)
    bloom = frequency.build_bloom_filter(served, "impression_id", shape)
    clicks = tables.clicks(spark, folder).select("click_id", "impression_id")
    return frequency.might_contain(clicks, "impression_id", bloom, shape, name="maybe_served")


_SERVED_CTE = """
served AS (SELECT impression_id, MIN(served_at) AS served_at FROM impression_log GROUP BY 1)"""

CLICK_IMPRESSION_MATCH_SQL = "WITH " + _SERVED_CTE + """
SELECT c.click_id, c.ad_id, c.user_id, timezone('UTC', c.click_timestamp) AS click_timestamp,
       timezone('UTC', c.received_at) AS received_at, c.ip, c.country, c.impression_id, c.signature, c.user_agent
FROM click_log c JOIN served s ON c.impression_id = s.impression_id
WHERE c.click_timestamp >= s.served_at AND c.click_timestamp <= s.served_at + INTERVAL 10 MINUTE
"""

UNMATCHED_CLICK_REPORT_SQL = "WITH " + _SERVED_CTE + """
SELECT c.click_id, c.impression_id, timezone('UTC', c.click_timestamp) AS click_timestamp,
  CASE WHEN c.impression_id IS NULL THEN 'no_impression_id'
       WHEN c.click_timestamp IS NULL THEN 'no_time'
       WHEN s.served_at IS NULL THEN 'unknown_impression'
       WHEN c.click_timestamp < s.served_at THEN 'before_impression'
       ELSE 'expired' END AS reason
FROM click_log c LEFT JOIN served s ON c.impression_id = s.impression_id
WHERE NOT (s.served_at IS NOT NULL AND c.click_timestamp IS NOT NULL
           AND c.click_timestamp >= s.served_at AND c.click_timestamp <= s.served_at + INTERVAL 10 MINUTE)
   OR s.served_at IS NULL OR c.click_timestamp IS NULL
"""

CLICK_DEDUPE_SQL = """
SELECT click_id, ad_id, user_id, timezone('UTC', click_timestamp) AS click_timestamp,
       timezone('UTC', received_at) AS received_at, ip, country, impression_id, signature, user_agent
FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY impression_id
                               ORDER BY click_timestamp ASC NULLS LAST, click_id ASC NULLS LAST, ad_id ASC NULLS LAST,
                                        user_id ASC NULLS LAST, received_at ASC NULLS LAST, ip ASC NULLS LAST,
                                        country ASC NULLS LAST, signature ASC NULLS LAST,
                                        user_agent ASC NULLS LAST) AS rn
  FROM click_log WHERE impression_id IS NOT NULL
) WHERE rn = 1
UNION ALL
SELECT click_id, ad_id, user_id, timezone('UTC', click_timestamp), timezone('UTC', received_at), ip, country,
       impression_id, signature, user_agent
FROM click_log WHERE impression_id IS NULL
"""


def hmac_sql(text_expr: str, key: str = SIGNING_KEY) -> str:
    """HMAC-SHA256 of a text expression, written in SQL with the key's inner
    and outer pads as hex literals."""
    raw = key.encode("utf-8").ljust(64, b"\0")
    inner = bytes(b ^ 0x36 for b in raw).hex()
    outer = bytes(b ^ 0x5C for b in raw).hex()
    return f"sha256(unhex('{outer}') || unhex(sha256(unhex('{inner}') || encode({text_expr}))))"


IMPRESSION_SIGNING_SQL = f"""
SELECT DISTINCT impression_id, {hmac_sql("impression_id")} AS signature
FROM impression_log WHERE impression_id IS NOT NULL
"""

CLICK_SIGNATURE_CHECK_SQL = f"""
SELECT click_id, impression_id, signature, COALESCE(signature = {hmac_sql("impression_id")}, false) AS valid
FROM click_log
"""

TRUST_CTE = "WITH " + _SERVED_CTE.strip() + f""",
checked AS (
  SELECT c.*, COALESCE(c.signature = {hmac_sql("c.impression_id")}, false) AS signed,
         COALESCE(c.click_timestamp >= s.served_at AND c.click_timestamp <= s.served_at + INTERVAL 10 MINUTE, false)
           AS matched
  FROM click_log c LEFT JOIN served s ON c.impression_id = s.impression_id
), kept AS (
  SELECT * FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY impression_id
                                 ORDER BY click_timestamp ASC NULLS LAST, click_id ASC NULLS LAST, ad_id ASC NULLS LAST,
                                          user_id ASC NULLS LAST, received_at ASC NULLS LAST, ip ASC NULLS LAST,
                                          country ASC NULLS LAST, signature ASC NULLS LAST,
                                          user_agent ASC NULLS LAST) AS rn
    FROM checked WHERE signed AND matched
  ) WHERE rn = 1
)"""

TRUSTED_CLICK_COUNTS_SQL = TRUST_CTE + """
SELECT date_trunc('hour', timezone('UTC', click_timestamp)) AS window_start,
       date_trunc('hour', timezone('UTC', click_timestamp)) + INTERVAL 1 HOUR AS window_end,
       ad_id, COUNT(*) AS click_count
FROM kept WHERE ad_id IS NOT NULL GROUP BY 1, 2, 3
"""

CLICK_INTEGRITY_SUMMARY_SQL = TRUST_CTE + """,
base AS (
  SELECT date_trunc('day', timezone('UTC', click_timestamp)) AS day_start, ad_id,
         COUNT(*) AS logged_rows, COUNT(*) FILTER (WHERE signed) AS signed, COUNT(*) FILTER (WHERE matched) AS matched
  FROM checked WHERE ad_id IS NOT NULL AND click_timestamp IS NOT NULL GROUP BY 1, 2
), dist AS (
  SELECT date_trunc('day', timezone('UTC', click_timestamp)) AS day_start, ad_id, COUNT(*) AS distinct_rows
  FROM (SELECT DISTINCT * FROM click_log WHERE ad_id IS NOT NULL AND click_timestamp IS NOT NULL) GROUP BY 1, 2
), trusted AS (
  SELECT date_trunc('day', timezone('UTC', click_timestamp)) AS day_start, ad_id, COUNT(*) AS trusted
  FROM kept WHERE ad_id IS NOT NULL GROUP BY 1, 2
)
SELECT b.day_start, b.ad_id, b.logged_rows, d.distinct_rows, b.signed, b.matched, COALESCE(t.trusted, 0) AS trusted
FROM base b JOIN dist d ON b.day_start = d.day_start AND b.ad_id = d.ad_id
LEFT JOIN trusted t ON b.day_start = t.day_start AND b.ad_id = t.ad_id
"""
