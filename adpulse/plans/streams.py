"""Streaming jobs over topics and the click log.

Each job has a path-based form (input, output and checkpoint chosen by the
caller, as a scheduler or the command line runs it) and a form that takes
the table folder and keeps its output and checkpoint in a fresh run folder
under the session's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.functions import messages as msg
from adpulse.functions.hashing import unsalted_key
from adpulse.operators import reach, skew
from adpulse.operators.counts import window_counts
from adpulse.operators.ranking import top_ads
from adpulse.plans.skew import MIN_SHARE, SUB_KEYS
from adpulse.sources import tables
from adpulse.sources.sinks import CompleteTable, KeyedUpdates, append_table, compact, run_to_end, run_together
from adpulse.sources.tables import CLICK_LOG
from adpulse.sources.files import read_stored, stream_path
from adpulse.sources.topics import Broker, publish_stream, stream_topic
from adpulse.sources.workspace import run_folder
from adpulse.streaming import jobs
from adpulse.streaming.matching import IntervalJoin

WINDOW_COLUMNS = ["window_start", "window_end", "ad_id", "click_count"]
TTL = "10 minutes"


def _broker(folder: str) -> Broker:
    return Broker(files=tables.table_path(folder, "topic_messages"))


# Click beacons: minute counts with a one-minute watermark, upserted.

def count_click_topic(spark: SparkSession, broker: Broker, output: str, checkpoint: str, size: str = "1 minute",
                      delay: str = "1 minute", trigger: dict | None = None,
                      starting_offsets: str = "earliest") -> KeyedUpdates:
    """Subscribe to the browser click topic, quarantine rejects, count valid
    clicks per ad and event-time window with a watermark, and upsert each
    micro-batch's changed totals into ``output/counts``."""
    decoded = msg.decode_click_beacons(stream_topic(spark, broker, "clicks", starting_offsets))
    rejects = jobs.start_quarantine(decoded, f"{output}/rejects", f"{checkpoint}/rejects", trigger)
    counts = jobs.watermarked_window_counts(msg.valid(decoded), size, delay, ts="ts")
    sink = KeyedUpdates(f"{output}/counts", jobs.WINDOW_KEYS)
    run_together([rejects, sink.start(counts, f"{checkpoint}/counts", "update", trigger)])
    return sink


def topic_click_minute_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Latest per-minute click totals from the browser click topic."""
    run = run_folder(spark, "topic_click_minute_counts")
    sink = count_click_topic(spark, _broker(folder), f"{run}/out", f"{run}/checkpoint")
    return sink.latest(spark, jobs.WINDOW_COUNT_SCHEMA).select(*WINDOW_COLUMNS)


def stream_top_ads_board(spark: SparkSession, folder: str, n: int = 2) -> DataFrame:
    """The top ``n`` ads (ties kept) of every minute window of the browser
    click topic. Spark refuses to rank a stream, so the stream keeps its
    upserted window totals and the board ranks the stored latest totals;
    rerun it after each micro-batch or on any schedule."""
    run = run_folder(spark, "stream_top_ads_board")
    sink = count_click_topic(spark, _broker(folder), f"{run}/out", f"{run}/checkpoint")
    latest = sink.latest(spark, jobs.WINDOW_COUNT_SCHEMA)
    return top_ads(latest, n).select(*WINDOW_COLUMNS, "rank")


def update_log_compaction(spark: SparkSession, folder: str) -> DataFrame:
    """Fold the per-batch folders of the click-topic count table into one
    table of the latest value per key."""
    run = run_folder(spark, "update_log_compaction")
    sink = count_click_topic(spark, _broker(folder), f"{run}/out", f"{run}/checkpoint")
    return compact(spark, sink.path, f"{run}/compacted", jobs.WINDOW_KEYS, jobs.WINDOW_COUNT_SCHEMA,
                   sink.checkpoint).select(*WINDOW_COLUMNS)


# Salted click keys: arrival counts per minute, complete output.

def count_salted_arrivals(spark: SparkSession, broker: Broker, output: str, checkpoint: str, size: str = "1 minute",
                          trigger: dict | None = None, clock: str | None = "timestamp",
                          starting_offsets: str = "earliest") -> CompleteTable:
    """Unsalt plain-text click keys and count arrivals per ad and window of
    arrival time, replacing the complete table after every micro-batch. The
    default trigger is a one-minute processing-time trigger.

    Arrival time is the message column ``clock`` (the broker's time by
    default); with ``clock=None`` it is the processing time of the batch.
    ``starting_offsets`` only matters on the first start; a restart goes on
    where the checkpoint ends. ``latest`` leaves out all that was in the topic
    at the first start; for message files that point is kept beside the checkpoint."""
    arrived = F.col(clock) if clock else F.current_timestamp()
    start = f"{checkpoint.rstrip('/')}-start"
    values = stream_topic(spark, broker, "clicks-salted", starting_offsets, position=start).select(
        unsalted_key(msg.payload_text()).alias("ad_id"), arrived.alias("arrived_at")
    )
    counts = window_counts(values, size=size, ts="arrived_at")
    sink = CompleteTable(output)
    run_to_end(sink.start(counts, checkpoint, trigger or {"processingTime": "1 minute"}))
    return sink


def salted_topic_arrival_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Arrivals per ad and minute from the salted topic, drained once."""
    run = run_folder(spark, "salted_topic_arrival_counts")
    sink = count_salted_arrivals(spark, _broker(folder), f"{run}/out", f"{run}/checkpoint", trigger={"availableNow": True})
    return sink.read(spark, jobs.WINDOW_COUNT_SCHEMA).select(*WINDOW_COLUMNS)


# Impression sketches.

def ingest_sketches(spark: SparkSession, broker: Broker, output: str, checkpoint: str,
                    trigger: dict | None = None, starting_offsets: str = "earliest") -> jobs.SketchLog:
    """Consume the impression topic into the minute sketch table at
    ``output/sketches``, quarantining rejects at ``output/rejects``."""
    stream = stream_topic(spark, broker, "impressions", starting_offsets)
    return jobs.ingest_impression_sketches(spark, stream, f"{output}/sketches", f"{output}/rejects", checkpoint, trigger)


def impression_sketch_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """The stored minute sketches after draining the impression topic."""
    run = run_folder(spark, "impression_sketch_ingest")
    log = ingest_sketches(spark, _broker(folder), f"{run}/out", f"{run}/checkpoint")
    return log.merged(spark).select("ad_id", "bucket_start", "sketch", "users_estimate")


def sketch_range_reach_lookup(spark: SparkSession, folder: str, ad_id: str = "ad000007",
                              start: str = "2026-03-09T14:00:00Z", end: str = "2026-03-15T14:10:00Z") -> DataFrame:
    """Reach of one ad over a range, answered from stored sketches only."""
    run = run_folder(spark, "sketch_range_reach_lookup")
    log = ingest_sketches(spark, _broker(folder), f"{run}/out", f"{run}/checkpoint")
    return reach.range_reach(log.stored(spark), start, end, ad_id=ad_id)


# Live click counter.

def count_live_clicks(spark: SparkSession, broker: Broker, output: str, checkpoint: str,
                      trigger: dict | None = None, starting_offsets: str = "earliest",
                      compact_every: int | None = None) -> KeyedUpdates:
    """Running click total per ad from the live click topic, with the time of
    the latest message counted, upserted per micro-batch and compacted after every ``compact_every`` of them;
    unreadable messages are quarantined."""
    decoded = msg.decode_live_clicks(stream_topic(spark, broker, "ad-clicks", starting_offsets))
    rejects = jobs.start_quarantine(decoded, f"{output}/rejects", f"{checkpoint}/rejects", trigger)
    totals = msg.valid(decoded).groupBy("ad_id").agg(
        F.count(F.lit(1)).alias("click_count"), F.max("timestamp").alias("last_update")
    )
    sink = KeyedUpdates(f"{output}/totals", ["ad_id"], compact_every=compact_every)
    run_together([rejects, sink.start(totals, f"{checkpoint}/totals", "update", trigger)])
    return sink


def live_totals(spark: SparkSession, output: str, checkpoint: str) -> DataFrame:
    """What ``count_live_clicks`` has stored: per ad its click total and latest message."""
    return KeyedUpdates(f"{output}/totals", ["ad_id"], f"{checkpoint}/totals").latest(spark, jobs.LIVE_TOTALS)


def live_click_counter_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Latest running total per ad after draining the live click topic."""
    run = run_folder(spark, "live_click_counter")
    sink = count_live_clicks(spark, _broker(folder), f"{run}/out", f"{run}/checkpoint")
    return sink.latest(spark, jobs.AD_COUNT_SCHEMA)


# The click log read as a stream.

def click_log_stream_window_counts(spark: SparkSession, folder: str, size: str = "1 minute",
                                   delay: str = "1 minute") -> DataFrame:
    """Minute counts of the click log streamed with a one-minute watermark."""
    run = run_folder(spark, "click_log_stream_counts")
    counts = jobs.watermarked_window_counts(tables.stream_table(spark, folder, "click_log"), size, delay)
    sink = jobs.upsert_window_counts(counts, f"{run}/counts", f"{run}/checkpoint")
    return sink.latest(spark, jobs.WINDOW_COUNT_SCHEMA).select(*WINDOW_COLUMNS)


def stream_click_dedupe(spark: SparkSession, folder: str, ttl: str = TTL) -> DataFrame:
    """Repeated clicks on one impression dropped with state bounded by ``ttl``."""
    run = run_folder(spark, "stream_click_dedupe")
    stream = tables.stream_table(spark, folder, "click_log").select(
        "click_id", "impression_id", "ad_id", "click_timestamp"
    )
    run_to_end(append_table(jobs.dedupe_stream(stream, ttl), f"{run}/out", f"{run}/checkpoint"))
    return spark.read.schema(stream.schema).parquet(f"{run}/out")


def stream_valid_click_counts(spark: SparkSession, folder: str, size: str = "1 hour", delay: str = "1 hour") -> DataFrame:
    """Hourly counts per ad where repeated clicks on one impression count
    once per window: deduplicated within the watermark, then counted."""
    run = run_folder(spark, "stream_valid_click_counts")
    stream = tables.stream_table(spark, folder, "click_log").where(
        F.col("ad_id").isNotNull() & F.col("click_timestamp").isNotNull()
    )
    stream = stream.withColumn("_window", F.window("click_timestamp", size).start)
    once = jobs.dedupe_stream(stream, delay, extra_keys=("ad_id", "_window"), by_arrival=False).drop("_window")
    counts = window_counts(once, size=size)
    sink = jobs.upsert_window_counts(counts, f"{run}/counts", f"{run}/checkpoint")
    return sink.latest(spark, jobs.WINDOW_COUNT_SCHEMA).select(*WINDOW_COLUMNS)


def stream_impression_click_match(spark: SparkSession, folder: str, ttl: str = TTL, delay: str = "1 hour") -> DataFrame:
    """Clicks joined to their impression served at most ``ttl`` earlier."""
    run = run_folder(spark, "stream_impression_click_match")
    join = IntervalJoin(spark, f"{run}/out", f"{run}/checkpoint", ttl, delay)
    run_to_end(join.start(tables.stream_table(spark, folder, "click_log"), tables.stream_table(spark, folder, "impression_log")))
    return join.matches()


SALTED_TOPIC = "clicks-keyed"
SALTED_PAYLOAD = "click_id BIGINT, ad_id STRING"


def publish_salted_clicks(spark: SparkSession, clicks_stream: DataFrame, hot: DataFrame, broker: Broker,
                          checkpoint: str, n: int = SUB_KEYS, trigger: dict | None = None) -> None:
    """Salt the hot ads of a click stream and publish every click keyed by
    its partition key, so one hot ad spreads over up to ``n`` topic
    partitions while other ads keep one key each. ``hot`` is a static list
    (at most ``1 / min_share`` ads), joined to the stream as a broadcast."""
    salted = skew.salt_hot_keys(clicks_stream.where(F.col("ad_id").isNotNull()), hot, n=n)
    messages = salted.select(
        F.encode("partition_key", "UTF-8").alias("key"),
        msg.encode_json({"click_id": "click_id", "ad_id": "ad_id"}).alias("value"),
        F.lit(SALTED_TOPIC).alias("topic"),
    )
    run_to_end(publish_stream(messages, broker, checkpoint, trigger))


def stream_hot_ad_salting(spark: SparkSession, folder: str, min_share: float = MIN_SHARE, n: int = SUB_KEYS) -> DataFrame:
    """Streamed clicks of hot ads salted over ``n`` sub-keys by a static
    hot-ad list and published keyed by the salted key; returns the
    published rows read back."""
    run = run_folder(spark, "stream_hot_ad_salting")
    hot = skew.hot_keys(tables.clicks(spark, folder), min_share)
    broker = Broker(files=f"{run}/messages")
    publish_salted_clicks(spark, tables.stream_table(spark, folder, "click_log"), hot, broker, f"{run}/checkpoint", n)
    published = read_stored(spark, broker.files, tables.TOPIC_MESSAGES)
    payload = F.from_json(msg.payload_text(), SALTED_PAYLOAD)
    return published.select(
        payload["click_id"].alias("click_id"), payload["ad_id"].alias("ad_id"),
        F.col("key").cast("string").alias("partition_key"),
    )


# Ordered day files: late data and scheduled incremental runs.

def count_late_clicks(spark: SparkSession, day_files: str, output: str, checkpoint: str, size: str = "1 hour",
                      delay: str = "1 hour") -> KeyedUpdates:
    """Stream a folder of click files, one file per micro-batch in arrival
    order, counting per window with a watermark: late rows revise open
    windows and are dropped from closed ones."""
    stream = spark.readStream.schema(CLICK_LOG).option("maxFilesPerTrigger", 1).parquet(stream_path(day_files))
    counts = jobs.watermarked_window_counts(stream, size, delay)
    return jobs.upsert_window_counts(counts, output, checkpoint)


def late_counts_table(spark: SparkSession, sink: KeyedUpdates) -> DataFrame:
    """The final upserted window counts of the late-data stream."""
    return sink.latest(spark, jobs.WINDOW_COUNT_SCHEMA).select(*WINDOW_COLUMNS)


def resume_hourly_counts(spark: SparkSession, input_folder: str, output: str, size: str = "1 hour") -> DataFrame:
    """Process click files added to ``input_folder`` since the last run into
    hourly totals, then stop. The checkpoint lives beside the output, so
    output and checkpoint are created and discarded together; a replayed
    batch overwrites its own folder, never adds."""
    stream = spark.readStream.schema(CLICK_LOG).parquet(stream_path(input_folder))
    counts = jobs.watermarked_window_counts(stream, size, delay=None)
    sink = jobs.upsert_window_counts(counts, f"{output}/counts", f"{output}/_checkpoint")
    return sink.latest(spark, jobs.WINDOW_COUNT_SCHEMA).select(*WINDOW_COLUMNS)


def late_drop_audit(raw_clicks: DataFrame, streamed_counts: DataFrame, size: str = "1 hour") -> DataFrame:
    """Per window and ad, raw clicks the watermarked stream did not count."""
    raw = window_counts(raw_clicks, size=size).withColumnRenamed("click_count", "raw_count")
    streamed = streamed_counts.select("window_start", "ad_id", F.col("click_count").alias("streamed_count"))
    joined = raw.join(streamed, on=["window_start", "ad_id"], how="left")
    streamed_n = F.coalesce("streamed_count", F.lit(0)).cast("bigint")
    out = joined.select("window_start", "window_end", "ad_id", "raw_count", streamed_n.alias("streamed_count"),
                        (F.col("raw_count") - streamed_n).alias("dropped"))
    return out.where(F.col("dropped") > 0)


_RFC3339 = "'^[0-9]{4}-[0-9]{2}-[0-9]{2}[Tt][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,9})?([Zz]|[+-][0-9]{2}:[0-9]{2})$'"

TOPIC_CLICK_MINUTE_COUNTS_SQL = """
WITH m AS (
  SELECT decode(value) AS v FROM topic_messages WHERE topic = 'clicks'
), p AS (
  SELECT CASE WHEN json_valid(v) THEN json_extract_string(v, '$.adsId') END AS ad_id,
         CASE WHEN json_valid(v) THEN json_extract_string(v, '$.createdAt') END AS created
  FROM m WHERE CASE WHEN json_valid(v) THEN json_type(v) = 'OBJECT' ELSE false END
), c AS (
  SELECT ad_id, timezone('UTC', TRY_CAST(created AS TIMESTAMPTZ)) AS ts FROM p
  WHERE ad_id IS NOT NULL AND regexp_matches(created, """ + _RFC3339 + """)
)
SELECT time_bucket(INTERVAL 1 MINUTE, ts, TIMESTAMP '1970-01-01') AS window_start,
       time_bucket(INTERVAL 1 MINUTE, ts, TIMESTAMP '1970-01-01') + INTERVAL 1 MINUTE AS window_end,
       ad_id, COUNT(*) AS click_count
FROM c WHERE ts IS NOT NULL GROUP BY 1, 2, 3
"""

UPDATE_LOG_COMPACTION_SQL = TOPIC_CLICK_MINUTE_COUNTS_SQL

STREAM_TOP_ADS_BOARD_SQL = """
SELECT * FROM (
  SELECT *, CAST(DENSE_RANK() OVER (PARTITION BY window_start ORDER BY click_count DESC) AS INTEGER) AS rank
  FROM (""" + TOPIC_CLICK_MINUTE_COUNTS_SQL + """)
) WHERE rank <= 2
"""

SALTED_TOPIC_ARRIVAL_COUNTS_SQL = """
SELECT time_bucket(INTERVAL 1 MINUTE, timezone('UTC', timestamp), TIMESTAMP '1970-01-01') AS window_start,
       time_bucket(INTERVAL 1 MINUTE, timezone('UTC', timestamp), TIMESTAMP '1970-01-01') + INTERVAL 1 MINUTE AS window_end,
       split_part(decode(value), ':', 1) AS ad_id, COUNT(*) AS click_count
FROM topic_messages WHERE topic = 'clicks-salted' GROUP BY 1, 2, 3
"""

LIVE_CLICK_COUNTER_STREAM_SQL = """
WITH m AS (SELECT decode(value) AS v FROM topic_messages WHERE topic = 'ad-clicks')
SELECT ad_id, COUNT(*) AS click_count FROM (
  SELECT CASE WHEN json_valid(v) AND json_type(CASE WHEN json_valid(v) THEN v END) = 'OBJECT'
              THEN json_extract_string(CASE WHEN json_valid(v) THEN v END, '$.ad_id') END AS ad_id
  FROM m
) WHERE ad_id IS NOT NULL
GROUP BY 1
"""

CLICK_LOG_STREAM_WINDOW_COUNTS_SQL = """
WITH c AS (
  SELECT ad_id, timezone('UTC', click_timestamp) AS ts
  FROM click_log WHERE ad_id IS NOT NULL AND click_timestamp IS NOT NULL
)
SELECT time_bucket(INTERVAL 1 MINUTE, ts, TIMESTAMP '1970-01-01') AS window_start,
       time_bucket(INTERVAL 1 MINUTE, ts, TIMESTAMP '1970-01-01') + INTERVAL 1 MINUTE AS window_end,
       ad_id, COUNT(*) AS click_count
FROM c GROUP BY 1, 2, 3
"""

STREAM_VALID_CLICK_COUNTS_SQL = """
WITH c AS (
  SELECT ad_id, impression_id, date_trunc('hour', timezone('UTC', click_timestamp)) AS window_start
  FROM click_log WHERE ad_id IS NOT NULL AND click_timestamp IS NOT NULL
)
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, ad_id,
       COUNT(DISTINCT impression_id) + COUNT(*) FILTER (WHERE impression_id IS NULL) AS click_count
FROM c GROUP BY 1, 2, 3
"""

STREAM_IMPRESSION_CLICK_MATCH_SQL = """
WITH served AS (SELECT impression_id, MIN(served_at) AS served_at FROM impression_log GROUP BY 1)
SELECT c.click_id, c.impression_id, c.ad_id, timezone('UTC', s.served_at) AS served_at,
       timezone('UTC', c.click_timestamp) AS click_timestamp
FROM click_log c JOIN served s ON c.impression_id = s.impression_id
WHERE c.click_timestamp >= s.served_at AND c.click_timestamp <= s.served_at + INTERVAL 10 MINUTE
"""

STREAM_HOT_AD_SALTING_KEYS_SQL = """
SELECT click_id, ad_id FROM click_log WHERE ad_id IS NOT NULL
"""
