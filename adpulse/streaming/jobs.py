"""Streaming building blocks.

Every job reads a stream, applies the batch operators, and writes through a
sink from ``adpulse.sources.sinks`` with a checkpoint, so a restart neither
loses nor repeats input. Triggers default to ``availableNow`` (process what
has arrived, then stop) for scheduled runs; pass ``{"processingTime": ...}``
to run continuously.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from adpulse.functions import messages as msg
from adpulse.operators import reach
from adpulse.operators.counts import window_counts
from adpulse.sources.files import read_stored
from adpulse.sources.sinks import BATCH_COLUMN, KeyedUpdates, run_to_end, start_stream

WINDOW_KEYS = ["window_start", "ad_id"]
WINDOW_COUNT_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampType()),
    T.StructField("window_end", T.TimestampType()),
    T.StructField("ad_id", T.StringType()),
    T.StructField("click_count", T.LongType()),
])
AD_COUNT_SCHEMA = T.StructType([
    T.StructField("ad_id", T.StringType()),
    T.StructField("click_count", T.LongType()),
])
LIVE_TOTALS = T.StructType([*AD_COUNT_SCHEMA.fields, T.StructField("last_update", T.TimestampType())])
REJECT_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("raw", T.StringType()),
    T.StructField("reason", T.StringType()),
])


def quarantined(spark: SparkSession, path: str) -> DataFrame:
    """The rejected messages a stream set aside at ``path``, with reasons."""
    return read_stored(spark, path, REJECT_SCHEMA)


def watermarked_window_counts(stream: DataFrame, size: str, delay: str | None, ts: str = "click_timestamp",
                              key: str = "ad_id") -> DataFrame:
    """Event-time counts per key and window. With a ``delay`` the state of a
    window is dropped once the watermark passes its end, and rows for such a
    closed window are dropped; without one every late row still counts."""
    source = stream.withWatermark(ts, delay) if delay else stream
    return window_counts(source, size=size, key=key, ts=ts)


def upsert_window_counts(stream_counts: DataFrame, output: str, checkpoint: str, trigger: dict | None = None,
                         name: str | None = None) -> KeyedUpdates:
    """Run an update-mode count into a keyed table; returns the sink."""
    sink = KeyedUpdates(output, WINDOW_KEYS)
    run_to_end(sink.start(stream_counts, checkpoint, "update", trigger, name))
    return sink


def start_quarantine(decoded: DataFrame, output: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Start appending rejected messages, with their reason, to a quarantine
    table; the caller supervises the returned stream."""
    rejected = msg.rejects(decoded).select(
        "topic", "partition", "offset", "raw", F.col("reject_reason").alias("reason")
    )
    writer = (
        rejected.writeStream.outputMode("append").format("parquet")
        .option("path", output).option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
    )
    return start_stream(writer, decoded.sparkSession)


class SketchLog:
    """A sketch table kept as one folder of minute sketches per micro-batch.

    A batch's folder is overwritten if the batch is replayed. Readers merge
    all folders per key with ``hll_union_agg``; because a union is
    idempotent and order-free, late rows simply merge into their bucket, and
    replays or redeliveries change nothing. Folders are partitioned by UTC
    day, so a range lookup reads only its days."""

    KEYS = ["ad_id", "bucket_start"]

    def __init__(self, path: str):
        self.path = path.rstrip("/")

    def write_sketches(self, sketches: DataFrame, batch_id: int) -> None:
        out = sketches.select(*self.KEYS, "sketch").withColumn(reach.DAY_PARTITION, reach.utc_date("bucket_start"))
        out.write.mode("overwrite").partitionBy(reach.DAY_PARTITION).parquet(f"{self.path}/batch_id={batch_id}")

    STORED = T.StructType([
        T.StructField("ad_id", T.StringType()),
        T.StructField("bucket_start", T.TimestampType()),
        T.StructField("sketch", T.BinaryType()),
        T.StructField(BATCH_COLUMN, T.LongType()),
        T.StructField(reach.DAY_PARTITION, T.DateType()),
    ])

    def stored(self, spark: SparkSession) -> DataFrame:
        """Every stored sketch, from every batch folder."""
        return read_stored(spark, self.path, self.STORED)

    def merged(self, spark: SparkSession) -> DataFrame:
        """One row per ad and minute: every stored sketch of the key merged."""
        return reach.merge_by_key(self.stored(spark), self.KEYS)

    def compact(self, spark: SparkSession, target: str) -> DataFrame:
        """Write the merged table, partitioned by day, to ``target`` (a new
        folder) so readers merge one row per key instead of one per batch.
        The batch folders stay readable until readers switch over."""
        merged = self.merged(spark).withColumn(reach.DAY_PARTITION, reach.utc_date("bucket_start"))
        merged.write.mode("overwrite").partitionBy(reach.DAY_PARTITION).parquet(target)
        return read_stored(spark, target, reach.SKETCH_TABLE)


def ingest_impression_sketches(
    spark: SparkSession,
    impressions_stream: DataFrame,
    sketch_path: str,
    quarantine_path: str,
    checkpoint: str,
    trigger: dict | None = None,
) -> SketchLog:
    """Decode impression messages, quarantine rejects and merge one sketch
    per ad and minute into the sketch log, micro-batch by micro-batch.

    No streaming state is kept: each batch's sketches are written under its
    batch id and merged at read time, so any lateness is accepted."""
    log = SketchLog(sketch_path)

    def process(batch: DataFrame, batch_id: int) -> None:
        decoded = msg.decode_impressions(batch).persist()
        try:
            rejected = msg.rejects(decoded).select(
                "topic", "partition", "offset", "raw", F.col("reject_reason").alias("reason")
            )
            rejected.write.mode("overwrite").parquet(f"{quarantine_path}/{BATCH_COLUMN}={batch_id}")
            log.write_sketches(reach.build_sketches(msg.valid(decoded), ts="ts"), batch_id)
        finally:
            decoded.unpersist()

    writer = (
        impressions_stream.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(process).trigger(**(trigger or {"availableNow": True}))
    )
    query = start_stream(writer, spark)
    run_to_end(query)
    return log


def dedupe_stream(stream: DataFrame, ttl: str, key: str = "impression_id", ts: str = "click_timestamp",
                  extra_keys: tuple[str, ...] = (), by_arrival: bool = True) -> DataFrame:
    """Drop repeats of ``key`` (plus ``extra_keys``) that come within ``ttl``;
    the first row to arrive survives. Rows with a null key or time are routed
    around the deduplication untouched.

    A key is forgotten ``ttl`` after it arrived, so state stays bounded and no
    first row is ever too late, whatever its event time. With ``by_arrival``
    off, ``ts`` is the clock: rows behind its watermark are dropped, as suits a
    windowed count that drops them anyway."""
    keyed = stream.where(F.col(key).isNotNull() & F.col(ts).isNotNull())
    loose = stream.where(F.col(key).isNull() | F.col(ts).isNull())
    clock = "_arrived" if by_arrival else ts
    timed = keyed.withColumn(clock, F.current_timestamp()) if by_arrival else keyed
    kept = timed.withWatermark(clock, ttl).dropDuplicatesWithinWatermark([key, *extra_keys])
    return kept.select(*stream.columns).unionByName(loose)
