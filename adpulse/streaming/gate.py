"""Deciding on live clicks while they stream: admit, or set aside with a reason.

A click is admitted if its signature is genuine, its impression was served at
most ``ttl`` earlier, and no other click on that impression was admitted.
Clicks and impressions may come in any order and up to ``lateness`` late.

What was served and what was decided is kept in tables, one folder per
micro-batch, split by UTC day. A micro-batch reads only the days its clicks
fall on, and no click older than ``lateness`` waits for an impression, so the
work of a batch is bounded however long the stream runs. A batch that is
replayed after a failure overwrites its own folders and reads only earlier ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from adpulse.functions.time import interval_micros
from adpulse.operators.integrity import signature_valid
from adpulse.operators.reach import utc_date
from adpulse.sources.files import read_stored
from adpulse.sources.markers import last_committed_batch
from adpulse.sources.sinks import BATCH_COLUMN, start_stream
from adpulse.sources.tables import CLICK_LOG

ADMITTED, WAITING = "admitted", "waiting"
BAD_SIGNATURE, UNMATCHED, REPEAT = "bad_signature", "unmatched", "repeat"
_DAY = "day"
_SERVED = T.StructType([
    T.StructField("impression_id", T.StringType()), T.StructField("ad_id", T.StringType()),
    T.StructField("served_at", T.TimestampType()), T.StructField(BATCH_COLUMN, T.LongType()), T.StructField(_DAY, T.DateType()),
])
_CLOCK = T.StructType([
    T.StructField("clicked", T.TimestampType()), T.StructField("served", T.TimestampType()), T.StructField(BATCH_COLUMN, T.LongType()),
])
_DECIDED = T.StructType([
    *CLICK_LOG.fields, T.StructField("served_ad", T.StringType()), T.StructField("served_at", T.TimestampType()),
    T.StructField(BATCH_COLUMN, T.LongType()), T.StructField("status", T.StringType()), T.StructField(_DAY, T.DateType()),
])


def _micros_later(ts: Column, micros: int) -> Column:
    return F.timestamp_micros(F.unix_micros(ts) + F.lit(micros))


class ClickGate:
    """The gate's tables under ``path`` and the job that fills them."""

    def __init__(self, spark: SparkSession, path: str, checkpoint: str, key: bytes | str, ttl: str = "10 minutes", lateness: str = "48 hours"):
        self._spark, self._path, self._checkpoint, self._key = spark, path.rstrip("/"), checkpoint, key
        self._ttl, self._lateness = interval_micros(ttl), interval_micros(lateness)

    def start(self, clicks: DataFrame, impressions: DataFrame, trigger: dict | None = None) -> StreamingQuery:
        """Read both streams together; the checkpoint lets a restart go on where this run ends."""
        served = impressions.select(F.struct("impression_id", "ad_id", "served_at").alias("impression"))
        both = clicks.select(F.struct(*CLICK_LOG.names).alias("click")).unionByName(served, allowMissingColumns=True)
        writer = both.writeStream.option("checkpointLocation", self._checkpoint).foreachBatch(self.decide)
        return start_stream(writer.trigger(**(trigger or {"availableNow": True})), self._spark)

    def decide(self, batch: DataFrame, batch_id: int) -> None:
        """Decide on the clicks of a micro-batch and on those still waiting."""
        served = batch.where("impression is not null").select("impression.*").where("impression_id is not null and served_at is not null")
        self._write(served.withColumn(_DAY, utc_date("served_at")), "served", batch_id, _DAY)
        clicks = batch.where("click is not null").select("click.*")
        waiting = self._read("decided", _DECIDED).where((F.col("status") == WAITING) & (F.col(BATCH_COLUMN) == batch_id - 1))
        signed = F.when(signature_valid(self._key), F.lit(None)).otherwise(BAD_SIGNATURE)
        candidates = clicks.withColumn("reason", signed).unionByName(waiting.select(*CLICK_LOG.names, F.lit(None).cast("string").alias("reason")))
        self._write(candidates.withColumn("row", F.monotonically_increasing_id()), "candidates", batch_id)
        candidates = self._spark.read.parquet(self._folder("candidates", batch_id))

        newest = candidates.agg(F.max("click_timestamp").alias("clicked"), F.collect_set(utc_date("click_timestamp")).alias("days")).first()
        clock = served.agg(F.lit(newest["clicked"]).cast("timestamp").alias("clicked"), F.max("served_at").alias("served"))
        self._write(clock, "clock", batch_id)
        seen = tuple(self._read("clock", _CLOCK).where(F.col(BATCH_COLUMN) <= batch_id).agg(F.max("clicked"), F.max("served")).first())
        too_old = F.col("click_timestamp").isNull()
        if None not in seen:  # Until both streams have begun, nothing comes too late.
            too_old = too_old | (_micros_later(F.col("click_timestamp"), self._lateness) < F.lit(min(seen)))

        days = [day for d in newest["days"] for day in (F.date_sub(F.lit(d), 1 + self._ttl // interval_micros("24 hours")), F.lit(d))]
        near = F.lit(False) if not days else F.col(_DAY).between(F.least(*days), F.greatest(*days))
        known = self._read("served", _SERVED).where(near & (F.col(BATCH_COLUMN) <= batch_id))
        known = known.groupBy("impression_id").agg(F.min(F.struct("served_at", "ad_id")).alias("shown"))
        open_clicks = candidates.where("reason is null and click_timestamp is not null").select("row", "impression_id", "click_timestamp")
        shown = F.col("shown.served_at")
        in_time = (F.col("click_timestamp") >= shown) & (F.col("click_timestamp") <= _micros_later(shown, self._ttl))
        matched = open_clicks.join(known, "impression_id").where(in_time)
        admitted = self._read("decided", _DECIDED).where(near & (F.col("status") == ADMITTED) & (F.col(BATCH_COLUMN) < batch_id))
        first = matched.groupBy("impression_id").agg(F.min(F.struct("click_timestamp", "row")).alias("first"))
        first = first.join(admitted.select("impression_id"), "impression_id", "left_anti").select(F.col("first.row").alias("row"), F.lit(True).alias("is_first"))

        rows = candidates.join(matched.select("row", "shown"), "row", "left").join(first, "row", "left")
        status = (
            F.when(F.col("reason").isNotNull(), F.col("reason")).when(F.col("is_first"), ADMITTED)
            .when(F.col("shown").isNotNull(), REPEAT).when(too_old, UNMATCHED).otherwise(WAITING)
        )
        day = F.when(F.col("is_first"), utc_date("shown.served_at")).otherwise(utc_date("click_timestamp"))
        decided = rows.select(
            *CLICK_LOG.names, F.col("shown.ad_id").alias("served_ad"), F.col("shown.served_at").alias("served_at"), status.alias("status"), day.alias(_DAY)
        )
        self._write(decided, "decided", batch_id, "status", _DAY)

    def admitted(self) -> DataFrame:
        """One row per impression with an admitted click: ``impression_id``,
        ``ad_id`` and ``served_at`` of the impression, ``click_timestamp``."""
        rows = self._committed().where(F.col("status") == ADMITTED)
        return rows.select("impression_id", F.col("served_ad").alias("ad_id"), "served_at", "click_timestamp")

    def refused(self, ended: bool = False) -> DataFrame:
        """The clicks set aside, each with its ``reason``.

        Clicks may wait for an impression that comes late. Once both streams
        have ``ended`` none will come, and those clicks are unmatched too."""
        last = last_committed_batch(self._spark, self._checkpoint)
        waits = (F.col("status") == WAITING) & (F.col(BATCH_COLUMN) == last)
        kept = ~F.col("status").isin(ADMITTED, WAITING) | (waits if ended else F.lit(False))
        reason = F.when(F.col("status") == WAITING, UNMATCHED).otherwise(F.col("status"))
        return self._committed().where(kept).select(*CLICK_LOG.names, reason.alias("reason"))

    def _committed(self) -> DataFrame:
        return self._read("decided", _DECIDED).where(F.col(BATCH_COLUMN) <= last_committed_batch(self._spark, self._checkpoint))

    def _folder(self, table: str, batch_id: int) -> str:
        return f"{self._path}/{table}/{BATCH_COLUMN}={batch_id}"

    def _read(self, table: str, schema: T.StructType) -> DataFrame:
        return read_stored(self._spark, f"{self._path}/{table}", schema)

    def _write(self, rows: DataFrame, table: str, batch_id: int, *parts: str) -> None:
        """Write a batch's folder; ``parts`` split it, each into files of a fair size."""
        if parts:
            rows = rows.hint("rebalance", *parts)
        rows.write.mode("overwrite").partitionBy(*parts).parquet(self._folder(table, batch_id))
