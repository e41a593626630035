"""Joining a click stream to the stream of served impressions.

Every micro-batch is joined as a whole: Spark shuffles its rows once and spills
them to disk when they are many. Only what later rows may still match is kept
for the next micro-batch, as a stored table. Watermarks on both streams bound it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from adpulse.functions.time import interval_micros
from adpulse.sources.files import read_stored
from adpulse.sources.markers import last_committed_batch
from adpulse.sources.sinks import BATCH_COLUMN, start_stream

_MATCH = T.StructType([
    T.StructField("click_id", T.LongType()), T.StructField("impression_id", T.StringType()), T.StructField("ad_id", T.StringType()),
    T.StructField("served_at", T.TimestampType()), T.StructField("click_timestamp", T.TimestampType()),
])
_CLICK = ["click_id", "impression_id", "ad_id", "click_timestamp"]
_PARTS = T.StructType([T.StructField("matched", T.BooleanType()), T.StructField("open", T.BooleanType())])
_ROWS = T.StructType([*_MATCH.fields, *_PARTS.fields])
#: Latest event time of each stream so far, in microseconds.
_CLOCK = T.StructType([T.StructField("clicked", T.LongType()), T.StructField("served", T.LongType())])
_NEVER = -(1 << 63)


class IntervalJoin:
    """Clicks joined to the impression they name, served at most ``ttl`` earlier.

    Clicks and impressions may come in any order. The watermark is ``delay``
    behind the stream that is less far; rows that come behind it are dropped, and
    rows that nothing ahead of it can match are forgotten. Repeated impressions
    count as the first. A batch that is replayed after a failure overwrites its
    own folders under ``path`` and reads only those of the batch before it.
    """

    def __init__(self, spark: SparkSession, path: str, checkpoint: str, ttl: str, delay: str):
        self._spark, self._path, self._checkpoint = spark, path.rstrip("/"), checkpoint
        self._ttl, self._delay = interval_micros(ttl), interval_micros(delay)

    def start(self, clicks: DataFrame, impressions: DataFrame, trigger: dict | None = None) -> StreamingQuery:
        """Read both streams together; the checkpoint lets a restart go on where this run ends."""
        clicked = clicks.where("impression_id IS NOT NULL AND click_timestamp IS NOT NULL").select(F.struct(*_CLICK).alias("click"))
        served = impressions.where("impression_id IS NOT NULL AND served_at IS NOT NULL").select(F.struct("impression_id", "served_at").alias("impression"))
        writer = (
            clicked.unionByName(served, allowMissingColumns=True)
            .writeStream.option("checkpointLocation", self._checkpoint).foreachBatch(self.match)
        )
        return start_stream(writer.trigger(**(trigger or {"availableNow": True})), self._spark)

    def match(self, batch: DataFrame, batch_id: int) -> None:
        """Join a micro-batch and what earlier ones left open; store matches and what stays open."""
        before = self._read("clock", _CLOCK, batch_id - 1).first() or (None, None)
        newest = batch.agg(F.max(F.unix_micros("click.click_timestamp")), F.max(F.unix_micros("impression.served_at"))).first()
        clock = [max((t for t in times if t is not None), default=None) for times in zip(before, newest)]
        late, closed = self._watermark(before), self._watermark(clock)
        clicked, served = F.unix_micros("click_timestamp"), F.unix_micros("served_at")

        left = self._read("rows", _ROWS, batch_id - 1).where("open")
        clicks = batch.where("click IS NOT NULL").select("click.*").where(clicked > late)
        clicks = clicks.unionByName(left.where("served_at IS NULL").select(_CLICK))
        known = left.where("served_at IS NOT NULL").select("impression_id", F.col("served_at").alias("first"))
        impressions = batch.where("impression IS NOT NULL").select("impression.*").where(served > late)
        impressions = (
            impressions.unionByName(known, allowMissingColumns=True)
            .groupBy("impression_id").agg(F.coalesce(F.min("first"), F.min("served_at")).alias("served_at"))
        )
        in_time = clicked.between(served, served + self._ttl)
        still_open = F.when(F.col("served_at").isNull(), clicked > closed).otherwise(served + max(self._ttl, self._delay) > closed)
        rows = clicks.join(impressions, "impression_id", "full").select(
            *_MATCH.names, F.coalesce(in_time, F.lit(False)).alias("matched"), still_open.alias("open")
        )
        self._write(rows.where("matched OR open"), "rows", batch_id, *_PARTS.names)
        times = [F.lit(t).cast("long").alias(name) for t, name in zip(clock, _CLOCK.names)]
        self._write(self._spark.range(1).select(*times), "clock", batch_id)

    def matches(self) -> DataFrame:
        """One row per matching click of all committed micro-batches."""
        rows = read_stored(self._spark, f"{self._path}/rows", T.StructType([*_ROWS.fields, T.StructField(BATCH_COLUMN, T.LongType())]))
        committed = F.col(BATCH_COLUMN) <= last_committed_batch(self._spark, self._checkpoint)
        return rows.where(committed & F.col("matched")).select(*_MATCH.names)

    def open_rows(self) -> DataFrame:
        """What the last committed micro-batch left for later ones: clicks without ``served_at``, and impressions."""
        return self._read("rows", _ROWS, last_committed_batch(self._spark, self._checkpoint)).where("open").select(*_MATCH.names)

    def _watermark(self, clock: list[int | None]) -> int:
        """Until both streams have begun, nothing comes too late."""
        return _NEVER if None in clock else min(clock) - self._delay

    def _read(self, table: str, schema: T.StructType, batch_id: int) -> DataFrame:
        return read_stored(self._spark, f"{self._path}/{table}/{BATCH_COLUMN}={batch_id}", schema)

    def _write(self, rows: DataFrame, table: str, batch_id: int, *parts: str) -> None:
        rows.write.mode("overwrite").partitionBy(*parts).parquet(f"{self._path}/{table}/{BATCH_COLUMN}={batch_id}")
