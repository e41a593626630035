"""Streaming sinks that survive restarts and replays.

``KeyedUpdates`` stores each micro-batch's changed rows in its own folder,
``batch_id=<n>``, overwriting that folder if the batch is replayed after a
failure. Readers take, per key, the row of the highest batch: the latest
total. ``KeyedUpdates.compact`` folds them into a table that readers start
from while the stream goes on; ``compact`` writes such a table elsewhere.

``CompleteTable`` publishes the whole result table after each micro-batch, for
complete-mode queries.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from adpulse.sources.files import read_stored
from adpulse.sources.markers import highest_number, last_committed_batch, write_marker
from adpulse.sources.versions import VersionedTable

BATCH_COLUMN = "batch_id"
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
ADAPTIVE = "spark.sql.adaptive.enabled"
MERGING = "spark.sql.adaptive.coalescePartitions.enabled"


@contextmanager
def stream_partitions(spark: SparkSession, partitions: int | None = None) -> Iterator[None]:
    """Start streams inside this block with ``partitions`` state partitions,
    by default the session's shuffle setting.

    A stream copies the session's settings when it starts, and a restarted
    stream keeps the count stored in its checkpoint, so the session setting
    is only changed while the stream starts."""
    before = spark.conf.get(SHUFFLE_PARTITIONS)
    spark.conf.set(SHUFFLE_PARTITIONS, str(partitions or before))
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_PARTITIONS, before)


@contextmanager
def adaptive_plans(spark: SparkSession) -> Iterator[None]:
    """Size the partitions of jobs inside this block from measured data.

    Spark turns this off in a stream's own session, since state must stay in
    its partitions. What a micro-batch has already computed can be dealt anew;
    the setting is back before the stream plans its next one."""
    before = spark.conf.get(ADAPTIVE)
    spark.conf.set(ADAPTIVE, "true")
    try:
        yield
    finally:
        spark.conf.set(ADAPTIVE, before)


def start_stream(writer, spark: SparkSession, partitions: int | None = None) -> StreamingQuery:
    """Start a configured stream writer with deliberately sized state."""
    with stream_partitions(spark, partitions):
        return writer.start()


class KeyedUpdates:
    """Upsert sink: the latest value per key, one folder per micro-batch.

    With the stream's ``checkpoint`` known (given here or by ``start``),
    readers only see batches the stream has committed, so a batch cut short
    by a crash stays invisible until the restarted stream redoes it.

    With ``compact_every`` set, the stream compacts its updates after that
    many micro-batches, again and again, so reads stay quick for months."""

    def __init__(self, path: str, keys: Sequence[str], checkpoint: str | None = None, compact_every: int | None = None):
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self.checkpoint = checkpoint
        self.compact_every = compact_every

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        with adaptive_plans(spark):
            if self.compact_every and batch_id and batch_id % self.compact_every == 0:
                self.compact(spark, batch.schema)
            if spark.conf.get(MERGING) == "true":
                # As many files as the rows need, not one for each partition of the stream's state.
                batch = batch.hint("rebalance", *map(F.col, self.keys))
            batch.write.mode("overwrite").parquet(f"{self.path}/{BATCH_COLUMN}={batch_id}")

    def start(self, stream: DataFrame, checkpoint: str, output_mode: str = "update", trigger: dict | None = None,
              name: str | None = None) -> StreamingQuery:
        self.checkpoint = checkpoint
        writer = (
            stream.writeStream.outputMode(output_mode)
            .option("checkpointLocation", checkpoint)
            .foreachBatch(self.write_batch)
        )
        if name:
            writer = writer.queryName(name)
        writer = writer.trigger(**(trigger or {"availableNow": True}))
        return start_stream(writer, stream.sparkSession)

    def last_committed(self, spark: SparkSession) -> int:
        """Highest batch id that the stream has committed, -1 before the first."""
        return last_committed_batch(spark, self.checkpoint)

    def last_compacted(self, spark: SparkSession) -> int:
        """Last batch in the newest complete compacted table, -1 without one."""
        return highest_number(spark, f"{self.path}-compactions", f"/{BATCH_COLUMN}=([0-9]+)/part-")

    def compact(self, spark: SparkSession, schema: T.StructType) -> None:
        """Fold all committed updates into one table that readers start from.

        Needs the stream's checkpoint. A marker is added once the table is
        complete, so one that was cut short is never read. Nothing is deleted,
        and the stream may go on meanwhile."""
        last = self.last_committed(spark)
        if last <= self.last_compacted(spark):
            return
        self.latest(spark, schema).write.mode("overwrite").parquet(f"{self.path}-compacted/{BATCH_COLUMN}={last}")
        write_marker(spark, f"{self.path}-compactions/{BATCH_COLUMN}={last}")

    def read_log(self, spark: SparkSession, schema: T.StructType) -> DataFrame:
        """Every stored row with its ``batch_id``. When the checkpoint is
        known: the newest compacted table and the committed batches after it,
        and no other folder is even listed."""
        full = T.StructType(list(schema.fields) + [T.StructField(BATCH_COLUMN, T.LongType())])
        if self.checkpoint is None:
            return read_stored(spark, self.path, full)
        start, last = self.last_compacted(spark), self.last_committed(spark)
        parts = []
        if start >= 0:
            compacted = spark.read.schema(schema).parquet(f"{self.path}-compacted/{BATCH_COLUMN}={start}")
            parts.append(compacted.withColumn(BATCH_COLUMN, F.lit(start).cast("long")))
        later = [f"{self.path}/{BATCH_COLUMN}={i}" for i in range(start + 1, last + 1)]
        if later:
            parts.append(spark.read.schema(full).option("basePath", self.path).parquet(*later))
        return reduce(DataFrame.unionByName, parts) if parts else spark.createDataFrame([], full)

    def latest(self, spark: SparkSession, schema: T.StructType) -> DataFrame:
        """The latest row per key."""
        return latest_per_key(self.read_log(spark, schema), self.keys, [f.name for f in schema.fields])


def latest_per_key(log: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Per key, the row of the highest ``batch_id``.

    One aggregation keyed by the table's keys, partial before the shuffle. Each
    value has a ``max_by`` of its own: numbers and times are then updated in
    place in a hash table, where a struct of them would have every row sorted.
    All take the same row, as they compare the same batches in the same order."""
    values = [F.max_by(c, BATCH_COLUMN).alias(c) for c in columns if c not in keys]
    return log.groupBy(*keys).agg(*values).select(*columns)


def compact(spark: SparkSession, log_path: str, target: str, keys: Sequence[str], schema: T.StructType,
            checkpoint: str | None = None) -> DataFrame:
    """Write the latest row per key of an update log to ``target`` (a new
    folder) and return it. The per-batch folders stay readable throughout;
    readers switch to the compacted table once it is complete. With the
    stream's checkpoint, only committed batches are folded in."""
    sink = KeyedUpdates(log_path, keys, checkpoint)
    sink.latest(spark, schema).write.mode("overwrite").parquet(target)
    return read_stored(spark, target, schema)


class CompleteTable:
    """Complete-mode sink: each micro-batch publishes the whole result as a new
    version, so readers always find one whole table."""

    def __init__(self, path: str, order_by: Sequence | None = None):
        self.path = path.rstrip("/")
        self.order_by = list(order_by or [])

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        out = batch.orderBy(*self.order_by) if self.order_by else batch
        VersionedTable(batch.sparkSession, self.path, batch.schema).publish(out)

    def start(self, stream: DataFrame, checkpoint: str, trigger: dict | None = None,
              name: str | None = None) -> StreamingQuery:
        writer = (
            stream.writeStream.outputMode("complete")
            .option("checkpointLocation", checkpoint)
            .foreachBatch(self.write_batch)
        )
        if name:
            writer = writer.queryName(name)
        return start_stream(writer.trigger(**(trigger or {"availableNow": True})), stream.sparkSession)

    def read(self, spark: SparkSession, schema: T.StructType) -> DataFrame:
        return VersionedTable(spark, self.path, schema).read()


def write_complete(stream: DataFrame, sink: str = "console", trigger: dict | None = None, path: str | None = None,
                   checkpoint: str | None = None, name: str | None = None, order_by: Sequence | None = None
                   ) -> StreamingQuery:
    """Emit the whole result table after every micro-batch.

    ``sink`` is 'console' (for people watching), 'memory' (queried as the
    table ``name``) or 'parquet' (a new version of the table at ``path`` each
    batch, read by ``CompleteTable.read``; needs a checkpoint). ``trigger`` defaults to every minute."""
    trigger = trigger or {"processingTime": "1 minute"}
    if sink == "parquet":
        if not (path and checkpoint):
            raise ValueError("a parquet sink needs a path and a checkpoint")
        return CompleteTable(path, order_by).start(stream, checkpoint, trigger, name)
    writer = stream.writeStream.outputMode("complete").format(sink)
    if sink == "console":
        writer = writer.option("truncate", "false")
    if name:
        writer = writer.queryName(name)
    if checkpoint:
        writer = writer.option("checkpointLocation", checkpoint)
    return start_stream(writer.trigger(**trigger), stream.sparkSession)


def append_table(stream: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append-mode file sink: exactly-once through the sink's own log."""
    writer = (
        stream.writeStream.outputMode("append").format("parquet")
        .option("path", path).option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
    )
    return start_stream(writer, stream.sparkSession)


def run_to_end(query: StreamingQuery) -> None:
    """Wait for a bounded (available-now) stream and raise its error."""
    run_together([query])


def run_together(queries: list[StreamingQuery]) -> None:
    """Supervise streams that run side by side: return when all have ended,
    and if one fails, stop the others and raise its error. Continuous
    streams keep this call blocked for as long as they run."""
    while True:
        running = [q for q in queries if q.isActive]
        failed = [q for q in queries if not q.isActive and q.exception() is not None]
        if failed:
            for q in running:
                q.stop()
            raise failed[0].exception()
        if not running:
            return
        running[0].awaitTermination(1)
