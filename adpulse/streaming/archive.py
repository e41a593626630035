"""The durable click history, appended to from the live click topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from adpulse.functions import messages as msg
from adpulse.operators.reach import utc_date
from adpulse.sources.files import read_stored
from adpulse.sources.sinks import BATCH_COLUMN, start_stream
from adpulse.streaming.jobs import REJECT_SCHEMA

HISTORY = T.StructType([
    T.StructField("click_id", T.LongType()), T.StructField("ad_id", T.StringType()),
    T.StructField("user_id", T.StringType()), T.StructField("click_timestamp", T.TimestampType()),
])
_STORED = T.StructType([
    *HISTORY.fields, T.StructField("reader", T.StringType()), T.StructField(BATCH_COLUMN, T.LongType()), T.StructField("day", T.DateType()),
])


class ClickArchive:
    """Click history at ``path/clicks``, unreadable messages at ``path/rejects``.

    Messages that agree in click, ad, user and time are one click delivered
    again. Each micro-batch is compared with the stored clicks of its own days,
    however long ago they were stored, and adds the rest. The topic can so be
    read again, from the start and with a new checkpoint, without adding a row.

    Rows lie in one folder per reading stream, micro-batch and UTC day. A
    replayed batch overwrites its own folder and is compared with all others.
    Two streams must not fill one archive at the same time."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self._path = spark, path.rstrip("/")

    def start(self, messages: DataFrame, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
        """Archive a stream of live click messages."""

        def store(batch: DataFrame, batch_id: int) -> None:
            # The id that a stream keeps in its checkpoint for life.
            reader = self._spark.read.schema("id string").json(f"{checkpoint.rstrip('/')}/metadata").first()["id"]
            self.add(batch, reader, batch_id)

        writer = messages.writeStream.option("checkpointLocation", checkpoint).foreachBatch(store)
        return start_stream(writer.trigger(**(trigger or {"availableNow": True})), self._spark)

    def add(self, messages: DataFrame, reader: str, batch_id: int) -> None:
        """Store the new clicks and the rejects of one micro-batch of stream ``reader``."""
        own = f"reader={reader}/{BATCH_COLUMN}={batch_id}"
        decoded = msg.decode_click_history(messages)
        rejected = msg.rejects(decoded).select("topic", "partition", "offset", "raw", F.col("reject_reason").alias("reason"))
        rejected.write.mode("overwrite").parquet(f"{self._path}/rejects/{own}")

        clicks = msg.valid(decoded).select(*HISTORY.names).distinct().withColumn("day", utc_date("click_timestamp"))
        days = clicks.agg(F.min("day").alias("first"), F.max("day").alias("last")).first()
        stored = read_stored(self._spark, f"{self._path}/clicks", _STORED)
        near = F.col("day").isNull() | F.col("day").between(F.lit(days["first"]), F.lit(days["last"]))
        stored = stored.where(near & ~((F.col("reader") == reader) & (F.col(BATCH_COLUMN) == batch_id))).alias("old")
        same = F.lit(True)
        for name in HISTORY.names:
            same = same & clicks[name].eqNullSafe(F.col(f"old.{name}"))
        fresh = clicks.join(stored, same, "left_anti")
        fresh.hint("rebalance", "day").write.mode("overwrite").partitionBy("day").parquet(f"{self._path}/clicks/{own}")

    def clicks(self) -> DataFrame:
        """The history: each click once."""
        return read_stored(self._spark, f"{self._path}/clicks", _STORED).select(*HISTORY.names)

    def rejects(self) -> DataFrame:
        """The messages set aside, each with its reason; a topic read again sets them aside again."""
        return read_stored(self._spark, f"{self._path}/rejects", REJECT_SCHEMA)
