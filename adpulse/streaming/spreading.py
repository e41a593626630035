"""Spreading hot ads over sub-keys on a running click stream, by a hot list learned from the stream itself."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from adpulse.functions.hashing import salted_key
from adpulse.operators.reach import utc_date
from adpulse.sources.files import read_stored
from adpulse.sources.sinks import BATCH_COLUMN, start_stream
from adpulse.sources.topics import Broker, publish

_COUNTS = T.StructType([
    T.StructField("day", T.DateType()), T.StructField("ad_id", T.StringType()), T.StructField("clicks", T.LongType()),
    T.StructField(BATCH_COLUMN, T.LongType()),
])
_SPREAD = T.StructType([
    T.StructField("click_id", T.LongType()), T.StructField("ad_id", T.StringType()), T.StructField("received_at", T.TimestampType()),
    T.StructField("partition_key", T.StringType()), T.StructField(BATCH_COLUMN, T.LongType()),
])
TOPIC = "clicks-keyed"


class HotAdSpreader:
    """Gives every click a partition key: ``<ad>:<s>`` for an ad that is hot that day, else the ad.

    An ad is hot on a UTC day of ``received_at`` if it held at least
    ``min_share`` of all clicks of the ``days`` days before. Each micro-batch
    stores its clicks per day and ad, so the hot list is a sum over those small
    tables and no click is read twice. A replayed batch overwrites its own
    folders and finds the same list, since it reads no later ones."""

    def __init__(self, spark: SparkSession, path: str, min_share: float = 0.05, days: int = 7, sub_keys: int = 10):
        self._spark, self._path = spark, path.rstrip("/")
        self._min_share, self._days, self._sub_keys = min_share, days, sub_keys

    def start(self, clicks: DataFrame, checkpoint: str, broker: Broker | None = None, trigger: dict | None = None) -> StreamingQuery:
        """Spread a stream of clicks; with a ``broker`` they are published under their keys as well."""

        def spread(batch: DataFrame, batch_id: int) -> None:
            self.spread(batch, batch_id)
            if broker:
                rows = self._spark.read.parquet(self._folder("clicks", batch_id))
                value = F.encode(F.to_json(F.struct("click_id", "ad_id", "received_at")), "UTF-8")
                publish(rows.select(F.encode("partition_key", "UTF-8").alias("key"), value.alias("value"), F.lit(TOPIC).alias("topic")), broker)

        writer = clicks.writeStream.option("checkpointLocation", checkpoint).foreachBatch(spread)
        return start_stream(writer.trigger(**(trigger or {"availableNow": True})), self._spark)

    def spread(self, batch: DataFrame, batch_id: int) -> None:
        """Count the clicks of a micro-batch, then key them by what was hot on their days."""
        clicks = batch.where("ad_id is not null").select("click_id", "ad_id", "received_at").withColumn("day", utc_date("received_at"))
        counts = clicks.groupBy("day", "ad_id").agg(F.count("*").alias("clicks"))
        counts.write.mode("overwrite").parquet(self._folder("counts", batch_id))
        days = self._spark.read.parquet(self._folder("counts", batch_id)).select("day").distinct()
        hot = self._hot(days, batch_id).select("day", F.col("ad_id").alias("hot_ad"))
        keyed = clicks.join(hot, (clicks["day"] == hot["day"]) & (clicks["ad_id"] == hot["hot_ad"]), "left")
        key = F.when(F.col("hot_ad").isNotNull(), salted_key("ad_id", "click_id", self._sub_keys)).otherwise(F.col("ad_id"))
        keyed.select("click_id", "ad_id", "received_at", key.alias("partition_key")).write.mode("overwrite").parquet(self._folder("clicks", batch_id))

    def _hot(self, days: DataFrame, batch_id: int) -> DataFrame:
        """At most ``1 / min_share`` ads for each of ``days``."""
        counts = read_stored(self._spark, f"{self._path}/counts", _COUNTS).where(F.col(BATCH_COLUMN) <= batch_id)
        after = F.explode(F.sequence(F.date_add("day", 1), F.date_add("day", self._days))).alias("day")
        before = counts.select(after, "ad_id", "clicks").join(days, "day", "left_semi").groupBy("day", "ad_id").agg(F.sum("clicks").alias("clicks"))
        total = before.groupBy("day").agg(F.sum("clicks").alias("total"))
        return before.join(total, "day").where(F.col("clicks") >= self._min_share * F.col("total"))

    def clicks(self) -> DataFrame:
        """Every click with its partition key."""
        return read_stored(self._spark, f"{self._path}/clicks", _SPREAD).drop(BATCH_COLUMN)

    def _folder(self, table: str, batch_id: int) -> str:
        return f"{self._path}/{table}/{BATCH_COLUMN}={batch_id}"
