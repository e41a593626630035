"""Topic subscription and publishing.

A topic is read from a Kafka broker or from message files: Parquet with the
broker's columns (key, value, topic, partition, offset, timestamp,
timestampType). Both give the same DataFrame, so every decoder and stream
job runs unchanged on either. Connection settings always come from the
caller; nothing here holds an address or a credential.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adpulse.sources.files import stream_path
from adpulse.sources.tables import TOPIC_MESSAGES
from adpulse.sources.versions import VersionedTable

MESSAGE_COLUMNS = [f.name for f in TOPIC_MESSAGES.fields]


@dataclass
class Broker:
    """How to reach the topics.

    ``files`` points at message files (a Parquet file or folder); otherwise
    ``bootstrap_servers`` and any ``kafka.*`` options (for example SASL and
    TLS settings) describe a Kafka cluster. ``max_per_trigger`` caps one
    micro-batch (offsets for Kafka, files for message files), so a backlog
    after an outage is worked off in bounded batches."""

    files: str | None = None
    bootstrap_servers: str | None = None
    options: dict[str, str] = field(default_factory=dict)
    max_per_trigger: int | None = None

    def kafka_options(self) -> dict[str, str]:
        if not self.bootstrap_servers:
            raise ValueError("a Kafka broker needs bootstrap_servers")
        opts = {"kafka.bootstrap.servers": self.bootstrap_servers}
        opts.update(self.options)
        return opts


def sasl_options(username: str, password: str, mechanism: str = "SCRAM-SHA-256") -> dict[str, str]:
    """Kafka client options for SASL/SCRAM over TLS."""
    module = "org.apache.kafka.common.security.scram.ScramLoginModule"
    return {
        "kafka.security.protocol": "SASL_SSL",
        "kafka.sasl.mechanism": mechanism,
        "kafka.sasl.jaas.config": f'{module} required username="{username}" password="{password}";',
    }


def read_topic(spark: SparkSession, broker: Broker, topic: str, starting_offsets: str = "earliest") -> DataFrame:
    """All messages of ``topic`` as a bounded table."""
    if broker.files:
        return spark.read.schema(TOPIC_MESSAGES).parquet(broker.files).where(F.col("topic") == topic)
    return (
        spark.read.format("kafka").options(**broker.kafka_options())
        .option("subscribe", topic).option("startingOffsets", starting_offsets).load()
        .select(*MESSAGE_COLUMNS)
    )


POSITION = T.StructType([
    T.StructField("partition", T.IntegerType()), T.StructField("offset", T.LongType()), T.StructField("timestamp", T.TimestampType()),
])


def stored_position(spark: SparkSession, broker: Broker, topic: str, path: str) -> DataFrame:
    """The end of each partition of ``topic`` when ``path`` was first asked for:
    at most one row per partition. Stored there, so it never moves."""
    table = VersionedTable(spark, path, POSITION)
    if table.current() < 0:
        ends = read_topic(spark, broker, topic).groupBy("partition").agg(F.max("offset").alias("offset"), F.max("timestamp").alias("timestamp"))
        table.publish(ends)
    return table.read()


def after_position(messages: DataFrame, position: DataFrame) -> DataFrame:
    """The messages beyond a stored position. Where no broker gave offsets,
    the message time decides; all messages of a new partition count."""
    ends = position.select(F.col("partition").alias("_partition"), F.struct("offset", "timestamp").alias("_end"))
    placed = messages.join(ends, messages["partition"].eqNullSafe(ends["_partition"]), "left")
    later = F.coalesce(F.col("offset") > F.col("_end.offset"), F.col("timestamp") > F.col("_end.timestamp"), F.lit(True))
    return placed.where(later).select(*messages.columns)


def stream_topic(
    spark: SparkSession,
    broker: Broker,
    topic: str,
    starting_offsets: str = "earliest",
    max_files_per_trigger: int | None = None,
    position: str | None = None,
) -> DataFrame:
    """Subscribe to ``topic`` as a stream of messages.

    To start message files from ``latest``, name a path for the starting
    ``position``: it is stored there on the first start and read on every later
    one. Keep it as long as the stream's checkpoint."""
    if broker.files and starting_offsets not in ("earliest", "latest"):
        raise ValueError("message files are read from 'earliest' or 'latest'")
    if broker.files and starting_offsets == "latest":
        if position is None:
            raise ValueError("to start message files from 'latest', name a path for the starting position")
        return after_position(stream_topic(spark, broker, topic, "earliest", max_files_per_trigger), stored_position(spark, broker, topic, position))
    cap = max_files_per_trigger or broker.max_per_trigger
    if broker.files:
        reader = spark.readStream.schema(TOPIC_MESSAGES)
        if cap:
            reader = reader.option("maxFilesPerTrigger", cap)
        return reader.parquet(stream_path(broker.files)).where(F.col("topic") == topic)
    reader = (
        spark.readStream.format("kafka").options(**broker.kafka_options())
        .option("subscribe", topic).option("startingOffsets", starting_offsets)
        .option("failOnDataLoss", "true")
    )
    if broker.max_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", broker.max_per_trigger)
    return reader.load().select(*MESSAGE_COLUMNS)


def _as_message_files(messages: DataFrame, partitions: int) -> DataFrame:
    """Messages in the broker's columns. The partition follows the key's
    hash, as a keyed producer would place it; offsets are left null because
    only a broker assigns them; the time is the write time."""
    return messages.select(
        "key",
        "value",
        "topic",
        F.when(F.col("key").isNull(), F.lit(None).cast("int"))
        .otherwise(F.pmod(F.xxhash64("key"), F.lit(partitions)).cast("int")).alias("partition"),
        F.lit(None).cast("bigint").alias("offset"),
        F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )


def publish(messages: DataFrame, broker: Broker, path: str | None = None) -> None:
    """Write messages (key, value, topic) to Kafka or to message files."""
    if broker.files is None and path is None:
        messages.select("key", "value", "topic").write.format("kafka").options(**broker.kafka_options()).save()
        return
    partitions = int(broker.options.get("partitions", "3"))
    _as_message_files(messages, partitions).write.mode("append").parquet(path or broker.files)


def publish_stream(messages: DataFrame, broker: Broker, checkpoint: str, trigger: dict | None = None):
    """Continuously publish a stream of messages (key, value, topic) to Kafka
    or to message files; the checkpoint makes each message land once."""
    from adpulse.sources.sinks import start_stream

    trigger = trigger or {"availableNow": True}
    if broker.files is None:
        writer = (
            messages.select("key", "value", "topic").writeStream.format("kafka")
            .options(**broker.kafka_options()).option("checkpointLocation", checkpoint).trigger(**trigger)
        )
    else:
        partitions = int(broker.options.get("partitions", "3"))
        writer = (
            _as_message_files(messages, partitions).writeStream.outputMode("append").format("parquet")
            .option("path", broker.files).option("checkpointLocation", checkpoint).trigger(**trigger)
        )
    return start_stream(writer, messages.sparkSession)
