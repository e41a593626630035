"""The tables of the click aggregator and how to open them.

A table is stored as ``<folder>/<name>.parquet`` (one file or a folder of
files). Schemas are declared so that no job pays for inference and streams
can open the same files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from adpulse.sources.files import stream_path

IMPRESSION_LOG = T.StructType([
    T.StructField("impression_id", T.StringType()),
    T.StructField("ad_id", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("served_at", T.TimestampType()),
    T.StructField("placement", T.StringType()),
    T.StructField("device", T.StringType()),
    T.StructField("page_url", T.StringType()),
])

CLICK_LOG = T.StructType([
    T.StructField("click_id", T.LongType()),
    T.StructField("ad_id", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("click_timestamp", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("ip", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("impression_id", T.StringType()),
    T.StructField("signature", T.StringType()),
    T.StructField("user_agent", T.StringType()),
])

TOPIC_MESSAGES = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

AD_CATALOG = T.StructType([
    T.StructField("ad_id", T.StringType()),
    T.StructField("advertiser_id", T.LongType()),
    T.StructField("campaign_id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("landing_url", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("daily_budget", T.DoubleType()),
])

AD_BIDS = T.StructType([
    T.StructField("ad_id", T.StringType()),
    T.StructField("valid_from", T.TimestampType()),
    T.StructField("bid_micros", T.LongType()),
])

DEVICE_EVENTS = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("kind", T.StringType()),
    T.StructField("ad_id", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("event_time", T.TimestampType()),
    T.StructField("device", T.StringType()),
])

SCHEMAS = {
    "impression_log": IMPRESSION_LOG,
    "click_log": CLICK_LOG,
    "topic_messages": TOPIC_MESSAGES,
    "ad_catalog": AD_CATALOG,
    "ad_bids": AD_BIDS,
    "device_events": DEVICE_EVENTS,
}

CLICK_COLUMNS = [f.name for f in CLICK_LOG.fields]
IMPRESSION_COLUMNS = [f.name for f in IMPRESSION_LOG.fields]


def table_path(folder: str, name: str) -> str:
    """Where table ``name`` of ``folder`` is stored."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Open one table of ``folder`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


def stream_table(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Open one table of ``folder`` as a file stream.

    The path is given as a one-character glob so that a table stored as a
    single file and a table stored as a folder of files both stream."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_path(table_path(folder, name)))


def impressions(spark: SparkSession, folder: str) -> DataFrame:
    """The served-impression log."""
    return read_table(spark, folder, "impression_log")


def clicks(spark: SparkSession, folder: str) -> DataFrame:
    """The durable click log."""
    return read_table(spark, folder, "click_log")


def messages(spark: SparkSession, folder: str) -> DataFrame:
    """The broker messages of every topic."""
    return read_table(spark, folder, "topic_messages")


def catalog(spark: SparkSession, folder: str) -> DataFrame:
    """The ad catalog, one row per ad."""
    return read_table(spark, folder, "ad_catalog")
