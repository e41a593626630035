"""Small hand-built inputs. All rows here are made up for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from adpulse.sources.tables import CLICK_LOG, IMPRESSION_LOG, TOPIC_MESSAGES

UTC = dt.timezone.utc


def at(text: str) -> dt.datetime:
    """A naive UTC datetime from 'YYYY-MM-DD HH:MM:SS[.ffffff]'."""
    return dt.datetime.fromisoformat(text)


def clicks(spark: SparkSession, rows: list[dict]) -> DataFrame:
    names = [f.name for f in CLICK_LOG.fields]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], CLICK_LOG)


def impressions(spark: SparkSession, rows: list[dict]) -> DataFrame:
    names = [f.name for f in IMPRESSION_LOG.fields]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], IMPRESSION_LOG)


def messages(spark: SparkSession, topic: str, values: list[str | None], keys: list[str | None] | None = None) -> DataFrame:
    keys = keys or [None] * len(values)
    base = at("2024-08-18 14:00:00")
    rows = [
        (None if k is None else bytearray(k.encode()), None if v is None else bytearray(v.encode()), topic, 0, i,
         base + dt.timedelta(seconds=i), 0)
        for i, (k, v) in enumerate(zip(keys, values))
    ]
    return spark.createDataFrame(rows, TOPIC_MESSAGES)


# Clicks of one morning in order of time (ad, mm:ss): a clear ranking in the
# first five minutes, a tie for second place in the next, a click on the edge.
ORDERED_CLICKS = [
    ("lamp", "00:10"), ("desk", "00:40"), ("lamp", "01:05"), ("sofa", "01:20"), ("lamp", "02:45"), ("desk", "03:30"),
    ("lamp", "04:50"), ("lamp", "04:59"), ("sofa", "05:00"), ("desk", "06:15"), ("sofa", "07:40"), ("lamp", "08:20"),
    ("sofa", "09:59"),
]

# Seven clicks on time, then one that its two-minute window still takes and
# one that comes after its window has closed.
ON_TIME_CLICKS = [
    ("lamp", "00:20"), ("sofa", "00:50"), ("lamp", "01:40"), ("desk", "02:30"), ("sofa", "03:10"), ("sofa", "03:45"),
    ("sofa", "03:50"),
]
LATE_CLICK_BATCHES = [[("desk", "02:10")], [("sofa", "01:15")]]


def day_clicks(spark: SparkSession, pairs, day: str = "2025-03-04") -> DataFrame:
    return clicks(spark, [{"ad_id": a, "click_timestamp": at(f"{day} 00:{t}"), "received_at": at(f"{day} 00:{t}")}
                          for a, t in pairs])
