"""Jobs on live clicks: the gate that admits or refuses them, and their archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adpulse.plans.integrity import SIGNING_KEY, hmac_sql
from adpulse.sources import tables
from adpulse.sources.sinks import run_to_end
from adpulse.sources.topics import Broker, stream_topic
from adpulse.sources.workspace import run_folder
from adpulse.streaming.archive import ClickArchive
from adpulse.streaming.gate import ClickGate


def live_click_gate(spark: SparkSession, folder: str, key: str = SIGNING_KEY) -> DataFrame:
    """The impressions with an admitted click, decided while both logs stream."""
    run = run_folder(spark, "click_gate")
    gate = ClickGate(spark, f"{run}/gate", f"{run}/checkpoint", key)
    run_to_end(gate.start(tables.stream_table(spark, folder, "click_log"), tables.stream_table(spark, folder, "impression_log")))
    return gate.admitted()


def archive_clicks(spark: SparkSession, broker: Broker, output: str, checkpoint: str, trigger: dict | None = None,
                   starting_offsets: str = "earliest") -> ClickArchive:
    """Append the live click topic to the click history at ``output``, each click once."""
    archive = ClickArchive(spark, output)
    run_to_end(archive.start(stream_topic(spark, broker, "ad-clicks", starting_offsets), checkpoint, trigger))
    return archive


def live_click_archive(spark: SparkSession, folder: str) -> DataFrame:
    """The click history after the live click topic was archived."""
    run = run_folder(spark, "click_archive")
    broker = Broker(files=tables.table_path(folder, "topic_messages"))
    return archive_clicks(spark, broker, f"{run}/history", f"{run}/checkpoint").clicks()


LIVE_CLICK_GATE_SQL = f"""
WITH served AS (
  SELECT impression_id, MIN(served_at) AS served_at, ARG_MIN(ad_id, served_at) AS ad_id FROM impression_log GROUP BY 1
), genuine AS (
  SELECT c.impression_id, s.ad_id, s.served_at, c.click_timestamp
  FROM click_log c JOIN served s ON c.impression_id = s.impression_id
  WHERE c.signature = {hmac_sql("c.impression_id")} AND c.click_timestamp BETWEEN s.served_at AND s.served_at + INTERVAL 10 MINUTE
)
SELECT impression_id, ANY_VALUE(ad_id) AS ad_id, timezone('UTC', ANY_VALUE(served_at)) AS served_at,
       timezone('UTC', MIN(click_timestamp)) AS click_timestamp
FROM genuine GROUP BY 1
"""

_RFC3339 = "'^[0-9]{4}-[0-9]{2}-[0-9]{2}[Tt][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,9})?([Zz]|[+-][0-9]{2}:[0-9]{2})$'"

LIVE_CLICK_ARCHIVE_SQL = """
WITH m AS (
  SELECT CASE WHEN json_valid(decode(value)) THEN decode(value)::JSON END AS v FROM topic_messages WHERE topic = 'ad-clicks'
), f AS (
  SELECT v->'click_id' AS id, v->'ad_id' AS ad, v->'user_id' AS usr, v->'ts' AS ts, v->>'ts' AS stamp, v FROM m WHERE json_type(v) = 'OBJECT'
), g AS (
  SELECT *, CASE WHEN regexp_matches(stamp, """ + _RFC3339 + """) THEN timezone('UTC', TRY_CAST(stamp AS TIMESTAMPTZ)) END AS clicked FROM f
)
SELECT DISTINCT TRY_CAST(v->>'click_id' AS BIGINT) AS click_id, v->>'ad_id' AS ad_id, v->>'user_id' AS user_id, clicked AS click_timestamp
FROM g
WHERE COALESCE(json_type(id), 'NULL') IN ('NULL', 'BIGINT', 'UBIGINT') AND COALESCE(json_type(ad), 'NULL') IN ('NULL', 'VARCHAR')
  AND COALESCE(json_type(usr), 'NULL') IN ('NULL', 'VARCHAR') AND (COALESCE(json_type(ts), 'NULL') = 'NULL' OR clicked IS NOT NULL)
"""
