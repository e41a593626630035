"""File jobs: capped Parquet export, the click CSV report and leaderboard,
inferred CSV loads, and the stored sketch table upsert."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.operators import reach
from adpulse.operators.counts import window_counts
from adpulse.operators.ranking import leaderboard, top_ads
from adpulse.sources import tables
from adpulse.sources.files import (
    is_complete, read_clicks_csv, read_csv_inferred, read_history, read_stored, replace_partitions,
    stream_clicks_csv, write_capped_parquet, write_snapshot,
)
from adpulse.sources.markers import write_marker
from adpulse.sources.sinks import CompleteTable, run_to_end
from adpulse.sources.tables import CLICK_LOG
from adpulse.sources.workspace import run_folder
from adpulse.streaming.jobs import WINDOW_COUNT_SCHEMA

WINDOW_COLUMNS = ["window_start", "window_end", "ad_id", "click_count"]
RANK_COLUMNS = WINDOW_COLUMNS + ["rank"]
# Readers of a table pass over folders whose names start with an underscore.
_PUBLISHED = "_published"


def export_capped(spark: SparkSession, input_path: str, output: str, max_records: int = 100) -> DataFrame:
    """Replace ``output`` with the click history at ``input_path``, no file
    holding more than ``max_records`` rows; returns the rows read back."""
    write_capped_parquet(read_history(spark, input_path, CLICK_LOG), output, max_records)
    return spark.read.schema(CLICK_LOG).parquet(output)


def capped_parquet_export(spark: SparkSession, folder: str, max_records: int = 100) -> DataFrame:
    """The click log exported with at most ``max_records`` rows per file."""
    return export_capped(spark, tables.table_path(folder, "click_log"), run_folder(spark, "capped_export"), max_records)


def csv_top_ads(spark: SparkSession, csv_path: str, n: int = 2, size: str = "5 minutes") -> DataFrame:
    """Per window, the ads whose counts rank in the top ``n`` (ties kept),
    from headed click CSV read with the declared schema."""
    counts = window_counts(read_clicks_csv(spark, csv_path), size=size)
    return top_ads(counts, n).select(*RANK_COLUMNS)


def csv_top_ads_report(spark: SparkSession, csv_path: str, output: str | None = None, n: int = 2,
                       size: str = "5 minutes") -> DataFrame:
    """The top-ads report; written to ``output`` when given."""
    report = csv_top_ads(spark, csv_path, n, size)
    if output:
        write_snapshot(report, output)
        return spark.read.parquet(output).select(*RANK_COLUMNS)
    return report


def csv_stream_leaderboard(spark: SparkSession, csv_folder: str, output: str, checkpoint: str, size: str = "2 minutes",
                           trigger: dict | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Treat CSV files arriving in ``csv_folder`` as a click stream and keep a
    complete, sorted leaderboard of window counts (no watermark, so every
    late row still counts). Returns the table after the last micro-batch."""
    counts = window_counts(stream_clicks_csv(spark, csv_folder, max_files_per_trigger), size=size)
    order = [F.col("window_start").asc(), F.col("click_count").desc(), F.col("ad_id").asc()]
    sink = CompleteTable(output, order_by=order)
    run_to_end(sink.start(counts, checkpoint, trigger))
    return leaderboard(sink.read(spark, WINDOW_COUNT_SCHEMA)).select(*WINDOW_COLUMNS)


def inferred_csv_load(spark: SparkSession, csv_path: str) -> DataFrame:
    """A headed CSV export with column types inferred from all its values."""
    return read_csv_inferred(spark, csv_path)


def upsert_sketch_table(spark: SparkSession, table: str, new_impressions: DataFrame, staging: str) -> DataFrame:
    """Merge a new batch of impressions (late rows included) into the stored
    minute sketch table at ``table``, which is partitioned by UTC day.

    Only the days that the batch has impressions of are read and replaced. They
    are first written to ``staging``, which gets a mark once they are in the
    table. If an earlier run died while it replaced days, they are first put into
    the table from there. Merging the same batch again changes nothing, because
    sketch unions are idempotent."""
    if is_complete(spark, staging) and not (is_complete(spark, f"{staging}/{_PUBLISHED}") and is_complete(spark, table)):
        _publish_days(spark, staging, table)
    days = [r[0] for r in new_impressions.select(reach.utc_date("served_at")).distinct().collect()]
    day = F.col(reach.DAY_PARTITION)
    touched = day.isin([d for d in days if d is not None])
    stored = read_stored(spark, table, reach.SKETCH_TABLE).where(touched | day.isNull() if None in days else touched)
    merged = reach.upsert_sketches(stored, reach.build_sketches(new_impressions))
    write_snapshot(merged.withColumn(reach.DAY_PARTITION, reach.utc_date("bucket_start")), staging, partition_by=[reach.DAY_PARTITION])
    _publish_days(spark, staging, table)
    return read_stored(spark, table, reach.SKETCH_TABLE).select("ad_id", "bucket_start", "sketch", "users_estimate")


def _publish_days(spark: SparkSession, staging: str, table: str) -> None:
    """Replace the days of ``table`` that ``staging`` holds, then mark them as published."""
    replace_partitions(read_stored(spark, staging, reach.SKETCH_TABLE), table, [reach.DAY_PARTITION])
    write_marker(spark, f"{staging}/{_PUBLISHED}")


CAPPED_PARQUET_EXPORT_SQL = """
SELECT click_id, ad_id, user_id, timezone('UTC', click_timestamp) AS click_timestamp,
       timezone('UTC', received_at) AS received_at, ip, country, impression_id, signature, user_agent
FROM click_log
"""
