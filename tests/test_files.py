"""File jobs: capped export, inferred CSV and the click CSV report."""

from __future__ import annotations

import glob
import os
from collections import Counter

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from adpulse.plans import files
from adpulse.sources.files import write_capped_parquet, write_csv
from adpulse.sources import tables
from tests import rows as R


def test_capped_export_round_trips(spark, mid_dir, scratch):
    out = files.export_capped(spark, f"{mid_dir}/click_log.parquet", f"{scratch}/export", 100)
    counts = [pq.ParquetFile(p).metadata.num_rows for p in glob.glob(f"{scratch}/export/*.parquet")]
    assert counts and max(counts) <= 100
    assert Counter(out.collect()) == Counter(tables.clicks(spark, mid_dir).collect())


def test_capped_export_replaces_the_folder(spark, scratch):
    target = f"{scratch}/squares"
    rows = spark.range(70).select("id", (F.col("id") * F.col("id")).alias("square"))
    write_capped_parquet(rows, target, 25)
    write_capped_parquet(rows.where("id < 30").repartition(2), target, 12)
    counts = [pq.ParquetFile(p).metadata.num_rows for p in glob.glob(f"{target}/*.parquet")]
    assert sum(counts) == 30 and max(counts) <= 12


def test_inferred_csv_types(spark, scratch):
    path = f"{scratch}/test.csv"
    with open(path, "w") as fh:
        fh.write("shelf,price,label\n7,1.5,tin\n9,2.25,jar\n")
    df = files.inferred_csv_load(spark, path)
    assert df.dtypes == [("shelf", "int"), ("price", "double"), ("label", "string")]
    assert df.count() == 2


def test_csv_report_from_ordered_clicks(spark, scratch):
    csv = f"{scratch}/clicks"
    write_csv(R.day_clicks(spark, R.ORDERED_CLICKS).select(
        "ad_id", "click_timestamp", F.col("user_id").alias("user"), "ip", "country"), csv)
    report = files.csv_top_ads_report(spark, csv).collect()
    assert sorted((r.window_start.minute, r.ad_id, r.rank) for r in report) == [
        (0, "desk", 2), (0, "lamp", 1), (5, "desk", 2), (5, "lamp", 2), (5, "sofa", 1)]


def test_csv_stream_leaderboard_is_sorted(spark, scratch):
    csv = f"{scratch}/incoming"
    clicks = R.day_clicks(spark, R.ON_TIME_CLICKS + [p for b in R.LATE_CLICK_BATCHES for p in b])
    write_csv(clicks.select("ad_id", "click_timestamp", F.col("user_id").alias("user"), "ip", "country").repartition(3), csv)
    board = files.csv_stream_leaderboard(spark, csv, f"{scratch}/out", f"{scratch}/cp", max_files_per_trigger=1).collect()
    assert [(r.window_start.minute, r.ad_id, r.click_count) for r in board] == [
        (0, "lamp", 2), (0, "sofa", 2), (2, "sofa", 3), (2, "desk", 2)]
    assert os.path.isdir(f"{scratch}/cp")


def test_click_csv_keeps_spaces_and_nulls(spark, scratch):
    # Made-up rows with padded text, an empty string and nulls.
    rows = R.clicks(spark, [
        {"ad_id": " ad1 ", "click_timestamp": R.at("2024-08-10 01:02:03"), "user_id": "", "ip": None, "country": "IN "},
        {"ad_id": None, "click_timestamp": None, "user_id": None, "ip": "1.2.3.4", "country": None},
    ])
    write_csv(rows.select("ad_id", "click_timestamp", F.col("user_id").alias("user"), "ip", "country"), f"{scratch}/c")
    from adpulse.sources.files import read_clicks_csv

    back = sorted(read_clicks_csv(spark, f"{scratch}/c").collect(), key=lambda r: r.ip or "")
    # An empty field means null in these files, so the empty user reads back as null.
    assert tuple(back[0]) == (" ad1 ", R.at("2024-08-10 01:02:03"), None, None, "IN ")
    assert tuple(back[1]) == (None, None, None, "1.2.3.4", None)
