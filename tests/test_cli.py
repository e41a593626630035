"""The command line runs a standalone job end to end."""

from __future__ import annotations

import pytest

from adpulse import cli
from adpulse.session import SCALE_DEFAULTS


@pytest.fixture(autouse=True)
def restore_settings(spark):
    before = {k: spark.conf.get(k, None) for k in SCALE_DEFAULTS}
    yield
    for key, value in before.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


def test_export_and_batch_view_from_the_command_line(spark, mid_dir, scratch):
    assert cli.main(["export", "--input", f"{mid_dir}/click_log.parquet", "--output", f"{scratch}/export"]) == 0
    assert spark.read.parquet(f"{scratch}/export").count() == spark.read.parquet(f"{mid_dir}/click_log.parquet").count()
    assert cli.main(["batch-view", "--clicks", f"{mid_dir}/click_log.parquet", "--impressions",
                     f"{mid_dir}/impression_log.parquet", "--output", f"{scratch}/view",
                     "--cutoff", "2026-03-20T02:00:00Z"]) == 0
    assert spark.read.parquet(f"{scratch}/view").count() > 0


def test_topic_job_from_the_command_line(spark, mid_dir, scratch):
    args = ["live-counter", "--messages", f"{mid_dir}/topic_messages.parquet", "--output", f"{scratch}/live",
            "--checkpoint", f"{scratch}/cp", "--once"]
    assert cli.main(args) == 0
    assert spark.read.parquet(f"{scratch}/live/totals").count() > 0


def _csv(spark, small_dir, target):
    from pyspark.sql import functions as F

    from adpulse.sources.files import write_csv

    clicks = spark.read.parquet(f"{small_dir}/click_log.parquet")
    write_csv(clicks.select("ad_id", "click_timestamp", F.col("user_id").alias("user"), "ip", "country"), target)
    return target


@pytest.mark.parametrize("job", ["top-ads-csv", "csv-leaderboard", "reconcile", "resume-counts", "click-topic-counts",
                                 "impression-sketches", "salted-arrivals"])
def test_every_job_runs_from_the_command_line(spark, small_dir, scratch, job):
    messages = f"{small_dir}/topic_messages.parquet"
    out, cp = f"{scratch}/out", f"{scratch}/cp"
    args = {
        "top-ads-csv": ["--input", _csv(spark, small_dir, f"{scratch}/csv"), "--output", out],
        "csv-leaderboard": ["--input", _csv(spark, small_dir, f"{scratch}/csv"), "--output", out, "--checkpoint", cp,
                            "--once"],
        "reconcile": ["--clicks", f"{small_dir}/click_log.parquet", "--messages", messages, "--output", out],
        "resume-counts": ["--input", small_dir + "/click_log.parquet", "--output", out],
        "click-topic-counts": ["--messages", messages, "--output", out, "--checkpoint", cp, "--once"],
        "impression-sketches": ["--messages", messages, "--output", out, "--checkpoint", cp, "--once"],
        "salted-arrivals": ["--messages", messages, "--output", out, "--checkpoint", cp, "--once"],
    }[job]
    assert cli.main([job, *args]) == 0
    import os

    assert os.path.isdir(out)
