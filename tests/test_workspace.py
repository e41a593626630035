"""Run folders live under the session's shared checkpoint folder."""

from __future__ import annotations

from adpulse.sources.workspace import run_folder, shared_root


def test_run_folders_are_new_and_under_the_checkpoint_folder(spark):
    root = shared_root(spark)
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    assert root == configured.rstrip("/")
    first, second = run_folder(spark, "job"), run_folder(spark, "job")
    assert first != second
    assert first.startswith(f"{root}/adpulse/job-") and second.startswith(f"{root}/adpulse/job-")
