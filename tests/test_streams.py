"""Streaming jobs: drained streams equal batch SQL, late data follows the
watermark, and restarts neither lose nor repeat rows."""

from __future__ import annotations

import os
import time
from collections import Counter

from pyspark.sql import functions as F

from adpulse.plans import integrity, streams
from adpulse.sources.sinks import KeyedUpdates, append_table, compact, run_to_end
from adpulse.streaming import jobs
from adpulse.streaming.matching import IntervalJoin
from adpulse.sources import tables
from tests import rows as R
from tests.support import assert_same_rows


def test_drained_streams_equal_batch_sql(spark, each_dir):
    mid_dir = each_dir
    for job, sql in (
        (streams.click_log_stream_window_counts, streams.CLICK_LOG_STREAM_WINDOW_COUNTS_SQL),
        (streams.topic_click_minute_counts, streams.TOPIC_CLICK_MINUTE_COUNTS_SQL),
        (streams.update_log_compaction, streams.UPDATE_LOG_COMPACTION_SQL),
        (streams.salted_topic_arrival_counts, streams.SALTED_TOPIC_ARRIVAL_COUNTS_SQL),
        (streams.live_click_counter_stream, streams.LIVE_CLICK_COUNTER_STREAM_SQL),
        (streams.stream_valid_click_counts, streams.STREAM_VALID_CLICK_COUNTS_SQL),
        (streams.stream_impression_click_match, streams.STREAM_IMPRESSION_CLICK_MATCH_SQL),
        (streams.stream_top_ads_board, streams.STREAM_TOP_ADS_BOARD_SQL),
    ):
        assert_same_rows(job(spark, mid_dir), mid_dir, sql)


def test_stream_dedupe_keeps_each_impression_once(spark, mid_dir):
    out = streams.stream_click_dedupe(spark, mid_dir).collect()
    clicks = tables.clicks(spark, mid_dir).collect()
    keyed = [r for r in out if r.impression_id is not None and r.click_timestamp is not None]
    assert len(keyed) == len({r.impression_id for r in keyed})
    assert {r.impression_id for r in keyed} == {
        c.impression_id for c in clicks if c.impression_id is not None and c.click_timestamp is not None}
    loose = Counter(r.click_id for r in out if r.impression_id is None or r.click_timestamp is None)
    assert loose == Counter(c.click_id for c in clicks if c.impression_id is None or c.click_timestamp is None)


def test_stream_dedupe_keeps_late_first_clicks(spark, scratch):
    # Made-up clicks in four runs: hours pass, then the only click on "late" comes, and a repeat on "a".
    stream = spark.readStream.schema(tables.CLICK_LOG)
    for clicks in ([("a", "10:00"), ("b", "10:01")], [("c", "13:30")], [("late", "10:05"), ("a", "10:02")], [("d", "14:00"), ("late", "10:05")]):
        rows = [{"impression_id": i, "click_timestamp": R.at(f"2025-03-04 {t}:00")} for i, t in clicks]
        R.clicks(spark, rows).write.mode("append").parquet(f"{scratch}/clicks")
        run_to_end(append_table(jobs.dedupe_stream(stream.parquet(f"{scratch}/clicks"), "10 minutes"), f"{scratch}/out", f"{scratch}/cp"))
    assert sorted(r["impression_id"] for r in spark.read.parquet(f"{scratch}/out").collect()) == ["a", "b", "c", "d", "late"]


def test_stream_salting_equals_batch_salting(spark, mid_dir):
    streamed = Counter(tuple(r) for r in streams.stream_hot_ad_salting(spark, mid_dir).collect())
    from adpulse.plans import skew as skew_jobs

    assert streamed == Counter(tuple(r) for r in skew_jobs.hot_ad_salting(spark, mid_dir).collect())


def _write_batches(spark, folder, batches):
    """Write one file per batch, with file times in batch order."""
    for i, pairs in enumerate(batches):
        R.day_clicks(spark, pairs).coalesce(1).write.mode("append").parquet(folder)
        stamp = time.time() - 1000 + 10 * i
        for name in os.listdir(folder):
            path = os.path.join(folder, name)
            if name.endswith(".parquet") and os.path.getmtime(path) > time.time() - 900:
                os.utime(path, (stamp, stamp))


def test_late_rows_revise_open_windows_and_drop_from_closed(spark, scratch):
    folder = f"{scratch}/days"
    _write_batches(spark, folder, [R.ON_TIME_CLICKS, *R.LATE_CLICK_BATCHES])
    sink = streams.count_late_clicks(spark, folder, f"{scratch}/out", f"{scratch}/cp", size="2 minutes", delay="1 minute")
    got = {(r.window_start.minute, r.ad_id): r.click_count for r in streams.late_counts_table(spark, sink).collect()}
    assert got == {(0, "lamp"): 2, (0, "sofa"): 1, (2, "desk"): 2, (2, "sofa"): 3}


def test_no_watermark_counts_every_late_row(spark, scratch):
    folder = f"{scratch}/days"
    _write_batches(spark, folder, [R.ON_TIME_CLICKS, *R.LATE_CLICK_BATCHES])
    stream = spark.readStream.schema(tables.CLICK_LOG).option("maxFilesPerTrigger", 1).parquet(folder)
    counts = jobs.watermarked_window_counts(stream, "2 minutes", None)
    sink = jobs.upsert_window_counts(counts, f"{scratch}/out", f"{scratch}/cp")
    got = {(r.window_start.minute, r.ad_id): r.click_count for r in sink.latest(spark, jobs.WINDOW_COUNT_SCHEMA).collect()}
    assert got == {(0, "lamp"): 2, (0, "sofa"): 2, (2, "desk"): 2, (2, "sofa"): 3}


def test_tables_keep_batches_whose_commits_are_deleted(spark, scratch):
    # One click a file, more micro-batches than the checkpoint remembers.
    folder, setting = f"{scratch}/days", "spark.sql.streaming.minBatchesToRetain"
    _write_batches(spark, folder, [[(f"ad{i}", f"0{i}:00")] for i in range(8)])
    before = spark.conf.get(setting)
    spark.conf.set(setting, "2")
    try:
        sink = streams.count_late_clicks(spark, folder, f"{scratch}/out", f"{scratch}/cp", size="2 minutes", delay="1 hour")
    finally:
        spark.conf.set(setting, before)
    assert len([f for f in os.listdir(f"{scratch}/cp/commits") if f.isdigit()]) < 8
    assert {r.ad_id for r in streams.late_counts_table(spark, sink).collect()} == {f"ad{i}" for i in range(8)}
    folded = compact(spark, sink.path, f"{scratch}/folded", jobs.WINDOW_KEYS, jobs.WINDOW_COUNT_SCHEMA, f"{scratch}/cp")
    assert folded.count() == 8


def test_late_drop_audit_finds_what_the_stream_dropped(spark, scratch):
    folder = f"{scratch}/days"
    _write_batches(spark, folder, [R.ON_TIME_CLICKS, *R.LATE_CLICK_BATCHES])
    sink = streams.count_late_clicks(spark, folder, f"{scratch}/out", f"{scratch}/cp", size="2 minutes", delay="1 minute")
    raw = spark.read.parquet(folder)
    audit = streams.late_drop_audit(raw, streams.late_counts_table(spark, sink), size="2 minutes").collect()
    assert [(r.ad_id, r.raw_count, r.streamed_count, r.dropped) for r in audit] == [("sofa", 2, 1, 1)]


def test_scheduled_runs_resume_without_loss_or_repeats(spark, scratch, mid_dir):
    clicks = tables.clicks(spark, mid_dir)
    landing, table = f"{scratch}/landing", f"{scratch}/table"
    cut = F.lit(R.at("2026-03-15 00:00:00"))
    parts = [clicks.where(F.col("received_at") < cut), clicks.where(F.col("received_at") >= cut)]
    for part in parts:
        part.write.mode("append").parquet(landing)
        result = streams.resume_hourly_counts(spark, landing, table)
        present = spark.read.schema(tables.CLICK_LOG).parquet(landing)
        expected = jobs.watermarked_window_counts(present, "1 hour", None)
        assert Counter(tuple(r) for r in result.collect()) == Counter(tuple(r) for r in expected.collect())
    again = streams.resume_hourly_counts(spark, landing, table)
    assert Counter(tuple(r) for r in again.collect()) == Counter(tuple(r) for r in result.collect())


def test_replayed_batch_overwrites_its_folder(spark, scratch):
    sink = KeyedUpdates(f"{scratch}/log", jobs.WINDOW_KEYS)
    t = R.at("2024-08-10 01:00:00")
    t2 = R.at("2024-08-10 01:01:00")
    batch = spark.createDataFrame([(t, t2, "a", 3)], jobs.WINDOW_COUNT_SCHEMA)
    sink.write_batch(batch, 0)
    sink.write_batch(spark.createDataFrame([(t, t2, "a", 5)], jobs.WINDOW_COUNT_SCHEMA), 1)
    sink.write_batch(spark.createDataFrame([(t, t2, "a", 5)], jobs.WINDOW_COUNT_SCHEMA), 1)
    assert [r.click_count for r in sink.latest(spark, jobs.WINDOW_COUNT_SCHEMA).collect()] == [5]
    assert sink.read_log(spark, jobs.WINDOW_COUNT_SCHEMA).count() == 2


def test_latest_totals_are_found_without_sorting(spark, scratch):
    sink = KeyedUpdates(f"{scratch}/log", jobs.WINDOW_KEYS)
    t, t2 = R.at("2024-08-10 01:00:00"), R.at("2024-08-10 01:01:00")
    batches = [[(t, t2, "a", 3), (None, None, None, 1), (t, t2, None, 2)], [(t, t2, "a", None), (None, t2, None, 4)], []]
    for n, rows in enumerate(batches):
        sink.write_batch(spark.createDataFrame(rows, jobs.WINDOW_COUNT_SCHEMA), n)
    latest = sink.latest(spark, jobs.WINDOW_COUNT_SCHEMA)
    assert {tuple(r) for r in latest.collect()} == {(t, t2, "a", None), (None, t2, None, 4), (t, t2, None, 2)}
    plan = latest._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" in plan and "SortAggregate" not in plan


def test_micro_batch_is_stored_in_as_many_files_as_it_needs(spark, mid_dir, scratch):
    from pathlib import Path

    counts = jobs.watermarked_window_counts(tables.stream_table(spark, mid_dir, "click_log"), "1 day", None)
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    sink = jobs.upsert_window_counts(counts, f"{scratch}/log", f"{scratch}/cp")
    assert len(list(Path(sink.path, "batch_id=0").glob("part-*"))) == 1
    assert spark.conf.get("spark.sql.adaptive.enabled") == adaptive
    assert Counter(tuple(r) for r in sink.latest(spark, jobs.WINDOW_COUNT_SCHEMA).collect()) == Counter(
        tuple(r) for r in jobs.watermarked_window_counts(tables.clicks(spark, mid_dir), "1 day", None).collect())


def test_stream_match_equals_batch_match(spark, mid_dir):
    batch = integrity.click_impression_match(spark, mid_dir).select("click_id", "impression_id", "click_timestamp")
    streamed = streams.stream_impression_click_match(spark, mid_dir).select("click_id", "impression_id", "click_timestamp")
    assert Counter(tuple(r) for r in batch.collect()) == Counter(tuple(r) for r in streamed.collect())


def test_complete_output_to_memory(spark, mid_dir):
    from adpulse.sources.sinks import run_to_end, write_complete

    stream = tables.stream_table(spark, mid_dir, "click_log")
    counts = jobs.watermarked_window_counts(stream, "1 day", None)
    run_to_end(write_complete(counts, "memory", {"availableNow": True}, name="daily_board"))
    assert spark.table("daily_board").count() == counts.sparkSession.read.parquet(
        f"{mid_dir}/click_log.parquet").where("ad_id is not null and click_timestamp is not null").select(
        F.window("click_timestamp", "1 day"), "ad_id").distinct().count()


def test_topic_jobs_resume_without_loss_or_repeats(spark, mid_dir, scratch):
    topic = tables.messages(spark, mid_dir)
    cut = F.lit(R.at("2026-03-16 00:00:00"))
    landing = f"{scratch}/messages"
    topic.where(F.col("timestamp") < cut).write.parquet(landing)
    broker = streams.Broker(files=landing)
    live = streams.count_live_clicks(spark, broker, f"{scratch}/live", f"{scratch}/live_cp")
    log = streams.ingest_sketches(spark, broker, f"{scratch}/sk", f"{scratch}/sk_cp")
    first = live.latest(spark, jobs.AD_COUNT_SCHEMA).count()
    assert first > 0

    topic.where(F.col("timestamp") >= cut).write.mode("append").parquet(landing)
    live = streams.count_live_clicks(spark, broker, f"{scratch}/live", f"{scratch}/live_cp")
    log = streams.ingest_sketches(spark, broker, f"{scratch}/sk", f"{scratch}/sk_cp")
    # A third run with nothing new changes nothing.
    live = streams.count_live_clicks(spark, broker, f"{scratch}/live", f"{scratch}/live_cp")

    assert_same_rows(live.latest(spark, jobs.AD_COUNT_SCHEMA), mid_dir, streams.LIVE_CLICK_COUNTER_STREAM_SQL)
    resumed = {(r.ad_id, r.bucket_start): r.users_estimate for r in log.merged(spark).collect()}
    at_once = {(r.ad_id, r.bucket_start): r.users_estimate for r in streams.impression_sketch_ingest(spark, mid_dir).collect()}
    assert resumed == at_once


def test_compaction_keeps_the_latest_total_and_is_stable(spark, scratch):
    from adpulse.sources.sinks import compact

    sink = KeyedUpdates(f"{scratch}/log", jobs.WINDOW_KEYS)
    t1, t2, t3 = R.at("2024-08-10 01:00:00"), R.at("2024-08-10 01:01:00"), R.at("2024-08-10 01:02:00")
    batches = [[(t1, t2, "a", 1), (t1, t2, "b", 2)], [(t1, t2, "a", 4)], [(t2, t3, "a", 1), (t1, t2, "b", 7)]]
    for n, rows in enumerate(batches):
        sink.write_batch(spark.createDataFrame(rows, jobs.WINDOW_COUNT_SCHEMA), n)
    once = compact(spark, sink.path, f"{scratch}/c1", jobs.WINDOW_KEYS, jobs.WINDOW_COUNT_SCHEMA)
    got = {(r.window_start, r.ad_id): r.click_count for r in once.collect()}
    assert got == {(t1, "a"): 4, (t1, "b"): 7, (t2, "a"): 1}
    # Compacting the compacted table again (as a single batch) gives the same rows.
    again_log = KeyedUpdates(f"{scratch}/log2", jobs.WINDOW_KEYS)
    again_log.write_batch(once, 0)
    twice = compact(spark, again_log.path, f"{scratch}/c2", jobs.WINDOW_KEYS, jobs.WINDOW_COUNT_SCHEMA)
    assert Counter(tuple(r) for r in twice.collect()) == Counter(tuple(r) for r in once.collect())
    # The batch folders stay readable after the compaction.
    assert sink.read_log(spark, jobs.WINDOW_COUNT_SCHEMA).count() == 5


def test_salted_clicks_spread_the_hot_ad_over_partitions(spark, mid_dir, scratch):
    from adpulse.operators import skew

    hot = skew.hot_keys(tables.clicks(spark, mid_dir), 0.05)
    broker = streams.Broker(files=f"{scratch}/messages", options={"partitions": "12"})
    streams.publish_salted_clicks(spark, tables.stream_table(spark, mid_dir, "click_log"), hot, broker, f"{scratch}/cp")
    published = spark.read.parquet(f"{scratch}/messages").select(F.col("key").cast("string").alias("k"), "partition")
    ads = published.select(F.substring_index("k", ":", 1).alias("ad"), "partition").distinct()
    spread = {r.ad: r.n for r in ads.groupBy("ad").agg(F.count("partition").alias("n")).collect()}
    assert spread["ad000007"] > 1
    assert all(n == 1 for ad, n in spread.items() if ad != "ad000007")


def test_readers_see_only_committed_batches(spark, mid_dir, scratch):
    import os

    stream = tables.stream_table(spark, mid_dir, "click_log")
    counts = jobs.watermarked_window_counts(stream, "1 day", None)
    sink = jobs.upsert_window_counts(counts, f"{scratch}/log", f"{scratch}/cp")
    full = sink.latest(spark, jobs.WINDOW_COUNT_SCHEMA).count()
    assert full > 0
    # Simulate a crash after batch 0 wrote its folder but before the stream
    # committed it: readers must not see that batch yet.
    os.remove(f"{scratch}/cp/commits/0")
    assert sink.latest(spark, jobs.WINDOW_COUNT_SCHEMA).count() == 0
    # Without the checkpoint, a reader sees every folder.
    assert KeyedUpdates(sink.path, jobs.WINDOW_KEYS).latest(spark, jobs.WINDOW_COUNT_SCHEMA).count() == full


def test_compaction_with_checkpoint_folds_only_committed_batches(spark, mid_dir, scratch):
    import os

    from adpulse.sources.sinks import compact

    stream = tables.stream_table(spark, mid_dir, "click_log")
    sink = jobs.upsert_window_counts(jobs.watermarked_window_counts(stream, "1 day", None), f"{scratch}/log",
                                     f"{scratch}/cp")
    os.remove(f"{scratch}/cp/commits/0")
    folded = compact(spark, sink.path, f"{scratch}/c", jobs.WINDOW_KEYS, jobs.WINDOW_COUNT_SCHEMA, sink.checkpoint)
    assert folded.count() == 0


def test_readers_start_from_the_newest_complete_compaction(spark, scratch):
    from pathlib import Path

    sink = KeyedUpdates(f"{scratch}/log", ["ad_id"], f"{scratch}/cp", compact_every=3)
    commits = Path(scratch, "cp", "commits")
    commits.mkdir(parents=True)

    def latest():
        return {r.ad_id: r.click_count for r in sink.latest(spark, jobs.AD_COUNT_SCHEMA).collect()}

    expected = {}
    for batch in range(8):
        totals = {f"ad{batch % 4}": batch + 1, "hot": 10 * batch}
        expected |= totals
        sink.write_batch(spark.createDataFrame(list(totals.items()), jobs.AD_COUNT_SCHEMA), batch)
        (commits / str(batch)).write_text("v1")
        assert latest() == expected
    assert {r.batch_id for r in sink.read_log(spark, jobs.AD_COUNT_SCHEMA).collect()} == {5, 6, 7}
    # A compaction that was cut short left rows but no marker.
    cut = spark.createDataFrame([("hot", -1)], jobs.AD_COUNT_SCHEMA)
    cut.write.parquet(f"{scratch}/log-compacted/batch_id=7")
    assert latest() == expected
    sink.compact(spark, jobs.AD_COUNT_SCHEMA)
    assert latest() == expected


def test_interval_join_over_micro_batches(spark, scratch):
    def arrive(clicks, impressions):
        spark.createDataFrame(clicks, "click_id long, impression_id string, click_timestamp timestamp").selectExpr(
            "click_id", "'ad' AS ad_id", "click_timestamp", "impression_id").coalesce(1).write.mode("append").parquet(f"{scratch}/clicks")
        spark.createDataFrame(impressions, "impression_id string, served_at timestamp").coalesce(1).write.mode("append").parquet(f"{scratch}/served")
        join = IntervalJoin(spark, f"{scratch}/out", f"{scratch}/checkpoint", "10 minutes", "1 hour")
        streamed = [spark.readStream.schema(tables.SCHEMAS[t]).parquet(f"{scratch}/{d}") for t, d in (("click_log", "clicks"), ("impression_log", "served"))]
        query = join.start(*streamed)
        run_to_end(query)
        assert not any(p.stateOperators for p in query.recentProgress), "rows must not be held in executor memory between batches"
        return sorted(r.click_id for r in join.matches().collect()), sorted(r.impression_id for r in join.open_rows().collect())

    def t(minute):
        return R.at(f"2024-08-10 {minute // 60:02d}:{minute % 60:02d}:00")

    # Made-up rows. Click 1 comes twice, 2 comes before its impression, 3 is too late for its own, 4 names nothing.
    first = arrive([(1, "a", t(605)), (1, "a", t(605)), (2, "b", t(606)), (3, "c", t(611)), (4, None, t(605))],
                   [("a", t(600)), ("a", t(600)), ("c", t(600)), ("old", t(30)), (None, t(600))])
    assert first == ([1, 1], ["a", "a", "b", "c"])
    # A repeated impression matches nothing twice; a click may name an impression of an earlier batch.
    second = arrive([(5, "a", t(610)), (6, "old", t(35))], [("b", t(604)), ("a", t(600))])
    assert second == ([1, 1, 2, 5], ["a", "b", "c"])
    # Once both streams are far ahead, all that went before is forgotten.
    assert arrive([(7, "x", t(900))], [("y", t(900))]) == ([1, 1, 2, 5], ["x", "y"])
    assert arrive([(8, "a", t(609))], [("x", t(895))]) == ([1, 1, 2, 5, 7], ["x", "y"])
