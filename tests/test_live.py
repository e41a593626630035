"""The click gate and the click archive over several micro-batches, with late rows and restarts."""

from __future__ import annotations

import datetime as dt
import hashlib
import hmac
import json
from collections import Counter

from pyspark.sql import functions as F

from adpulse.operators import integrity
from adpulse.plans import live, streams
from adpulse.sources import tables
from adpulse.sources.sinks import run_to_end
from adpulse.sources.topics import Broker
from adpulse.sources.versions import VersionedTable
from adpulse.streaming.gate import ClickGate
from adpulse.streaming.jobs import AD_COUNT_SCHEMA, WINDOW_COUNT_SCHEMA
from adpulse.streaming.spreading import HotAdSpreader
from tests import rows as R
from tests.support import assert_same_rows

KEY = "made-up-key"


def test_gate_and_archive_equal_batch_sql(spark, each_dir):
    assert_same_rows(live.live_click_gate(spark, each_dir), each_dir, live.LIVE_CLICK_GATE_SQL)
    assert_same_rows(live.live_click_archive(spark, each_dir), each_dir, live.LIVE_CLICK_ARCHIVE_SQL)


def _click(number: int, impression: str | None, at: str, signed: bool = True) -> dict:
    signature = hmac.new(KEY.encode(), (impression or "").encode(), hashlib.sha256).hexdigest() if signed else "forged"
    return {"click_id": number, "impression_id": impression, "click_timestamp": R.at(f"2025-03-{at}"), "signature": signature,
            "received_at": R.at("2025-03-01 00:00:00"), "ip": "192.0.2.1"}


def _view(impression: str, at: str) -> dict:
    return {"impression_id": impression, "ad_id": f"ad-{impression}", "served_at": R.at(f"2025-03-{at}"), "page_url": "p"}


def test_gate_over_late_clicks_late_impressions_and_restarts(spark, scratch):
    # Made-up clicks and impressions of four runs, each a restart on the same checkpoint.
    runs = [
        ([_click(1, "a", "04 10:01:00"), _click(2, "late", "04 10:02:00"), _click(3, "a", "04 10:01:30"), _click(4, "b", "04 10:00:00", signed=False),
          _click(5, None, "04 10:00:00"), _click(6, "never", "04 09:00:00")], [_view("a", "04 10:00:00"), _view("a", "04 10:00:00"), _view("b", "04 10:00:00")]),
        ([_click(7, "a", "04 10:09:00"), _click(8, "b", "04 10:11:00")], [_view("late", "04 10:00:00")]),
        # A day and a half later: a click that comes late, and one around midnight.
        ([_click(9, "b", "04 10:05:00"), _click(10, "c", "06 00:01:00"), _click(2, "late", "04 10:02:00")], [_view("c", "05 23:59:00")]),
        ([_click(11, "d", "07 12:00:00")], [_view("d", "07 12:00:00"), _view("c", "05 23:59:00")]),
    ]
    gate = ClickGate(spark, f"{scratch}/gate", f"{scratch}/checkpoint", KEY)
    for name, schema in (("clicks", tables.CLICK_LOG), ("views", tables.IMPRESSION_LOG)):
        spark.createDataFrame([], schema).write.parquet(f"{scratch}/{name}")
    seen = 0
    for clicks, views in runs:
        R.clicks(spark, clicks).write.mode("append").parquet(f"{scratch}/clicks")
        R.impressions(spark, views).write.mode("append").parquet(f"{scratch}/views")
        run_to_end(gate.start(spark.readStream.schema(tables.CLICK_LOG).parquet(f"{scratch}/clicks"),
                              spark.readStream.schema(tables.IMPRESSION_LOG).parquet(f"{scratch}/views")))
        seen += len(clicks)
        assert gate.admitted().count() + gate.refused(ended=True).count() == seen
    admitted = {r["impression_id"]: (r["ad_id"], r["click_timestamp"].minute) for r in gate.admitted().collect()}
    assert admitted == {"a": ("ad-a", 1), "late": ("ad-late", 2), "b": ("ad-b", 5), "c": ("ad-c", 1), "d": ("ad-d", 0)}
    reasons = Counter((r["click_id"], r["reason"]) for r in gate.refused().collect())
    assert reasons == Counter([(3, "repeat"), (4, "bad_signature"), (5, "bad_signature"), (7, "repeat"), (2, "repeat"), (6, "unmatched"), (8, "unmatched")])


def test_gate_in_several_batches_keeps_the_law(spark, mid_dir, scratch):
    clicks, views = tables.clicks(spark, mid_dir), tables.impressions(spark, mid_dir)
    gate = ClickGate(spark, f"{scratch}/gate", f"{scratch}/checkpoint", live.SIGNING_KEY)
    days = [R.at(f"2026-{d} 00:00:00") for d in ("03-01", "03-12", "03-20", "04-20")]
    for i, (start, end) in enumerate(zip(days, days[1:])):
        # Impressions arrive in another order than clicks.
        clicks.where(F.col("received_at").between(start, end - dt.timedelta(microseconds=1))).write.mode("append").parquet(f"{scratch}/clicks")
        shifted = [d + dt.timedelta(hours=20 if i else 0) for d in (start, end)]
        views.where(F.col("served_at").between(shifted[0], end + dt.timedelta(hours=20, microseconds=-1))).write.mode("append").parquet(f"{scratch}/views")
        run_to_end(gate.start(spark.readStream.schema(tables.CLICK_LOG).parquet(f"{scratch}/clicks"),
                              spark.readStream.schema(tables.IMPRESSION_LOG).parquet(f"{scratch}/views")))
    assert gate.admitted().count() + gate.refused(ended=True).count() == clicks.count()
    genuine = integrity.annotate_checks(clicks, views, live.SIGNING_KEY).where("signed and matched").select("impression_id").distinct()
    found = gate.admitted().select("impression_id")
    assert found.count() == found.distinct().count() == genuine.count()
    assert genuine.exceptAll(found).count() == 0


def test_archive_logs_each_click_once(spark, scratch):
    # Made-up live clicks; the second is delivered again much later, and one has no time.
    def message(number, ts="2025-03-04T00:00:00Z", **more):
        return json.dumps({"click_id": number, "ad_id": "ad1", "user_id": None, "ts": ts} | more)

    batches = [[message(1), message(2), message(2), "{", message("x")], [message(3, "2025-01-01T00:00:00Z"), message(4, None), message(2)],
               [message(2), message(4, None), message(2, ad_id="ad2"), message(5)]]
    broker = Broker(files=f"{scratch}/topic")
    for values in batches:
        R.messages(spark, "ad-clicks", values).write.mode("append").parquet(broker.files)
        archive = live.archive_clicks(spark, broker, f"{scratch}/history", f"{scratch}/checkpoint")
    want = Counter({(1, "ad1"): 1, (2, "ad1"): 1, (3, "ad1"): 1, (4, "ad1"): 1, (2, "ad2"): 1, (5, "ad1"): 1})
    assert Counter((r["click_id"], r["ad_id"]) for r in archive.clicks().collect()) == want
    assert Counter(r["reason"] for r in archive.rejects().collect()) == {"bad_json": 1, "bad_field": 1}
    # Reading the whole topic again, with a new checkpoint, adds no row.
    again = live.archive_clicks(spark, broker, f"{scratch}/history", f"{scratch}/second")
    assert again.clicks().count() == 6


def test_readers_find_one_whole_version(spark, scratch):
    table = VersionedTable(spark, f"{scratch}/table", AD_COUNT_SCHEMA)
    assert table.read().count() == 0

    def rows(n):
        return spark.createDataFrame([(f"ad{i}", n) for i in range(n)], AD_COUNT_SCHEMA)

    for n in range(1, 7):
        before = table.read().collect()
        assert table.stage(rows(99)) == n - 1  # A refresh that broke off before its marker.
        assert table.read().collect() == before
        reader = table.read()
        table.publish(rows(n))
        assert {r["click_count"] for r in table.read().collect()} == {n} and table.read().count() == n
        assert reader.count() == table.read(back=1).count() == n - 1


def test_latest_leaves_out_old_messages_across_restarts(spark, scratch):
    broker = Broker(files=f"{scratch}/topic")
    for values, total in ((["ad1", "ad1:3"], 0), (["ad1:1", "ad2"], 2), ([], 2), (["ad1"], 3)):
        # Offsets go on where the part before ended, as a broker would give them.
        offset = spark.read.parquet(broker.files).count() if total else 0
        R.messages(spark, "clicks-salted", values).withColumn("offset", F.col("offset") + offset).write.mode("append").parquet(broker.files)
        board = streams.count_salted_arrivals(spark, broker, f"{scratch}/out", f"{scratch}/cp", trigger={"availableNow": True}, starting_offsets="latest")
        assert (board.read(spark, WINDOW_COUNT_SCHEMA).agg(F.sum("click_count")).first()[0] or 0) == total


def test_hot_ads_are_learned_and_cool_down(spark, scratch):
    # Made-up clicks: "hot" holds most of days 1 to 3, then nothing; "none" has no click id.
    def day(d, hot, cold):
        ads = ["hot"] * hot + [f"cold{i}" for i in range(cold)]
        return [{"click_id": 1000 * d + i, "ad_id": ad, "received_at": R.at(f"2025-03-{d:02} 10:00:00")} for i, ad in enumerate(ads)]

    days = {d: day(d, 60 if d <= 3 else 2, 40) for d in (1, 2, 3, 4, 10, 11, 12)}
    spreader = HotAdSpreader(spark, f"{scratch}/spread")
    for batch_id, rows in enumerate([days[1], days[2] + days[3], days[4], days[10], days[11] + days[12]]):
        spreader.spread(R.clicks(spark, rows), batch_id)
        spreader.spread(R.clicks(spark, rows), batch_id)  # A replay changes nothing.
    keys = {}
    for r in spreader.clicks().collect():
        keys.setdefault((r["ad_id"], r["received_at"].day), []).append(r["partition_key"])
    assert sum(map(len, keys.values())) == sum(map(len, days.values()))
    salted = {d for d in days if keys["hot", d][0] != "hot"}
    # On day 11 the week before holds days 4 and 10: 4 of 84 clicks are under the limit.
    assert salted == {2, 3, 4, 10}
    assert len(set(keys["hot", 2])) == 10 and set(keys["cold1", 2]) == {"cold1"}
