"""Decoding topic payloads with reasons, quarantine and publishing."""

from __future__ import annotations

import datetime as dt
import json

from adpulse.functions import messages as msg
from adpulse.sources import tables
from tests import rows as R

# Made-up beacons: valid ones, then broken JSON, missing fields and bad times.
BEACONS = [
    '{"adsId": "ad1", "createdAt": "2024-08-10T01:02:03.456Z"}',
    '{"adsId": " AD1\\t", "createdAt": "2024-08-10T03:02:03.456+02:00"}',
    '{"adsId": "ad1", "cr',
    '[1, 2]',
    '',
    '{"adsId": null, "createdAt": "2024-08-10T01:02:03Z"}',
    '{"createdAt": "2024-08-10T01:02:03Z"}',
    '{"adsId": "ad1"}',
    '{"adsId": "ad1", "createdAt": "2024-02-30T00:00:00Z"}',
    '{"adsId": "ad1", "createdAt": "2024-08-10 01:02:03"}',
    '{"adsId": "ad1", "createdAt": "1723251723"}',
    '{"adsId": "ad1", "createdAt": ""}',
]


def test_click_beacon_reasons(spark):
    decoded = msg.decode_click_beacons(R.messages(spark, "clicks", BEACONS)).orderBy("offset").collect()
    assert [r.reject_reason for r in decoded] == [
        None, None, "bad_json", "bad_json", "bad_json", "missing_field", "missing_field", "missing_field",
        "bad_timestamp", "bad_timestamp", "bad_timestamp", "bad_timestamp",
    ]
    assert decoded[1].ad_id == " AD1\t"
    assert decoded[0].ts == dt.datetime(2024, 8, 10, 1, 2, 3, 456000)
    assert decoded[1].ts == dt.datetime(2024, 8, 10, 1, 2, 3, 456000)


def test_only_one_complete_object_with_text_fields_is_valid(spark):
    # Made-up payloads around one valid beacon.
    good = '{"adsId": "ad1", "createdAt": "2025-03-04T01:02:03Z"}'
    values = [good + "x", good + good, f"{good}, {good}", good.replace('"', "'"), good.replace('"ad1"', "7"),
              good.replace('"ad1"', '{"id": "ad1"}'), f" {good} ", None, "null"]
    decoded = msg.decode_click_beacons(R.messages(spark, "clicks", values)).orderBy("offset").collect()
    assert [r.reject_reason for r in decoded] == ["bad_json"] * 4 + ["missing_field"] * 2 + [None] + ["bad_json"] * 2


def test_broken_payloads_that_begin_well(spark):
    # Made-up payloads: text after the object that closes an array, a number for a time, a field named twice.
    good = '{"adsId": "ad1", "createdAt": "2025-03-04T01:02:03Z"}'
    values = [good + "] trailing", good + '][{"x": 1}]', good + ",1", good + ", 1]", '{"adsId": "a", "createdAt": 1772409600}',
              '{"adsId": "a", "createdAt": {"at": 1}}', good[:-1] + ', "adsId": "ad2"}', good[:-1] + ', "more": [1, {"x": null}]}']
    decoded = msg.decode_click_beacons(R.messages(spark, "clicks", values)).orderBy("offset").collect()
    assert [r.reject_reason for r in decoded] == ["bad_json"] * 4 + ["bad_timestamp"] * 2 + ["bad_json", None]


def test_click_history_fields(spark):
    # Made-up live clicks: full, with nulls, then one wrong field each.
    good = {"click_id": 2**62, "ad_id": " A", "user_id": "u", "ts": "2025-03-04T01:02:03.000004+01:00"}
    values = [good, {"ad_id": None}, {}, good | {"click_id": "7"}, good | {"click_id": 1.5}, good | {"click_id": 2**70}, good | {"user_id": 7},
              good | {"ts": "2025-03-04"}, good | {"ts": 5}]
    decoded = msg.decode_click_history(R.messages(spark, "ad-clicks", [json.dumps(v) for v in values] + ["{"])).orderBy("offset").collect()
    assert [r.reject_reason for r in decoded] == [None] * 3 + ["bad_field"] * 6 + ["bad_json"]
    assert tuple(decoded[0][c] for c in ("click_id", "ad_id", "user_id", "click_timestamp")) == (2**62, " A", "u", dt.datetime(2025, 3, 4, 0, 2, 3, 4))


def test_live_clicks_need_only_the_ad(spark):
    # Made-up ids that do not fit a 64-bit number.
    values = [f'{{"click_id": {x}, "ad_id": "ad1"}}' for x in ('"x"', "1.5", "99999999999999999999999", "null", "[1]")]
    decoded = msg.decode_live_clicks(R.messages(spark, "ad-clicks", values)).collect()
    assert [(r.ad_id, r.reject_reason) for r in decoded] == [("ad1", None)] * 5


def test_live_clicks_read_other_fields_only_on_demand(spark):
    # Made-up live clicks, some of them broken on purpose.
    whole = '{"ad_id": "ad1", "user_id": "u1", "ts": "2025-03-04T01:02:03Z"}'
    values = [whole, f" \t\r\n{whole}\n", '{"ad_id": "ad1", "user_id": 7, "ts": "soon"}', f"[{whole}]", f"\u00a0{whole}", f"{whole}, 1", '"{"', "{}", "", None]
    decoded = msg.decode_live_clicks(R.messages(spark, "ad-clicks", values))
    got = [(r.ad_id, r.user_id, r.ts, r.reject_reason) for r in decoded.orderBy("offset").collect()]
    full = ("ad1", "u1", dt.datetime(2025, 3, 4, 1, 2, 3), None)
    broken = (None, None, None, "bad_json")
    assert got == [full, full, ("ad1", None, None, None), broken, broken, broken, broken, (None, None, None, "missing_field"), broken, broken]
    counted = msg.valid(decoded).groupBy("ad_id").count()._jdf.queryExecution().optimizedPlan().toString()
    assert "ad_id" in counted and "user_id" not in counted and "$[0].ts" not in counted


def test_impression_reasons(spark):
    values = [
        '{"user_id": "u1", "event_id": "ad1", "timestamp": "2024-08-10T01:02:03.123456789-07:00"}',
        '{"user_id": "", "event_id": "ad1", "timestamp": "2024-08-10T01:02:03Z"}',
        '{"event_id": "ad1", "timestamp": "2024-08-10T01:02:03Z"}',
        '{"user_id": "u1", "event_id": "ad1", "timestamp": "not a time"}',
        '{"user_id": "u1", "event_id": "ad1", "timest',
        '{"user_id": "u1", "event_id": "ad1"}',
    ]
    decoded = msg.decode_impressions(R.messages(spark, "impressions", values)).orderBy("offset").collect()
    assert [r.reject_reason for r in decoded] == [None, "missing_field", "missing_field", "bad_timestamp", "bad_json",
                                                   "bad_timestamp"]
    assert decoded[0].ts == dt.datetime(2024, 8, 10, 8, 2, 3, 123456)


def test_beacon_field_names_are_parameters(spark):
    # Made-up payloads with other field names.
    values = ['{"ad": "x", "at": "2024-08-10T01:02:03Z"}', '{"ad": "x"}']
    decoded = msg.decode_click_beacons(R.messages(spark, "clicks", values), ad_field="ad", time_field="at")
    got = [(r.ad_id, r.reject_reason) for r in decoded.orderBy("offset").collect()]
    assert got == [("x", None), ("x", "missing_field")]


def test_keyed_messages_keep_one_partition_per_key(spark, scratch):
    from adpulse.sources.topics import Broker, publish

    # Made-up messages: three keys, some repeated, one without a key.
    values = [f"v{i}" for i in range(12)]
    keys = ["a", "b", "c", "a", "b", "c", "a", None, "b", "c", "a", "b"]
    messages = R.messages(spark, "impressions", values, keys).select("key", "value", "topic")
    publish(messages, Broker(files=f"{scratch}/out", options={"partitions": "3"}))
    rows = spark.read.parquet(f"{scratch}/out").collect()
    by_key = {}
    for r in rows:
        if r.key is None:
            assert r.partition is None
            continue
        by_key.setdefault(bytes(r.key), set()).add(r.partition)
    assert all(len(p) == 1 and 0 <= next(iter(p)) < 3 for p in by_key.values())
    assert len(rows) == 12
