"""Decode and encode topic payloads.

Each decoder adds typed columns and a ``reject_reason`` column that is null
for a usable message and otherwise one of:

* ``bad_json``: the value is not a complete JSON object;
* ``missing_field``: a required field is absent or null (or empty, where the
  payload requires non-empty text);
* ``bad_timestamp``: the time is not a full RFC 3339 date-time.

Only the fields that a decoder needs are read; other fields may hold anything.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adpulse.functions.time import parse_rfc3339

BAD_JSON = "bad_json"
MISSING_FIELD = "missing_field"
BAD_TIMESTAMP = "bad_timestamp"
BAD_FIELD = "bad_field"

def payload_text(value: Column | str = "value") -> Column:
    """Message value as UTF-8 text."""
    value = F.col(value) if isinstance(value, str) else value
    return value.cast("string")


def _once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a costly column that is computed once a row: filters and columns
    that use it are not merged with an exploded value, as with a plain one."""
    return df.select("*", F.explode(F.array(value)).alias(name))


def _field(name: str) -> Column:
    """A field of the parsed payload ``_v``: ``text`` (null for any other JSON
    type) and ``given`` (neither absent nor null)."""
    kind = F.schema_of_variant(F.try_variant_get("_v", f"$[0].{name}", "variant"))
    text = F.when(kind == "STRING", F.try_variant_get("_v", f"$[0].{name}", "string"))
    return F.struct(text.alias("text"), (kind.isNotNull() & (kind != "VOID")).alias("given")).alias(name)


def _with_fields(messages: DataFrame, *fields: str) -> DataFrame:
    """Add ``raw``, the parsed payload ``_v`` and ``_p``, its named fields as
    ``_field`` gives them. ``_p`` is null if the payload is not exactly one
    complete JSON object.

    The payload is parsed once, as the first of two elements of an array whose
    second is a hash of it: anything before, after or missing from the object
    breaks the array or moves the hash. An object that names a field twice is
    refused, since readers would disagree on its value."""
    out = messages.withColumn("raw", payload_text())
    mark = F.xxhash64("raw")
    parsed = F.try_parse_json(F.concat(F.lit("["), "raw", F.lit(","), mark.cast("string"), F.lit("]")))
    out = _once(out, "_v", parsed)
    # Of all JSON values only an object begins with a brace.
    whole = (F.try_variant_get("_v", "$[1]", "long") == mark) & F.ltrim("raw", F.lit(" \t\r\n")).startswith("{")
    return _once(out, "_p", F.when(whole, F.struct(*map(_field, fields))))


def decode_click_beacons(messages: DataFrame, ad_field: str = "adsId", time_field: str = "createdAt") -> DataFrame:
    """Browser clicks: adds ``raw``, ``ad_id`` (the ad field as sent), ``ts``
    (the time field as a UTC instant) and ``reject_reason``."""
    ad, created = F.col(f"_p.{ad_field}.text"), F.col(f"_p.{time_field}")
    reason = (
        F.when(F.col("_p").isNull(), F.lit(BAD_JSON))
        .when(ad.isNull() | ~created["given"], F.lit(MISSING_FIELD))
        .when(F.col("ts").isNull(), F.lit(BAD_TIMESTAMP))
    )
    decoded = _with_fields(messages, ad_field, time_field)
    return decoded.withColumns({"ad_id": ad, "ts": parse_rfc3339(created["text"])}).withColumn("reject_reason", reason).drop("_v", "_p")


def decode_impressions(messages: DataFrame) -> DataFrame:
    """Impression feed: adds ``raw``, ``user_id``, ``ad_id`` (the event_id),
    ``ts`` (UTC, with its fraction) and ``reject_reason``."""
    columns = {"user_id": F.col("_p.user_id.text"), "ad_id": F.col("_p.event_id.text"), "ts": parse_rfc3339("_p.timestamp.text")}
    reason = (
        F.when(F.col("_p").isNull(), F.lit(BAD_JSON))
        .when((F.coalesce("user_id", F.lit("")) == "") | (F.coalesce("ad_id", F.lit("")) == ""), F.lit(MISSING_FIELD))
        .when(F.col("ts").isNull(), F.lit(BAD_TIMESTAMP))
    )
    decoded = _with_fields(messages, "user_id", "event_id", "timestamp")
    return decoded.withColumns(columns).withColumn("reject_reason", reason).drop("_v", "_p")


def decode_live_clicks(messages: DataFrame, require_time: bool = False) -> DataFrame:
    """Live click copies: adds ``raw``, ``ad_id``, ``user_id``, ``ts`` and ``reject_reason``. Only ``ad_id`` is required unless
    ``require_time`` also asks for a parseable ``ts``."""
    needed = ["ad_id", "ts"] if require_time else ["ad_id"]

    def text(name: str) -> Column:
        """Fields that decide nothing are only read where a caller uses them."""
        return F.col(f"_p.{name}.text") if name in needed else F.when(F.col("_p").isNotNull(), _field(name)["text"])

    columns = {"ad_id": text("ad_id"), "user_id": text("user_id"), "ts": parse_rfc3339(text("ts"))}
    reason = F.when(F.col("_p").isNull(), F.lit(BAD_JSON)).when(F.col("ad_id").isNull(), F.lit(MISSING_FIELD))
    if require_time:
        reason = reason.when(~F.col("_p.ts.given"), F.lit(MISSING_FIELD)).when(F.col("ts").isNull(), F.lit(BAD_TIMESTAMP))
    decoded = _with_fields(messages, *needed)
    return decoded.withColumns(columns).withColumn("reject_reason", reason).drop("_v", "_p")


def decode_click_history(messages: DataFrame) -> DataFrame:
    """Live click copies as rows of the click history: adds ``raw``,
    ``click_id``, ``ad_id``, ``user_id``, ``click_timestamp`` and ``reject_reason``.

    An absent or null field is null. ``bad_field`` marks messages with a
    non-null field of another type, or a time that does not parse."""
    fields = ("click_id", "ad_id", "user_id", "ts")
    decoded = _with_fields(messages, *fields)
    # A 64-bit integer is text of digits only once it is read as a long.
    number = F.get_json_object("raw", "$.click_id")
    columns = {
        "click_id": F.when(number.rlike("^-?[0-9]+$"), number.try_cast("long")), "ad_id": F.col("_p.ad_id.text"),
        "user_id": F.col("_p.user_id.text"), "click_timestamp": parse_rfc3339("_p.ts.text"),
    }
    lost = [F.col(f"_p.{f}.given") & F.col(c).isNull() for f, c in zip(fields, columns)]
    quoted = F.col("_p.click_id.text").isNotNull()
    reason = F.when(F.col("_p").isNull(), F.lit(BAD_JSON)).when(lost[0] | lost[1] | lost[2] | lost[3] | quoted, F.lit(BAD_FIELD))
    return decoded.withColumns(columns).withColumn("reject_reason", reason).drop("_v", "_p")


def valid(decoded: DataFrame) -> DataFrame:
    """The decoded messages that are usable."""
    return decoded.where(F.col("reject_reason").isNull())


def rejects(decoded: DataFrame) -> DataFrame:
    """The decoded messages set aside, each with its reason."""
    return decoded.where(F.col("reject_reason").isNotNull())


_JSON_OUT = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


def encode_json(fields: dict[str, Column | str]) -> Column:
    """UTF-8 JSON object of the given fields; times become RFC 3339 UTC text
    with six fraction digits and 'Z'; nulls are written as JSON null."""
    cols = [(F.col(v) if isinstance(v, str) else v).alias(k) for k, v in fields.items()]
    return F.encode(F.to_json(F.struct(*cols), _JSON_OUT), "UTF-8")


def encode_click_beacons(clicks: DataFrame, ad_col: str = "ad_id", ts_col: str = "click_timestamp") -> DataFrame:
    """Click rows as browser click messages: no key, {"adsId", "createdAt"}."""
    return clicks.select(
        F.lit(None).cast("binary").alias("key"),
        encode_json({"adsId": ad_col, "createdAt": ts_col}).alias("value"),
        F.lit("clicks").alias("topic"),
    )


def encode_impressions(impressions: DataFrame) -> DataFrame:
    """Served impressions as feed messages keyed by ad."""
    return impressions.select(
        F.encode(F.col("ad_id"), "UTF-8").alias("key"),
        encode_json({"user_id": "user_id", "event_id": "ad_id", "timestamp": "served_at"}).alias("value"),
        F.lit("impressions").alias("topic"),
    )
