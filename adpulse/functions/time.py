"""Time expressions that do not depend on the session time zone.

All bucket floors are computed on microseconds since the Unix epoch, so a
minute, hour or day bucket is the same UTC bucket whatever
``spark.sql.session.timeZone`` says. Months go through a UTC calendar date.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
GRAIN_MICROS = {
    "second": MICROS_PER_SECOND,
    "minute": 60 * MICROS_PER_SECOND,
    "hour": 3_600 * MICROS_PER_SECOND,
    "day": 86_400 * MICROS_PER_SECOND,
}
DAY_MICROS = GRAIN_MICROS["day"]

# Full RFC 3339 date-time: date, 'T', time, optional fraction, then 'Z' or a
# numeric offset. The letters may be lower case, as the RFC allows.
RFC3339_PATTERN = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[Tt][0-9]{2}:[0-9]{2}:[0-9]{2}"
    r"(\.[0-9]{1,9})?([Zz]|[+-][0-9]{2}:[0-9]{2})$"
)
RFC3339_PARSE_FORMAT = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSSSSS]XXX"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_time(ts: Column | str, grain: str) -> Column:
    """Floor a timestamp to a UTC bucket: 'second', 'minute', 'hour', 'day',
    'month' or 'year'. Null stays null."""
    ts = _col(ts)
    us = F.unix_micros(ts)
    if grain in GRAIN_MICROS:
        return F.timestamp_micros(us - F.pmod(us, F.lit(GRAIN_MICROS[grain])))
    if grain in ("month", "year"):
        day = F.date_from_unix_date(((us - F.pmod(us, F.lit(DAY_MICROS))) / F.lit(DAY_MICROS)).cast("int"))
        first = F.trunc(day, grain)
        return F.timestamp_micros(F.unix_date(first).cast("long") * F.lit(DAY_MICROS))
    raise ValueError(f"unknown time grain: {grain!r}")


def next_period(ts: Column | str, grain: str) -> Column:
    """Start of the UTC period after the one holding ``ts``."""
    start = floor_time(ts, grain)
    if grain in GRAIN_MICROS:
        return F.timestamp_micros(F.unix_micros(start) + F.lit(GRAIN_MICROS[grain]))
    day = F.date_from_unix_date((F.unix_micros(start) / F.lit(DAY_MICROS)).cast("int"))
    months = 1 if grain == "month" else 12
    return F.timestamp_micros(F.unix_date(F.add_months(day, months)).cast("long") * F.lit(DAY_MICROS))


def utc_day(ts: Column | str) -> Column:
    """UTC midnight of the timestamp's day."""
    return floor_time(ts, "day")


def parse_rfc3339(text: Column | str) -> Column:
    """Parse RFC 3339 text to a UTC instant; anything else gives null.

    The shape is checked first, so lenient forms (no offset, a space for 'T',
    bare numbers) are refused; impossible dates fail the parse itself."""
    text = _col(text)
    return F.when(
        text.rlike(RFC3339_PATTERN),
        F.try_to_timestamp(text, F.lit(RFC3339_PARSE_FORMAT)),
    )


def as_utc(value: str | _dt.datetime) -> _dt.datetime:
    """Read a parameter as an aware UTC datetime; naive values are UTC."""
    if isinstance(value, str):
        value = _dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=_dt.timezone.utc)
    return value.astimezone(_dt.timezone.utc)


def utc_literal(value: str | _dt.datetime) -> Column:
    """A timestamp literal for a UTC instant, independent of the session zone."""
    instant = as_utc(value)
    micros = round((instant - _dt.datetime(1970, 1, 1, tzinfo=_dt.timezone.utc)) / _dt.timedelta(microseconds=1))
    return F.timestamp_micros(F.lit(micros))


def floor_param(value: str | _dt.datetime, grain: str) -> _dt.datetime:
    """Floor a parameter instant to a UTC bucket on the Python side."""
    instant = as_utc(value)
    epoch = _dt.datetime(1970, 1, 1, tzinfo=_dt.timezone.utc)
    micros = (instant - epoch) // _dt.timedelta(microseconds=1)
    step = GRAIN_MICROS[grain]
    return epoch + _dt.timedelta(microseconds=micros - micros % step)


def iso_z(value: str | _dt.datetime) -> str:
    """Format an instant as 'yyyy-MM-ddTHH:mm:ssZ'."""
    return as_utc(value).strftime("%Y-%m-%dT%H:%M:%SZ")


def interval_micros(size: str) -> int:
    """Length of a simple interval such as '5 minutes' or '1 hour'."""
    amount, unit = size.split()
    unit = unit.lower().rstrip("s")
    if unit not in GRAIN_MICROS:
        raise ValueError(f"unsupported interval: {size!r}")
    return int(amount) * GRAIN_MICROS[unit]


def window_bounds(ts: Column | str, size: str) -> tuple[Column, Column]:
    """Start and end of the epoch-aligned tumbling window holding ``ts``."""
    step = interval_micros(size)
    us = F.unix_micros(_col(ts))
    start = us - F.pmod(us, F.lit(step))
    return F.timestamp_micros(start), F.timestamp_micros(start + F.lit(step))
