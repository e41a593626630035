"""Click counts in time windows, rollups to coarser periods, and the
advertiser's clicks-per-period query.

Counting is a hash aggregation with a partial (map-side) step, so a hot ad
costs one row per task before the shuffle; no salting is needed for counts.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.functions.time import as_utc, floor_time, interval_micros, utc_literal

EPOCH = _dt.datetime(1970, 1, 1, tzinfo=_dt.timezone.utc)

ROLLUP_GRAINS = ("hour", "day", "month")


def _present(df: DataFrame, *cols: str) -> DataFrame:
    cond = None
    for c in cols:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return df.where(cond)


def window_counts(
    events: DataFrame,
    size: str = "5 minutes",
    key: str = "ad_id",
    ts: str = "click_timestamp",
    count_name: str = "click_count",
) -> DataFrame:
    """Rows per key and epoch-aligned tumbling window ``[start, end)``.

    Rows with a null key or time are not counted; empty windows give no row.
    Works on batch and streaming input alike."""
    w = F.window(F.col(ts), size)
    return (
        _present(events, key, ts)
        .groupBy(w.alias("window"), F.col(key))
        .agg(F.count(F.lit(1)).alias(count_name))
        .select(
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            F.col(key),
            F.col(count_name),
        )
    )


def flatten_window(df: DataFrame, column: str = "window") -> DataFrame:
    """Replace a window struct with ``window_start`` and ``window_end``."""
    rest = [c for c in df.columns if c != column]
    return df.select(
        F.col(f"{column}.start").alias("window_start"), F.col(f"{column}.end").alias("window_end"), *rest
    )


def with_time_bucket(df: DataFrame, grain: str = "minute", ts: str = "served_at", name: str = "bucket_start") -> DataFrame:
    """Add the UTC bucket of each row as its own column, next to the key."""
    return df.withColumn(name, floor_time(ts, grain))


def filter_range(df: DataFrame, start, end, ts: str, key_value: str | None = None, key: str = "ad_id") -> DataFrame:
    """Rows with ``start <= ts <= end`` (both ends included), optionally of
    one key. A reversed range keeps nothing. Both tests are plain
    comparisons on stored columns, so they reach the Parquet scan."""
    cond = (F.col(ts) >= utc_literal(start)) & (F.col(ts) <= utc_literal(end))
    if key_value is not None:
        cond = cond & (F.col(key) == F.lit(key_value))
    return df.where(cond)


def period_counts(
    events: DataFrame, grain: str, key: str = "ad_id", ts: str = "click_timestamp", count_name: str = "click_count"
) -> DataFrame:
    """Rows per key and UTC calendar period ('minute', 'hour', 'day', 'month')."""
    return (
        _present(events, key, ts)
        .groupBy(floor_time(ts, grain).alias("period_start"), F.col(key))
        .agg(F.count(F.lit(1)).alias(count_name))
    )


def rollup_counts(
    fine_counts: DataFrame,
    grains: Sequence[str] = ROLLUP_GRAINS,
    key: str = "ad_id",
    period: str = "period_start",
    count_name: str = "click_count",
) -> DataFrame:
    """Sum fine counts (for example per minute) into every coarser grain.

    Each fine row is expanded once per grain and the copies are summed in a
    single aggregation, so the whole rollup costs one shuffle of the fine
    counts. Output: grain, period_start, key, count."""
    periods = F.array(*[
        F.struct(F.lit(g).alias("grain"), floor_time(period, g).alias("start")) for g in grains
    ])
    return (
        fine_counts.select(F.explode(periods).alias("p"), F.col(key), F.col(count_name))
        .groupBy(F.col("p.grain").alias("grain"), F.col("p.start").alias("period_start"), F.col(key))
        .agg(F.sum(count_name).cast("bigint").alias(count_name))
    )


def click_metrics(
    counts: DataFrame,
    start,
    end,
    grain: str = "day",
    ad_ids: DataFrame | Sequence[str] | None = None,
    key: str = "ad_id",
    count_name: str = "click_count",
) -> DataFrame:
    """The advertiser's query over stored counts: clicks per period for the
    chosen ads, with both end periods included.

    ``counts`` holds ``grain``, ``period_start``, key and count (a rollup
    table) or just ``period_start``, key and count at a finer grain. The ads
    may be a list or a DataFrame with a key column (semi-joined, so its size
    never multiplies rows)."""
    first = floor_time(utc_literal(start), grain)
    last = floor_time(utc_literal(end), grain)
    rows = counts
    if "grain" in counts.columns:
        rows = rows.where(F.col("grain") == grain)
        period = F.col("period_start")
    else:
        period = floor_time("period_start", grain)
    rows = rows.where((period >= first) & (period <= last))
    if ad_ids is not None:
        if isinstance(ad_ids, DataFrame):
            rows = rows.join(ad_ids.select(key), on=key, how="left_semi")
        else:
            rows = rows.where(F.col(key).isin(list(ad_ids)))
    return rows.groupBy(period.alias("period_start"), F.col(key)).agg(
        F.sum(count_name).cast("bigint").alias(count_name)
    )


def check_aligned(cutoff, size: str) -> None:
    """Refuse a cutoff that is not on a window boundary of ``size``."""
    step = interval_micros(size)
    micros = (as_utc(cutoff) - EPOCH) // _dt.timedelta(microseconds=1)
    if micros % step:
        raise ValueError(f"cutoff {cutoff} is not on a {size} window boundary")
