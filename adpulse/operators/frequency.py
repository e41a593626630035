"""Fixed-size summaries: a count-min sketch for heavy hitters and a blocked
Bloom filter for "was this id ever served?".

Both are ordinary aggregations whose output size is set by their parameters,
not by the data, so they can be broadcast safely and merged across runs.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


@dataclass(frozen=True)
class CountMinShape:
    """Width ``ceil(e / eps)`` and depth ``ceil(ln(1 / (1 - confidence)))``:
    an estimate exceeds the true count by more than ``eps * N`` with
    probability at most ``1 - confidence`` (Cormode and Muthukrishnan, 2005)."""

    width: int
    depth: int

    @classmethod
    def for_error(cls, eps: float, confidence: float) -> "CountMinShape":
        if not (0 < eps < 1 and 0 < confidence < 1):
            raise ValueError("eps and confidence must lie in (0, 1)")
        return cls(math.ceil(math.e / eps), math.ceil(math.log(1.0 / (1.0 - confidence))))


def _cells(key: Column, shape: CountMinShape, seed: int) -> Column:
    rows = F.sequence(F.lit(0), F.lit(shape.depth - 1))
    return F.transform(
        rows, lambda r: F.struct(r.alias("row"), F.pmod(F.xxhash64(F.lit(seed), r, key), F.lit(shape.width)).alias("col"))
    )


def count_min_sketch(events: DataFrame, key: str, shape: CountMinShape, seed: int = 17) -> DataFrame:
    """The sketch as a table of ``depth * width`` counters (row, col, count).
    Each task aggregates its rows into at most that many cells first."""
    cells = events.where(F.col(key).isNotNull()).select(F.explode(_cells(F.col(key), shape, seed)).alias("c"))
    return cells.groupBy(F.col("c.row").alias("row"), F.col("c.col").alias("col")).agg(F.count(F.lit(1)).alias("count"))


def estimate_counts(keys: DataFrame, sketch: DataFrame, key: str, shape: CountMinShape, seed: int = 17) -> DataFrame:
    """Count-min estimate per key: the least of its cells. Never below the
    true count. The sketch has a fixed number of cells, so it is broadcast."""
    probes = keys.select(F.col(key), F.explode(_cells(F.col(key), shape, seed)).alias("c")).select(
        key, F.col("c.row").alias("row"), F.col("c.col").alias("col")
    )
    joined = probes.join(F.broadcast(sketch), on=["row", "col"], how="left")
    return joined.groupBy(key).agg(F.min(F.coalesce(F.col("count"), F.lit(0))).cast("bigint").alias("est_count"))


def heavy_hitters(events: DataFrame, key: str = "ad_id", min_share: float = 0.05, eps: float = 0.001,
                  confidence: float = 0.99, seed: int = 17) -> DataFrame:
    """Keys whose count-min estimate is at least ``min_share`` of all rows.

    Every key with a true share of at least ``min_share`` is reported; a key
    below ``min_share - eps`` is reported with probability at most
    ``1 - confidence``."""
    shape = CountMinShape.for_error(eps, confidence)
    sketch = count_min_sketch(events, key, shape, seed)
    total = sketch.where(F.col("row") == 0).select(F.sum("count")).scalar()
    keys = events.where(F.col(key).isNotNull()).select(key).distinct()
    est = estimate_counts(keys, sketch, key, shape, seed)
    return est.where(F.col("est_count").cast("double") >= total.cast("double") * F.lit(min_share))


WORD_BITS = 64


def blocked_false_positive_rate(items: float, blocks: int, hashes: int) -> float:
    """False-positive rate of a one-word blocked Bloom filter (Putze, Sanders
    and Singler, 2007): block loads are Poisson, and a probe fails only if
    all its bits are set inside its block."""
    load = items / blocks
    rate, weight, j = 0.0, math.exp(-load), 0
    cap = int(load + 12 * math.sqrt(load + 1) + 20)
    while j <= cap:
        rate += weight * (1.0 - (1.0 - 1.0 / WORD_BITS) ** (hashes * j)) ** hashes
        j += 1
        weight *= load / j
    return rate


@dataclass(frozen=True)
class BloomShape:
    """Number of 64-bit blocks and of bits set per item in a blocked Bloom
    filter; the filter holds ``blocks`` rows of 16 bytes."""

    blocks: int
    hashes: int

    @classmethod
    def for_items(cls, items: int, fp_rate: float = 0.01) -> "BloomShape":
        """Fewest 64-bit blocks (and the best number of bits per item) that
        keep the false-positive rate at or below ``fp_rate``."""
        items = max(int(items), 1)
        bits_per_item = 8.0
        while True:
            blocks = max(1, math.ceil(items * bits_per_item / WORD_BITS))
            for k in range(1, 11):
                if blocked_false_positive_rate(items, blocks, k) <= fp_rate:
                    return cls(blocks, k)
            bits_per_item *= 1.05

    @property
    def size_bytes(self) -> int:
        return self.blocks * 16


def _block_and_mask(value: Column, shape: BloomShape) -> tuple[Column, Column]:
    block = F.pmod(F.xxhash64(value), F.lit(shape.blocks))
    bits = F.xxhash64(F.lit(shape.hashes), value)
    mask = None
    for i in range(shape.hashes):
        position = F.shiftright(bits, 6 * i).bitwiseAND(F.lit(63)).cast("int")
        bit = F.call_function("shiftleft", F.lit(1).cast("long"), position)
        mask = bit if mask is None else mask.bitwiseOR(bit)
    return block, mask


def build_bloom_filter(values: DataFrame, column: str, shape: BloomShape) -> DataFrame:
    """The filter as (block, word) rows, at most ``shape.blocks`` of them.
    Built by OR-ing bit masks, so repeats and merge order change nothing."""
    block, mask = _block_and_mask(F.col(column), shape)
    return values.where(F.col(column).isNotNull()).groupBy(block.alias("block")).agg(F.bit_or(mask).alias("word"))


def might_contain(probes: DataFrame, column: str, bloom: DataFrame, shape: BloomShape, name: str = "maybe_member") -> DataFrame:
    """Add ``name``: true for every member (no false negatives), false for a
    null value, and true for a non-member with the filter's false-positive
    rate."""
    block, mask = _block_and_mask(F.col(column), shape)
    keyed = probes.where(F.col(column).isNotNull()).withColumn("_block", block).withColumn("_mask", mask)
    joined = keyed.join(bloom.withColumnRenamed("block", "_block"), on="_block", how="left")
    hit = F.coalesce(F.col("word").bitwiseAND(F.col("_mask")) == F.col("_mask"), F.lit(False))
    members = joined.withColumn(name, hit).select(*probes.columns, name)
    missing = probes.where(F.col(column).isNull()).withColumn(name, F.lit(False))
    return members.unionByName(missing)
