"""Sharding by a consistent-hash ring with virtual nodes and bounded loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_LEAST_BITS = 14


def _cell_bits(shards: int, nodes: int) -> int:
    """The ring has at least four cells per virtual node, however many rows there are."""
    return max(_LEAST_BITS, (shards * nodes).bit_length() + 2)


def _ring(df: DataFrame, shards: int, nodes: int) -> list[int]:
    """The shard that owns each cell of the ring: that of the next virtual node clockwise."""
    spark, bits = df.sparkSession, _cell_bits(shards, nodes)
    place = F.shiftrightunsigned(F.xxhash64(F.lit("node"), "shard", "node"), 64 - bits)
    placed = spark.range(shards * nodes).select(
        (F.col("id") % shards).cast("int").alias("shard"), F.floor(F.col("id") / shards).cast("int").alias("node")
    )
    at = {r["cell"]: r["shard"] for r in placed.groupBy(place.alias("cell")).agg(F.min("shard").alias("shard")).collect()}
    # Where other nodes took all cells of a shard, it gets the next free one, so every shard can be filled.
    cell = 0
    for shard in sorted(set(range(shards)) - set(at.values())):
        while cell in at:
            cell += 1
        at[cell] = shard
    owners, owner = [0] * (1 << bits), at[min(at)]
    for cell in reversed(range(1 << bits)):
        owner = owners[cell] = at.get(cell, owner)
    return owners


def _spans(owners: list[int], counts: dict[int, int], shards: int) -> list[tuple[int, int, int, int, int]]:
    """(cell, first rank, end rank, shard, first slot): where each cell's rows go.

    A shard may hold the mean number of rows, rounded down or up; those with the
    most rows of their own may round up. Rows beyond that continue clockwise.
    """
    own = [0] * shards
    for cell, n in counts.items():
        own[owners[cell]] += n
    mean, over = divmod(sum(counts.values()), shards)
    room = [mean] * shards
    for shard in sorted(range(shards), key=lambda s: (-own[s], s))[:over]:
        room[shard] += 1
    filled, spans, waiting = [0] * shards, [], []

    def put(cell: int, first: int, end: int, shard: int) -> int:
        n = min(end - first, room[shard] - filled[shard])
        if n:
            spans.append((cell, first, first + n, shard, filled[shard]))
            filled[shard] += n
        return first + n

    for cell, n in sorted(counts.items()):
        if (first := put(cell, 0, n, owners[cell])) < n:
            waiting.append((cell, first, n))
    ahead = [*range(1, len(owners)), 0]

    def with_room(at: int) -> int:
        """The first cell from ``at`` on whose shard has room; full ones are skipped for good."""
        full = []
        while filled[owners[at]] == room[owners[at]]:
            full.append(at)
            at = ahead[at]
        for cell in full:
            ahead[cell] = at
        return at

    for cell, first, n in waiting:
        at = cell
        while first < n:
            at = with_room(at)
            first = put(cell, first, n, owners[at])
    return spans


def assign_shards(rows: DataFrame, key: str, shards: int, nodes: int = 64) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (gapless from 0 within the shard).

    Each row goes to the shard of the next virtual node clockwise from the hash
    of ``key``; once that shard is full, to the next one with room. Shards hold
    equally many rows, at most one apart, and a change in the number of shards
    moves few rows. Only counts for the ring's fixed cells reach the driver.

    Rows with a null key spread by the hash of the whole row. Rows that repeat
    in every column are told apart by order alone. An empty table stays empty.
    """
    row_hash = F.xxhash64(*[F.col(f"`{c}`") for c in rows.columns])
    place = F.when(F.col(key).isNull(), row_hash).otherwise(F.xxhash64(key))
    cell = F.shiftrightunsigned(place, 64 - _cell_bits(shards, nodes))
    counts = {r["cell"]: r["count"] for r in rows.groupBy(cell.alias("cell")).count().collect()}
    spans = rows.sparkSession.createDataFrame(
        _spans(_ring(rows, shards, nodes), counts, shards),
        "_cell long, _first long, _end long, shard int, _slot long",
    )
    ranked = (
        rows.withColumn("_place", place)
        .withColumn("_cell", cell)
        .withColumn("_rank", F.row_number().over(Window.partitionBy("_cell").orderBy("_place", row_hash)) - 1)
    )
    return (
        ranked.join(spans, "_cell")
        .where("_rank >= _first AND _rank < _end")
        .withColumn("slot", F.col("_slot") + F.col("_rank") - F.col("_first"))
        .drop("_place", "_cell", "_rank", "_first", "_end", "_slot")
    )
