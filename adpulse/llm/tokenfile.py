"""Token ids stored as patched frame-of-reference blocks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.llm.store import with_running_total
from adpulse.llm.tokens import coder, vocabulary_file, with_end

#: Ids in a block; a multiple of 64, so every block ends on a 64-bit word.
BLOCK = 128
SEGMENT_COLUMNS = "part int, segment int, doc_ids array<long>, lengths array<int>, block_starts array<int>, data binary"
_SEGMENT_SCHEMA = pa.schema([
    ("part", pa.int32()), ("segment", pa.int32()), ("doc_ids", pa.list_(pa.int64())),
    ("lengths", pa.list_(pa.int32())), ("block_starts", pa.list_(pa.int32())), ("data", pa.binary()),
])
_TOKEN_SCHEMA = pa.schema([
    ("part", pa.int32()), ("segment", pa.int32()), ("doc_id", pa.int64()), ("offset", pa.int64()), ("tokens", pa.binary()),
])
_HEADER = np.dtype([("minimum", "<u4"), ("width", "u1"), ("exceptions", "u1")])
_EXCEPTION = np.dtype([("place", "u1"), ("value", "<u4")])


def pack_ids(ids: np.ndarray, percentile: float = 97) -> tuple[np.ndarray, bytes]:
    """Byte offset of each block, and the blocks.

    A block holds its minimum, a bit width, ``BLOCK`` differences from the
    minimum in that many bits, then the exceptions: place and full difference of
    each value too wide for it. The width fits the given percentile of the
    differences. The last block is filled up with its last id.
    """
    if not len(ids):
        return np.zeros(0, dtype="i4"), b""
    n = -(-len(ids) // BLOCK)
    grid = np.full(n * BLOCK, ids[-1], dtype="u8")
    grid[: len(ids)] = ids
    grid = grid.reshape(n, BLOCK)
    low = grid.min(axis=1)
    rest = grid - low[:, None]
    rank = min(BLOCK - 1, int(BLOCK * percentile / 100))
    widths = np.ceil(np.log2(np.partition(rest, rank, axis=1)[:, rank].astype("f8") + 1)).astype("i8")
    wide = rest >> widths.astype("u8")[:, None] != 0
    counts = wide.sum(axis=1)
    sizes = _HEADER.itemsize + widths * (BLOCK // 8) + counts * _EXCEPTION.itemsize
    starts = np.concatenate([[0], sizes.cumsum()])
    out = np.zeros(starts[-1], dtype="u1")
    headers = np.zeros(n, dtype=_HEADER)
    headers["minimum"], headers["width"], headers["exceptions"] = low, widths, counts
    out[starts[:-1, None] + np.arange(_HEADER.itemsize)] = headers.view("u1").reshape(n, -1)
    for width in np.unique(widths[widths > 0]).tolist():
        rows = np.flatnonzero(widths == width)
        values = np.ascontiguousarray((rest[rows] & np.uint64((1 << width) - 1)).T)
        words = np.zeros((BLOCK * width // 64, len(rows)), dtype="<u8")
        for i in range(BLOCK):
            word, bit = divmod(i * width, 64)
            words[word] |= values[i] << np.uint64(bit)
            if bit + width > 64:
                words[word + 1] |= values[i] >> np.uint64(64 - bit)
        packed = np.ascontiguousarray(words.T).view("u1")
        out[starts[rows, None] + _HEADER.itemsize + np.arange(packed.shape[1])] = packed
    block, place = np.nonzero(wide)
    listed = np.zeros(len(block), dtype=_EXCEPTION)
    listed["place"], listed["value"] = place, rest[block, place]
    nth = np.arange(len(block)) - np.repeat(counts.cumsum() - counts, counts)
    at = starts[block] + _HEADER.itemsize + widths[block] * (BLOCK // 8) + nth * _EXCEPTION.itemsize
    out[at[:, None] + np.arange(_EXCEPTION.itemsize)] = listed.view("u1").reshape(-1, _EXCEPTION.itemsize)
    return starts[:-1].astype("i4"), out.tobytes()


def unpack_ids(starts: np.ndarray, data: bytes) -> np.ndarray:
    """The ids of the blocks at ``starts``, any of those that ``pack_ids`` gave."""
    if not len(starts):
        return np.zeros(0, dtype="<u4")
    starts, raw = np.asarray(starts, dtype="i8"), np.frombuffer(data, dtype="u1")
    headers = raw[starts[:, None] + np.arange(_HEADER.itemsize)].view(_HEADER).reshape(-1)
    widths, counts = headers["width"].astype("i8"), headers["exceptions"].astype("i8")
    grid = np.zeros((len(starts), BLOCK), dtype="u8")
    for width in np.unique(widths[widths > 0]).tolist():
        rows = np.flatnonzero(widths == width)
        packed = raw[starts[rows, None] + _HEADER.itemsize + np.arange(BLOCK * width // 8)]
        words = np.ascontiguousarray(packed.view("<u8").T)
        values = np.empty((BLOCK, len(rows)), dtype="u8")
        for i in range(BLOCK):
            word, bit = divmod(i * width, 64)
            values[i] = words[word] >> np.uint64(bit)
            if bit + width > 64:
                values[i] |= words[word + 1] << np.uint64(64 - bit)
        grid[rows] = (values & np.uint64((1 << width) - 1)).T
    block = np.repeat(np.arange(len(starts)), counts)
    nth = np.arange(len(block)) - np.repeat(counts.cumsum() - counts, counts)
    at = starts[block] + _HEADER.itemsize + widths[block] * (BLOCK // 8) + nth * _EXCEPTION.itemsize
    listed = raw[at[:, None] + np.arange(_EXCEPTION.itemsize)].view(_EXCEPTION).reshape(-1)
    grid[block, listed["place"]] = listed["value"]
    return (grid + headers["minimum"].astype("u8")[:, None]).astype("<u4").reshape(-1)


def write_tokens(docs: DataFrame, path: str, end_id: int, vocabulary: str | None = None, segment_ids: int = 1 << 20) -> None:
    """Encode ``docs`` (``doc_id``, ``text``) and store the ids in order of doc_id.

    Each document ends with ``end_id``. The stream is stored as a Parquet table
    of segments, each whole documents of about ``segment_ids`` ids together, in
    order of ``part`` and ``segment``. A null text is empty; null doc_ids come
    first; repeated doc_ids follow each other. An empty table has no segments.
    """
    file = vocabulary_file(vocabulary)

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number, doc_ids = TaskContext.get().partitionId(), 0, []

        def texts() -> Iterator[pa.Array]:
            for batch in batches:
                doc_ids.append(batch.column(0))
                yield batch.column(1)

        left = pa.array([], pa.int64())
        for ids, lengths in coder(file).encode(texts()):
            left = pa.concat_arrays([left, *doc_ids])
            doc_ids.clear()
            ids, lengths = with_end(ids, lengths, end_id)
            ends = lengths.cumsum()
            start = first = 0
            while start < len(lengths):
                stop = min(int(np.searchsorted(ends, first + segment_ids)) + 1, len(lengths))
                starts, data = pack_ids(ids[first : ends[stop - 1]])
                row = [part, number, left[start:stop], lengths[start:stop].astype("i4"), starts, data]
                yield pa.record_batch([pa.array([v], type=f.type) for v, f in zip(row, _SEGMENT_SCHEMA)], schema=_SEGMENT_SCHEMA)
                number, start, first = number + 1, stop, int(ends[stop - 1])
            left = left.slice(start)

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(segments, SEGMENT_COLUMNS).write.parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """``part``, ``segment``, ``doc_id``, ``offset`` in the segment and ``tokens`` of each stored document.

    ``tokens`` are little-endian unsigned 32-bit integers, the end id included.
    """

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i] for name in batch.schema.names}
                tokens = unpack_ids(row["block_starts"].values.to_numpy(), row["data"].as_py()).tobytes()
                lengths = row["lengths"].values.to_numpy().astype("i8")
                ends = lengths.cumsum()
                n = len(lengths)
                yield pa.record_batch([
                    pa.array([row["part"].as_py()] * n, pa.int32()), pa.array([row["segment"].as_py()] * n, pa.int32()),
                    row["doc_ids"].values, pa.array(ends - lengths),
                    pa.array([tokens[a * 4 : b * 4] for a, b in zip((ends - lengths).tolist(), ends.tolist())], pa.binary()),
                ], schema=_TOKEN_SCHEMA)

    stored = spark.read.schema(SEGMENT_COLUMNS).parquet(path)
    return stored.mapInArrow(documents, "part int, segment int, doc_id long, offset long, tokens binary")


def segment_starts(spark: SparkSession, path: str) -> DataFrame:
    """``part``, ``segment`` and ``first``: how many ids are stored before each segment."""
    sizes = spark.read.schema(SEGMENT_COLUMNS).parquet(path).select(
        "part", "segment", F.aggregate("lengths", F.lit(0).cast("long"), lambda a, n: a + n).alias("ids"), F.lit(0).alias("all")
    )
    return with_running_total(sizes, "all", "part", ["segment"], F.col("ids"), "first").select("part", "segment", "first")
