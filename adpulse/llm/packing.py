"""Packing tokenised documents into training sequences of balanced attention cost."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.llm.tokens import coder, gather, vocabulary_file, with_end

#: Documents packed together at most, and ids after which a pool is closed.
POOL_DOCS = 2048
POOL_IDS = 4_000_000
#: Texts are encoded and packed in groups of about so many bytes.
GROUP_CHARS = 4_000_000
_SCHEMA = pa.schema([
    ("doc_id", pa.int64()), ("start", pa.int64()), ("tokens", pa.binary()), ("doc_tokens", pa.int64()),
    ("sequence_id", pa.int64()), ("offset", pa.int64()), ("cost", pa.float64()),
])


def balance(lengths: np.ndarray, capacity: int, linear: float = 1.0, quadratic: float = 1 / 1024) -> list[tuple[int, int, int, int, int]]:
    """(document, start, length, sequence, offset) of each piece.

    Whole sequences are cut off the front of long documents. What is left goes,
    longest first, to the sequence of lowest cost with room for it; a piece of n
    ids costs ``linear * n + quadratic * n * n``. There are just as many
    sequences as the ids need, so when none has room the piece is cut to fill
    the emptiest ones. All sequences together have fewer than ``capacity`` free places.
    """
    pieces, sequence = [], 0
    for doc, n in enumerate(lengths.tolist()):
        for start in range(0, n - capacity + 1, capacity):
            pieces.append((doc, start, capacity, sequence, 0))
            sequence += 1
    rest = lengths % capacity
    room = np.full(-(-int(rest.sum()) // capacity), capacity)
    cost = np.zeros(len(room))
    for doc in np.argsort(-rest, kind="stable").tolist():
        n = int(rest[doc])
        start = int(lengths[doc]) - n
        while n:
            open_cost = np.where(room >= n, cost, np.inf)
            at = int(open_cost.argmin())
            if room[at] < n:
                at = int(room.argmax())
            length = min(n, int(room[at]))
            pieces.append((doc, start, length, sequence + at, capacity - int(room[at])))
            room[at] -= length
            cost[at] += linear * length + quadratic * length * length
            start, n = start + length, n - length
    return pieces


def pack_documents(docs: DataFrame, end_id: int, capacity: int = 1024, vocabulary: str | None = None) -> DataFrame:
    """Pack ``docs`` (``doc_id``, ``text``) into sequences of ``capacity`` ids.

    Documents are encoded and end with ``end_id``. Each task packs the documents
    that it reads in pools of bounded size, so no text or id is shuffled and
    each pool leaves less than one sequence of padding. Returns one row per
    piece: ``doc_id``, ``start`` (ids of the document before it), ``tokens``
    (little-endian unsigned 32-bit), ``doc_tokens``, ``sequence_id``, ``offset``
    in the sequence and ``cost`` of the piece.

    A null text is an empty document, which still has its end id. Rows with null
    or repeated doc_ids are packed each on its own. An empty table has no pieces.
    """
    file = vocabulary_file(vocabulary)

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence, doc_ids = TaskContext.get().partitionId() << 40, []

        def texts() -> Iterator[pa.Array]:
            for batch in batches:
                doc_ids.append(batch.column(0))
                yield batch.column(1)

        left = pa.array([], pa.int64())
        for ids, lengths in coder(file).encode(texts(), GROUP_CHARS):
            left = pa.concat_arrays([left, *doc_ids])
            doc_ids.clear()
            ids, lengths = with_end(ids, lengths, end_id)
            ends = lengths.cumsum()
            start = first = 0
            while start < len(lengths):
                stop = min(start + POOL_DOCS, int(np.searchsorted(ends, first + POOL_IDS)) + 1, len(lengths))
                sizes = lengths[start:stop]
                doc, at, length, place, offset = np.array(balance(sizes, capacity)).T
                bounds = np.concatenate([[0], length.cumsum()]) * 4
                tokens = gather(ids, (ends[start:stop] - sizes)[doc] + at, length)
                if bounds[-1] > np.iinfo("i4").max:
                    raise ValueError("the ids of one text must fit in 2 GB")
                yield pa.record_batch([
                    left[start:stop].take(pa.array(doc)), at,
                    pa.Array.from_buffers(pa.binary(), len(doc), [None, pa.py_buffer(bounds.astype("i4")), pa.py_buffer(tokens)]),
                    sizes[doc], sequence + place, offset, length + length * length / 1024,
                ], schema=_SCHEMA)
                sequence += int(place.max()) + 1
                start, first = stop, int(ends[stop - 1])
            left = left.slice(start)

    columns = "doc_id long, start long, tokens binary, doc_tokens long, sequence_id long, offset long, cost double"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(pieces, columns)
