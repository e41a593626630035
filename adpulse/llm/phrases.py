"""Document fingerprints from Lempel-Ziv phrases."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Minimum hashes in a fingerprint, 16 bits each.
HASHES = 128
_LONG_WORD = 32
_RANDOM = np.random.default_rng(20)
_FACTORS = _RANDOM.integers(0, 1 << 63, HASHES, dtype="u8") * np.uint64(2) + np.uint64(1)
_SHIFTS = _RANDOM.integers(0, 1 << 63, HASHES, dtype="u8")


def phrases(text: str) -> set[str]:
    """The dictionary that a Lempel-Ziv parse of the text's words builds.

    A phrase is the shortest run of words not yet in the dictionary. Words are
    what white space parts; one of over 32 characters counts as pieces of 8.
    """
    words = text.split()
    if len(text) > _LONG_WORD * (len(words) + 1) or any(len(w) > _LONG_WORD for w in words):
        words = [p for w in words for p in ([w] if len(w) <= _LONG_WORD else [w[i : i + 8] for i in range(0, len(w), 8)])]
    found, phrase = set(), ""
    for word in words:
        phrase = f"{phrase} {word}" if phrase else word
        if phrase not in found:
            found.add(phrase)
            phrase = ""
    return found


def signature(text: str) -> bytes:
    """Minimum hashes of the text's phrases; all ones for a text without words."""
    hashed = np.fromiter((xxhash.xxh3_64_intdigest(p) for p in phrases(text)), dtype="u8")
    lowest = np.full(HASHES, (1 << 64) - 1, dtype="u8")
    for i in range(0, len(hashed), 4096):
        lowest = np.minimum(lowest, (hashed[i : i + 4096, None] * _FACTORS + _SHIFTS).min(axis=0))
    return (lowest >> np.uint64(48)).astype("<u2").tobytes()


def likeness(a: bytes, b: bytes) -> float:
    """Share of equal minimum hashes: the likeness of the two phrase sets, 0 to 1."""
    return float((np.frombuffer(a, "<u2") == np.frombuffer(b, "<u2")).mean())


def spliced(text: str, following: str) -> str:
    """``text`` with its last half replaced by as much of the start of ``following``."""
    half = len(text) // 2
    return text[: len(text) - half] + following[:half]


def with_successor_edges(docs: DataFrame, buckets: int) -> DataFrame:
    """``docs`` in ``_bucket``s of descending doc_id, each with the next bucket's first row.

    The added row has ``_extra`` set and comes last. Bucket limits are ids that
    occur, so they follow the data; the last document is followed by the first.
    """
    ids = docs.where("doc_id IS NOT NULL")
    shares = [i / buckets for i in range(1, buckets + 1)]
    found = ids.agg(F.percentile_approx("doc_id", shares, 8 * buckets), F.max("doc_id")).first()
    limits = sorted({*(found[0] or []), found[1]} - {None})
    bounds = F.array(*map(F.lit, limits)).cast("array<bigint>")
    at = F.size(F.filter(bounds, lambda x: x < F.col("doc_id")))
    return docs.where("doc_id IS NOT NULL").withColumn("_own", at).withColumn(
        "_at",
        F.explode(
            F.when(
                F.col("doc_id") == F.element_at(bounds, F.col("_own") + 1),
                F.array(
                    F.struct(F.col("_own").alias("_bucket"), F.lit(False).alias("_extra")),
                    F.struct(((F.col("_own") + 1) % max(1, len(limits))).alias("_bucket"), F.lit(True).alias("_extra")),
                ),
            ).otherwise(F.array(F.struct(F.col("_own").alias("_bucket"), F.lit(False).alias("_extra"))))
        ),
    ).select("doc_id", "text", "_at.*")


_SCHEMA = pa.schema([
    ("doc_id", pa.int64()), ("n_chars", pa.int64()), ("edited_sha256", pa.string()), ("fingerprint", pa.string()),
    ("edited_fingerprint", pa.string()), ("near_edited", pa.float64()), ("near_next", pa.float64()),
])


def splice_resistance(docs: DataFrame) -> DataFrame:
    """How far each document's fingerprint still matches after half the text is replaced.

    ``docs`` has ``doc_id`` and ``text``. Each document is compared with itself
    after its last half gave way to the start of the next document in descending
    order of doc_id, and with that next document; the first follows the last.
    Returns ``doc_id``, ``n_chars``, ``edited_sha256``, ``fingerprint``,
    ``edited_fingerprint`` (hex), ``near_edited`` and ``near_next``.

    A null text is empty. Rows that repeat a doc_id follow each other in order
    of text. Rows without doc_id have no place in the order and are left out.
    """
    buckets = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, rows = None, []
        for batch in batches:
            for doc_id, text, bucket, extra in zip(*(batch.column(i) for i in range(4))):
                text, here = text.as_py() or "", (bucket.as_py(), extra.as_py())
                sign = signature(text)
                if last and last[2][0] == here[0] and not last[2][1]:
                    edited = spliced(last[1], text)
                    other = signature(edited)
                    rows.append((
                        last[0], len(last[1]), hashlib.sha256(edited.encode()).hexdigest(), last[3].hex(), other.hex(),
                        likeness(last[3], other), likeness(last[3], sign),
                    ))
                last = (doc_id.as_py(), text, here, sign)
            if rows:
                yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*rows), _SCHEMA)], schema=_SCHEMA)
                rows = []

    columns = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    placed = with_successor_edges(docs.select(F.col("doc_id").cast("long"), "text"), buckets)
    ordered = placed.repartition(buckets, "_bucket").sortWithinPartitions("_bucket", "_extra", F.desc("doc_id"), "text")
    return ordered.mapInArrow(compared, columns)
