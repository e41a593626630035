"""Near-duplicate documents by SimHash and multi-index hashing."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adpulse.llm.components import connected_components
from adpulse.llm.store import stored

_SEED = 42


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """64-bit SimHash of a text's word shingles, as a signed integer.

    Words are runs of characters other than ASCII white space, A to Z in lower
    case. A text of fewer words is one shingle; one without words has
    fingerprint 0. A bit is set if it is set in over half of the shingles' hashes.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    hashes = np.array([xxhash.xxh64_intdigest(s, _SEED) for s in shingles], dtype="<u8")
    ones = np.zeros(64, dtype="i8")
    for part in np.array_split(hashes, len(hashes) // 65536 + 1):
        ones += np.unpackbits(part.view("u1").reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype="i8")
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<i8")[0])


def fingerprints(text: Column, shingle_words: int = 3) -> Column:
    """``fingerprint`` of each text in a column."""

    @F.pandas_udf("long")
    def hashed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([fingerprint(t, shingle_words) for t in batch], dtype="int64")

    return hashed(text)


def near_links(prints: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` between all fingerprints at most two bits apart.

    ``prints`` has distinct ``fingerprint`` and ``node``. A fingerprint is indexed
    by each of its two 32-bit segments. Two fingerprints so close differ by at
    most one bit in the low segment or agree in the high one, so the low segment
    is looked up with its one-bit Hamming ball and the high one as it is; the
    complete distance of every match is then verified.

    Entries of a segment are kept apart by thirds of the other segment, one of
    which the two must share (two, if one of their bits is used up). So a segment
    value that very many fingerprints have in common gathers few strangers.
    """
    segments = [F.col("fingerprint").bitwiseAND(F.lit(0xFFFFFFFF)), F.shiftrightunsigned("fingerprint", 32)]

    def keys(low_flips: range) -> list[Column]:
        """Places in the index: segment, third of the other one, and both values."""
        places = [(0, third, 0) for third in range(3)] + [(1, third, 0) for third in range(3)]
        places += [(0, third, 1 << bit) for bit in low_flips for third in range(2)]
        return [
            F.lit((segment * 3 + third) << 43)
            .bitwiseOR(F.shiftleft(F.shiftright(segments[1 - segment], 11 * third).bitwiseAND(F.lit(0x7FF)), 32))
            .bitwiseOR(segments[segment].bitwiseXOR(F.lit(flip)))
            for segment, third, flip in places
        ]

    index = prints.select(F.explode(F.array(*keys(range(0)))).alias("place"), F.col("node").alias("b"), F.col("fingerprint").alias("other"))
    probes = prints.select(F.explode(F.array(*keys(range(32)))).alias("place"), F.col("node").alias("a"), "fingerprint")
    return (
        probes.join(index, "place")
        .where((F.col("a") > F.col("b")) & (F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("other"))) <= 2))
        .select("a", "b")
        .distinct()
    )


def near_duplicates(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id``, ``fingerprint`` (long) and ``component_id`` of each document.

    Documents link if their fingerprints differ in at most two bits; a component
    is named by its smallest doc_id. Documents without words all have
    fingerprint 0 and link like others. A row with a null doc_id keeps its
    fingerprint and gets the component of its equals, null if they have no id.
    """
    hashed = stored(docs.select("doc_id", fingerprints(F.col("text"), shingle_words).alias("fingerprint")), "fingerprints")
    distinct = hashed.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    found = connected_components(near_links(distinct.where("node IS NOT NULL")))
    classes = distinct.join(found, "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id")
    )
    return hashed.join(classes, "fingerprint").select("doc_id", "fingerprint", "component_id")
