"""Keyed hashes, salts and content ids built from Spark's hash functions."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column
from pyspark.sql import functions as F

_BLOCK = 64  # SHA-256 block size in bytes


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hmac_sha256_hex(message: Column | str, key: bytes | str) -> Column:
    """Lowercase hex HMAC-SHA256 (RFC 2104) of the UTF-8 text ``message``.

    Built from ``sha2`` so it stays inside whole-stage code generation. The
    padded key becomes a literal of the plan, so plans and event logs of a job
    that signs are as secret as the key itself."""
    if isinstance(key, str):
        key = key.encode("utf-8")
    if len(key) > _BLOCK:
        key = hashlib.sha256(key).digest()
    key = key.ljust(_BLOCK, b"\0")
    inner_pad = bytes(b ^ 0x36 for b in key)
    outer_pad = bytes(b ^ 0x5C for b in key)
    inner = F.unhex(F.sha2(F.concat(F.lit(bytearray(inner_pad)), F.encode(_col(message), "UTF-8")), 256))
    return F.sha2(F.concat(F.lit(bytearray(outer_pad)), inner), 256)


def salt_of(by: Column | str, n: int) -> Column:
    """A salt in [0, n) fixed by ``by``, so retries of a row agree."""
    if n < 1:
        raise ValueError("n must be at least 1")
    return F.pmod(F.xxhash64(_col(by)), F.lit(n))


def salted_key(key: Column | str, by: Column | str, n: int) -> Column:
    """'<key>:<salt>'; a null key gives null."""
    key = _col(key)
    return F.when(key.isNotNull(), F.concat(key, F.lit(":"), salt_of(by, n).cast("string")))


def unsalted_key(key: Column | str) -> Column:
    """The text before the first colon, or the whole text."""
    return F.substring_index(_col(key), ":", 1)


def content_id(*cols: Column | str) -> Column:
    """64 lowercase hex characters that depend only on the given columns.

    Columns are serialised as a JSON object with nulls written out, so equal
    rows get equal ids on every run and any difference in any column changes
    the id. Pass times as epoch microseconds (``F.unix_micros``) so that
    neither the session time zone nor the text format of times plays a part."""
    fields = []
    for c in cols:
        name = c if isinstance(c, str) else None
        fields.append(_col(c).alias(name) if name else c)
    return F.sha2(F.to_json(F.struct(*fields), {"ignoreNullFields": "false"}), 256)


def spread_nulls(key: Column | str, *row: Column | str) -> Column:
    """A string join key whose nulls become distinct values that never match.

    A null key cannot join anyway, but every null hashes to the same shuffle
    partition; replacing it with a hash of the row's own columns spreads
    those rows over all partitions. The hash is deterministic, so a
    recomputed task produces the same keys."""
    marker = F.concat(F.lit("\u0000"), F.xxhash64(*[_col(c) for c in row]).cast("string"))
    return F.coalesce(_col(key).cast("string"), marker)
