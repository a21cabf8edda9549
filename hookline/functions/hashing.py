"""Stable hashes for tie-breaking and reproducible splits.

``url_hash`` is the first 15 hex digits of the MD5 of the UTF-8 text read as an
integer; it is engine-independent, so samples can be checked against other SQL
engines. ``seeded_unit_hash`` is a fast seeded 63-bit hash for splits and folds.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def url_hash(col: Column | str) -> Column:
    """First 15 hex digits of md5(text) as a non-negative BIGINT."""
    c = F.col(col) if isinstance(col, str) else col
    return F.conv(F.substring(F.md5(c), 1, 15), 16, 10).cast("bigint")


def seeded_unit_hash(seed: int, *cols: Column | str) -> Column:
    """A non-negative 63-bit hash of the columns, different for every seed."""
    parts = [F.col(c) if isinstance(c, str) else c for c in cols]
    return F.xxhash64(F.lit(int(seed)), *parts).bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF))


def hash_bucket(hash63: Column, bits: int) -> Column:
    """The top ``bits`` bits of a non-negative 63-bit hash: a bucket that preserves hash order."""
    return F.shiftright(hash63, 63 - bits)
