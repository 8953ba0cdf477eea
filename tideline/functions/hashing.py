"""Seeded row hash used by the holdout split, shard choice and k-means seeding.

h = the first 8 hex digits of md5(seed ':' key) read as an unsigned number,
so it depends only on the key text and never on partitioning or row order.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def row_hash(key, seed: str = "0") -> Column:
    """BIGINT in [0, 2**32) derived from the key text and the seed text."""
    key = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def is_held_out(h, percent: int = 20) -> Column:
    """True for the rows the split holds out, about `percent` in 100."""
    h = F.col(h) if isinstance(h, str) else h
    return (h % 100) < percent


def shard_of(h, shards: int) -> Column:
    """Shard of a row for parameter mixing, independent of the split digits."""
    h = F.col(h) if isinstance(h, str) else h
    return ((h / 100).cast("bigint") % shards).cast("int")


def uniform(h) -> Column:
    """Number in (0, 1) from a hash, used as a seeded random draw."""
    h = F.col(h) if isinstance(h, str) else h
    return (h + F.lit(0.5)) / F.lit(4294967296.0)
