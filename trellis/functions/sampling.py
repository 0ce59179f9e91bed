"""Repeatable hash sampling of ids.

An id is sampled when the first 8 hex digits of the MD5 of its decimal text,
read as an unsigned 32-bit integer, fall below ``fraction * 2^32``. The choice
depends on the id alone, so every join that sees the sample sees the same ids,
whatever the partitioning or the number of reruns.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SAMPLE_FRACTION = 0.05


def threshold_for(fraction: float) -> int:
    return int(round(fraction * (1 << 32)))


def id_hash32(c) -> Column:
    """First 8 hex digits of the lower-case MD5 of the id's decimal text, unsigned."""
    c = F.col(c) if isinstance(c, str) else c
    return F.conv(F.substring(F.md5(c.cast("string")), 1, 8), 16, 10).cast("bigint")


def in_hash_sample(c, fraction: float = SAMPLE_FRACTION) -> Column:
    """True when the (non-null) id is in the hash sample."""
    c = F.col(c) if isinstance(c, str) else c
    return c.isNotNull() & (id_hash32(c) < F.lit(threshold_for(fraction)))
