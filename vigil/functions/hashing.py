"""Seeded pseudo-random draws derived from hashes of stable row keys.

A draw depends only on the seed, a purpose tag and the key columns, never
on partitioning or row order, so reruns and recomputation after a lost
executor give the same rows.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_53 = float(2 ** 53)


def seeded_hash(seed: int, purpose: str, *keys: Column) -> Column:
    """A 64-bit hash of the seed, a purpose tag and the key columns."""
    return F.xxhash64(F.lit(int(seed)), F.lit(purpose), *keys)


def uniform(seed: int, purpose: str, *keys: Column) -> Column:
    """A uniform draw in [0, 1) from the top 53 bits of :func:`seeded_hash`."""
    return F.shiftrightunsigned(seeded_hash(seed, purpose, *keys), 11).cast("double") / F.lit(_TWO_53)
