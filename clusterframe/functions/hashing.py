"""Seeded, repeatable pseudo-random draws.

A draw is a hash of (seed, purpose, key), so it depends only on the row's
key and never on partitioning, row order or which executor computes it; a
recomputed partition after an executor loss draws the same values.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SCALE = float(1 << 53)


def keyed_uniform(seed: int, purpose: str, *keys: Column | str) -> Column:
    """A double in [0, 1) that is a pure function of seed, purpose and keys."""
    cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    h = F.xxhash64(F.lit(int(seed)), F.lit(purpose), *cols)
    return F.pmod(h, F.lit(1 << 53)).cast("double") / F.lit(_SCALE)


def keyed_rank(seed: int, purpose: str, *keys: Column | str) -> Column:
    """A 64-bit integer for ordering rows in a seeded random order."""
    cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    return F.xxhash64(F.lit(int(seed)), F.lit(purpose), *cols)
