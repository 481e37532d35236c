"""Seeded key hashing for sampling whole keys.

The hash of a key is the first 8 hex digits of ``md5("<seed>:<key>")`` read as an unsigned
32-bit integer. It is stable across engines (DuckDB computes the same value) and across runs,
so a key's fate depends only on the key, the seed and the fraction.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

HASH_RANGE = 2 ** 32


def key_hash(key: Column | str, seed: Column | int = 42) -> Column:
    """Unsigned 32-bit seeded hash of a string key, as bigint in [0, 2^32)."""
    key_col = F.col(key) if isinstance(key, str) else key
    seed_col = seed if isinstance(seed, Column) else F.lit(int(seed))
    digest = F.md5(F.concat(seed_col.cast("string"), F.lit(":"), key_col))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def hash_threshold(fraction: float) -> int:
    """Keys with hash below this bound form the sample: floor(fraction * 2^32)."""
    if not 0.0 <= fraction <= 1.0:
        raise ValueError("fraction must lie in [0, 1]")
    return int(math.floor(fraction * HASH_RANGE))


def in_hash_sample(key: Column | str, fraction: float, seed: int = 42) -> Column:
    """True when the key belongs to the seeded hash sample. Samples at one seed are nested."""
    return key_hash(key, seed) < F.lit(hash_threshold(fraction)).cast("bigint")
