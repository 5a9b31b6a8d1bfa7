"""Deterministic random values derived from a seed and a row key, independent of partitioning and retries."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, md5, shiftrightunsigned, xxhash64

from tabwright.functions.sql_text import as_column

SEED = 42


def random_sort_key(key: Column | str, purpose: str, seed: int = SEED) -> Column:
    """Return an MD5 sort key for a pseudorandom row order that is reproducible in any SQL engine."""
    return md5(concat(lit(f"{seed}:{purpose}:"), as_column(key).cast("string")))


def uniform(*keys: Column | str, purpose: str, seed: int = SEED) -> Column:
    """Hash the keys to a uniform value in [0, 1). Each ``purpose`` gives independent values for the same keys."""
    key_hash = xxhash64(lit(f"{seed}:{purpose}"), *map(as_column, keys))
    return shiftrightunsigned(key_hash, 11) / float(1 << 53)


def uniform_from_ids(ids: np.ndarray, seed: int) -> np.ndarray:
    """Hash each integer ID to a uniform value in (0, 1], for use inside a task."""
    mask = np.random.default_rng(seed).integers(1 << 64, dtype=np.uint64)
    # The three multipliers come from the SplitMix64 generator.
    bits = (ids.astype(np.uint64) ^ mask) * np.uint64(0x9E3779B97F4A7C15)
    bits = (bits ^ (bits >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    bits = (bits ^ (bits >> 27)) * np.uint64(0x94D049BB133111EB)
    return (((bits ^ (bits >> 31)) >> 11) + 1) / float(1 << 53)
