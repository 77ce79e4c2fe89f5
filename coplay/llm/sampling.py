"""Seeded random values that are deterministic across task retries, and bounded-size sampling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, shiftrightunsigned, xxhash64

from coplay.staging import stage

# Multiplier applied to the sampling fraction when duplicate rows leave the sample too small.
_SAMPLE_GROWTH_FACTOR = 8


def seeded_hash(seed: int, *keys: Column | str) -> Column:
    """Return a 64-bit hash that depends only on the seed and keys, so retried tasks produce the same value."""
    return xxhash64(lit(seed).cast("long"), *keys)


def uniform(seed: int, *keys: Column | str) -> Column:
    """Map :func:`seeded_hash` to a uniform value in the open interval (0, 1)."""
    return (shiftrightunsigned(seeded_hash(seed, *keys), 12) + 0.5) / float(1 << 52)


def bounded_sample(
    df: DataFrame, max_rows: int, key: Column | str, seed: int = 0
) -> DataFrame:
    """Return the ``max_rows`` distinct rows with the smallest key hashes, or all distinct rows if there are fewer."""
    # Pre-filter so the final sort sees only a small multiple of ``max_rows`` rows, regardless of the task count.
    fraction = (2 * max_rows + 100) / max(df.count(), 1)
    while (
        candidates := stage(df.filter(uniform(seed, key) < fraction).distinct())
    ).rows < max_rows and fraction < 1:
        fraction *= _SAMPLE_GROWTH_FACTOR
    return candidates.frame.orderBy(uniform(seed, key)).limit(max_rows)
