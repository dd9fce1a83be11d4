"""Deterministic sampling based on a seeded hash of each row's key, independent of row order and partitioning."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, shiftrightunsigned, xxhash64


def draw(key: Sequence[str], seed: int) -> Column:
    """Hash ``key`` to a value in [0, 1) that is uniform over keys and independent across seeds."""
    return shiftrightunsigned(xxhash64(lit(seed), *key), 11) / float(1 << 53)


def sample_by_count(
    rows: DataFrame, key: Sequence[str], count: int, seed: int
) -> DataFrame:
    """Sample exactly ``count`` rows, or all if there are fewer. Each partition emits only its top ``count`` rows."""
    return rows.orderBy(draw(key, seed), *key).limit(count)


def sample_by_fraction(
    rows: DataFrame, key: Sequence[str], fraction: float, seed: int
) -> DataFrame:
    """Sample each row with probability ``fraction``, without a shuffle."""
    if not 0 <= fraction <= 1:
        raise ValueError(f"The fraction {fraction} is not between 0 and 1")
    return rows.filter(draw(key, seed) < fraction)
