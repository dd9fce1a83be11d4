"""Gap-free, deterministic surrogate keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, monotonically_increasing_id, xxhash64

from starhouse.operators.ordering import number_rows


def max_key(dimension: DataFrame, key: str) -> DataFrame:
    """Return a single row with the maximum ``key``, or 0 for an empty dimension."""
    return dimension.agg(coalesce(F.max(key), lit(0)).alias(key))


def assign_keys(
    df: DataFrame, order_by: Sequence[str], key: str, after: int = 0
) -> DataFrame:
    """Assign sequential surrogate keys from ``after + 1`` in ``order_by`` order, as the first column.

    Ties are broken by a row hash, so a rerun produces the same keys. Exact duplicates are distinguished by their
    position in a sorted input partition. This lets a large group of duplicates span partitions, and a retried task
    reproduces the same positions.
    """
    sort_cols = [*order_by, "_content"]
    indexed_df = (
        df.withColumn("_content", xxhash64(*df.columns))
        .sortWithinPartitions(*sort_cols)
        .withColumn("_copy", monotonically_increasing_id())
    )
    return number_rows(indexed_df, [*sort_cols, "_copy"], key, start=after + 1).drop(
        "_content", "_copy"
    )


def continue_keys(
    batch: DataFrame, dimension: DataFrame, order_by: Sequence[str], key: str
) -> DataFrame:
    """Assign surrogate keys to a new ``batch``, starting after the maximum key in ``dimension``."""
    return assign_keys(batch, order_by, key, after=max_key(dimension, key).first()[key])
