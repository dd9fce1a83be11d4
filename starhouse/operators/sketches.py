"""Table statistics from bounded-size, mergeable sketches, computed in one scan without shuffling input rows."""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, spark_partition_id

# HyperLogLog sketches of 2^14 registers: at most 16 KB each, with a standard error of 0.8%.
HLL_BITS = 14

_MERGE_GROUPS = 512


def estimate_frequent_values(
    df: DataFrame, column: str, min_fraction: float
) -> DataFrame:
    """Return (value, estimate, total) for values that occur in at least ``min_fraction`` of the non-null rows.

    Values at or below half that frequency are never returned. A frequent-items sketch that tracks k values has an
    error below 3.5 n / k. It is sized to keep the error under an eighth of the threshold, and a value is reported
    if its estimate is at least three quarters of the threshold.
    """
    top_k = ceil(2 / min_fraction)
    max_tracked = ceil(28 / min_fraction)
    sketch = expr(f"approx_top_k_accumulate({column}, {max_tracked})").alias("sketch")
    return (
        _build_partial_sketches(df.select(column).dropna(), sketch)
        .groupBy(lit("all rows, if there are any"))
        .agg(
            expr(f"approx_top_k_combine(sketch, {max_tracked})").alias("sketch"),
            F.sum("_rows").alias("total"),
        )
        .selectExpr(
            f"inline(approx_top_k_estimate(sketch, {top_k})) AS (value, estimate)",
            "total",
        )
        .filter(col("estimate") >= col("total") * (0.75 * min_fraction))
    )


def compute_column_statistics(df: DataFrame) -> DataFrame:
    """Return exact row and null counts and an approximate distinct count for each column."""
    agg_exprs = (
        expr(
            f"""struct(count({name}) AS filled,
                       hll_sketch_agg(IF({name} IS NULL, NULL, xxhash64({name})), {HLL_BITS}) AS sketch)"""
        ).alias(name)
        for name in df.columns
    )
    stats_sql = ", ".join(
        f"""struct('{name}' AS column_name, coalesce(sum(_rows), 0) AS row_count,
                   coalesce(sum(_rows - {name}.filled), 0) AS null_count,
                   hll_sketch_estimate(hll_union_agg({name}.sketch)) AS distinct_estimate)"""
        for name in df.columns
    )
    return (
        _build_partial_sketches(df, *agg_exprs)
        .selectExpr(f"array({stats_sql}) AS columns")
        .selectExpr("inline(columns)")
    )


def _build_partial_sketches(df: DataFrame, *sketches: Column) -> DataFrame:
    """Build sketches per group of input partitions, as a large table has too many for a single task to merge."""
    grouped = df.withColumn("_group", spark_partition_id() % _MERGE_GROUPS).groupBy(
        "_group"
    )
    return grouped.agg(count("*").alias("_rows"), *sketches)
