"""Row numbers, running totals and lag/lead over a total order, without a single-partition window.

Rows are range-partitioned, sorted and checkpointed once, which fixes each row's partition. Preceding
partitions can then be summarized by one number each. A range boundary can fall within a key, so heavily
skewed keys are also distributed across partitions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from decimal import Context, Decimal
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    element_at,
    expr,
    lead,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from starhouse.session import checkpoint

# Rows per block, which bounds the window partition size for lag/lead.
BLOCK_ROWS = 4096

# monotonically_increasing_id() stores a row's offset within its partition in the lower 33 bits.
_ROW_OFFSET_MASK = (1 << 33) - 1


def number_rows(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str, start: int = 1
) -> DataFrame:
    """Add ``output_col`` with consecutive row numbers from ``start`` in ``order_by`` order."""
    sorted_df = _checkpoint_sorted(df, order_by)
    partition_counts = sorted_df.groupBy("_part").count().collect()
    partition_offset = _partition_prefix_sums(dict(partition_counts), "bigint")[
        col("_part")
    ]
    return sorted_df.select(
        (partition_offset + col("_place") + start).alias(output_col), *df.columns
    )


def with_running_total(
    df: DataFrame, order_by: Sequence[Column | str], amount_col: str
) -> DataFrame:
    """Add a 1-based ``position``, the inclusive ``running_total`` of ``amount_col``, and its ``grand_total``.

    ``amount_col`` must be a non-null integer or decimal column; the totals have the same type.
    """
    sorted_df = _checkpoint_sorted(df, order_by)
    stats = sorted_df.groupBy("_part").agg(F.count("*"), F.sum(amount_col)).collect()
    amount_type = df.schema[amount_col].dataType.simpleString()
    partition_offset = _partition_prefix_sums(
        {part_id: count for part_id, count, _ in stats}, "bigint"
    )[col("_part")]
    prefix_sums = _partition_prefix_sums(
        {part_id: subtotal for part_id, _, subtotal in stats}, amount_type
    )
    window = (
        Window.partitionBy("_part")
        .orderBy("_place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return sorted_df.select(
        *df.columns,
        (partition_offset + col("_place") + 1).alias("position"),
        (prefix_sums[col("_part")] + F.sum(amount_col).over(window))
        .cast(amount_type)
        .alias("running_total"),
        element_at(prefix_sums, -1).alias("grand_total"),
    )


def with_lag_lead(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    columns: Sequence[str],
    offsets: Mapping[str, int],
    block_size: int = BLOCK_ROWS,
) -> DataFrame:
    """Compute ``lag`` and ``lead`` values in a way that tolerates skewed keys.

    For each ``name: offset``, add a struct of ``columns`` from the row at that offset (positive for lead, negative
    for lag) with the same ``keys``, or null if there is none. The sorted rows are split into fixed-size blocks,
    and rows near a block boundary are replicated into the adjacent block.
    """
    max_offset = max(abs(offset) for offset in offsets.values())
    if max_offset > block_size:
        raise ValueError(
            f"An offset of {max_offset} reaches beyond the next block of {block_size} rows"
        )
    block, lag_block, lead_block = (
        f"(_row + {shift}) div {block_size}" for shift in (0, -max_offset, max_offset)
    )
    window = Window.partitionBy("_block", *keys).orderBy("_row")
    return (
        number_rows(df, [*keys, *order_by], "_row")
        .withColumn(
            "_block",
            expr(f"explode(array_distinct(array({lag_block}, {block}, {lead_block})))"),
        )
        .withColumns(
            {
                name: lead(struct(*columns), offset).over(window)
                for name, offset in offsets.items()
            }
        )
        .filter(f"_block = {block}")
        .drop("_row", "_block")
    )


def _checkpoint_sorted(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    row_offset = monotonically_increasing_id().bitwiseAND(_ROW_OFFSET_MASK)
    return checkpoint(
        sorted_df.withColumns({"_part": spark_partition_id(), "_place": row_offset})
    )


def _partition_prefix_sums(
    partition_totals: Mapping[int, int | Decimal], data_type: str
) -> Column:
    """Return an array of the exclusive prefix sums of ``partition_totals``, followed by the grand total."""
    ordered_totals = (
        partition_totals.get(part_id, 0)
        for part_id in range(max(partition_totals, default=0) + 1)
    )
    prefix_sums = accumulate(ordered_totals, Context(prec=38).add, initial=0)
    return expr(
        f"CAST(array({', '.join(map(str, prefix_sums))}) AS array<{data_type}>)"
    )
