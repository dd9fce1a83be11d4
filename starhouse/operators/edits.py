"""Field-level change detection for feeds that only contain full rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from starhouse.operators.ordering import with_lag_lead


def detect_field_changes(
    df: DataFrame, key: str, order_by: Sequence[str], tracked_cols: Sequence[str]
) -> DataFrame:
    """Return one row per tracked column that differs from the key's previous row, with both values as strings.

    ``order_by`` must be unique within a key. Comparisons are null-safe, and a key's first row produces no output.
    """
    return (
        _get_value_changes(df, key, order_by, tracked_cols)
        .filter("NOT _is_first")
        .drop("_is_first")
    )


def reverted_edits(
    df: DataFrame, key: str, time_col: str, tracked_cols: Sequence[str]
) -> DataFrame:
    """Return one row per change to a tracked column that was reverted by the column's next change.

    ``time_col`` must be unique within a key.
    """
    changes = _get_value_changes(df, key, [time_col], tracked_cols).select(
        key, "column_name", time_col, "new_value"
    )
    return (
        with_lag_lead(
            changes,
            [key, "column_name"],
            [time_col],
            [time_col, "new_value"],
            {"_lost": -1, "_original": -2},
        )
        .filter("_original IS NOT NULL AND _original.new_value <=> new_value")
        .select(
            key,
            "column_name",
            col(time_col).alias("reverted_at"),
            col(f"_lost.{time_col}").alias("edited_at"),
            col("_lost.new_value").alias("lost_value"),
            col("new_value").alias("restored_value"),
        )
    )


def _get_value_changes(
    df: DataFrame, key: str, order_by: Sequence[str], tracked_cols: Sequence[str]
) -> DataFrame:
    """Return one row for each tracked column's initial value and for every subsequent change, per key."""
    string_df = df.selectExpr(
        key, *order_by, *(f"CAST({name} AS string) AS {name}" for name in tracked_cols)
    )
    stack_args = ", ".join(f"'{name}', _before.{name}, {name}" for name in tracked_cols)
    return (
        with_lag_lead(string_df, [key], order_by, tracked_cols, {"_before": -1})
        .selectExpr(
            key,
            *order_by,
            f"stack({len(tracked_cols)}, {stack_args}) AS (column_name, old_value, new_value)",
            "_before IS NULL AS _is_first",
        )
        .filter("_is_first OR NOT old_value <=> new_value")
    )
