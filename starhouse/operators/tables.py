"""Table-level utilities: schema enforcement, unions, and splitting at a cutoff date."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, lit
from pyspark.sql.types import StructType

from starhouse.functions.dates import day_of


def conform_to_schema(
    df: DataFrame, schema: StructType, table_name: str = "The input"
) -> DataFrame:
    """Select, order and cast columns to match ``schema``. Raise ``ValueError`` if any are missing."""
    input_cols = set(df.columns)
    if missing_cols := [name for name in schema.names if name not in input_cols]:
        raise ValueError(
            f"{table_name} lacks the declared columns {', '.join(missing_cols)}"
        )
    return df.selectExpr(
        *(f"CAST({f.name} AS {f.dataType.simpleString()}) AS {f.name}" for f in schema)
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def split_at_cutoff(
    df: DataFrame, time_col: str, cutoff: date
) -> tuple[DataFrame, DataFrame]:
    """Split into rows on or before the cutoff date and rows after it. Rows with a null ``time_col`` are dropped."""
    row_date = day_of(time_col)
    return df.filter(row_date <= cutoff), df.filter(row_date > cutoff)


def count_after_cutoff(
    tables: Mapping[str, DataFrame], time_col: str, cutoff: date
) -> DataFrame:
    """Return each table's total row count and the number of rows that take effect after the cutoff date."""
    counts = [
        count("*").alias("row_count"),
        count_if(day_of(time_col) > cutoff).alias("rows_after_cutoff"),
    ]
    return union_by_name(
        df.agg(lit(name).alias("table_name"), *counts) for name, df in tables.items()
    )


def get_changed_days(
    tables: Iterable[DataFrame], time_col: str, cutoff: date
) -> DataFrame:
    """Return the distinct change dates after the cutoff across all tables, in ascending order."""
    change_dates = union_by_name(
        df.select(day_of(time_col).alias("change_date")) for df in tables
    )
    return (
        change_dates.filter(col("change_date") > cutoff)
        .distinct()
        .orderBy("change_date")
    )
