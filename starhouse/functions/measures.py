"""Exact sales measures. Null quantities and prices contribute nothing, and totals are never null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

MONEY_TYPE = "decimal(38,2)"


def line_amount() -> Column:
    """Return quantity times unit price, before tax and discount."""
    return col("quantity") * col("unit_price")


def zero_if_null(value: Column | str) -> Column:
    return coalesce(value, lit(0))


def to_money(value: Column | str) -> Column:
    """Cast an amount to the decimal type used by all reports, replacing null with 0."""
    return zero_if_null(value).cast(MONEY_TYPE)


def total(value: Column | str) -> Column:
    return zero_if_null(F.sum(value))


def sum_money(value: Column | str) -> Column:
    return to_money(F.sum(value))


def line_measures() -> list[Column]:
    """Aggregate order lines into ``line_count``, ``total_quantity`` and ``revenue``."""
    return [
        count("*").alias("line_count"),
        total("quantity").alias("total_quantity"),
        sum_money(line_amount()).alias("revenue"),
    ]


def rollup_measures() -> list[Column]:
    """Roll up pre-aggregated ``line_count``, ``total_quantity`` and ``revenue`` columns."""
    return [
        total("line_count").alias("line_count"),
        total("total_quantity").alias("total_quantity"),
        sum_money("revenue").alias("revenue"),
    ]
