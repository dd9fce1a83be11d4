"""Date expressions that are independent of the session time zone and locale."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    date_sub,
    dayofmonth,
    expr,
    lit,
    month,
    trunc,
    when,
    year,
)

# Sentinel end date for the current version of a record.
OPEN_END_DATE = date(9999, 12, 31)


def day_of(timestamp_col: str) -> Column:
    """Cast a timestamp column to a date."""
    return col(timestamp_col).cast("date")


def date_key(date_col: Column | str) -> Column:
    """Convert a date to a yyyyMMdd integer key, preserving nulls."""
    return year(date_col) * 10000 + month(date_col) * 100 + dayofmonth(date_col)


def key_to_date(key_col: str) -> Column:
    """Convert a yyyyMMdd integer key to a date."""
    return expr(
        f"make_date({key_col} div 10000, {key_col} div 100 % 100, {key_col} % 100)"
    )


def try_key_to_date(key_col: str) -> Column:
    """Like :func:`key_to_date`, but return null unless the key is a valid eight-digit date."""
    date_string_sql = (
        f"concat_ws('-', {key_col} div 10000, {key_col} div 100 % 100, {key_col} % 100)"
    )
    return when(
        col(key_col).between(10000101, 99991231),
        expr(f"try_cast({date_string_sql} AS date)"),
    )


def period_end_date(next_start: Column) -> Column:
    """Return the day before the next period starts, or ``OPEN_END_DATE`` if there is no next period."""
    return coalesce(date_sub(next_start, 1), lit(OPEN_END_DATE))


def month_index(date_col: Column | str) -> Column:
    """Return a sequential month number for computing differences in calendar months."""
    return year(date_col) * 12 + month(date_col)


def week_start(date_col: Column | str) -> Column:
    """Truncate a date to the Monday of its week."""
    return trunc(date_col, "week")
