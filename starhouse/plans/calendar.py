"""The date dimension, read from the calendar export with generated rows for missing dates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    dayofmonth,
    dayofweek,
    element_at,
    lit,
    month,
    quarter,
    year,
)

from starhouse.functions.dates import date_key
from starhouse.sources.delimited import cast_valid_rows
from starhouse.sources.file_tree import DIMS, FileTree
from starhouse.sources.schemas import CALENDAR

# English names, in the order of week_day (Sunday is 1) and month_number.
WEEK_DAYS = "Sunday Monday Tuesday Wednesday Thursday Friday Saturday".split()
MONTHS = "January February March April May June July August September October November December".split()


def read_calendar(file_tree: FileTree) -> DataFrame:
    """Read the valid records of the calendar export and cast them to the schema. Values are not recomputed."""
    return cast_valid_rows(file_tree.records(DIMS, entities=["calendar"]), CALENDAR)


def generate_calendar(date_ranges: DataFrame) -> DataFrame:
    """Generate one calendar row per date from ``first_day`` through ``last_day`` for each row of ``date_ranges``."""
    day = col("calendar_date")
    offsets = date_ranges.selectExpr(
        "first_day", "explode(sequence(0, datediff(last_day, first_day))) AS offset"
    )
    return offsets.selectExpr("date_add(first_day, offset) AS calendar_date").select(
        date_key(day).alias("date_key"),
        day,
        dayofmonth(day).alias("day_of_month"),
        dayofweek(day).alias("week_day"),
        element_at(lit(WEEK_DAYS), dayofweek(day)).alias("week_day_name"),
        month(day).alias("month_number"),
        element_at(lit(MONTHS), month(day)).alias("month_name"),
        quarter(day).alias("quarter_number"),
        year(day).alias("year_number"),
    )


def generate_missing_days(
    calendar: DataFrame, orders: DataFrame, by: str = "calendar_date"
) -> DataFrame:
    """Generate rows for dates missing from ``calendar`` between the first and last order dates."""
    date_range = orders.agg(
        F.min("order_date").alias("first_day"), F.max("order_date").alias("last_day")
    )
    return (
        generate_calendar(date_range)
        .join(calendar, by, "left_anti")
        .select(*CALENDAR.names)
    )


def generate_calendar_gap_rows(calendar: DataFrame, orders: DataFrame) -> DataFrame:
    """Like :func:`generate_missing_days`, but over the combined date range of the orders and the calendar.

    Rows are matched on ``date_key``, the key that facts reference. Covering the combined range makes nightly
    incremental loads produce the same calendar as a single full load.
    """
    return generate_missing_days(
        calendar,
        orders.select("order_date").union(calendar.select("calendar_date")),
        by="date_key",
    )
