"""Current rows and SCD Type 2 validity intervals, derived from an append-only version log.

No window here processes all rows of a business key. The log is first reduced to one row per key and day, which
bounds the window size by the number of dates. Where every row is needed, the sorted log is split into blocks instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    expr,
    lag,
    lead,
    lit,
    row_number,
    struct,
    when,
)

from starhouse.functions.dates import period_end_date
from starhouse.operators.ordering import with_lag_lead

START = "valid_from_date"
END = "valid_to_date"
ACTIVE = "is_active_member"


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the latest row by ``order_by``. Nulls rank lowest.

    Spark also applies this top-1 filter before the shuffle, so a hot key sends one row per input partition.
    """
    latest_first = Window.partitionBy(*keys).orderBy(*map(desc, order_by))
    return (
        df.withColumn("_rank", row_number().over(latest_first))
        .filter("_rank = 1")
        .drop("_rank")
    )


def with_validity(
    versions: DataFrame, business_key: str, version_key: str, inactive: str = "N"
) -> DataFrame:
    """Add ``valid_to_date`` and ``is_active_member`` per business key, ordering by start date, then ``version_key``.

    A version ends the day before the next one starts. A version superseded on its start date is kept with an
    empty interval, so the non-empty intervals have no overlaps or gaps.
    """
    by_start = Window.partitionBy(business_key).orderBy(START)
    daily_latest = (
        versions.groupBy(business_key, START)
        .agg(F.max(version_key).alias(version_key))
        .select(
            version_key,
            lead(START).over(by_start).alias("_next_day"),
            lit(True).alias("_closes_day"),
        )
    )
    next_start = when(col("_closes_day"), col("_next_day")).otherwise(col(START))
    return versions.join(daily_latest, version_key, "left").select(
        *versions.columns, *_validity_columns(next_start, inactive)
    )


def with_validity_in_key_order(
    versions: DataFrame, business_key: str, version_key: str, inactive: str = "N"
) -> DataFrame:
    """Like :func:`with_validity`, but ordered by ``version_key`` only, so backdated versions cause overlaps."""
    with_next = with_lag_lead(
        versions, [business_key], [version_key], [START], {"_next": 1}
    )
    return with_next.select(
        *versions.columns, *_validity_columns(col(f"_next.{START}"), inactive)
    )


def with_period_validity(
    periods: DataFrame, business_key: str, inactive: str = "N"
) -> DataFrame:
    """Like :func:`with_validity`, for input that has one row per business key and start date."""
    next_start = lead(START).over(Window.partitionBy(business_key).orderBy(START))
    return periods.select("*", *_validity_columns(next_start, inactive))


def _validity_columns(next_start: Column, inactive: str) -> list[Column]:
    return [
        period_end_date(next_start).alias(END),
        when(next_start.isNull(), "Y").otherwise(inactive).alias(ACTIVE),
    ]


def flag_overlaps(intervals: DataFrame, business_key: str) -> DataFrame:
    """Add ``has_overlap``, true if an interval overlaps another with the same key. Empty intervals never overlap."""
    by_start = Window.partitionBy(business_key).orderBy(START)
    max_previous_end = F.max("_reach").over(
        by_start.rowsBetween(Window.unboundedPreceding, -1)
    )
    starts = (
        intervals.filter(f"{START} <= {END}")
        .groupBy(business_key, START)
        .agg(count("*").alias("_starts"), F.max(END).alias("_reach"))
        .select(
            business_key,
            START,
            ((col("_starts") > 1) | (max_previous_end >= col(START))).alias(
                "_start_is_shared"
            ),
            lead(START).over(by_start).alias("_next_day"),
        )
    )
    overlaps = expr(
        f"coalesce({START} <= {END} AND (_start_is_shared OR _next_day <= {END}), false)"
    )
    return intervals.join(starts, [business_key, START], "left").select(
        *intervals.columns, overlaps.alias("has_overlap")
    )


def merge_unchanged_periods(
    periods: DataFrame, business_key: str, tracked_cols: Sequence[str]
) -> DataFrame:
    """Merge consecutive periods with equal values in all ``tracked_cols``, using null-safe comparison.

    The input must have one row per business key and start date. ``merged_versions`` counts the input rows merged
    into each period.
    """
    by_start = Window.partitionBy(business_key).orderBy(START)
    tracked_values = struct(*tracked_cols)
    period_starts = periods.withColumns(
        {
            "_opens": ~tracked_values.eqNullSafe(lag(tracked_values).over(by_start)),
            "_place": row_number().over(by_start),
            "_end": count("*").over(Window.partitionBy(business_key)) + 1,
        }
    ).filter("_opens")
    return period_starts.select(
        business_key,
        START,
        period_end_date(lead(START).over(by_start)).alias(END),
        *tracked_cols,
        (coalesce(lead("_place").over(by_start), "_end") - col("_place")).alias(
            "merged_versions"
        ),
    )
