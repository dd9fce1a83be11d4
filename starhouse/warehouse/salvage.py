"""Repair a star schema corrupted by faulty loads when the source data is no longer available to reload.

No sales are dropped and no dimension members are inferred: unreliable keys are set to null with a reason code.
"""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    coalesce,
    col,
    count,
    greatest,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from starhouse.functions.dates import date_key, try_key_to_date
from starhouse.functions.measures import line_amount, sum_money
from starhouse.operators.joins import as_of_join, lookup_join, prepare_for_skew_join
from starhouse.operators.ordering import number_rows
from starhouse.plans.calendar import generate_calendar
from starhouse.plans.facts import FACT_DAY
from starhouse.session import materialize, run_concurrently
from starhouse.warehouse.star_tables import (
    KEYS,
    SURROGATE_KEYS,
    VERSION_KEYS,
    StarTables,
)

_DATE_KEY = KEYS["date"]
_FUTURE_VERSION_FAULT = "version_starts_later"


def repair_star_schema(star: StarTables) -> StarTables:
    """Return a repaired star schema that passes every audit rule. The input tables are not modified.

    Exact duplicates are removed from the dimensions, and surrogate keys are reassigned from 1 in ``former_key`` order.
    The calendar is regenerated. Every sale gets the new keys, each with a ``<dimension>_fault`` that is null or:

    - ``null_key``, ``dangling_key`` (no matching dimension row), ``shared_key`` (multiple distinct matches) or
      ``no_day`` (an invalid date key such as 20200230). The new key is null.
    - ``version_starts_later``. The sale is re-keyed to the member's version valid on the order date. If there is none,
      historical sales fall back to the initial batch's version and other sales get a null key.
    """
    jobs = (
        partial(_reassign_surrogate_keys, star.dimensions[name], key)
        for name, key in SURROGATE_KEYS.items()
    )
    dimensions = dict(
        zip(SURROGATE_KEYS, run_concurrently(star.facts.sparkSession, *jobs))
    )

    sales = star.facts.withColumn("order_date", try_key_to_date(_DATE_KEY))
    date_fault = when(isnull(_DATE_KEY), "null_key").when(
        isnull("order_date"), "no_day"
    )
    sales = sales.withColumns(
        {"date_fault": date_fault, _DATE_KEY: date_key("order_date")}
    )
    for name, dimension_df in dimensions.items():
        sales = _remap_foreign_key(sales, name, dimension_df, star.cutoff)
    sales = materialize(sales)

    has_future_version = array_contains(
        array_compact(array(*(f"{name}_fault" for name in VERSION_KEYS))),
        _FUTURE_VERSION_FAULT,
    )
    restated_sales = sales.filter(has_future_version)
    for name in VERSION_KEYS:
        restated_sales = _with_valid_version(
            restated_sales, name, dimensions[name], star.cutoff
        )
    output_cols = [*star.facts.columns, *(f"{name}_fault" for name in KEYS)]
    facts = (
        sales.filter(~has_future_version)
        .select(output_cols)
        .union(restated_sales.select(output_cols))
    )
    return StarTables(
        facts,
        {**dimensions, "date": _build_date_dimension(star.dimensions["date"], sales)},
        star.cutoff,
    )


def summarize_key_faults(repaired_star: StarTables) -> DataFrame:
    """Return the affected sales count, revenue and number of repaired keys for each dimension and fault."""
    fault_structs = [
        struct(
            lit(name).alias("dimension_name"),
            col(f"{name}_fault").alias("fault"),
            col(key).alias("key"),
        )
        for name, key in KEYS.items()
    ]
    return (
        repaired_star.facts.select(
            inline(array(*fault_structs)), line_amount().alias("value")
        )
        .filter("fault IS NOT NULL")
        .groupBy("dimension_name", "fault")
        .agg(
            count("*").alias("sales"),
            sum_money("value").alias("revenue"),
            count("key").alias("mended_sales"),
        )
    )


def _reassign_surrogate_keys(rows: DataFrame, key: str) -> DataFrame:
    deduplicated_df = rows.select(
        col(key).alias("former_key"), *rows.drop(key).columns
    ).distinct()
    return materialize(number_rows(deduplicated_df, deduplicated_df.columns, key))


def _remap_foreign_key(
    sales: DataFrame, dimension_name: str, rows: DataFrame, cutoff: date
) -> DataFrame:
    """Remap one foreign key in ``sales`` to the new surrogate key, and add its fault code and natural key."""
    key = KEYS[dimension_name]
    natural_key = f"{dimension_name}_id"
    date_cols = (
        ["valid_from_date", "load_date"] if dimension_name in VERSION_KEYS else []
    )
    key_mapping = rows.groupBy("former_key").agg(
        count("*").alias("n"), F.min(struct(key, natural_key, *date_cols)).alias("row")
    )
    sales = lookup_join(
        sales,
        prepare_for_skew_join(key_mapping),
        {key: "former_key"},
        {"_holders": "n", "_held": "row"},
    )

    unique_match = when(col("_holders") == 1, col("_held"))
    fault = when(isnull(key), "null_key").when(isnull("_holders"), "dangling_key")
    fault = fault.when(col("_holders") > 1, "shared_key")
    if date_cols:
        is_after_cutoff = greatest(FACT_DAY, unique_match["load_date"]) > cutoff
        fault = fault.when(
            is_after_cutoff & (unique_match["valid_from_date"] > col("order_date")),
            _FUTURE_VERSION_FAULT,
        )
    return sales.withColumns(
        {
            f"{dimension_name}_fault": fault,
            key: unique_match[key],
            natural_key: unique_match[natural_key],
        }
    ).drop("_holders", "_held")


def _with_valid_version(
    sales: DataFrame, dimension_name: str, versions: DataFrame, cutoff: date
) -> DataFrame:
    key = KEYS[dimension_name]
    natural_key = f"{dimension_name}_id"
    initial_keys = (
        versions.filter(col("load_date") <= cutoff)
        .groupBy(natural_key)
        .agg(F.min(key).alias(key))
    )
    sales = as_of_join(
        sales,
        versions,
        natural_key,
        {"order_date": "valid_from_date"},
        [key],
        {"_valid": key},
    )
    sales = lookup_join(
        sales,
        prepare_for_skew_join(initial_keys),
        {natural_key: natural_key},
        {"_first": key},
    )
    valid_key = coalesce("_valid", when(col(FACT_DAY) <= cutoff, col("_first")))
    return sales.withColumn(
        key,
        when(
            col(f"{dimension_name}_fault") == _FUTURE_VERSION_FAULT, valid_key
        ).otherwise(col(key)),
    )


def _build_date_dimension(dates: DataFrame, sales: DataFrame) -> DataFrame:
    all_dates = sales.select("order_date").union(
        dates.select(try_key_to_date(_DATE_KEY))
    )
    date_range = all_dates.agg(
        F.min("order_date").alias("first_day"), F.max("order_date").alias("last_day")
    )
    return generate_calendar(date_range).withColumnRenamed("date_key", _DATE_KEY)
