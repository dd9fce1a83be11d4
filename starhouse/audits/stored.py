"""Integrity checks on a stored warehouse, needed because Parquet does not enforce constraints."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bool_or, col, count, explode, isnull, lit, when

from starhouse.functions.dates import date_key
from starhouse.functions.measures import zero_if_null, total
from starhouse.operators.ordering import with_lag_lead, with_running_total
from starhouse.operators.tables import union_by_name
from starhouse.plans.dimensions import Dimension
from starhouse.plans.facts import FACT_DAY
from starhouse.session import materialize
from starhouse.warehouse.star_tables import (
    KEYS,
    SURROGATE_KEYS,
    VERSION_KEYS,
    StarTables,
)
from starhouse.warehouse.store import Warehouse


def count_facts_per_version(warehouse: Warehouse, dimension: Dimension) -> DataFrame:
    """Return every stored dimension version with the number of facts that reference it."""
    return (
        warehouse.versions(dimension)
        .read()
        .join(
            warehouse.facts.read().groupBy(dimension.key).count(), dimension.key, "left"
        )
        .select(
            dimension.key,
            dimension.id,
            "load_date",
            "valid_from_date",
            zero_if_null("count").alias("fact_count"),
        )
    )


def count_rule_violations(star: StarTables) -> DataFrame:
    """Count the rows ``checked`` and the violations (``breaches``) for each dimension and integrity rule.

    Keys must be unique (repeated_key) and, except for date keys, contiguous from 1 (key_gap). Each of a fact's four
    foreign keys must exist in its dimension (dangling_key). For facts after the cutoff, the customer and supplier
    versions must start on or before the order date (version_starts_later).
    """
    post_cutoff_date_key = when(
        col(FACT_DAY) > star.cutoff, col("order_date_key")
    ).alias("tested_day")

    def check_dimension(
        name: str, dimension_df: DataFrame, key: str, *skipped_rules: str
    ) -> DataFrame:
        key_stats = dimension_df.selectExpr(
            f"count({key}) AS checked",
            f"count(DISTINCT {key}) AS keys",
            f"max({key}) AS last",
        )
        start_dates = dimension_df.groupBy(key).agg(
            F.min("valid_from_date").alias("start"), count("*").alias("holders")
        )
        references = (
            star.facts.filter(f"{key} IS NOT NULL")
            .groupBy(key, post_cutoff_date_key)
            .count()
            .join(start_dates, key, "left")
        )
        reference_stats = references.agg(
            total("count").alias("checked"),
            total(when(isnull("holders"), col("count"))).alias("dangling"),
            total(when(date_key("start") > col("tested_day"), col("count"))).alias(
                "premature"
            ),
        )
        violation_dfs = [
            key_stats.selectExpr(
                "checked",
                "stack(2, 'repeated_key', checked - keys, 'key_gap', coalesce(last, 0) - keys)",
            ),
            reference_stats.selectExpr(
                "checked",
                "stack(2, 'dangling_key', dangling, 'version_starts_later', premature)",
            ),
        ]
        results = (
            union_by_name(violation_dfs)
            .toDF("checked", "rule", "breaches")
            .filter(~col("rule").isin(*skipped_rules))
        )
        return results.select(
            lit(name).alias("dimension_name"), "rule", "checked", "breaches"
        )

    date_dimension = star.dimensions["date"].withColumnRenamed(
        "calendar_date", "valid_from_date"
    )
    return union_by_name(
        [
            *(
                check_dimension(name, star.dimensions[name], key)
                for name, key in VERSION_KEYS.items()
            ),
            check_dimension(
                "stock_item",
                star.dimensions["stock_item"],
                KEYS["stock_item"],
                "version_starts_later",
            ),
            check_dimension(
                "date", date_dimension, KEYS["date"], "version_starts_later", "key_gap"
            ),
        ]
    )


def find_key_gaps(star: StarTables) -> DataFrame:
    """Find missing surrogate key ranges below each dimension's maximum key and count the ``sales`` referencing each.

    A gap referenced by sales indicates lost rows; an unreferenced gap is more likely a jump in the key sequence.
    Missing keys are never enumerated, so the cost does not depend on the size of a gap.
    """
    key_dfs = []
    for name, key in SURROGATE_KEYS.items():
        dimension_name = lit(name).alias("dimension_name")
        # Add key 0 as a sentinel so that a gap starting at 1 is detected.
        key_with_sentinel = explode(array(lit(0), key)).alias("key")
        key_dfs.append(
            star.dimensions[name].select(
                dimension_name, key_with_sentinel, lit(True).alias("held")
            )
        )
        key_dfs.append(
            star.facts.select(
                dimension_name, col(key).alias("key"), lit(False).alias("held")
            )
        )
    orphan_count = when(bool_or("held"), 0).otherwise(count("*")).alias("dangling")
    keys = (
        union_by_name(key_dfs)
        .filter("key >= 0")
        .groupBy("dimension_name", "key")
        .agg(orphan_count)
    )
    existing_keys = with_running_total(
        materialize(keys), ["dimension_name", "key"], "dangling"
    ).filter("dangling = 0")
    lagged_keys = with_lag_lead(
        existing_keys,
        ["dimension_name"],
        ["key"],
        ["key", "running_total"],
        {"before": -1},
    )
    return lagged_keys.filter("key - before.key > 1").selectExpr(
        "dimension_name",
        "before.key + 1 AS first_key",
        "key - 1 AS last_key",
        "key - before.key - 1 AS missing_keys",
        "running_total - before.running_total AS sales",
    )
