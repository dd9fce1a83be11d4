"""Approximate aggregates from mergeable, bounded-size sketches, for metrics whose exact value needs a large shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    map_from_arrays,
    percentile_approx,
    trunc,
)

from starhouse.functions.measures import to_money, zero_if_null, total
from starhouse.operators.sketches import HLL_BITS, estimate_frequent_values
from starhouse.plans.sales import get_sales_lines
from starhouse.plans.star import Star
from starhouse.sources.inputs import Inputs


def monthly_sketches(inputs: Inputs) -> DataFrame:
    """Return the sales count and HyperLogLog sketches of distinct customers and items for each order month."""
    return (
        get_sales_lines(inputs, order_columns=["customer_id"])
        .filter("order_date IS NOT NULL")
        .groupBy(trunc("order_date", "month").alias("order_month"))
        .agg(
            total("line_count").alias("line_count"),
            hll_sketch_agg("customer_id", HLL_BITS).alias("customers"),
            hll_sketch_agg("stock_item_id", HLL_BITS).alias("items"),
        )
    )


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct customers and items per month, per year and overall, using only :func:`monthly_sketches`."""
    agg_exprs = [
        total("line_count").alias("line_count"),
        zero_if_null(hll_sketch_estimate(hll_union_agg("customers"))).alias(
            "customer_estimate"
        ),
        zero_if_null(hll_sketch_estimate(hll_union_agg("items"))).alias(
            "item_estimate"
        ),
    ]
    periods_expr = "stack(2, 'month', order_month, 'year', trunc(order_month, 'year')) AS (period_kind, period_start)"
    by_period = (
        sketches.selectExpr("*", periods_expr)
        .groupBy("period_kind", "period_start")
        .agg(*agg_exprs)
    )
    overall = sketches.agg(lit("total").alias("period_kind"), *agg_exprs)
    return by_period.unionByName(overall, allowMissingColumns=True)


def estimate_order_value_quantiles(
    star: Star, percentiles: Sequence[int] = (50, 90, 99), accuracy: int = 2000
) -> DataFrame:
    """Estimate monthly order value quantiles. Each is an actual order value, with rank error up to n / ``accuracy``."""
    quantiles = percentile_approx(
        "revenue", [percentile / 100 for percentile in percentiles], accuracy
    )
    return (
        star.orders()
        .filter("order_date IS NOT NULL")
        .groupBy(trunc("order_date", "month").alias("order_month"))
        .agg(
            count("*").alias("order_count"),
            map_from_arrays(lit(list(percentiles)), quantiles).alias("values"),
        )
        .select("*", explode("values").alias("quantile_percent", "value"))
        .select(
            "order_month",
            "quantile_percent",
            "order_count",
            to_money("value").alias("order_value"),
        )
    )


def estimate_frequent_items(lines: DataFrame, min_support: float = 0.002) -> DataFrame:
    """Return frequent items with their estimated line counts.

    Includes every item on at least a ``min_support`` fraction of all lines, and none below half that threshold.
    """
    return estimate_frequent_values(lines, "stock_item_id", min_support).toDF(
        "stock_item_id", "line_estimate", "total_lines"
    )
