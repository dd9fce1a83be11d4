"""Revenue rankings and trends: brand growth, top customers and ABC classification of items."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, row_number, trunc, when, year

from starhouse.functions.dates import month_index
from starhouse.functions.measures import to_money, sum_money
from starhouse.operators.ordering import with_running_total
from starhouse.plans.star import Star


def compute_brand_growth(star: Star) -> DataFrame:
    """Compute monthly revenue per brand, with prior-month, prior-year and year-to-date revenue and YoY growth."""
    monthly_revenue = (
        star.lines(item=["brand"])
        .filter("order_date IS NOT NULL")
        .groupBy("brand", trunc("order_date", "month").alias("order_month"))
        .agg(sum_money("revenue").alias("revenue"))
    )
    month_window = Window.partitionBy("brand").orderBy(month_index("order_month"))
    ytd_window = Window.partitionBy("brand", year("order_month")).orderBy("order_month")

    def lag_revenue(months: int) -> Column:
        return to_money(
            F.sum("revenue").over(month_window.rangeBetween(-months, -months))
        )

    current = col("revenue")
    previous = col("previous_year_revenue")
    yoy_growth = when(
        previous > 0, (current - previous).cast("double") / previous.cast("double")
    )
    return monthly_revenue.withColumns(
        {
            "previous_month_revenue": lag_revenue(1),
            "previous_year_revenue": lag_revenue(12),
            "year_to_date_revenue": to_money(F.sum("revenue").over(ytd_window)),
        }
    ).withColumn("yearly_growth", yoy_growth)


def top_customers(star: Star, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` customers by revenue per year and category, breaking ties by lowest customer ID."""
    group_cols = ["order_year", "customer_category_name"]
    rank_window = Window.partitionBy(*group_cols).orderBy(
        desc("revenue"), "customer_id"
    )
    return (
        star.orders("customer_id", "customer_category_name")
        .filter("order_date IS NOT NULL")
        .withColumn("order_year", year("order_date"))
        .groupBy(*group_cols, "customer_id")
        .agg(sum_money("revenue").alias("revenue"))
        .filter("customer_id IS NOT NULL")
        .select(
            *group_cols,
            row_number().over(rank_window).alias("revenue_rank"),
            "customer_id",
            "revenue",
        )
        .filter(col("revenue_rank") <= top_n)
    )


def assign_abc_classes(
    star: Star, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank items with positive revenue and classify each by the cumulative revenue share of higher-ranked items."""
    item_revenue = (
        star.lines(item=["stock_item_id"])
        .groupBy("stock_item_id")
        .agg(sum_money("revenue").alias("revenue"))
        .filter("stock_item_id IS NOT NULL AND revenue > 0")
    )

    def is_preceding_share_below(percent: int) -> Column:
        return expr(f"(running_total - revenue) * 100 < grand_total * {percent}")

    return with_running_total(
        item_revenue, [desc("revenue"), "stock_item_id"], "revenue"
    ).select(
        "stock_item_id",
        "revenue",
        col("position").alias("revenue_rank"),
        col("running_total").alias("cumulative_revenue"),
        when(is_preceding_share_below(a_percent), "A")
        .when(is_preceding_share_below(b_percent), "B")
        .otherwise("C")
        .alias("abc_class"),
    )
