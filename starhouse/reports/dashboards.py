"""Small aggregate tables for the overview and customer dashboards."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, concat_ws, count, desc, lit, row_number, year

from starhouse.operators.tables import union_by_name
from starhouse.plans.star import Star
from starhouse.reports.sales import aggregate_lines, sales_measures
from starhouse.session import materialize

# Maps (dashboard, panel name) to the SQL expression that labels the panel's rows.
_ORDER_PANELS = {
    ("overview", "total"): "'all sales'",
    ("overview", "month"): "string(trunc(order_date, 'month'))",
    ("overview", "sales_territory"): "sales_territory",
    ("customers", "category"): "customer_category_name",
    ("customers", "buying_group"): "buying_group_name",
    ("customers", "delivery_method"): "delivery_method_name",
    ("customers", "state_province"): "state_province_name",
}
_LINE_PANELS = {
    ("overview", "brand"): "brand",
    ("overview", "supplier_category"): "supplier_category_name",
}
_PANEL_KEYS = ("dashboard", "panel", "order_year", "label")
_CUSTOMER_ATTRIBUTES = (
    "customer_id",
    "customer_category_name",
    "buying_group_name",
    "delivery_method_name",
    "state_province_name",
    "sales_territory",
)


def dashboard_panels(star: Star, top_customers: int = 25) -> DataFrame:
    """Aggregate the four sales measures by dashboard, panel, order year and label.

    Each order belongs to one year, so the measures are additive across a dashboard's year filter. Every panel
    covers all sales except ``top_customers``, which lists each year's top customers by revenue, labeled with
    their id and current name.
    """
    order_year = year("order_date")
    orders = materialize(
        star.orders(*_CUSTOMER_ATTRIBUTES).withColumn("order_year", order_year)
    )
    lines = star.lines(item=["brand"], supplier=["supplier_category_name"]).withColumn(
        "order_year", order_year
    )
    return union_by_name(
        [
            _explode_panels(orders, _ORDER_PANELS)
            .groupBy(*_PANEL_KEYS)
            .agg(*sales_measures(count("*"))),
            aggregate_lines(
                _explode_panels(lines, _LINE_PANELS),
                *_PANEL_KEYS,
                rows=star.line_rows() * len(_LINE_PANELS),
            ),
            _get_top_customers(
                orders, star.active_customers("customer_name"), top_customers
            ),
        ]
    )


def _explode_panels(
    sales: DataFrame, panels: Mapping[tuple[str, str], str]
) -> DataFrame:
    """Emit one row per sale and panel, so all panels of the same grain are aggregated in a single pass."""
    stack_args = ", ".join(
        f"'{dashboard}', '{panel}', {label}"
        for (dashboard, panel), label in panels.items()
    )
    return sales.selectExpr(
        "*", f"stack({len(panels)}, {stack_args}) AS (dashboard, panel, label)"
    )


def _get_top_customers(
    orders: DataFrame, customer_names: DataFrame, top_n: int
) -> DataFrame:
    rank_window = Window.partitionBy("order_year").orderBy(
        desc("revenue"), "customer_id"
    )
    return (
        orders.filter("customer_id IS NOT NULL")
        .groupBy("order_year", "customer_id")
        .agg(*sales_measures(count("*")))
        .withColumn("rank", row_number().over(rank_window))
        .filter(col("rank") <= top_n)
        .join(customer_names, "customer_id")
        .withColumns(
            {
                "dashboard": lit("customers"),
                "panel": lit("top_customers"),
                "label": concat_ws(" ", "customer_id", "customer_name"),
            }
        )
        .drop("rank", "customer_id", "customer_name")
    )
