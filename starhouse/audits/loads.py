"""Reconciliation and null key audits for loads of the source order lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, lit

from starhouse.functions.measures import (
    line_measures,
    sum_money,
    rollup_measures,
    total,
)
from starhouse.operators.joins import lookup_join
from starhouse.operators.tables import union_by_name
from starhouse.plans.dimensions import (
    CUSTOMER,
    SUPPLIER,
    VERSION_ORDER,
    Dimension,
    get_member_rows,
)
from starhouse.plans.sales import (
    ORDER_JOIN_KEYS,
    deduplicate_orders_with_counts,
    compute_order_totals,
    get_sales_lines,
    with_dimension_version,
)
from starhouse.sources.inputs import Inputs


def reconcile_lines(inputs: Inputs) -> DataFrame:
    """Count, per day, the lines loaded as facts and those dropped because their order is missing or on another day."""
    orders = deduplicate_orders_with_counts(inputs["sales_orders"])
    line_totals = (
        inputs["sales_order_lines"].groupBy(*ORDER_JOIN_KEYS).agg(*line_measures())
    )
    joined_df = lookup_join(
        line_totals,
        orders,
        {"order_id": "order_id"},
        {"order_day": "file_date", "copies": "copies"},
    )
    is_matched = "order_day <=> file_date"
    count_exprs = {
        "order_rows": "order_rows",
        "line_rows": "line_count",
        "matched_lines": f"IF({is_matched}, line_count, 0)",
        "other_day_lines": "IF(order_day != file_date, line_count, 0)",
        "orphan_lines": "IF(order_day IS NULL, line_count, 0)",
        "fact_rows": f"IF({is_matched}, line_count * copies, 0)",
    }
    revenue_exprs = {
        "fact_revenue": f"IF({is_matched}, revenue * copies, 0)",
        "dropped_revenue": f"IF({is_matched}, 0, revenue)",
    }
    return (
        union_by_name(
            [
                joined_df,
                inputs["sales_orders"].selectExpr("file_date", "1 AS order_rows"),
            ]
        )
        .groupBy("file_date")
        .agg(
            *(total(F.expr(expr)).alias(name) for name, expr in count_exprs.items()),
            *(
                sum_money(F.expr(expr)).alias(name)
                for name, expr in revenue_exprs.items()
            ),
        )
    )


def missing_keys(inputs: Inputs) -> DataFrame:
    """Summarize sales with a null surrogate key and their revenue by load date, dimension and first matching reason.

    The reasons are no_id, unknown_member (in neither the snapshot nor the change feed), not_loaded (no version of
    the member had been loaded yet) and not_valid (no loaded version starts on or before the order date).
    """
    supplier_columns = {SUPPLIER.id: SUPPLIER.id}
    supplier_sales = lookup_join(
        get_sales_lines(inputs),
        inputs["stock_items"],
        {"stock_item_id": "stock_item_id"},
        supplier_columns,
    )
    customer_sales = compute_order_totals(inputs, CUSTOMER.id)
    null_key_sales = union_by_name(
        [
            _summarize_null_keys(customer_sales, inputs, CUSTOMER),
            _summarize_null_keys(supplier_sales, inputs, SUPPLIER),
        ]
    )
    return (
        null_key_sales.groupBy("file_date", "dimension_name", "reason")
        .agg(*rollup_measures())
        .drop("total_quantity")
    )


def _summarize_null_keys(
    sales: DataFrame, inputs: Inputs, dimension: Dimension
) -> DataFrame:
    versions = get_member_rows(inputs, dimension)
    members = versions.groupBy(dimension.id).agg(
        bool_or("from_snapshot").alias("in_snapshot"),
        F.min("file_date").alias("first_change"),
    )
    reason_sql = f"""
        CASE WHEN {dimension.id} IS NULL THEN 'no_id'
             WHEN in_snapshot IS NULL THEN 'unknown_member'
             WHEN in_snapshot OR (file_date > DATE '{inputs.cutoff}' AND first_change <= file_date) THEN 'not_valid'
             ELSE 'not_loaded' END"""
    return (
        with_dimension_version(
            sales,
            versions,
            dimension.id,
            VERSION_ORDER,
            {"version_start": "valid_from_date"},
            inputs.cutoff,
        )
        .filter("version_start IS NULL")
        .groupBy(dimension.id, "file_date")
        .agg(*rollup_measures())
        .join(members, dimension.id, "left")
        .withColumns(
            {"dimension_name": lit(dimension.member), "reason": F.expr(reason_sql)}
        )
    )
