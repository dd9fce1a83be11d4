"""Order fulfilment reports: supplier fill rates, short and late picks, and backorder chains."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, trunc

from starhouse.functions.measures import total
from starhouse.operators.chains import find_roots
from starhouse.operators.joins import lookup_join
from starhouse.plans.sales import get_sales_lines
from starhouse.session import materialize
from starhouse.sources.inputs import Inputs


def compute_fill_rates(inputs: Inputs) -> DataFrame:
    """Compute ordered and picked units, fill rate, and short and late line counts per supplier and order month."""
    lines = get_sales_lines(
        inputs,
        ["quantity", "picked_quantity", "picking_completed_when"],
        ["expected_delivery_date"],
    )
    lines_with_supplier = lookup_join(
        lines.filter("quantity > 0 AND order_date IS NOT NULL"),
        inputs["stock_items"],
        on={"stock_item_id": "stock_item_id"},
        columns={"supplier_id": "supplier_id"},
    )

    def count_lines_where(condition: str) -> Column:
        return total(expr(f"IF({condition}, line_count, 0)"))

    return (
        lines_with_supplier.groupBy(
            "supplier_id", trunc("order_date", "month").alias("order_month")
        )
        .agg(
            total("line_count").alias("line_count"),
            total("total_quantity").alias("ordered_units"),
            total(expr("picked_quantity * line_count")).alias("picked_units"),
            count_lines_where("coalesce(picked_quantity, 0) < quantity").alias(
                "short_lines"
            ),
            count_lines_where(
                "date(picking_completed_when) > date(expected_delivery_date)"
            ).alias("late_lines"),
        )
        .withColumn("fill_rate", expr("picked_units / ordered_units"))
    )


def resolve_backorder_chains(inputs: Inputs) -> DataFrame:
    """Resolve each order's backorder chain to the last existing order.

    A chain is ``closed`` if that order has no backorder, ``dangling`` if it references a missing order, and ``loop``
    if the chain contains a cycle. Only orders that have a backorder are traversed.
    """
    orders = materialize(
        inputs["sales_orders"]
        .select("order_id", "order_date", "backorder_order_id")
        .distinct()
    )
    edges = orders.selectExpr(
        "order_id AS node", "backorder_order_id AS parent"
    ).dropna()
    edges = materialize(
        edges.join(orders.selectExpr("order_id AS parent"), "parent", "left_semi")
    )
    roots = find_roots(edges).join(
        orders.toDF("root", "final_date", "final_link"), "root"
    )
    chains = edges.join(roots, "node", "left").withColumnRenamed("node", "order_id")
    return orders.join(chains, "order_id", "left").selectExpr(
        "order_id",
        """CASE WHEN parent IS NOT NULL AND root IS NULL THEN 'loop'
                WHEN IF(parent IS NULL, backorder_order_id, final_link) IS NULL THEN 'closed'
                ELSE 'dangling' END AS chain_status""",
        "IF(parent IS NULL, order_id, root) AS final_order_id",
        "int(IF(parent IS NULL, 0, hops)) AS hops",
        "datediff(IF(parent IS NULL, order_date, final_date), order_date) AS days_to_final",
    )
