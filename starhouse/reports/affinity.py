"""Market basket analysis of stock items that are bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count_distinct, expr

from starhouse.operators.baskets import find_frequent_pairs
from starhouse.operators.joins import prepare_for_skew_join
from starhouse.plans.star import Star
from starhouse.session import materialize


def compute_item_affinity(star: Star, min_orders: int = 3) -> DataFrame:
    """Return the item pairs that co-occur in at least ``min_orders`` orders, with their lift."""
    basket_items = materialize(
        star.lines(item=["stock_item_id"])
        .selectExpr("order_id AS basket", "stock_item_id AS item")
        .dropna()
        .distinct()
    )
    basket_count = basket_items.agg(count_distinct("basket")).scalar()
    orders_per_item = prepare_for_skew_join(basket_items.groupBy("item").count())
    return (
        find_frequent_pairs(basket_items, min_orders)
        .join(orders_per_item.toDF("item_a", "a_orders"), "item_a")
        .join(orders_per_item.toDF("item_b", "b_orders"), "item_b")
        .selectExpr(
            "item_a", "item_b", "baskets AS pair_orders", "a_orders", "b_orders"
        )
        .withColumn(
            "lift",
            expr("double(pair_orders)")
            * basket_count
            / expr("double(a_orders) * b_orders"),
        )
    )
