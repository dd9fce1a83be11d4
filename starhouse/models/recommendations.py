"""Recommend items that a customer has not bought yet, based on purchases in the customer's community.

Customers and items are grouped into communities by label propagation: each side in turn joins the community whose
number of linking purchases most exceeds the number expected from its size (Barber and Clark, 2009). Every purchase
counts as one edge, and the number of communities is determined by the data. An item's score for a customer is the
share of the community that bought it, or its down-weighted share among all customers if that is higher.

The top items under this score are computed exactly, with work linear in the number of purchases: there is no
customer-item cross join and no self-join of a customer's items.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, lit, row_number, struct

from starhouse.operators.joins import prepare_for_skew_join
from starhouse.operators.ordering import number_rows
from starhouse.operators.tables import union_by_name
from starhouse.plans.sales import get_sales_lines
from starhouse.session import checkpoint, materialize
from starhouse.sources.inputs import Inputs

# Pseudocount added to each community's size, which shrinks the scores of very small communities towards zero.
_PRIOR_MEMBERS = 5

# The weight of an item's global popularity relative to its popularity within a community.
_GLOBAL_POPULARITY_WEIGHT = 0.5

# Long rank ranges are exploded in chunks of this size to spread the work across tasks.
_RANKS_PER_TASK = 4096


def get_purchases_through(inputs: Inputs, end_date: date) -> DataFrame:
    """Return the distinct (customer_id, stock_item_id) pairs for known items ordered on or before ``end_date``."""
    return (
        get_sales_lines(inputs, order_columns=["customer_id"])
        .filter(col("customer_id").isNotNull() & (col("order_date") <= end_date))
        .select("customer_id", "stock_item_id")
        .distinct()
        .join(inputs["stock_items"], "stock_item_id", "left_semi")
    )


def recommend_items(
    purchases: DataFrame, num_items: int = 10, num_iterations: int = 3
) -> DataFrame:
    """Rank each customer's top ``num_items`` items that only other customers bought, or all if fewer remain.

    Label propagation starts with each item in its own community and runs for ``num_iterations`` iterations.
    """
    key_cols = ["customer_id", "stock_item_id"]
    purchases = materialize(purchases)
    customers = materialize(
        purchases.groupBy("customer_id").agg(count("*").alias("bought"))
    )
    global_popularity = count("*") / lit(max(customers.count(), 1))
    items = materialize(
        purchases.groupBy("stock_item_id").agg(global_popularity.alias("share_of_all"))
    )

    customer_communities = _detect_communities(purchases, num_iterations)
    rankings = _rank_items_by_community(customer_communities, purchases, items)

    # At most ``bought`` items are excluded from a ranking, so only its top ``bought + num_items`` ranks are needed.
    # The global ranking has a null community, which is matched by a null-safe join.
    memberships = union_by_name(
        [customer_communities.join(customers, "customer_id"), customers]
    )
    candidate_ranks = (
        memberships.selectExpr(
            "customer_id", "community AS member_of", f"bought + {num_items} AS depth"
        )
        .selectExpr("*", f"explode(sequence(1, depth, {_RANKS_PER_TASK})) AS start")
        .repartition("customer_id", "member_of", "start")
        .selectExpr(
            "*",
            f"explode(sequence(start, least(start + {_RANKS_PER_TASK - 1}, depth))) AS wanted",
        )
    )
    scores = (
        candidate_ranks.join(
            rankings, expr("member_of <=> community AND wanted = rank")
        )
        .groupBy(*key_cols)
        .agg(F.max("score").alias("score"))
    )
    return _select_top_items(
        scores.join(purchases, key_cols, "left_anti"), num_items
    ).select("customer_id", "item_rank", "stock_item_id")


def _detect_communities(purchases: DataFrame, num_iterations: int) -> DataFrame:
    """Assign each customer a ``community`` by label propagation on the bipartite customer-item graph."""
    num_edges = purchases.count()

    def assign_communities(edges: DataFrame, node_col: str) -> DataFrame:
        edges = materialize(edges.groupBy(node_col, "community").count())
        community_degrees = prepare_for_skew_join(
            edges.groupBy("community").agg(F.sum("count").alias("size"))
        )
        node_degrees = prepare_for_skew_join(
            edges.groupBy(node_col).agg(F.sum("count").alias("turnout"))
        )
        modularity_gain = struct(
            col("count") - col("turnout") * (col("size") / num_edges), "community"
        )
        best = (
            edges.join(community_degrees, "community")
            .join(node_degrees, node_col)
            .groupBy(node_col)
            .agg(F.max(modularity_gain).alias("best"))
        )
        return materialize(best.select(node_col, "best.community"))

    customer_communities = assign_communities(
        purchases.withColumn("community", col("stock_item_id")), "customer_id"
    )
    for _ in range(num_iterations):
        item_communities = assign_communities(
            purchases.join(customer_communities, "customer_id"), "stock_item_id"
        )
        customer_communities = assign_communities(
            purchases.join(item_communities, "stock_item_id"), "customer_id"
        )
    return customer_communities


def _rank_items_by_community(
    customer_communities: DataFrame, purchases: DataFrame, items: DataFrame
) -> DataFrame:
    """Return (community, rank, stock_item_id, score). A community ranks only items that beat their global score."""
    global_scores = items.select(
        "stock_item_id",
        (col("share_of_all") * _GLOBAL_POPULARITY_WEIGHT).alias("score"),
    )
    community_sizes = prepare_for_skew_join(
        customer_communities.groupBy("community").agg(count("*").alias("members"))
    )
    community_scores = (
        customer_communities.join(purchases, "customer_id")
        .groupBy("community", "stock_item_id")
        .agg((count("*") - 1).alias("further_buyers"))
        .filter("further_buyers > 0")
        .join(community_sizes, "community")
        .join(global_scores.withColumnRenamed("score", "floor"), "stock_item_id")
        .withColumn("score", col("further_buyers") / (col("members") + _PRIOR_MEMBERS))
        .filter("score > floor")
        .select("community", "stock_item_id", "score")
    )
    scores = checkpoint(union_by_name([community_scores, global_scores]))
    numbered = number_rows(scores, ["community", desc("score"), "stock_item_id"], "row")
    community_offsets = numbered.groupBy(col("community").alias("of")).agg(
        F.min("row").alias("first_row")
    )
    ranked = numbered.join(community_offsets, expr("community <=> of"))
    return ranked.selectExpr(
        "community", "row - first_row + 1 AS rank", "stock_item_id", "score"
    )


def _select_top_items(scores: DataFrame, num_items: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("customer_id").orderBy(desc("score"), "stock_item_id")
    )
    return scores.withColumn("item_rank", rank).filter(col("item_rank") <= num_items)
