"""Customer reports that need raw columns not in the star schema: retention, credit and billing groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, unix_date

from starhouse.functions.dates import month_index
from starhouse.functions.measures import to_money, sum_money
from starhouse.operators.chains import find_roots, compute_subtree_totals
from starhouse.operators.joins import as_of_join, prepare_for_skew_join
from starhouse.operators.tables import union_by_name
from starhouse.plans.dimensions import (
    CUSTOMER,
    VERSION_ORDER,
    get_latest_records,
    get_member_rows,
)
from starhouse.plans.sales import compute_order_totals
from starhouse.session import materialize
from starhouse.sources.inputs import Inputs


def compute_cohort_retention(inputs: Inputs) -> DataFrame:
    """Compute monthly customer retention, with cohorts defined by first order month."""
    active_months = (
        inputs["sales_orders"]
        .selectExpr("customer_id", "trunc(order_date, 'month') AS month")
        .dropna()
        .distinct()
    )
    return (
        active_months.withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
        .groupBy(
            "cohort_month",
            (month_index("month") - month_index("cohort_month")).alias("months_since"),
        )
        .agg(count("*").alias("active_customers"))
        .withColumn(
            "cohort_size",
            F.max("active_customers").over(Window.partitionBy("cohort_month")),
        )
        .withColumn("retention", expr("active_customers / cohort_size"))
    )


def compute_credit_exposure(inputs: Inputs, window_days: int = 30) -> DataFrame:
    """Return the order dates when a customer's rolling ``window_days`` revenue exceeded that day's credit limit."""
    exposure_column = f"revenue_{window_days}_days"
    rolling_window = (
        Window.partitionBy("customer_id")
        .orderBy(unix_date("order_date"))
        .rangeBetween(1 - window_days, 0)
    )
    rolling_revenue = (
        compute_order_totals(inputs, "customer_id")
        .dropna(subset=["customer_id", "order_date"])
        .groupBy("customer_id", "order_date")
        .agg(F.sum("revenue").alias("revenue"))
        .select(
            "customer_id",
            "order_date",
            to_money(F.sum("revenue").over(rolling_window)).alias(exposure_column),
        )
    )
    revenue_with_limit = as_of_join(
        rolling_revenue,
        get_member_rows(inputs, CUSTOMER),
        on="customer_id",
        days={"order_date": "valid_from_date"},
        tie_break=VERSION_ORDER,
        columns={"credit_limit": "credit_limit"},
    )
    return revenue_with_limit.withColumn(
        "excess", col(exposure_column) - col("credit_limit")
    ).filter("excess > 0")


def compute_billing_rollup(inputs: Inputs) -> DataFrame:
    """Return each customer's root payer, billing hierarchy depth, own revenue and total subtree revenue.

    A customer that pays for itself, or whose payer is unknown, is a root payer. Customers in or below a billing
    cycle (circular payer references) have no root, and their rollup columns are null.
    """
    customers = get_latest_records(inputs, "customers").selectExpr(
        "customer_id AS node", "bill_to_customer_id AS payer"
    )
    payers = customers.selectExpr("node AS parent")
    orders_by_customer = compute_order_totals(inputs, "customer_id").groupBy(
        col("customer_id").alias("node")
    )
    accounts = materialize(
        customers.join(
            orders_by_customer.agg(sum_money("revenue").alias("amount")), "node", "left"
        )
        .join(
            prepare_for_skew_join(payers),
            expr("payer = parent AND payer != node"),
            "left",
        )
        .select("node", "parent", to_money("amount").alias("amount"))
    )
    roots = accounts.filter("parent IS NULL").selectExpr(
        "node", "node AS root", "0L AS hops"
    )
    nodes_with_root = union_by_name(
        [roots, find_roots(accounts.filter("parent IS NOT NULL"))]
    )
    subtree_totals = compute_subtree_totals(
        accounts.join(nodes_with_root, "node", "left_semi")
    )
    return (
        accounts.join(nodes_with_root, "node", "left")
        .join(
            subtree_totals.withColumnRenamed("amount", "group_revenue"), "node", "left"
        )
        .selectExpr(
            "node AS customer_id",
            "root AS top_payer_id",
            "int(hops) AS payer_depth",
            "amount AS own_revenue",
            "group_revenue",
        )
    )
