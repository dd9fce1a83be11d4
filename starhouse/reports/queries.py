"""Report entry points that read a directory of input tables. Only the dashboards persist the star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starhouse.functions.dates import date_key
from starhouse.plans.star import LiveStar
from starhouse.reports import (
    affinity,
    customers,
    dashboards,
    estimates,
    fulfilment,
    rankings,
    sales,
)
from starhouse.session import new_scratch_path
from starhouse.sources.inputs import Inputs
from starhouse.warehouse.queries import new_loader
from starhouse.warehouse.store import Warehouse


def _load_star(spark: SparkSession, data_dir: str) -> LiveStar:
    return LiveStar(Inputs.from_parquet(spark, data_dir))


def revenue_by_year_and_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by order year and customer category, using the customer version recorded for each sale."""
    return sales.aggregate_by_year_and_customer(
        _load_star(spark, data_dir), "customer_category_name"
    )


def sales_by_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales to one row per order."""
    order_date_key = date_key("order_date").alias("order_date_key")
    return (
        _load_star(spark, data_dir)
        .orders()
        .select("order_id", order_date_key, "line_count", "total_quantity", "revenue")
    )


def sales_by_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by customer and its name, category and buying group at the time of sale."""
    attributes = [
        "customer_id",
        "customer_name",
        "customer_category_name",
        "buying_group_name",
    ]
    return sales.aggregate_by_customer(_load_star(spark, data_dir), *attributes)


def sales_by_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by the country, territory and state of the customer version's delivery address."""
    return sales.aggregate_by_customer(
        _load_star(spark, data_dir),
        "country_name",
        "sales_territory",
        "state_province_name",
    )


def sales_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by stock item, including its brand, color and outer package."""
    return sales.aggregate_by_item(
        _load_star(spark, data_dir), "stock_item_id", *sales.PRODUCT_ATTRIBUTES
    )


def sales_by_product_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a sales cube over brand, color and outer package, including all subtotals."""
    return sales.build_item_cube(_load_star(spark, data_dir), *sales.PRODUCT_ATTRIBUTES)


def sales_by_supplier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by supplier and its name, category and payment terms at the time of sale."""
    attributes = [
        "supplier_id",
        "supplier_name",
        "supplier_category_name",
        "payment_days",
    ]
    return sales.aggregate_by_supplier(_load_star(spark, data_dir), *attributes)


def sales_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by day, month, quarter and year of the order date, with a grand total."""
    return sales.aggregate_by_period(_load_star(spark, data_dir))


def sales_as_was_and_as_is(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by historical (as-was) and current (as-is) customer category."""
    return sales.category_moves(_load_star(spark, data_dir))


def monthly_revenue_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each brand's monthly revenue with its prior-month, prior-year and year-to-date revenue."""
    return rankings.compute_brand_growth(_load_star(spark, data_dir))


def top_customers_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten customers by revenue for each year and customer category."""
    return rankings.top_customers(_load_star(spark, data_dir))


def item_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify items by cumulative revenue share: A for the top 80%, B for the next 15% and C for the rest."""
    return rankings.assign_abc_classes(_load_star(spark, data_dir))


def items_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return item pairs that co-occur in at least three orders, with their lift."""
    return affinity.compute_item_affinity(_load_star(spark, data_dir))


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly customer retention for cohorts defined by first order month."""
    return customers.compute_cohort_retention(Inputs.from_parquet(spark, data_dir))


def customer_credit_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days on which a customer's rolling 30-day purchases exceeded its credit limit."""
    return customers.compute_credit_exposure(Inputs.from_parquet(spark, data_dir))


def bill_to_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each customer's root bill-to account and roll revenue up the billing hierarchy."""
    return customers.compute_billing_rollup(Inputs.from_parquet(spark, data_dir))


def supplier_fill_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fill rate and the number of short and late picks per supplier and month."""
    return fulfilment.compute_fill_rates(Inputs.from_parquet(spark, data_dir))


def backorder_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each order's backorder chain to its final order."""
    return fulfilment.resolve_backorder_chains(Inputs.from_parquet(spark, data_dir))


def approx_distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customer and item counts per month, per year and overall from stored monthly sketches."""
    sketches = estimates.monthly_sketches(Inputs.from_parquet(spark, data_dir))
    marts = Warehouse(spark, new_scratch_path(spark, "marts"))
    return estimates.estimate_distinct_counts(marts.store("monthly_sketches", sketches))


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of order value per month."""
    return estimates.estimate_order_value_quantiles(_load_star(spark, data_dir))


def approx_frequent_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return items that appear on at least one in 500 order lines, with estimated line counts."""
    return estimates.estimate_frequent_items(
        Inputs.from_parquet(spark, data_dir)["sales_order_lines"]
    )


def dashboard_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the star schema and write the overview and customer dashboard panels to one small warehouse table."""
    loader = new_loader(spark, data_dir)
    loader.backfill()
    return loader.warehouse.store(
        "dashboard_panels", dashboards.dashboard_panels(loader.warehouse)
    )
