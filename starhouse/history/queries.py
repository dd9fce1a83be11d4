"""Latest-record and change history queries over a directory of input tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starhouse.history import members
from starhouse.plans.dimensions import CUSTOMER, SUPPLIER, get_latest_records
from starhouse.sources.inputs import Inputs


def latest_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest raw record for each customer across the snapshot and the change feed."""
    return get_latest_records(Inputs.from_parquet(spark, data_dir), "customers")


def latest_suppliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest raw record for each supplier across the snapshot and the change feed."""
    return get_latest_records(Inputs.from_parquet(spark, data_dir), "suppliers")


def latest_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest raw record for each city."""
    return get_latest_records(Inputs.from_parquet(spark, data_dir), "cities")


def latest_state_provinces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest raw record for each state or province."""
    return get_latest_records(Inputs.from_parquet(spark, data_dir), "state_provinces")


def latest_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest raw record for each country."""
    return get_latest_records(Inputs.from_parquet(spark, data_dir), "countries")


def dim_customers_scd2_key_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build customer SCD Type 2 intervals in load order and flag overlaps caused by backdated changes."""
    return members.build_load_order_intervals(
        Inputs.from_parquet(spark, data_dir), CUSTOMER
    )


def point_in_time_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each order to the customer version and credit limit valid on its order date."""
    return members.join_orders_to_customer_versions(
        Inputs.from_parquet(spark, data_dir), ["credit_limit"]
    )


def compact_customer_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact customer history so that a new period starts only when a tracked column changes."""
    return members.compact_history(
        Inputs.from_parquet(spark, data_dir), CUSTOMER, members.TRACKED_CUSTOMER_COLUMNS
    )


def customer_change_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert full-row customer updates to a column-level change log of old and new values."""
    return members.build_change_log(
        Inputs.from_parquet(spark, data_dir), CUSTOMER, members.TRACKED_CUSTOMER_COLUMNS
    )


def supplier_reverted_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find edits to a supplier's account name, phone number or payment terms that were later reverted."""
    return members.find_reverted_edits(
        Inputs.from_parquet(spark, data_dir), SUPPLIER, members.TRACKED_SUPPLIER_COLUMNS
    )


def customer_month_end_snapshot(
    spark: SparkSession, data_dir: str, last_month: date = date(2021, 4, 30)
) -> DataFrame:
    """Return month-end customer counts and credit limits by category, from the cutoff through ``last_month``."""
    inputs = Inputs.from_parquet(spark, data_dir)
    return members.summarize_customers_by_month_end(inputs, inputs.cutoff, last_month)
