"""Queries that run the loads and repairs from a directory of input tables into a new warehouse.

Each returns rows read from the stored tables.
"""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from starhouse.days import ALL_DAYS, ONE_DAY, Days
from starhouse.functions.dates import key_to_date
from starhouse.functions.measures import line_measures
from starhouse.operators.joins import lookup_join
from starhouse.operators.tables import union_by_name
from starhouse.plans.calendar import read_calendar, generate_missing_days
from starhouse.plans.dimensions import (
    CUSTOMER,
    DIMENSIONS,
    SUPPLIER,
    Dimension,
    build_history_view,
    get_latest_records,
)
from starhouse.plans.facts import FACT_DAY
from starhouse.session import run_concurrently, new_scratch_path
from starhouse.sources.day_table import DayTable, count_rows_per_day
from starhouse.sources.file_tree import DIMS, ORDER_LINES, ORDERS, PackedTree
from starhouse.sources.inputs import DEFAULT_CUTOFF, Inputs
from starhouse.warehouse import repairs
from starhouse.warehouse.current_suppliers import (
    current_suppliers_table,
    merge_supplier_changes,
)
from starhouse.warehouse.loads import Loader, load_from_files
from starhouse.warehouse.store import STOCK_ITEMS, Warehouse

_HISTORY = Days.through(DEFAULT_CUTOFF)
_DAILY = Days.after(DEFAULT_CUTOFF)


def new_loader(spark: SparkSession, data_dir: str) -> Loader:
    """Create a loader from the tables in ``data_dir`` into an empty warehouse in the shared scratch directory."""
    return Loader(
        Inputs.from_parquet(spark, data_dir),
        Warehouse(spark, new_scratch_path(spark, "warehouse")),
    )


def _load_initial_snapshot(
    spark: SparkSession, data_dir: str, dimension: Dimension
) -> DataFrame:
    return (
        _load_dimension_versions(spark, data_dir, dimension, _HISTORY)
        .filter("from_snapshot")
        .select(*dimension.columns)
    )


def _load_dimension_versions(
    spark: SparkSession, data_dir: str, dimension: Dimension, *day_ranges: Days
) -> DataFrame:
    loader = new_loader(spark, data_dir)
    for days in day_ranges:
        loader.load_versions(dimension, days)
    return loader.warehouse.versions(dimension).read()


def _create_loader_with_dimensions(
    spark: SparkSession, data_dir: str, days: Days
) -> Loader:
    """Create a loader and load the customer, supplier and item dimensions for ``days``, but no facts."""
    loader = new_loader(spark, data_dir)
    run_concurrently(
        spark, partial(loader.load_dimensions, days), loader.load_stock_items
    )
    return loader


def _join_dimension(
    facts: DataFrame, dimension_df: DataFrame, join_key: str, *columns: str
) -> DataFrame:
    return lookup_join(
        facts, dimension_df, {join_key: join_key}, {name: name for name in columns}
    )


def partition_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw order lines partitioned by file date, so that a nightly load reads a single partition."""
    lines = Inputs.from_parquet(spark, data_dir)["sales_order_lines"]
    table = DayTable(
        spark, new_scratch_path(spark, "lines"), lines.schema, "file_date", ["order_id"]
    )
    table.replace(lines, ALL_DAYS, count_rows_per_day(lines, "file_date"))
    return table.read()


def parquet_materialize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the latest customer records as a table, so that readers avoid ranking the whole feed each time."""
    loader = new_loader(spark, data_dir)
    return loader.warehouse.store(
        "latest_customers", get_latest_records(loader.inputs, "customers")
    )


def dim_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the customer dimension's initial snapshot with surrogate keys, code names and delivery geography."""
    return _load_initial_snapshot(spark, data_dir, CUSTOMER)


def dim_suppliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the supplier dimension's initial snapshot with surrogate keys, code names and delivery city."""
    return _load_initial_snapshot(spark, data_dir, SUPPLIER)


def dim_stock_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the stock item dimension with surrogate keys, color, outer package and supplier name."""
    return new_loader(spark, data_dir).load_stock_items()


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the date dimension from the source calendar file."""
    return new_loader(spark, data_dir).load_calendar(
        read_calendar(PackedTree.from_parquet(spark, data_dir))
    )


def extend_dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate date dimension rows for days in the order date range that are missing from the calendar file."""
    calendar = read_calendar(PackedTree.from_parquet(spark, data_dir))
    return generate_missing_days(
        calendar, Inputs.from_parquet(spark, data_dir)["sales_orders"]
    )


def load_customer_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the initial batch and then all daily changes, and return the customer dimension."""
    return _load_dimension_versions(spark, data_dir, CUSTOMER, _HISTORY, _DAILY).select(
        *CUSTOMER.columns, "load_date"
    )


def load_supplier_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the initial batch and then all daily changes, and return the supplier dimension."""
    return _load_dimension_versions(spark, data_dir, SUPPLIER, _HISTORY, _DAILY).select(
        *SUPPLIER.columns, "load_date"
    )


def dim_customers_scd2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD Type 2 customer history, with end dates and active flags derived on read."""
    return build_history_view(
        _load_dimension_versions(spark, data_dir, CUSTOMER, ALL_DAYS), CUSTOMER
    )


def dim_suppliers_scd2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD Type 2 supplier history, with end dates and active flags derived on read."""
    return build_history_view(
        _load_dimension_versions(spark, data_dir, SUPPLIER, ALL_DAYS), SUPPLIER
    )


def dimension_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the version count and surrogate key range for each batch of the customer dimension."""
    return (
        _load_dimension_versions(spark, data_dir, CUSTOMER, ALL_DAYS)
        .groupBy("load_date")
        .agg(
            count("*").alias("versions"),
            F.min(CUSTOMER.key).alias("first_key"),
            F.max(CUSTOMER.key).alias("last_key"),
        )
    )


def fact_sales_initial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all historical facts into one unpartitioned table, joining lines to orders on order id only."""
    return _create_loader_with_dimensions(
        spark, data_dir, _HISTORY
    ).load_history_by_order_id()


def load_historical_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the facts for every historical day, using keys from the dimensions' initial batch."""
    loader = _create_loader_with_dimensions(spark, data_dir, _HISTORY)
    loader.load_sales(_HISTORY)
    return loader.warehouse.facts.read()


def load_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the facts for every day after the cutoff, keyed by versions valid on the order date and known by then."""
    loader = _create_loader_with_dimensions(spark, data_dir, ALL_DAYS)
    loader.load_sales(_DAILY)
    return loader.warehouse.facts.read()


def fact_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the totals and non-null key counts for each historical or daily partition of the fact table."""
    key_counts = (
        count(dimension.key).alias(f"{dimension.member}_keys")
        for dimension in DIMENSIONS
    )
    loader = new_loader(spark, data_dir)
    loader.backfill()
    return (
        loader.warehouse.facts.read()
        .groupBy(FACT_DAY)
        .agg(*line_measures(), *key_counts)
    )


def warehouse_initial_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the star schema from historical data in one call, and return all facts joined to their dimensions."""
    loader = new_loader(spark, data_dir)
    loader.build(read_calendar(PackedTree.from_parquet(spark, data_dir)))
    warehouse = loader.warehouse
    customer_cols = ["customer_id", "customer_name", "customer_category_name"]
    item_cols = ["stock_item_id", "brand"]
    supplier_cols = ["supplier_id", "supplier_name"]
    facts = _join_dimension(
        warehouse.facts.read(),
        warehouse.versions(CUSTOMER).read(),
        CUSTOMER.key,
        *customer_cols,
    )
    facts = _join_dimension(
        facts, warehouse.table(STOCK_ITEMS), "stock_item_key", *item_cols
    )
    facts = _join_dimension(
        facts, warehouse.versions(SUPPLIER).read(), SUPPLIER.key, *supplier_cols
    )
    attributes = [*customer_cols, *item_cols, *supplier_cols]
    return facts.select(
        "order_line_id",
        "order_id",
        "order_date_key",
        *attributes,
        "quantity",
        "unit_price",
    )


def warehouse_daily_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """After the initial build, run one night's load; its facts with credit limit, payment terms and the next date."""
    loader = new_loader(spark, data_dir)
    loader.build()
    warehouse = loader.warehouse
    day = loader.run_next_day()
    facts = warehouse.facts.read(day).drop(FACT_DAY)
    facts = _join_dimension(
        facts, warehouse.versions(CUSTOMER).read(), CUSTOMER.key, "credit_limit"
    )
    facts = _join_dimension(
        facts, warehouse.versions(SUPPLIER).read(), SUPPLIER.key, "payment_days"
    )
    return facts.withColumn("next_process_date", lit(warehouse.next_process_date()))


def warehouse_replay_with_restart(
    spark: SparkSession, data_dir: str, stop_on: date = date(2020, 7, 1)
) -> DataFrame:
    """Simulate a failure between the dimension and fact loads for ``stop_on``, then catch up and return all facts."""
    first_run = new_loader(spark, data_dir)
    first_run.backfill(through=stop_on - ONE_DAY)
    first_run.load_dimensions(stop_on)

    second_run = Loader(first_run.inputs, Warehouse(spark, first_run.warehouse.root))
    second_run.catch_up()
    return second_run.warehouse.facts.read()


def restate_fact_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the daily sales, restate facts affected by late-arriving versions, and return their old and new keys."""
    loader = _create_loader_with_dimensions(spark, data_dir, ALL_DAYS)
    loader.load_sales(_DAILY)
    return repairs.restate_fact_keys(loader)


def recover_late_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full backfill, recover lines whose file date differs from their order's, and return the added facts."""
    loader = new_loader(spark, data_dir)
    loader.backfill()
    return repairs.recover_late_lines(loader)


def propagate_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the current customers with the latest geography, and return those whose stored geography is stale."""
    loader = new_loader(spark, data_dir)
    loader.load_versions(CUSTOMER, ALL_DAYS)
    return repairs.propagate_geography(loader)


def upsert_current_suppliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all supplier changes and return one row per supplier, with the number of times it was replaced."""
    table = current_suppliers_table(spark, new_scratch_path(spark, "current-suppliers"))
    merge_supplier_changes(Inputs.from_parquet(spark, data_dir), table, ALL_DAYS)
    supplier_cols = [
        "supplier_id",
        "supplier_name",
        "payment_days",
        "phone_number",
        "bank_account_name",
        "valid_from",
    ]
    return table.read().select(
        *supplier_cols, "inserted_on", "updated_on", "replaced_count", "stale_count"
    )
