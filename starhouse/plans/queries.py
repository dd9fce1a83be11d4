"""Individual steps of the star schema build, run on a directory of input tables to trace data lineage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from starhouse.days import Days
from starhouse.functions import dates
from starhouse.operators import versions
from starhouse.operators.keys import max_key
from starhouse.operators.tables import split_at_cutoff, union_by_name
from starhouse.plans.attributes import (
    GEOGRAPHY_ATTRIBUTES,
    get_source_columns,
    with_code_names,
    with_geography,
)
from starhouse.plans.dimensions import (
    CUSTOMER,
    DIMENSIONS,
    SUPPLIER,
    VERSION_ORDER,
    Dimension,
    build_keyed_versions,
    get_member_rows,
    build_stock_item_dimension,
)
from starhouse.plans.facts import (
    SnapshotKeyLookup,
    build_item_bridge,
    join_on_order_id,
    join_on_order_and_day,
)
from starhouse.sources.inputs import Inputs
from starhouse.sources.schemas import CUSTOMERS

_SALE_COLUMNS = [
    "order_line_id",
    "order_id",
    "customer_id",
    "order_date",
    "stock_item_id",
    "quantity",
    "unit_price",
]


def _build_initial_versions(inputs: Inputs, dimension: Dimension) -> DataFrame:
    return build_keyed_versions(inputs, dimension, [], Days.through(inputs.cutoff))


def _build_snapshot_key_lookup(inputs: Inputs) -> SnapshotKeyLookup:
    item_bridge = build_item_bridge(
        build_stock_item_dimension(inputs), inputs["stock_items"]
    )
    return SnapshotKeyLookup(
        _build_initial_versions(inputs, CUSTOMER),
        _build_initial_versions(inputs, SUPPLIER),
        item_bridge,
        inputs.cutoff,
    )


def union_snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the raw customer snapshot and change rows, each with its load date."""
    return get_member_rows(Inputs.from_parquet(spark, data_dir), CUSTOMER).select(
        *CUSTOMERS.names, "load_date"
    )


def cutoff_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each customer change as a historical correction or as new, based on its effective date."""
    inputs = Inputs.from_parquet(spark, data_dir)
    changes = inputs["customer_changes"].select(
        "customer_id", "valid_from", "file_date"
    )
    history_df, new_df = split_at_cutoff(changes, "valid_from", inputs.cutoff)
    return union_by_name(
        [
            history_df.withColumn("side", lit("history")),
            new_df.withColumn("side", lit("new")),
        ]
    )


def lookup_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each supplier row with the codes and names of its category and delivery method."""
    inputs = Inputs.from_parquet(spark, data_dir)
    attributes = ["supplier_category_name", "delivery_method_name"]
    supplier_codes = get_member_rows(inputs, SUPPLIER).select(
        "supplier_id", "load_date", *get_source_columns(attributes)
    )
    return with_code_names(supplier_codes, inputs, attributes)


def mixed_type_key_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each stock item's color name, if any, matching its decimal color code by numeric value."""
    inputs = Inputs.from_parquet(spark, data_dir)
    return with_code_names(
        inputs["stock_items"].select("stock_item_id", "color_id"),
        inputs,
        ["color_name"],
    )


def hierarchy_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each snapshot customer to the current version of its delivery city, state and country."""
    inputs = Inputs.from_parquet(spark, data_dir)
    customers = inputs["customer_snapshot"].withColumn(
        "today", lit(dates.OPEN_END_DATE)
    )
    return with_geography(customers, inputs, GEOGRAPHY_ATTRIBUTES, "today").select(
        "customer_id", *GEOGRAPHY_ATTRIBUTES
    )


def latest_lookup_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each supplier change to the latest city, state and country known as of its file date."""
    inputs = Inputs.from_parquet(spark, data_dir)
    enriched_df = with_geography(
        inputs["supplier_changes"], inputs, GEOGRAPHY_ATTRIBUTES, "file_date"
    )
    return enriched_df.select(
        "supplier_id", "valid_from", "file_date", *GEOGRAPHY_ATTRIBUTES
    )


def assign_surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the surrogate key assigned to each snapshot customer."""
    initial_versions = _build_initial_versions(
        Inputs.from_parquet(spark, data_dir), CUSTOMER
    )
    return initial_versions.filter("from_snapshot").select(CUSTOMER.key, CUSTOMER.id)


def continue_surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign surrogate keys to customer changes loaded after the cutoff, continuing from the initial load."""
    inputs = Inputs.from_parquet(spark, data_dir)
    new_versions = build_keyed_versions(
        inputs,
        CUSTOMER,
        [],
        Days.after(inputs.cutoff),
        earlier=_build_initial_versions(inputs, CUSTOMER),
    )
    return new_versions.drop("from_snapshot")


def max_surrogate_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum surrogate key of each SCD Type 2 dimension once all input is loaded."""
    inputs = Inputs.from_parquet(spark, data_dir)
    return union_by_name(
        max_key(build_keyed_versions(inputs, dimension, []), dimension.key).selectExpr(
            f"'{dimension.member}' AS dimension_name", f"{dimension.key} AS max_key"
        )
        for dimension in DIMENSIONS
    )


def latest_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the end-of-day credit limit for each customer and effective date."""
    records = get_member_rows(Inputs.from_parquet(spark, data_dir), CUSTOMER)
    dedup_keys = [CUSTOMER.id, "valid_from_date"]
    return versions.get_latest_per_key(records, dedup_keys, VERSION_ORDER).select(
        *dedup_keys, "credit_limit", "load_date"
    )


def version_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validity interval and active flag of each supplier version, without its attributes."""
    supplier_keys = build_keyed_versions(
        Inputs.from_parquet(spark, data_dir), SUPPLIER, []
    )
    return versions.with_validity(
        supplier_keys.select(SUPPLIER.key, SUPPLIER.id, "valid_from_date"),
        SUPPLIER.id,
        SUPPLIER.key,
    )


def join_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join order lines to orders on order id, regardless of file date."""
    inputs = Inputs.from_parquet(spark, data_dir)
    return join_on_order_id(inputs["sales_order_lines"], inputs["sales_orders"]).select(
        *_SALE_COLUMNS
    )


def join_same_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sale with its business keys, joining lines to orders on order id and file date."""
    inputs = Inputs.from_parquet(spark, data_dir)
    return join_on_order_and_day(
        inputs["sales_order_lines"], inputs["sales_orders"]
    ).select(*_SALE_COLUMNS, "file_date")


def surrogate_key_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order with its date key and its customer's snapshot key, without checking validity dates."""
    inputs = Inputs.from_parquet(spark, data_dir)
    order_date_key = dates.date_key("order_date").alias("order_date_key")
    orders = inputs["sales_orders"].select("order_id", order_date_key, CUSTOMER.id)
    return _build_snapshot_key_lookup(inputs).with_customer_key(orders)


def bridge_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order line with its item key and, via the item bridge, its supplier's snapshot key."""
    inputs = Inputs.from_parquet(spark, data_dir)
    lines = _build_snapshot_key_lookup(inputs).with_item_and_supplier_keys(
        inputs["sales_order_lines"]
    )
    return lines.select("order_line_id", "stock_item_key", SUPPLIER.id, SUPPLIER.key)
