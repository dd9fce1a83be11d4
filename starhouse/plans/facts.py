"""The sales fact table: one row per sale, with surrogate keys in place of business keys."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from starhouse.days import Days
from starhouse.functions.dates import date_key
from starhouse.operators.joins import lookup_join, prepare_for_skew_join
from starhouse.operators.tables import union_by_name
from starhouse.operators.versions import get_latest_per_key
from starhouse.plans.dimensions import CUSTOMER, SUPPLIER, Dimension
from starhouse.plans.sales import ORDER_JOIN_KEYS, with_dimension_version
from starhouse.sources.inputs import Inputs
from starhouse.sources.schemas import DATE, DECIMAL, ID, INT, columns

FACT_DAY = "sales_order_path_date"

FACT_SCHEMA = columns(
    order_date_key=INT,
    customer_key=ID,
    stock_item_key=ID,
    supplier_key=ID,
    order_line_id=ID,
    order_id=ID,
    quantity=INT,
    unit_price=DECIMAL(6, 2),
    sales_order_path_date=DATE,
)

_ORDER_COLUMNS = [*ORDER_JOIN_KEYS, "order_date", "customer_id"]
_LINE_COLUMNS = [
    *ORDER_JOIN_KEYS,
    "order_line_id",
    "stock_item_id",
    "quantity",
    "unit_price",
]


@dataclass(frozen=True)
class KeyLookup:
    """Looks up dimension surrogate keys for sales. Unmatched sales are kept with a null key.

    ``items`` is the bridge table from an order line to its supplier: (stock_item_id, stock_item_key, supplier_id).
    """

    customers: DataFrame
    suppliers: DataFrame
    items: DataFrame
    cutoff: date

    def with_customer_key(self, df: DataFrame) -> DataFrame:
        return self._with_key(df, self.customers, CUSTOMER)

    def with_supplier_key(self, df: DataFrame) -> DataFrame:
        return self._with_key(df, self.suppliers, SUPPLIER)

    def with_item_and_supplier_keys(self, df: DataFrame) -> DataFrame:
        return self.with_supplier_key(df.join(self.items, "stock_item_id", "left"))

    def _with_key(
        self, df: DataFrame, versions: DataFrame, dimension: Dimension
    ) -> DataFrame:
        key_column = dimension.key
        return with_dimension_version(
            df,
            versions,
            dimension.id,
            [key_column],
            {key_column: key_column},
            self.cutoff,
        )


class SnapshotKeyLookup(KeyLookup):
    """Key lookup for historical sales only. They need no date condition, so an equi-join returns the same keys."""

    def _with_key(
        self, df: DataFrame, versions: DataFrame, dimension: Dimension
    ) -> DataFrame:
        id_column = dimension.id
        key_column = dimension.key
        snapshot = get_latest_per_key(
            versions.filter("from_snapshot"),
            [id_column],
            ["valid_from_date", key_column],
        )
        return lookup_join(
            df,
            prepare_for_skew_join(snapshot),
            {id_column: id_column},
            {key_column: key_column},
        )


def build_item_bridge(item_dimension: DataFrame, stock_items: DataFrame) -> DataFrame:
    """Map each item to its lowest surrogate key and supplier id. Items missing from the dimension are excluded."""
    dfs = [
        item_dimension.select("stock_item_id", "stock_item_key"),
        stock_items.select("stock_item_id", SUPPLIER.id),
    ]
    min_exprs = (F.min(name).alias(name) for name in ("stock_item_key", SUPPLIER.id))
    return prepare_for_skew_join(
        union_by_name(dfs)
        .groupBy("stock_item_id")
        .agg(*min_exprs)
        .dropna(subset="stock_item_key")
    )


def join_on_order_and_day(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Join order lines to orders on order id and file date."""
    return lines.select(*_LINE_COLUMNS).join(orders, ORDER_JOIN_KEYS)


def join_on_order_id(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Join order lines to orders on order id only, renaming the line's ``file_date`` to ``line_file_date``."""
    return (
        lines.select(*_LINE_COLUMNS)
        .withColumnRenamed("file_date", "line_file_date")
        .join(orders, "order_id")
    )


def build_daily_facts(inputs: Inputs, key_lookup: KeyLookup, days: Days) -> DataFrame:
    """Build facts for sales with a file date in ``days``. The customer is looked up per order, not per line."""
    orders = key_lookup.with_customer_key(
        inputs.filed("sales_orders", days).select(*_ORDER_COLUMNS)
    )
    sales = join_on_order_and_day(inputs.filed("sales_order_lines", days), orders)
    return _to_fact_rows(key_lookup.with_item_and_supplier_keys(sales))


def build_history_facts(inputs: Inputs, key_lookup: KeyLookup) -> DataFrame:
    """Build all historical facts in one batch, joining lines to orders on order id regardless of file date."""
    history_days = Days.through(inputs.cutoff)
    orders = key_lookup.with_customer_key(
        inputs.filed("sales_orders", history_days).select(*_ORDER_COLUMNS)
    )
    sales = join_on_order_id(inputs.filed("sales_order_lines", history_days), orders)
    return _to_fact_rows(key_lookup.with_item_and_supplier_keys(sales)).drop(FACT_DAY)


def build_cross_day_facts(
    inputs: Inputs, key_lookup: KeyLookup, days: Days
) -> DataFrame:
    """Build facts for lines and orders with different file dates within ``days``, using the order's file date."""
    orders = inputs.filed("sales_orders", days).select(*_ORDER_COLUMNS)
    cross_day_lines = join_on_order_id(
        inputs.filed("sales_order_lines", days), orders
    ).filter("line_file_date != file_date")
    return _to_fact_rows(
        key_lookup.with_item_and_supplier_keys(
            key_lookup.with_customer_key(cross_day_lines)
        ),
        "line_file_date",
    )


def _to_fact_rows(sales: DataFrame, *extra_columns: str) -> DataFrame:
    facts = sales.withColumns(
        {"order_date_key": date_key("order_date"), FACT_DAY: col("file_date")}
    )
    return facts.select(*FACT_SCHEMA.names, *extra_columns)
