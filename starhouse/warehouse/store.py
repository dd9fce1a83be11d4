"""Warehouse storage layout.

::

    dim_customers/load_date=DAY/      dim_stock_items/      fact_sales/sales_order_path_date=DAY/
    dim_suppliers/load_date=DAY/      dim_date/             load_log/    receipts/

All tables are plain Parquet. There are no cross-table transactions, so loads write dimensions, then facts, then
the log, and every step is idempotent. Concurrent writers are not supported.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, min_by, struct

from starhouse.days import ALL_DAYS
from starhouse.functions.dates import key_to_date
from starhouse.functions.measures import (
    line_measures,
    line_amount,
    to_money,
    zero_if_null,
)
from starhouse.operators.versions import get_latest_per_key
from starhouse.plans.dimensions import CUSTOMER, SUPPLIER, Dimension
from starhouse.plans.facts import FACT_DAY, FACT_SCHEMA
from starhouse.plans.star import SALE_COLUMNS, Star
from starhouse.sources.day_table import DayTable
from starhouse.sources.folders import glob, overwrite_table
from starhouse.sources.load_log import LoadLog

STOCK_ITEMS, DATES = "dim_stock_items", "dim_date"


class Warehouse(Star):
    """The tables stored under ``root``. Implements :class:`Star` for reports by joining facts to dimensions by key."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.facts = DayTable(
            spark, f"{root}/fact_sales", FACT_SCHEMA, FACT_DAY, ["order_id"]
        )
        self.log = LoadLog(spark, f"{root}/load_log")
        self.on_change: Callable[[], object] = lambda: None

    def versions(self, dimension: Dimension) -> DayTable:
        """Return the customer or supplier version table, partitioned by load date."""
        table_path = f"{self.root}/dim_{dimension.member}s"
        return DayTable(
            self.spark,
            table_path,
            dimension.stored_schema,
            "load_date",
            [dimension.key],
            is_ordered=True,
        )

    def table(self, name: str) -> DataFrame:
        """Read an unpartitioned table, such as ``dim_stock_items`` or ``dim_date``."""
        return self.spark.read.parquet(self._folder(name))

    def has_table(self, name: str) -> bool:
        return bool(glob(self.spark, f"{self._folder(name)}/part-*"))

    def receipts(self, delivery_type: str) -> LoadLog:
        """Return the log of source file fingerprints that the loaded days reflect, for one delivery type."""
        return LoadLog(self.spark, f"{self.root}/receipts/{delivery_type}")

    def store(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite an unpartitioned table and read it back."""
        overwrite_table(df, self._folder(name))
        return self.spark.read.schema(df.schema).parquet(self._folder(name))

    def append(self, name: str, df: DataFrame) -> None:
        """Append rows to an unpartitioned table."""
        df.write.parquet(self._folder(name), mode="append")

    def cutoff(self) -> date:
        """The last day of history, as recorded by the initial build."""
        initial_loads = [
            entry for entry in self.log.entries() if entry.first_day == date.min
        ]
        if not initial_loads or not initial_loads[-1].is_loaded:
            raise RuntimeError(f"The initial build of {self.root} has not finished")
        return initial_loads[-1].last_day

    def next_process_date(self) -> date:
        """Return the earliest date that has not been loaded."""
        return (ALL_DAYS - self.log.loaded()).first

    def orders(self, *customer_columns: str) -> DataFrame:
        orders_df = (
            self.facts.read()
            .groupBy("order_id", "order_date_key", CUSTOMER.key)
            .agg(*line_measures())
        )
        if customer_columns:
            orders_df = orders_df.join(
                self.versions(CUSTOMER).read(), CUSTOMER.key, "left"
            )
        return orders_df.withColumn("order_date", key_to_date("order_date_key")).select(
            *SALE_COLUMNS, *customer_columns
        )

    def lines(
        self, item: Sequence[str] = (), supplier: Sequence[str] = ()
    ) -> DataFrame:
        lines_df = self.facts.read()
        if item:
            lines_df = lines_df.join(
                self.table(STOCK_ITEMS).select("stock_item_key", *item),
                "stock_item_key",
                "left",
            )
        if supplier:
            lines_df = lines_df.join(
                self.versions(SUPPLIER).read().select(SUPPLIER.key, *supplier),
                SUPPLIER.key,
                "left",
            )
        derived_columns = {
            "order_date": key_to_date("order_date_key"),
            "line_count": lit(1).cast("bigint"),
            "total_quantity": zero_if_null("quantity").cast("bigint"),
            "revenue": to_money(line_amount()),
        }
        return lines_df.withColumns(derived_columns).select(
            *SALE_COLUMNS, *item, *supplier
        )

    def line_rows(self) -> int:
        return self.facts.read().count()

    def items(self, *attributes: str) -> DataFrame:
        first_record = min_by(struct(*attributes), "stock_item_key").alias("first")
        return (
            self.table(STOCK_ITEMS)
            .groupBy("stock_item_id")
            .agg(first_record)
            .select("stock_item_id", "first.*")
        )

    def active_customers(self, *attributes: str) -> DataFrame:
        active_df = get_latest_per_key(
            self.versions(CUSTOMER).read(),
            [CUSTOMER.id],
            ["valid_from_date", CUSTOMER.key],
        )
        return active_df.select(CUSTOMER.id, *attributes)

    def _folder(self, name: str) -> str:
        if not name.isidentifier():
            raise ValueError(f"{name!r} is not a table name")
        return f"{self.root}/{name}"
