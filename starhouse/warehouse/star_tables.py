"""Star schema tables from any source, as plain DataFrames. Key uniqueness and integrity are not assumed."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starhouse.plans.dimensions import DIMENSIONS
from starhouse.sources.inputs import DEFAULT_CUTOFF
from starhouse.warehouse.store import DATES, STOCK_ITEMS, Warehouse

# Key columns of the versioned dimensions, all dimensions with 1-based surrogate keys, and all four, respectively.
VERSION_KEYS = {dimension.member: dimension.key for dimension in DIMENSIONS}
SURROGATE_KEYS = {**VERSION_KEYS, "stock_item": "stock_item_key"}
KEYS = {**SURROGATE_KEYS, "date": "order_date_key"}


@dataclass(frozen=True)
class StarTables:
    """Sales ``facts`` and ``dimensions``, indexed by the names in ``KEYS``. Key column names match the fact table."""

    facts: DataFrame
    dimensions: Mapping[str, DataFrame]
    cutoff: date

    @staticmethod
    def of(warehouse: Warehouse) -> StarTables:
        dimensions = {
            **{
                dimension.member: warehouse.versions(dimension).read()
                for dimension in DIMENSIONS
            },
            "stock_item": warehouse.table(STOCK_ITEMS),
            "date": warehouse.table(DATES).withColumnRenamed("date_key", KEYS["date"]),
        }
        return StarTables(warehouse.facts.read(), dimensions, warehouse.cutoff())

    @staticmethod
    def from_parquet(
        spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
    ) -> StarTables:
        """Read an external warehouse's export of sales, parties (customers and suppliers), stock items and dates."""
        sales_df, parties_df, items_df, dates_df = (
            spark.read.parquet(f"{data_dir}/stored_{table}.parquet")
            for table in ("sales", "parties", "stock_items", "dates")
        )
        dimensions = {
            name: parties_df.filter(col("dimension_name") == name)
            .drop("dimension_name")
            .withColumnsRenamed(
                {
                    f"party_{suffix}": f"{name}_{suffix}"
                    for suffix in ("key", "id", "name")
                }
            )
            for name in VERSION_KEYS
        }
        dimensions |= {
            "stock_item": items_df,
            "date": dates_df.withColumnRenamed("date_key", KEYS["date"]),
        }
        return StarTables(sales_df, dimensions, cutoff)
