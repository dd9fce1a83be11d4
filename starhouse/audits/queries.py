"""Entry points that run the audits on a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starhouse.audits.inputs import (
    profile_columns,
    count_orphan_keys,
    summarize_arrival_delays,
    find_duplicate_records,
)
from starhouse.audits.loads import missing_keys, reconcile_lines
from starhouse.audits.stored import count_rule_violations, find_key_gaps
from starhouse.sources.inputs import Inputs
from starhouse.warehouse.queries import new_loader
from starhouse.warehouse.salvage import summarize_key_faults, repair_star_schema
from starhouse.warehouse.star_tables import StarTables


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the source order lines per day that were loaded as facts or dropped, by drop reason."""
    return reconcile_lines(Inputs.from_parquet(spark, data_dir))


def fact_null_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sales with a null customer or supplier key and the affected revenue, by load date and reason."""
    return missing_keys(Inputs.from_parquet(spark, data_dir))


def referential_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null and orphan foreign keys along the ten main join paths."""
    return count_orphan_keys(Inputs.from_parquet(spark, data_dir))


def repeated_rows_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate orders, lines and change records, which inflate facts or dimension versions."""
    tables = [
        "sales_orders",
        "sales_order_lines",
        "customer_changes",
        "supplier_changes",
    ]
    return find_duplicate_records(Inputs.from_parquet(spark, data_dir), tables)


def feed_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize arrival delays of orders and change records, per table and month."""
    return summarize_arrival_delays(Inputs.from_parquet(spark, data_dir))


def stored_star_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the warehouse, then count violations of each integrity rule in the stored star schema."""
    loader = new_loader(spark, data_dir)
    loader.backfill()
    return count_rule_violations(StarTables.of(loader.warehouse))


def damaged_star_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count integrity rule violations in the ``stored_`` tables, which were produced by another warehouse."""
    return count_rule_violations(StarTables.from_parquet(spark, data_dir))


def damaged_star_key_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing surrogate key ranges in the ``stored_`` dimensions and count the sales that reference each."""
    return find_key_gaps(StarTables.from_parquet(spark, data_dir))


def salvaged_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all ``stored_`` sales rekeyed to the repaired dimensions, with the faults found in their original keys."""
    return repair_star_schema(StarTables.from_parquet(spark, data_dir)).facts


def salvage_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report affected sales, revenue and repairable sales for each type of key fault in the ``stored_`` tables."""
    return summarize_key_faults(
        repair_star_schema(StarTables.from_parquet(spark, data_dir))
    )


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute row, null and approximate distinct counts for each column of the three largest tables."""
    inputs = Inputs.from_parquet(spark, data_dir)
    return profile_columns(
        {
            name: inputs[name]
            for name in ["sales_orders", "sales_order_lines", "customer_changes"]
        }
    )
