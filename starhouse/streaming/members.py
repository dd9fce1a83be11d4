"""Maintain customer and supplier tables from change feeds that may arrive out of order."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from starhouse.functions.dates import day_of
from starhouse.operators.tables import union_by_name
from starhouse.operators.versions import with_period_validity, get_latest_per_key
from starhouse.plans.attributes import RECENCY_ORDER
from starhouse.plans.dimensions import SUPPLIER, VERSION_ORDER
from starhouse.sources.batch_tables import UpsertTable
from starhouse.sources.schemas import DATE, INPUT_TABLES, TEXT, columns
from starhouse.streaming.runner import RunConfig


def latest_customers_table(spark: SparkSession, root: str) -> UpsertTable:
    return UpsertTable(spark, root, INPUT_TABLES["customer_changes"], ["customer_id"])


def upsert_latest_customers(
    snapshot: DataFrame, changes: DataFrame, table: UpsertTable, run_config: RunConfig
) -> StreamingQuery:
    """Upsert the latest record for each customer. Late-arriving older records do not overwrite it."""

    def merge_latest(existing: DataFrame, incoming: DataFrame) -> DataFrame:
        return get_latest_per_key(
            union_by_name([existing, incoming]), table.key, RECENCY_ORDER
        )

    return _start_merge_stream(snapshot, changes, table, merge_latest, run_config)


def supplier_history_table(spark: SparkSession, root: str) -> UpsertTable:
    schema = columns(
        *INPUT_TABLES["supplier_changes"],
        valid_from_date=DATE,
        valid_to_date=DATE,
        is_active_member=TEXT,
    )
    return UpsertTable(spark, root, schema, [SUPPLIER.id])


def maintain_supplier_history(
    snapshot: DataFrame, changes: DataFrame, table: UpsertTable, run_config: RunConfig
) -> StreamingQuery:
    """Maintain one SCD Type 2 version per supplier and start date. A backdated change splits the period it falls in."""

    def rebuild_history(existing: DataFrame, incoming: DataFrame) -> DataFrame:
        rows = union_by_name(
            [existing.drop("valid_to_date", "is_active_member"), incoming]
        )
        daily_versions = get_latest_per_key(
            rows.withColumn("valid_from_date", day_of("valid_from")),
            [SUPPLIER.id, "valid_from_date"],
            VERSION_ORDER,
        )
        return with_period_validity(
            daily_versions, SUPPLIER.id, SUPPLIER.inactive_label
        )

    return _start_merge_stream(snapshot, changes, table, rebuild_history, run_config)


def _start_merge_stream(
    snapshot: DataFrame,
    changes: DataFrame,
    table: UpsertTable,
    merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    run_config: RunConfig,
) -> StreamingQuery:
    """Load the snapshot as batch 0 if it is not already loaded, then merge each micro-batch."""
    table.merge(0, snapshot, merge_fn)
    return run_config.start(
        changes, lambda batch, batch_id: table.merge(batch_id + 1, batch, merge_fn)
    )
