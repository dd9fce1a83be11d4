"""A current-state table with one row per supplier, maintained by merging daily changes."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit

from starhouse.days import Days
from starhouse.operators.tables import union_by_name
from starhouse.operators.versions import get_latest_per_key
from starhouse.sources.batch_tables import UpsertTable
from starhouse.sources.inputs import Inputs
from starhouse.sources.schemas import DATE, ID, SUPPLIERS, columns

_SCHEMA = columns(
    *SUPPLIERS, inserted_on=DATE, updated_on=DATE, replaced_count=ID, stale_count=ID
)


def current_suppliers_table(spark: SparkSession, root: str) -> UpsertTable:
    """Return the current suppliers table. Batch 0 is the snapshot; a later batch's ID is its last date's ordinal."""
    return UpsertTable(spark, root, _SCHEMA, ["supplier_id"])


def merge_supplier_changes(
    inputs: Inputs, table: UpsertTable, days: Days | date
) -> None:
    """Merge the changes for a file date or date range, initializing a new table from the snapshot.

    Each supplier's latest record per day replaces the stored record unless it is older, in which case it is counted
    as stale. Dates already merged are ignored. Skipping a date with unmerged changes raises ``ValueError``.
    """
    if table.last_batch() < 0:
        cutoff = f"DATE '{inputs.cutoff}'"
        audit_cols = [
            f"{cutoff} AS inserted_on",
            f"{cutoff} AS updated_on",
            "0 AS replaced_count",
            "0 AS stale_count",
        ]
        table.merge(
            0,
            inputs["supplier_snapshot"].selectExpr("*", *audit_cols),
            lambda _, snapshot: snapshot,
        )

    days = Days.of(days)
    last_merged_ordinal = table.last_batch()
    pending_days = Days.between(date.fromordinal(last_merged_ordinal + 1), days.last)
    changes = inputs["supplier_changes"].filter(pending_days.holds("file_date"))
    change_days = Days.found_in(changes, "file_date")
    if skipped_days := change_days - days:
        raise ValueError(f"The changes of {skipped_days.first} must be merged first")
    if change_days:
        candidates = get_latest_per_key(
            changes, ["supplier_id", "file_date"], ["valid_from"]
        )
        table.merge(change_days.last.toordinal(), candidates, _apply_daily_changes)


def _apply_daily_changes(stored: DataFrame, candidates: DataFrame) -> DataFrame:
    """Apply all days in one pass. Stale rows never overwrite, so the stored ``valid_from`` is a running maximum."""
    supplier_window = Window.partitionBy("supplier_id")
    preceding_window = supplier_window.orderBy("file_date").rowsBetween(
        Window.unboundedPreceding, -1
    )
    rows = union_by_name([stored, candidates]).withColumn(
        "_stored_from", F.max("valid_from").over(preceding_window)
    )
    replaced_flag = expr("int(valid_from >= _stored_from)")
    stale_flag = expr("int(valid_from < _stored_from)")
    with_audit_cols = rows.withColumns(
        {
            "inserted_on": coalesce(
                F.min("inserted_on").over(supplier_window),
                F.min("file_date").over(supplier_window),
            ),
            "updated_on": coalesce("file_date", "updated_on"),
            "replaced_count": F.sum(
                coalesce("replaced_count", replaced_flag, lit(0))
            ).over(supplier_window),
            "stale_count": F.sum(coalesce("stale_count", stale_flag, lit(0))).over(
                supplier_window
            ),
        }
    )
    return get_latest_per_key(
        with_audit_cols, ["supplier_id"], ["valid_from", "file_date"]
    )
