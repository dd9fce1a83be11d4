"""Preparation and landing jobs that read a directory of input tables and write to a new scratch directory.

Jobs that write files read them back and return the result.
"""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from starhouse.days import Days
from starhouse.landing import validation
from starhouse.landing.export import (
    export_changes,
    export_snapshot,
    read_exported_changes,
)
from starhouse.operators.sampling import sample_by_count, sample_by_fraction
from starhouse.operators.tables import (
    count_after_cutoff,
    get_changed_days,
    union_by_name,
)
from starhouse.session import run_concurrently, new_scratch_path
from starhouse.sources.delimited import (
    LiteralDialect,
    get_field,
    explode_fields,
    cast_valid_rows,
)
from starhouse.sources.file_tree import (
    AREAS,
    CHANGES,
    DAILY_AREAS,
    DIMS,
    ORDER_LINES,
    ORDERS,
    Area,
    FolderTree,
    PackedTree,
)
from starhouse.sources.inputs import DEFAULT_CUTOFF, Inputs
from starhouse.sources.schemas import ENTITIES, FEEDS

_HISTORY = Days.through(DEFAULT_CUTOFF)
_DAILY = Days.after(DEFAULT_CUTOFF)


def rows_after_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each dimension table that take effect after the cutoff, to find tables that need splitting."""
    inputs = Inputs.from_parquet(spark, data_dir)
    tables = ["customer_snapshot", "supplier_snapshot", *FEEDS.values()]
    return count_after_cutoff(
        {name: inputs[name] for name in tables}, "valid_from", inputs.cutoff
    )


def change_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dates after the cutoff on which any customer, supplier or location changed, in ascending order."""
    inputs = Inputs.from_parquet(spark, data_dir)
    return get_changed_days(
        (inputs[name] for name in FEEDS.values()), "valid_from", inputs.cutoff
    )


def combine_change_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the supplier snapshot and its changes by column name, without deduplicating."""
    inputs = Inputs.from_parquet(spark, data_dir)
    return union_by_name([inputs["supplier_snapshot"], inputs["supplier_changes"]])


def sample_rows_by_count(
    spark: SparkSession, data_dir: str, count: int = 200, seed: int = 42
) -> DataFrame:
    """Return a reproducible random sample of exactly ``count`` customers with their credit terms."""
    credit_cols = [
        "customer_id",
        "customer_name",
        "credit_limit",
        "standard_discount_percentage",
        "valid_from",
    ]
    customers_df = Inputs.from_parquet(spark, data_dir)["customer_snapshot"].select(
        *credit_cols
    )
    return sample_by_count(customers_df, ["customer_id"], count, seed)


def sample_rows_by_fraction(
    spark: SparkSession, data_dir: str, fraction: float = 0.5, seed: int = 42
) -> DataFrame:
    """Return a reproducible random ``fraction`` of the suppliers with their payment details."""
    payment_cols = [
        "supplier_id",
        "supplier_name",
        "bank_account_name",
        "phone_number",
        "payment_days",
    ]
    suppliers_df = Inputs.from_parquet(spark, data_dir)["supplier_snapshot"].select(
        *payment_cols
    )
    return sample_by_fraction(suppliers_df, ["supplier_id"], fraction, seed)


def csv_scan_literal_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the fields of all full exports, treating quotes as literal data and resolving backslash escapes."""
    records_df = PackedTree.from_parquet(spark, data_dir).records(
        DIMS, dialect=LiteralDialect("|", escapes=True)
    )
    return explode_fields(records_df, "entity")


def change_feed_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export post-cutoff changes by effective date and entity, and return each row's ID, name and ``valid_from``."""
    inputs = Inputs.from_parquet(spark, data_dir)
    output_path = new_scratch_path(spark, "feed")
    export_changes(
        spark,
        {entity: inputs[table] for entity, table in FEEDS.items()},
        output_path,
        inputs.cutoff,
    )

    def read_entity_changes(entity: str) -> DataFrame:
        id_col, name_col = ENTITIES[entity].names[:2]
        return read_exported_changes(spark, output_path, entity).selectExpr(
            "entity",
            "change_date",
            f"{id_col} AS member_id",
            f"{name_col} AS member_name",
            "valid_from",
        )

    return union_by_name(map(read_entity_changes, FEEDS))


def extract_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid order, order line and change records with their file, line number and rejection reason."""
    quarantine = validation.quarantine_table(
        spark, new_scratch_path(spark, "quarantine")
    )
    validation.quarantine_invalid_records(
        PackedTree.from_parquet(spark, data_dir), quarantine
    )
    return quarantine.read().drop("file_date")


def extract_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report delivered files whose headers have missing, extra or reordered columns."""
    return validation.detect_header_drift(PackedTree.from_parquet(spark, data_dir))
