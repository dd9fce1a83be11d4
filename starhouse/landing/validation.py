"""Validate delivered files against their declared schemas."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_distinct, split

from starhouse.days import ALL_DAYS, Days
from starhouse.operators.tables import union_by_name
from starhouse.sources import delimited
from starhouse.sources.day_table import DayTable
from starhouse.sources.file_tree import AREAS, CHANGES, ORDER_LINES, ORDERS, FileTree
from starhouse.sources.schemas import DATE, ENTITIES, FEEDS, columns

_DAILY_ENTITIES = {
    ORDERS: [ORDERS.name],
    ORDER_LINES: [ORDER_LINES.name],
    CHANGES: list(FEEDS),
}


def quarantine_table(spark: SparkSession, root: str) -> DayTable:
    """Return the table of invalid records, partitioned by the date of their source directory."""
    return DayTable(
        spark,
        root,
        columns(*delimited.REJECTS_SCHEMA, file_date=DATE),
        "file_date",
        ("file_path", "line_number"),
    )


def quarantine_invalid_records(
    delivery: FileTree, quarantine: DayTable, days: Days | date = ALL_DAYS
) -> None:
    """Quarantine invalid order, order line and change records for ``days`` with their file, line number and reason."""
    validated_dfs = (
        delimited.with_validation_errors(
            delivery.records(area, days, entities),
            {name: ENTITIES[name] for name in entities},
        )
        for area, entities in _DAILY_ENTITIES.items()
    )
    quarantine.replace(
        union_by_name(delimited.rejects(df, "file_date") for df in validated_dfs), days
    )


def detect_header_drift(delivery: FileTree) -> DataFrame:
    """Compare headers with the declared schemas and return one row per file and missing, extra or moved column.

    A column has moved if its position among the columns common to both lists differs, so a missing or extra column
    does not cause all subsequent columns to be reported as moved.
    """
    headers_df = union_by_name(delivery.headers(area, ENTITIES) for area in AREAS)
    drift_exprs = {
        "missing": "array_except(declared, found)",
        "extra": "array_except(found, declared)",
        "moved": "filter(in_found_order, (name, rank) -> name != in_declared_order[rank])",
    }
    labelled_exprs = (
        f"transform({expr}, name -> struct(name, '{label}' AS finding))"
        for label, expr in drift_exprs.items()
    )
    return (
        headers_df.select(
            "file_path",
            "entity",
            array_distinct(split("header", r"\|")).alias("found"),
            delimited.declared_column_names(ENTITIES).alias("declared"),
        )
        .filter("found != declared")
        .selectExpr(
            "*",
            "filter(found, name -> array_contains(declared, name)) AS in_found_order",
            "filter(declared, name -> array_contains(found, name)) AS in_declared_order",
        )
        .selectExpr(
            "file_path",
            "entity",
            f"inline(concat({', '.join(labelled_exprs)})) AS (column_name, finding)",
        )
        .select("file_path", "column_name", "entity", "finding")
    )
