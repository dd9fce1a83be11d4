"""Data quality checks on the raw tables: orphan keys, duplicate records, arrival delays and column statistics."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit, trunc

from starhouse.functions.measures import total
from starhouse.operators.sketches import compute_column_statistics
from starhouse.operators.tables import union_by_name
from starhouse.sources.inputs import Inputs
from starhouse.sources.schemas import CODE_LISTS

# Main join paths of the star schema: maps each foreign key (table, column) to the tables or code list it references.
JOIN_PATHS = {
    ("sales_orders", "customer_id"): ("customer_snapshot", "customer_changes"),
    ("sales_order_lines", "order_id"): ("sales_orders",),
    ("sales_order_lines", "stock_item_id"): ("stock_items",),
    ("stock_items", "supplier_id"): ("supplier_snapshot", "supplier_changes"),
    ("stock_items", "color_id"): ("colors",),
    ("customer_snapshot", "buying_group_id"): ("buying_groups",),
    ("customer_snapshot", "delivery_city_id"): ("cities",),
    ("customer_changes", "delivery_city_id"): ("cities",),
    ("cities", "state_province_id"): ("state_provinces",),
    ("state_provinces", "country_id"): ("countries",),
}

# The column holding each table's event date, as opposed to its arrival date (file_date).
EVENT_DATE_COLUMNS = {
    "sales_orders": "order_date",
    "customer_changes": "valid_from",
    "supplier_changes": "valid_from",
}


def count_orphan_keys(
    inputs: Inputs, join_paths: Mapping[tuple[str, str], Sequence[str]] = JOIN_PATHS
) -> DataFrame:
    """For each join path, count rows with a null or orphan foreign key, and the distinct orphan values.

    Foreign keys and referenced ids are unioned and aggregated instead of joined, so skewed keys are partially
    aggregated before the shuffle.
    """

    def get_referenced_ids(target: str) -> DataFrame:
        if target in CODE_LISTS:
            return (
                inputs["code_lists"]
                .filter(col("list_name") == target)
                .selectExpr("code_id AS id", "true AS known")
            )
        return inputs[target].selectExpr(
            f"{inputs[target].columns[0]} AS id", "true AS known"
        )

    per_id_aggs = [
        total("uses").alias("uses"),
        expr("id IS NOT NULL AND max(known) IS NULL").alias("dangles"),
    ]
    summary_aggs = [
        total("uses").alias("row_count"),
        total(expr("IF(id IS NULL, uses, 0)")).alias("null_count"),
        total(expr("IF(dangles, uses, 0)")).alias("dangling_count"),
        count_if("dangles").alias("dangling_values"),
    ]
    return union_by_name(
        union_by_name(
            [
                inputs[table].selectExpr(f"{column} AS id", "1 AS uses"),
                *map(get_referenced_ids, targets),
            ]
        )
        .groupBy("id")
        .agg(*per_id_aggs)
        .agg(
            lit(table).alias("table_name"),
            lit(column).alias("column_name"),
            *summary_aggs,
        )
        for (table, column), targets in join_paths.items()
    )


def find_duplicate_records(inputs: Inputs, tables: Sequence[str]) -> DataFrame:
    """Find records delivered more than once, keyed by the table's id column and, if present, ``valid_from``."""

    def find_table_duplicates(table: str) -> DataFrame:
        df = inputs[table]
        valid_from = (
            col("valid_from")
            if "valid_from" in df.columns
            else lit(None).cast("timestamp_ntz")
        )
        return (
            df.groupBy(
                col(df.columns[0]).alias("record_id"), valid_from.alias("valid_from")
            )
            .agg(
                count("*").alias("row_count"),
                F.min("file_date").alias("first_file_date"),
                F.max("file_date").alias("last_file_date"),
            )
            .filter("row_count > 1")
            .select(lit(table).alias("table_name"), "*")
        )

    return union_by_name(map(find_table_duplicates, tables))


def summarize_arrival_delays(inputs: Inputs) -> DataFrame:
    """Count late and early rows and compute the exact 99th percentile delay, per table and arrival month.

    Delays are whole days, so the percentile comes from a histogram whose size does not grow with the row count.
    """
    delays = union_by_name(
        inputs[table]
        .filter(f"{date_column} IS NOT NULL")
        .selectExpr(
            f"'{table}' AS table_name",
            "file_date",
            f"datediff(file_date, date({date_column})) AS delay",
        )
        for table, date_column in EVENT_DATE_COLUMNS.items()
    )
    group_columns = ["table_name", "file_month"]
    month_window = Window.partitionBy(*group_columns)
    covers_p99 = (
        F.sum("rows").over(month_window.orderBy("delay")) * 100
        >= F.sum("rows").over(month_window) * 99
    )
    return (
        delays.withColumn("file_month", trunc("file_date", "month"))
        .groupBy(*group_columns, "delay")
        .agg(count("*").alias("rows"))
        .withColumn("covers_p99", covers_p99)
        .groupBy(*group_columns)
        .agg(
            total("rows").alias("row_count"),
            total(expr("IF(delay > 0, rows, 0)")).alias("late_rows"),
            total(expr("IF(delay < 0, rows, 0)")).alias("early_rows"),
            expr("min(delay) FILTER (WHERE covers_p99)").alias("delay_p99"),
            F.max("delay").alias("max_delay"),
        )
    )


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute exact row and null counts and an approximate distinct count per column, scanning each table once."""
    return union_by_name(
        compute_column_statistics(df).select(lit(name).alias("table_name"), "*")
        for name, df in tables.items()
    )
