"""Sales measures and the point-in-time lookup of each sale's customer and supplier versions.

A *sale* is an order line row joined to an order row on ``order_id`` and ``file_date``. Duplicate rows on either
side multiply the number of sales, and a line with a different file date than its order is not a sale.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, lit

from starhouse.days import ONE_DAY
from starhouse.functions.dates import OPEN_END_DATE
from starhouse.functions.measures import line_measures, line_amount, to_money
from starhouse.operators.joins import as_of_join
from starhouse.sources.inputs import Inputs

ORDER_JOIN_KEYS = ["order_id", "file_date"]


def deduplicate_orders_with_counts(orders: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate orders, keeping the row count in ``copies`` so totals can be scaled without join fan-out."""
    return orders.groupBy(*ORDER_JOIN_KEYS, "order_date", *columns).agg(
        count("*").alias("copies")
    )


def compute_order_totals(inputs: Inputs, *order_columns: str) -> DataFrame:
    """Return one row per order with sales: its id, dates, ``order_columns``, line count, quantity and revenue.

    Both sides are pre-aggregated, so the join is one-to-one.
    """
    line_totals = (
        inputs["sales_order_lines"].groupBy(*ORDER_JOIN_KEYS).agg(*line_measures())
    )
    return _scale_by_copies(
        line_totals.join(
            deduplicate_orders_with_counts(inputs["sales_orders"], *order_columns),
            ORDER_JOIN_KEYS,
        )
    )


def get_sales_lines(
    inputs: Inputs, line_columns: Sequence[str] = (), order_columns: Sequence[str] = ()
) -> DataFrame:
    """Return each order line row that is a sale, with its item, order date, line count, quantity and revenue.

    ``line_count`` is the number of sales that the row represents.
    """
    lines = inputs["sales_order_lines"].select(
        *ORDER_JOIN_KEYS,
        "stock_item_id",
        *line_columns,
        lit(1).alias("line_count"),
        col("quantity").alias("total_quantity"),
        line_amount().alias("revenue"),
    )
    return _scale_by_copies(
        lines.join(
            deduplicate_orders_with_counts(inputs["sales_orders"], *order_columns),
            ORDER_JOIN_KEYS,
        )
    )


def _scale_by_copies(sales: DataFrame) -> DataFrame:
    return sales.withColumns(
        {
            "line_count": expr("line_count * copies"),
            "total_quantity": expr("coalesce(total_quantity * copies, 0)"),
            "revenue": to_money(expr("revenue * copies")),
        }
    ).drop("copies")


def with_dimension_version(
    sales: DataFrame,
    versions: DataFrame,
    id_column: str,
    tie_break: Sequence[str],
    columns: Mapping[str, str],
    cutoff: date,
) -> DataFrame:
    """Add ``columns`` from the dimension version that applies to each sale, or nulls if none matches.

    A sale with a ``file_date`` on or before the cutoff matches its member's snapshot row, regardless of validity
    dates. A later sale matches the latest version loaded by its ``file_date`` and effective by its
    ``order_date``. Late-arriving changes never alter the match.
    """
    # Look up historical sales as valid on the open end date and known at the cutoff, when only snapshots are visible.
    bitemporal_versions = versions.withColumn(
        "_known_from",
        expr(
            f"IF(from_snapshot, DATE '{cutoff}', greatest(load_date, DATE '{cutoff + ONE_DAY}'))"
        ),
    )
    sales_with_dates = sales.selectExpr(
        "*",
        f"IF(file_date <= DATE '{cutoff}', DATE '{OPEN_END_DATE}', order_date) AS _valid_on",
        f"greatest(file_date, DATE '{cutoff}') AS _known_on",
    )
    as_of_columns = {"_valid_on": "valid_from_date", "_known_on": "_known_from"}
    return as_of_join(
        sales_with_dates,
        bitemporal_versions,
        id_column,
        as_of_columns,
        tie_break,
        columns,
    ).drop(*as_of_columns)
