"""Sales aggregations by star schema dimension. Each report runs on a stored warehouse or on the raw inputs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    count,
    explode,
    expr,
    lit,
    year,
)

from starhouse.functions.measures import sum_money, rollup_measures, total
from starhouse.operators.tables import union_by_name
from starhouse.plans.star import Star
from starhouse.session import materialize

PRODUCT_ATTRIBUTES = ("brand", "color_name", "package_type_name")

# Target rows per task when merging order bitmaps. Almost every row can be its own group, so this bounds task memory.
_ROWS_PER_TASK = 500_000


def sales_measures(order_count: Column) -> list[Column]:
    """Return the four sales measures, using the ``order_count`` expression to count orders."""
    line_count, *amounts = rollup_measures()
    return [line_count, order_count.alias("order_count"), *amounts]


def aggregate_by_customer(star: Star, *attributes: str) -> DataFrame:
    """Aggregate sales by customer attributes, using the customer version recorded for each sale.

    Each order has a single customer version, so counting orders needs no distinct aggregate.
    """
    return (
        star.orders(*attributes).groupBy(*attributes).agg(*sales_measures(count("*")))
    )


def aggregate_by_year_and_customer(star: Star, *attributes: str) -> DataFrame:
    """Aggregate sales as in :func:`aggregate_by_customer`, also grouping by order year."""
    order_year = year("order_date").alias("order_year")
    return (
        star.orders(*attributes)
        .groupBy(order_year, *attributes)
        .agg(*sales_measures(count("*")))
    )


def aggregate_lines(lines: DataFrame, *keys: str, rows: int | None = None) -> DataFrame:
    """Aggregate sales lines into the four sales measures by ``keys``. An order may span multiple groups.

    Distinct orders are counted exactly using bitmaps, with each 64-bit word covering 64 consecutive order IDs.
    Nearby IDs share a word, so a large group needs up to 64 times fewer rows than with a distinct count.
    ``rows`` is the approximate row count of ``lines`` and sets the partition count. If omitted, ``lines`` is counted.
    """
    bitmaps = _build_order_bitmaps(
        lines, lines.count() if rows is None else rows, *keys
    )
    return bitmaps.groupBy(*keys).agg(*sales_measures(total(bit_count("orders"))))


def _build_order_bitmaps(lines: DataFrame, rows: int, *keys: str) -> DataFrame:
    """Aggregate order bitmaps and additive measures by ``keys`` and word index.

    Repartition first to avoid map-side aggregation, which would hold a group for almost every joined row.
    """
    bitmap_cols = {
        "word": expr("shiftright(order_id, 6)"),
        "orders": expr("shiftleft(1L, int(order_id & 63))"),
    }
    bitmaps = _repartition_bitmaps(lines.withColumns(bitmap_cols), rows, *keys)
    return bitmaps.groupBy(*keys, "word").agg(
        bit_or("orders").alias("orders"), *rollup_measures()
    )


def _repartition_bitmaps(bitmaps: DataFrame, rows: int, *keys: str) -> DataFrame:
    """Repartition by ``keys`` and word index, sized for ``rows``. The explicit count prevents AQE coalescing."""
    num_partitions = max(
        -(-rows // _ROWS_PER_TASK), bitmaps.sparkSession.sparkContext.defaultParallelism
    )
    return bitmaps.repartition(num_partitions, *keys, "word")


def aggregate_by_item(star: Star, *attributes: str) -> DataFrame:
    """Aggregate sales by stock item attributes. If the item ID is included, the rest are joined after aggregation."""
    id_col = "stock_item_id"
    if id_col not in attributes or len(attributes) == 1:
        return aggregate_lines(
            star.lines(item=attributes), *attributes, rows=star.line_rows()
        )
    totals = aggregate_by_item(star, id_col)
    item_dim = star.items(*(name for name in attributes if name != id_col))
    return totals.join(item_dim, id_col, "left").select(
        *attributes, *totals.columns[1:]
    )


def build_item_cube(star: Star, *attributes: str) -> DataFrame:
    """Build a sales cube with one grouping set for every subset of the item attributes.

    ``subtotal_mask`` has a bit set for each rolled-up attribute; the last attribute is the least significant bit.
    Only the order counts need the bitmaps replicated across grouping sets. All copies of a bitmap word are created
    and merged within one task, while the additive measures roll up from the finest-grain totals.
    """
    masks = explode(lit(list(range(1 << len(attributes)))))
    attribute_bits = enumerate(reversed(attributes))
    masked_cols = {
        name: expr(f"IF(getbit(subtotal_mask, {bit}) = 0, {name}, NULL)")
        for bit, name in attribute_bits
    }
    group_cols = ["subtotal_mask", *attributes]

    def expand_grouping_sets(rows: DataFrame) -> DataFrame:
        return rows.withColumn("subtotal_mask", masks).withColumns(masked_cols)

    base_bitmaps = materialize(
        _build_order_bitmaps(star.lines(item=attributes), star.line_rows(), *attributes)
    )
    bitmaps = expand_grouping_sets(
        _repartition_bitmaps(base_bitmaps, base_bitmaps.count() << len(attributes))
    )
    bitmaps = bitmaps.groupBy(*group_cols, "word").agg(bit_or("orders").alias("orders"))
    order_counts = bitmaps.groupBy(*group_cols).agg(
        F.sum(bit_count("orders")).alias("order_count")
    )
    sums = expand_grouping_sets(
        base_bitmaps.groupBy(*attributes).agg(*rollup_measures())
    )
    return (
        union_by_name([sums, order_counts])
        .groupBy(*group_cols)
        .agg(*sales_measures(total("order_count")))
    )


def aggregate_by_supplier(star: Star, *attributes: str) -> DataFrame:
    """Aggregate sales by supplier attributes, using the supplier version recorded for each sale."""
    return aggregate_lines(
        star.lines(supplier=attributes), *attributes, rows=star.line_rows()
    )


def aggregate_by_period(
    star: Star, grains: Sequence[str] = ("day", "month", "quarter", "year")
) -> DataFrame:
    """Aggregate sales by calendar period of the order date, with a grand total that includes undated sales."""
    daily_totals = star.orders().groupBy("order_date").agg(*sales_measures(count("*")))
    start_exprs = {
        grain: "order_date" if grain == "day" else f"trunc(order_date, '{grain}')"
        for grain in grains
    }
    stack_args = ", ".join(
        f"'{grain}', {start_expr}" for grain, start_expr in start_exprs.items()
    )
    periods = daily_totals.selectExpr(
        "*",
        f"stack({len(grains) + 1}, {stack_args}, 'total', NULL) AS (period_kind, period_start)",
    )
    default_total_row = periods.limit(0).agg(lit("total").alias("period_kind"))
    return (
        periods.filter("period_start IS NOT NULL OR period_kind = 'total'")
        .unionByName(default_total_row, allowMissingColumns=True)
        .groupBy("period_kind", "period_start")
        .agg(*sales_measures(total("order_count")))
    )


def category_moves(star: Star) -> DataFrame:
    """Aggregate sales by the customer's category at the time of sale (as-was) and its current category (as-is)."""
    category_col = "customer_category_name"
    grouped_orders = star.orders("customer_id", category_col).groupBy(
        "customer_id", col(category_col).alias("category_then")
    )
    current_categories = star.active_customers(category_col).withColumnRenamed(
        category_col, "category_now"
    )
    return (
        grouped_orders.agg(*rollup_measures())
        .join(current_categories, "customer_id", "left")
        .groupBy("category_then", "category_now")
        .agg(
            total("line_count").alias("line_count"),
            sum_money("revenue").alias("revenue"),
        )
    )
