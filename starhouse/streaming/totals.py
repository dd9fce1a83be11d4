"""Running sales totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit
from pyspark.sql.streaming import StreamingQuery

from starhouse.days import Days
from starhouse.functions.dates import week_start
from starhouse.functions.measures import (
    line_measures,
    line_amount,
    rollup_measures,
    total,
)
from starhouse.operators.tables import union_by_name
from starhouse.plans.sales import ORDER_JOIN_KEYS
from starhouse.session import checkpoint
from starhouse.sources.batch_tables import AppendTable, UpsertTable
from starhouse.sources.schemas import DATE, DECIMAL, ID, columns
from starhouse.streaming.runner import RunConfig

_MEASURES = dict(line_count=ID, total_quantity=ID, revenue=DECIMAL(38, 2))
_LEDGER_SCHEMA = columns(
    order_id=ID, file_date=DATE, order_date=DATE, copies=ID, **_MEASURES
)


def daily_revenue_table(spark: SparkSession, root: str) -> UpsertTable:
    return UpsertTable(
        spark, root, columns(order_date=DATE, **_MEASURES), ["order_date"], buckets=1
    )


def maintain_daily_revenue(
    orders: DataFrame, lines: DataFrame, table: UpsertTable, run_config: RunConfig
) -> StreamingQuery:
    """Maintain sales totals per order date, regardless of whether an order or its lines arrive first.

    A stream-stream join would need unbounded state. Instead, each batch is aggregated to one row per order,
    holding its order record count (``copies``) and line totals, and appended to a ledger stored with the table.
    An order contributes ``copies`` times its line totals, and the delta in that product is added to the table.
    """
    ledger = AppendTable(table.spark, f"{table.root}/ledger", _LEDGER_SCHEMA)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        incoming = checkpoint(_aggregate_by_order(batch))
        existing = ledger.read(Days.found_in(incoming, "file_date"))
        # Update the totals first: once this batch is in the ledger, the previous state cannot be recovered.
        _apply_deltas(table, batch_id, _compute_deltas(existing, incoming))
        ledger.append(batch_id, incoming)

    order_rows = orders.selectExpr(*ORDER_JOIN_KEYS, "order_date", "1 AS copies")
    line_rows = lines.withColumn("revenue", line_amount()).selectExpr(
        *ORDER_JOIN_KEYS, "1 AS line_count", "quantity AS total_quantity", "revenue"
    )
    return run_config.start(
        union_by_name([order_rows, line_rows]).filter("order_id IS NOT NULL"),
        process_batch,
    )


def _aggregate_by_order(df: DataFrame) -> DataFrame:
    order_aggs = [
        F.max("order_date").alias("order_date"),
        total("copies").alias("copies"),
    ]
    return df.groupBy(*ORDER_JOIN_KEYS).agg(*order_aggs, *rollup_measures())


def _compute_deltas(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Compute the change in totals per order date for the orders affected by a batch."""
    affected = existing.join(incoming, ORDER_JOIN_KEYS, "left_semi")
    rows = union_by_name([affected.withColumn("is_old", lit(True)), incoming])
    sum_cols = ["copies", *_MEASURES]
    return (
        rows.groupBy(*ORDER_JOIN_KEYS)
        .agg(
            F.max("order_date").alias("order_date"),
            *(total(name).alias(name) for name in sum_cols),
            *(
                total(expr(f"IF(is_old, {name}, 0)")).alias(f"old_{name}")
                for name in sum_cols
            ),
        )
        .filter("copies > 0 AND line_count > 0")
        .selectExpr(
            "order_date",
            *(
                f"copies * {name} - old_copies * old_{name} AS {name}"
                for name in _MEASURES
            ),
        )
        .groupBy("order_date")
        .agg(*rollup_measures())
    )


def _apply_deltas(table: UpsertTable, batch_id: int, deltas: DataFrame) -> None:
    """Add ``deltas`` to the totals stored under the same keys."""
    sums = [
        total(name).alias(name) for name in table.schema.names if name not in table.key
    ]
    table.merge(
        batch_id,
        checkpoint(deltas),
        lambda *dfs: union_by_name(dfs).groupBy(*table.key).agg(*sums),
    )


def weekly_demand_table(spark: SparkSession, root: str) -> UpsertTable:
    schema = columns(
        week_start=DATE,
        supplier_id=ID,
        line_count=ID,
        total_quantity=ID,
        order_value=DECIMAL(38, 2),
    )
    return UpsertTable(spark, root, schema, ["week_start", "supplier_id"])


def maintain_weekly_demand(
    lines: DataFrame, stock_items: DataFrame, table: UpsertTable, run_config: RunConfig
) -> StreamingQuery:
    """Maintain ordered quantity and value per supplier and ``file_date`` week.

    Each batch is pre-aggregated by item before joining to the item table. A stream-static join would send all lines
    for a popular item to one task, because Spark does not apply skew join optimization to stateful queries.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        item_totals = batch.groupBy(
            week_start("file_date").alias("week_start"), "stock_item_id"
        ).agg(*line_measures())
        with_supplier = item_totals.join(
            stock_items.select("stock_item_id", "supplier_id"), "stock_item_id", "left"
        )
        deltas = with_supplier.groupBy(*table.key).agg(*rollup_measures())
        _apply_deltas(
            table, batch_id, deltas.withColumnRenamed("revenue", "order_value")
        )

    return run_config.start(
        lines.select("file_date", "stock_item_id", "quantity", "unit_price"),
        process_batch,
    )
