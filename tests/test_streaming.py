"""Streaming results must match batch results regardless of arrival order or micro-batch replays."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import date

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from starhouse import Days, Inputs, LiveStar, Loader, Warehouse
from starhouse.functions.measures import rollup_measures
from starhouse.plans.dimensions import (
    SUPPLIER,
    build_history_view,
    build_keyed_versions,
    get_latest_records,
)
from starhouse.sources.schemas import DAILY_TABLES
from starhouse.streaming import ingest, members, totals
from starhouse.streaming.refresh import InboxInputs, inbox_table, refresh_warehouse
from starhouse.streaming.runner import RunConfig, read_table_stream
from tests.builders import list_data_files, make_packed_tree
from tests.comparison import assert_same_rows, assert_same_star, run_sql


@dataclass(frozen=True)
class FailBeforeCommitRun(RunConfig):
    """Fail after writing a micro-batch but before the checkpoint commit, so the next run replays it."""

    def start(self, stream, handle_batch):
        def handle_and_fail(batch_df: DataFrame, batch_id: int) -> None:
            handle_batch(batch_df, batch_id)
            raise InterruptedError("stopped by the test")

        return super().start(stream, handle_and_fail)


class StreamSimulator:
    def __init__(self, spark, base_dir):
        self.spark = spark
        self.root = f"{base_dir}/in"
        self.output = f"{base_dir}/out"
        self.checkpoint = f"{base_dir}/state"

    def stream(self, table: str) -> DataFrame:
        return read_table_stream(self.spark, self.root, table)

    def deliver(self, tables: Mapping[str, DataFrame]) -> None:
        for name, df in tables.items():
            df.write.parquet(f"{self.root}/{name}", mode="append")

    def run(
        self,
        start_query: Callable[[RunConfig], StreamingQuery],
        stop_once: bool = False,
    ) -> None:
        if stop_once:
            with pytest.raises(StreamingQueryException, match="stopped by the test"):
                start_query(FailBeforeCommitRun(self.checkpoint)).awaitTermination()
        start_query(RunConfig(self.checkpoint)).awaitTermination()

    def play(
        self,
        tables: Mapping[str, DataFrame],
        start_query: Callable[[RunConfig], StreamingQuery],
    ) -> None:
        """Stream the rows in three random splits, failing once in the second. Duplicates can span splits."""
        splits_by_table = {
            name: df.randomSplit([1.0] * 3, seed=5) for name, df in tables.items()
        }
        for split_index in range(3):
            self.deliver(
                {name: splits[split_index] for name, splits in splits_by_table.items()}
            )
            self.run(start_query, stop_once=split_index == 1)


@pytest.fixture
def inputs(spark, awkward_dir) -> Inputs:
    return Inputs.from_parquet(spark, awkward_dir)


@pytest.fixture
def inbox(spark, tmp_path) -> StreamSimulator:
    return StreamSimulator(spark, tmp_path)


def test_latest_customers(spark, inputs, inbox):
    table = members.latest_customers_table(spark, inbox.output)
    snapshot = inputs["customer_snapshot"]
    inbox.play(
        {"customer_changes": inputs["customer_changes"]},
        lambda config: members.upsert_latest_customers(
            snapshot, inbox.stream("customer_changes"), table, config
        ),
    )
    assert_same_rows(
        table.read().drop("file_date"),
        get_latest_records(inputs, "customers").drop("rn"),
    )


def test_supplier_history(spark, inputs, inbox):
    table = members.supplier_history_table(spark, inbox.output)
    snapshot = inputs["supplier_snapshot"]
    inbox.play(
        {"supplier_changes": inputs["supplier_changes"]},
        lambda config: members.maintain_supplier_history(
            snapshot, inbox.stream("supplier_changes"), table, config
        ),
    )
    expected_df = build_history_view(
        build_keyed_versions(inputs, SUPPLIER), SUPPLIER
    ).filter("valid_from_date <= valid_to_date")
    columns = [
        "supplier_id",
        "valid_from_date",
        "valid_to_date",
        "is_active_member",
        "supplier_name",
        "payment_days",
    ]
    assert_same_rows(table.read().select(*columns), expected_df.select(*columns))


def test_distinct_lines(spark, inputs, inbox):
    table = ingest.distinct_lines_table(spark, inbox.output)
    lines = inputs["sales_order_lines"]
    inbox.play(
        {"sales_order_lines": lines},
        lambda config: ingest.append_distinct_lines(
            inbox.stream("sales_order_lines"), table, config
        ),
    )
    assert_same_rows(table.read(), lines.distinct())


def test_daily_revenue(spark, inputs, inbox):
    table = totals.daily_revenue_table(spark, inbox.output)
    sources = ["sales_orders", "sales_order_lines"]
    inbox.play(
        {name: inputs[name] for name in sources},
        lambda config: totals.maintain_daily_revenue(
            *map(inbox.stream, sources), table, config
        ),
    )
    assert_same_rows(
        table.read(),
        LiveStar(inputs).orders().groupBy("order_date").agg(*rollup_measures()),
    )


def test_weekly_demand(spark, awkward_dir, inputs, inbox):
    table = totals.weekly_demand_table(spark, inbox.output)
    inbox.play(
        {"sales_order_lines": inputs["sales_order_lines"]},
        lambda config: totals.maintain_weekly_demand(
            inbox.stream("sales_order_lines"), inputs["stock_items"], table, config
        ),
    )
    expected_sql = """
        SELECT date_trunc('week', file_date)::DATE, supplier_id, count(*), coalesce(sum(quantity), 0),
               coalesce(sum(quantity * l.unit_price), 0)
        FROM sales_order_lines l LEFT JOIN stock_items USING (stock_item_id) GROUP BY ALL"""
    assert_same_rows(table.read(), run_sql(expected_sql, awkward_dir))


def test_warehouse_refresh_handles_late_arriving_rows(spark, tmp_path, inputs, inbox):
    warehouse = Warehouse(spark, inbox.output)
    batch_warehouse = Warehouse(spark, f"{tmp_path}/batch")

    def start_refresh(config: RunConfig) -> StreamingQuery:
        return refresh_warehouse(inputs, inbox.root, warehouse, config)

    def append_to_inbox(tables: Mapping[str, DataFrame]) -> None:
        for name, df in tables.items():
            inbox_table(spark, inbox.root, name).append(df)

    def build_early_filter(name: str) -> str:
        return f"file_date < '2020-07-01' AND xxhash64({inputs[name].columns[0]}, file_date) > 0"

    early_batch = {
        name: inputs[name].filter(build_early_filter(name)) for name in DAILY_TABLES
    }
    late_batch = {
        name: inputs[name].filter(f"NOT ({build_early_filter(name)})")
        for name in DAILY_TABLES
    }
    countries_batch = {
        "countries": early_batch.pop("countries").union(late_batch.pop("countries"))
    }
    append_to_inbox(early_batch)
    inbox.run(start_refresh)
    append_to_inbox(late_batch)
    inbox.run(start_refresh, stop_once=True)
    fact_files = list_data_files(warehouse.facts.root)
    append_to_inbox(countries_batch)
    inbox.run(start_refresh)
    assert list_data_files(warehouse.facts.root) == fact_files

    Loader(inputs, batch_warehouse).backfill()
    assert_same_star(warehouse, batch_warehouse)
    assert warehouse.next_process_date() == batch_warehouse.next_process_date()
    input_files = (
        InboxInputs(inputs, inbox.root)
        .filed("sales_orders", Days.of(date(2020, 7, 1)))
        .inputFiles()
    )
    assert input_files and all("/file_date=2020-07-01/" in path for path in input_files)
