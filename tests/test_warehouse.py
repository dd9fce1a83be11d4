from __future__ import annotations

import shutil
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from starhouse import Days, Inputs, LiveStar, Loader, Warehouse, publish_views
from starhouse.audits.stored import count_rule_violations, count_facts_per_version
from starhouse.plans.dimensions import CUSTOMER
from starhouse.plans.facts import FACT_DAY
from starhouse.reports import dashboards, sales
from starhouse.sources.schemas import DAILY_TABLES
from starhouse.warehouse import queries, repairs
from starhouse.warehouse.current_suppliers import (
    current_suppliers_table,
    merge_supplier_changes,
)
from starhouse.warehouse.loads import get_pending_days
from starhouse.warehouse.star_tables import StarTables
from tests.builders import list_data_files, make_inputs
from tests.comparison import assert_same_rows, assert_same_star, run_sql

FIRST_DAY = date(2020, 1, 1)
SECOND_DAY = date(2020, 1, 2)
BUSY_DAY = date(2020, 7, 1)


@pytest.fixture(scope="module")
def inputs(spark, awkward_dir) -> Inputs:
    return Inputs.from_parquet(spark, awkward_dir)


@pytest.fixture(scope="module")
def complete(spark, inputs, tmp_path_factory) -> Warehouse:
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("complete")))
    Loader(inputs, warehouse).backfill()
    return warehouse


@pytest.fixture
def empty(spark, inputs, tmp_path) -> Loader:
    return Loader(inputs, Warehouse(spark, f"{tmp_path}/empty"))


@pytest.fixture
def loaded(spark, inputs, complete, tmp_path) -> Loader:
    return Loader(
        inputs, Warehouse(spark, shutil.copytree(complete.root, f"{tmp_path}/copy"))
    )


def parse_partition_days(files: set[str]) -> Days:
    return Days.of(
        date.fromisoformat(path.split("=")[1][:10]) for path in files if "=" in path
    )


def stop(*_) -> None:
    raise InterruptedError


def test_catch_up_after_interrupted_daily_load_matches_backfill(
    spark, empty, complete, monkeypatch
):
    empty.build()
    assert empty.run_next_day() == FIRST_DAY
    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(Loader, "load_sales", stop)
        empty.run_next_day()

    restarted = Loader(empty.inputs, Warehouse(spark, empty.warehouse.root))
    assert restarted.catch_up().first == SECOND_DAY
    assert_same_star(restarted.warehouse, complete)
    files = list_data_files(restarted.warehouse.root)
    assert not restarted.catch_up()
    assert list_data_files(restarted.warehouse.root) == files


@pytest.mark.parametrize(
    "folder", ["dim_customers/load_date=2020-07-01", "dim_stock_items", "dim_date"]
)
def test_dimension_files_are_sorted_by_key(complete, folder):
    files = sorted(Path(complete.root, folder).glob("part-*"))
    keys = [
        key
        for path in files
        for key in pq.ParquetFile(path).read().column(0).to_pylist()
    ]
    assert keys and keys == sorted(keys)


def test_fact_only_job_writes_complete_dimensions(spark, awkward_dir, complete):
    root = (
        queries.load_historical_sales(spark, awkward_dir)
        .inputFiles()[0]
        .partition("/fact_sales/")[0]
    )
    stored = Warehouse(spark, root).versions(CUSTOMER)
    expected = complete.versions(CUSTOMER)
    assert_same_rows(stored.read(), expected.read(Days.before(FIRST_DAY)))


def test_empty_day_advances_process_date(loaded):
    files = list_data_files(loaded.warehouse.root, "*/*=*")
    day = loaded.warehouse.next_process_date()
    assert loaded.run_next_day() == day < loaded.warehouse.next_process_date()
    assert list_data_files(loaded.warehouse.root, "*/*=*") == files


def test_daily_load_is_idempotent_and_rewrites_only_its_partitions(loaded, complete):
    files_before = list_data_files(loaded.warehouse.root)
    loaded.load_dimensions(BUSY_DAY)
    loaded.load_sales(BUSY_DAY)
    assert parse_partition_days(
        files_before ^ list_data_files(loaded.warehouse.root)
    ) == Days.of(BUSY_DAY)
    assert_same_star(loaded.warehouse, complete)


def test_reload_after_removing_source_batch_matches_fresh_backfill(
    inputs, loaded, empty
):
    filtered_inputs = inputs.replacing(
        customer_changes=inputs["customer_changes"].filter(col("file_date") != BUSY_DAY)
    )
    files_before = list_data_files(loaded.warehouse.root)
    assert loaded.warehouse.versions(CUSTOMER).read(BUSY_DAY).count() > 0
    Loader(filtered_inputs, loaded.warehouse).reload(BUSY_DAY, [CUSTOMER])
    Loader(filtered_inputs, empty.warehouse).backfill()
    assert_same_star(loaded.warehouse, empty.warehouse)
    assert (
        parse_partition_days(
            files_before ^ list_data_files(loaded.warehouse.root)
        ).first
        == BUSY_DAY
    )


def test_audit_detects_batch_deleted_without_reload(loaded):
    versions = loaded.warehouse.versions(CUSTOMER)
    deleted_versions = (
        count_facts_per_version(loaded.warehouse, CUSTOMER)
        .filter(col("load_date") == BUSY_DAY)
        .collect()
    )
    versions.replace(versions.read().limit(0), BUSY_DAY)
    assert_same_rows(
        count_rule_violations(StarTables.of(loaded.warehouse))
        .filter("breaches > 0")
        .select("rule", "breaches"),
        [
            ("key_gap", len(deleted_versions)),
            ("dangling_key", sum(version.fact_count for version in deleted_versions)),
        ],
    )


def test_interrupted_reload_leaves_days_pending(
    inputs, awkward_dir, loaded, monkeypatch
):
    monkeypatch.setattr(Loader, "load_dimensions", stop)
    with pytest.raises(InterruptedError):
        loaded.reload(BUSY_DAY)
    assert loaded.warehouse.next_process_date() == BUSY_DAY
    pending_days_sql = f"SELECT file_date, count(*) FROM sales_orders WHERE file_date >= '{BUSY_DAY}' GROUP BY 1"
    expected = run_sql(pending_days_sql, awkward_dir)
    assert_same_rows(
        get_pending_days(inputs, loaded.warehouse.log).select(
            "process_date", "order_rows"
        ),
        expected,
    )


def test_invalid_usage_raises_before_writing(spark, awkward_dir, inputs, empty, loaded):
    with pytest.raises(
        ValueError, match="sales_order_lines lacks the declared columns tax_rate"
    ):
        invalid_inputs = inputs.replacing(
            sales_order_lines=inputs["sales_order_lines"].drop("tax_rate")
        )
        Loader(invalid_inputs, empty.warehouse).build()
    with pytest.raises(RuntimeError, match="initial build"):
        empty.run_next_day()
    assert not list_data_files(empty.warehouse.root)
    with pytest.raises(ValueError, match="cutoff 2019-12-31"):
        Loader(
            Inputs.from_parquet(spark, awkward_dir, cutoff=BUSY_DAY), loaded.warehouse
        ).catch_up()
    with pytest.raises(ValueError, match="not been loaded"):
        loaded.reload(date(2030, 1, 1))


def test_empty_inputs_produce_empty_star_schema(spark, empty):
    loader = Loader(make_inputs(spark), empty.warehouse)
    loader.backfill()
    assert loader.warehouse.next_process_date() == FIRST_DAY
    assert_same_rows(
        sales.aggregate_by_period(loader.warehouse), [("total", None, 0, 0, 0, 0)]
    )


def test_restatement_updates_only_keys_in_affected_partitions(loaded, complete):
    facts = loaded.warehouse.facts
    files_before = list_data_files(loaded.warehouse.root)
    corrections = repairs.restate_fact_keys(loaded)
    assert parse_partition_days(
        files_before ^ list_data_files(loaded.warehouse.root)
    ) == Days.found_in(corrections, FACT_DAY)
    assert (
        facts.read().exceptAll(complete.facts.read()).count() == corrections.count() > 0
    )
    assert_same_rows(
        *(
            table.read().drop("customer_key", "supplier_key")
            for table in (facts, complete.facts)
        )
    )
    assert repairs.restate_fact_keys(loaded).count() == 0


def test_restatement_distinguishes_customers_with_same_order_id(spark, empty):
    def make_customer_change(customer_id: int, file_date: date) -> dict:
        return dict(
            customer_id=customer_id,
            valid_from=datetime(2019, 1, 1),
            file_date=file_date,
        )

    order = dict(order_id=1, file_date=FIRST_DAY, order_date=FIRST_DAY)
    inputs = make_inputs(
        spark,
        sales_orders=[
            order | dict(customer_id=customer_id) for customer_id in (1, 2, 3, 3)
        ],
        sales_order_lines=[dict(order_line_id=1, order_id=1, file_date=FIRST_DAY)] * 2,
        customer_changes=[
            make_customer_change(1, FIRST_DAY),
            make_customer_change(2, SECOND_DAY),
        ],
    )
    loader = Loader(inputs, empty.warehouse)
    loader.backfill()
    assert repairs.restate_fact_keys(loader, Days.since(SECOND_DAY)).isEmpty()
    assert_same_rows(
        repairs.restate_fact_keys(loader).select(
            "old_customer_key", "new_customer_key"
        ),
        [(None, 2)] * 2,
    )
    assert_same_rows(
        loader.warehouse.facts.read().select("customer_key"),
        [(1,), (2,), (None,), (None,)] * 2,
    )


def test_propagate_geography_updates_current_customers_and_preserves_versions(loaded):
    files_before = list_data_files(loaded.warehouse.root)
    changes = repairs.propagate_geography(loaded)
    current = loaded.warehouse.table(repairs.CURRENT_CUSTOMERS)
    assert_same_rows(
        current.select("customer_id", "old_city_name"),
        loaded.warehouse.active_customers("city_name"),
    )
    assert (
        changes.join(current, "customer_id")
        .filter("new_city_name <=> city_name")
        .count()
        == changes.count()
        > 0
    )
    assert {
        path.split("/")[0]
        for path in files_before ^ list_data_files(loaded.warehouse.root)
    } == {repairs.CURRENT_CUSTOMERS}


def test_audit_detects_missing_stock_items_and_dates(loaded, complete):
    loaded.load_calendar(complete.table("dim_date").filter("year_number < 2021"))
    loaded.warehouse.store(
        "dim_stock_items",
        complete.table("dim_stock_items").filter("stock_item_key != 1"),
    )
    facts = complete.facts.read()
    assert_same_rows(
        count_rule_violations(StarTables.of(loaded.warehouse))
        .filter("breaches > 0")
        .drop("checked"),
        [
            ("date", "dangling_key", facts.filter("order_date_key > 20210000").count()),
            ("stock_item", "dangling_key", facts.filter("stock_item_key = 1").count()),
            ("stock_item", "key_gap", 1),
        ],
    )


def test_reused_loader_and_views_read_new_files(
    spark, tmp_path, inputs, empty, complete
):
    def append_source_files(days: Days) -> None:
        for name in DAILY_TABLES:
            inputs.filed(name, days).write.parquet(f"{tmp_path}/{name}", mode="append")

    def read_source_table(name: str):
        return (
            spark.read.parquet(f"{tmp_path}/{name}")
            if name in DAILY_TABLES
            else inputs[name]
        )

    loader = Loader(Inputs(spark, read_source_table), empty.warehouse)
    append_source_files(Days.before(FIRST_DAY))
    loader.build()
    publish_views(loader.inputs, loader.warehouse)
    append_source_files(Days.since(FIRST_DAY))
    loader.catch_up()
    assert_same_star(loader.warehouse, complete)
    assert_same_rows(spark.table("dim_date"), complete.table("dim_date"))
    assert_same_rows(spark.table("raw_orders"), inputs["sales_orders"])
    assert_same_rows(spark.table("changed_customers"), inputs["customer_changes"])


def test_recover_late_lines_is_idempotent_and_append_only(loaded, complete):
    files_before = list_data_files(loaded.warehouse.root)
    recovered = repairs.recover_late_lines(loaded)
    assert repairs.recover_late_lines(loaded).count() == 0 < recovered.count()
    files_after = list_data_files(loaded.warehouse.root)
    assert files_before < files_after and parse_partition_days(
        files_after - files_before
    ) == Days.found_in(recovered, FACT_DAY)
    assert_same_rows(
        loaded.warehouse.facts.read(),
        complete.facts.read().union(recovered.drop("line_file_date")),
    )


def test_extend_calendar_is_idempotent(loaded, complete):
    loaded.load_calendar(complete.table("dim_date").filter("year_number = 2020"))
    assert (
        repairs.extend_calendar(loaded).count()
        > repairs.extend_calendar(loaded).count()
        == 0
    )
    assert_same_rows(loaded.warehouse.table("dim_date"), complete.table("dim_date"))


@pytest.mark.parametrize(
    "report",
    [
        sales.category_moves,
        dashboards.dashboard_panels,
        lambda star: sales.build_item_cube(star, *sales.PRODUCT_ATTRIBUTES),
    ],
)
def test_reports_match_between_warehouse_and_live_star(inputs, complete, report):
    assert_same_rows(report(complete), report(LiveStar(inputs)))


def test_views_are_published_and_support_partition_pruning(spark, inputs, complete):
    view_names = publish_views(inputs, complete)
    assert {
        "raw_colors",
        "changed_cities",
        "latest_suppliers",
        "dim_date",
        "dim_customers_scd2",
    } < set(view_names)
    assert all(spark.table(name).columns for name in view_names)
    plan = spark.sql(
        f"EXPLAIN FORMATTED SELECT * FROM fact_sales WHERE {FACT_DAY} = '{BUSY_DAY}'"
    ).first()[0]
    assert any(
        line.startswith("PartitionFilters") and str(BUSY_DAY) in line
        for line in plan.splitlines()
    )


def test_incremental_supplier_merge_matches_bulk_merge(spark, inputs, tmp_path):
    bulk_table, incremental_table = (
        current_suppliers_table(spark, f"{tmp_path}/{name}")
        for name in ("once", "steps")
    )
    merge_supplier_changes(inputs, bulk_table, Days.since(date.min))
    for days in (Days.through(FIRST_DAY), SECOND_DAY, FIRST_DAY, SECOND_DAY):
        merge_supplier_changes(inputs, incremental_table, days)
    with pytest.raises(ValueError, match="must be merged first"):
        merge_supplier_changes(inputs, incremental_table, BUSY_DAY)
    merge_supplier_changes(inputs, incremental_table, Days.since(FIRST_DAY))
    assert_same_rows(incremental_table.read(), bulk_table.read())
