"""Test the query plan properties needed to scale to large, skewed data."""

from __future__ import annotations

import re
from datetime import date

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit, spark_partition_id

from starhouse import Days, Inputs
from starhouse.history import queries as history
from starhouse.operators.joins import as_of_join, prepare_for_skew_join
from starhouse.plans.dimensions import (
    CUSTOMER,
    SUPPLIER,
    build_keyed_versions,
    build_stock_item_dimension,
)
from starhouse.plans.facts import KeyLookup, build_daily_facts, build_item_bridge
from starhouse.reports import queries as reports
from starhouse.session import checkpoint
from tests.builders import disable_partition_coalescing, settings
from tests.test_queries_match_sql import IN_MEMORY_CASES

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
LOW_SKEW_THRESHOLD_CONF = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}


def get_physical_plan(df: DataFrame) -> str:
    with settings(df.sparkSession, {"spark.sql.maxMetadataStringLength": "10000"}):
        return df._jdf.queryExecution().executedPlan().toString()


def largest_partition_share(df: DataFrame) -> float:
    sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize(("query", "_"), IN_MEMORY_CASES)
def test_plan_has_no_cross_join_python_udf_or_global_window(
    spark, awkward_dir, query, _
):
    with settings(spark, NO_BROADCAST_CONF):
        plan = get_physical_plan(query(spark, awkward_dir))
    assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython|InPandas", plan)
    assert not re.search(r"Window .*\n(.*Sort .*\n)?.*Exchange SinglePartition", plan)


def test_report_prunes_unused_columns(spark, awkward_dir):
    read_schemas = re.findall(
        r"ReadSchema: struct<(.*)>",
        get_physical_plan(reports.sales_by_order(spark, awkward_dir)),
    )
    assert sorted(read_schemas) == [
        "order_id:bigint,order_date:date,file_date:date",
        "order_id:bigint,quantity:int,unit_price:decimal(6,2),file_date:date",
    ]


def build_facts_for_day(inputs: Inputs, day: date) -> DataFrame:
    versions = (
        build_keyed_versions(inputs, dimension, [])
        for dimension in (CUSTOMER, SUPPLIER)
    )
    key_lookup = KeyLookup(
        *versions,
        build_item_bridge(build_stock_item_dimension(inputs), inputs["stock_items"]),
        inputs.cutoff,
    )
    return build_daily_facts(inputs, key_lookup, Days.of(day))


def test_fact_load_uses_skew_joins_for_hot_order_and_item_keys(spark, medium_dir):
    inputs = Inputs.from_parquet(spark, medium_dir)
    day = date(2020, 7, 1)
    orders, lines = (
        inputs[name].withColumn("file_date", lit(day))
        for name in ("sales_orders", "sales_order_lines")
    )
    hot_keys = (
        lines.selectExpr(
            "mode(order_id) AS order_id", "mode(stock_item_id) AS stock_item_id"
        )
        .first()
        .asDict()
    )
    skewed_columns = {
        name: expr(f"IF(order_line_id % 3 = 0, {value}, {name})")
        for name, value in hot_keys.items()
    }
    skewed_inputs = inputs.replacing(
        sales_orders=orders,
        sales_order_lines=checkpoint(lines.withColumns(skewed_columns).repartition(8)),
    )
    with settings(spark, NO_BROADCAST_CONF | LOW_SKEW_THRESHOLD_CONF):
        facts = build_facts_for_day(skewed_inputs, day)
        facts.toArrow()
        assert {"order_id", "stock_item_id"} <= set(
            re.findall(r"Join\(skew=true\) \[(\w+)", get_physical_plan(facts))
        )


def test_daily_load_pushes_down_date_filter_to_both_scans(spark, awkward_dir):
    facts = build_facts_for_day(
        Inputs.from_parquet(spark, awkward_dir), date(2020, 7, 1)
    )
    scans = re.findall(r"sales_order\w+\.parquet.*", get_physical_plan(facts))
    assert len(scans) == 2 and all(
        "EqualTo(file_date,2020-07-01)" in scan for scan in scans
    )


def test_latest_records_apply_window_group_limit_before_shuffle(spark, awkward_dir):
    assert re.search(
        r"Exchange .*\n.*WindowGroupLimit .*Partial",
        get_physical_plan(history.latest_customers(spark, awkward_dir)),
    )


def test_as_of_join_balances_partitions_when_both_sides_are_skewed(spark):
    def make_skewed_df(row_count: int, delay_expr: str) -> DataFrame:
        date_expr = "date_add(DATE '2020-01-01', int(pmod(xxhash64(id), 400)))"
        member_expr = "IF(id % 3 = 0, 0, id % 9973) AS member"
        return spark.range(row_count).selectExpr(
            "id",
            member_expr,
            f"{date_expr} AS valid",
            f"{date_expr} + int({delay_expr}) AS known",
        )

    events = make_skewed_df(300_000, "IF(id % 50 = 0, id % 31, 0)").toDF(
        "event", "member", "valid_on", "known_on"
    )
    with settings(spark, NO_BROADCAST_CONF), disable_partition_coalescing(spark):
        date_columns = {"valid_on": "valid", "known_on": "known"}
        joined_df = as_of_join(
            events,
            make_skewed_df(90_000, "IF(id % 5 = 0, id % 89, 0)"),
            "member",
            date_columns,
            ["id"],
            {"key": "id"},
        )
        assert largest_partition_share(joined_df) < 0.2


def test_hot_key_with_few_versions_uses_aqe_skew_join_without_force_flag(spark):
    def make_df(row_count: int, member_expr: str) -> DataFrame:
        date_expr = "date_add(DATE '2020-01-01', int(id % 400)) AS day"
        return spark.range(0, row_count, 1, 8).selectExpr(
            "xxhash64(id) AS id", f"{member_expr} AS member", date_expr
        )

    with settings(spark, NO_BROADCAST_CONF | LOW_SKEW_THRESHOLD_CONF):
        events = make_df(90_000, "IF(id % 3 = 0, 0, id % 9973)")
        versions = make_df(20_000, "id % 9973")
        aggregated_df = (
            as_of_join(
                events, versions, "member", {"day": "day"}, ["id"], {"key": "id"}
            )
            .groupBy("member")
            .max()
        )
        aggregated_df.toArrow()
        assert "skew=true" in get_physical_plan(aggregated_df)


def test_hot_key_uses_skew_join_with_aggregated_lookup(spark):
    skewed_df = spark.range(0, 60_000, 1, 8).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS payload"
    )
    with settings(spark, NO_BROADCAST_CONF | LOW_SKEW_THRESHOLD_CONF):
        joined_df = skewed_df.join(
            prepare_for_skew_join(skewed_df.groupBy("key").count()), "key", "left"
        )
        joined_df.toArrow()
        assert "skew=true" in get_physical_plan(joined_df)
