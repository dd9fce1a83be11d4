from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    desc,
    expr,
    lead,
    row_number,
    spark_partition_id,
    struct,
)

from starhouse.operators.keys import assign_keys, continue_keys
from starhouse.operators.ordering import number_rows, with_lag_lead, with_running_total
from tests.builders import make_dataframe
from tests.comparison import assert_same_rows


@pytest.fixture
def rows(spark):
    """Return a skewed DataFrame in which half the rows have key 0 and some have a null key."""
    key_expr = "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 7 != 0 THEN id % 11 END AS key"
    return spark.range(0, 500, 1, 3).selectExpr(
        key_expr, "xxhash64(id) AS position_hash", "nullif(id % 4, 0) AS value"
    )


def test_number_rows_matches_global_window(rows):
    order_by = ["key", desc("position_hash")]
    expected_df = rows.select(row_number().over(Window.orderBy(*order_by)) + 9, "*")
    assert_same_rows(number_rows(rows, order_by, "number", start=10), expected_df)


def test_running_total_matches_global_window(rows):
    amounts_df = rows.withColumn(
        "amount", expr("CAST(position_hash / 7 AS decimal(38,2))")
    )
    window = Window.orderBy("position_hash")
    total_cols = [F.sum("amount").over(window), expr("sum(amount) OVER ()")]
    expected_df = amounts_df.select("*", row_number().over(window), *total_cols)
    assert_same_rows(
        with_running_total(amounts_df, ["position_hash"], "amount"), expected_df
    )


def test_running_total_preserves_38_digit_precision(spark):
    amount = Decimal("1234567890123456789012345678901234.56")
    df = make_dataframe(
        spark,
        "id int, amount decimal(38,2)",
        [(row_id, amount) for row_id in range(10)],
    )
    last_row = with_running_total(df, ["id"], "amount").filter("id = 9").first()
    assert (
        last_row.running_total
        == last_row.grand_total
        == Decimal("12345678901234567890123456789012345.60")
    )


@pytest.mark.parametrize("block_rows", [2, 7, 1000])
def test_lag_lead_matches_window_functions_across_blocks(rows, block_rows):
    offsets = {"second_last": -2, "last": -1, "next": 1}
    window = Window.partitionBy("key").orderBy("position_hash")
    expected_df = rows.select(
        "*",
        *(lead(struct("value"), offset).over(window) for offset in offsets.values()),
    )
    actual_df = with_lag_lead(
        rows, ["key"], ["position_hash"], ["value"], offsets, block_rows
    )
    assert set(map(tuple, actual_df.collect())) == set(
        map(tuple, expected_df.collect())
    )
    assert actual_df.count() == 500


def test_number_rows_and_running_total_handle_empty_input(rows):
    assert number_rows(rows.filter("false"), ["key"], "number").count() == 0
    assert (
        with_running_total(rows.filter("false"), ["key"], "position_hash").count() == 0
    )


def test_surrogate_keys_are_independent_of_input_partitioning(rows):
    assert_same_rows(
        assign_keys(rows.repartition(5), ["key"], "sk"),
        assign_keys(rows.coalesce(1), ["key"], "sk"),
    )


def test_assign_keys_spreads_skewed_key_across_partitions(spark):
    keyed_df = assign_keys(
        spark.range(0, 4000, 1, 4).selectExpr("IF(id < 100, id, 50) AS member"),
        ["member"],
        "sk",
    )
    assert sorted(row.sk for row in keyed_df.collect()) == list(range(1, 4001))
    assert (
        keyed_df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]
        < 1000
    )


def test_surrogate_keys_continue_from_max_key_or_start_at_one(spark):
    batch_df = make_dataframe(spark, "id int", [(9,), (3,)])
    dimension_df = make_dataframe(spark, "sk bigint", [(1,), (2**40,)])
    assert_same_rows(
        continue_keys(batch_df, dimension_df, ["id"], "sk"),
        [(2**40 + 1, 3), (2**40 + 2, 9)],
    )
    assert_same_rows(
        continue_keys(batch_df, dimension_df.limit(0), ["id"], "sk"), [(1, 3), (2, 9)]
    )
