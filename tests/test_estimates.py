"""Compare approximate aggregations with exact results."""

from __future__ import annotations

from math import ceil, floor

import pytest

from starhouse.audits.queries import approx_column_profile
from starhouse.plans.sql import STAR_CTES
from starhouse.reports import queries
from starhouse.reports.estimates import estimate_frequent_items
from tests.comparison import connect, run_sql


@pytest.fixture(params=["awkward_dir", "medium_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def approx_estimate(exact: int):
    return pytest.approx(exact, rel=0.05, abs=2)


def test_distinct_customers_and_items(spark, data_dir):
    exact_sql = f"""{STAR_CTES}
        SELECT kind, if(kind = 'total', NULL, date_trunc(replace(kind, 'total', 'day'), order_date)::DATE),
               count(*), count(DISTINCT customer_id), count(DISTINCT stock_item_id)
        FROM (SELECT *, unnest(['month', 'year', 'total']) AS kind FROM sales WHERE order_date IS NOT NULL)
        GROUP BY ALL"""
    expected = {
        row[:2]: (row[2], approx_estimate(row[3]), approx_estimate(row[4]))
        for row in run_sql(exact_sql, data_dir)
    }
    assert {
        row[:2]: row[2:]
        for row in queries.approx_distinct_customers(spark, data_dir).collect()
    } == expected


def test_order_value_quantiles(spark, data_dir):
    exact_sql = f"""{STAR_CTES}
        SELECT date_trunc('month', order_date)::DATE, list(amount ORDER BY amount)
        FROM (SELECT order_id, order_date, coalesce(sum(amount), 0) AS amount FROM sales GROUP BY ALL)
        WHERE order_date IS NOT NULL GROUP BY ALL"""
    values_by_month = dict(run_sql(exact_sql, data_dir))
    rows = queries.approx_order_value_quantiles(spark, data_dir).collect()
    assert sorted(row[:2] for row in rows) == [
        (month, percentile)
        for month in sorted(values_by_month)
        for percentile in (50, 90, 99)
    ]
    for month, percentile, count, estimate in rows:
        values = values_by_month[month]
        rank = count * percentile / 100
        tolerance = 0.005 * count + 1
        assert count == len(values)
        assert (
            values[max(floor(rank - tolerance), 1) - 1]
            <= estimate
            <= values[min(ceil(rank + tolerance), count) - 1]
        )


def assert_frequent_items(rows: list, counts: dict[int, int]) -> None:
    line_count = sum(counts.values())
    reported_items = {row.stock_item_id for row in rows}
    assert {
        item for item in counts if counts[item] >= 0.002 * line_count
    } <= reported_items
    for item, estimate, total_lines in rows:
        assert total_lines == line_count and counts[item] >= 0.001 * line_count >= abs(
            estimate - counts[item]
        )


def test_frequent_items(spark, data_dir):
    counts = run_sql(
        "SELECT stock_item_id, count(*) FROM sales_order_lines WHERE #3 IS NOT NULL GROUP BY 1",
        data_dir,
    )
    assert_frequent_items(
        queries.approx_frequent_items(spark, data_dir).collect(), dict(counts)
    )


def test_frequent_items_when_cardinality_exceeds_sketch_capacity(spark):
    item_expr = "CASE WHEN id % 500 = 1 THEN -1 WHEN id % 1100 = 2 THEN -2 WHEN id % 3 = 0 THEN -3 ELSE id END"
    lines = spark.range(0, 600_000, 1, 6).selectExpr(f"{item_expr} AS stock_item_id")
    counts = lines.groupBy("stock_item_id").count().toArrow()
    assert_frequent_items(
        estimate_frequent_items(lines).collect(),
        dict(zip(*counts.to_pydict().values())),
    )
    assert estimate_frequent_items(lines.limit(0)).count() == 0


def test_column_profile(spark, data_dir):
    rows = approx_column_profile(spark, data_dir).collect()
    connection = connect(data_dir)
    assert len(rows) == 17 + 12 + 32
    for table, column, *statistics in rows:
        exact_sql = f"SELECT count(*), count(*) - count({column}), count(DISTINCT {column}) FROM {table}"
        ((row_count, null_count, distinct_count),) = connection.sql(
            exact_sql
        ).fetchall()
        assert statistics == [row_count, null_count, approx_estimate(distinct_count)]
