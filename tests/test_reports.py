"""Test reports on small inputs with hand-calculated expected results."""

from __future__ import annotations

import re
from datetime import date, datetime
from decimal import Decimal

from starhouse import LiveStar
from starhouse.reports.customers import compute_credit_exposure
from starhouse.reports.rankings import assign_abc_classes
from starhouse.reports.sales import (
    aggregate_by_supplier,
    build_item_cube,
    aggregate_lines,
)
from tests.builders import make_dataframe, make_inputs
from tests.comparison import assert_same_rows


def sales(*rows: tuple[date | None, date, int]) -> dict[str, list[dict]]:
    """Build a single-line order for customer 1 per (order date, file date, amount), each with a distinct item."""
    orders, lines = [], []
    for order_id, (order_date, file_date, amount) in enumerate(rows, start=1):
        order = dict(order_id=order_id, file_date=file_date)
        orders.append(dict(order, customer_id=1, order_date=order_date))
        lines.append(
            dict(
                order,
                order_line_id=order_id,
                stock_item_id=order_id,
                quantity=amount,
                unit_price=Decimal(1),
            )
        )
    return {"sales_orders": orders, "sales_order_lines": lines}


def march(day: int) -> date:
    return date(2020, 3, day)


def test_sale_uses_customer_version_known_as_of_file_date(spark):
    cases = [
        (date(2018, 1, 1), date(2019, 12, 31), "snapshot"),
        (None, date(2019, 12, 31), "snapshot"),
        (date(2018, 1, 1), march(1), None),
        (None, march(1), None),
        (march(6), march(6), "snapshot"),
        (march(10), march(10), "on time"),
        (march(6), march(19), "snapshot"),
        (march(6), march(20), "back-dated"),
        (march(21), march(21), "on time"),
    ]
    inputs = make_inputs(
        spark,
        customer_snapshot=[
            dict(
                customer_id=1, customer_name="snapshot", valid_from=datetime(2019, 6, 1)
            )
        ],
        customer_changes=[
            dict(
                customer_id=1,
                customer_name="on time",
                valid_from=datetime(2020, 3, 10, 23),
                file_date=march(10),
            ),
            dict(
                customer_id=1,
                customer_name="back-dated",
                valid_from=datetime(2020, 3, 5),
                file_date=march(20),
            ),
        ],
        **sales(*((order_date, file_date, 1) for order_date, file_date, _ in cases)),
    )
    actual_df = (
        LiveStar(inputs).orders("customer_name").select("order_id", "customer_name")
    )
    assert_same_rows(
        actual_df,
        [(order_id, name) for order_id, (_, _, name) in enumerate(cases, start=1)],
    )


def test_distinct_order_count_is_exact_across_bigint_range(spark):
    order_ids = [-(2**63), -65, -64, -1, 0, 1, 63, 64, 2**32, 2**63 - 1]
    ddl = "order_id bigint, key int, line_count bigint, total_quantity bigint, revenue decimal(38,2)"
    lines = make_dataframe(
        spark, ddl, [(order_id, None, 1, 2, Decimal(3)) for order_id in order_ids * 2]
    )
    assert_same_rows(aggregate_lines(lines, "key"), [(None, 20, 10, 40, 60)])


def test_item_starting_exactly_at_threshold_gets_next_abc_class(spark):
    items = [dict(stock_item_id=item) for item in range(1, 6)]
    inputs = make_inputs(
        spark,
        stock_items=items,
        **sales(*((march(1), march(1), amount) for amount in (80, 15, 5, -7))),
    )
    assert_same_rows(
        assign_abc_classes(LiveStar(inputs)),
        [(1, 80, 1, 80, "A"), (2, 15, 2, 95, "B"), (3, 5, 3, 100, "C")],
    )


def test_credit_exposure_uses_30_day_window_and_reports_only_over_limit(spark):
    customer = dict(
        customer_id=1, credit_limit=Decimal(100), valid_from=datetime(2019, 1, 1)
    )
    purchases = sales(
        (march(1), march(1), 100), (march(30), march(30), 1), (march(31), march(31), 99)
    )
    assert_same_rows(
        compute_credit_exposure(
            make_inputs(spark, customer_snapshot=[customer], **purchases)
        ),
        [(1, march(30), 101, 100, 1)],
    )


def test_subtotals_count_distinct_orders_without_shuffling_expanded_rows(spark, capsys):
    orders = [
        dict(order_id=order_id, file_date=date(2020, 1, 1)) for order_id in (-1, 63, 64)
    ]
    order_items = [
        (orders[0], 1),
        (orders[0], 2),
        (orders[1], 1),
        (orders[1], 1),
        (orders[2], 3),
    ]
    lines = [
        order | dict(stock_item_id=item, quantity=2, unit_price=Decimal(5))
        for order, item in order_items
    ]
    items = [dict(stock_item_id=1, brand="a"), dict(stock_item_id=2, brand="b")]
    inputs = make_inputs(
        spark, sales_orders=orders, sales_order_lines=lines, stock_items=items
    )
    cube = build_item_cube(LiveStar(inputs), "brand")
    brand_totals = [
        (0, "a", 3, 2, 6, 30),
        (0, "b", 1, 1, 2, 10),
        (0, None, 1, 1, 2, 10),
    ]
    assert_same_rows(cube, [*brand_totals, (1, None, 5, 3, 10, 50)])
    cube.explain()
    assert not re.search(
        r"hashpartitioning\(subtotal_mask.*word", capsys.readouterr().out
    )


def test_supplier_order_count_partitions_scale_with_line_count(spark, capsys):
    class LargeStar(LiveStar):
        def line_rows(self) -> int:
            return 500_000_000

    aggregate_by_supplier(
        LargeStar(make_inputs(spark, **sales((date(2020, 1, 1), date(2020, 1, 1), 5)))),
        "supplier_id",
    ).explain()
    shuffle_match = re.search(
        r"(?s)hashpartitioning\([^\n]*word#\w+, (\d+)\)(.*)", capsys.readouterr().out
    )
    assert int(shuffle_match[1]) >= 1000 and "bit_or" not in shuffle_match[2]
