"""Run the nightly pipeline against files on disk, one batch at a time. All data is synthetic."""

from __future__ import annotations

import json
from datetime import date

from starhouse import Warehouse
from starhouse.cli import main
from starhouse.plans.dimensions import CUSTOMER, SUPPLIER
from starhouse.sources.schemas import ENTITIES
from tests.builders import delimited_file, write_files
from tests.comparison import assert_same_rows

CUTOFF = date(2019, 12, 31)
FIRST = date(2020, 1, 1)
SECOND = date(2020, 1, 2)
THIRD = date(2020, 1, 3)
INITIAL_VALID_FROM = "2013-01-01 00:00:00"


def file(directory: str, entity: str, *rows: dict, name: str = "a") -> dict[str, str]:
    return {f"{directory}/{name}.csv": delimited_file(ENTITIES[entity], *rows)}


def make_dimension_export(entity: str, *rows: dict) -> dict[str, str]:
    return file(
        f"dims/{entity}",
        entity,
        *({"valid_from": INITIAL_VALID_FROM} | row for row in rows),
    )


def sale(day: date, order_id: int) -> dict[str, str]:
    row = dict(
        order_id=order_id,
        order_line_id=order_id,
        customer_id=1,
        stock_item_id=1,
        order_date=day,
    )
    order_file = file(
        f"orders/OrderDatePartition={day}", "orders", row, name=str(order_id)
    )
    return order_file | file(
        f"order_lines/OrderDate={day}", "order_lines", row, name=str(order_id)
    )


def make_customer_name_change(day: date) -> dict[str, str]:
    row = dict(
        customer_id=1,
        customer_name=f"Since {day}",
        delivery_city_id=1,
        valid_from=f"{day} 08:00:00",
    )
    return file(f"changes/{day}/customers", "customers", row)


HISTORY = {
    **make_dimension_export(
        "customers",
        dict(customer_id=1, customer_category_id=1, delivery_city_id=1),
        dict(customer_id=2, valid_from="2020-03-01 00:00:00"),
    ),
    **make_dimension_export("suppliers", dict(supplier_id=1, supplier_name="Mill")),
    **make_dimension_export("stock_items", dict(stock_item_id=1, supplier_id=1)),
    **make_dimension_export("cities", dict(city_id=1, city_name="Oakton")),
    **make_dimension_export("customer_categories", dict(code_id=1, code_name="Shop")),
    **make_dimension_export("people", dict(person_id=1)),
    **sale(CUTOFF, 10),
}

# Day 2 arrives out of order in the last batch, along with a late-arriving file for day 1.
NIGHTLY_BATCHES = [
    sale(FIRST, 11),
    sale(THIRD, 13) | make_customer_name_change(THIRD),
    sale(SECOND, 12) | make_customer_name_change(SECOND) | sale(FIRST, 14),
]
CUSTOMER_KEYS = [(10, 1), (11, 1), (14, 1), (12, 2), (13, 3)]


def customer_keys(warehouse: Warehouse):
    return warehouse.facts.read().select("order_id", "customer_key")


def test_cli_prepares_exports_and_runs_nightly_loads(spark, tmp_path, capsys):
    delivery_args = ["--delivery", write_files(tmp_path / "in", HISTORY)]
    warehouse = Warehouse(spark, f"{tmp_path}/star")
    landing_args = [
        *delivery_args,
        "--prepared",
        f"{tmp_path}/prepared",
        "--lake",
        f"{tmp_path}/lake",
    ]
    load_args = [*landing_args[-2:], "--warehouse", warehouse.root]
    main(
        [
            "prepare",
            *delivery_args,
            "--target",
            f"{tmp_path}/prepared",
            "--cutoff",
            str(CUTOFF),
        ]
    )
    main(["land", *landing_args])
    main(["build", *load_args, "--cutoff", str(CUTOFF)])
    customers = warehouse.versions(CUSTOMER)
    suppliers = warehouse.versions(SUPPLIER)
    assert_same_rows(
        customers.read().select("customer_category_name", "city_name"),
        [("Shop", "Oakton")],
    )
    assert_same_rows(suppliers.read().select("supplier_name"), [("Mill",)])

    for files in NIGHTLY_BATCHES[:2]:
        write_files(tmp_path / "in", files)
        main(["nightly", *landing_args, "--warehouse", warehouse.root])
    write_files(tmp_path / "in", NIGHTLY_BATCHES[2] | sale(date(2020, 3, 2), 15))
    main(["land", *landing_args])
    main(["pending", *load_args])
    assert f"{SECOND}: 1 orders, 1 lines, 1 changes" in capsys.readouterr().out
    main(["catch-up", *load_args])
    assert_same_rows(customer_keys(warehouse), [*CUSTOMER_KEYS, (15, 3)])
    assert_same_rows(customers.read(date(2020, 3, 1)).select("customer_id"), [(2,)])
