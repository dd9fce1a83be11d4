"""Tests for file landing and preparation. All data, including corrupt records, is synthetic."""

from __future__ import annotations

import csv
from datetime import date, datetime
from itertools import product

import pytest
from starhouse.landing.export import export_changes, read_exported_changes
from starhouse.sources.scans import scan_change_feed
from starhouse.sources.schemas import ORDER_LINES as LINE_SCHEMA
from tests.builders import make_inputs, make_packed_tree
from tests.comparison import assert_same_rows

CUTOFF = date(2019, 12, 31)
FIRST = date(2020, 1, 1)
SECOND = date(2020, 1, 2)


def make_order_lines_file(day: date, *line_ids: object) -> dict[str, str]:
    records = [f"{line_id}{'|' * 10}" for line_id in line_ids]
    return {
        f"order_lines/OrderDate={day}/a.csv": "\n".join(
            ["|".join(LINE_SCHEMA.names), *records]
        )
    }


@pytest.mark.parametrize("letters", ['|"\\ a', "\n\r\t#🎈"])
def test_exported_changes_round_trip(spark, tmp_path, letters):
    names = [
        None,
        "NULL",
        *(
            "".join(chars)
            for length in range(5)
            for chars in product(letters, repeat=length)
        ),
    ]
    validity = dict(
        valid_from=datetime(2020, 1, 1, 1, 2, 3, 456789), valid_to=datetime.max
    )
    rows = [dict(city_name=name, **validity) for name in names]
    cities = make_inputs(spark, cities=rows)["cities"].drop("file_date")
    for _ in range(2):
        export_changes(spark, {"cities": cities}, str(tmp_path), CUTOFF)
    assert_same_rows(
        read_exported_changes(spark, str(tmp_path), "cities").select(*cities.columns),
        cities,
    )
    if "\n" not in letters:
        assert_same_rows(
            scan_change_feed(spark, str(tmp_path), "cities").rows.drop("file_date"),
            cities,
        )
