from __future__ import annotations

from datetime import date

import pytest

from starhouse.functions.dates import OPEN_END_DATE
from starhouse.operators.edits import detect_field_changes, reverted_edits
from starhouse.operators.joins import as_of_join
from starhouse.operators.versions import (
    flag_overlaps,
    get_latest_per_key,
    merge_unchanged_periods,
    with_validity,
    with_validity_in_key_order,
)
from tests.builders import make_dataframe
from tests.comparison import assert_same_rows

START = date(2013, 1, 1)
JAN_31 = date(2020, 1, 31)
FEB_1 = date(2020, 2, 1)
FEB_29 = date(2020, 2, 29)
MAR_1 = date(2020, 3, 1)
APR_1 = date(2020, 4, 1)


@pytest.fixture
def log(spark):
    """Return a change log: member 10 changes once, 20 twice in one day, 30 has a backdated change, and 40 is new."""
    rows = [
        (1, 10, START),
        (2, 20, START),
        (3, 30, START),
        (4, 10, MAR_1),
        (5, 20, MAR_1),
        (6, 20, MAR_1),
    ]
    rows += [(7, 30, MAR_1), (8, 30, FEB_1), (9, 40, APR_1)]
    return make_dataframe(spark, "key bigint, id bigint, valid_from_date date", rows)


def test_validity_intervals_in_date_order(log):
    expired_rows = [(key, FEB_29, "N") for key in (1, 2, 5, 8)] + [(3, JAN_31, "N")]
    active_rows = [(key, OPEN_END_DATE, "Y") for key in (4, 6, 7, 9)]
    assert_same_rows(
        with_validity(log, "id", "key").drop("id", "valid_from_date"),
        expired_rows + active_rows,
    )


def test_validity_intervals_in_key_order_overlap_after_backdated_change(log):
    flagged_df = flag_overlaps(
        with_validity_in_key_order(log, "id", "key", inactive="F"), "id"
    )
    assert_same_rows(
        flagged_df.filter("id = 30 OR has_overlap").drop("id", "valid_from_date"),
        [
            (3, FEB_29, "F", True),
            (7, JAN_31, "F", False),
            (8, OPEN_END_DATE, "Y", True),
        ],
    )


def test_as_of_join_returns_version_valid_on_event_date(spark, log):
    expected = [
        (10, FEB_29, 1),
        (10, MAR_1, 4),
        (20, MAR_1, 6),
        (30, date(2020, 2, 15), 8),
    ]
    expected += [
        (40, date(2020, 3, 31), None),
        (99, MAR_1, None),
        (None, MAR_1, None),
        (10, None, None),
    ]
    events_df = make_dataframe(
        spark, "id bigint, day date", [case[:2] for case in expected]
    )
    assert_same_rows(
        as_of_join(
            events_df, log, "id", {"day": "valid_from_date"}, ["key"], {"key": "key"}
        ),
        expected,
    )


def test_get_latest_per_key_does_not_mix_values_across_rows(spark):
    versions = [(1, 1, 9, "old"), (1, 2, None, "x"), (1, 2, 1, None), (1, 2, 1, None)]
    df = make_dataframe(spark, "id int, at int, filed int, name string", versions)
    assert_same_rows(get_latest_per_key(df, ["id"], ["at", "filed"]), [(1, 2, 1, None)])


def test_periods_with_equal_values_merge_only_when_consecutive(spark):
    periods = [(1, START, None), (1, FEB_1, None), (1, MAR_1, ""), (1, APR_1, None)]
    periods_df = make_dataframe(
        spark, "id int, valid_from_date date, v string", periods
    )
    assert_same_rows(
        merge_unchanged_periods(periods_df, "id", ["v"]),
        [
            (1, START, FEB_29, None, 2),
            (1, MAR_1, date(2020, 3, 31), "", 1),
            (1, APR_1, OPEN_END_DATE, None, 1),
        ],
    )


def test_change_detection_is_null_safe(spark):
    versions = [
        (1, 1, None),
        (1, 2, "a"),
        (1, 3, "a"),
        (1, 4, None),
        (2, 1, "a"),
        (2, 2, None),
    ]
    df = make_dataframe(spark, "id int, at int, v string", versions)
    assert_same_rows(
        detect_field_changes(df, "id", ["at"], ["v"]),
        [(1, 2, "v", None, "a"), (1, 4, "v", "a", None), (2, 2, "v", "a", None)],
    )
    assert_same_rows(reverted_edits(df, "id", "at", ["v"]), [(1, "v", 4, 2, "a", None)])
