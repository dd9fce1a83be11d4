from __future__ import annotations

from datetime import date, timedelta

from hypothesis import given
from hypothesis import strategies as st

from starhouse.days import ALL_DAYS, Days
from tests.builders import make_dataframe

MONTH = [date(2020, 2, 10) + timedelta(days=offset) for offset in range(30)]
day_sets = st.sets(st.sampled_from(MONTH))


@given(day_sets, day_sets)
def test_days_behave_like_sets(left, right):
    a, b = Days.of(left), Days.of(right)
    assert (a | b, a & b, a - b) == (
        Days.of(left | right),
        Days.of(left & right),
        Days.of(left - right),
    )
    assert len(a) == len(left)
    assert {day for day in MONTH if day in a} == left


def test_open_ended_and_empty_ranges():
    assert (
        ALL_DAYS - Days.through(MONTH[3])
        == Days.after(MONTH[3])
        == Days.since(MONTH[4])
    )
    assert not ALL_DAYS - ALL_DAYS
    assert not Days.between(MONTH[4], MONTH[3])


def test_filtering_date_column_matches_set_intersection(spark):
    df = make_dataframe(spark, "day date", [(day,) for day in [*MONTH, None]])
    for days in (
        Days(),
        ALL_DAYS,
        Days.of(MONTH[::3]) | Days.since(MONTH[20]) | Days.before(MONTH[2]),
    ):
        assert Days.found_in(df.filter(days.holds("day")), "day") == days & Days.of(
            MONTH
        )
