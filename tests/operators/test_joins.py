from __future__ import annotations

import random
from datetime import date, timedelta
from decimal import Decimal

import pytest

from starhouse.functions.dates import OPEN_END_DATE
from starhouse.operators import joins
from starhouse.operators.joins import (
    as_of_join,
    explode_to_slots,
    compute_timeline_slots,
    lookup_join,
)
from starhouse.operators.spells import build_bitemporal_intervals
from tests.builders import make_dataframe
from tests.comparison import assert_same_rows

VERSION_SCHEMA = "member int, valid date, known date, key int"
EVENT_SCHEMA = "member int, valid_on date, known_on date"


def day(offset: int) -> date:
    """Return 1969-12-01 plus `offset` days, so tests cover both negative and positive epoch days."""
    return date(1969, 12, 1) + timedelta(days=offset)


def generate_version_histories(rng: random.Random) -> list[tuple]:
    """Generate member versions that arrive randomly, in order, in reverse, all at once, or after a far-future one."""
    offsets_by_member = {
        1: [(rng.randrange(60), rng.randrange(60)) for _ in range(1100)],
        2: [(rng.randrange(60), rng.randrange(60)) for _ in range(70)],
        3: [(i, i) for i in range(60)],
        4: [(60 - i, i) for i in range(60)],
        5: [(i, 30) for i in range(60)],
        6: [(40_000, 0), *((i, i + 1) for i in range(60))],
        **{
            6 + size: [(rng.randrange(60), rng.randrange(60)) for _ in range(size)]
            for size in range(1, 10)
        },
    }
    rows = [
        (member, day(valid), day(known))
        for member, history in offsets_by_member.items()
        for valid, known in history
    ]
    rows += [
        (None, day(0), day(0)),
        (3, None, day(0)),
        (7, OPEN_END_DATE, day(5)),
        (8, day(5), OPEN_END_DATE),
    ]
    return [(*row, key) for key, row in enumerate(rows)]


def generate_events(rng: random.Random) -> list[tuple]:
    days = [*map(day, range(-2, 64)), day(50_000), OPEN_END_DATE, None]
    return [
        (rng.choice([*range(1, 17), None]), rng.choice(days), rng.choice(days))
        for _ in range(6000)
    ]


def brute_force_version_lookup(
    versions: list[tuple], member: int | None, *days: date | None
) -> int | None:
    candidates = [
        (*version[1 : 1 + len(days)], version[-1])
        for version in versions
        if member is not None and version[0] == member
        if all(
            start and as_of and start <= as_of
            for start, as_of in zip(version[1:], days)
        )
    ]
    return max(candidates)[-1] if candidates else None


@pytest.mark.parametrize(
    "days", [{"valid_on": "valid"}, {"valid_on": "valid", "known_on": "known"}], ids=len
)
@pytest.mark.parametrize("broadcast_rows", [joins.BROADCAST_ROWS, 0])
def test_as_of_join_matches_brute_force(spark, monkeypatch, days, broadcast_rows):
    monkeypatch.setattr(joins, "BROADCAST_ROWS", broadcast_rows)
    rng = random.Random(broadcast_rows)
    versions = generate_version_histories(rng)
    events = generate_events(rng)
    events_df = make_dataframe(spark, EVENT_SCHEMA, events)
    versions_df = make_dataframe(spark, VERSION_SCHEMA, versions)
    joined_df = as_of_join(
        events_df, versions_df, "member", days, ["key"], {"key": "key"}
    )
    assert_same_rows(
        joined_df,
        [
            (*event, brute_force_version_lookup(versions, *event[: 1 + len(days)]))
            for event in events
        ],
    )


def test_bitemporal_interval_count_is_linear_in_version_count(spark):
    versions_df = make_dataframe(
        spark, VERSION_SCHEMA, generate_version_histories(random.Random(1))
    ).dropna()
    intervals_df = build_bitemporal_intervals(
        versions_df, ["member"], "valid", "known", ["key"]
    )
    interval_counts = dict(intervals_df.groupBy("member").count().collect())
    assert all(
        interval_counts[member] <= 2 * count
        for member, count in versions_df.groupBy("member").count().collect()
    )


def test_long_history_with_extreme_dates_scales_linearly(spark):
    rng = random.Random(2)
    history = [(day(i), day(i + rng.choice([0] * 9 + [30]))) for i in range(20_000)]
    history += [
        (date.min, day(9)),
        (day(9), date.min),
        (OPEN_END_DATE, day(0)),
        (OPEN_END_DATE, OPEN_END_DATE),
    ]
    rows = [(1, *days, key) for key, days in enumerate(history)]
    versions_df = make_dataframe(spark, VERSION_SCHEMA, rows)
    date_cols = ["valid", "known"]

    intervals_df = build_bitemporal_intervals(
        versions_df, ["member"], *date_cols, ["key"]
    )
    assert (
        "collect_list"
        not in intervals_df._jdf.queryExecution().optimizedPlan().toString()
    )
    timelines_df = compute_timeline_slots(versions_df, "member", date_cols)
    assert explode_to_slots(
        intervals_df.join(timelines_df, "member"), date_cols
    ).count() < 4 * len(rows)

    days = [date.min, OPEN_END_DATE, *(day(rng.randrange(20_000)) for _ in range(10))]
    events = [(1, valid_on, known_on) for valid_on in days for known_on in days]
    date_col_mapping = {"valid_on": "valid", "known_on": "known"}
    joined_df = as_of_join(
        make_dataframe(spark, EVENT_SCHEMA, events),
        versions_df,
        "member",
        date_col_mapping,
        ["key"],
        {"key": "key"},
    )
    assert_same_rows(
        joined_df,
        [(*event, brute_force_version_lookup(rows, *event)) for event in events],
    )


def test_as_of_join_without_versions_keeps_every_event(spark):
    events_df = make_dataframe(spark, EVENT_SCHEMA, [(1, day(0), day(0))] * 2)
    joined_df = as_of_join(
        events_df,
        make_dataframe(spark, VERSION_SCHEMA, []),
        "member",
        {"valid_on": "valid"},
        ["key"],
        {"key": "key"},
    )
    assert_same_rows(joined_df, [(1, day(0), day(0), None)] * 2)


def test_lookup_join_matches_keys_by_numeric_value(spark):
    codes = [Decimal("2.0"), Decimal("2.5"), Decimal("9.0"), None]
    lookup_df = make_dataframe(spark, "id bigint, name string", [(2, "b"), (3, "c")])
    joined_df = lookup_join(
        make_dataframe(spark, "code decimal(4,1)", zip(codes)),
        lookup_df,
        {"code": "id"},
        {"label": "name"},
    )
    assert_same_rows(joined_df, list(zip(codes, ["b", None, None, None])))
