"""Left joins for enrichment: lookup, interval and as-of joins.

Adaptive query execution splits skewed keys on the left side, so every join here uses a compatible plan: a plain
shuffle, or a broadcast of a side whose size has been checked.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, collect_set, expr, sort_array

from starhouse.operators.spells import (
    build_bitemporal_intervals,
    build_validity_intervals,
)

# A key that changed on more days than this has its timeline bucketed into slots.
SHORT_HISTORY = 16

# Maximum row count for broadcasting: tens of megabytes for a few fixed-width columns.
BROADCAST_ROWS = 1_000_000


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Mapping[str, str],
    columns: Mapping[str, str],
) -> DataFrame:
    """Add ``columns`` (new name: lookup column) from the lookup row matching ``on`` (left column: lookup key).

    Rows with a null or unmatched join key are kept, with nulls in the added columns. Keys of different numeric
    types are compared by value, so the decimal 2.0 matches key 2 and 2.5 has no match.
    """
    return _left_join(
        rows,
        lookup,
        [(left_col, "=", right_col) for left_col, right_col in on.items()],
        columns,
    )


def prepare_for_skew_join(lookup: DataFrame) -> DataFrame:
    """Rebalance a lookup that is already partitioned by its join key before joining it to skewed data.

    Otherwise Spark reuses the partitioning, and can neither measure the lookup's size nor split a hot key on the
    other side.
    """
    return lookup.hint("rebalance")


def broadcast_if_small(lookup: DataFrame, rows: int | None = None) -> DataFrame:
    """Broadcast a lookup of a few fixed-width columns if it is small enough, and rebalance it otherwise.

    ``rows`` is the row count, computed if omitted. Spark greatly overestimates the size of a heavily filtered
    lookup and would shuffle the large side first.
    """
    is_small = (lookup.count() if rows is None else rows) <= BROADCAST_ROWS
    return broadcast(lookup) if is_small else prepare_for_skew_join(lookup)


def interval_join(
    events: DataFrame,
    intervals: DataFrame,
    on: Mapping[str, str],
    days: Mapping[str, str],
    columns: Mapping[str, str],
) -> DataFrame:
    """Like :func:`lookup_join`, but each date in ``days`` (event column: ``d``) must also fall within an interval.

    The interval runs from ``d_first`` through ``d_last``. An event is compared with every interval of its key,
    which suits lookups that rarely change. Use :func:`as_of_join` where a key can have a long history.
    """
    bounds = [(left_col, ">=", f"{prefix}_first") for left_col, prefix in days.items()]
    bounds += [(left_col, "<=", f"{prefix}_last") for left_col, prefix in days.items()]
    return _left_join(
        events,
        intervals,
        [*((left_col, "=", key) for left_col, key in on.items()), *bounds],
        columns,
    )


def _left_join(
    rows: DataFrame,
    lookup: DataFrame,
    predicates: Sequence[tuple[str, str, str]],
    columns: Mapping[str, str],
) -> DataFrame:
    renamed = lookup.selectExpr(
        *(
            f"{right_col} AS _operand{i}"
            for i, (_, _, right_col) in enumerate(predicates)
        ),
        *(f"{right_col} AS _new_{name}" for name, right_col in columns.items()),
    )
    condition = expr(
        " AND ".join(
            f"{left_col} {op} _operand{i}"
            for i, (left_col, op, _) in enumerate(predicates)
        )
    )
    left_cols = [name for name in rows.columns if name not in columns]
    return rows.join(renamed, condition, "left").selectExpr(
        *left_cols, *(f"_new_{name} AS {name}" for name in columns)
    )


def as_of_join(
    events: DataFrame,
    versions: DataFrame,
    on: str,
    days: Mapping[str, str],
    tie_break: Sequence[str],
    columns: Mapping[str, str],
) -> DataFrame:
    """Add ``columns`` (new name: version column) from the version of join key ``on`` in effect for each event.

    ``days`` maps each event date to a version date that must be on or before it. One pair gives a point-in-time
    join; two give a bitemporal one, such as "valid by the order date and known by the load date". The latest
    qualifying version is selected, ordered by those dates and then by ``tie_break``. Every event is returned
    exactly once, with nulls if no version qualifies. ``columns`` may include the version's interval bounds.

    The timeline of a key with a long history is bucketed into slots, which become part of the join key. This
    distributes its events across tasks and compares each event with only the few intervals in its slot.
    """
    date_cols = list(days.values())
    required = {on, *date_cols, *tie_break, *columns.values()}
    versions = versions.selectExpr(
        *(name for name in versions.columns if name in required)
    ).dropna(subset=[on, *date_cols])
    if len(date_cols) == 1:
        intervals = build_validity_intervals(
            versions, [on], date_cols[0], [*date_cols, *tie_break]
        )
    else:
        intervals = build_bitemporal_intervals(versions, [on], *date_cols, tie_break)
    timelines = broadcast_if_small(compute_timeline_slots(versions, on, date_cols))
    slotted_events = events.join(timelines, on, "left").selectExpr(
        *events.columns, f"{_slot(days)} AS _slot"
    )
    slotted_intervals = explode_to_slots(
        intervals.join(timelines, on, "left"), date_cols
    )
    return interval_join(
        slotted_events, slotted_intervals, {on: on, "_slot": "_slot"}, days, columns
    ).drop("_slot")


def compute_timeline_slots(
    versions: DataFrame, on: str, date_cols: Sequence[str]
) -> DataFrame:
    """Compute the bucketing range (``_from``, ``_to``) and slot ``_width`` for each key with a long history.

    The slot count never exceeds the key's number of distinct change dates. Slots cover the interquartile range
    (IQR) of those dates plus one IQR on either side, so outliers fall into the first or last slot and add no slots.
    """
    change_days = sort_array(
        collect_set(expr(f"unix_date({_earliest_date_sql(date_cols)})"))
    ).alias("days")
    return (
        versions.groupBy(on)
        .agg(change_days)
        .filter(f"size(days) > {SHORT_HISTORY}")
        .selectExpr(
            "*",
            "days[int(size(days) / 4)] AS early",
            "days[int(3 * size(days) / 4)] AS late",
        )
        .selectExpr(
            on,
            "greatest(array_min(days), 2 * early - late) AS _from",
            "least(array_max(days), 2 * late - early) AS _to",
            "size(days) AS days",
        )
        .selectExpr(on, "_from", "_to", "ceil((_to - _from + 1) / days) AS _width")
    )


def explode_to_slots(intervals: DataFrame, date_cols: Sequence[str]) -> DataFrame:
    """Explode intervals into one row per overlapping ``_slot``. The input must include its key's timeline columns."""
    first_slot, last_slot = (
        _slot([f"{name}_{bound}" for name in date_cols]) for bound in ("first", "last")
    )
    return intervals.selectExpr(
        "*", f"explode(sequence({first_slot}, {last_slot})) AS _slot"
    )


def _slot(date_cols: Iterable[str]) -> str:
    """Build SQL for the slot index of the earliest of ``date_cols``. Keys with a short history use a single slot."""
    return f"coalesce((least(greatest(unix_date({_earliest_date_sql([*date_cols])}), _from), _to) - _from) div _width, 0)"


def _earliest_date_sql(date_cols: Sequence[str]) -> str:
    return f"least({', '.join(date_cols)})" if len(date_cols) > 1 else date_cols[0]
