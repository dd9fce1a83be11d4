"""Validity intervals: the non-overlapping date ranges during which each version of a key is in effect.

Once versions are converted to intervals, finding an event's version is a join with at most one match, with no
sorting or grouping of the events. An interval over the date column ``d`` has the inclusive bounds ``d_first`` and
``d_last``. Only one version per key and combination of dates can be in effect, so versions are deduplicated
first, and every window's size is bounded by the number of distinct date combinations.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    expr,
    first,
    last,
    lead,
    row_number,
    struct,
    when,
)

from starhouse.functions.dates import period_end_date
from starhouse.operators.versions import get_latest_per_key


def build_validity_intervals(
    versions: DataFrame, keys: Sequence[str], start_col: str, order_by: Sequence[str]
) -> DataFrame:
    """Compute the date range in which each version is the latest by ``order_by`` of those that have started."""
    latest_first = Window.partitionBy(*keys).orderBy(*map(desc, order_by))
    superseded_on = F.min(start_col).over(
        latest_first.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        get_latest_per_key(versions, [*keys, start_col], order_by)
        .withColumns(
            {
                f"{start_col}_first": col(start_col),
                f"{start_col}_last": period_end_date(superseded_on),
            }
        )
        .filter(f"{start_col}_first <= {start_col}_last")
    )


def build_bitemporal_intervals(
    versions: DataFrame,
    keys: Sequence[str],
    valid_col: str,
    known_col: str,
    tie_break: Sequence[str],
) -> DataFrame:
    """Compute the valid-time (``valid_col``) and transaction-time (``known_col``) intervals of each version.

    For a pair of dates, the effective version is the latest one valid and known by then, ordered by ``valid_col``,
    ``known_col`` and ``tie_break``. A key's versions are processed in arrival order. Each new version opens two
    intervals: its own, which ends where the next version known so far begins, and a truncated one for its
    predecessor. There are therefore at most twice as many intervals as versions::

        known ^      |    |
              |  1   | 2  |  3     Backdated version 2 arrives and truncates 1 again.
              +------+----+
              |  1        |  3     Version 3 arrives and truncates 1.
              +-----------+-----
              |  1
              +-----------------> valid
    """
    deduplicated = get_latest_per_key(
        versions, [*keys, valid_col, known_col], tie_break
    )
    by_arrival = Window.partitionBy(*keys).orderBy(known_col, valid_col)
    numbered = deduplicated.select(
        *keys,
        struct(*versions.columns).alias("version"),
        struct(
            col(valid_col).alias("valid"),
            (row_number().over(by_arrival) - 1).alias("turn"),
        ).alias("own"),
        count("*")
        .over(
            by_arrival.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        )
        .alias("turns"),
    )
    interval_starts = _with_earlier_neighbours(numbered, keys).selectExpr(
        *keys,
        "own.turn",
        f"version.{known_col} AS since",
        "stack(2, own.turn, above.valid, version, below.turn, own.valid, NULL) AS (owner, until, version)",
    )
    by_version = Window.partitionBy(*keys, "owner").orderBy("turn")
    return (
        interval_starts.filter("owner IS NOT NULL")
        .withColumns(
            {
                "version": first("version").over(by_version),
                "replaced": lead("since").over(by_version),
            }
        )
        .select(
            "version.*",
            col(f"version.{valid_col}").alias(f"{valid_col}_first"),
            period_end_date(col("until")).alias(f"{valid_col}_last"),
            col("since").alias(f"{known_col}_first"),
            period_end_date(col("replaced")).alias(f"{known_col}_last"),
        )
        .filter(
            f"{valid_col}_first <= {valid_col}_last AND {known_col}_first <= {known_col}_last"
        )
    )


def _with_earlier_neighbours(versions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add each version's predecessor (``below``) and successor (``above``) among versions that arrived earlier.

    Versions are ordered by ``own``, a (valid, turn) struct in which ``turn`` is the arrival index. The preceding
    indices decompose into one block per set bit of that index. With one window per bit, a key with n versions
    produces O(n log n) rows regardless of arrival order.
    """
    exploded = versions.withColumn(
        "bit", expr("explode(sequence(0, length(bin(turns - 1)) - 1))")
    )
    exploded = exploded.withColumns(
        {
            "version": expr("IF(bit = 0, version, NULL)"),
            "block": expr("shiftright(own.turn, bit + 1)"),
            "is_later": expr("getbit(own.turn, bit) = 1"),
        }
    )
    by_block = Window.partitionBy(*keys, "bit", "block")
    by_version = Window.partitionBy(*keys, "own")
    nearest = last(when(~col("is_later"), col("own")), ignorenulls=True)
    windows = {"below": by_block.orderBy("own"), "above": by_block.orderBy(desc("own"))}
    return (
        exploded.withColumns(
            {
                name: when(col("is_later"), nearest.over(window))
                for name, window in windows.items()
            }
        )
        .withColumns(
            {
                "below": F.max("below").over(by_version),
                "above": F.min("above").over(by_version),
            }
        )
        .filter("bit = 0")
    )
