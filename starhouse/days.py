"""Sets of calendar dates, used to track load ranges, logged dates and pending dates."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import collect_set, expr

ONE_DAY = timedelta(days=1)


@dataclass(frozen=True)
class Days:
    """An immutable set of dates, stored as sorted, disjoint, inclusive ranges."""

    spans: tuple[tuple[date, date], ...] = ()

    @classmethod
    def of(cls, days: Days | date | Iterable[date]) -> Days:
        """Convert a date or an iterable of dates to ``Days``. An existing instance is returned unchanged."""
        if isinstance(days, Days):
            return days
        return cls._merged(
            (day, day) for day in ([days] if isinstance(days, date) else days)
        )

    @classmethod
    def found_in(cls, df: DataFrame, column: str) -> Days:
        """Collect the distinct dates in a column. The result size is bounded by the date range, not the row count."""
        return cls.of(df.select(column).distinct().agg(collect_set(column)).first()[0])

    @classmethod
    def between(cls, first: date, last: date) -> Days:
        return cls(((first, last),) if first <= last else ())

    @classmethod
    def through(cls, last: date) -> Days:
        return cls.between(date.min, last)

    @classmethod
    def since(cls, first: date) -> Days:
        return cls.between(first, date.max)

    @classmethod
    def before(cls, day: date) -> Days:
        return cls.through(day - ONE_DAY) if day > date.min else cls()

    @classmethod
    def after(cls, day: date) -> Days:
        return cls.since(day + ONE_DAY) if day < date.max else cls()

    @classmethod
    def _merged(cls, spans: Iterable[tuple[date, date]]) -> Days:
        merged: list[tuple[date, date]] = []
        for first, last in sorted(span for span in spans if span[0] <= span[1]):
            if merged and first - merged[-1][1] <= ONE_DAY:
                merged[-1] = (merged[-1][0], max(last, merged[-1][1]))
            else:
                merged.append((first, last))
        return cls(tuple(merged))

    @property
    def first(self) -> date:
        return self.spans[0][0]

    @property
    def last(self) -> date:
        return self.spans[-1][1]

    def __len__(self) -> int:
        return sum((last - first).days + 1 for first, last in self.spans)

    def __contains__(self, day: date) -> bool:
        return any(first <= day <= last for first, last in self.spans)

    def __or__(self, other: Days) -> Days:
        return self._merged(self.spans + other.spans)

    def __and__(self, other: Days) -> Days:
        return self._merged(
            (max(a[0], b[0]), min(a[1], b[1])) for a in self.spans for b in other.spans
        )

    def __sub__(self, other: Days) -> Days:
        remaining = self
        for first, last in other.spans:
            remaining &= Days.before(first) | Days.after(last)
        return remaining

    def holds(self, column: str, listed_days: int = 1) -> Column:
        """Build a membership predicate for a date column that supports partition and Parquet row group pruning.

        Ranges of up to ``listed_days`` days share a single IN list. Each longer range evaluates the column twice.
        """
        if self == ALL_DAYS:
            return expr(f"{column} IS NOT NULL")
        date_literals, predicates = [], []
        for first, last in self.spans:
            if (num_days := (last - first).days + 1) <= listed_days:
                date_literals += [
                    f"DATE '{first + offset * ONE_DAY}'" for offset in range(num_days)
                ]
            else:
                predicates.append(
                    f"({column} >= DATE '{first}' AND {column} <= DATE '{last}')"
                )
        if date_literals:
            predicates.insert(0, f"{column} IN ({', '.join(date_literals)})")
        return expr(" OR ".join(predicates) or "false")


ALL_DAYS = Days.between(date.min, date.max)
