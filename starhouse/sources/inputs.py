"""Typed raw input tables for the warehouse jobs."""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date
from functools import partial
from threading import Lock
from typing import NamedTuple, TypeVar

from pyspark.sql import DataFrame, SparkSession

from starhouse.days import ALL_DAYS, Days
from starhouse.operators.tables import conform_to_schema, union_by_name
from starhouse.session import run_concurrently
from starhouse.sources.schemas import DAILY_TABLES, INPUT_TABLES

T = TypeVar("T")

# The last day of historical data: snapshots are as of this date, and daily loads start the day after.
DEFAULT_CUTOFF = date(2019, 12, 31)


class Delivery(NamedTuple):
    """A named source feed, the ``tables`` built from it, and a fingerprint of each day's files."""

    name: str
    tables: Sequence[str]
    stamps: Mapping[date, int]


class Inputs:
    """Provides the raw tables by name, as in ``inputs["sales_orders"]``, and their snapshot cutoff date.

    Tables are opened lazily and rejected if they lack a declared column. Each table's file listing is cached
    until the next load begins.
    """

    def __init__(
        self,
        spark: SparkSession,
        open_table: Callable[[str], DataFrame],
        cutoff: date = DEFAULT_CUTOFF,
    ):
        self.spark = spark
        self.cutoff = cutoff
        self._open_table = open_table
        self._opened: dict[Hashable, object] = {}
        self._locks: dict[Hashable, Lock] = {}
        self._loads, self._loads_lock = 0, Lock()

    @classmethod
    def from_parquet(
        cls, spark: SparkSession, folder: str, cutoff: date = DEFAULT_CUTOFF
    ) -> Inputs:
        """Read each table from the Parquet file or folder ``<folder>/<table>.parquet``."""
        return cls(
            spark, lambda name: spark.read.parquet(f"{folder}/{name}.parquet"), cutoff
        )

    def __getitem__(self, name: str) -> DataFrame:
        return self._once(
            name,
            lambda: conform_to_schema(self._open_table(name), INPUT_TABLES[name], name),
        )

    @contextmanager
    def reopened(self) -> Iterator[None]:
        """Invalidate cached tables to pick up the current files. Nested and concurrent contexts share one cache."""
        with self._loads_lock:
            if not self._loads:
                self._opened.clear()
            self._loads += 1
        try:
            yield
        finally:
            with self._loads_lock:
                self._loads -= 1

    def open_all(self, days: Days) -> None:
        """Open every table for a load of ``days``, so that a missing table or column fails before any write."""
        static_loaders = (
            partial(self.__getitem__, name)
            for name in INPUT_TABLES
            if name not in DAILY_TABLES
        )
        run_concurrently(
            self.spark,
            *static_loaders,
            *(partial(self.filed, name, days) for name in DAILY_TABLES),
        )

    def filed(self, name: str, days: Days) -> DataFrame:
        """Return the rows of a daily table whose ``file_date`` is in ``days``."""
        return self[name].filter(days.holds("file_date"))

    def filing_days(self, within: Days = ALL_DAYS) -> Days:
        """Return the file dates for which any daily table has rows."""
        tables = run_concurrently(
            self.spark, *(partial(self.filed, name, within) for name in DAILY_TABLES)
        )
        return Days.found_in(
            union_by_name(df.select("file_date") for df in tables), "file_date"
        )

    def item_records(self) -> DataFrame:
        """Return the raw stock item records. Unlike ``stock_items``, these may have duplicate or null IDs."""
        return self["stock_items"]

    def deliveries(self) -> list[Delivery]:
        """Return metadata about the tables' source files. Plain tables have none."""
        return []

    def replacing(self, **tables: DataFrame) -> Inputs:
        """Return a view of these inputs with the named tables overridden."""
        return DerivedInputs(
            self, lambda name: tables[name] if name in tables else self[name]
        )

    def _once(self, key: Hashable, loader: Callable[[], T]) -> T:
        """Return the cached value for ``key``, calling ``loader`` only once even under concurrent access."""
        with self._locks.setdefault(key, Lock()):
            if (cached := self._opened.get(key)) is None:
                cached = self._opened[key] = loader()
            return cached


class DerivedInputs(Inputs):
    """Inputs that delegate some tables to ``base``. Reopening them also reopens ``base``."""

    def __init__(self, base: Inputs, open_table: Callable[[str], DataFrame]):
        super().__init__(base.spark, open_table, base.cutoff)
        self._base = base

    @contextmanager
    def reopened(self) -> Iterator[None]:
        with self._base.reopened(), super().reopened():
            yield
