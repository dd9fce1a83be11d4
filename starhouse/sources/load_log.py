"""Tracks which days a job has loaded, so that the next run can resume from there."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Row, SparkSession

from starhouse.days import Days
from starhouse.sources.folders import glob
from starhouse.sources.schemas import DATE, FLAG, ID, INT, columns

_ENTRY_SCHEMA = columns(
    entry=INT, is_loaded=FLAG, first_day=DATE, last_day=DATE, stamp=ID
)


@dataclass(frozen=True)
class LoadLog:
    """An append-only Parquet log with one row per date range that a run loaded or marked for reload.

    It grows with the number of runs and days, not with data volume. Days without rows are also recorded.
    A day can be recorded with a fingerprint (``stamp``) of its source files for later change detection.
    """

    spark: SparkSession
    root: str

    def loaded(self) -> Days:
        """Return the days whose latest entry marks them as loaded."""
        days = Days()
        for entry in self.entries():
            span = Days.between(entry.first_day, entry.last_day)
            days = days | span if entry.is_loaded else days - span
        return days

    def record(self, days: Days) -> None:
        """Mark ``days`` as loaded. Call this after all their writes have succeeded."""
        self._append([(True, *span, None) for span in days.spans])

    def stamps(self) -> dict[date, int]:
        """Return the latest fingerprint recorded for each day."""
        return {
            entry.first_day: entry.stamp
            for entry in self.entries()
            if entry.stamp is not None
        }

    def outdated(self, fingerprints: Mapping[date, int]) -> dict[date, int]:
        """Return the ``fingerprints`` that are new or differ from the latest one recorded for their day."""
        return (
            dict(fingerprints.items() - self.stamps().items()) if fingerprints else {}
        )

    def record_stamps(self, fingerprints: Mapping[date, int]) -> None:
        """Mark days as loaded, like :meth:`record`, and store the fingerprints of their source files."""
        self._append(
            [
                (True, day, day, fingerprint)
                for day, fingerprint in sorted(fingerprints.items())
            ]
        )

    def reopen(self, days: Days) -> None:
        """Mark ``days`` for reload. Call this before rewriting them so that an interrupted run is recoverable."""
        self._append([(False, *span, None) for span in days.spans])

    def entries(self) -> list[Row]:
        """Return all entries, oldest first."""
        entries = (
            self.spark.read.schema(_ENTRY_SCHEMA).parquet(self.root).collect()
            if self._files()
            else []
        )
        return sorted(entries, key=lambda entry: (entry.entry, entry.first_day))

    def _files(self) -> list[str]:
        """List the log's data files, one per entry number."""
        return glob(self.spark, f"{self.root}/part-*")

    def _append(self, spans: Sequence[tuple[bool, date, date, int | None]]) -> None:
        if not spans:
            return
        entry_number = len(self._files()) + 1
        values_sql = ", ".join(
            f"({entry_number}, {is_loaded}, DATE '{first_day}', DATE '{last_day}', bigint({'NULL' if fingerprint is None else fingerprint}))"
            for is_loaded, first_day, last_day, fingerprint in spans
        )
        self.spark.sql(f"VALUES {values_sql}").toDF(*_ENTRY_SCHEMA.names).coalesce(
            1
        ).write.parquet(self.root, mode="append")
