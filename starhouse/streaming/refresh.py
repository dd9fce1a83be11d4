"""Incrementally refresh the star schema as inputs arrive, keeping it equivalent to a batch load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_set, regexp_extract
from pyspark.sql.streaming import StreamingQuery

from starhouse.days import ALL_DAYS, Days
from starhouse.sources.day_table import DayTable
from starhouse.sources.inputs import DerivedInputs, Inputs
from starhouse.sources.schemas import DAILY_TABLES, INPUT_TABLES
from starhouse.streaming.runner import RunConfig, read_path_stream
from starhouse.warehouse.loads import Loader
from starhouse.warehouse.store import Warehouse

_TABLE_AND_DAY_PATTERN = r"/(\w+)/file_date=([0-9]{4}-[0-9]{2}-[0-9]{2})/[^/]+\z"


def inbox_table(spark: SparkSession, inbox: str, name: str) -> DayTable:
    """Return the daily table backed by incoming Parquet files in the ``<inbox>/<name>/file_date=DAY`` partitions."""
    return DayTable(spark, f"{inbox}/{name}", INPUT_TABLES[name], "file_date")


class InboxInputs(DerivedInputs):
    """Inputs that read daily tables from an inbox with partition pruning, and all others from ``static_inputs``."""

    def __init__(self, static_inputs: Inputs, inbox: str):
        self._daily = {
            name: inbox_table(static_inputs.spark, inbox, name) for name in DAILY_TABLES
        }
        super().__init__(
            static_inputs,
            lambda name: (
                self.filed(name, ALL_DAYS)
                if name in self._daily
                else static_inputs[name]
            ),
        )

    def filed(self, name: str, days: Days) -> DataFrame:
        return self._once((name, days), lambda: self._daily[name].read(days))

    def filing_days(self, within: Days = ALL_DAYS) -> Days:
        days = Days()
        for table in self._daily.values():
            days |= table.days()
        return days & within


def refresh_warehouse(
    static_inputs: Inputs, inbox: str, warehouse: Warehouse, run_config: RunConfig
) -> StreamingQuery:
    """Load new orders, lines and changes from each :func:`inbox_table`; ``static_inputs`` provides the other tables.

    The stream reads only the paths of new files, which identify the affected tables and dates. Idempotent batch
    loads then rebuild the data that depends on those dates, so there is no streaming state. Files that arrive during
    a batch are reconciled by the next one. The first batch also backfills the warehouse if it has not been built.
    """
    loader = Loader(InboxInputs(static_inputs, inbox), warehouse)

    def process_batch(batch: DataFrame, _: int) -> None:
        days_by_table = batch.groupBy("table").agg(collect_set("file_date")).collect()
        if static_inputs.cutoff in warehouse.log.loaded():
            loader.absorb({table: Days.of(days) for table, days in days_by_table})
        else:
            loader.backfill()

    table, day = (
        regexp_extract("path", _TABLE_AND_DAY_PATTERN, group) for group in (1, 2)
    )
    files = read_path_stream(static_inputs.spark, inbox, ".parquet").filter(
        table.isin(*DAILY_TABLES)
    )
    return run_config.start(
        files.select(table.alias("table"), day.try_cast("date").alias("file_date")),
        process_batch,
    )
