"""Warehouse loads: an initial historical load followed by incremental daily loads.

Every load takes one day or any set of days and runs them as one Spark job, with the same result as loading
them one at a time. Reloading a day overwrites it.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial, wraps

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit

from starhouse.days import ALL_DAYS, Days
from starhouse.landing.lake import Lake
from starhouse.landing.staging import LakeInputs
from starhouse.operators.tables import conform_to_schema, union_by_name
from starhouse.plans.attributes import GEOGRAPHY_LEVELS
from starhouse.plans.calendar import generate_calendar_gap_rows
from starhouse.plans.dimensions import (
    CUSTOMER,
    DIMENSIONS,
    ITEMS_VALID_FROM,
    SUPPLIER,
    Dimension,
    build_keyed_versions,
    build_stock_item_dimension,
)
from starhouse.plans.facts import (
    KeyLookup,
    SnapshotKeyLookup,
    build_daily_facts,
    build_history_facts,
    build_item_bridge,
)
from starhouse.session import checkpoint, materialize, run_concurrently
from starhouse.sources.day_table import count_rows_per_day
from starhouse.sources.file_tree import DIMS, FileTree
from starhouse.sources.folders import empty_dataframe
from starhouse.sources.inputs import Delivery, Inputs
from starhouse.sources.load_log import LoadLog
from starhouse.sources.schemas import CALENDAR, DAILY_TABLES
from starhouse.warehouse.store import DATES, STOCK_ITEMS, Warehouse

# Loads of at most this many days reference few members, so the dimensions are pre-filtered to those members.
_SHORT_LOAD_DAYS = 31


def on_current_files(load: Callable) -> Callable:
    """Decorate a function that takes a :class:`Loader` so it reads the input files present when it is called."""

    @wraps(load)
    def wrapper(loader: Loader, *args, **kwargs):
        with loader.inputs.reopened():
            return load(loader, *args, **kwargs)

    return wrapper


@dataclass(frozen=True)
class Loader:
    """Loads dimensions and facts from ``inputs`` into ``warehouse``.

    Lake inputs track which days' files changed after loading, and the nightly loads reprocess those days first.
    Plain tables have no change tracking, so days with late data must be passed to :meth:`reload` or :meth:`absorb`.
    """

    inputs: Inputs
    warehouse: Warehouse

    def build(self, calendar: DataFrame | None = None) -> None:
        """Build the star schema as of the inputs' cutoff and set the process date to the next day.

        If no ``calendar`` is given, the date dimension is generated for the date range of the orders.
        All inputs are validated against their declared columns before anything is written.
        """
        self.backfill(calendar, through=self.inputs.cutoff)

    @on_current_files
    def backfill(
        self, calendar: DataFrame | None = None, through: date | None = None
    ) -> None:
        """Build the star schema and load later days up to and including ``through`` (default: last delivered day).

        Equivalent to :meth:`build` followed by :meth:`catch_up`, but each table is written in a single pass.
        """
        spark = self.inputs.spark
        cutoff = self.inputs.cutoff
        log = self.warehouse.log
        days = Days.through(max(cutoff, through or self._last_known_day()))
        self.inputs.open_all(days)
        calendar = (
            empty_dataframe(spark, CALENDAR)
            if calendar is None
            else conform_to_schema(calendar, CALENDAR, "The calendar")
        )

        def load_calendar() -> None:
            calendar_df = materialize(calendar)
            self.load_calendar(
                calendar_df.union(
                    generate_calendar_gap_rows(
                        calendar_df, self.inputs.filed("sales_orders", days)
                    )
                )
            )

        log.reopen(log.loaded())
        run_concurrently(
            spark,
            partial(self.load_dimensions, days),
            self.load_stock_items,
            load_calendar,
            self._sign,
        )
        self.load_sales(days)
        log.record(Days.through(cutoff))
        self._finish(days & Days.after(cutoff))

    @on_current_files
    def run_next_day(self) -> date:
        """Load the stored process date, advance it, and return the day that was loaded."""
        day = self._resume_at()
        self._settle_late_files()
        self._load_days(Days.of(day))
        return day

    @on_current_files
    def catch_up(self, through: date | None = None) -> Days:
        """Load all days from the stored process date up to and including ``through`` (default: last delivered day).

        Returns the days loaded, including those reprocessed for late files. Empty if the warehouse was up to date.
        """
        days = Days.between(self._resume_at(), through or self._last_known_day())
        late_days = self._settle_late_files()
        if days:
            self._load_days(days)
        return days | late_days

    @on_current_files
    def absorb(self, changed_days: Mapping[str, Days]) -> None:
        """Rebuild only the data affected by each daily table's ``changed_days``, and load through the latest one.

        Orders and lines affect their own day's facts. A customer or supplier change shifts all later surrogate keys,
        and so affects all later facts. A geography change alters later versions but no keys, so facts are unaffected.
        """
        cutoff = self.inputs.cutoff
        loaded_days = self.warehouse.log.loaded()
        new_days = (
            Days.through(
                max(
                    (days.last for days in changed_days.values() if days),
                    default=cutoff,
                )
            )
            - loaded_days
        )

        def get_affected_days(*tables: str) -> Days:
            first_days = [
                changed_days[table].first for table in tables if changed_days.get(table)
            ]
            return (
                Days.since(min(first_days)) & loaded_days if first_days else Days()
            ) | new_days

        geography_tables = [level.table for level in GEOGRAPHY_LEVELS]
        version_days = {
            dimension: get_affected_days(
                f"{dimension.member}_changes", *geography_tables
            )
            for dimension in DIMENSIONS
        }
        run_concurrently(
            self.inputs.spark,
            *(
                partial(self.load_versions, *job)
                for job in version_days.items()
                if job[1]
            ),
        )

        rekeyed_days = get_affected_days(
            *(f"{dimension.member}_changes" for dimension in DIMENSIONS)
        ) & Days.after(cutoff)
        if (
            fact_days := rekeyed_days
            | changed_days.get("sales_orders", Days())
            | changed_days.get("sales_order_lines", Days())
        ):
            self.load_sales(fact_days)
        self._finish(new_days)

    @on_current_files
    def reload(self, day: date, dimensions: Sequence[Dimension] = DIMENSIONS) -> None:
        """Reload a past day whose input changed, along with all downstream data.

        The day's versions shift all later surrogate keys, so the facts and the ``dimensions`` whose feed changed
        are rebuilt from that day on. If interrupted, :meth:`catch_up` completes the reload.
        """
        affected_days = self.warehouse.log.loaded() & Days.since(day)
        if day >= self._resume_at():
            raise ValueError(f"{day} has not been loaded yet")
        if day <= self.inputs.cutoff:
            self.load_sales(day)
            self.warehouse.on_change()
        else:
            self.warehouse.log.reopen(affected_days)
            self._load_days(affected_days, dimensions)

    @on_current_files
    def load_dimensions(
        self, days: Days | date, dimensions: Sequence[Dimension] = DIMENSIONS
    ) -> None:
        """Write the customer and supplier versions for ``days``."""
        run_concurrently(
            self.inputs.spark,
            *(partial(self.load_versions, dimension, days) for dimension in dimensions),
        )

    @on_current_files
    def load_versions(self, dimension: Dimension, days: Days | date) -> None:
        """Write one batch per file date with one version per source row. The cutoff batch holds the snapshot.

        Surrogate keys continue from the maximum stored before the first day, so ``days`` must be contiguous.
        """
        days = Days.of(days)
        if len(days.spans) != 1:
            raise ValueError(
                "Versions are loaded for one day or one unbroken range of days"
            )
        if days.first <= self.inputs.cutoff:
            days |= Days.through(self.inputs.cutoff)
        table = self.warehouse.versions(dimension)
        prior_versions = None
        if prior_days := table.days() & Days.before(days.first):
            # After the cutoff, keys increase across batches, so the last batch holds the maximum.
            prior_versions = table.read(
                prior_days.last if prior_days.last > self.inputs.cutoff else prior_days
            )
        table.replace(
            build_keyed_versions(
                self.inputs, dimension, days=days, earlier=prior_versions
            ),
            days,
        )

    @on_current_files
    def load_stock_items(self, valid_from: date = ITEMS_VALID_FROM) -> DataFrame:
        """Write the stock item dimension in id order and return it."""
        items = build_stock_item_dimension(self.inputs, valid_from)
        return self.warehouse.store(STOCK_ITEMS, items.orderBy("stock_item_key"))

    def load_calendar(self, calendar: DataFrame) -> DataFrame:
        """Write the date dimension in date order and return it."""
        return self.warehouse.store(DATES, calendar.orderBy("calendar_date"))

    @on_current_files
    def extend_calendar(self, days: Days = ALL_DAYS) -> DataFrame:
        """Extend the date dimension, without gaps, to cover the orders filed on ``days``. Return the added rows."""
        new_dates = checkpoint(
            generate_calendar_gap_rows(
                self.warehouse.table(DATES), self.inputs.filed("sales_orders", days)
            )
        )
        if not new_dates.isEmpty():
            self.warehouse.append(DATES, new_dates)
        return new_dates

    @on_current_files
    def load_sales(self, days: Days | date) -> None:
        """Write the historical or daily facts for ``days``. The dimensions must be loaded through the last day.

        If the date dimension exists, any missing order dates are added to it first.
        """
        days = Days.of(days)
        facts, rows_per_day, _ = run_concurrently(
            self.inputs.spark,
            lambda: build_daily_facts(self.inputs, self.key_lookup(days), days),
            lambda: count_rows_per_day(
                self.inputs.filed("sales_order_lines", days), "file_date"
            ),
            lambda: self.warehouse.has_table(DATES) and self.extend_calendar(days),
        )
        self.warehouse.facts.replace(facts, days, rows_per_day)

    @on_current_files
    def load_history_by_order_id(self) -> DataFrame:
        """Write and return all historical facts, unpartitioned, joining lines to orders regardless of file date.

        They go in a separate table, because storing them with the daily partitions would double-count most sales.
        """
        lookup = self.key_lookup(Days.through(self.inputs.cutoff))
        return self.warehouse.store(
            "fact_sales_initial", build_history_facts(self.inputs, lookup)
        )

    @on_current_files
    def pending(self) -> DataFrame:
        """Return :func:`get_pending_days`, including loaded days whose files have since changed."""
        return get_pending_days(
            self.inputs, self.warehouse.log, _get_delivery_days(self._unsigned())
        )

    def key_lookup(self, days: Days) -> KeyLookup:
        """Build the surrogate key lookup for sales filed on ``days``, consolidating each dimension's stored batches."""
        items = build_item_bridge(
            self.warehouse.table(STOCK_ITEMS), self.inputs["stock_items"]
        )
        cutoff = self.inputs.cutoff
        if days.last <= cutoff:
            initial_batches = (
                self.warehouse.versions(dimension).read(cutoff)
                for dimension in (CUSTOMER, SUPPLIER)
            )
            return SnapshotKeyLookup(*initial_batches, items, cutoff)

        member_filters: dict[Dimension, DataFrame] = {}
        if len(days) <= _SHORT_LOAD_DAYS:
            sold_item_ids = (
                self.inputs.filed("sales_order_lines", days)
                .select("stock_item_id")
                .distinct()
            )
            items = checkpoint(items.join(sold_item_ids, "stock_item_id", "left_semi"))
            member_filters = {
                CUSTOMER: self.inputs.filed("sales_orders", days),
                SUPPLIER: items,
            }

        def read_version_keys(dimension: Dimension) -> DataFrame:
            versions = self.warehouse.versions(dimension).read(Days.through(days.last))
            if member_filters:
                versions = versions.join(
                    member_filters[dimension].select(dimension.id).distinct(),
                    dimension.id,
                    "left_semi",
                )
            return checkpoint(versions.drop(*dimension.attributes.names))

        customers, suppliers = run_concurrently(
            self.inputs.spark,
            partial(read_version_keys, CUSTOMER),
            partial(read_version_keys, SUPPLIER),
        )
        return KeyLookup(customers, suppliers, items, cutoff)

    def _load_days(
        self, days: Days, dimensions: Sequence[Dimension] = DIMENSIONS
    ) -> None:
        self.load_dimensions(days, dimensions)
        self.load_sales(days)
        self._finish(days)

    def _finish(self, days: Days) -> None:
        self.warehouse.log.record(days)
        self.warehouse.on_change()

    def _settle_late_files(self) -> Days:
        """Reprocess and return the loaded days whose files have changed. New exports trigger a full rebuild."""
        if not (pending_deliveries := self._unsigned()):
            return Days()
        loaded_days = self.warehouse.log.loaded()
        changed_days = {
            table: Days.of(delivery.stamps) & loaded_days
            for delivery in pending_deliveries
            for table in delivery.tables
        }
        if changed_days.keys() - DAILY_TABLES:
            self.backfill(
                checkpoint(self.warehouse.table(DATES)), through=loaded_days.last
            )
        elif any(changed_days.values()):
            self.absorb(changed_days)
        self._sign()
        return _get_delivery_days(pending_deliveries) & loaded_days

    def _unsigned(self) -> list[Delivery]:
        """Return the deliveries, filtered to the days whose current files the warehouse has not acknowledged."""

        def filter_unacknowledged(delivery: Delivery) -> Delivery:
            return delivery._replace(
                stamps=self.warehouse.receipts(delivery.name).outdated(delivery.stamps)
            )

        deliveries = run_concurrently(
            self.inputs.spark,
            *(
                partial(filter_unacknowledged, delivery)
                for delivery in self.inputs.deliveries()
            ),
        )
        return [delivery for delivery in deliveries if delivery.stamps]

    def _sign(self) -> None:
        """Acknowledge the current input files, marking all loaded days as up to date."""
        jobs = (
            partial(self.warehouse.receipts(name).record_stamps, stamps)
            for name, _, stamps in self._unsigned()
        )
        run_concurrently(self.inputs.spark, *jobs)

    def _resume_at(self) -> date:
        if (cutoff := self.warehouse.cutoff()) != self.inputs.cutoff:
            raise ValueError(
                f"The warehouse was built with the cutoff {cutoff}, not {self.inputs.cutoff}"
            )
        return self.warehouse.next_process_date()

    def _last_known_day(self) -> date:
        """Return the last day delivered or ever loaded. A reopened day must be reloaded even if it is now empty."""
        logged_days = Days.of(
            [
                self.inputs.cutoff,
                *(entry.last_day for entry in self.warehouse.log.entries()),
            ]
        )
        return (
            self.inputs.filing_days(Days.after(logged_days.last)) | logged_days
        ).last


def _get_delivery_days(deliveries: Sequence[Delivery]) -> Days:
    return Days.of(day for delivery in deliveries for day in delivery.stamps)


def load_from_files(
    source: FileTree,
    lake: Lake,
    warehouse: Warehouse,
    cutoff: date,
    through: date | None = None,
) -> Days:
    """Land and load new files from ``source``, up to and including ``through`` if given. Return the days loaded.

    This is the end-to-end nightly job. The first run builds the star schema. Later runs use the lake and warehouse
    logs to load incrementally, including late-arriving days and files, and are a no-op if there are no new files.
    """
    lake.land_all_pending(source, Days.through(through or date.max))
    loader = Loader(LakeInputs(lake, cutoff), warehouse)
    if date.min in warehouse.log.loaded():
        return loader.catch_up(through)
    loader.backfill(lake.read(DIMS, "calendar"), through)
    return warehouse.log.loaded()


def get_pending_days(
    inputs: Inputs, log: LoadLog, late_days: Days = Days()
) -> DataFrame:
    """Return row counts for each non-empty day that is in ``late_days`` or not marked as loaded in ``log``."""
    pending_days = (ALL_DAYS - log.loaded()) | late_days
    kind_by_table = {"sales_orders": "order_rows", "sales_order_lines": "line_rows"}
    pending_rows = union_by_name(
        inputs.filed(name, pending_days).select(
            "file_date", lit(kind_by_table.get(name, "change_rows")).alias("kind")
        )
        for name in DAILY_TABLES
    )
    counts = (
        count_if(col("kind") == kind).alias(kind)
        for kind in [*kind_by_table.values(), "change_rows"]
    )
    return pending_rows.groupBy(col("file_date").alias("process_date")).agg(*counts)
