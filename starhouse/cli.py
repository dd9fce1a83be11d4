"""The command line, for ``python -m starhouse`` and ``spark-submit``."""

from __future__ import annotations

import argparse
import json
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import SparkSession

from starhouse.audits.stored import count_rule_violations
from starhouse.days import Days
from starhouse.landing.lake import Lake
from starhouse.landing.prepare import PreparedTree, prepare_exports
from starhouse.landing.staging import LakeInputs
from starhouse.session import build_session
from starhouse.sources.file_tree import DAILY_AREAS, DIMS, FileTree, FolderTree
from starhouse.sources.foreign_tree import ForeignTree
from starhouse.sources.inputs import Inputs
from starhouse.warehouse import repairs
from starhouse.warehouse.loads import Loader, load_from_files
from starhouse.warehouse.star_tables import StarTables
from starhouse.warehouse.store import Warehouse
from starhouse.warehouse.views import (
    publish_lake_views,
    publish_star_views,
    publish_views,
)

Command = Callable[[SparkSession, argparse.Namespace], None]


def prepare(spark: SparkSession, args: argparse.Namespace) -> None:
    """Split full exports at the cutoff and clean the stock item export."""
    prepare_exports(spark, _open_raw_delivery(spark, args), args.target, args.cutoff)


def land(spark: SparkSession, args: argparse.Namespace) -> None:
    """Land the exports and days whose files are new or have changed, or one day again."""
    delivery = _open_delivery(spark, args)
    lake = Lake(spark, args.lake)
    if args.day:
        for area in DAILY_AREAS:
            lake.land(delivery, area, args.day)
        return
    landed = lake.land_all_pending(delivery)
    print(
        f"Landed {DIMS.name}: {'the full exports' if landed[DIMS] else 'nothing was pending'}"
    )
    for area in DAILY_AREAS:
        _print_summary(f"Landed {area.name}", landed[area])


def nightly(spark: SparkSession, args: argparse.Namespace) -> None:
    """Land and load whatever is new in the delivery; the first run builds the star."""
    lake = Lake(spark, args.lake)
    warehouse = Warehouse(spark, args.warehouse)
    _print_summary(
        "Loaded",
        load_from_files(
            _open_delivery(spark, args),
            lake,
            warehouse,
            args.cutoff or warehouse.cutoff(),
        ),
    )


def build(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build the star from history."""
    calendar = Lake(spark, args.lake).read(DIMS, "calendar") if args.lake else None
    _build_loader(spark, args, args.cutoff).build(calendar)


def next_day(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load the stored process date and advance it."""
    _print_summary("Loaded", Days.of(_build_loader(spark, args).run_next_day()))


def catch_up(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load all delivered days that are not loaded yet, and those that came late."""
    _print_summary("Loaded", _build_loader(spark, args).catch_up(args.through))


def pending(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the days that wait to be loaded, with their numbers of rows."""
    for day, orders, lines, changes in sorted(
        _build_loader(spark, args).pending().collect()
    ):
        print(f"{day}: {orders} orders, {lines} lines, {changes} changes")


def reload(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load a past day again and rebuild what depends on it."""
    _build_loader(spark, args).reload(args.day)


def repair(spark: SparkSession, args: argparse.Namespace) -> None:
    """Add late lines, correct keys after late changes, extend the calendar and publish current geography."""
    loader = _build_loader(spark, args)
    days = Days.since(args.since)
    print(f"Recovered sales: {repairs.recover_late_lines(loader, days).count()}")
    print(f"Restated sales: {repairs.restate_fact_keys(loader, days).count()}")
    print(f"New calendar days: {repairs.extend_calendar(loader, days).count()}")
    print(
        f"Customers with new geography: {repairs.propagate_geography(loader).count()}"
    )


def audit(spark: SparkSession, args: argparse.Namespace) -> None:
    """Check the stored star's keys, and fail if a rule is broken."""
    rules = count_rule_violations(
        StarTables.of(Warehouse(spark, args.warehouse))
    ).collect()
    for rule in rules:
        print(f"{rule.dimension_name} {rule.rule}: {rule.breaches} of {rule.checked}")
    if any(rule.breaches for rule in rules):
        raise SystemExit(1)


def sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a SQL statement on the views of a warehouse, of a lake or of both."""
    if args.lake:
        publish_lake_views(Lake(spark, args.lake))
    if args.warehouse and args.tables:
        loader = _build_loader(spark, args)
        publish_views(loader.inputs, loader.warehouse)
    elif args.warehouse:
        publish_star_views(Warehouse(spark, args.warehouse))
    elif not args.lake:
        raise SystemExit("Name a --warehouse, a --lake or both")
    result = spark.sql(args.statement)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=False)


def _open_raw_delivery(spark: SparkSession, args: argparse.Namespace) -> FileTree:
    if args.source_names is None:
        return FolderTree(spark, args.delivery)
    return ForeignTree(
        spark, args.delivery, **json.loads(args.source_names.read_text())
    )


def _open_delivery(spark: SparkSession, args: argparse.Namespace) -> FileTree:
    downloaded = _open_raw_delivery(spark, args)
    return (
        PreparedTree(spark, downloaded, args.prepared) if args.prepared else downloaded
    )


def _build_loader(
    spark: SparkSession, args: argparse.Namespace, cutoff: date | None = None
) -> Loader:
    warehouse = Warehouse(spark, args.warehouse)
    cutoff = cutoff or warehouse.cutoff()
    if args.lake:
        return Loader(LakeInputs(Lake(spark, args.lake), cutoff), warehouse)
    return Loader(Inputs.from_parquet(spark, args.tables, cutoff), warehouse)


def _print_summary(action: str, days: Days) -> None:
    print(
        f"{action}: {days.first} through {days.last}"
        if days
        else f"{action}: nothing was pending"
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="starhouse", description="Build and query a sales warehouse on files."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    day = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}

    def add(command: Command, *folders: str) -> argparse.ArgumentParser:
        options = commands.add_parser(
            command.__name__.replace("_", "-"), help=command.__doc__
        )
        options.set_defaults(command=command)
        for folder in folders:
            options.add_argument(f"--{folder}", required=True, metavar="FOLDER")
        return options

    def add_with_inputs(
        command: Command, required: bool = True
    ) -> argparse.ArgumentParser:
        options = add(command)
        options.add_argument("--warehouse", required=required, metavar="FOLDER")
        source = options.add_mutually_exclusive_group(required=required)
        source.add_argument(
            "--lake", metavar="FOLDER", help="take the inputs from a lake"
        )
        source.add_argument(
            "--tables", metavar="FOLDER", help="take the inputs from Parquet tables"
        )
        return options

    def add_with_delivery(command: Command, *folders: str) -> argparse.ArgumentParser:
        options = add(command, "delivery", *folders)
        foreign = "JSON with the source system's own names for its folders, entities and columns"
        options.add_argument("--source-names", type=Path, metavar="FILE", help=foreign)
        if command is not prepare:
            options.add_argument(
                "--prepared",
                metavar="FOLDER",
                help="use the exports that prepare wrote here",
            )
        return options

    add_with_delivery(prepare, "target").add_argument("--cutoff", required=True, **day)
    add_with_delivery(land, "lake").add_argument(
        "--day", help="land this day again", **day
    )
    add_with_delivery(nightly, "lake", "warehouse").add_argument(
        "--cutoff", help="needed on the first night", **day
    )
    add_with_inputs(build).add_argument(
        "--cutoff", required=True, help="the last day of history", **day
    )
    add_with_inputs(next_day)
    add_with_inputs(pending)
    add_with_inputs(catch_up).add_argument("--through", **day)
    add_with_inputs(reload).add_argument("--day", required=True, **day)
    add_with_inputs(repair).add_argument(
        "--since", default=date.min, help="the first filing day to look at", **day
    )
    add(audit, "warehouse")
    querying = add_with_inputs(sql, required=False)
    querying.add_argument("statement")
    querying.add_argument(
        "--output",
        metavar="FOLDER",
        help="write the whole result here instead of showing its start",
    )
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(arguments)
    args.command(SparkSession.getActiveSession() or build_session(), args)
