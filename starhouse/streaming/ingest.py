"""Exactly-once ingestion of incoming files and order lines."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from starhouse.days import Days
from starhouse.landing.lake import Lake
from starhouse.session import run_concurrently
from starhouse.sources.batch_tables import AppendTable
from starhouse.sources.file_tree import DAILY_AREAS, FileTree, FolderTree, PackedTree
from starhouse.sources.schemas import INPUT_TABLES
from starhouse.streaming.runner import RunConfig, read_path_stream


def land_arriving_files(root: str, lake: Lake, run_config: RunConfig) -> StreamingQuery:
    """Ingest new order, order line and change files under ``root`` into the lake, regardless of their date.

    The stream contains only paths, so large files are split across tasks as in batch ingestion. Spark's file streams
    ignore names that start with a dot or an underscore; use :meth:`Lake.land_pending` for those files.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        paths = [path for (path,) in batch.collect()]
        _add_batch(lake, FolderTree(lake.spark, root, only=paths), batch_id)

    return run_config.start(read_path_stream(lake.spark, root, ".csv"), process_batch)


def land_packed_files(
    files: DataFrame, lake: Lake, run_config: RunConfig
) -> StreamingQuery:
    """Like :func:`land_arriving_files`, but for files streamed as (file_path, file_text) rows."""
    return run_config.start(
        files, lambda batch, batch_id: _add_batch(lake, PackedTree(batch), batch_id)
    )


def _add_batch(lake: Lake, new_files: FileTree, batch_id: int) -> None:
    run_concurrently(
        lake.spark,
        *(partial(lake.add_batch, new_files, area, batch_id) for area in DAILY_AREAS),
    )


def distinct_lines_table(spark: SparkSession, root: str) -> AppendTable:
    return AppendTable(spark, root, INPUT_TABLES["sales_order_lines"])


def append_distinct_lines(
    lines: DataFrame, table: AppendTable, run_config: RunConfig
) -> StreamingQuery:
    """Append order lines, deduplicating by ID regardless of how late duplicates arrive.

    Batches are deduplicated against the target table, since a state store would have to retain every ID indefinitely.
    Duplicates share a ``file_date``, so existing IDs are read only for the dates in the batch.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        existing = table.read(Days.found_in(batch, "file_date"))
        table.append(
            batch_id,
            batch.dropDuplicates(["order_line_id"]).join(
                existing, "order_line_id", "left_anti"
            ),
        )

    return run_config.start(lines, process_batch)
