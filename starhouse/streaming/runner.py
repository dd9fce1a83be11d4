"""Helpers for reading inbox directories as streams and starting streaming queries."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from starhouse.sources.folders import make_folder
from starhouse.sources.schemas import INPUT_TABLES


def read_table_stream(spark: SparkSession, inbox: str, table: str) -> DataFrame:
    """Stream rows from the Parquet files in ``<inbox>/<table>``, creating the directory if needed."""
    make_folder(spark, f"{inbox}/{table}")
    return spark.readStream.schema(INPUT_TABLES[table]).parquet(f"{inbox}/{table}")


def read_path_stream(spark: SparkSession, root: str, suffix: str) -> DataFrame:
    """Stream the ``path`` of each new file ending in ``suffix`` anywhere under ``root``. No file is opened."""
    make_folder(spark, root)
    reader = spark.readStream.schema(
        "path string, modificationTime timestamp, length long, content binary"
    )
    return reader.load(
        root, "binaryFile", pathGlobFilter=f"*{suffix}", recursiveFileLookup=True
    ).select("path")


@dataclass(frozen=True)
class RunConfig:
    """Checkpoint location and trigger interval for a streaming job.

    Without an ``interval`` such as ``"5 minutes"``, the job processes all available data and then stops.
    """

    checkpoint: str
    interval: str | None = None

    def start(
        self, stream: DataFrame, process_batch: Callable[[DataFrame, int], None]
    ) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = stream.writeStream.foreachBatch(process_batch).trigger(**trigger)
        return writer.option("checkpointLocation", self.checkpoint).start()
