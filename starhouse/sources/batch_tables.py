"""Parquet tables that are written in numbered batches and remain readable during writes.

Each batch is written to its own directories. Committed batches are immutable and uncommitted ones are ignored,
so an interrupted write leaves the table intact and replaying a batch is a no-op. Batch IDs must increase
monotonically, and concurrent writers are not supported.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, expr, lit, pmod, rank, xxhash64
from pyspark.sql.types import StructType

from starhouse.days import ALL_DAYS, Days
from starhouse.operators.tables import conform_to_schema, union_by_name
from starhouse.sources.folders import (
    SUCCESS_MARKER_OPTIONS,
    glob_any_of,
    base_name,
    build_day_glob,
    glob,
    bulk_listing,
    make_folder,
    empty_dataframe,
    parent,
    overwrite_partitions,
    overwrite_table,
)

_BATCH_FOLDER = re.compile(r"(batch|full)=([0-9]+)")


@dataclass(frozen=True)
class _BatchTable:
    spark: SparkSession
    root: str
    schema: StructType

    def _scan(self, paths: Sequence[str], **options: str) -> DataFrame:
        if not paths:
            return empty_dataframe(self.spark, self.schema)
        with bulk_listing(self.spark):
            return (
                self.spark.read.schema(self.schema)
                .options(**options)
                .parquet(*paths)
                .select(*self.schema.names)
            )


@dataclass(frozen=True)
class AppendTable(_BatchTable):
    """An append-only table partitioned as ``file_date=DAY/batch=N/``."""

    def read(self, days: Days = ALL_DAYS) -> DataFrame:
        """Read committed rows whose ``file_date`` is in ``days``, scanning only those partitions."""
        pattern = build_day_glob(self.spark, self.root, days, "/batch=*")
        committed = self._finished()
        paths = glob(self.spark, f"{self.root}/{pattern}") if pattern else []
        return self._scan(
            [path for path in paths if base_name(path) in committed], basePath=self.root
        )

    def append(self, batch_id: int, df: DataFrame) -> None:
        if f"batch={batch_id}" not in self._finished():
            batch_df = (
                conform_to_schema(df, self.schema)
                .hint("rebalance", "file_date")
                .withColumn("batch", lit(batch_id))
            )
            overwrite_partitions(
                batch_df, self.root, ["file_date", "batch"], None, "parquet"
            )
            make_folder(self.spark, f"{self.root}/_finished/batch={batch_id}")

    def _finished(self) -> set[str]:
        return set(map(base_name, glob(self.spark, f"{self.root}/_finished/*")))


class _Batch(NamedTuple):
    number: int
    is_full: bool
    folder: str


@dataclass(frozen=True)
class UpsertTable(_BatchTable):
    """A merge-on-read table under ``batch=N/bucket=B/``, where each batch replaces all rows for its keys.

    A batch stores only the changed keys, and reads resolve each key to the latest batch containing it. Keys are hashed
    into a fixed number of ``buckets``, so a merge scans only the affected buckets. After ``full_every`` batches,
    the table is compacted into a full snapshot and earlier batches are no longer read.
    """

    key: Sequence[str]
    full_every: int = 16
    buckets: int = 16

    def last_batch(self) -> int:
        """Return the latest committed batch ID, or -1 if there is none."""
        return max((batch.number for batch in self._batches()), default=-1)

    def read(self, keys: DataFrame | None = None) -> DataFrame:
        """Read the current rows, optionally filtered to those whose key is in ``keys``."""
        batches, bucket_glob = self._batches(), "*"
        if keys is not None and batches:
            bucket_glob = glob_any_of(
                str(bucket)
                for (bucket,) in keys.select(self._bucket()).distinct().collect()
            )
        batch_dfs = [
            self._scan(glob(self.spark, f"{batch.folder}/bucket={bucket_glob}"))
            for batch in batches
        ]
        df = self._layers(batch_dfs or [self._scan([])])
        if keys is not None:
            lookup_keys = keys.selectExpr(
                *(f"{name} AS _key_{name}" for name in self.key)
            ).distinct()
            df = df.join(
                lookup_keys,
                expr(" AND ".join(f"{name} <=> _key_{name}" for name in self.key)),
                "left_semi",
            )
        return self._top_layer(df) if len(batches) > 1 else df.drop("_layer")

    def merge(
        self,
        batch_id: int,
        changes: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> None:
        """Upsert ``merge_fn(existing rows for the changed keys, changes)`` as batch ``batch_id``."""
        batches = self._batches()
        if batches and batch_id <= batches[-1].number:
            return
        merged_df = merge_fn(self.read(changes), changes)
        if len(batches) < self.full_every:
            self._write(f"batch={batch_id}", merged_df)
        else:
            self._write(
                f"full={batch_id}",
                self._top_layer(self._layers([self.read(), merged_df])),
            )

    def _batches(self) -> list[_Batch]:
        """List committed batches from the latest full snapshot onward, oldest first."""
        paths = map(parent, glob(self.spark, f"{self.root}/*/_SUCCESS"))
        matches = ((_BATCH_FOLDER.fullmatch(base_name(path)), path) for path in paths)
        batches = sorted(
            _Batch(int(match[2]), match[1] == "full", path)
            for match, path in matches
            if match
        )
        return batches[
            max((i for i, batch in enumerate(batches) if batch.is_full), default=0) :
        ]

    def _bucket(self) -> Column:
        return pmod(
            xxhash64(
                *(col(name).cast(self.schema[name].dataType) for name in self.key)
            ),
            self.buckets,
        )

    def _write(self, dir_name: str, df: DataFrame) -> None:
        bucketed_df = (
            conform_to_schema(df, self.schema)
            .withColumn("bucket", self._bucket())
            .hint("rebalance", "bucket")
        )
        overwrite_table(
            bucketed_df, f"{self.root}/{dir_name}", "bucket", **SUCCESS_MARKER_OPTIONS
        )

    def _layers(self, dfs_oldest_first: Sequence[DataFrame]) -> DataFrame:
        return union_by_name(
            df.selectExpr(*self.schema.names, f"{i} AS _layer")
            for i, df in enumerate(dfs_oldest_first)
        )

    def _top_layer(self, df: DataFrame) -> DataFrame:
        recency_window = Window.partitionBy(*self.key).orderBy(desc("_layer"))
        return (
            df.withColumn("_rank", rank().over(recency_window))
            .filter("_rank = 1")
            .drop("_rank", "_layer")
        )
