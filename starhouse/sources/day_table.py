"""Parquet tables partitioned by day."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from starhouse.days import ALL_DAYS, Days
from starhouse.operators.tables import conform_to_schema
from starhouse.session import preserve_shuffle_parallelism
from starhouse.sources.folders import (
    list_day_folders,
    build_day_glob,
    list_empty_partitions,
    bulk_listing,
    empty_dataframe,
    overwrite_partitions,
)

# Minimum rows per split when salting a skewed day partition.
MIN_ROWS_PER_SPLIT = 50_000


@dataclass(frozen=True)
class DayTable:
    """A table partitioned as ``root/<day_column>=<day>/``, with each file sorted by ``sort_by``.

    A typical partition has one file, while a skewed one is written by multiple tasks. If ``is_ordered`` is set,
    large days are range-partitioned by ``sort_by`` so that rows are also ordered across files.
    """

    spark: SparkSession
    root: str
    schema: StructType
    day_column: str
    sort_by: Sequence[str] = ()
    is_ordered: bool = False

    def days(self) -> Days:
        """Return the days with non-empty partitions."""
        partitions = list_day_folders(self.spark, self.root, ALL_DAYS)
        return Days.of(
            partitions[path]
            for path in partitions.keys() - list_empty_partitions(self.spark, self.root)
        )

    def read(self, days: Days | date = ALL_DAYS) -> DataFrame:
        """Read only the partitions for ``days``, deriving the day column from the partition path."""
        partitions = list_day_folders(self.spark, self.root, Days.of(days))
        if not partitions:
            return empty_dataframe(self.spark, self.schema)
        with bulk_listing(self.spark):
            df = (
                self.spark.read.schema(self.schema)
                .option("basePath", self.root)
                .parquet(*partitions)
            )
        return df.selectExpr(*self.schema.names)

    def replace(
        self,
        df: DataFrame,
        days: Days | date,
        rows_per_day: Mapping[date, int] | None = None,
    ) -> None:
        """Overwrite only the partitions for ``days`` with the matching rows of ``df``, clearing those with no rows.

        Spark splits partitions that are too large for one task. Given approximate counts in ``rows_per_day``,
        days that are skewed relative to the size of this write are also split.
        """
        days = Days.of(days)
        partitioned_df = self._lay_out(
            df.filter(days.holds(self.day_column)), rows_per_day or {}
        )
        overwrite_partitions(
            partitioned_df,
            self.root,
            [self.day_column],
            build_day_glob(self.spark, self.root, days),
            "parquet",
        )

    def append(self, df: DataFrame) -> None:
        """Append ``df`` to its day partitions, keeping existing files."""
        with preserve_shuffle_parallelism(df.sparkSession):
            self._lay_out(df, {}).write.parquet(
                self.root, mode="append", partitionBy=self.day_column
            )

    def _lay_out(self, df: DataFrame, rows_per_day: Mapping[date, int]) -> DataFrame:
        df = conform_to_schema(df, self.schema)
        sort_cols = [self.day_column, *self.sort_by]
        partitioned_df = (
            df.repartitionByRange(*sort_cols)
            if self.is_ordered
            else repartition_by_day(df, self.day_column, rows_per_day)
        )
        return partitioned_df.sortWithinPartitions(*sort_cols)


def count_rows_per_day(df: DataFrame, day_column: str) -> dict[date, int]:
    """Return the row count per day. The result is bounded by the number of days, so it is safe to collect."""
    return dict(df.groupBy(day_column).count().collect())


def repartition_by_day(
    df: DataFrame, day_column: str, rows_per_day: Mapping[date, int]
) -> DataFrame:
    """Repartition by day, salting skewed days to avoid straggler tasks."""
    rows_per_split = max(
        sum(rows_per_day.values())
        / (4 * df.sparkSession.sparkContext.defaultParallelism),
        MIN_ROWS_PER_SPLIT,
    )
    skewed_day_splits = {
        day: int(row_count / rows_per_split)
        for day, row_count in rows_per_day.items()
        if row_count >= 2 * rows_per_split
    }
    if not skewed_day_splits:
        return df.hint("rebalance", day_column)
    map_args = ", ".join(
        f"DATE '{day}', {num_splits}" for day, num_splits in skewed_day_splits.items()
    )
    salted_df = df.withColumn(
        "_salt", expr(f"pmod(xxhash64(*), map({map_args})[{day_column}])")
    )
    return salted_df.hint("rebalance", day_column, "_salt").drop("_salt")
