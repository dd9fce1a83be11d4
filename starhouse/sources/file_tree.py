"""Readers for the directory tree of source exports, stored on a file system or packed into a table.

::

    dims/ENTITY/NAME.csv                     full exports
    changes/DAY/ENTITY/NAME.csv              changed rows, with all columns
    orders/OrderDatePartition=DAY/NAME.csv
    order_lines/OrderDate=DAY/NAME.csv

Paths that do not match this layout are ignored by all jobs.
"""

from __future__ import annotations

import re
from abc import ABC, abstractmethod
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, col, xxhash64

from starhouse.days import ALL_DAYS, Days
from starhouse.functions.text import strict_cast
from starhouse.sources.delimited import (
    Dialect,
    QuotedDialect,
    parse_records,
    with_names,
)
from starhouse.sources.folders import (
    glob_any_of,
    base_name,
    list_day_folders,
    glob,
    list_hidden_files,
    uri_prefix_pattern,
    parent,
)
from starhouse.sources.many_files import ManyTextFiles, has_many_local_files
from starhouse.sources.schemas import DATE
from starhouse.sources.text_files import (
    Transform,
    TextFiles,
    split_lines,
    unchanged,
    with_header,
)

DELIVERY_DIALECT = QuotedDialect("|")


@dataclass(frozen=True)
class Area:
    """A top-level folder of the tree, partitioned by day, by entity, or by both."""

    name: str
    day_level: str | None
    by_entity: bool

    @property
    def levels(self) -> list[str]:
        """The partition columns used when Spark writes this area."""
        return [
            *([self.day_level] if self.day_level else []),
            *(["entity"] if self.by_entity else []),
        ]


DIMS = Area("dims", None, by_entity=True)
CHANGES = Area("changes", "ChangeDate", by_entity=True)
ORDERS = Area("orders", "OrderDatePartition", by_entity=False)
ORDER_LINES = Area("order_lines", "OrderDate", by_entity=False)
DAILY_AREAS = (ORDERS, ORDER_LINES, CHANGES)
AREAS = (DIMS, *DAILY_AREAS)

# Full exports have no date, so their fingerprint is stored under this sentinel.
UNDATED = date.min


class FileTree(ABC):
    """Text files organized into areas. Returned rows include ``file_path``, ``entity`` and ``file_date``."""

    @abstractmethod
    def lines(
        self,
        area: Area,
        days: Days | date = ALL_DAYS,
        entities: Collection[str] | None = None,
        header_transform: Transform = unchanged,
    ) -> DataFrame:
        """Return each line's ``header``, ``line_number``, ``text`` and the per-file ``header_transform`` columns."""

    @abstractmethod
    def headers(self, area: Area, entities: Collection[str] | None = None) -> DataFrame:
        """Return the ``header`` of each non-empty file."""

    @abstractmethod
    def listing(self, area: Area, days: Days = ALL_DAYS) -> DataFrame:
        """List the data files, each with a fingerprint (``stamp``) for change detection."""

    def stamps(self, area: Area, days: Days = ALL_DAYS) -> dict[date, int]:
        """Return a fingerprint for each day with data files. It changes when a file is added, modified or removed."""
        fingerprints_df = (
            self.listing(area, days).groupBy("file_date").agg(bit_xor("stamp"))
        )
        return {
            day or UNDATED: fingerprint
            for day, fingerprint in fingerprints_df.collect()
        }

    def records(
        self,
        area: Area,
        days: Days | date = ALL_DAYS,
        entities: Collection[str] | None = None,
        dialect: Dialect = DELIVERY_DIALECT,
    ) -> DataFrame:
        """Parse the output of :meth:`lines` into records."""
        return parse_records(
            self.lines(area, days, entities, partial(with_names, dialect=dialect)),
            dialect,
        )


@dataclass(frozen=True)
class PackedTree(FileTree):
    """A file tree stored in a table with one row per file: its relative ``file_path`` and its ``file_text``."""

    files: DataFrame

    @classmethod
    def from_parquet(cls, spark: SparkSession, folder: str) -> PackedTree:
        """Use the table ``<folder>/extract_files.parquet``."""
        return cls(spark.read.parquet(f"{folder}/extract_files.parquet"))

    def lines(
        self, area, days=ALL_DAYS, entities=None, header_transform=unchanged
    ) -> DataFrame:
        # Redistribute the lines: one row can hold a very large file, and Spark cannot split a row across tasks.
        return split_lines(
            self._files(area, Days.of(days), entities), header_transform, deal_out=True
        )

    def headers(self, area, entities=None) -> DataFrame:
        return with_header(self._files(area, ALL_DAYS, entities)).drop("file_text")

    def listing(self, area, days=ALL_DAYS) -> DataFrame:
        return (
            self._files(area, days, None)
            .withColumn("stamp", xxhash64("file_path", "file_text"))
            .drop("file_text")
        )

    def _files(
        self, area: Area, days: Days, entities: Collection[str] | None
    ) -> DataFrame:
        metadata = _PathMetadata(
            area, rf"\A{_path_pattern(area, label='')}[^/]+\.csv\z"
        )
        area_df = self.files.filter(col("file_path").startswith(f"{area.name}/"))
        return metadata.select(area_df.select("file_path", "file_text"), days, entities)


@dataclass(frozen=True)
class FolderTree(FileTree):
    """A file tree under ``root``, optionally limited to the paths in ``only``. Folders may use a ``name=`` prefix.

    A missing day or area is treated as empty; a missing root is an error. Large numbers of files are listed and read
    on the executors, unless the tree is ``compacted`` into a few files per folder. A compacted tree always uses
    Spark's file sources, so that downstream filters on day or entity benefit from partition pruning.
    """

    spark: SparkSession
    root: str
    suffix: str = ".csv"
    only: Sequence[str] | None = None
    compacted: bool = False

    def lines(
        self, area, days=ALL_DAYS, entities=None, header_transform=unchanged
    ) -> DataFrame:
        return self._files(area, Days.of(days), entities).lines(header_transform)

    def headers(self, area, entities=None) -> DataFrame:
        return self._files(area, ALL_DAYS, entities).headers()

    def listing(self, area, days=ALL_DAYS) -> DataFrame:
        return self._files(area, days, None).stamps()

    def _files(
        self, area: Area, days: Days, entities: Collection[str] | None
    ) -> TextFiles | ManyTextFiles:
        if not (roots := glob(self.spark, self.root)):
            raise FileNotFoundError(f"There is no folder {self.root}")
        file_pattern = rf"(?:batch=[0-9]+/)?[^/]+{re.escape(self.suffix)}\z"
        metadata = _PathMetadata(
            area,
            uri_prefix_pattern(roots[0])
            + _path_pattern(area, label=r"(?:\w+=)?")
            + file_pattern,
            is_uri=True,
        )
        path_transform = partial(metadata.select, days=days, entities=entities)
        area_root = f"{roots[0]}/{area.name}"
        hidden_paths = []
        if self.only is not None:
            paths = [path for path in self.only if path.startswith(f"{area_root}/")]
        elif paths := list(
            list_day_folders(self.spark, area_root, days)
            if area.day_level
            else glob(self.spark, area_root)
        ):
            if not self.compacted and has_many_local_files(paths):
                return ManyTextFiles(self.spark, paths, self.suffix, path_transform)
            folder_glob = f"{parent(paths[0])}/{glob_any_of(map(base_name, paths))}{'/*' * area.by_entity}"
            hidden_paths = list_hidden_files(self.spark, folder_glob, self.suffix)
        return TextFiles(self.spark, paths, self.suffix, path_transform, hidden_paths)


def _path_pattern(area: Area, label: str) -> str:
    """Build a regex for an area's folders that captures the day in group 1 and the entity in group 2."""
    day_prefix = label if area.by_entity else f"{area.day_level}="
    day_pattern = (
        f"{day_prefix}([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})/" if area.day_level else "()"
    )
    return (
        f"{re.escape(area.name)}/{day_pattern}{'([^/]+)/' if area.by_entity else '()'}"
    )


@dataclass(frozen=True)
class _PathMetadata:
    """Extracts the entity and date from the ``file_path`` of an area's files."""

    area: Area
    pattern: str
    is_uri: bool = False

    def select(
        self, files: DataFrame, days: Days, entities: Collection[str] | None
    ) -> DataFrame:
        """Filter to the area's data files for ``days`` and ``entities``, and add ``entity`` and ``file_date``."""
        date_sql = strict_cast(self._group(1), DATE)
        matched_df = files.filter(col("file_path").rlike(self.pattern))
        matched_df = matched_df.selectExpr(
            "*", f"{self._entity()} AS entity", f"{date_sql} AS file_date"
        )
        if self.area.day_level:
            # Spark re-parses the date from the path for every range bound it is compared with.
            matched_df = matched_df.filter(days.holds("file_date", listed_days=366))
        return (
            matched_df
            if entities is None
            else matched_df.filter(col("entity").isin(*entities))
        )

    def _entity(self) -> str:
        if not self.area.by_entity:
            return f"'{self.area.name}'"
        if not self.is_uri:
            return self._group(2)
        folder = _percent_decode_sql(self._group(2))
        partition_value = _percent_decode_sql(f"substr({folder}, {len('entity=') + 1})")
        return f"IF(startswith({folder}, 'entity='), {partition_value}, {folder})"

    def _group(self, index: int) -> str:
        return f"regexp_extract(file_path, r'{self.pattern}', {index})"


def _percent_decode_sql(expr: str) -> str:
    return f"url_decode(replace({expr}, '+', '%2B'))"
