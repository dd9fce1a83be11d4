"""Executor-side listing and reading of folders with many small text files.

Spark's file sources collect every file status on the driver and assign only a few dozen files to each task, however
small they are. Here the listing is a distributed DataFrame, and the number of files per task depends on their size.
This requires a file system mounted on all nodes; other file systems fall back to Spark's built-in sources.
"""

from __future__ import annotations

import os
import re
import sys
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import islice
from urllib.parse import quote, unquote_to_bytes

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, when, xxhash64

from starhouse.session import materialize
from starhouse.sources.folders import base_name
from starhouse.sources.text_files import (
    WHOLE_FILE_BYTES,
    Transform,
    TextFiles,
    split_lines,
    unchanged,
    with_header,
)

# Up to this many files, Spark's built-in listing is cheaper than running a listing job.
MANY_FILES_THRESHOLD = 500

# Target bytes per task, and the estimated cost in bytes of opening a file.
_TASK_BYTES, _OPEN_BYTES = 16 << 20, 1 << 10

_FILE_SCHEME = "file:"

# Characters that Spark's file sources percent-encode in URIs.
_URI_UNSAFE_CHARS = re.compile(r'[\s\x00-\x1f\x7f-\x9f\udc80-\udcff"#%<>?\[\\\]^`{|}]')

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def has_many_local_files(folders: Sequence[str]) -> bool:
    """Return whether the ``folders`` URIs are all local and exceed the file count threshold, stopping once they do."""
    if not all(folder.startswith(_FILE_SCHEME) for folder in folders):
        return False
    files = (
        file
        for folder in folders
        for file in _walk_files(folder.removeprefix(_FILE_SCHEME))
    )
    return any(islice(files, MANY_FILES_THRESHOLD, None))


@dataclass(frozen=True)
class ManyTextFiles:
    """Equivalent of :class:`TextFiles` for the files under locally mounted ``folders``, including hidden files."""

    spark: SparkSession
    folders: Sequence[str]
    suffix: str
    by_path: Transform = unchanged

    def stamps(self) -> DataFrame:
        """Return a fingerprint (``stamp``) of each file's path, size and modification time, without opening it."""
        fingerprint = xxhash64("file_path", "length", "modified").alias("stamp")
        return self.by_path(self._listing().select("file_path", fingerprint))

    def headers(self, whole_file_bytes: int = WHOLE_FILE_BYTES) -> DataFrame:
        """Return one row per non-empty file, with its ``header``."""
        small_files_df, large_files = self._by_size(whole_file_bytes // 16)
        return (
            with_header(small_files_df)
            .drop("file_text")
            .unionByName(large_files.headers(whole_file_bytes))
        )

    def lines(
        self,
        header_transform: Transform = unchanged,
        whole_file_bytes: int = WHOLE_FILE_BYTES,
    ) -> DataFrame:
        """Return all lines in the format produced by :func:`split_lines`."""
        small_files_df, large_files = self._by_size(whole_file_bytes // 16)
        return split_lines(small_files_df, header_transform).unionByName(
            large_files.lines(header_transform, whole_file_bytes)
        )

    def _by_size(self, threshold_bytes: int) -> tuple[DataFrame, TextFiles]:
        """Return the ``file_text`` of small files, and a reader for large files that Spark can split across tasks."""
        files = materialize(self.by_path(self._listing()).select("file_path", "length"))
        is_small = col("length") <= threshold_bytes
        total_bytes = F.sum(when(is_small, col("length") + _OPEN_BYTES))
        total_bytes, large_uris = files.agg(
            total_bytes, collect_list(when(~is_small, col("file_path")))
        ).first()
        parallelism = self.spark.sparkContext.defaultParallelism
        num_partitions = parallelism * (
            1 + (total_bytes or 0) // (parallelism * _TASK_BYTES)
        )
        small_paths_df = (
            files.filter(is_small)
            .select("file_path")
            .repartition(num_partitions)
            .sortWithinPartitions("file_path")
        )
        small_files_df = self.spark.createDataFrame(
            small_paths_df.rdd.map(_read),
            "file_path string, content binary",
            verifySchema=False,
        )
        small_files_df = self.by_path(
            small_files_df.selectExpr("file_path", "string(content) AS file_text")
        )
        large_paths = sorted(map(_uri_to_path, large_uris))
        hidden_paths = [path for path in large_paths if _is_hidden(base_name(path))]
        visible_paths = [
            path for path in large_paths if not _is_hidden(base_name(path))
        ]
        return small_files_df, TextFiles(
            self.spark, visible_paths, self.suffix, self.by_path, hidden_paths
        )

    def _listing(self) -> DataFrame:
        sc = self.spark.sparkContext
        folders_rdd = sc.parallelize(
            self.folders, min(len(self.folders), sc.defaultParallelism)
        )
        statuses_rdd = folders_rdd.flatMap(
            partial(_iter_file_statuses, suffix=self.suffix)
        )
        return self.spark.createDataFrame(
            statuses_rdd,
            "file_path string, length long, modified long",
            verifySchema=False,
        )


def _iter_file_statuses(folder: str, suffix: str) -> Iterator[tuple[str, int, int]]:
    """Yield the URI, size and modification time of each ``suffix`` file, skipping empty files as Spark does."""
    for file in _walk_files(folder.removeprefix(_FILE_SCHEME)):
        if file.name.endswith(suffix) and (status := file.stat()).st_size:
            yield _path_to_uri(
                _FILE_SCHEME + file.path
            ), status.st_size, status.st_mtime_ns // 1_000_000


def _read(row: tuple[str]) -> tuple[str, bytes]:
    with open(_uri_to_path(row[0]).removeprefix(_FILE_SCHEME), "rb") as file:
        return row[0], file.read()


def _walk_files(folder: str) -> Iterator[os.DirEntry]:
    """Yield files recursively, skipping hidden folders as Spark does. A non-directory path yields nothing."""
    if not os.path.isdir(folder):
        return
    with os.scandir(folder) as entries:
        for entry in entries:
            if entry.is_file():
                yield entry
            elif not _is_hidden(entry.name):
                yield from _walk_files(entry.path)


def _is_hidden(name: str) -> bool:
    return name.startswith(".") or (name.startswith("_") and "=" not in name)


def _path_to_uri(path: str) -> str:
    return _URI_UNSAFE_CHARS.sub(lambda match: quote(os.fsencode(match[0])), path)


def _uri_to_path(uri: str) -> str:
    return os.fsdecode(unquote_to_bytes(uri))
