"""Utilities for listing and overwriting partition folders on any file system that Spark supports."""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from contextlib import AbstractContextManager, suppress
from datetime import date
from functools import partial
from itertools import batched
from typing import NamedTuple

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from starhouse.days import Days
from starhouse.session import (
    preserve_shuffle_parallelism,
    overriding,
    run_concurrently,
    new_scratch_path,
)

_DAY_FOLDER = re.compile(r"(?:\w+=)?([0-9]{4}-[0-9]{2}-[0-9]{2})")
_MAX_CONCURRENT_JOBS = 16

# Writer options that create a _SUCCESS marker regardless of the cluster default.
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted, fully qualified paths that match a Hadoop glob pattern."""
    jvm = spark._jvm
    file_system, path = _locate(spark, pattern)
    statuses = file_system.globStatus(path)
    if not statuses:
        return []
    # Join the paths in the JVM: fetching thousands one by one over Py4J takes longer than listing them.
    paths = jvm.scala.Predef.genericWrapArray(
        jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(statuses)
    )
    return sorted(paths.mkString("\n").split("\n"))


def literal(path: str) -> str:
    """Escape glob metacharacters so that the pattern matches only ``path``."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def uri_prefix_pattern(folder: str) -> str:
    """Build a regex that matches the ``folder`` prefix of file URIs. ``folder`` must come from a listing."""
    return rf"\A(?:[^/]+/+){{{sum(1 for part in folder.split('/') if part)}}}"


def list_hidden_files(spark: SparkSession, folder_glob: str, suffix: str) -> list[str]:
    """List ``suffix`` files directly under ``folder_glob`` that Spark skips because of a leading ``_`` or ``.``."""
    return glob(spark, f"{folder_glob}/[_.]*{suffix}")


class FileCopy(NamedTuple):
    """The name of a copied file, with the URI and modification time of the original."""

    name: str
    uri: str
    modified: int


def copy_hidden_files(
    spark: SparkSession, files: Sequence[str], suffix: str
) -> tuple[str, list[FileCopy]]:
    """Copy hidden files to a new scratch folder under names visible to Spark. Return the folder and the copies."""
    folder = new_scratch_path(spark, "hidden")
    copies = []
    for index, file in enumerate(files):
        name = f"{base_name(folder)}-{index}{suffix}"
        (source_fs, source), target = _locate(spark, file), _locate(
            spark, f"{folder}/{name}"
        )
        spark._jvm.org.apache.hadoop.fs.FileUtil.copy(
            source_fs, source, *target, False, source_fs.getConf()
        )
        copies.append(
            FileCopy(
                name,
                source.toUri().toString(),
                source_fs.getFileStatus(source).getModificationTime(),
            )
        )
    return folder, copies


def make_folder(spark: SparkSession, folder: str) -> None:
    file_system, path = _locate(spark, folder)
    file_system.mkdirs(path)


def _locate(spark: SparkSession, location: str) -> tuple[JavaObject, JavaObject]:
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), path


def base_name(path: str) -> str:
    return path.rpartition("/")[2]


def parent(path: str) -> str:
    return path.rpartition("/")[0]


def list_day_folders(spark: SparkSession, root: str, days: Days) -> dict[str, date]:
    """Map each folder named DAY or name=DAY directly under ``root`` to its date, for the dates in ``days``."""
    day_by_folder = {}
    for path in glob(spark, f"{root}/*"):
        if match := _DAY_FOLDER.fullmatch(base_name(path)):
            with suppress(ValueError):
                day_by_folder[path] = date.fromisoformat(match[1])
    return {path: day for path, day in day_by_folder.items() if day in days}


def build_day_glob(
    spark: SparkSession, root: str, days: Days, subpath: str = ""
) -> str | None:
    """Build a glob for the existing folders of ``days`` with ``subpath`` appended, or return None if none exist."""
    folders = list_day_folders(spark, root, days)
    return glob_any_of(map(base_name, folders)) + subpath if folders else None


def glob_any_of(names: Iterable[str]) -> str:
    """Build a glob that matches any of ``names``. The names are not escaped."""
    return f"{{{','.join(names)}}}"


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    null_exprs = [
        f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
        for field in schema
    ]
    return spark.range(0).selectExpr(*null_exprs).limit(0)


def bulk_listing(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit partition discovery to one task per core. The default of one per folder costs more than the listing."""
    parallelism = str(spark.sparkContext.defaultParallelism)
    return overriding(
        spark, "spark.sql.sources.parallelPartitionDiscovery.parallelism", parallelism
    )


def list_spark_output_files(spark: SparkSession, folder_glob: str) -> set[str]:
    """List the data paths under ``folder_glob``, raising ``FileExistsError`` if any was not written by Spark.

    Called before overwriting to prevent data loss when the target is wrong, such as the source folder itself.
    """
    paths = {
        path
        for path in glob(spark, f"{folder_glob}/*")
        if not base_name(path).startswith(("_", "."))
    }
    if non_spark_paths := sorted(
        path for path in paths if not base_name(path).startswith(("part-", "batch="))
    ):
        raise FileExistsError(
            f"{non_spark_paths[0]} was not written by Spark and is not overwritten"
        )
    return paths


def overwrite_table(
    rows: DataFrame, folder: str, *partition_cols: str, **options: str
) -> None:
    """Write ``rows`` to ``folder`` as a Parquet table, overwriting any existing version."""
    list_spark_output_files(rows.sparkSession, folder)
    rows.write.options(**options).parquet(folder, "overwrite", list(partition_cols))


def overwrite_partitions(
    rows: DataFrame,
    root: str,
    partition_cols: Sequence[str],
    scope: str | None,
    file_format: str,
    **options: str,
) -> None:
    """Write ``rows`` to ``column=value`` folders under ``root`` using dynamic partition overwrite.

    ``scope`` is a glob, relative to ``root``, of partitions that must be cleared even if they receive no rows.
    Dynamic overwrite would leave their stale data in place, so they are overwritten with an empty table.
    """
    spark = rows.sparkSession
    old_files = list_spark_output_files(spark, f"{root}/{scope}") if scope else set()
    with preserve_shuffle_parallelism(spark):
        rows.write.save(
            root,
            file_format,
            "overwrite",
            list(partition_cols),
            partitionOverwriteMode="dynamic",
            **options,
        )
    if old_files:
        stale_partitions = sorted(
            set(
                map(
                    parent,
                    old_files & list_spark_output_files(spark, f"{root}/{scope}"),
                )
            )
        )
        for folders in batched(stale_partitions, _MAX_CONCURRENT_JOBS):
            run_concurrently(
                spark,
                *(partial(_write_success_marker, spark, folder) for folder in folders),
            )


def list_empty_partitions(spark: SparkSession, root: str) -> set[str]:
    """List the partitions directly under ``root`` that :func:`overwrite_partitions` left without data files."""
    folders_with_marker = map(parent, glob(spark, f"{root}/*/_SUCCESS"))
    return {
        folder for folder in folders_with_marker if not glob(spark, f"{folder}/part-*")
    }


def _write_success_marker(spark: SparkSession, folder: str) -> None:
    """Overwrite ``folder`` with an empty partitioned table, which leaves only a _SUCCESS marker."""
    empty_df = spark.range(0).withColumn("part", lit(0))
    empty_df.write.options(
        **SUCCESS_MARKER_OPTIONS, partitionOverwriteMode="static"
    ).parquet(folder, "overwrite", "part")
