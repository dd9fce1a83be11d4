"""Spark session defaults, the shared scratch directory and lineage truncation that survives executor loss."""

from __future__ import annotations

import atexit
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from typing import TypeVar
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.util import inheritable_thread_target

T = TypeVar("T")

CHECKPOINT_SETTING = "spark.checkpoint.dir"

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session with the library's tuned defaults, overridden by ``settings``."""
    builder = SparkSession.builder.appName("starhouse").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


_shared_folder_lock = threading.Lock()


def get_shared_folder(spark: SparkSession) -> str:
    """Return this application's folder under ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave the setting out. It gets a temporary folder that goes away with the process.
    """
    sc = spark.sparkContext
    with _shared_folder_lock:
        configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
        current_dir = sc.getCheckpointDir()
        if current_dir is None or (
            configured_dir
            and urlparse(configured_dir).path.strip("./") not in current_dir
        ):
            sc.setCheckpointDir(configured_dir or _get_local_folder(sc.master))
    return sc.getCheckpointDir()


def _get_local_folder(master: str) -> str:
    if not master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    temp_dir = tempfile.TemporaryDirectory(
        prefix="starhouse-", ignore_cleanup_errors=True
    )
    atexit.register(temp_dir.cleanup)
    return temp_dir.name


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared scratch directory."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory, preserving its partitioning and sort order."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to Parquet in the shared directory and read it back.

    Unlike a checkpoint, this allows column pruning and gives Spark accurate size statistics for join planning.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, "table")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def run_concurrently(spark: SparkSession, *jobs: Callable[[], T]) -> list[T]:
    """Run independent jobs concurrently so that one job's straggler tasks do not leave the cluster idle.

    Waits for all jobs to finish before returning or raising.
    """
    with ThreadPoolExecutor(max_workers=max(len(jobs), 1)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]


_overrides_lock = threading.Lock()
_overrides: dict[tuple[int, str], tuple[int, str | None]] = {}


@contextmanager
def overriding(spark: SparkSession, setting: str, value: str) -> Iterator[None]:
    """Temporarily override a SQL setting. With concurrent overrides, the last to exit restores the original value."""
    key = (id(spark), setting)
    with _overrides_lock:
        ref_count, original = _overrides.get(key) or (0, spark.conf.get(setting, None))
        _overrides[key] = (ref_count + 1, original)
        spark.conf.set(setting, value)
    try:
        yield
    finally:
        with _overrides_lock:
            ref_count, original = _overrides.pop(key)
            if ref_count > 1:
                _overrides[key] = (ref_count - 1, original)
            elif original is None:
                spark.conf.unset(setting)
            else:
                spark.conf.set(setting, original)


def preserve_shuffle_parallelism(spark: SparkSession) -> AbstractContextManager[None]:
    """Prevent AQE from coalescing shuffle partitions below the core count, for work that is expensive per byte."""
    return overriding(
        spark, "spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k"
    )
