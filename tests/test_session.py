from __future__ import annotations

import threading
from pathlib import Path
from unittest.mock import MagicMock
from urllib.parse import urlparse

import pytest

from starhouse.session import (
    checkpoint,
    materialize,
    overriding,
    run_concurrently,
    get_shared_folder,
)


def mock_cluster_session(checkpoint_dir: str | None) -> MagicMock:
    session = MagicMock()
    session.conf.get.return_value = checkpoint_dir
    session.sparkContext.master = "yarn"
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_materialize_and_checkpoint_use_configured_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in path for path in materialize(spark.range(5)).inputFiles()
    )
    assert checkpoint(spark.range(5)).count() == 5
    assert list(Path(urlparse(get_shared_folder(spark)).path).glob("rdd-*"))


def test_cluster_uses_configured_checkpoint_dir_without_local_fallback():
    session = mock_cluster_session("hdfs:///shared")
    get_shared_folder(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(mock_cluster_session(None))


def test_concurrent_overrides_restore_config(spark):
    config_key = "spark.sql.files.maxRecordsPerFile"
    barrier = threading.Barrier(2)

    def job() -> str:
        with overriding(spark, config_key, "7"):
            barrier.wait(timeout=30)
            return spark.conf.get(config_key)

    assert run_concurrently(spark, job, job) == ["7", "7"]
    assert spark.conf.get(config_key, None) is None


def test_job_failure_is_raised_after_other_jobs_complete(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(3).count())
        )
    assert results == [3]
