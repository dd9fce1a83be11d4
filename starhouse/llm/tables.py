"""Helpers for staging intermediate tables and building document keys."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from starhouse.session import overriding, new_scratch_path

DOCUMENT_KEY = ["_doc", "_variant"]


def stage(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` in the shared scratch directory and let Spark free upstream shuffle files immediately."""
    return _write_and_reload(rows, new_scratch_path(rows.sparkSession, "table"))


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Like :func:`stage`, but delete the staged files on exit. Use for large tables only read inside the block."""
    spark = rows.sparkSession
    staging_dir = new_scratch_path(spark, "table")
    try:
        yield _write_and_reload(rows, staging_dir)
    finally:
        path = spark._jvm.org.apache.hadoop.fs.Path(staging_dir)
        path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).delete(
            path, True
        )


def _write_and_reload(rows: DataFrame, path: str) -> DataFrame:
    with overriding(
        rows.sparkSession,
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled",
        "true",
    ):
        rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def document_key(doc_id: str, text: str) -> list[Column]:
    """Return the non-null ``DOCUMENT_KEY`` columns used to identify and order documents.

    Null ids sort last, and a hash distinguishes different texts with the same id.
    """
    max_long = lit((1 << 63) - 1)
    return [
        coalesce(col(doc_id).cast("long"), max_long).alias("_doc"),
        F.hash(text).alias("_variant"),
    ]
