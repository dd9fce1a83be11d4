"""Helpers for building small test inputs."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from contextlib import ExitStack, contextmanager
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starhouse import Inputs, PackedTree
from starhouse.session import overriding
from starhouse.sources.schemas import INPUT_TABLES


def arrow_table(schema: StructType, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table from dicts, filling missing columns with null."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_dataframe(spark: SparkSession, ddl: str, rows: Iterable[tuple]) -> DataFrame:
    schema = StructType.fromDDL(ddl)
    return spark.createDataFrame(
        arrow_table(schema, (dict(zip(schema.names, row)) for row in rows)), schema
    )


def make_inputs(spark: SparkSession, **tables: list[dict]) -> Inputs:
    """Build ``Inputs`` from the given rows; all other tables are empty."""

    def load_table(name: str) -> DataFrame:
        return spark.createDataFrame(
            arrow_table(INPUT_TABLES[name], tables.get(name, [])), INPUT_TABLES[name]
        )

    return Inputs(spark, load_table)


def make_packed_tree(spark: SparkSession, files: Mapping[str, str]) -> PackedTree:
    return PackedTree(
        make_dataframe(spark, "file_path string, file_text string", files.items())
    )


def delimited_file(schema: StructType, *rows: Mapping) -> str:
    """Serialize rows as pipe-delimited text with a header of all schema columns; missing values are null."""
    records = ([str(row.get(name, "")) for name in schema.names] for row in rows)
    return "\n".join(map("|".join, [schema.names, *records]))


def write_files(root: Path, files: Mapping[str, str]) -> str:
    for path, text in files.items():
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_bytes(text.encode())
    return str(root)


def list_data_files(root: Path | str, dir_pattern: str = "**") -> set[str]:
    """List the Spark part files under ``root``. Their names change with every write."""
    return {
        str(path.relative_to(root)) for path in Path(root).glob(f"{dir_pattern}/part-*")
    }


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    with ExitStack() as stack:
        for name, value in values.items():
            stack.enter_context(overriding(spark, name, value))
        yield


def disable_partition_coalescing(spark: SparkSession):
    """Stop AQE from coalescing a small shuffle into one partition, which would hide partition boundary bugs."""
    return settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"})
