"""Helpers for comparing DataFrames with each other and with DuckDB results."""

from __future__ import annotations

from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from starhouse import Warehouse
from starhouse.plans.dimensions import DIMENSIONS


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        file_pattern = table_path / "*.parquet" if table_path.is_dir() else table_path
        connection.execute(
            f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{file_pattern}'"
        )
    return connection


def run_sql(sql: str, data_dir: str) -> list[tuple]:
    return connect(data_dir).sql(sql).fetchall()


def to_multiset(data: DataFrame | pa.Table) -> Counter:
    """Convert rows to a multiset of tuples, rounding floats to ten significant digits."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    columns = [
        (
            [value and float(f"{value:.10g}") for value in column.to_pylist()]
            if pa.types.is_floating(column.type)
            else column.to_pylist()
        )
        for column in table.columns
    ]
    return Counter(zip(*columns))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table | list[tuple]
) -> None:
    actual_rows = to_multiset(actual)
    expected_rows = (
        Counter(expected) if isinstance(expected, list) else to_multiset(expected)
    )
    unexpected = actual_rows - expected_rows
    missing = expected_rows - actual_rows
    if unexpected or missing:
        raise AssertionError(
            f"{unexpected.total()} surplus rows, such as {list(unexpected)[:3]}; "
            f"{missing.total()} missing rows, such as {list(missing)[:3]}"
        )


def assert_same_star(actual: Warehouse, expected: Warehouse) -> None:
    assert_same_rows(actual.facts.read(), expected.facts.read())
    for dimension in DIMENSIONS:
        assert_same_rows(
            actual.versions(dimension).read(), expected.versions(dimension).read()
        )


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``df`` has the same column names, types and rows as the DuckDB query result."""
    actual = df.toArrow()
    expected = connect(data_dir).sql(sql).to_arrow_table()
    assert actual.schema.names == expected.schema.names, (
        actual.schema.names,
        expected.schema.names,
    )
    assert actual.schema.types == expected.schema.types, (
        actual.schema.types,
        expected.schema.types,
    )
    assert_same_rows(actual, expected)
