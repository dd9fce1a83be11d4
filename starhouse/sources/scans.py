"""Readers that load directories of delimited files as typed DataFrames."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from starhouse.days import ALL_DAYS, Days
from starhouse.sources import delimited
from starhouse.sources.file_tree import CHANGES, DIMS, Area, FolderTree
from starhouse.sources.folders import glob, list_hidden_files, uri_prefix_pattern
from starhouse.sources.schemas import CODE_LIST, CODE_LISTS, ENTITIES
from starhouse.sources.text_files import TextFiles


@dataclass(frozen=True)
class Scan:
    """Parsed records and their declared schema. Each record is in either :attr:`rows` or :attr:`rejects`."""

    records: DataFrame
    schema: StructType
    carried: tuple[str, ...] = ()

    @property
    def rows(self) -> DataFrame:
        """The valid records, cast to the schema."""
        return delimited.cast_valid_rows(self.records, self.schema, *self.carried)

    @property
    def rejects(self) -> DataFrame:
        """The invalid records with their file, line and reason. Missing schema columns are also reported here."""
        return delimited.rejects(
            delimited.with_validation_errors(
                self.records.withColumn("entity", lit("")), {"": self.schema}
            )
        )

    def set_aside(self, folder: str) -> DataFrame:
        """Quarantine the rejects as Parquet in ``folder``, which must not exist, and return the valid rows."""
        self.rejects.write.parquet(folder)
        return self.rows


def scan_typed(
    spark: SparkSession, folder: str, schema: StructType, separator: str = "|"
) -> Scan:
    """Read a directory's top-level ``.csv`` files with a declared schema, mapping columns by each file's header."""
    return Scan(_read_records(spark, folder, separator), schema)


def scan_inferred(
    spark: SparkSession,
    folder: str,
    separator: str = "|",
    pinned: StructType | None = None,
) -> DataFrame:
    """Read the well-formed records from a directory or directory glob, inferring the schema.

    A single invalid value makes a whole column fall back to string. To prevent this, declare the column in
    ``pinned``: it is then always present with that type, and values that cannot be cast become null. The last
    column is the record's ``file_path``.
    """
    records = _read_records(spark, folder, separator)
    fields = {
        field.name: field
        for field in [*delimited.infer_schema(records), *(pinned or ())]
    }
    return delimited.cast_rows_permissive(
        records, StructType(list(fields.values())), "file_path"
    )


def scan_code_lists(spark: SparkSession, root: str) -> DataFrame:
    """Read a delivery's code lists as one table, overriding inferred types that differ from the declared schema."""
    folder_glob = f"{root}/{DIMS.name}/{{{','.join(CODE_LISTS)}}}"
    codes, expected_fields = scan_inferred(spark, folder_glob), [
        field for field in CODE_LIST if field.name != "valid_to"
    ]
    if mismatched_fields := [
        field
        for field in expected_fields
        if (field.name, field.dataType.simpleString()) not in codes.dtypes
    ]:
        codes = scan_inferred(spark, folder_glob, pinned=StructType(mismatched_fields))
    return codes.selectExpr(
        "element_at(split(file_path, '/'), -2) AS list_name",
        *(field.name for field in expected_fields),
    )


def scan_day_folders(
    spark: SparkSession, root: str, area: Area, days: Days | date = ALL_DAYS
) -> Scan:
    """Read orders or order lines from a delivery's ``name=DAY`` partitions, adding the date as ``file_date``."""
    return Scan(
        FolderTree(spark, root).records(area, days), ENTITIES[area.name], ("file_date",)
    )


def scan_change_feed(
    spark: SparkSession, root: str, entity: str, days: Days | date = ALL_DAYS
) -> Scan:
    """Read an entity's change feed from its ``DAY`` or ``name=DAY`` partitions, adding the date as ``file_date``."""
    return Scan(
        FolderTree(spark, root).records(CHANGES, days, [entity]),
        ENTITIES[entity],
        ("file_date",),
    )


def _read_records(spark: SparkSession, folder: str, separator: str) -> DataFrame:
    folders = glob(spark, folder)
    if not folders:
        raise FileNotFoundError(f"There is no folder {folder}")
    is_direct_child = col("file_path").rlike(
        rf"{uri_prefix_pattern(folders[0])}[^/]+\z"
    )
    dialect = delimited.QuotedDialect(separator)
    files = TextFiles(
        spark,
        folders,
        ".csv",
        lambda df: df.filter(is_direct_child),
        list_hidden_files(spark, folder, ".csv"),
    )
    return delimited.parse_records(
        files.lines(partial(delimited.with_names, dialect=dialect)), dialect
    )
