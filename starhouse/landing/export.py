"""Export typed tables as pipe-delimited files: snapshots, and changes partitioned by effective date and entity."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, expr, lit

from starhouse.functions.dates import day_of
from starhouse.operators.tables import split_at_cutoff
from starhouse.session import run_concurrently
from starhouse.sources.day_table import count_rows_per_day, repartition_by_day
from starhouse.sources.delimited import LiteralDialect
from starhouse.sources.file_tree import CHANGES, DIMS
from starhouse.sources.folders import (
    glob,
    bulk_listing,
    empty_dataframe,
    overwrite_partitions,
)
from starhouse.sources.schemas import DATE, ENTITIES, FLAG, TEXT, columns
from starhouse.sources.text_files import write_lines

# Spark CSV options that match the delivery file format.
_CSV_OPTIONS = {
    "sep": "|",
    "header": "true",
    "escape": "\\",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}

# Spark reads "" as null unless nullValue is set to something else, so use two Unicode noncharacters as a sentinel.
_NULL_MARKER = "\ufdd0\ufdef"


def export_snapshot(df: DataFrame, root: str, entity: str) -> DataFrame:
    """Write an entity's rows in ID order with a header and no quoting, and return the rejected rows.

    Unquoted values cannot contain a pipe or a line break, and empty strings are written the same way as nulls.
    """
    column_names = ENTITIES[entity].names
    values = expr(f"array({', '.join(f'string({name})' for name in column_names)})")
    is_unwritable = array_join(values, "").rlike(r"[|\r\n]")
    lines_df = _select_export_columns(df.filter(~is_unwritable), entity).select(
        lit(entity).alias("entity"),
        lit("|".join(column_names)).alias("header"),
        LiteralDialect("|").line(values).alias("text"),
        column_names[0],
    )
    write_lines(
        lines_df,
        f"{root}/{DIMS.name}",
        DIMS.levels,
        f"entity={entity}",
        order_by=[column_names[0], "text"],
    )
    return df.filter(is_unwritable)


def export_changes(
    spark: SparkSession, tables: Mapping[str, DataFrame], root: str, cutoff: date
) -> None:
    """Write the rows of ``tables`` that take effect after the cutoff, partitioned by effective date and entity.

    Empty partitions are not created, and a rerun overwrites its previous output.
    """

    def export_entity(entity: str) -> None:
        _, changes_df = split_at_cutoff(
            _select_export_columns(tables[entity], entity), "valid_from", cutoff
        )
        output_df = changes_df.withColumns(
            {CHANGES.day_level: day_of("valid_from"), "entity": lit(entity)}
        )
        repartitioned_df = repartition_by_day(
            output_df,
            CHANGES.day_level,
            count_rows_per_day(output_df, CHANGES.day_level),
        )
        overwrite_partitions(
            repartitioned_df,
            f"{root}/{CHANGES.name}",
            CHANGES.levels,
            f"*/entity={entity}",
            "csv",
            **_CSV_OPTIONS,
        )

    run_concurrently(spark, *(partial(export_entity, entity) for entity in tables))


def read_exported_changes(spark: SparkSession, root: str, entity: str) -> DataFrame:
    """Read the output of :func:`export_changes`, with ``change_date`` and ``entity``. Supports multiline values."""
    base_path = f"{root}/{CHANGES.name}"
    schema = columns(*ENTITIES[entity], **{CHANGES.day_level: DATE, "entity": TEXT})
    partition_paths = glob(spark, f"{base_path}/*/entity={entity}")
    with bulk_listing(spark):
        reader = spark.read.schema(schema).options(
            **_CSV_OPTIONS, basePath=base_path, multiLine=True, nullValue=_NULL_MARKER
        )
        df = (
            reader.csv(partition_paths)
            if partition_paths
            else empty_dataframe(spark, schema)
        )
    return df.withColumnRenamed(CHANGES.day_level, "change_date")


def _select_export_columns(df: DataFrame, entity: str) -> DataFrame:
    """Select an entity's columns, formatting booleans as True and False to match the delivery format."""
    select_exprs = (
        f"initcap(string({f.name})) AS {f.name}" if f.dataType == FLAG else f.name
        for f in ENTITIES[entity]
    )
    return df.selectExpr(*select_exprs)
