"""Column-level profiling of the data landed in a lake."""

from __future__ import annotations

import json
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, expr, from_json, get, lit, when
from pyspark.sql.types import (
    BooleanType,
    DateType,
    IntegralType,
    StructField,
    TimestampNTZType,
)

from starhouse.functions.measures import total
from starhouse.landing.lake import Lake
from starhouse.operators.tables import union_by_name
from starhouse.session import materialize, run_concurrently
from starhouse.sources.delimited import cast_valid_rows
from starhouse.sources.file_tree import AREAS
from starhouse.sources.schemas import CODE_LISTS, ENTITIES

# Typed columns for comparing unpivoted values, which avoids casting numbers and timestamps to strings.
_VALUE_TYPES = {"number": "bigint", "moment": "timestamp_ntz", "text": "string"}


def profile_landed_columns(lake: Lake) -> DataFrame:
    """Compute valid record, non-null and exact distinct counts for each entity and declared column.

    Full exports and daily partitions are counted together, and values are compared using their declared type. After
    landing a new source, an all-null or constant column indicates a misread header name.
    """
    records_by_area = {
        area: lake.records(area).select("entity", "names", "fields") for area in AREAS
    }
    # Materialize multi-entity areas so they are parsed only once. The other areas hold most of the data and are streamed.
    multi_entity_df = materialize(
        union_by_name(df for area, df in records_by_area.items() if area.by_entity)
    )
    declared_columns = [
        (entity, name) for entity, schema in ENTITIES.items() for name in schema.names
    ]
    entity_names, column_names = (
        from_json(lit(json.dumps(names)), "array<string>")
        for names in zip(*declared_columns)
    )

    def unpivot_entities(entities: list[str]) -> DataFrame:
        schema = ENTITIES[entities[0]]
        area_dfs = [df for area, df in records_by_area.items() if area.name in entities]
        stack_args = ", ".join(
            f"_first + {index}, {_typed_value_sql(field)}"
            for index, field in enumerate(schema)
        )
        offset_cases = " ".join(
            f"WHEN '{entity}' THEN {declared_columns.index((entity, schema.names[0]))}"
            for entity in entities
        )
        valid_df = cast_valid_rows(
            union_by_name(
                [multi_entity_df.filter(col("entity").isin(entities)), *area_dfs]
            ),
            schema,
            "entity",
        )
        valid_df = valid_df.withColumn(
            "_first", expr(f"CASE entity {offset_cases} END")
        )
        return valid_df.selectExpr(
            f"stack({len(schema)}, {stack_args}) AS (place, {', '.join(_VALUE_TYPES)})"
        )

    entity_groups = [
        list(CODE_LISTS),
        *([entity] for entity in ENTITIES if entity not in CODE_LISTS),
    ]
    is_not_null = expr(
        " OR ".join(f"{value_column} IS NOT NULL" for value_column in _VALUE_TYPES)
    )
    counts = (
        union_by_name(
            run_concurrently(
                lake.spark,
                *(partial(unpivot_entities, entities) for entities in entity_groups),
            )
        )
        .groupBy("place", *_VALUE_TYPES)
        .count()
        .groupBy("place")
        .agg(
            total("count").alias("record_count"),
            total(when(is_not_null, col("count"))).alias("filled_count"),
            count_if(is_not_null).alias("distinct_count"),
        )
    )
    label_columns = get(entity_names, "place").alias("entity"), get(
        column_names, "place"
    ).alias("column_name")
    return counts.select(*label_columns, *counts.columns[1:])


def _typed_value_sql(field: StructField) -> str:
    """Build SQL for the typed value columns, populating the one for the field's type and leaving the others null."""
    match field.dataType:
        case IntegralType() | BooleanType():
            target_column = "number"
        case DateType() | TimestampNTZType():
            target_column = "moment"
        case _:
            target_column = "text"
    return ", ".join(
        f"CAST({field.name if column == target_column else 'NULL'} AS {sql_type})"
        for column, sql_type in _VALUE_TYPES.items()
    )
