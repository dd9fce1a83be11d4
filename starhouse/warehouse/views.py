"""Temporary views over the lake and the warehouse, for SQL users.

A view's file listing is fixed at registration. Views are therefore re-registered whenever a landing or a load
completes through the ``Lake`` or ``Warehouse`` object they were published with.
"""

from __future__ import annotations

from functools import partial
from threading import Lock

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from starhouse.landing.lake import Lake
from starhouse.landing.staging import LakeInputs
from starhouse.operators.tables import union_by_name
from starhouse.operators.versions import get_latest_per_key
from starhouse.plans.attributes import GEOGRAPHY_LEVELS, RECENCY_ORDER
from starhouse.plans.dimensions import (
    DIMENSIONS,
    build_history_view,
    get_latest_records,
)
from starhouse.sources.delimited import cast_valid_rows
from starhouse.sources.file_tree import AREAS, CHANGES, DIMS, Area
from starhouse.sources.inputs import Inputs
from starhouse.sources.schemas import CODE_LISTS, ENTITIES, FEEDS
from starhouse.warehouse.store import DATES, STOCK_ITEMS, Warehouse

_EXPORTED_ENTITIES = [
    entity for entity in ENTITIES if entity not in (area.name for area in AREAS)
]


def publish_views(inputs: Inputs, warehouse: Warehouse) -> list[str]:
    """Register the raw, change, latest, dimension and fact relations as temporary views, and return their names."""
    warehouse.on_change = partial(publish_views, inputs, warehouse)
    if isinstance(inputs, LakeInputs):
        return publish_lake_views(inputs.lake) + _register_views(
            _star_relations(warehouse)
        )
    with inputs.reopened():
        return _register_views(_input_relations(inputs) | _star_relations(warehouse))


def publish_star_views(warehouse: Warehouse) -> list[str]:
    """Register only the dimension and fact views, and return their names."""
    warehouse.on_change = partial(publish_star_views, warehouse)
    return _register_views(_star_relations(warehouse))


def publish_lake_views(lake: Lake) -> list[str]:
    """Register typed views of the valid landed records, and return their names. No star schema is required.

    ``raw_ENTITY`` holds a full export, orders or order lines. ``changed_ENTITY`` is a change feed, and
    ``latest_ENTITY`` holds the latest record per id across both. Filtering on ``file_date`` prunes other days' files.
    """
    typed_relations: dict[str, DataFrame] = {}
    lock = Lock()

    def refresh_views(*areas: Area) -> list[str]:
        refreshed = {
            name: df
            for area in areas
            for name, df in _lake_relations(lake, area).items()
        }
        with lock:
            typed_relations.update(refreshed)
            if any(area.by_entity for area in areas):
                refreshed |= {
                    f"latest_{entity}": _get_latest_records(entity, typed_relations)
                    for entity in FEEDS
                }
            return _register_views(refreshed)

    view_names = refresh_views(*AREAS)
    lake.on_change = refresh_views
    return view_names


def _lake_relations(lake: Lake, area: Area) -> dict[str, DataFrame]:
    records_df = lake.records(area)
    date_columns = ["file_date"] if area.day_level else []
    prefix, entities = {
        DIMS: ("raw", _EXPORTED_ENTITIES),
        CHANGES: ("changed", FEEDS),
    }.get(area, ("raw", [area.name]))
    return {
        f"{prefix}_{entity}": cast_valid_rows(
            records_df.filter(col("entity") == entity), ENTITIES[entity], *date_columns
        )
        for entity in entities
    }


def _get_latest_records(entity: str, relations: dict[str, DataFrame]) -> DataFrame:
    df = union_by_name([relations[f"raw_{entity}"], relations[f"changed_{entity}"]])
    columns = ENTITIES[entity].names
    return get_latest_per_key(df, columns[:1], RECENCY_ORDER).selectExpr(
        *columns, "1 AS rn"
    )


def _input_relations(inputs: Inputs) -> dict[str, DataFrame]:
    relations = {
        "raw_orders": inputs["sales_orders"],
        "raw_order_lines": inputs["sales_order_lines"],
        "raw_stock_items": inputs["stock_items"],
    }
    for member in (dimension.member for dimension in DIMENSIONS):
        relations[f"raw_{member}s"] = inputs[f"{member}_snapshot"]
        relations[f"changed_{member}s"] = inputs[f"{member}_changes"]
    for table in (level.table for level in GEOGRAPHY_LEVELS):
        relations[f"raw_{table}"] = (
            inputs[table].filter(col("file_date") <= inputs.cutoff).drop("file_date")
        )
        relations[f"changed_{table}"] = inputs[table].filter(
            col("file_date") > inputs.cutoff
        )
    for name in CODE_LISTS:
        relations[f"raw_{name}"] = (
            inputs["code_lists"].filter(col("list_name") == name).drop("list_name")
        )
    return relations | {
        f"latest_{entity}": get_latest_records(inputs, entity) for entity in FEEDS
    }


def _star_relations(warehouse: Warehouse) -> dict[str, DataFrame]:
    relations = {
        "fact_sales": warehouse.facts.read(),
        **{name: warehouse.table(name) for name in (STOCK_ITEMS, DATES)},
    }
    for dimension in DIMENSIONS:
        versions_df = warehouse.versions(dimension).read()
        relations[f"dim_{dimension.member}s"] = versions_df.select(
            *dimension.columns, "load_date"
        )
        relations[f"dim_{dimension.member}s_scd2"] = build_history_view(
            versions_df, dimension
        )
    return relations


def _register_views(relations: dict[str, DataFrame]) -> list[str]:
    for name, df in relations.items():
        df.createOrReplaceTempView(name)
    return list(relations)
