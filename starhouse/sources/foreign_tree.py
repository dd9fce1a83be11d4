"""Adapter for source systems that use their own folder names and PascalCase headers such as ``CustomerID``."""

from __future__ import annotations

import json
import zlib
from collections.abc import Collection, Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    from_json,
    lit,
    transform,
    try_element_at,
    xxhash64,
)

from starhouse.days import ALL_DAYS
from starhouse.sources.file_tree import DELIVERY_DIALECT, Area, FileTree, FolderTree
from starhouse.sources.folders import base_name, parent
from starhouse.sources.schemas import ENTITIES
from starhouse.sources.text_files import unchanged

# Name parts that the source system writes in uppercase.
_ACRONYMS = ("id", "url")

# The singular name of each lookup table, used as the prefix of its ID and name columns.
_CODE_NOUNS = {
    "customer_categories": "CustomerCategory",
    "buying_groups": "BuyingGroup",
    "delivery_methods": "DeliveryMethod",
    "supplier_categories": "SupplierCategory",
    "colors": "Color",
    "package_types": "PackageType",
}

# Default source-to-schema column mappings for names that differ by more than naming convention.
ALIASES = {
    "stock_items": {"Size": "item_size"},
    "cities": {"Location": "city_location"},
    "countries": {"Region": "world_region"},
    "calendar": {
        "Date": "calendar_date",
        "Day": "day_of_month",
        "Month": "month_number",
        "Quarter": "quarter_number",
        "Year": "year_number",
    },
    **{
        entity: {f"{prefix}ID": "code_id", f"{prefix}Name": "code_name"}
        for entity, prefix in _CODE_NOUNS.items()
    },
}


def to_pascal_case(name: str) -> str:
    """Convert snake_case to PascalCase with uppercase acronyms, e.g. ``customer_id`` to ``CustomerID``."""
    return "".join(
        part.upper() if part in _ACRONYMS else part.capitalize()
        for part in name.split("_")
    )


@dataclass(frozen=True)
class ForeignTree(FileTree):
    """Exposes the files under ``root`` in the standard layout without copying or renaming them.

    ``folders`` maps areas to paths relative to the root, ``entities`` maps folder names to entities, and
    ``columns`` maps header names to schema columns for each entity. PascalCase forms of schema columns and the
    :data:`ALIASES` are mapped automatically. All other names are left unchanged.
    """

    spark: SparkSession
    root: str
    folders: Mapping[str, str] = field(default_factory=dict)
    entities: Mapping[str, str] = field(default_factory=dict)
    columns: Mapping[str, Mapping[str, str]] = field(default_factory=dict)

    def lines(
        self, area, days=ALL_DAYS, entities=None, header_transform=unchanged
    ) -> DataFrame:
        tree, source_area = self._locate(area)
        folder_names = self._folder_names(area, entities)
        return tree.lines(
            source_area,
            days,
            folder_names,
            lambda files: header_transform(self._translated(files, area)),
        )

    def headers(self, area, entities=None) -> DataFrame:
        tree, source_area = self._locate(area)
        return self._translated(
            tree.headers(source_area, self._folder_names(area, entities)), area
        )

    def listing(self, area, days=ALL_DAYS) -> DataFrame:
        """List files with fingerprints that include the name mappings, so a mapping fix marks them as changed."""
        tree, source_area = self._locate(area)
        mapping_checksum = zlib.crc32(
            json.dumps([self.entities, self.columns], sort_keys=True).encode()
        )
        files = tree.listing(source_area, days).withColumn("entity", self._entity(area))
        return files.withColumn("stamp", xxhash64("stamp", lit(mapping_checksum)))

    def _locate(self, area: Area) -> tuple[FolderTree, Area]:
        folder = f"{self.root}/{self.folders.get(area.name, area.name).strip('/')}"
        return FolderTree(self.spark, parent(folder)), replace(
            area, name=base_name(folder)
        )

    def _folder_names(
        self, area: Area, entities: Collection[str] | None
    ) -> list[str] | None:
        if entities is None or (area.name in entities and not area.by_entity):
            return None
        return [
            name
            for name in {*entities, *self.entities}
            if self.entities.get(name, name) in entities
        ]

    def _entity(self, area: Area) -> Column:
        return (
            _resolve_alias(col("entity"), col("entity"), self.entities)
            if area.by_entity
            else lit(area.name)
        )

    def _translated(self, files: DataFrame, area: Area) -> DataFrame:
        column_mapping = {}
        for entity, schema in ENTITIES.items():
            names = {to_pascal_case(name): name for name in schema.names} | ALIASES.get(
                entity, {}
            )
            names.update(self.columns.get(entity, {}))
            column_mapping |= {
                f"{entity}/{source_name}": target_name
                for source_name, target_name in names.items()
            }
        names = transform(
            DELIVERY_DIALECT.names(col("header")),
            lambda name: _resolve_alias(
                name, concat_ws("/", "entity", name), column_mapping
            ),
        )
        files = files.withColumn("entity", self._entity(area))
        return files.withColumn("header", array_join(names, DELIVERY_DIALECT.separator))


def _resolve_alias(name: Column, key: Column, aliases: Mapping[str, str]) -> Column:
    return coalesce(
        try_element_at(from_json(lit(json.dumps(aliases)), "map<string, string>"), key),
        name,
    )
