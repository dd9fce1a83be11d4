"""Descriptive attributes resolved through lookups: code names and denormalized geography."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from starhouse.operators.joins import interval_join, lookup_join, prepare_for_skew_join
from starhouse.operators.spells import build_validity_intervals
from starhouse.sources.inputs import Inputs

# Sort order for selecting a key's latest raw row. Snapshot rows have no file_date, so change rows win ties.
RECENCY_ORDER = ("valid_from", "file_date")


class CodeLookup(NamedTuple):
    code_list: str
    code: str


CODE_LOOKUPS = {
    "customer_category_name": CodeLookup("customer_categories", "customer_category_id"),
    "buying_group_name": CodeLookup("buying_groups", "buying_group_id"),
    "delivery_method_name": CodeLookup("delivery_methods", "delivery_method_id"),
    "supplier_category_name": CodeLookup("supplier_categories", "supplier_category_id"),
    "color_name": CodeLookup("colors", "color_id"),
    "package_type_name": CodeLookup("package_types", "outer_package_id"),
}


class GeographyLevel(NamedTuple):
    table: str
    id: str
    reached_by: str
    attributes: tuple[str, ...]


GEOGRAPHY_LEVELS = (
    GeographyLevel("cities", "city_id", "delivery_city_id", ("city_name",)),
    GeographyLevel(
        "state_provinces",
        "state_province_id",
        "state_province_id",
        ("state_province_name", "sales_territory"),
    ),
    GeographyLevel(
        "countries",
        "country_id",
        "country_id",
        ("country_name", "continent", "world_region", "subregion"),
    ),
)
GEOGRAPHY_ATTRIBUTES = tuple(
    name for level in GEOGRAPHY_LEVELS for name in level.attributes
)


def get_source_columns(attributes: Sequence[str]) -> list[str]:
    """Return the raw columns needed to derive ``attributes``."""
    source_cols = {name: lookup.code for name, lookup in CODE_LOOKUPS.items()}
    source_cols |= dict.fromkeys(GEOGRAPHY_ATTRIBUTES, GEOGRAPHY_LEVELS[0].reached_by)
    return list(dict.fromkeys(source_cols.get(name, name) for name in attributes))


def with_lookup_attributes(
    df: DataFrame,
    inputs: Inputs,
    attributes: Sequence[str],
    as_of_col: str = "load_date",
) -> DataFrame:
    """Add the code names and geography columns listed in ``attributes``, reading only the required tables."""
    return with_geography(
        with_code_names(df, inputs, attributes), inputs, attributes, as_of_col
    )


def with_code_names(
    df: DataFrame, inputs: Inputs, attributes: Sequence[str]
) -> DataFrame:
    """Add the code names listed in ``attributes``. Null, fractional or unknown codes resolve to null."""
    for name in attributes:
        if lookup := CODE_LOOKUPS.get(name):
            codes = inputs["code_lists"].filter(col("list_name") == lookup.code_list)
            df = lookup_join(df, codes, {lookup.code: "code_id"}, {name: "code_name"})
    return df


def with_geography(
    df: DataFrame, inputs: Inputs, attributes: Sequence[str], as_of_col: str
) -> DataFrame:
    """Add delivery city, state and country attributes as known on each row's ``as_of_col`` date.

    Using only data received by that date makes a backfill match the original run. An unmatched key leaves that
    level and all subsequent levels null.
    """
    depth = max(
        (
            i + 1
            for i, level in enumerate(GEOGRAPHY_LEVELS)
            if set(level.attributes) & set(attributes)
        ),
        default=0,
    )
    for i, level in enumerate(GEOGRAPHY_LEVELS[:depth]):
        intervals = prepare_for_skew_join(
            build_validity_intervals(
                inputs[level.table], [level.id], "file_date", RECENCY_ORDER
            )
        )
        requested_cols = [name for name in level.attributes if name in attributes]
        next_join_keys = [GEOGRAPHY_LEVELS[i + 1].reached_by] if i + 1 < depth else []
        columns = {name: name for name in requested_cols + next_join_keys}
        df = interval_join(
            df,
            intervals,
            {level.reached_by: level.id},
            {as_of_col: "file_date"},
            columns,
        )
    return df
