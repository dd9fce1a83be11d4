"""The customer, supplier and stock item dimensions.

Customers and suppliers are SCD Type 2 dimensions. Every snapshot row and every change row creates a version,
including duplicate or unchanged rows, and no values are carried forward from earlier versions.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, lit
from pyspark.sql.types import StructType

from starhouse.days import ALL_DAYS, Days
from starhouse.functions.dates import day_of
from starhouse.operators.joins import prepare_for_skew_join
from starhouse.operators.keys import assign_keys, continue_keys
from starhouse.operators.tables import union_by_name
from starhouse.operators.versions import get_latest_per_key, with_validity
from starhouse.plans.attributes import (
    RECENCY_ORDER,
    with_lookup_attributes,
    get_source_columns,
    with_code_names,
)
from starhouse.sources.inputs import Inputs
from starhouse.sources.schemas import (
    DATE,
    DECIMAL,
    ENTITIES,
    FEEDS,
    FLAG,
    ID,
    INT,
    TEXT,
    columns,
)

# Sorts a member's raw rows into version order. Equivalent to sorting by start date, then surrogate key.
VERSION_ORDER = ("valid_from_date", "file_date", "valid_from")


@dataclass(frozen=True)
class Dimension:
    """An SCD Type 2 dimension, sourced from the tables ``<member>_snapshot`` and ``<member>_changes``."""

    member: str
    attributes: StructType
    inactive_label: str

    @property
    def id(self) -> str:
        return f"{self.member}_id"

    @property
    def key(self) -> str:
        return f"{self.member}_key"

    @property
    def columns(self) -> list[str]:
        """The column names exposed to readers of the dimension."""
        return [self.key, self.id, *self.attributes.names, "valid_from_date"]

    @property
    def stored_schema(self) -> StructType:
        key_fields = columns(**{self.key: ID, self.id: ID})
        return columns(
            *key_fields,
            *self.attributes,
            valid_from_date=DATE,
            from_snapshot=FLAG,
            load_date=DATE,
        )


CUSTOMER = Dimension(
    "customer",
    columns(
        customer_name=TEXT,
        customer_category_name=TEXT,
        buying_group_name=TEXT,
        delivery_method_name=TEXT,
        credit_limit=DECIMAL(10, 2),
        standard_discount_percentage=DECIMAL(5, 2),
        city_name=TEXT,
        state_province_name=TEXT,
        sales_territory=TEXT,
        country_name=TEXT,
        continent=TEXT,
        world_region=TEXT,
        subregion=TEXT,
    ),
    inactive_label="F",
)

SUPPLIER = Dimension(
    "supplier",
    columns(
        supplier_name=TEXT,
        supplier_category_name=TEXT,
        payment_days=INT,
        delivery_method_name=TEXT,
        city_name=TEXT,
        phone_number=TEXT,
        bank_account_name=TEXT,
    ),
    inactive_label="N",
)

DIMENSIONS = (CUSTOMER, SUPPLIER)

STOCK_ITEM_SCHEMA = columns(
    stock_item_key=ID,
    stock_item_id=ID,
    color_name=TEXT,
    package_type_name=TEXT,
    brand=TEXT,
    supplier_name=TEXT,
    lead_time_days=INT,
    valid_from_date=DATE,
)

_ITEM_ATTRIBUTES = ("color_name", "package_type_name", "brand", "lead_time_days")

# Items have no history; they are treated as valid from the first day of the business calendar.
ITEMS_VALID_FROM = date(2013, 1, 1)


def get_member_rows(
    inputs: Inputs, dimension: Dimension, days: Days = ALL_DAYS
) -> DataFrame:
    """Return the snapshot and change rows for ``days``, with ``valid_from_date``, ``load_date`` and ``from_snapshot``.

    Snapshot rows are loaded on the cutoff date. Their ``file_date`` is null, so they sort before all change rows.
    """
    changes = inputs.filed(f"{dimension.member}_changes", days)
    dfs = [changes.selectExpr("*", "file_date AS load_date", "false AS from_snapshot")]
    if inputs.cutoff in days:
        snapshot = inputs[f"{dimension.member}_snapshot"]
        dfs.append(
            snapshot.selectExpr(
                "*", f"DATE '{inputs.cutoff}' AS load_date", "true AS from_snapshot"
            )
        )
    return union_by_name(dfs).withColumn("valid_from_date", day_of("valid_from"))


def get_latest_records(inputs: Inputs, entity: str) -> DataFrame:
    """Return the latest raw row for each member of a feed entity, by ``valid_from`` and then file date.

    The constant ``rn`` column is the row number, which consumers of these views filter and join on.
    """
    by_entity = {f"{dimension.member}s": dimension for dimension in DIMENSIONS}
    records = (
        get_member_rows(inputs, by_entity[entity])
        if entity in by_entity
        else inputs[FEEDS[entity]]
    )
    column_names = ENTITIES[entity].names
    return get_latest_per_key(records, column_names[:1], RECENCY_ORDER).selectExpr(
        *column_names, "1 AS rn"
    )


def build_keyed_versions(
    inputs: Inputs,
    dimension: Dimension,
    attributes: Sequence[str] | None = None,
    days: Days = ALL_DAYS,
    earlier: DataFrame | None = None,
) -> DataFrame:
    """Build the versions loaded on ``days`` with surrogate keys and the given ``attributes`` (all by default).

    Keys continue from those of the ``earlier`` versions, ordered by file date, id and ``valid_from``. Loading a
    date range in one batch therefore assigns the same keys as loading it day by day.
    """
    attributes = dimension.attributes.names if attributes is None else attributes
    metadata_columns = ["valid_from_date", "from_snapshot", "load_date"]
    key_order = ["file_date", dimension.id, "valid_from"]
    records = get_member_rows(inputs, dimension, days).select(
        *key_order, *get_source_columns(attributes), *metadata_columns
    )
    if earlier is None:
        keyed_df = assign_keys(records, key_order, dimension.key)
    else:
        keyed_df = continue_keys(records, earlier, key_order, dimension.key)
    return with_lookup_attributes(keyed_df, inputs, attributes).select(
        dimension.key, dimension.id, *attributes, *metadata_columns
    )


def build_history_view(versions: DataFrame, dimension: Dimension) -> DataFrame:
    """Return every version with its end date and active flag, both derived on read."""
    return with_validity(
        versions.select(*dimension.columns),
        dimension.id,
        dimension.key,
        dimension.inactive_label,
    )


def item_sort_order() -> list[Column]:
    """Return the sort order for an item's records. Sales use the first record, which has the lowest supplier id."""
    return [
        asc_nulls_last(name)
        for name in (SUPPLIER.id, *get_source_columns(_ITEM_ATTRIBUTES))
    ]


def build_stock_item_dimension(
    inputs: Inputs, valid_from: date = ITEMS_VALID_FROM
) -> DataFrame:
    """Build one row per item record, keyed in id order, with color, outer package and supplier name at the cutoff."""
    items = inputs.item_records().select(
        "stock_item_id", SUPPLIER.id, *get_source_columns(_ITEM_ATTRIBUTES)
    )
    keyed_df = assign_keys(
        items, ["stock_item_id", *item_sort_order()], "stock_item_key"
    )
    # A snapshot taken from a full export can contain duplicate suppliers. Deduplicate them to avoid join fan-out.
    suppliers = (
        inputs["supplier_snapshot"]
        .groupBy(SUPPLIER.id)
        .agg(F.min("supplier_name").alias("supplier_name"))
    )
    enriched_df = with_code_names(keyed_df, inputs, _ITEM_ATTRIBUTES).join(
        prepare_for_skew_join(suppliers), SUPPLIER.id, "left"
    )
    return enriched_df.withColumn("valid_from_date", lit(valid_from)).select(
        *STOCK_ITEM_SCHEMA.names
    )
