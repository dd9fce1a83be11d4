"""Post-load repairs for late-arriving dimension changes and order lines, missing dates and geography changes.

Reloading a day resets it to the data known at its original nightly load, so rerun the repairs afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct

from starhouse.days import ALL_DAYS, Days
from starhouse.functions.dates import OPEN_END_DATE, date_key, key_to_date
from starhouse.operators.joins import prepare_for_skew_join
from starhouse.operators.tables import union_by_name
from starhouse.operators.versions import get_latest_per_key
from starhouse.plans.attributes import GEOGRAPHY_ATTRIBUTES, with_geography
from starhouse.plans.dimensions import (
    CUSTOMER,
    DIMENSIONS,
    VERSION_ORDER,
    get_member_rows,
)
from starhouse.plans.facts import FACT_DAY, build_cross_day_facts
from starhouse.session import materialize
from starhouse.sources.day_table import count_rows_per_day
from starhouse.warehouse.loads import Loader, on_current_files

CURRENT_CUSTOMERS = "current_customers"

_GEOGRAPHY_COLUMNS = (
    "city_name",
    "state_province_name",
    "sales_territory",
    "country_name",
)


@on_current_files
def restate_fact_keys(loader: Loader, within: Days = ALL_DAYS) -> DataFrame:
    """Re-key daily facts ``within`` the given days to the versions valid on their order date, using the full history.

    Returns the corrected sales with their old and new keys. Only partitions with corrections are rewritten.
    """
    inputs = loader.inputs
    fact_table = loader.warehouse.facts
    incremental_days = within & Days.after(inputs.cutoff)
    lookup = loader.key_lookup(Days.after(inputs.cutoff))
    keys = [dimension.key for dimension in DIMENSIONS]
    existing_facts = (
        _with_customer_id(
            _with_fact_struct(fact_table.read(incremental_days)),
            inputs.filed("sales_orders", incremental_days),
            lookup.customers,
        )
        .withColumnsRenamed({key: f"old_{key}" for key in keys})
        .join(lookup.items, "stock_item_key", "left")
        .withColumns(
            {
                "order_date": key_to_date("order_date_key"),
                "file_date": lit(OPEN_END_DATE),
            }
        )
    )
    key_change_cols = [f"{prefix}_{key}" for key in keys for prefix in ("old", "new")]
    corrections = materialize(
        lookup.with_supplier_key(lookup.with_customer_key(existing_facts))
        .withColumnsRenamed({key: f"new_{key}" for key in keys})
        .filter(" OR ".join(f"NOT old_{key} <=> new_{key}" for key in keys))
        .select("order_line_id", FACT_DAY, *key_change_cols, "fact")
    )

    if affected_days := Days.found_in(corrections, FACT_DAY):
        partition_facts = _with_fact_struct(fact_table.read(affected_days))
        old_facts = corrections.select("fact")
        new_facts = corrections.select("fact.*", *key_change_cols).withColumns(
            {key: col(f"new_{key}") for key in keys}
        )
        # Identical fact rows can belong to different customers, so preserve the duplicates that are not corrected.
        unchanged_duplicates = (
            partition_facts.join(old_facts.distinct(), "fact", "left_semi")
            .select("fact")
            .exceptAll(old_facts)
        )
        merged_facts = union_by_name(
            [
                partition_facts.join(old_facts.distinct(), "fact", "left_anti"),
                unchanged_duplicates.select("fact.*"),
                new_facts,
            ]
        )
        fact_table.replace(
            merged_facts, affected_days, count_rows_per_day(partition_facts, FACT_DAY)
        )
        loader.warehouse.on_change()
    return corrections.drop("fact")


def _with_fact_struct(facts: DataFrame) -> DataFrame:
    """Add ``fact``, a struct of all columns, as a null-safe join key, since no id column is unique."""
    return facts.withColumn("fact", struct(*facts.columns))


def _with_customer_id(
    facts: DataFrame, orders: DataFrame, customers: DataFrame
) -> DataFrame:
    """Look up each fact's ``customer_id`` by surrogate key, falling back to its order if the key is null or orphaned.

    An order id may be shared by several customers. Each of its lines then has one unmatched fact per order row
    whose customer key was not resolved. Those facts are identical, so they are allocated evenly across those rows.
    """
    order_key = struct("order_id", FACT_DAY, "order_date_key").alias("order")
    facts = facts.withColumn("order", order_key)
    matched_facts = facts.join(
        customers.select(CUSTOMER.key, CUSTOMER.id), CUSTOMER.key
    )
    unmatched_facts = materialize(facts.join(customers, CUSTOMER.key, "left_anti"))
    orders = orders.withColumns(
        {FACT_DAY: col("file_date"), "order_date_key": date_key("order_date")}
    )
    matched_orders = matched_facts.select("order", CUSTOMER.id).distinct()
    unmatched_orders = orders.select(order_key, CUSTOMER.id).join(
        matched_orders, matched_orders.columns, "left_anti"
    )
    order_row_counts = materialize(
        unmatched_orders.groupBy("order", CUSTOMER.id).agg(count("*").alias("own_rows"))
    )
    order_row_counts = prepare_for_skew_join(
        order_row_counts.join(
            order_row_counts.groupBy("order").agg(F.sum("own_rows").alias("all_rows")),
            "order",
        )
    )
    multi_customer_facts = (
        unmatched_facts.groupBy(facts.columns)
        .count()
        .join(order_row_counts.filter("own_rows < all_rows"), "order")
    )
    allocated_facts = multi_customer_facts.withColumn(
        "_copy", F.expr("explode(array_repeat(0, int(count * own_rows div all_rows)))")
    )
    fact_dfs = (
        matched_facts,
        unmatched_facts.join(order_row_counts.filter("own_rows = all_rows"), "order"),
        allocated_facts,
    )
    return union_by_name(df.select(*facts.columns, CUSTOMER.id) for df in fact_dfs)


@on_current_files
def recover_late_lines(loader: Loader, within: Days = ALL_DAYS) -> DataFrame:
    """Add lines whose file date differs from their order's to that order's fact partition.

    Both file dates must be loaded days ``within`` the given days. Returns the added facts, each with its line's
    ``line_file_date``. They are appended as new files, so existing data is not rewritten.
    """
    warehouse = loader.warehouse
    loaded_days = warehouse.log.loaded()
    days = loaded_days & within
    cross_day_facts = materialize(
        build_cross_day_facts(
            loader.inputs, loader.key_lookup(days or loaded_days), days
        )
    )
    existing_facts = warehouse.facts.read(Days.found_in(cross_day_facts, FACT_DAY))
    sale_key = struct(FACT_DAY, "order_id", "order_line_id").alias("sale")
    recovered_facts = materialize(
        cross_day_facts.select("*", sale_key)
        .join(existing_facts.select(sale_key), "sale", "left_anti")
        .drop("sale")
    )
    warehouse.facts.append(recovered_facts)
    warehouse.on_change()
    return recovered_facts


def extend_calendar(loader: Loader, within: Days = ALL_DAYS) -> DataFrame:
    """Extend the date dimension to cover the orders filed ``within`` the given days, and return the added rows."""
    new_dates = loader.extend_calendar(within)
    loader.warehouse.on_change()
    return new_dates


@on_current_files
def propagate_geography(loader: Loader) -> DataFrame:
    """Write ``current_customers``: each active version with both its latest and its originally loaded geography.

    Returns the customers whose geography has changed. The version history is not modified.
    """
    inputs = loader.inputs
    attributes = ["customer_name", *GEOGRAPHY_ATTRIBUTES]
    versions = loader.warehouse.versions(CUSTOMER)
    # The dimension stores only names, so the delivery city is taken from the version's source row.
    latest_source_rows = get_latest_per_key(
        get_member_rows(inputs, CUSTOMER, versions.days()), [CUSTOMER.id], VERSION_ORDER
    )
    old_names = {name: f"old_{name}" for name in _GEOGRAPHY_COLUMNS}
    active_customers = loader.warehouse.active_customers(
        *_GEOGRAPHY_COLUMNS
    ).withColumnsRenamed(old_names)
    active_customers = active_customers.join(
        latest_source_rows, CUSTOMER.id
    ).withColumn("today", lit(OPEN_END_DATE))
    current_customers = with_geography(active_customers, inputs, attributes, "today")
    stored_customers = loader.warehouse.store(
        CURRENT_CUSTOMERS,
        current_customers.select(CUSTOMER.id, *attributes, *old_names.values()),
    )
    changed_customers = stored_customers.filter(
        " OR ".join(f"NOT {old} <=> {name}" for name, old in old_names.items())
    )
    select_exprs = (
        expr
        for name, old in old_names.items()
        for expr in (old, f"{name} AS new_{name}")
    )
    return changed_customers.selectExpr(CUSTOMER.id, *select_exprs)
