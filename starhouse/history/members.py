"""Validity periods, change logs and point-in-time snapshots built from the full customer and supplier history."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_add,
    expr,
    greatest,
    last_day,
    lead,
    lit,
    months_between,
)

from starhouse.functions.measures import sum_money
from starhouse.operators import edits
from starhouse.operators.joins import as_of_join
from starhouse.operators.versions import (
    flag_overlaps,
    get_latest_per_key,
    merge_unchanged_periods,
    with_validity_in_key_order,
)
from starhouse.plans.attributes import RECENCY_ORDER, with_code_names
from starhouse.plans.dimensions import (
    CUSTOMER,
    VERSION_ORDER,
    Dimension,
    build_keyed_versions,
    get_member_rows,
)
from starhouse.sources.inputs import Inputs

# Source columns tracked for dimension changes.
TRACKED_CUSTOMER_COLUMNS = (
    "customer_name",
    "customer_category_id",
    "buying_group_id",
    "delivery_method_id",
    "delivery_city_id",
    "credit_limit",
    "standard_discount_percentage",
)
TRACKED_SUPPLIER_COLUMNS = ("bank_account_name", "phone_number", "payment_days")


def compact_history(
    inputs: Inputs, dimension: Dimension, tracked_cols: Sequence[str]
) -> DataFrame:
    """Keep each member's last version per day and merge consecutive versions with identical tracked values."""
    daily_latest_df = get_latest_per_key(
        get_member_rows(inputs, dimension),
        [dimension.id, "valid_from_date"],
        VERSION_ORDER,
    )
    return merge_unchanged_periods(daily_latest_df, dimension.id, tracked_cols)


def build_change_log(
    inputs: Inputs, dimension: Dimension, tracked_cols: Sequence[str]
) -> DataFrame:
    """Return the old and new value of every change to a tracked column, ignoring exact duplicates."""
    history_df = (
        get_member_rows(inputs, dimension)
        .select(dimension.id, *RECENCY_ORDER, *tracked_cols)
        .distinct()
    )
    return edits.detect_field_changes(
        history_df, dimension.id, RECENCY_ORDER, tracked_cols
    )


def find_reverted_edits(
    inputs: Inputs, dimension: Dimension, tracked_cols: Sequence[str]
) -> DataFrame:
    """Find edits reverted by a later row, as happens when full-row updates are sent from a stale copy."""
    history_df = get_latest_per_key(
        get_member_rows(inputs, dimension), [dimension.id, "valid_from"], ["file_date"]
    )
    return edits.reverted_edits(history_df, dimension.id, "valid_from", tracked_cols)


def build_load_order_intervals(inputs: Inputs, dimension: Dimension) -> DataFrame:
    """Build validity intervals in load order and flag overlaps caused by backdated changes."""
    versions_df = build_keyed_versions(inputs, dimension, attributes=[]).select(
        dimension.key, dimension.id, "valid_from_date"
    )
    intervals_df = with_validity_in_key_order(
        versions_df, dimension.id, dimension.key, dimension.inactive_label
    )
    return flag_overlaps(intervals_df, dimension.id)


def join_orders_to_customer_versions(
    inputs: Inputs, attributes: Sequence[str]
) -> DataFrame:
    """Join each order row to the customer version valid on its order date, regardless of when that version arrived."""
    version_cols = {name: name for name in (CUSTOMER.key, "valid_from_date")} | {
        "valid_to_date": "valid_from_date_last"
    }
    return as_of_join(
        inputs["sales_orders"].select("order_id", CUSTOMER.id, "order_date"),
        build_keyed_versions(inputs, CUSTOMER, attributes),
        on=CUSTOMER.id,
        days={"order_date": "valid_from_date"},
        tie_break=[CUSTOMER.key],
        columns=version_cols | {name: name for name in attributes},
    )


def summarize_customers_by_month_end(
    inputs: Inputs, first_month: date, last_month: date
) -> DataFrame:
    """Aggregate customer counts and credit limits by category at each month end in the range."""
    first_month_end = last_day(greatest("valid_from_date", lit(first_month)))
    history_df = get_member_rows(inputs, CUSTOMER).withColumn("since", first_month_end)
    last_month_end = last_day(lit(last_month))
    monthly_latest_df = get_latest_per_key(
        history_df.filter(col("since") <= last_month_end),
        [CUSTOMER.id, "since"],
        VERSION_ORDER,
    )
    next_start = lead("since").over(Window.partitionBy(CUSTOMER.id).orderBy("since"))
    num_months = months_between(
        coalesce(next_start, last_day(date_add(last_month_end, 1))), "since"
    ).cast("int")

    # Pre-aggregate customer versions that span the same months before exploding to one row per month.
    spans_df = (
        with_code_names(
            monthly_latest_df.withColumn("months", num_months),
            inputs,
            ["customer_category_name"],
        )
        .groupBy("customer_category_name", "since", "months")
        .agg(
            count("*").alias("members"),
            count_if("is_on_credit_hold").alias("held"),
            F.sum("credit_limit").alias("credit"),
        )
    )
    return (
        spans_df.withColumn("month", expr("explode(sequence(0, months - 1))"))
        .groupBy(
            expr("last_day(add_months(since, month))").alias("month_end"),
            "customer_category_name",
        )
        .agg(
            F.sum("members").alias("customer_count"),
            F.sum("held").alias("on_hold_count"),
            sum_money("credit").alias("total_credit_limit"),
        )
    )
