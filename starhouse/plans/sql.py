"""Naive DuckDB SQL that builds the star schema from the input tables, as a test reference for the Spark plans.

``STAR_CTES`` is the ``WITH`` clause shared by the queries in this and other packages.
"""

from __future__ import annotations

CUTOFF = "DATE '2019-12-31'"
OPEN_END = "DATE '9999-12-31'"


def _member_rows_sql(member: str, inactive_label: str) -> str:
    return f"""
    {member}_rows AS (
        SELECT *, valid_from::DATE AS valid_from_date, coalesce(file_date, {CUTOFF}) AS load_date,
               row_number() OVER (ORDER BY is_change, file_date, {member}_id, valid_from) AS {member}_key
        FROM (SELECT *, NULL::DATE AS file_date, false AS is_change FROM {member}_snapshot
              UNION ALL BY NAME SELECT *, true AS is_change FROM {member}_changes)),
    {member}_intervals AS (
        SELECT {member}_key, coalesce(lead(valid_from_date) OVER chain - 1, {OPEN_END}) AS valid_to_date,
               if(lead({member}_key) OVER chain IS NULL, 'Y', '{inactive_label}') AS is_active_member
        FROM {member}_rows WINDOW chain AS (PARTITION BY {member}_id ORDER BY valid_from_date, {member}_key))"""


def code_name(code_list: str, code_column: str) -> str:
    return f"(SELECT code_name FROM code_lists WHERE list_name = '{code_list}' AND code_id = {code_column})"


def geography_joins_sql(source_alias: str, as_of_date: str) -> str:
    """Return the SQL joins that add ``city``, ``state`` and ``country`` to the relation ``source_alias``."""

    def lateral_join_sql(alias: str, table: str, condition: str) -> str:
        return f"""
        LEFT JOIN LATERAL (SELECT * FROM {table} place WHERE place.{condition} AND place.file_date <= {as_of_date}
                           ORDER BY place.valid_from DESC, place.file_date DESC LIMIT 1) {alias} ON true"""

    return (
        lateral_join_sql("city", "cities", f"city_id = {source_alias}.delivery_city_id")
        + lateral_join_sql(
            "state", "state_provinces", "state_province_id = city.state_province_id"
        )
        + lateral_join_sql("country", "countries", "country_id = state.country_id")
    )


GEOGRAPHY_COLUMNS = "city_name, state_province_name, sales_territory, country_name, continent, world_region, subregion"


def version_key_sql(member: str, as_of_date: str = "s.file_date") -> str:
    """Return the SQL expression that looks up the member's surrogate key for the sale aliased as ``s``."""
    latest_key_query = f"SELECT arg_max(v.{member}_key, (v.valid_from_date, v.{member}_key)) FROM {member}_rows v"
    member_condition = f"v.{member}_id = s.{member}_id"
    return f"""if(s.file_date <= {CUTOFF},
        ({latest_key_query} WHERE {member_condition} AND NOT v.is_change),
        ({latest_key_query} WHERE {member_condition} AND v.load_date <= {as_of_date} AND v.valid_from_date <= s.order_date))"""


STAR_CTES = f"""
WITH {_member_rows_sql("customer", "F")}, {_member_rows_sql("supplier", "N")},
    customer_versions AS (
        SELECT customer_key, customer_id, customer_name,
               {code_name("customer_categories", "customer_category_id")} AS customer_category_name,
               {code_name("buying_groups", "buying_group_id")} AS buying_group_name,
               {code_name("delivery_methods", "delivery_method_id")} AS delivery_method_name,
               credit_limit, standard_discount_percentage, {GEOGRAPHY_COLUMNS}, valid_from_date, load_date, is_change
        FROM customer_rows c {geography_joins_sql("c", "c.load_date")}),
    supplier_versions AS (
        SELECT supplier_key, supplier_id, supplier_name,
               {code_name("supplier_categories", "supplier_category_id")} AS supplier_category_name, payment_days,
               {code_name("delivery_methods", "delivery_method_id")} AS delivery_method_name,
               city_name, phone_number, bank_account_name, valid_from_date, load_date, is_change
        FROM supplier_rows s {geography_joins_sql("s", "s.load_date")}),
    items AS (
        SELECT row_number() OVER (ORDER BY stock_item_id) AS stock_item_key, stock_item_id,
               {code_name("colors", "color_id")} AS color_name,
               {code_name("package_types", "outer_package_id")} AS package_type_name, brand, supplier_id, lead_time_days
        FROM stock_items),
    pairs AS (
        SELECT l.order_line_id, o.order_id, o.customer_id, o.order_date, l.stock_item_id, l.quantity, l.unit_price,
               o.file_date, l.file_date AS line_file_date, l.quantity * l.unit_price AS amount, l.picked_quantity,
               l.picking_completed_when, o.expected_delivery_date, i.stock_item_key, i.supplier_id,
               strftime(o.order_date, '%Y%m%d')::INT AS order_date_key
        FROM sales_order_lines l JOIN sales_orders o ON o.order_id = l.order_id
        LEFT JOIN items i ON i.stock_item_id = l.stock_item_id),
    keyed_pairs AS (
        SELECT *, file_date AS sales_order_path_date,
               {version_key_sql("customer")} AS customer_key, {version_key_sql("supplier")} AS supplier_key
        FROM pairs s),
    sales AS (SELECT * FROM pairs WHERE file_date = line_file_date),
    facts AS (SELECT * FROM keyed_pairs WHERE file_date = line_file_date)
"""

_SALE_COLUMNS = "order_line_id, order_id, customer_id, order_date, stock_item_id, quantity, unit_price"

UNION_SNAPSHOT_CHANGES = f"""{STAR_CTES}
SELECT * EXCLUDE (file_date, is_change, valid_from_date, customer_key) FROM customer_rows"""

CUTOFF_SPLIT = f"""
SELECT customer_id, valid_from, file_date, if(valid_from::DATE <= {CUTOFF}, 'history', 'new') AS side
FROM customer_changes"""

LOOKUP_JOIN = f"""{STAR_CTES}
SELECT supplier_id, load_date, supplier_category_id, delivery_method_id,
       {code_name("supplier_categories", "supplier_category_id")} AS supplier_category_name,
       {code_name("delivery_methods", "delivery_method_id")} AS delivery_method_name
FROM supplier_rows"""

MIXED_TYPE_KEY_JOIN = f"""
SELECT stock_item_id, color_id, {code_name("colors", "color_id")} AS color_name FROM stock_items"""

HIERARCHY_JOIN = f"SELECT customer_id, {GEOGRAPHY_COLUMNS} FROM customer_snapshot c {geography_joins_sql('c', OPEN_END)}"

LATEST_LOOKUP_JOIN = f"""
SELECT supplier_id, s.valid_from, s.file_date, {GEOGRAPHY_COLUMNS} FROM supplier_changes s {geography_joins_sql("s", "s.file_date")}"""

ASSIGN_SURROGATE_KEYS = f"{STAR_CTES} SELECT customer_key, customer_id FROM customer_rows WHERE NOT is_change"

CONTINUE_SURROGATE_KEYS = f"""{STAR_CTES}
SELECT customer_key, customer_id, valid_from_date, load_date FROM customer_rows WHERE load_date > {CUTOFF}"""

MAX_SURROGATE_KEY = f"""{STAR_CTES}
SELECT 'customer' AS dimension_name, count(*) AS max_key FROM customer_rows
UNION ALL SELECT 'supplier', count(*) FROM supplier_rows"""

LATEST_PER_KEY = f"""{STAR_CTES}
SELECT customer_id, valid_from_date, credit_limit, load_date FROM customer_rows
QUALIFY customer_key = max(customer_key) OVER (PARTITION BY customer_id, valid_from_date)"""

VERSION_INTERVALS = f"""{STAR_CTES}
SELECT supplier_key, supplier_id, valid_from_date, valid_to_date, is_active_member
FROM supplier_rows JOIN supplier_intervals USING (supplier_key)"""

JOIN_ORDER_LINES = f"{STAR_CTES} SELECT {_SALE_COLUMNS} FROM pairs"

JOIN_SAME_DAY = f"{STAR_CTES} SELECT {_SALE_COLUMNS}, file_date FROM sales"

SURROGATE_KEY_LOOKUP = f"""{STAR_CTES}
SELECT order_id, strftime(order_date, '%Y%m%d')::INT AS order_date_key, o.customer_id, customer_key
FROM sales_orders o LEFT JOIN customer_rows c ON c.customer_id = o.customer_id AND NOT is_change"""

BRIDGE_LOOKUP = f"""{STAR_CTES}
SELECT order_line_id, stock_item_key, i.supplier_id, supplier_key
FROM sales_order_lines LEFT JOIN items i USING (stock_item_id)
LEFT JOIN supplier_rows s ON s.supplier_id = i.supplier_id AND NOT is_change"""
