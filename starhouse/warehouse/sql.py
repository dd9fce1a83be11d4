"""DuckDB reference SQL for this package's queries. Tests validate the Spark jobs against it."""

from __future__ import annotations

from starhouse.history.sql import LATEST_CUSTOMERS
from starhouse.plans.sql import (
    CUTOFF,
    OPEN_END,
    STAR_CTES,
    geography_joins_sql,
    version_key_sql,
)
from starhouse.sources.sql import RECORDS, parse_lines_sql, valid_records_sql

_FACT_COLUMNS = "order_date_key, customer_key, stock_item_key, supplier_key, order_line_id, order_id, quantity, unit_price"

PARTITION_WRITE = "SELECT * FROM sales_order_lines"
PARQUET_MATERIALIZE = LATEST_CUSTOMERS

DIM_CUSTOMERS = f"{STAR_CTES} SELECT * EXCLUDE (load_date, is_change) FROM customer_versions WHERE NOT is_change"
DIM_SUPPLIERS = f"{STAR_CTES} SELECT * EXCLUDE (load_date, is_change) FROM supplier_versions WHERE NOT is_change"
LOAD_CUSTOMER_CHANGES = (
    f"{STAR_CTES} SELECT * EXCLUDE (is_change) FROM customer_versions"
)
LOAD_SUPPLIER_CHANGES = (
    f"{STAR_CTES} SELECT * EXCLUDE (is_change) FROM supplier_versions"
)

DIM_CUSTOMERS_SCD2 = f"""{STAR_CTES}
SELECT * EXCLUDE (load_date, is_change) FROM customer_versions JOIN customer_intervals USING (customer_key)"""

DIM_SUPPLIERS_SCD2 = f"""{STAR_CTES}
SELECT * EXCLUDE (load_date, is_change) FROM supplier_versions JOIN supplier_intervals USING (supplier_key)"""

DIMENSION_SCAN = f"""{STAR_CTES}
SELECT load_date, count(*) AS versions, min(customer_key) AS first_key, max(customer_key) AS last_key
FROM customer_rows GROUP BY ALL"""

DIM_STOCK_ITEMS = f"""{STAR_CTES}
SELECT stock_item_key, stock_item_id, color_name, package_type_name, brand, supplier_name, lead_time_days,
       DATE '2013-01-01' AS valid_from_date
FROM items LEFT JOIN supplier_snapshot USING (supplier_id)"""

DIM_DATE = f"{RECORDS} SELECT * EXCLUDE (file_date) FROM {valid_records_sql('dims', 'calendar')}"

EXTEND_DIM_DATE = f"""{RECORDS},
    span AS (SELECT unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY))::DATE AS calendar_date
             FROM sales_orders)
SELECT strftime(calendar_date, '%Y%m%d')::INT AS date_key, calendar_date, day(calendar_date)::INT AS day_of_month,
       dayofweek(calendar_date)::INT + 1 AS week_day, dayname(calendar_date) AS week_day_name,
       month(calendar_date)::INT AS month_number, monthname(calendar_date) AS month_name,
       quarter(calendar_date)::INT AS quarter_number, year(calendar_date)::INT AS year_number
FROM span ANTI JOIN {valid_records_sql("dims", "calendar")} USING (calendar_date)"""

FACT_SALES = f"{STAR_CTES} SELECT {_FACT_COLUMNS}, sales_order_path_date FROM facts"
LOAD_HISTORICAL_SALES = f"{FACT_SALES} WHERE file_date <= {CUTOFF}"
LOAD_DAILY_SALES = f"{FACT_SALES} WHERE file_date > {CUTOFF}"

FACT_SALES_INITIAL = f"{STAR_CTES} SELECT {_FACT_COLUMNS} FROM keyed_pairs WHERE greatest(file_date, line_file_date) <= {CUTOFF}"

FACT_SCAN = f"""{STAR_CTES}
SELECT sales_order_path_date, count(*) AS line_count, coalesce(sum(quantity), 0)::BIGINT AS total_quantity,
       coalesce(sum(amount), 0)::DECIMAL(38, 2) AS revenue,
       count(customer_key) AS customer_keys, count(supplier_key) AS supplier_keys
FROM facts GROUP BY ALL"""

WAREHOUSE_INITIAL_BUILD = f"""{STAR_CTES}
SELECT order_line_id, order_id, order_date_key, c.customer_id, customer_name, customer_category_name,
       i.stock_item_id, brand, s.supplier_id, supplier_name, quantity, unit_price
FROM facts LEFT JOIN customer_versions c USING (customer_key) LEFT JOIN items i USING (stock_item_key)
LEFT JOIN supplier_versions s USING (supplier_key)
WHERE file_date <= {CUTOFF}"""

WAREHOUSE_DAILY_RUN = f"""{STAR_CTES}
SELECT {_FACT_COLUMNS}, credit_limit, payment_days, {CUTOFF} + 2 AS next_process_date
FROM facts LEFT JOIN customer_versions USING (customer_key) LEFT JOIN supplier_versions USING (supplier_key)
WHERE file_date = {CUTOFF} + 1"""


def _extract_versions_cte(member: str, file_date_predicate: str) -> str:
    return f"""{member}_versions AS (
        SELECT {member}_id AS id, valid_from::DATE AS day, day AS filed, true AS is_export
        FROM {valid_records_sql("dims", f"{member}s")}
        UNION ALL SELECT {member}_id, valid_from::DATE, file_date, false
        FROM {valid_records_sql("changes", f"{member}s")} WHERE {file_date_predicate})"""


def _extract_version_start_sql(member: str) -> str:
    return f"""(
        SELECT max(day) FROM {member}_versions WHERE id = {member}_id
        AND if(file_date <= {CUTOFF}, is_export AND filed <= {CUTOFF}, filed <= file_date AND day <= order_date)
    ) AS {member}_valid_from"""


def facts_from_extracts_sql(file_date_predicate: str) -> str:
    """Build SQL that derives facts from the full exports and the daily partitions matching ``file_date_predicate``."""
    return f"""{RECORDS}, {_extract_versions_cte("customer", file_date_predicate)}, {_extract_versions_cte("supplier", file_date_predicate)},
    items AS (
        SELECT stock_item_id, min(supplier_id) AS supplier_id FROM {valid_records_sql("dims", "stock_items")} GROUP BY ALL),
    sales AS (
        SELECT file_date, order_line_id, order_id, order_date, quantity, unit_price, customer_id, supplier_id
        FROM {valid_records_sql("order_lines", "order_lines")} JOIN {valid_records_sql("orders", "orders")}
        USING (order_id, file_date) LEFT JOIN items USING (stock_item_id))
SELECT * EXCLUDE (customer_id, supplier_id), {_extract_version_start_sql("customer")}, {_extract_version_start_sql("supplier")}
FROM sales WHERE {file_date_predicate}"""


EXTRACTS_TO_STAR = facts_from_extracts_sql("true")


def _prepared_export_sql(entity: str) -> str:
    cutoff_predicate = (
        f"valid_from::DATE <= {CUTOFF}"
        if entity in ("customers", "suppliers", "cities")
        else "true"
    )
    return f"(FROM {valid_records_sql('dims', entity, 'prepared')} WHERE {cutoff_predicate})"


def _min_name_sql(entity: str, prefix: str, foreign_key: str) -> str:
    return f"(SELECT min({prefix}_name) FROM {_prepared_export_sql(entity)} found WHERE found.{prefix}_id = own.{foreign_key})"


def _prepared_parties_sql(member: str) -> str:
    return f"""
    SELECT '{member}' AS dimension_name, {member}_id AS member_id, {member}_name AS party_name,
           {_min_name_sql(f"{member}_categories", "code", f"{member}_category_id")} AS code_name,
           {_min_name_sql("cities", "city", "delivery_city_id")} AS city_name
    FROM {_prepared_export_sql(f"{member}s")} own"""


PREPARED_EXPORTS_TO_STAR = rf"""{RECORDS},
    rewritten AS (
        SELECT area, entity, file_date, names, CASE
            WHEN entity IN ('customers', 'cities') THEN if(
                is_sound AND len(list_filter(fields, lambda f: contains(f, '|'))) = 0,
                array_to_string(list_transform(fields, lambda f: coalesce(f, '')), '|'), NULL)
            WHEN entity = 'stock_items' THEN if(
                len(string_split(line, '|')) = len(names),
                array_to_string(list_transform(string_split(line, '|'), lambda f, i: if(
                    names[i] IN ('stock_item_name', 'search_details'), translate(f, '"\', ''), f)), '|'), NULL)
            ELSE line END AS line
        FROM literal_records),
    prepared AS ({parse_lines_sql("rewritten")})
{_prepared_parties_sql("customer")} UNION ALL {_prepared_parties_sql("supplier")} UNION ALL
SELECT 'stock_item', stock_item_id, {_min_name_sql("suppliers", "supplier", "supplier_id")},
       {_min_name_sql("colors", "code", "color_id")}, NULL
FROM {_prepared_export_sql("stock_items")} own"""

RESTATE_FACT_KEYS = f"""{STAR_CTES},
    compared AS (
        SELECT order_line_id, sales_order_path_date,
               customer_key AS old_customer_key, {version_key_sql("customer", OPEN_END)} AS new_customer_key,
               supplier_key AS old_supplier_key, {version_key_sql("supplier", OPEN_END)} AS new_supplier_key
        FROM facts s)
SELECT * FROM compared
WHERE old_customer_key IS DISTINCT FROM new_customer_key OR old_supplier_key IS DISTINCT FROM new_supplier_key"""

RECOVER_LATE_LINES = f"""{STAR_CTES}
SELECT {_FACT_COLUMNS}, sales_order_path_date, line_file_date FROM keyed_pairs WHERE file_date <> line_file_date"""

_GEOGRAPHY_COLUMNS = (
    "city_name",
    "state_province_name",
    "sales_territory",
    "country_name",
)
PROPAGATE_GEOGRAPHY = f"""{STAR_CTES},
    active AS (FROM customer_rows JOIN customer_intervals USING (customer_key) WHERE is_active_member = 'Y'),
    stored AS (SELECT customer_id, {", ".join(_GEOGRAPHY_COLUMNS)} FROM active c {geography_joins_sql("c", "c.load_date")}),
    today AS (SELECT customer_id, {", ".join(_GEOGRAPHY_COLUMNS)} FROM active c {geography_joins_sql("c", OPEN_END)})
SELECT customer_id, {", ".join(f"stored.{name} AS old_{name}, today.{name} AS new_{name}" for name in _GEOGRAPHY_COLUMNS)}
FROM stored JOIN today USING (customer_id)
WHERE {" OR ".join(f"stored.{name} IS DISTINCT FROM today.{name}" for name in _GEOGRAPHY_COLUMNS)}"""

UPSERT_CURRENT_SUPPLIERS = f"""{STAR_CTES},
    candidates AS (
        FROM supplier_rows QUALIFY supplier_key = max(supplier_key) OVER (PARTITION BY supplier_id, file_date)),
    judged AS (
        SELECT *, EXISTS (FROM candidates e WHERE e.supplier_id = c.supplier_id AND e.supplier_key < c.supplier_key
                          AND e.valid_from > c.valid_from) AS is_stale
        FROM candidates c),
    outcomes AS (
        SELECT max(supplier_key) FILTER (NOT is_stale) AS supplier_key, arg_min(load_date, supplier_key) AS inserted_on,
               count(*) FILTER (NOT is_stale) - 1 AS replaced_count, count(*) FILTER (is_stale) AS stale_count
        FROM judged GROUP BY supplier_id)
SELECT supplier_id, supplier_name, payment_days, phone_number, bank_account_name, valid_from,
       inserted_on, load_date AS updated_on, replaced_count, stale_count
FROM outcomes JOIN candidates USING (supplier_key)"""
