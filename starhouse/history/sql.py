"""DuckDB reference SQL for this package's queries. Tests compare the Spark results against it."""

from __future__ import annotations

from starhouse.history.members import TRACKED_CUSTOMER_COLUMNS, TRACKED_SUPPLIER_COLUMNS
from starhouse.plans.sql import OPEN_END, STAR_CTES, code_name


def _latest_member_sql(entity: str) -> str:
    return f"""{STAR_CTES}
    SELECT * EXCLUDE (file_date, is_change, valid_from_date, load_date, {entity}_key), 1 AS rn FROM {entity}_rows
    QUALIFY row_number() OVER (PARTITION BY {entity}_id ORDER BY valid_from DESC, {entity}_key DESC) = 1"""


def _latest_location_sql(table: str, id_col: str) -> str:
    return f"""SELECT * EXCLUDE (file_date), 1 AS rn FROM {table}
    QUALIFY row_number() OVER (PARTITION BY {id_col} ORDER BY valid_from DESC, file_date DESC) = 1"""


LATEST_CUSTOMERS = _latest_member_sql("customer")
LATEST_SUPPLIERS = _latest_member_sql("supplier")
LATEST_CITIES = _latest_location_sql("cities", "city_id")
LATEST_STATE_PROVINCES = _latest_location_sql("state_provinces", "state_province_id")
LATEST_COUNTRIES = _latest_location_sql("countries", "country_id")

DIM_CUSTOMERS_SCD2_KEY_ORDER = f"""{STAR_CTES},
    chained AS (
        SELECT customer_key, customer_id, valid_from_date,
               coalesce(lead(valid_from_date) OVER chain - 1, {OPEN_END}) AS valid_to_date,
               if(lead(customer_key) OVER chain IS NULL, 'Y', 'F') AS is_active_member
        FROM customer_rows WINDOW chain AS (PARTITION BY customer_id ORDER BY customer_key))
SELECT *, EXISTS (FROM chained b WHERE b.customer_id = a.customer_id AND b.customer_key <> a.customer_key
                  AND greatest(a.valid_from_date, b.valid_from_date) <= least(a.valid_to_date, b.valid_to_date)
                 ) AS has_overlap
FROM chained a"""

POINT_IN_TIME_JOIN = f"""{STAR_CTES}
SELECT order_id, o.customer_id, order_date, customer_key, valid_from_date, valid_to_date, credit_limit
FROM sales_orders o LEFT JOIN (FROM customer_rows JOIN customer_intervals USING (customer_key)) v
ON v.customer_id = o.customer_id AND order_date BETWEEN valid_from_date AND valid_to_date"""

_TRACKED_COLUMNS_SQL = ", ".join(TRACKED_CUSTOMER_COLUMNS)
COMPACT_CUSTOMER_VERSIONS = f"""{STAR_CTES},
    kept AS (
        FROM customer_rows QUALIFY customer_key = max(customer_key) OVER (PARTITION BY customer_id, valid_from_date)),
    islands AS (
        SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY valid_from_date)
                - row_number() OVER (PARTITION BY customer_id, {_TRACKED_COLUMNS_SQL} ORDER BY valid_from_date) AS island
        FROM kept JOIN customer_intervals USING (customer_key))
SELECT customer_id, min(valid_from_date) AS valid_from_date, max(valid_to_date) AS valid_to_date, {_TRACKED_COLUMNS_SQL},
       count(*) AS merged_versions
FROM islands GROUP BY customer_id, island, {_TRACKED_COLUMNS_SQL}"""

CUSTOMER_CHANGE_DIFF = STAR_CTES + " UNION ALL ".join(
    f"""(SELECT customer_id, valid_from, file_date, '{name}' AS column_name,
                (lag({name}) OVER chain)::VARCHAR AS old_value, {name}::VARCHAR AS new_value
         FROM customer_rows WINDOW chain AS (PARTITION BY customer_id ORDER BY valid_from, customer_key)
         QUALIFY row_number() OVER chain > 1 AND old_value IS DISTINCT FROM new_value)"""
    for name in TRACKED_CUSTOMER_COLUMNS
)

_SUPPLIER_VALUES = " UNION ALL ".join(
    f"SELECT supplier_id, valid_from, '{name}' AS column_name, {name}::VARCHAR AS content FROM kept"
    for name in TRACKED_SUPPLIER_COLUMNS
)
SUPPLIER_REVERTED_EDITS = f"""{STAR_CTES},
    kept AS (FROM supplier_rows QUALIFY supplier_key = max(supplier_key) OVER (PARTITION BY supplier_id, valid_from)),
    runs AS (
        FROM ({_SUPPLIER_VALUES}) WINDOW chain AS (PARTITION BY supplier_id, column_name ORDER BY valid_from)
        QUALIFY row_number() OVER chain = 1 OR content IS DISTINCT FROM lag(content) OVER chain)
SELECT supplier_id, column_name, valid_from AS reverted_at, lag(valid_from) OVER chain AS edited_at,
       lag(content) OVER chain AS lost_value, content AS restored_value
FROM runs WINDOW chain AS (PARTITION BY supplier_id, column_name ORDER BY valid_from)
QUALIFY row_number() OVER chain > 2 AND content IS NOT DISTINCT FROM lag(content, 2) OVER chain"""

CUSTOMER_MONTH_END_SNAPSHOT = f"""{STAR_CTES},
    month_ends AS (
        SELECT last_day(unnest(generate_series(DATE '2019-12-01', DATE '2021-04-01', INTERVAL 1 MONTH))) AS month_end),
    states AS (
        SELECT *, {code_name("customer_categories", "customer_category_id")} AS customer_category_name
        FROM customer_rows JOIN customer_intervals USING (customer_key))
SELECT month_end, customer_category_name, count(*) AS customer_count,
       count(*) FILTER (is_on_credit_hold) AS on_hold_count,
       coalesce(sum(credit_limit), 0)::DECIMAL(38, 2) AS total_credit_limit
FROM month_ends JOIN states ON month_end BETWEEN valid_from_date AND valid_to_date GROUP BY ALL"""
