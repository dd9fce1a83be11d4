"""DuckDB reference SQL for this package's exact queries, used by tests to verify the Spark results."""

from __future__ import annotations

from starhouse.plans.sql import CUTOFF, STAR_CTES
from starhouse.reports.sql import REVENUE

LOAD_RECONCILIATION = f"""{STAR_CTES},
    days AS (SELECT file_date FROM sales_orders UNION SELECT file_date FROM sales_order_lines),
    judged AS (
        SELECT file_date, quantity * unit_price AS amount,
               EXISTS (FROM sales_orders o WHERE o.order_id = l.order_id) AS has_order,
               EXISTS (FROM sales_orders o WHERE o.order_id = l.order_id AND o.file_date = l.file_date) AS is_matched
        FROM sales_order_lines l)
SELECT file_date,
       (SELECT count(*) FROM sales_orders WHERE file_date = d.file_date) AS order_rows,
       (SELECT count(*) FROM judged WHERE file_date = d.file_date) AS line_rows,
       (SELECT count(*) FROM judged WHERE file_date = d.file_date AND is_matched) AS matched_lines,
       (SELECT count(*) FROM judged WHERE file_date = d.file_date AND has_order AND NOT is_matched) AS other_day_lines,
       (SELECT count(*) FROM judged WHERE file_date = d.file_date AND NOT has_order) AS orphan_lines,
       (SELECT count(*) FROM sales WHERE file_date = d.file_date) AS fact_rows,
       (SELECT {REVENUE} FROM sales WHERE file_date = d.file_date) AS fact_revenue,
       (SELECT {REVENUE} FROM judged WHERE file_date = d.file_date AND NOT is_matched) AS dropped_revenue
FROM days d"""

FACT_NULL_KEY_AUDIT = STAR_CTES + " UNION ALL ".join(f"""
    SELECT file_date, '{member}' AS dimension_name, reason, count(*) AS line_count, {REVENUE} AS revenue
    FROM (SELECT *, CASE
              WHEN {member}_id IS NULL THEN 'no_id'
              WHEN {member}_id NOT IN (SELECT {member}_id FROM {member}_rows) THEN 'unknown_member'
              WHEN NOT EXISTS (FROM {member}_rows v WHERE v.{member}_id = s.{member}_id
                  AND (NOT is_change OR (s.file_date > {CUTOFF} AND v.file_date <= s.file_date))) THEN 'not_loaded'
              ELSE 'not_valid' END AS reason
          FROM facts s WHERE {member}_key IS NULL)
    GROUP BY ALL""" for member in ("customer", "supplier"))

_FOREIGN_KEYS = [
    ("sales_orders", "customer_id", "customer_id FROM customer_rows"),
    ("sales_order_lines", "order_id", "order_id FROM sales_orders"),
    ("sales_order_lines", "stock_item_id", "stock_item_id FROM stock_items"),
    ("stock_items", "supplier_id", "supplier_id FROM supplier_rows"),
    ("stock_items", "color_id", "code_id FROM code_lists WHERE list_name = 'colors'"),
    (
        "customer_snapshot",
        "buying_group_id",
        "code_id FROM code_lists WHERE list_name = 'buying_groups'",
    ),
    ("customer_snapshot", "delivery_city_id", "city_id FROM cities"),
    ("customer_changes", "delivery_city_id", "city_id FROM cities"),
    ("cities", "state_province_id", "state_province_id FROM state_provinces"),
    ("state_provinces", "country_id", "country_id FROM countries"),
]
REFERENTIAL_INTEGRITY_AUDIT = STAR_CTES + " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name,
           count(*) AS row_count, count(*) - count(id) AS null_count,
           count(id) FILTER (NOT is_known) AS dangling_count,
           count(DISTINCT id) FILTER (NOT is_known) AS dangling_values
    FROM (SELECT {column} AS id, {column} IN (SELECT {referenced_ids_sql}) AS is_known FROM {table})"""
    for table, column, referenced_ids_sql in _FOREIGN_KEYS
)

REPEATED_ROWS_AUDIT = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, {record_id} AS record_id, {version} AS valid_from, count(*) AS row_count,
               min(file_date) AS first_file_date, max(file_date) AS last_file_date
        FROM {table} GROUP BY ALL HAVING count(*) > 1"""
    for table, record_id, version in [
        ("sales_orders", "order_id", "NULL::TIMESTAMP"),
        ("sales_order_lines", "order_line_id", "NULL::TIMESTAMP"),
        ("customer_changes", "customer_id", "valid_from"),
        ("supplier_changes", "supplier_id", "valid_from"),
    ]
)

FEED_LATENESS = """
WITH delays AS (
        SELECT 'sales_orders' AS table_name, file_date, file_date - order_date AS delay FROM sales_orders
        UNION ALL SELECT 'customer_changes', file_date, file_date - valid_from::DATE FROM customer_changes
        UNION ALL SELECT 'supplier_changes', file_date, file_date - valid_from::DATE FROM supplier_changes)
SELECT table_name, date_trunc('month', file_date)::DATE AS file_month, count(*) AS row_count,
       count(*) FILTER (delay > 0) AS late_rows, count(*) FILTER (delay < 0) AS early_rows,
       list(delay ORDER BY delay)[(count(*) * 99 + 99) // 100]::INT AS delay_p99, max(delay)::INT AS max_delay
FROM delays WHERE delay IS NOT NULL GROUP BY table_name, file_month"""

STORED_STAR_AUDIT = STAR_CTES + " UNION ALL ".join(
    f"""
    SELECT '{member}' AS dimension_name, unnest(['repeated_key', 'key_gap']) AS rule, count(*) AS checked,
           0::BIGINT AS breaches FROM {member}_rows
    UNION ALL SELECT '{member}', unnest(['dangling_key', 'version_starts_later']), count({member}_key), 0 FROM facts"""
    for member in ("customer", "supplier")
)
STORED_STAR_AUDIT += """
UNION ALL SELECT 'stock_item', unnest(['repeated_key', 'key_gap']), count(*), 0 FROM stock_items
UNION ALL SELECT 'stock_item', 'dangling_key', count(stock_item_key), 0 FROM facts
UNION ALL SELECT 'date', 'repeated_key', coalesce(max(order_date) - min(order_date) + 1, 0), 0 FROM sales_orders
UNION ALL SELECT 'date', 'dangling_key', count(order_date_key), 0 FROM facts"""

_STORED_KEYS = """
WITH held AS (
        SELECT dimension_name, party_key AS key, valid_from_date FROM stored_parties
        UNION ALL SELECT 'stock_item', stock_item_key, NULL FROM stored_stock_items
        UNION ALL SELECT 'date', date_key, NULL FROM stored_dates),
    used AS (
        SELECT unnest(['customer', 'supplier', 'stock_item', 'date']) AS dimension_name,
               unnest([customer_key, supplier_key, stock_item_key, order_date_key]) AS key,
               order_date_key, sales_order_path_date
        FROM stored_sales)"""

DAMAGED_STAR_AUDIT = f"""{_STORED_KEYS},
    starts AS (
        SELECT dimension_name, key, count(*) AS holders, strftime(min(valid_from_date), '%Y%m%d')::INT AS start
        FROM held GROUP BY dimension_name, key),
    links AS (FROM used LEFT JOIN starts USING (dimension_name, key))
SELECT dimension_name, 'repeated_key' AS rule, count(*) AS checked, count(*) - count(DISTINCT key) AS breaches
FROM held GROUP BY 1
UNION ALL SELECT dimension_name, 'key_gap', count(*), max(key) - count(DISTINCT key)
FROM held WHERE dimension_name != 'date' GROUP BY 1
UNION ALL SELECT dimension_name, 'dangling_key', count(key), count(key) FILTER (holders IS NULL) FROM links GROUP BY 1
UNION ALL SELECT dimension_name, 'version_starts_later', count(key),
                 count(*) FILTER (sales_order_path_date > {CUTOFF} AND start > order_date_key)
FROM links WHERE dimension_name IN ('customer', 'supplier') GROUP BY 1"""

DAMAGED_STAR_KEY_GAPS = f"""{_STORED_KEYS},
    gaps AS (
        SELECT dimension_name, lag(key, 1, 0) OVER (PARTITION BY dimension_name ORDER BY key) + 1 AS first_key,
               key - 1 AS last_key
        FROM held WHERE dimension_name != 'date' QUALIFY first_key <= last_key)
SELECT g.*, last_key - first_key + 1 AS missing_keys, count(key) AS sales
FROM gaps g LEFT JOIN used u ON u.dimension_name = g.dimension_name AND key BETWEEN first_key AND last_key
GROUP BY ALL"""

_SALVAGED_LINKS = f"""
WITH numbered AS (
        SELECT dimension_name, party_key AS former_key, party_id, valid_from_date, load_date,
               row_number() OVER (PARTITION BY dimension_name ORDER BY party_key, party_id NULLS FIRST,
                                  party_name NULLS FIRST, valid_from_date NULLS FIRST, load_date) AS key
        FROM (SELECT DISTINCT * FROM stored_parties)
        UNION ALL SELECT 'stock_item', stock_item_key, NULL, NULL, NULL,
               row_number() OVER (ORDER BY stock_item_key, stock_item_id NULLS FIRST, brand NULLS FIRST,
                                  valid_from_date NULLS FIRST)
        FROM (SELECT DISTINCT * FROM stored_stock_items)),
    holders AS (
        SELECT *, count(*) OVER same_key AS holders FROM numbered
        WINDOW same_key AS (PARTITION BY dimension_name, former_key) QUALIFY row_number() OVER same_key = 1),
    sales AS MATERIALIZED (
        SELECT *, row_number() OVER () AS sale,
               IF(length(order_date_key::TEXT) = 8, try_strptime(order_date_key::TEXT, '%Y%m%d')::DATE, NULL) AS day
        FROM stored_sales),
    judged AS (
        SELECT *, CASE WHEN former_key IS NULL THEN 'null_key' WHEN holders IS NULL THEN 'dangling_key'
                       WHEN holders > 1 THEN 'shared_key'
                       WHEN valid_from_date > day AND greatest(sales_order_path_date, load_date) > {CUTOFF}
                       THEN 'version_starts_later' END AS fault
        FROM (SELECT sale, day, sales_order_path_date, unnest(['customer', 'supplier', 'stock_item']) AS dimension_name,
                     unnest([customer_key, supplier_key, stock_item_key]) AS former_key FROM sales)
        LEFT JOIN holders USING (dimension_name, former_key)),
    restated AS (
        SELECT sale, dimension_name,
               coalesce(last(v.key ORDER BY v.valid_from_date, v.key) FILTER (v.valid_from_date <= day),
                        min(v.key) FILTER (greatest(sales_order_path_date, v.load_date) <= {CUTOFF})) AS valid_key
        FROM judged JOIN numbered v USING (dimension_name, party_id)
        WHERE fault = 'version_starts_later' GROUP BY sale, dimension_name),
    links AS (
        SELECT sale, dimension_name, fault, IF(fault IS NULL, key, valid_key) AS key
        FROM judged LEFT JOIN restated USING (sale, dimension_name)
        UNION ALL SELECT sale, 'date',
               CASE WHEN order_date_key IS NULL THEN 'null_key' WHEN day IS NULL THEN 'no_day' END,
               IF(day IS NULL, NULL, order_date_key) FROM sales)"""

SALVAGED_SALES = f"""{_SALVAGED_LINKS}
SELECT order_line_id, order_id, d.key::INT AS order_date_key, c.key AS customer_key, i.key AS stock_item_key,
       s.key AS supplier_key, quantity, unit_price, sales_order_path_date, c.fault AS customer_fault,
       s.fault AS supplier_fault, i.fault AS stock_item_fault, d.fault AS date_fault
FROM sales
JOIN (FROM links WHERE dimension_name = 'customer') c USING (sale)
JOIN (FROM links WHERE dimension_name = 'supplier') s USING (sale)
JOIN (FROM links WHERE dimension_name = 'stock_item') i USING (sale)
JOIN (FROM links WHERE dimension_name = 'date') d USING (sale)"""

SALVAGE_LOSSES = f"""{_SALVAGED_LINKS}
SELECT dimension_name, fault, count(*) AS sales, coalesce(sum(quantity * unit_price), 0)::DECIMAL(38, 2) AS revenue,
       count(key) AS mended_sales
FROM links JOIN sales USING (sale) WHERE fault IS NOT NULL GROUP BY dimension_name, fault"""
