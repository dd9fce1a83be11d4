"""DuckDB reference SQL for this package's queries. Tests compare the Spark results against it."""

from __future__ import annotations

from starhouse.plans.sql import CUTOFF
from starhouse.sources.schemas import CUSTOMERS, ENTITIES, FEEDS
from starhouse.sources.sql import (
    RECORDS,
    explode_fields_sql,
    first_missing_column_sql,
    first_invalid_column_sql,
    field_text_sql,
    valid_records_sql,
    typed_value_sql,
)

ROWS_AFTER_CUTOFF = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, count(*) AS row_count,
               count(*) FILTER (valid_from::DATE > {CUTOFF}) AS rows_after_cutoff FROM {table}"""
    for table in ["customer_snapshot", "supplier_snapshot", *FEEDS.values()]
)

CHANGE_FEED_WRITE = " UNION ALL ".join(
    f"""SELECT '{entity}' AS entity, valid_from::DATE AS change_date, #1 AS member_id, #2 AS member_name, valid_from
        FROM {table} WHERE valid_from::DATE > {CUTOFF}"""
    for entity, table in FEEDS.items()
)

CHANGE_DATES = f"SELECT DISTINCT change_date FROM ({CHANGE_FEED_WRITE}) ORDER BY 1"

COMBINE_CHANGE_SETS = (
    "SELECT * FROM supplier_snapshot UNION ALL BY NAME SELECT * FROM supplier_changes"
)

CSV_SCAN_LITERAL_QUOTES = RECORDS + explode_fields_sql(
    "(FROM literal_records WHERE area = 'dims')", "entity"
)

SPLIT_EXTRACTS_AT_CUTOFF = f"""{RECORDS},
    accepted AS (
        SELECT *, ({typed_value_sql(CUSTOMERS["valid_from"])})::DATE AS day FROM literal_records
        WHERE area = 'dims' AND entity IN ('customers', 'cities', 'state_provinces', 'countries') AND day IS NOT NULL
          AND len(list_filter(fields, lambda f, i: contains(f, '|') AND names[i] <> 'border')) = 0)
{explode_fields_sql("accepted", f"entity, if(day > {CUTOFF}, day, NULL) AS change_date")} AND column_name <> 'border'"""

_CLEANED_COLUMNS = ", ".join(
    rf"""nullif(regexp_replace({field_text_sql(name)}, '["\\]', '', 'g'), '') AS {name}"""
    for name in ("stock_item_name", "search_details")
)
_PASSTHROUGH_COLUMNS = ", ".join(
    f"nullif({field_text_sql(name)}, '') AS {name}"
    for name in ("brand", "item_size", "unit_price", "marketing_comments")
)
CLEAN_STOCK_ITEM_EXTRACT = f"""{RECORDS}
SELECT nullif({field_text_sql("stock_item_id")}, '') AS stock_item_id, {_CLEANED_COLUMNS}, {_PASSTHROUGH_COLUMNS}
FROM (SELECT *, string_split(line, '|') AS fields FROM lines WHERE area = 'dims' AND entity = 'stock_items')
WHERE len(fields) = len(names)"""

CSV_SNAPSHOT_WRITE = r"""
SELECT customer_id, if(is_written, nullif(customer_name, ''), customer_name) AS customer_name, is_written
FROM (SELECT *, NOT regexp_matches(whole_row::VARCHAR, '[|\r\n]') AS is_written FROM customer_snapshot whole_row)"""


def lake_inventory_sql(condition: str) -> str:
    return f"""{RECORDS}
    SELECT entity, file_date, count(*) FILTER (is_sound) AS landed_records,
           count(*) FILTER (NOT is_sound) AS broken_records, count(DISTINCT fields[1]) FILTER (is_sound) AS distinct_ids
    FROM records WHERE {condition} GROUP BY ALL"""


LAND_FULL = lake_inventory_sql(f"area = 'dims' OR file_date <= {CUTOFF}")
LAND_DAILY = lake_inventory_sql(f"file_date > {CUTOFF}")

LAND_INITIAL_DIMENSIONS = RECORDS + explode_fields_sql(
    "(FROM records WHERE area = 'dims')", "entity"
)
LAND_DAILY_CHANGES = RECORDS + explode_fields_sql(
    "(FROM records WHERE area = 'changes')", "entity, file_date"
)

_ORDERS = f"{RECORDS} SELECT * FROM {valid_records_sql('orders', 'orders')}"
_ORDER_LINES = (
    f"{RECORDS} SELECT * FROM {valid_records_sql('order_lines', 'order_lines')}"
)
LAND_INITIAL_ORDERS = f"{_ORDERS} WHERE file_date <= {CUTOFF}"
LAND_DAILY_ORDERS = f"{_ORDERS} WHERE file_date > {CUTOFF}"
LAND_INITIAL_ORDER_LINES = f"{_ORDER_LINES} WHERE file_date <= {CUTOFF}"
LAND_DAILY_ORDER_LINES = f"{_ORDER_LINES} WHERE file_date > {CUTOFF}"

_VALIDATION_RESULTS = " UNION ALL ".join(
    f"""SELECT *, {first_missing_column_sql(entity)} AS missing, {first_invalid_column_sql(entity)} AS unfit FROM records
        WHERE area = '{area}' AND entity = '{entity}'"""
    for area, entity in [
        ("orders", "orders"),
        ("order_lines", "order_lines"),
        *(("changes", name) for name in FEEDS),
    ]
)
EXTRACT_REJECTS = f"""{RECORDS}
SELECT file_path, line_number,
       CASE WHEN NOT is_sound THEN 'broken' WHEN missing IS NOT NULL THEN 'missing_column'
            WHEN unfit IS NOT NULL THEN 'unfit_value' END AS reason,
       if(is_sound, coalesce(missing, unfit), NULL) AS column_name, line AS record_text
FROM ({_VALIDATION_RESULTS}) WHERE reason IS NOT NULL"""

EXTRACT_HEADER_DRIFT = f"""{RECORDS},
    declarations(entity, declared) AS (
        VALUES {", ".join(f"('{entity}', {schema.names})" for entity, schema in ENTITIES.items())}),
    places AS (
        SELECT file_path, column_name, entity, list_position(names, column_name) AS in_header,
               list_position(declared, column_name) AS in_declaration, in_header + in_declaration IS NULL AS is_lone
        FROM (SELECT *, unnest(list_distinct(names || declared)) AS column_name
              FROM (SELECT * EXCLUDE (lines) FROM files) JOIN declarations USING (entity)))
SELECT file_path, column_name, entity,
       CASE WHEN in_header IS NULL THEN 'missing' WHEN in_declaration IS NULL THEN 'extra' ELSE 'moved' END AS finding
FROM places
QUALIFY is_lone OR rank() OVER (PARTITION BY file_path, is_lone ORDER BY in_header)
                <> rank() OVER (PARTITION BY file_path, is_lone ORDER BY in_declaration)"""
