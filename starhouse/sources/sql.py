"""Reference implementation of source file parsing in DuckDB SQL over ``extract_files``, used to test the readers."""

from __future__ import annotations

from pyspark.sql.types import StructField

from starhouse.sources.schemas import ENTITIES


def parse_lines_sql(relation: str) -> str:
    """Build a query that adds ``fields`` and ``is_sound`` to a relation with a ``line`` and its header's ``names``."""
    return rf"""
        SELECT *,
               list_transform(regexp_extract_all(line || '|', '(?s)("(?:[^"\\]|\\.)*"|[^"|]*)\|', 1), lambda f:
                   if(f[1] = '"', regexp_replace(f[2:-2], '\\(["\\])', '\1', 'g'), nullif(f, ''))) AS fields,
               regexp_full_match(line || '|', '(?s)(("([^"\\]|\\.)*"|[^"|]*)\|)+')
                   AND len(fields) = len(names) AS is_sound
        FROM {relation}"""


_LINES = r"""
WITH placed AS (
        SELECT file_path, file_text, split_part(file_path, '/', 1) AS area,
               CASE area WHEN 'dims' THEN split_part(file_path, '/', 2)
                         WHEN 'changes' THEN split_part(file_path, '/', 3) ELSE area END AS entity,
               if(area = 'dims', NULL, try_cast(split_part(file_path, '/', 2)[-10:] AS DATE)) AS file_date
        FROM extract_files
        WHERE regexp_full_match(file_path, '(dims/[^/]+|changes/\d{4}-\d\d-\d\d/[^/]+'
            || '|(orders/OrderDatePartition|order_lines/OrderDate)=\d{4}-\d\d-\d\d)/[^/]+\.csv')),
    files AS (
        SELECT * EXCLUDE (file_text),
               regexp_split_to_array(regexp_replace(file_text, '^\x{FEFF}', ''), '\r?\n') AS lines,
               string_split(lines[1], '|') AS names
        FROM placed WHERE file_text <> '' AND (area = 'dims' OR file_date IS NOT NULL)),
    lines AS (
        SELECT * FROM (SELECT * EXCLUDE (lines), unnest(lines) AS line, generate_subscripts(lines, 1) AS line_number
                       FROM files)
        WHERE line_number > 1 AND line <> '')"""

RECORDS = rf"""{_LINES},
    records AS ({parse_lines_sql("lines")}),
    literal_records AS (
        SELECT *,
               list_transform(regexp_extract_all('|' || line, '(?s)\|((?:[^|\\]|\\.?)*)', 1), lambda f:
                   nullif(regexp_replace(f, '(?s)\\(.?)', '\1', 'g'), '')) AS fields,
               len(fields) = len(names) AS is_sound
        FROM lines)
"""

_TYPE_PATTERNS = {
    "bigint": r"-?\d+(\.0)?",
    "int": r"-?\d+(\.0)?",
    "boolean": "True|False|1|0",
    "date": r"\d{4}-\d\d-\d\d",
    "timestamp": r"\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,7})?",
}


def field_text_sql(name: str) -> str:
    return f"fields[list_position(names, '{name}')]"


def typed_value_sql(field: StructField) -> str:
    """Build an expression that casts a field to its declared type, returning null for invalid values."""
    text = field_text_sql(field.name)
    type_name = field.dataType.simpleString().removesuffix("_ntz")
    if type_name == "string":
        return text
    pattern = (
        _TYPE_PATTERNS.get(type_name) or rf"-?\d+(\.\d{{0,{field.dataType.scale}}})?"
    )
    cast_input = f"{text}[:26]" if type_name == "timestamp" else text
    return f"if(regexp_full_match({text}, '{pattern}'), try_cast({cast_input} AS {type_name}), NULL)"


def first_missing_column_sql(entity: str) -> str:
    when_clauses = (
        f"WHEN NOT list_contains(names, '{name}') THEN '{name}'"
        for name in ENTITIES[entity].names
    )
    return f"CASE {' '.join(when_clauses)} END"


def first_invalid_column_sql(entity: str) -> str:
    when_clauses = (
        f"WHEN {field_text_sql(f.name)} IS NOT NULL AND {typed_value_sql(f)} IS NULL THEN '{f.name}'"
        for f in ENTITIES[entity]
    )
    return f"CASE {' '.join(when_clauses)} END"


def valid_records_sql(area_pattern: str, entity: str, relation: str = "records") -> str:
    """Build a subquery for an entity's valid, typed records and ``file_date`` in areas matching ``area_pattern``."""
    select_list = ", ".join(
        f"{typed_value_sql(field)} AS {field.name}" for field in ENTITIES[entity]
    )
    return f"""(
        SELECT {select_list}, file_date FROM {relation}
        WHERE area LIKE '{area_pattern}' AND entity = '{entity}' AND is_sound
          AND {first_missing_column_sql(entity)} IS NULL AND {first_invalid_column_sql(entity)} IS NULL)"""


def explode_fields_sql(relation: str, passthrough_cols: str) -> str:
    """Build a query that explodes well-formed records into one row per non-null field."""
    return f"""
    SELECT * FROM (SELECT {passthrough_cols}, fields[1] AS record_id, unnest(names) AS column_name, unnest(fields) AS field_value
                   FROM {relation} WHERE is_sound)
    WHERE field_value IS NOT NULL"""
