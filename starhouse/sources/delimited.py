"""Delimited text dialects, and parsing of lines into fields and typed rows.

A *record* is a non-empty line after the header. It is *well-formed* if it parses and has as many fields as its
file's header, and *malformed* otherwise. A well-formed record is *valid* if its header contains every schema column
and each of their values is null or can be cast to the declared type. Columns are resolved by name for each file.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_join,
    array_position,
    coalesce,
    col,
    concat,
    explode,
    expr,
    get,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    split,
    transform,
    when,
)
from pyspark.sql.types import DataType, StructField, StructType

from starhouse.functions.text import strict_cast
from starhouse.sources.schemas import DATE, DECIMAL, FLAG, ID, TEXT, TIMESTAMP, columns

REJECTS_SCHEMA = columns(
    file_path=TEXT, line_number=ID, reason=TEXT, column_name=TEXT, record_text=TEXT
)


@dataclass(frozen=True)
class QuotedDialect:
    r"""Dialect with optionally double-quoted fields, in which ``\"`` escapes a quote and ``\\`` a backslash.

    An unquoted empty field is null and ``""`` is the empty string. Quotes in the header are treated as literal
    characters unless ``quoted_header`` is set.
    """

    separator: str
    quoted_header: bool = False

    def fields(self, text: Column) -> Column:
        """Parse a line into an array of values, or null if it is malformed."""
        separator = re.escape(self.separator)
        # Possessive quantifiers prevent a stack overflow in the regex engine on long fields.
        field_pattern = rf'"(?:[^"\\]++|\\.)*+"|[^"{separator}]*+'
        tokens = when(~text.contains('"'), split(text, separator)).when(
            text.rlike(
                rf"(?s)\A(?:{field_pattern})(?:{separator}(?:{field_pattern}))*+\z"
            ),
            regexp_extract_all(
                concat(lit(self.separator), text),
                lit(f"(?s){separator}({field_pattern})"),
            ),
        )
        return transform(tokens, _unquote)

    def names(self, header: Column) -> Column:
        raw_names = split(header, re.escape(self.separator))
        if not self.quoted_header:
            return raw_names
        return when(header.contains('"'), self.fields(header)).otherwise(raw_names)

    def line(self, fields: Column) -> Column:
        """Serialize values to a line, quoting only where needed. The inverse of :meth:`fields`."""
        special_chars = rf'["\\\r{re.escape(self.separator)}]'

        def quote(value: Column) -> Column:
            quoted = concat(
                lit('"'), regexp_replace(value, r'["\\]', r"\\$0"), lit('"')
            )
            return when((value == "") | value.rlike(special_chars), quoted).otherwise(
                value
            )

        needs_quotes = array_join(fields, "").rlike(special_chars) | array_contains(
            fields, ""
        )
        return array_join(
            when(needs_quotes, transform(fields, quote)).otherwise(fields),
            self.separator,
            "",
        )


def _unquote(token: Column) -> Column:
    inner = token.substr(lit(2), length(token) - 2)
    unescaped = when(
        token.contains("\\"), regexp_replace(inner, r'\\(["\\])', "$1")
    ).otherwise(inner)
    return when(token.startswith('"'), unescaped).when(token != "", token)


@dataclass(frozen=True)
class LiteralDialect:
    """Dialect that treats quotes as literal characters and empty fields as null.

    With ``escapes``, a backslash is dropped and escapes the next character, including the separator.
    """

    separator: str
    escapes: bool = False

    def fields(self, text: Column) -> Column:
        separator = re.escape(self.separator)
        tokens = split(text, separator)
        if self.escapes:
            field_pattern = lit(rf"(?s){separator}((?:[^\\{separator}]++|\\.?)*+)")
            escaped = regexp_extract_all(
                concat(lit(self.separator), text), field_pattern
            )
            unescaped = transform(
                escaped, lambda token: regexp_replace(token, r"(?s)\\(.?)", "$1")
            )
            tokens = when(text.contains("\\"), unescaped).otherwise(tokens)
        return transform(tokens, lambda value: when(value != "", value))

    def names(self, header: Column) -> Column:
        return split(header, re.escape(self.separator))

    def line(self, fields: Column) -> Column:
        """Join values without escaping. The caller must first filter out values that contain the separator."""
        return array_join(fields, self.separator, "")


Dialect = QuotedDialect | LiteralDialect


def with_names(files: DataFrame, dialect: Dialect) -> DataFrame:
    """Parse ``header`` into a ``names`` array, unless an earlier per-file step already added it."""
    return (
        files
        if "names" in files.columns
        else files.withColumn("names", dialect.names(col("header")))
    )


def parse_records(lines: DataFrame, dialect: Dialect) -> DataFrame:
    """Drop header and empty lines and add the ``names`` and ``fields`` arrays; ``fields`` is null if malformed."""
    # Filters cannot be pushed below a generator, so each line is parsed once however many predicates use its fields.
    parsed_fields = explode(array(dialect.fields(col("text"))))
    return (
        with_names(lines.filter("line_number > 1 AND text != ''"), dialect)
        .withColumn("fields", parsed_fields)
        .withColumn("fields", expr("IF(size(fields) = size(names), fields, NULL)"))
    )


def filter_well_formed(records: DataFrame) -> DataFrame:
    return records.filter("fields IS NOT NULL")


def get_field(name: Column | str) -> Column:
    """Return the raw value for a header name, or null if the name is absent. Duplicate names use the first match."""
    return get("fields", (array_position("names", name) - 1).cast("int"))


def reorder_fields(names: Column) -> Column:
    """Return a record's values in the order of the ``names`` array."""
    return when(col("names") == names, col("fields")).otherwise(
        transform(names, lambda name: get_field(name))
    )


def explode_fields(
    records: DataFrame, *extra_cols: str, record_id: Column | None = None
) -> DataFrame:
    """Unpivot well-formed records to one row per non-null field. ``record_id`` defaults to the first field."""
    return (
        filter_well_formed(records)
        .withColumn("record_id", col("fields")[0] if record_id is None else record_id)
        .selectExpr(*extra_cols, "record_id", "arrays_zip(names, fields) AS _pairs")
        .selectExpr(
            *extra_cols,
            "record_id",
            "inline_outer(_pairs) AS (column_name, field_value)",
        )
        .filter("field_value IS NOT NULL")
    )


def cast_valid_rows(
    records: DataFrame, schema: StructType, *extra_cols: str
) -> DataFrame:
    """Return the valid records cast to ``schema``, followed by ``extra_cols``."""
    casts_sql = ", ".join(
        f"{strict_cast(f'_values[{i}]', f.dataType)} AS {f.name}"
        for i, f in enumerate(schema)
    )
    is_valid = " AND ".join(
        f"(_values[{i}] IS NULL OR {name} IS NOT NULL)"
        for i, name in enumerate(schema.names)
    )
    return (
        _bind_columns(filter_well_formed(records), expr(_column_names_sql(schema)))
        .filter("_missing IS NULL")
        .selectExpr(f"inline(array(struct({casts_sql})))", "_values", *extra_cols)
        .filter(is_valid)
        .drop("_values")
    )


def with_validation_errors(
    records: DataFrame, schemas: Mapping[str, StructType]
) -> DataFrame:
    """Add each record's failure ``reason`` and first failing ``column_name``; both are null for valid records.

    The reason is broken, missing_column or unfit_value, whichever applies first. ``schemas`` is keyed by the
    record's ``entity``; records of entities without a schema only have to be well-formed.
    """
    missing_col = invalid_col = lit(None).cast("string")
    bound_df = records
    if schemas:
        bound_df = _bind_columns(
            records,
            _case_by_entity(
                {
                    entity: _column_names_sql(schema)
                    for entity, schema in schemas.items()
                }
            ),
        )
        missing_col = col("_missing")
        invalid_col = _case_by_entity(
            {
                entity: _first_invalid_column_sql(schema)
                for entity, schema in schemas.items()
            }
        )
    is_malformed = col("fields").isNull()
    column_name = explode(
        array(when(~is_malformed, coalesce(missing_col, invalid_col)))
    )
    reason = (
        when(is_malformed, "broken")
        .when(missing_col.isNotNull(), "missing_column")
        .when(col("column_name").isNotNull(), "unfit_value")
    )
    return bound_df.withColumn("column_name", column_name).select(
        *records.columns, reason.alias("reason"), "column_name"
    )


def rejects(validated_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the records that failed validation, with the ``REJECTS_SCHEMA`` columns and ``extra_cols``."""
    return (
        validated_df.filter("reason IS NOT NULL")
        .withColumnRenamed("text", "record_text")
        .select(*REJECTS_SCHEMA.names, *extra_cols)
    )


def _bind_columns(records: DataFrame, expected_names: Column) -> DataFrame:
    """Add ``_values`` in ``expected_names`` order, and ``_missing``, the first expected column not in the header."""
    missing_col = when(
        col("names") != expected_names, get(array_except(expected_names, "names"), 0)
    )
    return records.withColumns(
        {"_values": reorder_fields(expected_names), "_missing": missing_col}
    )


def _column_names_sql(schema: StructType) -> str:
    return f"array({', '.join(map(repr, schema.names))})"


def _first_invalid_column_sql(schema: StructType) -> str:
    when_clauses = (
        f"WHEN _values[{i}] IS NOT NULL AND {strict_cast(f'_values[{i}]', f.dataType)} IS NULL THEN '{f.name}'"
        for i, f in enumerate(schema)
        if f.dataType != TEXT
    )
    return f"CASE WHEN false THEN '' {' '.join(when_clauses)} END"


def _case_by_entity(sql_by_entity: Mapping[str, str]) -> Column:
    return expr(
        f"CASE entity {' '.join(f'WHEN {entity!r} THEN {sql}' for entity, sql in sql_by_entity.items())} END"
    )


def declared_column_names(schemas: Mapping[str, StructType]) -> Column:
    """Return the array of column names in the schema for a record's ``entity``."""
    return _case_by_entity(
        {entity: _column_names_sql(schema) for entity, schema in schemas.items()}
    )


# Candidate types for schema inference, narrowest first.
_INFERABLE_TYPES: Sequence[DataType] = (ID, DECIMAL(38, 10), FLAG, DATE, TIMESTAMP)


def infer_schema(records: DataFrame) -> StructType:
    """Infer for each column the narrowest type that all its values can be cast to.

    All-null columns stay strings, as do columns with leading zeros, which a numeric cast would drop.
    """
    cells_df = filter_well_formed(records).selectExpr(
        "posexplode(arrays_zip(names, fields)) AS (place, cell)"
    )
    type_checks_sql = ", ".join(
        f"bool_and({strict_cast('value', data_type)} IS NOT NULL AND value NOT RLIKE '^-?0[0-9]') "
        "FILTER (WHERE value IS NOT NULL)"
        for data_type in _INFERABLE_TYPES
    )
    column_profiles = (
        cells_df.selectExpr("place", "cell.names AS name", "cell.fields AS value")
        .groupBy("name")
        .agg(
            F.min("place").alias("place"),
            expr(f"array({type_checks_sql})").alias("fits"),
        )
        .collect()
    )
    return StructType(
        [
            StructField(
                column.name,
                next(
                    (
                        t
                        for t, castable in zip(_INFERABLE_TYPES, column.fits)
                        if castable
                    ),
                    TEXT,
                ),
            )
            for column in sorted(
                column_profiles, key=lambda column: (column.place, column.name)
            )
        ]
    )


def cast_rows_permissive(
    records: DataFrame, schema: StructType, *extra_cols: str
) -> DataFrame:
    """Cast all well-formed records to ``schema``, using null for missing values and failed casts."""
    typed_cols = (
        expr(strict_cast(f"_values[{i}]", f.dataType)).alias(f.name)
        for i, f in enumerate(schema)
    )
    return (
        filter_well_formed(records)
        .withColumn("_values", reorder_fields(lit(schema.names)))
        .select(*typed_cols, *extra_cols)
    )
