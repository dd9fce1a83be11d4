"""String cleaning and strict casting to declared types."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import translate
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegralType,
    StringType,
    TimestampNTZType,
)

_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](?:\.[0-9]{1,7})?"


def strip_characters(text: Column, characters: str) -> Column:
    """Remove all occurrences of the given characters."""
    return translate(text, characters, "")


def strict_cast(expr: str, data_type: DataType) -> str:
    """Build SQL that casts the SQL expression ``expr`` to ``data_type``, returning null for invalid values.

    Spark's built-in casts trim, round and accept many formats, which would let malformed values through. Here an
    integer is digits with an optional ``.0``, a decimal must not exceed its declared scale, a boolean is True,
    False, 1 or 0, and a timestamp has at most seven fractional digits and is truncated to six.
    """
    if isinstance(data_type, StringType):
        return expr
    input_sql = (
        f"substring_index({expr}, '.', 1)"
        if isinstance(data_type, IntegralType)
        else expr
    )
    cast_sql = f"try_cast({input_sql} AS {data_type.simpleString()})"
    return (
        rf"IF({expr} RLIKE r'\A(?:{_pattern_for_type(data_type)})\z', {cast_sql}, NULL)"
    )


def _pattern_for_type(data_type: DataType) -> str:
    match data_type:
        case IntegralType():
            return r"-?[0-9]+(?:\.0)?"
        case DecimalType(scale=scale):
            return rf"-?[0-9]+(?:\.[0-9]{{0,{scale}}})?"
        case BooleanType():
            return "True|False|1|0"
        case DateType():
            return _DATE_PATTERN
        case TimestampNTZType():
            return f"{_DATE_PATTERN} {_TIME_PATTERN}"
    raise TypeError(f"Text cannot be declared as {data_type.simpleString()}")
