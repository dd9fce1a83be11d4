"""Tests for delimited text dialects and strict casts. The malformed lines in this file are synthetic."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal
from itertools import product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, repeat

from starhouse.functions.text import strict_cast
from starhouse.sources.delimited import LiteralDialect, QuotedDialect
from starhouse.sources.schemas import DATE, DECIMAL, FLAG, ID, INT, TIMESTAMP
from tests.builders import make_dataframe
from tests.comparison import assert_same_rows

ALL_SHORT_LINES = [
    "".join(chars)
    for length in range(1, 8)
    for chars in product('a|"\\', repeat=length)
]


def read_quoted(line: str) -> list[str | None] | None:
    """Parse a line in the quoted dialect character by character, returning None if it is malformed."""
    fields, remaining = [], line + "|"
    while remaining:
        if remaining[0] != '"':
            value, remaining = remaining.split("|", 1)
            if '"' in value:
                return None
            fields.append(value or None)
            continue
        value, remaining = "", remaining[1:]
        while remaining and remaining[0] != '"':
            step = 2 if remaining[:2] in ('\\"', "\\\\") else 1
            value = value + remaining[step - 1]
            remaining = remaining[step:]
        if not remaining.startswith('"|'):
            return None
        fields.append(value)
        remaining = remaining[2:]
    return fields


def read_escaped(line: str) -> list[str | None]:
    fields, chars = [""], iter(line)
    for char in chars:
        if char == "|":
            fields.append("")
        else:
            fields[-1] += next(chars, "") if char == "\\" else char
    return [value or None for value in fields]


@pytest.mark.parametrize(
    ("dialect", "read"),
    [
        (QuotedDialect("|"), read_quoted),
        (LiteralDialect("|", escapes=True), read_escaped),
        (
            LiteralDialect("|"),
            lambda line: [value or None for value in line.split("|")],
        ),
    ],
)
def test_dialect_matches_reference_parser_on_all_short_lines(spark, dialect, read):
    lines_df = make_dataframe(spark, "text string", zip(ALL_SHORT_LINES))
    parsed = dict(lines_df.select("text", dialect.fields(col("text"))).collect())
    assert parsed == {line: read(line) for line in ALL_SHORT_LINES}


@pytest.mark.parametrize("separator", [",", "|", "\t"])
def test_quoted_dialect_round_trips_values(spark, separator):
    values = [
        None,
        "",
        " ",
        "NULL",
        '"',
        "\\",
        '\\"',
        "a\\b",
        ",|\t",
        "\r",
        "x\u2028y",
        "$1",
        "🎈",
    ]
    df = make_dataframe(
        spark,
        "fields array<string>",
        ([list(fields)] for fields in product(values, repeat=3)),
    )
    dialect = QuotedDialect(separator)
    assert (
        df.filter(
            ~dialect.fields(dialect.line(col("fields"))).eqNullSafe(col("fields"))
        ).collect()
        == []
    )


def test_parses_field_with_ten_million_characters(spark):
    value = repeat(lit('ab\\"\\\\c'), (col("id") + 2_000_000).cast("int"))
    line_df = spark.range(1).select(concat(lit('1|"'), value, lit('"')).alias("text"))
    lengths = (
        F.length(dialect.fields(col("text"))[1])
        for dialect in (QuotedDialect("|"), LiteralDialect("|", escapes=True))
    )
    assert tuple(line_df.select(*lengths).first()) == (10_000_000, 10_000_002)


@pytest.mark.parametrize(
    ("data_type", "fitting", "unfit"),
    [
        (
            INT,
            {"7": 7, "-007.0": -7, "2147483647": 2**31 - 1},
            ["2.5", "7.00", "7.", " 7", "+7", "1e2", "2147483648", "٣"],
        ),
        (ID, {"-9223372036854775808": -(2**63)}, ["9223372036854775808", "-", "7\r"]),
        (
            DECIMAL(4, 1),
            {"999.9": Decimal("999.9"), "-2": Decimal(-2), "2.": Decimal(2)},
            ["1000", "2.50", ".5", "NaN"],
        ),
        (
            FLAG,
            {"True": True, "1": True, "False": False, "0": False},
            ["true", "yes", "1.0"],
        ),
        (
            DATE,
            {"2020-02-29": date(2020, 2, 29)},
            ["2021-02-29", "2020-2-3", "2020", "0000-01-01", "2020-02-03 00:00:00"],
        ),
        (
            TIMESTAMP,
            {
                "9999-12-31 23:59:59.9999999": datetime.max,
                "2020-09-27 03:00:00.5": datetime(2020, 9, 27, 3, 0, 0, 500000),
            },
            [
                "2020-01-01",
                "2020-01-01T00:00:00",
                "2020-01-01 23:59:60",
                "2020-01-01 00:00:00.12345678",
            ],
        ),
    ],
    ids=lambda value: value.simpleString() if hasattr(value, "simpleString") else "",
)
def test_strict_cast_accepts_only_exact_formats(spark, data_type, fitting, unfit):
    expected = fitting | dict.fromkeys([*unfit, "", "n/a", None])
    df = make_dataframe(spark, "text string", zip(expected))
    assert_same_rows(
        df.selectExpr("text", strict_cast("text", data_type)), list(expected.items())
    )
