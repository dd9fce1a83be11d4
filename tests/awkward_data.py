"""Small synthetic input tables with a high rate of edge cases.

Low-cardinality ids and dates produce ties, same-day changes, backdated records, cycles and duplicates. Each id is
skewed so one value has a third of the rows, optional fields are often null, and some changes arrive before the cutoff.
"""

from __future__ import annotations

import random
from datetime import date, datetime, time
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StructField,
    StructType,
    TimestampNTZType,
)

from starhouse.sources.schemas import CODE_LISTS, ENTITIES, FEEDS, INPUT_TABLES
from tests.builders import arrow_table

DAYS = [
    date.fromisoformat(day)
    for day in """2019-03-25 2019-12-30 2019-12-31 2020-01-01 2020-01-02 2020-01-30 2020-02-29 2020-03-25
                  2020-06-30 2020-07-01 2020-07-06 2021-03-25 2021-04-06""".split()
]
TIMES = [time(), time(12), time(23, 59, 59, 999999)]
EDGE_CASE_STRINGS = [
    "",
    "NULL",
    "Oak",
    "oak",
    " Oak ",
    "007",
    "a|b",
    "a,b",
    'say "hi"',
    "back\\slash\\",
    "商店 🎈",
    "#1",
    "Ã©",
]

# Deliberately malformed field values and unexpected file paths.
INVALID_VALUES = [
    "n/a",
    "2.5",
    " 1",
    "+1",
    "1e3",
    '""',
    "true",
    "2020-02-30",
    "2020-01-01 24:00:00",
    "9" * 20,
    "0.001",
]
UNEXPECTED_PATHS = [
    "orders/OrderDatePartition=2020-01-01/x.csv.tmp",
    "orders/OrderDatePartition=2020-02-30/x.csv",
    "orders/OrderDate=2020-01-01/x.csv",
    "Orders/OrderDatePartition=2020-01-01/x.csv",
    "orders/OrderDatePartition=2020-01-01/deeper/x.csv",
    "old/orders/OrderDatePartition=2020-01-01/x.csv",
]


def write_edge_case_tables(output_dir: Path, seed: int = 11) -> None:
    generator = _EdgeCaseGenerator(random.Random(seed))
    for name, rows in generator.tables().items():
        pq.write_table(
            arrow_table(INPUT_TABLES[name], rows), output_dir / f"{name}.parquet"
        )
    for name, table in generate_corrupt_star(random.Random(seed)).items():
        pq.write_table(table, output_dir / f"{name}.parquet")
    files = generate_edge_case_files(seed)
    files_table = pa.table(
        {"file_path": list(files), "file_text": list(files.values())}
    )
    pq.write_table(files_table, output_dir / "extract_files.parquet")


def generate_edge_case_files(seed: int = 11) -> dict[str, str]:
    return _EdgeCaseGenerator(random.Random(seed)).files()


def generate_corrupt_star(rng: random.Random) -> dict[str, pa.Table]:
    """Generate a star schema with missing, colliding, duplicate and sparse keys, and facts with invalid foreign keys."""
    keys = [*range(2, 40), *range(3 * 10**9, 3 * 10**9 + 5)]
    ids = [None, 1, 1, 1, 2, 3, 4]
    days = [None, *DAYS]
    date_keys = [int(f"{day:%Y%m%d}") for day in DAYS]

    def sample_table(num_rows: int, **value_pools: list | pa.Array) -> pa.Table:
        columns = {
            name: pa.array(pool).take(rng.choices(range(len(pool)), k=num_rows))
            for name, pool in value_pools.items()
        }
        return pa.table(columns).take([*range(num_rows), *range(num_rows // 8), 0])

    party_pools = dict(
        party_key=keys,
        dimension_name=["customer", "supplier"],
        party_id=ids,
        party_name=[None, *EDGE_CASE_STRINGS],
    )
    item_pools = dict(
        stock_item_key=keys, stock_item_id=ids, brand=[None, *EDGE_CASE_STRINGS]
    )
    return {
        "stored_parties": sample_table(
            90,
            **party_pools,
            valid_from_date=days,
            load_date=[*DAYS[2:], *DAYS[2:3] * 4],
        ),
        "stored_stock_items": sample_table(40, **item_pools, valid_from_date=days),
        "stored_dates": pa.table({"date_key": date_keys, "calendar_date": DAYS}).take(
            [0, 0, 1, 3, 4, 5, 8]
        ),
        "stored_sales": sample_table(
            600,
            order_line_id=[*range(2**33, 2**33 + 600)],
            order_id=ids,
            order_date_key=[None, 0, -1, 20200230, 20201301, 10**12, *date_keys * 3],
            **dict.fromkeys(
                ["customer_key", "stock_item_key", "supplier_key"],
                [None, -1, 0, 1, 10**10, *keys],
            ),
            quantity=pa.array([None, -3, 0, 7, 2**31 - 1], pa.int32()),
            unit_price=[None, Decimal("0.00"), Decimal("2.50"), Decimal("9999.99")],
            sales_order_path_date=DAYS,
        ),
    }


class _EdgeCaseGenerator:
    def __init__(self, rng: random.Random):
        self.chance = rng

    def tables(self) -> dict[str, list[dict]]:
        tables = {
            "sales_orders": self._with_copies(
                self._members("sales_orders", range(1, 150))
            ),
            "sales_order_lines": self._members(
                "sales_order_lines", range(2**33, 2**33 + 700)
            ),
            "code_lists": [
                dict(
                    list_name=name,
                    code_id=code,
                    code_name=self.chance.choice([None, *EDGE_CASE_STRINGS]),
                )
                for name in CODE_LISTS
                for code in range(1, 9)
            ],
            "customer_snapshot": self._members("customer_snapshot", range(1, 10)),
            "supplier_snapshot": self._members("supplier_snapshot", range(1, 10)),
            "stock_items": self._members("stock_items", range(1, 10)),
            **{name: self._feed(name, 130) for name in FEEDS.values()},
        }
        for line in tables["sales_order_lines"]:
            order = self.chance.choice(tables["sales_orders"])
            line.update(
                {
                    name: order[name]
                    for name in ("order_id", "file_date")
                    if self.chance.random() < 0.9
                }
            )
        tables["sales_order_lines"] = self._with_copies(tables["sales_order_lines"])
        return tables

    def files(self) -> dict[str, str]:
        files = {
            f"dims/{entity}/{name}.csv": self._file(entity)
            for entity in ENTITIES
            for name in "abc"
        }
        for day in DAYS:
            for name in "ab":
                files[f"orders/OrderDatePartition={day}/{name}.csv"] = self._file(
                    "orders"
                )
                files[f"order_lines/OrderDate={day}/{name}.csv"] = self._file(
                    "order_lines"
                )
            for entity in self.chance.sample(list(FEEDS), 2):
                files[f"changes/{day}/{entity}/a.csv"] = self._file(entity)
        return files | {
            **{path: self._file("orders") for path in UNEXPECTED_PATHS},
            "dims/customers/empty.csv": "",
            "dims/customers/header only.csv": "|".join(ENTITIES["customers"].names),
            "dims/odd name 100%+/a.csv": 'a,b|"c"|a,b|\n1|2|3|4\n|||\n',
            "changes/2020-01-01/unheard_of/a.csv": 'only\n""\nx\n"\n',
        }

    def _value(self, field: StructField):
        choice = self.chance.choice
        match field.dataType:
            case LongType():
                return 1 if self.chance.random() < 0.3 else self.chance.randint(1, 12)
            case IntegerType():
                return choice([-3, 0, 1, 7, 30, 2**31 - 1])
            case DecimalType():
                return Decimal(choice(["0.0", "1.0", "2.0", "2.5", "999.9"]))
            case BooleanType():
                return choice([True, False])
            case DateType():
                return choice(DAYS)
            case TimestampNTZType():
                return datetime.combine(choice(DAYS), choice(TIMES))
        return choice(EDGE_CASE_STRINGS)

    def _row(self, schema: StructType, non_null_columns: tuple[str, ...] = ()) -> dict:
        return {
            f.name: (
                self._value(f)
                if f.name in non_null_columns or self.chance.random() < 0.9
                else None
            )
            for f in schema
        }

    def _members(self, table: str, ids: range) -> list[dict]:
        schema = INPUT_TABLES[table]
        rows = [
            self._row(schema, ("file_date", "valid_from")) | {schema.names[0]: row_id}
            for row_id in ids
        ]
        return self.chance.sample(rows, len(rows))

    def _feed(self, table: str, num_rows: int) -> list[dict]:
        schema = INPUT_TABLES[table]
        key_columns = (schema.names[0], "file_date", "valid_from")
        payloads = [self._row(schema) for _ in range(6)]
        rows = [self._row(schema, key_columns) for _ in range(num_rows)]
        keys = dict.fromkeys(
            tuple(row[name] for name in key_columns)
            for row in rows
            if row[key_columns[0]] != 12
        )
        return self._with_copies(
            [self.chance.choice(payloads) | dict(zip(key_columns, key)) for key in keys]
        )

    def _with_copies(self, rows: list) -> list:
        return rows + self.chance.choices(rows, k=len(rows) // 8) + rows[:1] * 3

    def _file(self, entity: str) -> str:
        schema = ENTITIES[entity]
        columns = list(ENTITIES[entity].names)
        match self.chance.randrange(10):
            case 0:
                self.chance.shuffle(columns)
            case 1:
                columns.remove(self.chance.choice(columns))
            case 2 | 3:
                columns.insert(
                    self.chance.randrange(len(columns)),
                    self.chance.choice(["border", "tag", columns[1]]),
                )
        records = [
            self._record(self._row(schema), columns)
            for _ in range(self.chance.randint(5, 12))
        ]
        line_end = self.chance.choice(["\n", "\r\n"])
        return line_end.join(
            ["|".join(columns), *records, "", records[0]]
        ) + self.chance.choice(["", line_end])

    def _record(self, row: dict, columns: list[str]) -> str:
        fields = [self._spelled(row.get(name, "extra")) for name in columns]
        match self.chance.randrange(20):
            case 0 | 1:
                fields[self.chance.randrange(len(fields))] = self.chance.choice(
                    INVALID_VALUES
                )
            case 2:
                fields.append(self.chance.choice(["surplus", 'a"b', '"a"b', "a\\"]))
            case 3:
                return "|".join(fields)[: self.chance.randint(1, 40)]
            case 4:
                fields[1] = '"a\\|b"'
        return "|".join(fields)

    def _spelled(self, value) -> str:
        match value:
            case None:
                return ""
            case bool():
                return self.chance.choice([str(value), str(int(value))])
            case int():
                return self.chance.choice(
                    [f"{value}", f"{value}", f"{value}.0", f'"{value}"']
                )
            case datetime():
                return f"{value}9" if value.microsecond else str(value)
            case str():
                return '"' + value.replace("\\", "\\\\").replace('"', '\\"') + '"'
        return str(value)
