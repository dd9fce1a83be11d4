"""Small synthetic text corpora for tests."""

from __future__ import annotations

import random
import re
import string

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from starhouse.llm.texts import TextBlock
from starhouse.llm.words import WORD_PATTERN

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c",
    "one",
    "ONE",
    "  Two\twords\n",
    "ÄÖÜ straße İ 漢字 🙂 no break here",
    "nul\x00byte and \x1c separators \x85",
    "same " * 45,
    "tick tock " * 30,
    "x" * 3000,
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "_text _doc _variant row label key count size hash score ids start fingerprint n_words copies".split()

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split_words(text: str | None, lower: bool = False) -> list[str]:
    return re.findall(
        WORD_PATTERN, (text or "").translate(_LOWER) if lower else text or ""
    )


def generate_text(seed: int, num_words: int) -> str:
    """Generate random text made of words with one to three syllables."""
    rng = random.Random(seed)
    syllables = [
        consonant + ending
        for consonant in "bdklmnprst"
        for ending in ("a", "e", "i", "o", "an", "er")
    ]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    )


def block(texts: list[str | None]) -> TextBlock:
    return TextBlock.of(pa.array(texts, pa.string()))


def documents(spark: SparkSession, rows: list) -> DataFrame:
    """Build a (doc_id, text) DataFrame from pairs, or from plain texts using their index as the id."""
    pairs = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    ]
    return spark.createDataFrame(pairs, "doc_id long, text string")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMNS})


def read_table_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )
