"""Word-level column expressions, consistent with the executor-side tokenization in :mod:`starhouse.llm.texts`."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    regexp_count,
    regexp_replace,
    translate,
    trim,
)

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    return coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0)).cast("long")


def normalize_whitespace(text: Column) -> Column:
    """Collapse ASCII whitespace to single spaces and trim the result. Null becomes an empty string."""
    return trim(
        regexp_replace(coalesce(text, lit("")), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )


def ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)
