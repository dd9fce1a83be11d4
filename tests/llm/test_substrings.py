from __future__ import annotations

import random
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starhouse.llm import queries, sql
from starhouse.llm.arrays import mix64
from starhouse.llm.recompression import find_anchors, hash_windows
from starhouse.llm.substrings import deduplicate_substrings
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
    split_words,
)


def reference_substring_removal(rows: list[tuple], window: int) -> list[tuple]:
    """Deduplicate using a set of all word windows and return (doc_id, n_words, n_removed, remaining text) rows."""
    seen, result = set(), []
    for doc_id, text in sorted(rows, key=lambda row: row[0]):
        words, removed_positions = split_words(text), set()
        for start in range(len(words) - window + 1):
            if (passage := " ".join(words[start : start + window])) in seen:
                removed_positions.update(range(start, start + window))
            seen.add(passage)
        remaining_text = " ".join(
            word for pos, word in enumerate(words) if pos not in removed_positions
        )
        result.append((doc_id, len(words), len(removed_positions), remaining_text))
    return result


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(st.integers(1, 4), min_size=1, max_size=30), min_size=1, max_size=4
    ),
    st.lists(st.integers(0, 3), max_size=12),
    st.integers(1, 25),
)
def test_equal_windows_have_equal_anchors_at_distinct_positions(
    passages, order, window
):
    words = [word for choice in order for word in passages[choice % len(passages)]]
    hashes = mix64(np.array(words, np.uint64))
    starts = np.arange(max(len(words) - window + 1, 0))
    contents = [tuple(words[start : start + window]) for start in starts]
    symbols, occurrences = find_anchors(hashes, starts, window)
    assert len(set(zip(contents, symbols))) == len(set(contents))
    assert len(set(zip(contents, occurrences))) == len(contents)
    window_hashes = hash_windows(hashes, starts, window, seed=1)
    assert (
        len(set(zip(contents, window_hashes)))
        == len(set(contents))
        == len(set(window_hashes))
    )


def test_anchors_reduce_shuffle_volume():
    _, occurrences = find_anchors(mix64(np.arange(1, 20_001)), np.arange(19_981), 20)
    assert len(set(occurrences)) < 20_000 / 5


@pytest.mark.parametrize("window", [1, 5, 20])
def test_deduplication_matches_brute_force(spark, window):
    rng = random.Random(window)
    passages = [
        generate_text(seed, length)
        for seed, length in enumerate([4, 5, 19, 20, 21, 60])
    ]
    texts = [
        "\n".join([generate_text(100 + seed, 7), *rng.choices(passages, k=3)])
        for seed in range(40)
    ]
    texts += [" ".join(rng.choices("ab", [9, 1], k=150)) for _ in range(10)]
    texts += [
        *EDGE_CASE_TEXTS,
        f"{generate_text(7, 120_000)} {passages[-1]} {generate_text(7, 500)}",
    ]
    rows = list(zip(rng.sample(range(-50, 50), len(texts)), texts))
    actual = deduplicate_substrings(documents(spark, rows), window).collect()
    actual = [
        (row.doc_id, row.n_words, row.n_removed, " ".join(split_words(row.text)))
        for row in actual
    ]
    assert sorted(actual) == reference_substring_removal(rows, window)


def test_preserves_remaining_text_and_orders_null_and_duplicate_ids(spark):
    rows = [
        (1, "a b c"),
        (1, "a b c"),
        (2, " x\n\na  b\tc\ny z a b c "),
        (None, "a b c d"),
        (3, None),
        (4, ""),
    ]
    deduped = deduplicate_substrings(
        with_conflicting_columns(documents(spark, rows)),
        3,
        keep=["row", "n_words", "_text"],
    )
    assert deduped.columns == [
        "doc_id",
        "row",
        "_text",
        "text",
        "n_words",
        "n_removed",
        "removed",
    ]
    actual = [
        (row.doc_id, row.text, [tuple(span) for span in row.removed])
        for row in deduped.orderBy("doc_id").collect()
    ]
    assert actual == [
        (None, "d", [(0, 3)]),
        (1, "a b c", []),
        (1, "a b c", []),
        (2, " x\n\ny z ", [(1, 4), (6, 9)]),
        (3, None, []),
        (4, "", []),
    ]


def test_shared_passage_is_kept_once_for_duplicate_ids(spark):
    deduped = deduplicate_substrings(
        documents(spark, [(1, "a b c d"), (1, "e a b c")]), 3
    )
    assert sorted(row.n_removed for row in deduped.collect()) == [0, 3]


def test_empty_input_returns_empty_output(spark):
    assert deduplicate_substrings(documents(spark, [])).isEmpty()


def test_query_matches_brute_force(spark, medium_dir):
    expected = reference_substring_removal(
        read_table_rows(medium_dir, "documents", "doc_id", "text"), 20
    )
    digests = [
        (*fields, sha256(remaining_text.encode()).hexdigest())
        for *fields, remaining_text in expected
    ]
    assert_same_rows(queries.repeated_passages(spark, medium_dir), digests)


def test_query_matches_sql(spark, small_dir):
    assert_matches_sql(
        queries.repeated_passages(spark, small_dir), sql.REPEATED_PASSAGES, small_dir
    )
