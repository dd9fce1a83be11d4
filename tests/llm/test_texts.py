from __future__ import annotations

from collections import Counter
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from starhouse.llm.arrays import iter_row_blocks, row_sums
from starhouse.llm.counting import (
    select_frequent_terms,
    count_hashed_features,
    count_terms,
)
from starhouse.llm.tables import staged
from starhouse.llm.texts import map_texts
from starhouse.llm.words import ascii_lower, normalize_whitespace, word_count
from tests.comparison import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, block, documents, split_words


@settings(deadline=None)
@given(
    st.lists(
        st.none() | st.text("ab \n\té\x00", max_size=40) | st.text(max_size=30),
        min_size=1,
        max_size=6,
    )
)
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    text_block = block(texts)
    starts, ends, offsets = text_block.words()
    words = [word.encode() for text in texts for word in split_words(text)]
    assert text_block.slices(starts, ends).to_pylist() == words
    assert np.diff(offsets).tolist() == [len(split_words(text)) for text in texts]
    hashes = text_block.hashes(starts, ends).tolist()
    assert len(set(words)) == len(set(hashes)) == len(set(zip(words, hashes)))
    assert text_block.to_arrow().to_pylist() == [text or "" for text in texts]


def test_blocks_respect_size_limit_without_splitting_rows():
    assert list(iter_row_blocks(np.array([2, 2, 9, 1, 3, 1]), 4)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 5),
        slice(5, 6),
    ]


def test_empty_rows_sum_to_zero():
    assert row_sums(np.array([1, 2, 4]), np.array([0, 0, 2, 2, 3, 3])).tolist() == [
        0,
        3,
        0,
        4,
        0,
    ]


def test_column_expressions_match_reference_word_splitting(spark):
    text = col("text")
    actual = documents(spark, EDGE_CASE_TEXTS).select(
        word_count(text), normalize_whitespace(ascii_lower(text))
    )
    assert_same_rows(
        actual,
        [
            (len(split_words(text)), " ".join(split_words(text, lower=True)))
            for text in EDGE_CASE_TEXTS
        ],
    )


def test_map_texts_supports_optional_passthrough_columns(spark):
    docs = documents(spark, ["abc", None]).withColumn("bytes", lit("replaced"))
    for keep_cols, expected in [
        ([], [(4,), (1,)]),
        (["bytes", "text"], [("abc", 4), (None, 1)]),
    ]:
        assert_same_rows(
            map_texts(
                docs,
                "text",
                keep_cols,
                lambda texts: [np.diff(texts.offsets)],
                "bytes long",
            ),
            expected,
        )


def test_staged_table_is_written_to_checkpoint_dir_and_deleted_on_exit(spark):
    with staged(spark.range(3)) as table:
        staging_dir = Path(urlparse(table.inputFiles()[0]).path).parent
        assert table.count() == 3 and staging_dir.is_relative_to(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert staging_dir.parent.exists() and not staging_dir.exists()


def test_terms_are_counted_across_partitions(spark):
    texts = [*EDGE_CASE_TEXTS, "same tick"]
    counts = count_terms(
        documents(spark, texts),
        "text",
        lambda text_block: text_block.slices(*text_block.words()[:2]),
    )
    assert_same_rows(
        counts,
        list(
            Counter(
                word.encode() for text in texts for word in split_words(text)
            ).items()
        ),
    )
    assert_same_rows(select_frequent_terms(counts, 2), [(b"same", 46), (b"tick", 31)])
    assert select_frequent_terms(counts, 5).count() == 3
    assert select_frequent_terms(counts, 0).isEmpty()


def test_hashed_feature_counts_are_summed_across_tasks_and_shards(spark):
    def extract_features(texts):
        return [texts.data.astype(np.int64) * 700]

    expected = np.bincount(
        extract_features(block(EDGE_CASE_TEXTS))[0], minlength=200_000
    )
    assert np.array_equal(
        count_hashed_features(
            documents(spark, EDGE_CASE_TEXTS), "text", extract_features, 200_000
        ),
        expected,
    )
    assert not count_hashed_features(
        documents(spark, []), "text", extract_features, 200_000
    ).any()
