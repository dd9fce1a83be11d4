from __future__ import annotations

import math

import numpy as np
import pytest

from starhouse.llm import queries, sql
from starhouse.llm.top_k import branch_and_bound, quantize_vectors, top_k
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.llm.corpus import with_conflicting_columns

SCHEMA = "vec_id long, embedding array<double>"


def test_branch_and_bound_prunes_most_candidates_and_keeps_top_k():
    vectors = np.random.default_rng(0).integers(-99, 99, (5000, 64))
    for query in vectors[:20]:
        candidates, scores = branch_and_bound(
            query, vectors.T.copy(), (vectors**2).sum(axis=1), np.arange(5000), 5
        )
        assert (
            np.array_equal(scores, vectors[candidates] @ query) and len(candidates) < 10
        )
        assert sorted(scores)[-5:] == sorted(vectors @ query)[-5:]


@pytest.mark.parametrize(
    ("k", "blocks"), [(5, (1000, 1000)), (5, (7, 30)), (500, (20, 50))]
)
def test_search_matches_brute_force(spark, k, blocks):
    rng = np.random.default_rng(1)
    vectors = [
        *rng.normal(0, 1, (120, 40)).tolist(),
        *rng.integers(-1, 2, (40, 3)).astype(float).tolist(),
    ]
    vectors += [vectors[0]] * 20 + [[], [0.0] * 40, [4e8, -1e8], [-4e8, 0.3]]
    valid_rows = [*enumerate(vectors), (1, vectors[1])]
    invalid_rows = [
        (None, [1.0]),
        (900, None),
        (901, [None]),
        (902, [math.nan]),
        (903, [-math.inf]),
        (904, [1e30]),
    ]
    quantized_df = quantize_vectors(
        with_conflicting_columns(
            spark.createDataFrame(valid_rows + invalid_rows, SCHEMA)
        ),
        scale=4,
    )

    quantized_rows = [
        (vec_id, [math.floor(4 * x) for x in vector]) for vec_id, vector in valid_rows
    ]
    expected = []
    for query_id, query in (row for row in quantized_rows if row[0] % 2 == 0):
        candidates = [
            (-sum(x * y for x, y in zip(query, v)), vec_id)
            for vec_id, v in quantized_rows
            if vec_id != query_id
        ]
        expected += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(sorted(candidates)[:k], 1)
        ]
    assert_same_rows(
        top_k(quantized_df.filter("vec_id % 2 = 0"), quantized_df, k, *blocks), expected
    )


def test_search_returns_empty_without_queries_or_other_candidates(spark):
    empty_df, single_df = (
        quantize_vectors(spark.createDataFrame(rows, SCHEMA), scale=1)
        for rows in ([], [(1, [1.0])])
    )
    assert all(
        top_k(*inputs, k=5).isEmpty()
        for inputs in [
            (empty_df, single_df),
            (single_df, empty_df),
            (single_df, single_df),
        ]
    )


def test_query_matches_sql(spark, medium_dir):
    assert_matches_sql(
        queries.nearest_vectors(spark, medium_dir), sql.NEAREST_VECTORS, medium_dir
    )
