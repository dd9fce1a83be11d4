"""Exact top-k inner-product search using branch and bound over dimension-major vectors.

Queries and candidates are hash-partitioned into blocks, and each pair of blocks is a bounded unit of work. Within a
pair, a query accumulates its scores in batches of dimensions, largest magnitude first, as in BOND (de Vries et al.,
2002). The remaining dimensions contribute at most the product of the two vectors' residual norms (Cauchy-Schwarz).
Candidates whose upper bound is below the k-th best score are pruned before the next batch is read.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    explode,
    floor,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    transform,
    xxhash64,
)

from starhouse.llm.arrays import from_list_array, row_indices, concat_ranges
from starhouse.llm.tables import stage

# Inner products fit in 64 bits when both vectors have a squared norm below this limit.
_MAX_NORM = 2.0**62

_DIMENSION_BATCH_SIZE = 16


def quantize_vectors(
    df: DataFrame, scale: float, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """Return (vec_id, vector) with each component x quantized to the integer floor(``scale`` * x).

    Rows are dropped if their id or vector is null, a component is null or not finite, or the vector is so large
    that a score could overflow. Other columns are ignored.
    """
    scaled = transform(vector_col, lambda x: x.cast("double") * scale)
    is_valid = aggregate(scaled, lit(0.0), lambda acc, x: acc + x * x) < _MAX_NORM
    quantized = transform(scaled, lambda x: floor(x))
    df = df.filter(is_valid & col(id_col).isNotNull())
    return df.select(
        col(id_col).cast("long").alias("vec_id"), quantized.alias("vector")
    )


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    query_block_size: int = 2048,
    candidate_block_size: int = 16_384,
) -> DataFrame:
    """Return (query_id, rank, vec_id, score) for each query's ``k`` largest inner products, smaller id first on ties.

    Both inputs must be in the format returned by :func:`quantize_vectors`. A query never matches its own id, and
    gets fewer than ``k`` rows if there are too few candidates. Shorter vectors are zero-padded. Duplicate candidates
    are ranked separately, and queries with the same id share one ranking. The block sizes bound memory per task and
    do not affect the result.
    """
    # Salt on a materialized per-row id so that even duplicate rows are spread across blocks.
    salt = xxhash64(monotonically_increasing_id()).alias("lot")
    queries, candidates = (
        stage(df.select("vec_id", "vector", salt)) for df in (queries, candidates)
    )
    num_blocks = {
        "queries": queries.count() // query_block_size + 1,
        "candidates": candidates.count() // candidate_block_size + 1,
    }

    def group_by_block_pair(df: DataFrame, side: str, other_side: str) -> GroupedData:
        block_id = pmod("lot", lit(num_blocks[side])).cast("int").alias(side)
        other_block_id = explode(
            sequence(lit(0), lit(num_blocks[other_side] - 1))
        ).alias(other_side)
        return df.select("vec_id", "vector", block_id, other_block_id).groupBy(
            *num_blocks
        )

    block_pairs = group_by_block_pair(queries, "queries", "candidates").cogroup(
        group_by_block_pair(candidates, "candidates", "queries")
    )
    local_top_k = block_pairs.applyInArrow(
        _make_search_fn(k), "query_id long, vec_id long, score long"
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return local_top_k.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


def branch_and_bound(
    query: np.ndarray,
    candidate_matrix: np.ndarray,
    squared_norms: np.ndarray,
    active_idx: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Prune ``active_idx`` to a superset of the top ``k`` candidates, including ties, and return (indices, scores).

    ``candidate_matrix`` has one row per dimension, and ``squared_norms`` holds each candidate's squared L2 norm.
    """
    dim_order = np.argsort(-np.abs(query))[: np.count_nonzero(query)]
    scores = np.zeros(len(active_idx), np.int64)
    squared_norms = squared_norms[active_idx]
    threshold = -np.inf
    for batch_end in range(
        _DIMENSION_BATCH_SIZE,
        len(dim_order) + _DIMENSION_BATCH_SIZE,
        _DIMENSION_BATCH_SIZE,
    ):
        batch_dims = dim_order[batch_end - _DIMENSION_BATCH_SIZE : batch_end]
        tail_dims = dim_order[batch_end:]
        for dim in batch_dims:
            values = candidate_matrix[dim].take(active_idx)
            scores += query[dim] * values
            squared_norms -= values * values
        if len(active_idx) > k:
            # The lowest full score among the current top k is a lower bound on the final k-th best score.
            top_idx = np.argpartition(scores, -k)[-k:]
            threshold = max(
                threshold,
                (
                    scores[top_idx]
                    + query[tail_dims]
                    @ candidate_matrix[np.ix_(tail_dims, active_idx[top_idx])]
                ).min(),
            )
            residual_bound = np.sqrt(
                squared_norms * float(query[tail_dims] @ query[tail_dims])
            ) * (1 + 1e-12)
            keep_idx = np.flatnonzero(
                scores + residual_bound.astype(np.int64) >= threshold
            )
            active_idx = active_idx[keep_idx]
            scores = scores[keep_idx]
            squared_norms = squared_norms[keep_idx]
    return active_idx, scores


def _make_search_fn(k: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def search(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        ragged_arrays = [
            from_list_array(table["vector"].combine_chunks())
            for table in (queries, candidates)
        ]
        num_dims = max(np.diff(offsets).max(initial=0) for _, offsets in ragged_arrays)
        query_matrix, candidate_matrix = (
            _to_dimension_major(values, offsets, num_dims)
            for values, offsets in ragged_arrays
        )
        ids = candidates["vec_id"].to_numpy()
        squared_norms = np.einsum("dc,dc->c", candidate_matrix, candidate_matrix)
        results = [np.zeros((3, 0), np.int64)]
        for query_id, query in zip(queries["vec_id"].to_numpy(), query_matrix.T):
            active_idx, scores = branch_and_bound(
                query,
                candidate_matrix,
                squared_norms,
                np.flatnonzero(ids != query_id),
                k,
            )
            top_idx = np.lexsort([ids[active_idx], -scores])[:k]
            results.append(
                np.stack(
                    [
                        np.full(len(top_idx), query_id),
                        ids[active_idx[top_idx]],
                        scores[top_idx],
                    ]
                )
            )
        return pa.table(list(np.hstack(results)), ["query_id", "vec_id", "score"])

    return search


def _to_dimension_major(
    values: np.ndarray, offsets: np.ndarray, num_dims: int
) -> np.ndarray:
    matrix = np.zeros((num_dims, len(offsets) - 1), np.int64)
    matrix[concat_ranges(0, np.diff(offsets)), row_indices(offsets)] = values
    return matrix
