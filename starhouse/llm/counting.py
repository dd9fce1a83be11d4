"""Corpus-wide aggregations: exact term counts, and hashed feature counts in a fixed-size table."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, length, lit

from starhouse.llm.arrays import coalesce_batches
from starhouse.llm.tables import stage
from starhouse.llm.texts import TextBlock, repartition_small_input, iter_text_blocks

# Maximum length of a term that may be broadcast.
MAX_TERM_BYTES = 48

_MAX_TERMS_IN_MEMORY = 1 << 21

# Hashed counts are tree-aggregated in stripes of _STRIPE_SIZE buckets, first within groups of _FAN_IN partitions.
_STRIPE_SIZE = 1 << 16
_FAN_IN = 512
_STRIPE_SCHEMA = "stripe long, team long, cells binary, counts binary"


def count_terms(
    docs: DataFrame, text: str, tokenize: Callable[[TextBlock], pa.BinaryArray]
) -> DataFrame:
    """Return (term, count) for all terms produced by ``tokenize``. Tasks pre-aggregate counts before the shuffle."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms = (
            pa.record_batch({"term": tokenize(texts)})
            for texts, _ in iter_text_blocks(batches)
        )
        for batch in coalesce_batches(terms, _MAX_TERMS_IN_MEMORY):
            yield pa.record_batch(
                pc.value_counts(batch["term"]).flatten(), ["term", "count"]
            )

    partial_counts = _select_texts(docs, text).mapInArrow(
        count_partition, "term binary, count long"
    )
    return stage(partial_counts.groupBy("term").agg(F.sum("count").alias("count")))


def select_frequent_terms(counts: DataFrame, limit: int) -> DataFrame:
    """Return up to ``limit`` of the most frequent :func:`count_terms` rows with terms of at most ``MAX_TERM_BYTES``.

    The minimum count threshold is derived from a histogram of the counts, which avoids sorting the terms.
    """
    short_terms = counts.filter(length("term") <= MAX_TERM_BYTES)
    histogram = (
        short_terms.groupBy("count")
        .agg(count("*").alias("terms"))
        .orderBy(desc("count"))
        .limit(limit)
    )
    cumulative = histogram.withColumn(
        "above", F.sum("terms").over(Window.orderBy(desc("count")))
    )
    min_count = cumulative.filter(col("above") <= limit).agg(F.min("count")).first()[0]
    return short_terms.filter(col("count") >= lit(min_count))


def count_hashed_features(
    docs: DataFrame,
    text: str,
    hash_features: Callable[[TextBlock], Iterable[np.ndarray]],
    num_buckets: int,
    finalize: Callable[[np.ndarray], np.ndarray] = np.asarray,
) -> np.ndarray:
    """Count the occurrences of each bucket index produced by ``hash_features`` across all texts.

    ``finalize`` runs on the executors and maps a stripe's summed counts to the same number of output values. The
    result always has ``num_buckets`` values, regardless of corpus size.
    """
    num_stripes = -(-num_buckets // _STRIPE_SIZE)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, pending_count, group_id = (
            np.zeros((num_stripes, _STRIPE_SIZE), np.uint32),
            0,
            0,
        )
        for texts, rows in iter_text_blocks(batches, 1 << 17):
            group_id = rows["team"][0].as_py()
            for buckets in hash_features(texts):
                if pending_count + len(buckets) >= 1 << 32:
                    yield from (
                        _encode_sparse_stripe(stripe, group_id, counts)
                        for stripe, counts in enumerate(table)
                    )
                    table[:], pending_count = 0, 0
                np.add.at(table.reshape(-1), buckets, np.uint32(1))
                pending_count += len(buckets)
        if pending_count:
            yield from (
                _encode_sparse_stripe(stripe, group_id, counts)
                for stripe, counts in enumerate(table)
            )

    def merge_group(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        yield _encode_sparse_stripe(key[0].as_py(), 0, _sum_stripes(batches))

    def finalize_stripe(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch(
            {
                "stripe": [key[0].as_py()],
                "values": [finalize(_sum_stripes(batches)).tobytes()],
            }
        )

    texts_df = _select_texts(docs, text).withColumn(
        "team", expr(f"spark_partition_id() div {_FAN_IN}")
    )
    subtotals = (
        texts_df.mapInArrow(count_partition, _STRIPE_SCHEMA)
        .groupBy("stripe", "team")
        .applyInArrow(merge_group, _STRIPE_SCHEMA)
    )
    table = np.tile(finalize(np.zeros(_STRIPE_SIZE, np.int64)), (num_stripes, 1))
    for stripe, values in (
        subtotals.groupBy("stripe")
        .applyInArrow(finalize_stripe, "stripe long, values binary")
        .collect()
    ):
        table[stripe] = np.frombuffer(values, table.dtype)
    return table.reshape(-1)[:num_buckets]


def _select_texts(docs: DataFrame, text: str) -> DataFrame:
    return repartition_small_input(docs.select(col(text).cast("string").alias("text")))


def _encode_sparse_stripe(
    stripe: int, group_id: int, counts: np.ndarray
) -> pa.RecordBatch:
    """Encode a stripe as a bitmap of its nonzero buckets plus their counts in the smallest dtype that fits."""
    is_nonzero = counts > 0
    nonzero_counts = counts[is_nonzero].astype(np.min_scalar_type(counts.max()))
    row = {
        "stripe": stripe,
        "team": group_id,
        "cells": np.packbits(is_nonzero).tobytes(),
        "counts": nonzero_counts.tobytes(),
    }
    return pa.RecordBatch.from_pylist([row])


def _sum_stripes(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
    total = np.zeros(_STRIPE_SIZE, np.uint64)
    for batch in batches:
        for bitmap, counts in zip(batch["cells"], batch["counts"]):
            if packed := counts.as_py():
                nonzero_idx = np.flatnonzero(
                    np.unpackbits(np.frombuffer(bitmap.as_py(), np.uint8)).view(bool)
                )
                total[nonzero_idx] += np.frombuffer(
                    packed, f"u{len(packed) // len(nonzero_idx)}"
                )
    return total.view(np.int64)
