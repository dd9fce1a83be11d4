"""Substring deduplication: use recompression to find and remove passages that occur earlier in the corpus.

1. Recompress each text and assign an anchor symbol to every sliding window of words. Adjacent windows share
   anchors, so there are far fewer anchors than words.
2. Count anchors across the corpus. A window whose anchor occurs only once cannot be a duplicate.
3. Verify windows with shared anchors using a 96-bit hash of their full content. All but the earliest window
   with each hash are duplicates.
4. Remove the words covered by duplicate windows.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, collect_set, rank, struct
from pyspark.sql.types import StructType

from starhouse.llm.arrays import (
    from_list_array,
    coalesce_batches,
    lengths_to_offsets,
    row_indices,
    concat_ranges,
    mark_run_starts,
    to_list_array,
)
from starhouse.llm.recompression import find_anchors, hash_windows
from starhouse.llm.tables import DOCUMENT_KEY, document_key, stage, staged
from starhouse.llm.texts import (
    Spans,
    TextBlock,
    repartition_small_input,
    iter_text_blocks,
)

_ANCHOR_SCHEMA = "symbol long, _doc long, _variant int, start int, windows int"
_WINDOW_SCHEMA = "name long, check int, _doc long, _variant int, start int"
_DEDUP_RESULT_SCHEMA = "_text string, n_words long, n_removed long, removed array<struct<start: int, end: int>>"
_STATS_COLUMNS = ("n_words", "n_removed", "removed")

# Number of windows a task deduplicates locally, so that it shuffles a common passage only once.
_MAX_WINDOWS_IN_MEMORY = 1 << 19


def deduplicate_substrings(
    docs: DataFrame,
    window: int = 20,
    keep: Sequence[str] = (),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that also occurs earlier in the corpus.

    Occurrences are ordered by document id, then start position, and are matched against the original input. Each
    output row has the id, the ``keep`` columns, the remaining text, the original ``n_words``, ``n_removed`` and the
    ``removed`` spans of word positions (end exclusive). A span is removed along with its trailing whitespace, and the
    rest of the text is unchanged. Null texts and texts shorter than a window are returned as is.

    Rows with the same id and text count as one document and get the same result. Null ids sort last, and different
    texts with the same id are ordered by hash. Result columns replace ``keep`` columns of the same name.
    """
    if window < 1:
        raise ValueError("A window needs at least one word")
    source_cols = [col(text).cast("string").alias("_text"), *document_key(doc_id, text)]
    duplicates = _find_duplicate_windows(docs.select(*source_cols), window)
    passthrough_cols = [
        name
        for name in dict.fromkeys([doc_id, *keep])
        if name not in (text, *_STATS_COLUMNS)
    ]
    joined = docs.select(*source_cols, struct(*passthrough_cols).alias("row")).join(
        duplicates, DOCUMENT_KEY, "left"
    )
    schema = StructType(
        [joined.schema["row"], *StructType.fromDDL(_DEDUP_RESULT_SCHEMA)]
    )
    deduplicated = joined.select("_text", "row", "starts").mapInArrow(
        partial(_remove_duplicate_spans, window=window), schema
    )
    return deduplicated.select("row.*", col("_text").alias(text), *_STATS_COLUMNS)


def _find_duplicate_windows(texts: DataFrame, window: int) -> DataFrame:
    """Return the ``starts`` of the duplicate windows in each document that has any."""
    with staged(
        repartition_small_input(texts).mapInArrow(
            partial(_iter_anchors, window=window), _ANCHOR_SCHEMA
        )
    ) as anchors:
        with staged(
            anchors.groupBy("symbol").count().filter("count > 1").select("symbol")
        ) as shared_symbols:
            window_ranges = collect_set(struct("start", "windows")).alias("stretches")
            candidates = stage(
                anchors.join(shared_symbols, "symbol", "left_semi")
                .groupBy(DOCUMENT_KEY)
                .agg(window_ranges)
            )

    candidate_docs = texts.join(candidates, DOCUMENT_KEY).select(
        "_text", *DOCUMENT_KEY, "stretches.start", "stretches.windows"
    )
    windows = candidate_docs.mapInArrow(
        partial(_iter_candidate_windows, window=window), _WINDOW_SCHEMA
    )
    occurrence_rank = rank().over(
        Window.partitionBy("name", "check").orderBy(*DOCUMENT_KEY, "start")
    )
    duplicates = windows.withColumn("turn", occurrence_rank).filter(
        "turn > 1 OR check IS NULL"
    )
    return stage(
        duplicates.groupBy(DOCUMENT_KEY).agg(collect_set("start").alias("starts"))
    )


def _iter_anchors(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Yield one row per anchor occurrence, with the range from its first window to its last."""
    for texts, rows in iter_text_blocks(batches):
        words = texts.words()
        window_counts = np.maximum(np.diff(words.offsets) - window + 1, 0)
        starts = concat_ranges(words.offsets[:-1], window_counts)
        symbols, occurrences = find_anchors(
            texts.hashes(words.starts, words.ends), starts, window
        )
        run_starts = np.flatnonzero(mark_run_starts(occurrences))
        _, first, group_ids = np.unique(
            occurrences[run_starts], return_index=True, return_inverse=True
        )
        ends = np.zeros(len(run_starts), np.int64)
        np.maximum.at(ends, first[group_ids], np.append(run_starts, len(starts))[1:])
        first, ends = run_starts[ends > 0], ends[ends > 0]
        positions = _to_document_positions(rows, words, starts[first])
        range_lengths = (ends - first).astype(np.int32)
        yield pa.record_batch(
            {
                "symbol": symbols[first].view(np.int64),
                **positions,
                "windows": range_lengths,
            }
        )


def _iter_candidate_windows(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Hash the candidate windows. Duplicates found locally get a null ``check`` and are shuffled by document id."""
    hashed_batches = (
        _build_window_batch(texts, rows, window)
        for texts, rows in iter_text_blocks(batches)
    )
    for batch in coalesce_batches(hashed_batches, _MAX_WINDOWS_IN_MEMORY):
        window_hash, checksum, doc, variant, start = (
            column.to_numpy() for column in batch.columns
        )
        _, group_ids, counts = np.unique(
            window_hash, return_inverse=True, return_counts=True
        )
        order = np.flatnonzero(counts[group_ids] > 1)
        order = order[
            np.lexsort(
                [
                    column[order]
                    for column in (start, variant, doc, checksum, window_hash)
                ]
            )
        ]
        is_duplicate = np.zeros(len(window_hash), bool)
        is_distinct_row = np.ones(len(window_hash), bool)
        is_duplicate[order] = ~mark_run_starts(window_hash[order], checksum[order])
        is_distinct_row[order] = mark_run_starts(
            *(column[order] for column in (window_hash, doc, variant, start))
        )
        columns = [
            np.where(is_duplicate, doc, window_hash),
            pa.array(checksum * ~is_duplicate, mask=is_duplicate),
            doc,
            variant,
            start,
        ]
        yield pa.record_batch(columns, schema=batch.schema).filter(is_distinct_row)


def _build_window_batch(
    texts: TextBlock, rows: pa.RecordBatch, window: int
) -> pa.RecordBatch:
    words = texts.words()
    range_starts = _to_block_positions(rows["start"], words)
    starts = np.flatnonzero(
        _coverage_mask(
            range_starts,
            range_starts + from_list_array(rows["windows"])[0],
            len(words.starts),
        )
    )
    word_hashes = texts.hashes(words.starts, words.ends)
    window_hash, checksum = (
        hash_windows(word_hashes, starts, window, seed).view(np.int64)
        for seed in (1, 2)
    )
    return pa.record_batch(
        {
            "name": window_hash,
            "check": checksum.astype(np.int32),
            **_to_document_positions(rows, words, starts),
        }
    )


def _remove_duplicate_spans(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for texts, rows in iter_text_blocks(batches):
        words = texts.words()
        starts = _to_block_positions(rows["starts"], words)
        word_rows = row_indices(words.offsets)
        is_removed = _coverage_mask(starts, starts + window, len(word_rows))
        boundaries = np.append(
            np.flatnonzero(mark_run_starts(is_removed, word_rows)), len(word_rows)
        )
        span_starts, span_ends = (
            boundaries[:-1][is_removed[boundaries[:-1]]],
            boundaries[1:][is_removed[boundaries[:-1]]],
        )
        span_rows = word_rows[span_starts]

        lengths = np.minimum(
            np.append(words.starts, len(texts.data))[span_ends],
            texts.offsets[span_rows + 1] - 1,
        )
        lengths -= words.starts[span_starts]
        span_offsets = np.searchsorted(span_rows, np.arange(len(texts) + 1))
        data = np.delete(texts.data, concat_ranges(words.starts[span_starts], lengths))
        remaining_texts = TextBlock(
            data, texts.offsets - lengths_to_offsets(lengths)[span_offsets]
        ).to_arrow()

        spans = [
            (positions - words.offsets[span_rows]).astype(np.int32)
            for positions in (span_starts, span_ends)
        ]
        yield pa.record_batch(
            {
                "row": rows["row"],
                "_text": pc.if_else(rows["_text"].is_valid(), remaining_texts, None),
                "n_words": np.diff(words.offsets),
                "n_removed": np.diff(
                    lengths_to_offsets(span_ends - span_starts)[span_offsets]
                ),
                "removed": to_list_array(
                    pa.StructArray.from_arrays(spans, ["start", "end"]), span_offsets
                ),
            }
        )


def _to_document_positions(
    rows: pa.RecordBatch, words: Spans, positions: np.ndarray
) -> dict[str, pa.Array | np.ndarray]:
    """Convert block-relative word positions to a document key and a document-relative ``start``."""
    row_idx = np.searchsorted(words.offsets, positions, "right") - 1
    key_cols = {name: rows[name].take(row_idx) for name in DOCUMENT_KEY}
    return {**key_cols, "start": (positions - words.offsets[row_idx]).astype(np.int32)}


def _to_block_positions(starts: pa.ListArray, words: Spans) -> np.ndarray:
    """Convert each document's list of word positions to block-relative positions."""
    values, offsets = from_list_array(starts)
    return values + words.offsets[row_indices(offsets)]


def _coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    return (
        np.cumsum(
            np.bincount(starts, minlength=size + 1)
            - np.bincount(ends, minlength=size + 1)
        )[:-1]
        > 0
    )
