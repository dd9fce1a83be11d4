"""Texts as blocks of bytes inside a task."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starhouse.llm.arrays import (
    combine_hashes,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    iter_row_blocks,
)

# Text handled at once. Working memory is a fixed multiple of this, or of the longest single text.
BLOCK_BYTES = 1 << 19

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class Spans(NamedTuple):
    """Stretches of a block's bytes, in order. Those of text i are ``offsets[i]:offsets[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


class TextBlock:
    """A block of texts as one array of UTF-8 bytes, with a line feed after each. A null text is empty."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self.data, self.offsets = data, offsets

    @staticmethod
    def of(texts: pa.Array) -> TextBlock:
        ended = pc.binary_join_element_wise(
            texts.cast(pa.binary()).fill_null(b""), b"", b"\n"
        )
        offsets = lengths_to_offsets(byte_lengths(ended))
        return TextBlock(
            np.frombuffer(ended.buffers()[2], np.uint8, offsets[-1]), offsets
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def lowered(self) -> TextBlock:
        """With A to Z in lower case."""
        return TextBlock(self.data + (self.data - 65 < 26) * np.uint8(32), self.offsets)

    def in_word(self) -> np.ndarray:
        return (self.data != 32) & (self.data - 9 > 4)

    def spans(self, inside: np.ndarray) -> Spans:
        """The stretches in which ``inside`` holds; it must not hold at line feeds."""
        edges = np.flatnonzero(np.diff(inside, prepend=False))
        starts = edges[::2].copy()
        return Spans(starts, edges[1::2].copy(), np.searchsorted(starts, self.offsets))

    def words(self) -> Spans:
        return self.spans(self.in_word())

    def slices(self, starts: np.ndarray, ends: np.ndarray) -> pa.BinaryArray:
        """The bytes of ascending stretches that do not overlap."""
        edges = np.zeros(2 * len(starts) + 1, np.int32)
        edges[1::2], edges[2::2] = starts, ends
        buffers = [None, pa.py_buffer(edges), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.binary(), len(edges) - 1, buffers).take(
            np.arange(1, len(edges), 2)
        )

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A 64-bit hash of the bytes of each stretch, read eight at a time."""
        eights = sliding_uint64_view(np.concatenate([self.data, np.zeros(8, np.uint8)]))
        lengths = ends - starts
        hashes = mix64(eights[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        longer = np.flatnonzero(lengths > 8)
        more = (lengths[longer] - 1) >> 3
        span = np.repeat(longer, more)
        skipped = 8 * concat_ranges(1, more)
        rest = (
            eights[starts[span] + skipped]
            & _LOW_BYTE_MASKS[np.minimum(lengths[span] - skipped, 8)]
        )
        hashes[longer] += np.add.reduceat(
            mix64(rest ^ mix64(skipped)), lengths_to_offsets(more)[:-1]
        )
        return combine_hashes(hashes, lengths)

    def to_arrow(self) -> pa.StringArray:
        return self.slices(self.offsets[:-1], self.offsets[1:] - 1).view(pa.string())


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """A view with the eight bytes from each position on as one little-endian integer."""
    return np.ndarray(len(data) - 7, "<u8", data, strides=(1,))


def byte_lengths(texts: pa.Array) -> np.ndarray:
    return pc.binary_length(texts).fill_null(0).to_numpy()


def iter_text_blocks(
    batches: Iterator[pa.RecordBatch], block_bytes: int = BLOCK_BYTES
) -> Iterator[tuple[TextBlock, pa.RecordBatch]]:
    """Cut batches whose first column is a text into blocks, each with the rows that it came from."""
    for batch in batches:
        for block in iter_row_blocks(byte_lengths(batch.column(0)) + 1, block_bytes):
            yield TextBlock.of(batch.column(0)[block]), batch[block]
    # Python workers outlive their task, and Arrow would keep its free memory for as long.
    pa.default_memory_pool().release_unused()


def map_texts(
    rows: DataFrame,
    text: str,
    keep: Sequence[str | Column],
    function: Callable[[TextBlock], Sequence[np.ndarray | pa.Array]],
    columns: str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``keep`` and the declared ``columns``, for which ``function`` gives one value per text.

    A kept column with the name of a declared one is replaced by it.
    """
    results = StructType.fromDDL(columns)
    kept = [
        column
        for column in keep
        if not isinstance(column, str) or column not in results.names
    ]
    source = repartition_small_input(
        rows.select(
            col(text).cast("string").alias("text"), struct(*kept).alias("_kept")
        )
    )
    schema = StructType([source.schema["_kept"], *results])
    types = to_arrow_schema(results).types

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts, batch in iter_text_blocks(batches, block_bytes):
            yield pa.record_batch(
                [batch["_kept"], *map(pa.array, function(texts), types)], schema.names
            )

    return source.mapInArrow(apply, schema).select("_kept.*", *results.names)


def repartition_small_input(rows: DataFrame) -> DataFrame:
    """Deal a table of a few small files out to all cores. Any other input keeps its partitions."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    if 0 < len(rows.inputFiles()) < cores and rows.rdd.getNumPartitions() < cores:
        return rows.repartition(cores)
    return rows
