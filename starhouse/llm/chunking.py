"""Document fingerprinting using content-defined chunking.

A rolling gear hash is computed over the bytes, and a chunk boundary is placed where its top bits are zero. Because
boundaries depend on content, an edit only affects nearby chunks. Chunking is normalised as in FastCDC (Xia et al.,
2016): more bits are tested before the target chunk size than after it, which keeps chunk sizes close to the target.

A fingerprint is the sorted set of a text's chunks, each encoded as 16 hex digits: a 56-bit digest and an 8-bit length.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct
from pyspark.sql.types import StructType

from starhouse.llm.arrays import mix64, row_indices, iter_row_blocks, mark_run_starts
from starhouse.llm.texts import BLOCK_BYTES, Spans, TextBlock, byte_lengths, map_texts

# A 16-bit gear hash depends only on the last 16 bytes. This is also the minimum size of all but a text's final chunk.
_WINDOW = 16
_GEAR_TABLE = (mix64(np.arange(1, 257)) >> 48).astype(np.uint16)
_LENGTH_MASK = 255


@dataclass(frozen=True)
class Chunker:
    """Splits texts into chunks of about ``2 ** normal_bits`` bytes, always less than four times that size."""

    normal_bits: int = 5

    def __post_init__(self) -> None:
        if self.normal_bits not in (5, 6, 7):
            raise ValueError("The normal length must be 32, 64 or 128 bytes")

    def chunks(self, texts: TextBlock) -> Spans:
        next_ends = memoryview(self._next_ends(texts.data))
        starts = []
        for pos, end in zip(
            texts.offsets[:-1].tolist(), (texts.offsets[1:] - 1).tolist()
        ):
            while pos < end:
                starts.append(pos)
                pos = next_ends[pos]
        starts = np.array(starts, np.int64)
        offsets = np.searchsorted(starts, texts.offsets)
        return Spans(
            starts,
            np.minimum(
                next_ends.obj[starts], texts.offsets[row_indices(offsets) + 1] - 1
            ),
            offsets,
        )

    def digest_sets(self, texts: TextBlock) -> list[np.ndarray]:
        """Return each text's distinct chunk digests as sorted integers, with the chunk length in the low byte."""
        starts, ends, offsets = self.chunks(texts)
        entries = texts.hashes(starts, ends) >> 8 << 8 | (ends - starts).astype(
            np.uint64
        )
        for text_entries in np.split(entries, offsets[1:-1]):
            text_entries.sort()
        distinct_indices = np.flatnonzero(
            mark_run_starts(entries, row_indices(offsets))
        )
        return np.split(
            entries[distinct_indices], np.searchsorted(distinct_indices, offsets[1:-1])
        )

    def _next_ends(self, data: np.ndarray) -> np.ndarray:
        """Return the chunk end offset for every possible start position."""
        gear_hashes = _GEAR_TABLE[data]
        for shift in (1, 2, 4, 8):
            gear_hashes[shift:] += gear_hashes[:-shift] << shift
        target_size = 1 << self.normal_bits
        max_size = min(4 * target_size - 1, _LENGTH_MASK)
        positions = np.arange(len(data), dtype=np.int32)

        def find_ends(bits: int, min_size: int) -> np.ndarray:
            ends = np.append(
                np.flatnonzero(gear_hashes < 1 << _WINDOW - bits) + 1,
                len(data) + max_size,
            ).astype(np.int32)
            return np.repeat(ends, np.diff(ends, prepend=-1))[
                min_size : min_size + len(data)
            ]

        strict_ends = find_ends(self.normal_bits + 1, _WINDOW)
        loose_ends = find_ends(self.normal_bits - 1, target_size)
        return np.where(
            strict_ends < positions + target_size,
            strict_ends,
            np.minimum(loose_ends, positions + max_size),
        )


def compute_fingerprints(
    docs: DataFrame,
    chunker: Chunker = Chunker(),
    keep: Sequence[str] = ("doc_id",),
    text_col: str = "text",
) -> DataFrame:
    """Return the ``keep`` columns and a ``fingerprint`` of each row's full text (empty for null or empty text)."""

    def fingerprint_block(texts: TextBlock) -> list[pa.Array]:
        return [_spelled(chunker.digest_sets(texts))]

    return map_texts(docs, text_col, keep, fingerprint_block, "fingerprint string")


def containment(fingerprint: str | None, other: str | None) -> float:
    """Return the length-weighted fraction of distinct chunks in ``fingerprint`` that also appear in ``other``.

    ``None`` is treated as empty. An empty fingerprint scores 1.0 against another empty one and 0.0 otherwise.
    """
    digest_sets = (
        np.frombuffer(bytes.fromhex(hex_str or ""), ">u8").astype(np.uint64)
        for hex_str in (fingerprint, other)
    )
    return _containment_ratio(*digest_sets)


def compute_containment(
    df: DataFrame,
    others: Sequence[str],
    chunker: Chunker = Chunker(),
    keep: Sequence[str] = ("doc_id",),
    text_col: str = "text",
) -> DataFrame:
    """Compute how much of each row's text is contained in each of the ``others`` columns, such as later versions.

    Returns the ``keep`` columns, the text's ``fingerprint`` and, for each column in ``others``, a struct of the same
    name holding that column's ``fingerprint`` and the ``containment`` ratio. Null texts are treated as empty. Rows
    are processed independently, so duplicates are preserved.
    """
    passthrough_cols = [name for name in keep if name not in ("fingerprint", *others)]
    text_cols = [
        col(name).cast("string").alias(f"text_{i}")
        for i, name in enumerate([text_col, *others])
    ]
    input_df = df.select(struct(*passthrough_cols).alias("row"), *text_cols)
    schema = StructType([input_df.schema["row"]]).add("fingerprint", "string")
    for i in range(len(others)):
        schema.add(
            f"other_{i}", StructType.fromDDL("fingerprint string, containment double")
        )

    def compare_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in iter_row_blocks(
                sum(byte_lengths(column) + 1 for column in batch.columns[1:]),
                BLOCK_BYTES,
            ):
                row_struct, *columns = batch[block].columns
                source_sets, *other_sets = (
                    chunker.digest_sets(TextBlock.of(column)) for column in columns
                )
                results = [
                    [
                        _spelled(sets),
                        pa.array(map(_containment_ratio, source_sets, sets)),
                    ]
                    for sets in other_sets
                ]
                structs = [
                    pa.StructArray.from_arrays(pair, ["fingerprint", "containment"])
                    for pair in results
                ]
                yield pa.record_batch(
                    [row_struct, _spelled(source_sets), *structs], schema.names
                )

    comparison_cols = [col(f"other_{i}").alias(name) for i, name in enumerate(others)]
    return input_df.mapInArrow(compare_batches, schema).select(
        "row.*", "fingerprint", *comparison_cols
    )


def _spelled(digest_sets: list[np.ndarray]) -> pa.StringArray:
    return pa.array(
        [entries.astype(">u8").tobytes().hex() for entries in digest_sets], pa.string()
    )


def _containment_ratio(entries: np.ndarray, others: np.ndarray) -> float:
    if not len(entries) or not len(others):
        return float(len(entries) == len(others))
    lengths = entries & _LENGTH_MASK
    return float(
        lengths[others.take(others.searchsorted(entries), mode="clip") == entries].sum()
        / lengths.sum()
    )
