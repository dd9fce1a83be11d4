"""SentencePiece encoding and decoding, with a lookup table of pre-tokenized chunks.

A *chunk* is a run of whitespace markers plus the following word. If no piece in the model has a marker after
another character, pieces never span chunks, so a text's token ids are the concatenation of its chunks' ids.

Chunks are counted across the corpus, and the frequent ones are tokenized once into a broadcast table of bounded size.
Each task joins that table to its chunks by position. Rare chunks missing from the table are tokenized once per block,
which is cheaper than a shuffle join over the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_compact, arrow_udf
from sentencepiece import SentencePieceProcessor

from starhouse.llm.arrays import from_list_array, lengths_to_offsets, to_list_array
from starhouse.llm.counting import select_frequent_terms, count_terms
from starhouse.llm.texts import TextBlock, map_texts, repartition_small_input

SPACE_MARKER = "▁"

_BLOCK_BYTES = 1 << 22

# Input that normalizers commonly rewrite: spaces, a tab, a capital, a ligature, a full-width letter, a combining accent.
_PROBE_TEXT = "  A\tb  ﬁＡé "


class SentencePieceTokenizer:
    """A SentencePiece model that is read on the driver and serialized with the tasks.

    The model must not normalize text beyond marking spaces and adding a leading marker, and its pieces must not
    span chunks. Any other model raises ``ValueError``.
    """

    def __init__(self, path: str | Path):
        self._proto = Path(path).read_bytes()
        processor = self._processor
        if any(
            SPACE_MARKER in piece.lstrip(SPACE_MARKER)
            for piece in processor.id_to_piece(list(range(len(processor))))
        ):
            raise ValueError("Pieces of this model reach across words")
        if processor.normalize(_PROBE_TEXT) != SPACE_MARKER + _PROBE_TEXT.replace(
            " ", SPACE_MARKER
        ):
            raise ValueError("This model rewrites text before it segments it")
        self.start_id = processor.bos_id()
        self.end_id = processor.eos_id()

    def __getstate__(self) -> dict:
        return {name: value for name, value in vars(self).items() if name != "_loaded"}

    @property
    def _processor(self) -> SentencePieceProcessor:
        if "_loaded" not in vars(self):
            self._loaded = SentencePieceProcessor(model_proto=self._proto)
        return self._loaded

    def segment(self, chunks: pa.BinaryArray) -> pa.ListArray:
        """Return each chunk's token ids. Chunks must omit their first marker, which SentencePiece adds back."""
        encode = self._processor.encode
        marker_only_ids = [self._processor.piece_to_id(SPACE_MARKER)]
        ids = (
            [
                chunk_ids or marker_only_ids
                for chunk_ids in encode(chunks.to_pylist(), num_threads=1)
            ]
            if len(chunks)
            else []
        )
        return to_list_array(
            np.fromiter(chain.from_iterable(ids), np.int32),
            lengths_to_offsets([*map(len, ids)]),
        )

    def decode(self, ids: pa.ListArray) -> pa.StringArray:
        values, offsets = from_list_array(ids)
        decode = self._processor.decode
        rows = (values[start:end].tolist() for start, end in zip(offsets, offsets[1:]))
        return pa.array([decode(row) if row else "" for row in rows], pa.string())


def encode(
    docs: DataFrame,
    tokenizer: SentencePieceTokenizer,
    add_start: bool = False,
    add_end: bool = True,
    with_decoded: bool = False,
    table_chunks: int = 1 << 18,
    keep: Sequence[str] = ("doc_id",),
    text: str = "text",
) -> DataFrame:
    """Return the ``keep`` columns, each text's SentencePiece token ``ids`` and, optionally, the ``decoded`` text.

    Null text is treated as empty and gets only the requested BOS and EOS ids. Every row is encoded, including
    duplicates, and other columns are dropped. ``table_chunks`` limits the broadcast table size without affecting the ids.
    """
    frequent_chunks = select_frequent_terms(
        count_terms(docs, text, lambda texts: _split_chunks(texts)[0]), table_chunks
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            batch.append_column("ids", tokenizer.segment(batch["term"]))
            for batch in batches
        )

    tokenized_chunks = repartition_small_input(
        frequent_chunks.select("term")
    ).mapInArrow(tokenize_batches, "term binary, ids array<int>")
    lookup_table = docs.sparkSession.sparkContext.broadcast(
        tokenized_chunks.toArrow().combine_chunks()
    )

    def encode_block(texts: TextBlock) -> list[pa.Array]:
        ids, offsets = _join_by_position(
            *_split_chunks(texts), lookup_table.value, tokenizer
        )
        if add_start:
            ids = np.insert(ids, offsets[:-1], tokenizer.start_id)
            offsets = offsets + np.arange(len(offsets))
        if add_end:
            ids = np.insert(ids, offsets[1:], tokenizer.end_id)
            offsets = offsets + np.arange(len(offsets))
        id_lists = to_list_array(ids, offsets)
        return [id_lists, tokenizer.decode(id_lists)] if with_decoded else [id_lists]

    output_schema = (
        "ids array<int>, decoded string" if with_decoded else "ids array<int>"
    )
    return map_texts(docs, text, keep, encode_block, output_schema, _BLOCK_BYTES)


def decode(ids: Column | str, tokenizer: SentencePieceTokenizer) -> Column:
    """Decode an array of token ids with SentencePiece. Null ids are skipped, and a null array gives an empty string."""

    @arrow_udf("string")
    def decoded(id_lists: pa.Array) -> pa.Array:
        return tokenizer.decode(id_lists)

    return decoded(array_compact(ids))


def _split_chunks(texts: TextBlock) -> tuple[pa.BinaryArray, np.ndarray]:
    """Return a block's chunks, each without its first marker, and the offsets of each text's chunks."""
    if SPACE_MARKER.encode() in texts.data.tobytes():
        texts = TextBlock.of(pc.replace_substring(texts.to_arrow(), SPACE_MARKER, " "))
    text_starts = texts.offsets[:-1]
    text_ends = texts.offsets[1:] - 1
    is_space = texts.data == ord(" ")
    is_chunk_end = is_space.copy()
    is_chunk_end[1:] &= ~is_space[:-1]
    # Each text has an implicit leading marker, so its leading spaces belong to its first chunk.
    is_chunk_end[text_starts] = False
    is_chunk_end[text_ends] = True
    ends = np.flatnonzero(is_chunk_end)
    starts = np.append(0, ends[:-1] + 1)
    empty_text_chunks = np.searchsorted(ends, text_ends[text_starts == text_ends])
    starts = np.delete(starts, empty_text_chunks)
    ends = np.delete(ends, empty_text_chunks)
    return texts.slices(starts, ends), np.searchsorted(starts, texts.offsets)


def _join_by_position(
    chunks: pa.BinaryArray,
    offsets: np.ndarray,
    lookup_table: pa.Table,
    tokenizer: SentencePieceTokenizer,
) -> tuple[np.ndarray, np.ndarray]:
    lookup_indices = (
        pc.index_in(chunks, lookup_table["term"]).fill_null(-1).to_numpy().copy()
    )
    is_missing = lookup_indices < 0
    rare_chunks = chunks.filter(is_missing).dictionary_encode()
    lookup_indices[is_missing] = lookup_table.num_rows + rare_chunks.indices.to_numpy()
    rare_ids = tokenizer.segment(rare_chunks.dictionary)
    id_lists = pa.concat_arrays(
        [*lookup_table["ids"].cast(rare_ids.type).chunks, rare_ids]
    )
    ids, id_offsets = from_list_array(id_lists.take(lookup_indices))
    return ids, id_offsets[offsets]
