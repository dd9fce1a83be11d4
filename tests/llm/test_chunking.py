from __future__ import annotations

import numpy as np
import pytest

from starhouse.llm.arrays import mix64
from starhouse.llm.chunking import (
    Chunker,
    compute_containment,
    containment,
    compute_fingerprints,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    block,
    documents,
    generate_text,
    with_conflicting_columns,
)

GEAR = (mix64(np.arange(1, 257)) >> 48).tolist()


def reference_chunks(text: str | None, normal_bits: int = 5) -> list[bytes]:
    """Split text into chunks with a byte-by-byte rolling hash that resets at each chunk boundary."""
    chunks = []
    chunk = bytearray()
    rolling_hash = 0
    target_size = 1 << normal_bits
    for byte in (text or "").encode():
        chunk.append(byte)
        rolling_hash = (2 * rolling_hash + GEAR[byte]) % 2**16
        mask_bits = normal_bits + 1 if len(chunk) < target_size else normal_bits - 1
        if (
            len(chunk) >= 16
            and rolling_hash >> 16 - mask_bits == 0
            or len(chunk) == min(4 * target_size - 1, 255)
        ):
            chunks = [*chunks, bytes(chunk)]
            chunk = bytearray()
            rolling_hash = 0
    return [*chunks, bytes(chunk)] if chunk else chunks


def reference_containment(text: str | None, other: str | None) -> float:
    chunks = set(reference_chunks(text))
    other_chunks = set(reference_chunks(other))
    return (
        sum(map(len, chunks & other_chunks)) / sum(map(len, chunks))
        if chunks
        else float(not other_chunks)
    )


@pytest.mark.parametrize("normal_bits", [5, 6, 7])
def test_chunks_match_reference_implementation(normal_bits):
    texts = [*EDGE_CASE_TEXTS, *(generate_text(seed, 3 * seed) for seed in range(60))]
    starts, ends, offsets = Chunker(normal_bits).chunks(block(texts))
    chunks = block(texts).slices(starts, ends).to_pylist()
    assert [chunks[a:b] for a, b in zip(offsets, offsets[1:])] == [
        reference_chunks(text, normal_bits) for text in texts
    ]


def test_chunk_sizes_are_close_to_target_size():
    starts, ends, _ = Chunker(6).chunks(block([generate_text(0, 20_000)]))
    assert 56 < np.mean(ends - starts) < 96 and np.std(ends - starts) < 40


def test_insertion_changes_only_nearby_chunks(spark):
    text = generate_text(1, 150_000)
    texts = [text, text, f"x{text}", text[len(text) // 2 :], generate_text(2, 3000)]
    original, duplicate, shifted, half, unrelated = (
        row.fingerprint
        for row in compute_fingerprints(documents(spark, texts)).collect()
    )
    assert original == duplicate != shifted
    assert (
        containment(original, shifted) > 0.999 and containment(half, original) > 0.999
    )
    assert containment(original, half) == pytest.approx(0.5, abs=0.01)
    assert containment(unrelated, original) == 0
    assert (
        containment(None, ""),
        containment("", unrelated),
        containment(unrelated, None),
    ) == (1, 0, 0)


def test_containment_matches_reference_implementation(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 200),
        generate_text(1, 90) + generate_text(2, 90),
    ]
    rows = [(None, text, other, text) for text in texts for other in texts] * 2
    input_df = with_conflicting_columns(
        spark.createDataFrame(
            rows, "doc_id long, text string, other string, same string"
        )
    )
    result_df = compute_containment(
        input_df, ["other", "same"], keep=["doc_id", "row", "fingerprint"]
    )
    assert result_df.columns == ["doc_id", "row", "fingerprint", "other", "same"]
    for row, (_, text, other, _) in zip(result_df.collect(), rows, strict=True):
        assert row.other.containment == pytest.approx(
            reference_containment(text, other)
        )
        assert row.other.containment == containment(
            row.fingerprint, row.other.fingerprint
        )
        assert tuple(row.same) == (row.fingerprint, 1)


def test_empty_input_returns_empty_results(spark):
    empty_df = documents(spark, [])
    assert (
        compute_fingerprints(empty_df).isEmpty()
        and compute_containment(empty_df, ["text"]).isEmpty()
    )
