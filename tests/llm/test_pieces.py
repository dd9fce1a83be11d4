from __future__ import annotations

import os
import random
from hashlib import sha256

import pytest
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from starhouse.llm import queries
from starhouse.llm.pieces import SentencePieceTokenizer, decode, encode
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def library() -> SentencePieceProcessor:
    return SentencePieceProcessor(
        model_file=os.path.join(
            os.environ["TOKENIZER_DIR"], queries.TOKENIZER_MODEL_FILE
        )
    )


@pytest.mark.parametrize("table_chunks", [0, 30, 100_000])
def test_token_ids_and_decoded_texts_match_sentencepiece(spark, library, table_chunks):
    rng = random.Random(0)
    fragments = [
        " ",
        " ",
        " " * 19,
        "▁",
        "\n",
        "\r",
        ";",
        "the",
        "ing",
        "é",
        "🙂",
        "<s>",
        "</s>",
        "<0x41>",
        "�",
        "7",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=rng.randint(1, 12))) for _ in range(1500)),
    ]
    rows = [*enumerate(texts), (None, generate_text(0, 100_000)), (4, "one")]
    docs = with_conflicting_columns(documents(spark, rows))
    encoded = encode(
        docs, queries.load_tokenizer(), with_decoded=True, table_chunks=table_chunks
    )
    expected_ids = [[*library.encode(text or ""), library.eos_id()] for _, text in rows]
    assert [tuple(row) for row in encoded.collect()] == [
        (row[0], ids, library.decode(ids)) for row, ids in zip(rows, expected_ids)
    ]


def test_bos_and_eos_tokens_are_optional(spark, library):
    encoded = encode(
        documents(spark, [None, "", "a b"]),
        queries.load_tokenizer(),
        add_start=True,
        add_end=False,
    )
    assert [row.ids for row in encoded.collect()] == [
        [1],
        [1],
        [1, *library.encode("a b")],
    ]


def test_decoding_arbitrary_ids_matches_sentencepiece(spark, library):
    rng = random.Random(0)
    sequences = [
        [rng.randrange(rng.choice([3, 300, 32_000])) for _ in range(9)]
        for _ in range(200)
    ]
    ids_df = spark.createDataFrame(
        [(ids,) for ids in [*sequences, None, [], [None, 272]]], "ids array<int>"
    )
    actual = [
        text
        for (text,) in ids_df.select(decode("ids", queries.load_tokenizer())).collect()
    ]
    assert actual == [*library.decode(sequences), "", "", library.decode([272])]


def test_rejects_models_incompatible_with_chunked_encoding(tmp_path, library):
    original = library.serialized_model_proto()
    cross_word_model, normalizing_model = map(
        sentencepiece_model_pb2.ModelProto.FromString, [original] * 2
    )
    cross_word_model.pieces[-1].piece = "of▁the"
    normalizing_model.normalizer_spec.remove_extra_whitespaces = True
    for model, expected_error in [
        (cross_word_model, "across words"),
        (normalizing_model, "rewrites text"),
    ]:
        (path := tmp_path / "altered.model").write_bytes(model.SerializeToString())
        with pytest.raises(ValueError, match=expected_error):
            SentencePieceTokenizer(path)


def test_empty_input_returns_empty_output(spark):
    assert encode(documents(spark, []), queries.load_tokenizer()).isEmpty()


def test_query_matches_sentencepiece(spark, medium_dir, library):
    def hash_text(text: str) -> str:
        return sha256(text.encode()).hexdigest()

    expected = []
    for doc_id, text in read_table_rows(medium_dir, "documents", "doc_id", "text"):
        ids = library.encode(text, add_eos=True)
        expected.append(
            (
                doc_id,
                len(ids),
                hash_text(" ".join(map(str, ids))),
                hash_text(library.decode(ids)),
            )
        )
    assert_same_rows(queries.piece_round_trip(spark, medium_dir), expected)
