from __future__ import annotations

import math
import random
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import median

from starhouse.llm import context_mixing, events, queries, sql
from starhouse.llm.context_mixing import ContextMixer
from starhouse.llm.texts import TextBlock
from starhouse.llm.unigrams import compute_unigram_scores
from tests.comparison import run_sql
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    block,
    documents,
    generate_text,
    with_conflicting_columns,
    split_words,
)


@pytest.fixture(scope="module")
def model(spark) -> ContextMixer:
    return ContextMixer(
        documents(spark, [generate_text(seed, 400) for seed in range(50)]),
        table_bits=16,
    )


def test_short_text_probabilities_sum_to_approximately_one(spark):
    model = ContextMixer(
        documents(spark, ["", "a", "b", "é", "ab"] * 2000), table_bits=12
    )
    symbols = [bytes([byte]) for byte in range(255)]
    texts = [
        b"",
        *symbols,
        *(first + second for first in (b"a", b"b", b"\xc3") for second in symbols),
    ]
    data = np.frombuffer(b"".join(text + b"\n" for text in texts), np.uint8)
    probabilities = 2 ** -model.bits(
        TextBlock(data, np.cumsum([0, *(len(text) + 1 for text in texts)]))
    )
    assert 0.99 < probabilities.sum() < 1.001
    assert probabilities[texts.index(b"ab")] == pytest.approx(0.2, abs=0.06)


def test_unseen_text_needs_fewer_bits_than_shuffled_text(model):
    text = generate_text(99, 400)
    natural, shuffled = model.bits(
        block([text, "".join(random.Random(0).sample(text, len(text)))])
    ) / len(text)
    entropy = -sum(
        count / len(text) * math.log2(count / len(text))
        for count in Counter(text).values()
    )
    assert natural < 0.75 * entropy < entropy < shuffled


def test_mixer_adapts_to_out_of_distribution_text(model):
    text = "".join(random.Random(0).sample(generate_text(99, 2000), 8000))
    prefix_bits, truncated_bits, total_bits = model.bits(
        block([text[:128], text[:-2000], text])
    )
    assert (total_bits - truncated_bits) / 2000 < 0.85 * prefix_bits / 128


def test_score_depends_only_on_text(spark, model):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(5, 100),
        generate_text(5, 100),
        generate_text(6, 120_000),
    ]
    expected = [model.bits(block([text]))[0] for text in texts]
    docs = with_conflicting_columns(documents(spark, [(None, text) for text in texts]))
    scored = model.score(docs.coalesce(1)).collect()
    assert [row.bits for row in scored] == pytest.approx(expected, rel=1e-5)
    assert (
        all(0 < row.bits_per_byte < 100 for row in scored)
        and expected[0] == expected[1]
    )


def test_scores_are_independent_of_shard_size_and_partitioning(spark):
    train_docs = documents(spark, [generate_text(seed, 400) for seed in range(10)])
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            generate_text(seed, 400)
            for seed in range(4 * spark.sparkContext.defaultParallelism)
        ),
    ]
    docs = documents(spark, texts).repartitionByRange(len(texts), "doc_id")
    small_shard_scores = (
        ContextMixer(train_docs, table_bits=6).score(docs).orderBy("doc_id")
    )
    large_shard_bits = ContextMixer(train_docs.coalesce(1)).bits(block(texts))
    assert [row.bits for row in small_shard_scores.collect()] == pytest.approx(
        large_shard_bits, rel=1e-5
    )


def test_predictor_log_odds_match_reference_counts(spark, monkeypatch):
    # Synthetic noise covers many contexts and bytes of every code length.
    train_texts = [
        generate_text(1, 900),
        "".join(random.Random(0).choices([*map(chr, range(300))], k=3000)),
        "Quintessential",
    ]
    frequency = Counter("".join(f"{text}\n" for text in train_texts).encode())
    hex_codes = [
        *(f"{n:x}" for n in range(15)),
        *(f"f{n:x}" for n in range(15)),
        *(f"ff{n:02x}" for n in range(226)),
    ]
    code_by_byte = dict(
        zip(sorted(range(256), key=lambda byte: -frequency[byte]), hex_codes)
    )

    def iter_bit_events(text: str):
        data = bytes(6) + text.encode() + b"\xff"
        word = b""
        for pos in range(6, len(data)):
            bits = "".join(f"{int(digit, 16):04b}" for digit in code_by_byte[data[pos]])
            for predictor, context in enumerate(
                [*(data[pos - order : pos] for order in (2, 4, 6)), word[-8:]]
            ):
                yield from (
                    ((predictor, context, bits[:bit_pos]), bit)
                    for bit_pos, bit in enumerate(bits)
                )
            word = b"" if data[pos : pos + 1].isspace() else word + data[pos : pos + 1]

    counts = Counter(event for text in train_texts for event in iter_bit_events(text))
    expected = Counter()
    actual = Counter()
    text = f"{generate_text(2, 100)} {train_texts[1][:200]} Quintessence quintessential 漢字"
    for context, bit in iter_bit_events(text):
        log_odds = round(
            12 * math.log((counts[context, "0"] + 0.4) / (counts[context, "1"] + 0.4))
        )
        expected[context[0], log_odds, bit == "0"] += 1

    def record_step(state, lanes, inputs, signs):
        for predictor in range(4):
            actual.update(
                (predictor, *pair)
                for pair in zip(inputs[:, predictor][signs != 0], signs[signs != 0] > 0)
            )

    model = ContextMixer(documents(spark, train_texts))
    monkeypatch.setattr(context_mixing._MixerState, "step", record_step)
    model.bits(block([text]))
    assert actual == expected


def test_partial_counts_sum_to_exact_totals():
    blocks = np.random.default_rng(0).integers(0, 400_000, (5, 300_000), np.uint64) << 6
    rows = events.iter_rows(events.compute_partial_counts(blocks, 3))
    keys, counts = map(np.concatenate, zip(*map(events._decode_counts, rows)))
    order = np.argsort(keys)
    assert np.array_equal(
        (keys[order], counts[order]), np.unique(blocks, return_counts=True)
    )


def test_log_odds_lookup_and_table_use_bounded_memory_per_event():
    rng = np.random.default_rng(0)
    contexts, ranks = (
        rng.integers(0, limit, 600_000, np.uint64) for limit in (1 << 20, 32)
    )
    keys = events.distinct(contexts << 8 | ranks)
    counts = np.ones(len(keys), np.int64)
    tracemalloc.start()
    try:
        context_mixing._LogOddsTable(
            keys, {0: context_mixing._make_log_odds_lookup(keys, counts)(keys)}, 1
        )
        assert tracemalloc.get_traced_memory()[1] < 64 * len(keys)
    finally:
        tracemalloc.stop()


def test_predictors_share_one_lookup_per_byte(model, monkeypatch):
    texts = block([generate_text(seed, 400) for seed in range(20)])
    lookup_counts = Counter()
    original_find = events.EventIndex.find

    def spy_find(index, keys, *args):
        lookup_counts[index] += len(keys)
        return original_find(index, keys, *args)

    monkeypatch.setattr(events.EventIndex, "find", spy_find)
    model.bits(texts)
    assert len(texts.data) <= max(lookup_counts.values()) < 1.5 * len(texts.data)


def test_high_cardinality_texts_split_into_bundles_without_losing_keys(monkeypatch):
    # Synthetic noise, plus null bytes, which produce the smallest keys.
    noise = [
        *EDGE_CASE_TEXTS,
        "\x00" * 9,
        *(random.Random(seed).randbytes(40_000).hex() for seed in range(5)),
    ]
    batches = pa.table({"text": noise}).to_batches(1)
    ranks = np.arange(256, dtype=np.uint8)
    monkeypatch.setattr(context_mixing, "_BUNDLE_KEYS", 200_000)
    bundles = [*events.iter_rows(context_mixing._iter_bundles(iter(batches), ranks))]
    text_counts = Counter()
    for bundle in bundles:
        texts = [
            text
            for _, rows in context_mixing._read_blocks(bundle["blocks"])
            for text in rows["text"].to_pylist()
        ]
        expected = np.unique(context_mixing._keys(block(texts), ranks)[0])
        assert np.array_equal(
            context_mixing._read_keys(reversed(bundle["keys"])), expected
        )
        text_counts.update(texts)
    assert len(bundles) == 3 and text_counts == Counter(noise)


def test_multi_chunk_block_scores_match_per_text_scores(model):
    # Synthetic noise with more distinct windows and long words than fit in one chunk.
    texts = [
        "".join(random.Random(seed).choices("abdeiklmnoprstä\x00 ", k=50_000))
        for seed in range(3)
    ]
    assert model.bits(block(texts)) == pytest.approx(
        [model.bits(block([text]))[0] for text in texts], rel=1e-7
    )


def test_empty_training_set_gives_uniform_bit_probabilities(spark):
    empty_docs = documents(spark, [])
    model = ContextMixer(empty_docs, table_bits=12)
    assert model.bits(block(["", "abc"])) == pytest.approx([16, 64])
    assert (
        model.score(empty_docs).isEmpty()
        and compute_unigram_scores(empty_docs, empty_docs).isEmpty()
    )


@pytest.mark.parametrize(
    ("table_words", "trained"), [(0, 14), (5, 14), (1000, 14), (5, 0)]
)
def test_unigram_scores_match_reference_counts(spark, table_words, trained):
    rows = [
        *enumerate(
            [
                *EDGE_CASE_TEXTS,
                generate_text(1, 300),
                generate_text(2, 300),
                generate_text(3, 150_000),
                "Same tick unseen",
            ]
        )
    ]
    counts = Counter(
        token
        for _, text in rows[:trained]
        for token in [*split_words(text, lower=True), None]
    )
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    docs = with_conflicting_columns(documents(spark, [*rows, rows[-1]]))
    actual = (
        compute_unigram_scores(
            docs, documents(spark, rows[:trained]), table_words=table_words
        )
        .orderBy("_doc")
        .collect()
    )
    for row, (_, text) in zip(actual, rows, strict=True):
        token_counts = [
            counts[token] for token in [*split_words(text, lower=True), None]
        ]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (
            len(token_counts),
            np.count_nonzero(token_counts),
            counts.total(),
        )
        assert row.log10_probability == pytest.approx(
            sum(math.log10((count + 0.5) / smoothed_total) for count in token_counts)
        )


def test_query_matches_sql_baseline_and_compresses_held_out_texts(spark, medium_dir):
    scores = queries.language_model_scores(spark, medium_dir)
    expected = sorted(run_sql(sql.UNIGRAM_BASELINE, medium_dir))
    actual = sorted(scores.collect())
    assert [row[:5] for row in actual] == [row[:5] for row in expected]
    assert [row.base_score for row in actual] == pytest.approx(
        [row[5] for row in expected], rel=1e-10
    )
    assert all(row.score < 0 for row in actual)
    assert scores.filter("held_out").agg(median("bits_per_byte")).first()[0] < 2.5
