from __future__ import annotations

import random
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import avg, expr

from starhouse.llm import queries
from starhouse.llm.quality import _LineFeatures, fit_quality_model, forward_backward
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    block,
    documents,
    generate_text,
    with_conflicting_columns,
)

LABEL_SCHEMA = "doc_id long, quality int"


def sentence(seed: int) -> str:
    return f"{generate_text(seed, 5 + seed % 20).capitalize()}."


def junk(seed: int) -> str:
    return [
        " | ".join(generate_text(seed, 12).split()),
        f"{generate_text(seed, 1)} " * 15,
        f"{generate_text(seed, 9).upper()}!!!",
    ][seed % 3]


@pytest.mark.parametrize("attraction", [-1.0, 0.0, 2.5])
def test_marginals_match_brute_force_enumeration(attraction):
    logits = np.random.default_rng(0).normal(0, 2, 13)
    offsets = np.array([0, 0, 1, 8, 8, 13])
    p_good, p_agree = forward_backward(logits, attraction, offsets)
    for start, end in [(0, 1), (1, 8), (8, 13)]:
        label_sequences = np.array(list(product([0, 1], repeat=end - start)))
        agreements = np.diff(label_sequences, prepend=-1) == 0
        weights = np.exp(
            label_sequences @ logits[start:end] + attraction * agreements.sum(axis=1)
        )
        assert p_good[start:end] == pytest.approx(
            weights @ label_sequences / weights.sum()
        )
        assert p_agree[start:end] == pytest.approx(weights @ agreements / weights.sum())


def test_gradients_match_finite_differences():
    lines, _ = _LineFeatures.of(
        block(
            [
                f"{sentence(1)}\n{junk(1)}\n\n{sentence(2)}",
                None,
                junk(2),
                f"{junk(3)}\nEnd.",
            ]
        )
    )
    parameters = np.random.default_rng(0).normal(
        0, 0.5, 3 * lines.features.shape[1] + 1
    )
    steps = 1e-5 * np.eye(len(parameters))
    expected = [
        (lines.quality(parameters + step) - lines.quality(parameters - step)) / 2e-5
        for step in steps
    ]
    assert lines.slopes(parameters) == pytest.approx(np.transpose(expected), abs=1e-5)


def test_learns_line_quality_from_document_labels(spark):
    rng, rows, labels = random.Random(0), [], []
    for doc_id in range(300):
        junk_rate = rng.choice([0, 0, 0.15, 0.85, 1])
        seeds = rng.sample(range(10_000), 8)
        rows.append(
            (
                doc_id,
                "\n".join(
                    (junk if rng.random() < junk_rate else sentence)(seed)
                    for seed in seeds
                ),
            )
        )
        labels.append((doc_id, int(junk_rate < 0.5)))
    rows += [(None, sentence(0)), rows[0], (300, None), (301, "a\n" * 600)]
    labels += [(None, 1), (5, None), labels[0], (300, 1), (301, 0), (999, 0)]
    model = fit_quality_model(
        with_conflicting_columns(documents(spark, rows)),
        spark.createDataFrame(labels, LABEL_SCHEMA),
    )

    mixed_text = "\n".join(
        [sentence(1), sentence(2), "", sentence(3), junk(3), junk(4), junk(5)]
    )
    long_text = "\n".join(map(sentence, range(12_000)))
    scored = model.score(
        with_conflicting_columns(
            documents(
                spark, [mixed_text, mixed_text, long_text, junk(7), *EDGE_CASE_TEXTS]
            )
        )
    ).collect()
    assert [(line, p_good > 0.5) for line, p_good in scored[0].lines] == [
        (n, n < 4) for n in (0, 1, 3, 4, 5, 6)
    ]
    lengths = [len(line.strip()) for line in mixed_text.split("\n") if line]
    assert scored[0].score == pytest.approx(
        np.average([p_good for _, p_good in scored[0].lines], weights=lengths)
    )
    assert (
        scored[1].score == pytest.approx(scored[0].score)
        and scored[2].score > 0.9
        and scored[3].score < 0.1
    )
    assert [row.score for row in scored[4:8]] == [0, 0, 0, 0] and all(
        0 <= row.score <= 1 for row in scored
    )


def test_empty_training_set_gives_neutral_score(spark):
    model = fit_quality_model(
        documents(spark, []), spark.createDataFrame([], LABEL_SCHEMA)
    )
    assert model.score(documents(spark, ["Some text."])).first().score == 0.5
    assert model.score(documents(spark, [])).isEmpty()


def test_query_is_accurate_on_held_out_documents(spark, medium_dir):
    scores = queries.quality_scores(spark, medium_dir)
    held_out = scores.filter("held_out").join(
        queries.read_table(spark, medium_dir, "labels"), "doc_id"
    )
    recalls = (
        held_out.groupBy("quality").agg(avg(expr("int(predicted = quality)"))).collect()
    )
    assert len(recalls) == 2 and all(recall >= 0.9 for _, recall in recalls)
    assert scores.count() == queries.read_table(spark, medium_dir, "documents").count()
