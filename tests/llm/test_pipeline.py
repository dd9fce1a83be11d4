from __future__ import annotations

from collections import Counter

import pytest

from corpus_pipeline import STAGES, run
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, with_conflicting_columns

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def labels_dir(spark, tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("corpus")
    labels = spark.range(100).selectExpr("id AS doc_id", "int(id < 30) AS toxic")
    labels.coalesce(1).write.parquet(f"{corpus_dir}/labels.parquet")
    return str(corpus_dir)


def apply_stages(spark, docs, labels_dir, output_dir) -> list[list]:
    input_dtypes, results = docs.dtypes, []
    for name, apply_stage in STAGES:
        assert docs.dtypes == input_dtypes
        apply_stage(spark, docs, labels_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
        results.append(docs.collect())
    return results


def test_each_stage_processes_previous_stage_output(spark, labels_dir, tmp_path):
    passage = generate_text(900, 60)
    long_text = generate_text(901, 100_000)
    # "blockhead" is the synthetic toxic term in this corpus.
    texts = [
        f"{generate_text(doc_id, 70)}{' blockhead' * (doc_id < 30)}"
        for doc_id in range(100)
    ]
    texts += [
        f"{generate_text(100, 70)} bl0ckh3ad",
        texts[50],
        long_text,
        f"{long_text} again",
    ]
    texts += [
        f"{generate_text(104, 300)}\n{passage}",
        f"{passage}\n{generate_text(105, 300)}",
        passage,
        *EDGE_CASE_TEXTS,
    ]
    rows = [
        (n, text, None, [None, "a", "b"][n % 3], text and len(text) or None)
        for n, text in enumerate(texts)
    ]
    rows += [rows[60], (None, generate_text(902, 40), "en", "a", 7)]
    docs = with_conflicting_columns(spark.createDataFrame(rows, SCHEMA))
    non_toxic, doc_deduped, substring_deduped, mixed, encoded = apply_stages(
        spark, docs, labels_dir, tmp_path
    )

    def count_ids(records: list) -> Counter:
        return Counter(row[0] for row in records)

    assert count_ids(rows) - count_ids(non_toxic) == Counter([*range(30), 100])
    assert count_ids(non_toxic) - count_ids(doc_deduped) == Counter(
        [60, 101, 103, 108, 109, 110, 112]
    )
    assert count_ids(doc_deduped) - count_ids(substring_deduped) == Counter([106])
    changed = set(substring_deduped) - set(doc_deduped)
    assert {row.doc_id: row.text for row in changed} == {
        105: generate_text(105, 300),
        116: "same ",
        117: "tick tock ",
    }
    assert all(row.n_chars == len(row.text) for row in changed)
    assert set(mixed) <= set(substring_deduped) and max(count_ids(mixed).values()) == 2
    assert count_ids(encoded) == count_ids(mixed) and all(
        len(row.ids) == row.n_tokens for row in encoded
    )


def test_all_stages_handle_empty_corpus(spark, labels_dir, tmp_path):
    assert not any(
        apply_stages(spark, spark.createDataFrame([], SCHEMA), labels_dir, tmp_path)
    )


def test_pipeline_tokenizes_sample_corpus(spark, small_dir):
    encoded = run(spark, small_dir).collect()
    assert len(encoded) > 150 and all(row.ids[-1] == 2 for row in encoded)
