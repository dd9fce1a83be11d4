from __future__ import annotations

import random
from collections import Counter
from itertools import cycle

import pytest

from starhouse.llm import mixing, queries
from starhouse.llm.mixing import DataMixture, named_weights
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    read_table_rows,
    with_conflicting_columns,
    split_words,
)

SCHEMA = "doc_id long, text string, source string"


def reference_targets(rows: list[tuple]) -> dict[str | None, float]:
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(split_words(text))
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle([5, 2, 1])
        )
    )
    targets, budget = {}, 1.5 * sizes.total()
    while True:
        allocations = {
            source: budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        if not (
            capped_sources := [
                source
                for source in allocations
                if allocations[source] > 2 * sizes[source]
            ]
        ):
            return targets | allocations
        for source in capped_sources:
            targets[source] = 2 * sizes[source]
            budget -= targets[source]
            del weights[source]


def assert_meets_targets(report: list, rows: list[tuple]) -> None:
    doc_counts = Counter(
        (doc_id, source, len(split_words(text))) for doc_id, text, source in rows
    )
    assert Counter((row.doc_id, row.source, row.size) for row in report) == doc_counts
    for source, target in reference_targets(rows).items():
        source_rows = [row for row in report if row.source == source]
        assert all(
            row.target == pytest.approx(target)
            and row.taken in (0, row.size, 2 * row.size)
            for row in source_rows
        )
        assert {row.source_size for row in source_rows} == {
            sum(row.size for row in source_rows)
        }
        max_size = max(
            size * copies
            for (_, doc_source, size), copies in doc_counts.items()
            if doc_source == source
        )
        assert (
            abs(sum(row.taken for row in source_rows) - target) <= max_size / 2 + 1e-6
        )


@pytest.mark.parametrize("broadcast_sources", [0, 100])
def test_each_source_is_within_half_a_document_of_target(
    spark, monkeypatch, broadcast_sources
):
    monkeypatch.setattr(mixing, "_BROADCAST_SOURCES", broadcast_sources)
    rng = random.Random(0)
    sources = rng.choices(
        ["hot", "Z", "é", "", None, "tiny"], [600, 100, 150, 50, 99, 1], k=30_000
    )
    rows = [
        (doc_id, "w " * rng.randint(0, 6), source)
        for doc_id, source in enumerate(sources)
    ]
    rows += [(None, text, "odd") for text in [*EDGE_CASE_TEXTS, "w " * 50_000]] + [
        rows[0],
        (-1, None, "wordless"),
    ]
    docs = with_conflicting_columns(spark.createDataFrame(rows, SCHEMA))
    mixture = queries.build_training_mixture(docs)
    report = mixture.report().collect()
    assert_meets_targets(report, rows)

    sampled_docs = mixture.documents()
    copies = Counter()
    for row in report:
        copies[row.doc_id] += row.copies
    assert sampled_docs.columns == docs.columns
    assert (
        Counter(row.doc_id for row in sampled_docs.select("doc_id").collect())
        == +copies
    )


def test_smaller_mixture_is_subset_of_larger_regardless_of_partitioning(spark):
    docs = spark.createDataFrame(
        [(doc_id, "a b c", "xyz"[doc_id % 3]) for doc_id in range(600)], SCHEMA
    )
    weights = named_weights({"x": 3, "y": 1})
    small_ids, repartitioned_ids, large_ids = (
        {
            row.doc_id
            for row in DataMixture(docs.repartition(num_partitions), weights, budget)
            .documents()
            .collect()
        }
        for num_partitions, budget in [(2, 0.2), (7, 0.2), (3, 0.9)]
    )
    assert small_ids == repartitioned_ids < large_ids
    assert Counter(doc_id % 3 for doc_id in small_ids) == {0: 90, 1: 30}
    assert Counter(doc_id % 3 for doc_id in large_ids) == {0: 200, 1: 200}


def test_empty_input_returns_empty_mixture(spark):
    mixture = queries.build_training_mixture(spark.createDataFrame([], SCHEMA))
    assert mixture.report().isEmpty() and mixture.documents().isEmpty()


def test_query_meets_targets_without_sorting_documents(spark, medium_dir):
    report = queries.source_mix(spark, medium_dir)
    assert_meets_targets(
        report.collect(),
        read_table_rows(medium_dir, "documents", "doc_id", "text", "source"),
    )
    assert "Sort" not in report._jdf.queryExecution().executedPlan().toString()
