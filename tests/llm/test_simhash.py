from __future__ import annotations

import random
from itertools import combinations, product

import numpy as np
import pytest
import xxhash

from starhouse.llm import queries
from starhouse.llm.components import (
    EDGE_SCHEMA,
    connected_components,
    update_components,
)
from starhouse.llm.golay import (
    generate_blocking_keys,
    build_key_layouts,
    find_nearby_codewords,
)
from starhouse.llm.simhash import (
    drop_near_duplicates,
    cluster_fingerprints,
    find_near_duplicates,
)
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_table_rows,
    with_conflicting_columns,
    split_words,
)


def reference_simhash(text: str | None) -> int:
    words = split_words(text, lower=True)
    shingles = (
        [" ".join(words[start : start + 4]) for start in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * np.sum(hashes >> bit & 1) > len(hashes)
    )


def reference_groups(
    fingerprints: list[int], max_distance: int = 4
) -> set[frozenset[int]]:
    groups = {fp: frozenset([fp]) for fp in fingerprints}
    for left, right in combinations(groups, 2):
        if (left ^ right).bit_count() <= max_distance and right not in groups[left]:
            merged = groups[left] | groups[right]
            groups |= dict.fromkeys(merged, merged)
    return set(groups.values())


def reference_components(rows: list[tuple]) -> list[tuple]:
    fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in rows]
    group_by_fp = {
        fp: members
        for members in reference_groups([fp for _, fp in fingerprints])
        for fp in members
    }
    rows_with_id = [(doc_id, fp) for doc_id, fp in fingerprints if doc_id is not None]
    return [
        (
            doc_id,
            fp,
            min(
                (
                    other_id
                    for other_id, other_fp in rows_with_id
                    if other_fp in group_by_fp[fp]
                ),
                default=None,
            ),
        )
        for doc_id, fp in fingerprints
    ]


def labelled_groups(labels) -> set[frozenset[int]]:
    groups = {}
    for node, label in labels.collect():
        groups.setdefault(label, set()).add(node % 2**64)
    return set(map(frozenset, groups.values()))


def flip_bits(value: int, bits) -> int:
    return value ^ sum(1 << bit for bit in bits)


def test_each_word_has_one_or_six_nearby_codewords():
    rows, indices = find_nearby_codewords(
        np.random.default_rng(0).integers(1 << 23, size=20_000, dtype=np.int32)
    )
    assert set(np.bincount(rows)) == {1, 6}
    assert len(set(indices)) == 4096


@pytest.mark.parametrize("distance", range(9))
def test_fingerprints_within_hamming_distance_share_blocking_key(distance):
    rng = random.Random(distance)
    bit_ranges = [
        range(0, 11),
        range(11, 22),
        range(22, 33),
        range(33, 43),
        range(43, 54),
        range(54, 64),
    ]
    fingerprints = []
    for flip_counts in [
        counts
        for counts in product(range(distance + 1), repeat=6)
        if sum(counts) == distance
    ] * 5:
        fp = rng.getrandbits(64)
        fingerprints += [
            fp,
            flip_bits(
                fp,
                [
                    bit
                    for bit_range, n in zip(bit_ranges, flip_counts)
                    for bit in rng.sample(bit_range, n)
                ],
            ),
        ]
    keys = [set() for _ in fingerprints]
    for row, key in zip(
        *generate_blocking_keys(
            np.array(fingerprints, np.uint64), build_key_layouts(distance)
        )
    ):
        keys[row].add(key)
    assert all(left & right for left, right in zip(keys[::2], keys[1::2]))


def test_unrelated_fingerprints_rarely_share_blocking_key():
    _, keys = generate_blocking_keys(
        np.random.default_rng(0).integers(1 << 64, size=10_000, dtype=np.uint64),
        build_key_layouts(4),
    )
    assert len(keys) - len(np.unique(keys)) < 20


def test_rejects_unsupported_hamming_distance():
    with pytest.raises(ValueError, match="from 0 to 8"):
        build_key_layouts(9)


def test_splitting_hot_keys_preserves_clusters(spark):
    rng = random.Random(1)
    centre = rng.getrandbits(64)
    fingerprints = {
        flip_bits(centre, rng.sample(range(64), rng.randint(0, 6))) for _ in range(250)
    }
    chain = [rng.getrandbits(64)]
    for _ in range(30):
        chain.append(flip_bits(chain[-1], rng.sample(range(64), 4)))
    fingerprints = [*fingerprints, *chain]
    signed = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    labels = cluster_fingerprints(
        spark.createDataFrame(signed, "long").toDF("fingerprint"), 4, cell_size=3
    )
    assert labelled_groups(labels) == {
        group for group in reference_groups(fingerprints) if len(group) > 1
    }


def test_components_span_partitions(spark):
    edges = (
        [(node, node + 1) for node in range(300)]
        + [(node, 1000) for node in range(1001, 1200)]
        + [(5001, 5000)]
    )
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "2")
    actual = labelled_groups(
        connected_components(session.createDataFrame(edges, EDGE_SCHEMA))
    )
    assert actual == {
        frozenset(range(301)),
        frozenset(range(1000, 1200)),
        frozenset([5000, 5001]),
    }


def test_new_edges_merge_components_and_add_nodes(spark):
    labels = connected_components(
        spark.createDataFrame([(1, 2), (3, 4), (5, 6)], EDGE_SCHEMA)
    )
    merged = update_components(
        labels, spark.createDataFrame([(2, 4), (7, 3), (6, 5), (8, 9)], EDGE_SCHEMA)
    )
    assert (
        labelled_groups(merged)
        == set(map(frozenset, [(1, 2, 3, 4, 7), (5, 6), (8, 9)]))
        and merged.count() == 9
    )


def test_groups_and_deduplicates_edge_case_rows(spark):
    long_text = generate_text(1, 150_000)
    rows = [
        *enumerate(
            [*EDGE_CASE_TEXTS, long_text, f"{long_text} and more", generate_text(2, 80)]
        )
    ]
    rows += [
        rows[-1],
        (None, generate_text(2, 80).upper()),
        (None, generate_text(3, 80)),
        (4, generate_text(4, 80)),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    expected = reference_components(rows)
    actual = [
        (doc_id, fp % 2**64, canonical_id)
        for doc_id, fp, canonical_id in find_near_duplicates(docs).collect()
    ]
    assert sorted(actual, key=str) == sorted(expected, key=str)

    deduped = drop_near_duplicates(docs)
    assert deduped.columns == docs.columns
    canonical_rows = {
        row
        for row, (doc_id, _, canonical_id) in zip(rows, expected)
        if doc_id == canonical_id
    }
    assert_same_rows(deduped.select("doc_id", "text"), list(canonical_rows))


def test_empty_input_has_no_groups(spark):
    assert find_near_duplicates(documents(spark, [])).isEmpty()


def test_query_matches_brute_force(spark, medium_dir):
    expected = reference_components(
        read_table_rows(medium_dir, "documents", "doc_id", "text")
    )
    actual = queries.near_duplicate_groups(spark, medium_dir)
    assert_same_rows(
        actual,
        [(doc_id, f"{fp:016x}", canonical_id) for doc_id, fp, canonical_id in expected],
    )
