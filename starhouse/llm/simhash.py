"""Near-duplicate detection using SimHash fingerprints and Golay-code blocking keys.

Only distinct fingerprints are matched, so exact duplicates add no matching cost. Fingerprints that share a key are
verified in sub-buckets of bounded size (cells), and each cell emits one edge per member rather than one per pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    concat,
    pmod,
    size,
    sort_array,
    struct,
    xxhash64,
)

from starhouse.llm.arrays import (
    from_list_array,
    lengths_to_offsets,
    row_indices,
    concat_ranges,
    iter_row_blocks,
)
from starhouse.llm.bloom import BlockedBloomFilter
from starhouse.llm.components import (
    EDGE_SCHEMA,
    UnionFind,
    connected_components,
    relabel,
    update_components,
)
from starhouse.llm.golay import generate_blocking_keys, build_key_layouts
from starhouse.llm.tables import DOCUMENT_KEY, document_key, stage
from starhouse.llm.texts import TextBlock, map_texts

SHINGLE_SEED = 42

_BYTE_TO_BITS = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.float64)
_FINGERPRINTS_PER_TASK = 10_000
_MAX_MEMBERS_IN_MEMORY = 1 << 16


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    cell_size: int = 1024,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return (doc_id, fingerprint, component_id) for every row.

    Documents are linked if their fingerprints are within Hamming distance ``max_distance``, and ``component_id`` is
    the smallest id in the connected component. The fingerprint is a signed 64-bit integer. A text shorter than a
    shingle counts as one shingle; a null or blank text has fingerprint 0 and is matched like any other. Duplicate
    rows are preserved. Rows with a null id are matched too, but ``component_id`` is null only if the component has
    no other id. Other columns are ignored. ``cell_size`` bounds the work per task and does not affect the result.
    """
    fingerprints = stage(
        _with_fingerprints(docs, text, [col(doc_id).alias("doc_id")], shingle_words)
    )
    labelled = stage(_with_component_labels(fingerprints, max_distance, cell_size))
    component_ids = labelled.groupBy("label").agg(F.min("doc_id").alias("component_id"))
    return labelled.join(stage(component_ids), "label").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    cell_size: int = 1024,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep one full row per ``find_near_duplicates`` group, choosing the smallest id (nulls last)."""
    key_cols = document_key(doc_id, text)
    labelled = _with_component_labels(
        stage(_with_fingerprints(docs, text, key_cols, shingle_words)),
        max_distance,
        cell_size,
    )
    canonical_keys = stage(
        labelled.groupBy("label")
        .agg(F.min(struct(*DOCUMENT_KEY)).alias("first"))
        .select("first.*")
    )
    distinct_docs = docs.select(*key_cols, struct("*").alias("row")).dropDuplicates(
        DOCUMENT_KEY
    )
    return distinct_docs.join(canonical_keys, DOCUMENT_KEY, "left_semi").select("row.*")


def compute_simhashes(texts: TextBlock, shingle_words: int) -> np.ndarray:
    """Compute each text's SimHash by strict bitwise majority vote over its lower-cased shingles' XXH64 hashes."""
    words = texts.words()
    keep_mask = texts.in_word()
    keep_mask[words.ends] = True
    data = texts.lowered().data
    data[words.ends] = ord(" ")
    normalized = data[keep_mask].tobytes()
    byte_offsets = lengths_to_offsets(words.ends - words.starts + 1)

    word_counts = np.diff(words.offsets)
    widths = np.minimum(word_counts, shingle_words)
    shingle_counts = np.where(word_counts > 0, word_counts - widths + 1, 0)
    first_words = concat_ranges(words.offsets[:-1], shingle_counts)
    doc_idx = row_indices(lengths_to_offsets(shingle_counts))
    shingles = zip(
        byte_offsets[first_words].tolist(),
        (byte_offsets[first_words + widths[doc_idx]] - 1).tolist(),
    )
    hashes = np.array(
        [
            xxhash.xxh64_intdigest(normalized[start:end], SHINGLE_SEED)
            for start, end in shingles
        ],
        "<u8",
    )

    votes = [
        np.bincount(doc_idx * 256 + column, minlength=len(texts) * 256).reshape(-1, 256)
        @ _BYTE_TO_BITS
        for column in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    return np.packbits(
        2 * np.hstack(votes) > shingle_counts[:, None], bitorder="little"
    ).view("<i8")


def cluster_fingerprints(
    fingerprints: DataFrame, max_distance: int, cell_size: int
) -> DataFrame:
    """Return (node, label) for each distinct ``fingerprint`` with a match, using one label per connected component.

    A skewed key with more than ``cell_size`` fingerprints is split into cells, which are first verified independently.
    In a large near-duplicate group this already connects almost all members, so only those outside the key's largest
    component are then compared with its other cells. No edge that could change a component is skipped.
    """
    members = _find_shared_keys(fingerprints, max_distance, cell_size)
    intra_cell = (
        _split_buckets(members)
        .select("members", size("members").alias("probes"))
        .distinct()
    )
    verify = partial(_verify_candidates, max_distance=max_distance)
    labels = connected_components(intra_cell.mapInArrow(verify, EDGE_SCHEMA))

    skewed = members.filter("cells > 1")
    if skewed.isEmpty():
        return labels
    labelled = stage(relabel(skewed.withColumn("label", col("fingerprint")), labels))
    component_sizes = labelled.groupBy("key", "label").count().groupBy("key")
    num_outlier_cells = ceil((F.sum("count") - F.max("count")) / cell_size)
    largest = stage(
        component_sizes.agg(
            F.max(struct("count", "label"))["label"].alias("main"),
            num_outlier_cells.alias("cells"),
        )
    )
    outliers = _split_buckets(
        labelled.drop("cells").join(largest, "key").filter("label != main")
    ).toDF("key", "strays")
    cross_cell = outliers.join(_split_buckets(skewed), "key").select(
        concat("strays", "members"), size("strays")
    )
    return update_components(
        labels,
        cross_cell.toDF(*intra_cell.columns)
        .hint("rebalance")
        .mapInArrow(verify, EDGE_SCHEMA),
    )


def _with_fingerprints(
    docs: DataFrame, text: str, keep: list, shingle_words: int
) -> DataFrame:
    return map_texts(
        docs,
        text,
        keep,
        lambda texts: [compute_simhashes(texts, shingle_words)],
        "fingerprint long",
    )


def _with_component_labels(
    fingerprints: DataFrame, max_distance: int, cell_size: int
) -> DataFrame:
    return relabel(
        fingerprints.withColumn("label", col("fingerprint")),
        cluster_fingerprints(fingerprints, max_distance, cell_size),
    )


def _find_shared_keys(
    fingerprints: DataFrame, max_distance: int, cell_size: int
) -> DataFrame:
    """Return (key, fingerprint, cells) for keys with multiple fingerprints, where ``cells`` is the key's cell count."""
    distinct = stage(fingerprints.select("fingerprint").distinct())
    # Repartition explicitly: Spark would size tasks by the input, but each fingerprint expands to about 100 keys.
    distinct = distinct.repartition(distinct.count() // _FINGERPRINTS_PER_TASK + 1)
    keys = distinct.mapInArrow(
        partial(_keys, layouts=build_key_layouts(max_distance)),
        "key long, fingerprint long",
    )
    shared_keys = stage(keys.groupBy("key").count().filter("count > 1"))
    members = (
        BlockedBloomFilter(shared_keys).possible_hits(keys).join(shared_keys, "key")
    )
    return stage(
        members.select(
            "key", "fingerprint", ceil(col("count") / cell_size).alias("cells")
        )
    )


def _keys(batches: Iterator[pa.RecordBatch], layouts: list) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        fingerprints = batch.column(0).to_numpy()
        row_idx, keys = generate_blocking_keys(fingerprints.view(np.uint64), layouts)
        yield pa.record_batch(
            {"key": keys.view(np.int64), "fingerprint": fingerprints[row_idx]}
        )


def _split_buckets(members: DataFrame) -> DataFrame:
    """Hash-partition each key's fingerprints into ``cells`` sub-buckets, returning a (key, members) row for each."""
    cell = pmod(xxhash64("key", "fingerprint"), col("cells")).alias("cell")
    return (
        members.groupBy("key", cell)
        .agg(sort_array(collect_list("fingerprint")).alias("members"))
        .drop("cell")
    )


def _verify_candidates(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Compare the first ``probes`` of each row's ``members`` with all later ones and yield edges connecting matches."""
    for batch in batches:
        for block in iter_row_blocks(
            batch["members"].value_lengths().to_numpy(), _MAX_MEMBERS_IN_MEMORY
        ):
            fingerprints, offsets = from_list_array(batch["members"][block])
            nodes, node_idx = np.unique(fingerprints, return_inverse=True)
            union_find = UnionFind(nodes)
            bits = fingerprints.view(np.uint64)
            probe_counts = batch["probes"][block].to_numpy()
            left = concat_ranges(offsets[:-1], probe_counts)
            ends = np.repeat(offsets[1:], probe_counts)
            for gap in range(1, np.diff(offsets).max()):
                in_bounds = left + gap < ends
                left, ends = left[in_bounds], ends[in_bounds]
                matches = left[
                    np.bitwise_count(bits[left] ^ bits[left + gap]) <= max_distance
                ]
                union_find.link(node_idx[matches], node_idx[matches + gap])
            edges = union_find.stars()
            yield edges.filter(pc.not_equal(*edges.columns))
