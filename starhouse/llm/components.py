"""Connected components by iterative graph contraction."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from starhouse.llm.arrays import combine_hashes, coalesce_batches, mix64
from starhouse.llm.tables import stage

EDGE_SCHEMA = "node long, label long"

# Number of edges a task contracts per batch.
_MAX_EDGES_IN_MEMORY = 1 << 20


class UnionFind:
    """Union-find over a task's local nodes. The root of each tree is its lowest-indexed node."""

    def __init__(self, nodes: np.ndarray):
        self.nodes = nodes
        self._roots = np.arange(len(nodes))

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        """Merge the trees for each pair of node indices in ``left`` and ``right``."""
        while (disjoint := self._roots[left] != self._roots[right]).any():
            left = self._roots[left[disjoint]]
            right = self._roots[right[disjoint]]
            np.minimum.at(self._roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                grandparents := self._roots[self._roots], self._roots
            ):
                self._roots = grandparents

    def stars(self) -> pa.RecordBatch:
        """Return one edge from each node to its root."""
        return pa.record_batch({"node": self.nodes, "label": self.nodes[self._roots]})


def connected_components(edges: DataFrame) -> DataFrame:
    """Return one row per node in ``edges`` (node, label), labeled with a representative node of its component.

    In each iteration, every task merges its local edges into trees. Trees that share a node are connected at their
    roots, and these edges form the next, smaller graph. Roots are chosen with a new hash seed each iteration, so even
    a long chain shrinks by a constant fraction. No task needs all edges of a node or of a component.
    """
    levels: list[DataFrame] = []
    while not levels or not edges.isEmpty():
        contracted = edges.hint("rebalance", "label").mapInArrow(
            partial(_contract_edges, seed=len(levels)), EDGE_SCHEMA
        )
        trees = stage(contracted.toDF("node", "root"))
        levels.append(stage(trees.groupBy("node").agg(F.min("root").alias("label"))))
        shared_nodes = trees.join(levels[-1], "node").filter("root != label")
        edges = stage(shared_nodes.selectExpr("root AS node", "label").distinct())
    labels = levels.pop()
    for level in reversed(levels):
        labels = relabel(level, labels)
    return stage(labels) if levels else labels


def update_components(labels: DataFrame, new_edges: DataFrame) -> DataFrame:
    """Incrementally update a :func:`connected_components` result. Only edges between components affect it."""
    half_relabeled = relabel(stage(new_edges), labels).selectExpr(
        "label AS node", "node AS label"
    )
    cross_component_edges = stage(
        relabel(half_relabeled, labels).filter("node != label").distinct()
    )
    if cross_component_edges.isEmpty():
        return labels
    merged = connected_components(cross_component_edges)
    return stage(relabel(labels, merged).union(merged).distinct())


def relabel(df: DataFrame, labels: DataFrame) -> DataFrame:
    """Remap the ``label`` column of ``df`` using ``labels`` (node, label), leaving unmatched values unchanged."""
    joined = df.join(
        labels.selectExpr("node AS label", "label AS _merged"), "label", "left"
    )
    return joined.withColumn("label", coalesce("_merged", "label")).select(df.columns)


def _contract_edges(
    batches: Iterator[pa.RecordBatch], seed: int
) -> Iterator[pa.RecordBatch]:
    for batch in coalesce_batches(batches, _MAX_EDGES_IN_MEMORY):
        endpoints = np.concatenate([column.to_numpy() for column in batch.columns])
        _, first_idx, inverse = np.unique(
            combine_hashes(mix64(endpoints), seed),
            return_index=True,
            return_inverse=True,
        )
        union_find = UnionFind(endpoints[first_idx])
        union_find.link(*np.split(inverse, 2))
        yield union_find.stars()
