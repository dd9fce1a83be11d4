"""Traversal of graphs in which every node has at most one parent, such as backorders and billing hierarchies.

Both operators use pointer jumping. Each pass composes four jumps from the previous pass, so a chain of a
million edges takes ten passes. Each pass is materialized as a table because a checkpoint would inherit
Spark's size estimate, which the self-joins multiply until computing it takes longer than the pass itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starhouse.operators.tables import union_by_name
from starhouse.session import materialize

_JUMPS_PER_PASS = 4


def find_roots(edges: DataFrame) -> DataFrame:
    """Resolve each node in ``edges`` (node, parent) to its root, the first ancestor with no outgoing edge.

    Returns (node, root, hops) for every child node that reaches a root. Nodes in a cycle, or leading into one,
    are omitted. ``edges`` is read several times. Each pass writes only the nodes that were still unresolved.
    """
    pending = edges.selectExpr(
        "node", "parent AS root", "1L AS hops", "false AS arrived"
    )
    resolved_dfs = [pending.filter("false")]
    previous_count = None
    pending_count = pending.count()
    # Node depths are contiguous, so once a pass resolves no nodes, only cycles remain.
    while pending_count and pending_count != previous_count:
        jump_table = union_by_name([pending, *resolved_dfs]).toDF(
            "root", "next_root", "next_hops", "next_arrived"
        )
        for _ in range(_JUMPS_PER_PASS - 1):
            pending = pending.join(jump_table, "root", "left").selectExpr(
                "node",
                "coalesce(next_root, root) AS root",
                "hops + coalesce(next_hops, 0) AS hops",
                "coalesce(next_arrived, true) AS arrived",
            )
        pass_result = materialize(pending)
        resolved_dfs.append(pass_result.filter("arrived"))
        pending = pass_result.filter("NOT arrived")
        previous_count = pending_count
        pending_count = pending.count()
    return union_by_name(resolved_dfs).drop("arrived")


def compute_subtree_totals(nodes: DataFrame) -> DataFrame:
    """Sum the amounts of each node and all its descendants.

    ``nodes`` is (node, parent, amount) with a null parent for a root, and the result is (node, amount). Before
    each pass, a total covers the levels within one jump below its node. Propagating it to the ancestors one, two
    and three jumps up extends that to four jumps. Sums are partially aggregated before the shuffle, so a parent
    may have any number of children.
    """
    nodes = materialize(nodes.select("node", "parent", "amount"))
    previous_count = None
    while pending_count := nodes.filter("parent IS NOT NULL").count():
        if pending_count == previous_count:
            raise ValueError("The links contain a loop")
        previous_count = pending_count
        pending = nodes.filter("parent IS NOT NULL")
        paths = pending.selectExpr("*", "array(node) AS passed")
        for _ in range(_JUMPS_PER_PASS - 1):
            paths = paths.join(
                pending.selectExpr("node AS parent", "parent AS onward"),
                "parent",
                "left",
            )
            paths = paths.selectExpr(
                "node",
                "onward AS parent",
                "amount",
                "array_append(passed, parent) AS passed",
            )
        contributions = paths.selectExpr(
            "*", "explode(array_compact(passed)) AS receiver"
        ).selectExpr(
            "receiver AS node", "IF(receiver = node, parent, NULL) AS parent", "amount"
        )
        by_node = union_by_name(
            [contributions, nodes.filter("parent IS NULL")]
        ).groupBy("node")
        nodes = materialize(
            by_node.agg(
                F.max("parent").alias("parent"), F.sum("amount").alias("amount")
            )
        )
    return nodes.drop("parent")
