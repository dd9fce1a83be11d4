from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import pytest

from starhouse.operators.baskets import find_frequent_pairs
from starhouse.operators.chains import find_roots, compute_subtree_totals
from tests.builders import make_dataframe
from tests.comparison import assert_same_rows

LINK_SCHEMA = "node bigint, parent bigint"
NODE_SCHEMA = f"{LINK_SCHEMA}, amount bigint"

# Child-to-parent map: a chain of depth 70, 100 extra children at its midpoint, and a random forest.
FOREST = {node: node - 1 for node in range(1, 71)} | {
    node: 35 for node in range(100, 200)
}
FOREST |= {node: random.Random(node).randrange(200, node) for node in range(205, 300)}


def ancestors(node: int) -> list[int]:
    return [FOREST[node], *ancestors(FOREST[node])] if node in FOREST else []


def test_find_roots_matches_naive_traversal_and_excludes_cycles(spark):
    cyclic_links = {900: 900, 901: 902, 902: 903, 903: 901, 904: 901, 905: 904}
    expected = [(node, ancestors(node)[-1], len(ancestors(node))) for node in FOREST]
    assert_same_rows(
        find_roots(make_dataframe(spark, LINK_SCHEMA, (FOREST | cyclic_links).items())),
        expected,
    )


def test_subtree_totals_match_naive_traversal(spark):
    amounts = {node: node % 7 - 2 for node in range(300)}
    expected = Counter(amounts)
    for node, amount in amounts.items():
        expected.update(dict.fromkeys(ancestors(node), amount))
    totals_df = compute_subtree_totals(
        make_dataframe(
            spark,
            NODE_SCHEMA,
            [(node, FOREST.get(node), amount) for node, amount in amounts.items()],
        )
    )
    assert_same_rows(totals_df, list(expected.items()))


def test_subtree_totals_raise_on_cycle(spark):
    with pytest.raises(ValueError, match="loop"):
        compute_subtree_totals(
            make_dataframe(spark, NODE_SCHEMA, [(1, 2, 5), (2, 1, 5)])
        )


def test_hierarchy_without_edges(spark):
    assert find_roots(make_dataframe(spark, LINK_SCHEMA, [])).count() == 0
    assert_same_rows(
        compute_subtree_totals(make_dataframe(spark, NODE_SCHEMA, [(1, None, 5)])),
        [(1, 5)],
    )


@pytest.mark.parametrize(
    ("min_baskets", "tile_items"), [(3, 128), (3, 4), (1, 4), (5, 1)]
)
def test_frequent_pairs_match_brute_force(spark, min_baskets, tile_items):
    rng = random.Random(3)
    baskets = [
        rng.sample(range(40), size)
        for size in [40, 40, 25, 25, 12, *rng.choices(range(1, 7), k=150)]
    ]
    pair_counts = Counter(
        pair for items in baskets for pair in combinations(sorted(items), 2)
    )
    rows = [(basket, item) for basket, items in enumerate(baskets) for item in items]
    basket_items_df = make_dataframe(spark, "basket bigint, item bigint", rows)
    expected = [
        (*pair, count) for pair, count in pair_counts.items() if count >= min_baskets
    ]
    assert_same_rows(
        find_frequent_pairs(basket_items_df, min_baskets, tile_items), expected
    )


def test_two_large_baskets_do_not_cause_pair_explosion(spark):
    large_baskets_df = spark.range(200_000).selectExpr(
        "explode(array(1L, 2L)) AS basket", "id AS item"
    )
    basket_items_df = large_baskets_df.union(
        make_dataframe(spark, "basket bigint, item bigint", [(3, 17), (3, 99_000)])
    )
    assert_same_rows(find_frequent_pairs(basket_items_df, 3), [(17, 99_000, 3)])
