"""Exact item co-occurrence counts that avoid enumerating every pair in very large baskets."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    desc,
    expr,
    row_number,
    sort_array,
)

from starhouse.operators.joins import prepare_for_skew_join
from starhouse.session import materialize

# Baskets with more items than this are pruned where possible, and otherwise split into tiles of about this size.
TILE_ITEMS = 128


def find_frequent_pairs(
    basket_items: DataFrame, min_support: int, tile_size: int = TILE_ITEMS
) -> DataFrame:
    """Return (item_a, item_b, baskets) for item pairs that co-occur in at least ``min_support`` baskets.

    ``basket_items`` must have distinct, non-null (basket, item) rows and is read twice. Infrequent items are
    dropped first.

    Uses prefix filtering (Chaudhuri, Ganti and Kaushik, ICDE 2006). Each item's ``min_support - 1`` largest
    baskets are pruned. A frequent pair must still co-occur in a basket pruned for neither item, so candidates are
    generated from those baskets only, then verified against the pruned ones. A large basket therefore only
    generates pairs for items that occur in at least ``min_support`` large baskets. The result is complete and exact.
    """
    frequent_items = (
        basket_items.groupBy("item").count().filter(col("count") >= min_support)
    )
    basket_items = materialize(
        basket_items.join(prepare_for_skew_join(frequent_items), "item", "left_semi")
    )
    large_baskets = (
        basket_items.groupBy("basket")
        .agg(count("*").alias("size"))
        .filter(col("size") > tile_size)
    )
    large_baskets = materialize(large_baskets)
    small_basket_items = basket_items.join(large_baskets, "basket", "left_anti")
    pairs = (
        small_basket_items.groupBy("basket")
        .agg(sort_array(collect_list("item")).alias("items"))
        .selectExpr("items", "posexplode(items) AS (smaller, item_b)")
        .selectExpr("explode(slice(items, 1, smaller)) AS item_a", "item_b")
    )
    if large_baskets.isEmpty():
        return _count_pairs(pairs).filter(col("baskets") >= min_support)

    large_basket_items = materialize(basket_items.join(large_baskets, "basket"))
    size_window = Window.partitionBy("item").orderBy(desc("size"), desc("basket"))
    pruned = large_basket_items.withColumn(
        "rank", row_number().over(size_window)
    ).filter(col("rank") < min_support)
    retained = large_basket_items.join(pruned, ["basket", "item"], "left_anti")
    candidates = materialize(
        _count_pairs(
            pairs.union(_explode_item_pairs(_build_tile_pairs(retained, tile_size)))
        )
    )
    return (
        candidates.union(
            _get_pruned_cooccurrences(candidates, pruned, large_basket_items)
        )
        .groupBy("item_a", "item_b")
        .agg(F.sum("baskets").alias("baskets"))
        .filter(col("baskets") >= min_support)
    )


def _explode_item_pairs(tile_pairs: DataFrame) -> DataFrame:
    left_exploded = tile_pairs.selectExpr(
        "explode(left_items) AS item_a", "right_items"
    )
    return left_exploded.selectExpr("item_a", "explode(right_items) AS item_b").filter(
        "item_a < item_b"
    )


def _count_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("item_a", "item_b").agg(count("*").alias("baskets"))


def _build_tile_pairs(basket_items: DataFrame, tile_size: int) -> DataFrame:
    """Hash each basket's items into tiles and repartition the tile pairs across tasks."""
    tiles = (
        basket_items.withColumn("tiles", ceil(col("size") / tile_size))
        .groupBy("basket", "tiles", expr("pmod(xxhash64(item), tiles)").alias("tile"))
        .agg(collect_list("item").alias("items"))
    )
    left_tiles = tiles.selectExpr(
        "basket", "items AS left_items", "explode(sequence(0, tiles - 1)) AS tile"
    )
    tile_pairs = left_tiles.join(
        tiles.selectExpr("basket", "tile", "items AS right_items"), ["basket", "tile"]
    )
    return tile_pairs.repartition("basket", "tile", "left_items")


def _get_pruned_cooccurrences(
    candidates: DataFrame, pruned: DataFrame, large_basket_items: DataFrame
) -> DataFrame:
    """Return one row per candidate pair and basket that contains both items but was pruned for at least one."""
    pruned_by_item = prepare_for_skew_join(
        pruned.groupBy("item").agg(collect_list("basket").alias("aside"))
    )
    matches = (
        candidates.join(pruned_by_item.toDF("item_a", "aside_a"), "item_a", "left")
        .join(pruned_by_item.toDF("item_b", "aside_b"), "item_b", "left")
        .withColumn(
            "basket",
            expr(
                "explode(array_union(coalesce(aside_a, array()), coalesce(aside_b, array())))"
            ),
        )
    )
    for item_col in ("item_a", "item_b"):
        matches = matches.join(
            large_basket_items.withColumnRenamed("item", item_col),
            ["basket", item_col],
            "left_semi",
        )
    return matches.selectExpr("item_a", "item_b", "1L AS baskets")
