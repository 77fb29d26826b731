"""Exact co-occurrence counts for item pairs in baskets of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeferry.operators.itemsets import find_frequent_items
from storeferry.operators.joins import skew_join
from storeferry.operators.ranking import get_top_n_per_group
from storeferry.sources.files import Snapshot

_PAIR_COLUMNS = ["item_a", "item_b"]


def find_frequent_pairs(
    items: DataFrame, min_baskets: int, tile_size: int = 256
) -> DataFrame:
    """Return frequent pairs (``item_a`` < ``item_b``) with pair and per-item basket counts.

    ``items`` must contain distinct (``basket``, ``item``) rows and is scanned several times. Three
    lossless optimizations keep the work from growing quadratically with the largest basket:

    * Infrequent items are pruned first.
    * Among baskets with more than ``tile_size`` items, each item is excluded from its
      ``min_baskets - 1`` largest. A pair loses at most that many shared baskets, so every frequent
      pair is still generated at least once. The excluded baskets are then looked up per pair.
    * The remaining items of a large basket are split into tiles, which are paired in separate tasks.
    """
    frequent_items = find_frequent_items(items, min_baskets)
    basket_sizes = items.groupBy("basket").agg(F.count("*").alias("size"))
    large_baskets = Snapshot(
        basket_sizes.where(F.col("size") > tile_size), "long-baskets"
    )
    items = skew_join(items, frequent_items, "item", "left_semi")

    if not large_baskets.count:
        counts = _count_pairs(_generate_small_basket_pairs(items))
    else:
        small_basket_items = skew_join(items, large_baskets.rows, "basket", "left_anti")
        large_basket_items = Snapshot(
            skew_join(items, large_baskets.rows, "basket"), "long-items"
        ).rows
        excluded = get_top_n_per_group(
            large_basket_items, ["item"], [F.desc("size"), "basket"], min_baskets - 1
        )
        included = large_basket_items.join(excluded, ["basket", "item"], "left_anti")
        candidates = _generate_small_basket_pairs(small_basket_items).unionByName(
            _generate_tiled_pairs(included, tile_size)
        )
        counts = _add_excluded_item_counts(
            Snapshot(_count_pairs(candidates), "pairs").rows,
            excluded,
            large_basket_items,
            min_baskets,
        )

    pairs = counts.where(F.col("baskets") >= min_baskets)
    for side in ("a", "b"):
        pairs = skew_join(
            pairs,
            frequent_items.toDF(f"item_{side}", f"baskets_{side}"),
            f"item_{side}",
        )
    return pairs.select(*_PAIR_COLUMNS, "baskets", "baskets_a", "baskets_b")


def _count_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy(*_PAIR_COLUMNS).agg(F.count("*").alias("baskets"))


def _generate_small_basket_pairs(items: DataFrame) -> DataFrame:
    """Generate item pairs for baskets that are known to fit in one tile."""
    baskets = items.groupBy("basket").agg(
        F.sort_array(F.collect_list("item")).alias("items")
    )
    exploded = baskets.select("items", F.posexplode("items").alias("place", "item_a"))
    following_items = F.slice("items", F.col("place") + 2, F.size("items"))
    return exploded.select("item_a", F.explode(following_items).alias("item_b"))


def _generate_tiled_pairs(items: DataFrame, tile_size: int) -> DataFrame:
    """Generate item pairs for large baskets, using one group per basket and tile pair."""
    num_tiles = F.ceil(F.col("size") / tile_size)
    replicated = items.select(
        "basket",
        "item",
        F.pmod(F.xxhash64("item"), num_tiles).alias("home"),
        F.explode(F.sequence(F.lit(0), num_tiles - 1)).alias("guest"),
    )
    tile, other_tile = F.col("home"), F.col("guest")
    tile_pairs = replicated.groupBy(
        "basket",
        F.least(tile, other_tile).alias("low"),
        F.greatest(tile, other_tile).alias("high"),
    ).agg(
        F.collect_list(F.when(tile <= other_tile, F.col("item"))).alias("low_items"),
        F.collect_list(F.when(tile >= other_tile, F.col("item"))).alias("high_items"),
    )
    return (
        tile_pairs.withColumn("one", F.explode("low_items"))
        .withColumn("other", F.explode("high_items"))
        .where("low < high OR one < other")
        .selectExpr("least(one, other) AS item_a", "greatest(one, other) AS item_b")
    )


def _add_excluded_item_counts(
    pair_counts: DataFrame,
    excluded: DataFrame,
    large_basket_items: DataFrame,
    min_baskets: int,
) -> DataFrame:
    """Add to each pair's count the shared baskets from which either item was excluded."""
    excluded_baskets = excluded.groupBy("item").agg(
        F.collect_list("basket").alias("skipped")
    )
    candidates = pair_counts
    for side in ("a", "b"):
        side_exclusions = excluded_baskets.toDF(f"item_{side}", f"skipped_{side}")
        candidates = skew_join(candidates, side_exclusions, f"item_{side}")
        candidates = candidates.where(
            F.col("baskets") + F.size(f"skipped_{side}") >= min_baskets
        )

    shared = candidates.select(
        *_PAIR_COLUMNS,
        F.explode(F.array_union("skipped_a", "skipped_b")).alias("basket"),
    )
    for item_column in _PAIR_COLUMNS:
        basket_items = large_basket_items.select(
            "basket", F.col("item").alias(item_column)
        )
        shared = skew_join(shared, basket_items, ["basket", item_column], "left_semi")

    combined = pair_counts.unionByName(
        shared.select(*_PAIR_COLUMNS, F.lit(1).alias("baskets"))
    )
    return combined.groupBy(*_PAIR_COLUMNS).agg(F.sum("baskets").alias("baskets"))
