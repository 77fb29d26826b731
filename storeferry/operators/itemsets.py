"""Frequent itemset mining by pattern growth over projected baskets.

MLlib's FP-growth keeps its trees in memory and traverses them recursively, so a single basket
with a few thousand frequent items overflows the stack. This implementation stores projections
as DataFrame rows instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeferry.operators.joins import skew_join
from storeferry.sources.files import Snapshot

_PROJECTIONS_PER_CHUNK = 64


def find_frequent_items(items: DataFrame, min_baskets: int) -> DataFrame:
    """Return each ``item`` found in at least ``min_baskets`` baskets, with its ``baskets`` count.

    The result is checkpointed so that its size is known when planning downstream joins.
    """
    counts = items.groupBy("item").agg(F.count("*").alias("baskets"))
    return Snapshot(counts.where(F.col("baskets") >= min_baskets), "items").rows


def find_frequent_itemsets(items: DataFrame, min_baskets: int) -> DataFrame:
    """Return each sorted itemset found in at least ``min_baskets`` baskets, with its support count.

    The input must contain distinct (``basket``, ``item``) rows. Infrequent items are pruned before
    grouping, which limits basket length to the input row count divided by ``min_baskets``.
    """
    frequent_items = find_frequent_items(items, min_baskets)
    itemsets = frequent_items.select(F.array("item").alias("items"), "baskets")

    # Sort by ascending support so that common items come last and never prefix a large projection.
    sorted_items = F.sort_array(F.collect_list(F.struct("baskets", "item")))["item"]
    baskets = (
        skew_join(items, frequent_items, "item")
        .groupBy("basket")
        .agg(sorted_items.alias("rest"))
    )
    baskets = baskets.selectExpr("slice(rest, 1, 0) AS prefix", "rest", "1 AS baskets")
    projected = Snapshot(_project_baskets(baskets), "projected")
    while True:
        with projected as current:
            extensions = Snapshot(
                _find_frequent_extensions(current.rows, min_baskets), "sets"
            )
            if not extensions.count:
                return itemsets
            projected = Snapshot(
                _project_baskets(
                    _prune_infrequent_items(current.rows, extensions.rows)
                ),
                "projected",
            )
        itemsets = itemsets.union(
            extensions.rows.selectExpr("sort_array(prefix || array(item))", "baskets")
        )


def _project_baskets(baskets: DataFrame) -> DataFrame:
    """Extend the prefix with each item, keep the suffix after it, and merge identical projections.

    Large baskets produce many long projections, so all chunks after the first are repartitioned
    across tasks.
    """
    step = _PROJECTIONS_PER_CHUNK
    num_partitions = int(baskets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    suffixes = (
        baskets.where(F.size("rest") > step)
        .withColumn(
            "start", F.explode(F.sequence(F.lit(step + 1), F.size("rest"), F.lit(step)))
        )
        .selectExpr("prefix", "slice(rest, start, size(rest)) AS rest", "baskets")
        .repartition(num_partitions, "prefix", "rest")
    )
    leading_items = F.posexplode(F.slice("rest", 1, step)).alias("place", "item")
    projected = (
        baskets.union(suffixes)
        .select("*", leading_items)
        .selectExpr(
            "prefix || array(item) AS prefix",
            "slice(rest, place + 2, size(rest)) AS rest",
            "baskets",
        )
    )
    extendable = projected.where("size(rest) > 0")
    return extendable.groupBy("prefix", "rest").agg(F.sum("baskets").alias("baskets"))


def _find_frequent_extensions(projected: DataFrame, min_baskets: int) -> DataFrame:
    candidates = projected.withColumn("item", F.explode("rest")).groupBy(
        "prefix", "item"
    )
    return candidates.agg(F.sum("baskets").alias("baskets")).where(
        F.col("baskets") >= min_baskets
    )


def _prune_infrequent_items(projected: DataFrame, extensions: DataFrame) -> DataFrame:
    """Keep only the suffix items that are frequent extensions of their prefix."""
    frequent = extensions.groupBy("prefix").agg(
        F.collect_list("item").alias("frequent")
    )
    return skew_join(
        projected, frequent.where("size(frequent) > 1"), "prefix"
    ).selectExpr("prefix", "array_intersect(rest, frequent) AS rest", "baskets")
