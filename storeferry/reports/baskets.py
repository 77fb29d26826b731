"""Market basket analysis: products that are frequently bought together."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeferry.operators.itemsets import find_frequent_itemsets
from storeferry.operators.pairs import find_frequent_pairs
from storeferry.sources.backoffice import SourceLike, open_source
from storeferry.sources.files import Snapshot
from storeferry.views.receipts import CURRENT_LINES_SQL, basket_items


def compute_product_pair_affinity(
    spark: SparkSession, source: SourceLike, min_receipts: int = 5
) -> DataFrame:
    """Compute confidence and lift for product pairs on at least ``min_receipts`` receipts."""
    items_df = Snapshot(basket_items(open_source(spark, source)), "basket-items").rows
    confidence = F.col("baskets") / F.col("baskets_a")
    return find_frequent_pairs(items_df, min_receipts).select(
        F.col("item_a").alias("arukod_a"),
        F.col("item_b").alias("arukod_b"),
        F.col("baskets").alias("pair_receipts"),
        F.col("baskets_a").alias("receipts_a"),
        F.col("baskets_b").alias("receipts_b"),
        confidence.alias("confidence"),
        (confidence * _count_baskets(items_df) / F.col("baskets_b")).alias("lift"),
    )


def find_frequent_product_sets(
    spark: SparkSession,
    source: SourceLike,
    min_receipts: int = 10,
    min_support: Fraction = Fraction(1, 1000),
) -> DataFrame:
    """Return frequent itemsets of any size that meet both ``min_receipts`` and ``min_support``.

    ``min_support`` is a fraction of all receipts.
    """
    with Snapshot(
        basket_items(open_source(spark, source)), "basket-items"
    ) as checkpoint:
        total_receipts = _count_baskets(checkpoint.rows)
        itemsets_df = find_frequent_itemsets(
            checkpoint.rows, max(min_receipts, math.ceil(total_receipts * min_support))
        )
    return itemsets_df.select(
        F.col("items").alias("products"),
        F.size("items").alias("set_size"),
        F.col("baskets").alias("receipt_count"),
        (F.col("baskets") / total_receipts).alias("support"),
    )


def _count_baskets(items_df: DataFrame) -> int:
    return items_df.select("basket").distinct().count()


# Equivalent DuckDB queries, used as reference implementations in the tests.

_BASKET_ITEMS_SQL = f"""
SELECT DISTINCT dense_rank() OVER (ORDER BY site, egyseg, pt_gep, datum, sorszam) AS receipt, arukod
FROM ({CURRENT_LINES_SQL})
WHERE menny > 0 AND arukod IS NOT NULL AND egyseg IS NOT NULL AND pt_gep IS NOT NULL
  AND datum IS NOT NULL AND sorszam IS NOT NULL
"""

PAIR_AFFINITY_SQL = f"""
WITH items AS (SELECT *, count(*) OVER (PARTITION BY arukod) AS receipts FROM ({_BASKET_ITEMS_SQL}))
SELECT a.arukod AS arukod_a, b.arukod AS arukod_b, count(*) AS pair_receipts,
       a.receipts AS receipts_a, b.receipts AS receipts_b, count(*) / a.receipts AS confidence,
       count(*) * (SELECT max(receipt) FROM items) / (a.receipts * b.receipts) AS lift
FROM items a JOIN items b ON a.receipt = b.receipt AND a.arukod < b.arukod
GROUP BY 1, 2, 4, 5 HAVING count(*) >= 5
"""

FREQUENT_ITEMSETS_SQL = f"""
WITH RECURSIVE items AS (SELECT *, max(receipt) OVER () AS receipts FROM ({_BASKET_ITEMS_SQL})),
grown(receipt, products, receipts) AS (
    SELECT receipt, [arukod], receipts FROM items
    QUALIFY count(*) OVER (PARTITION BY arukod) * 1000 >= greatest(10000, receipts)
    UNION ALL
    SELECT g.receipt, list_append(g.products, i.arukod), g.receipts
    FROM grown g JOIN items i ON i.receipt = g.receipt AND i.arukod > g.products[-1]
    QUALIFY count(*) OVER (PARTITION BY g.products, i.arukod) * 1000 >= greatest(10000, g.receipts))
SELECT products, len(products)::INT AS set_size, count(*) AS receipt_count,
       count(*) / max(receipts) AS support
FROM grown GROUP BY products
"""
