"""Gaps-and-islands operators for numeric sequences and runs of consecutive rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_NUMBERS_PER_BLOCK = 4096


def with_island_ids(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], is_same_island: Column
) -> DataFrame:
    """Add a per-group island id, ``run``, that increments wherever ``is_same_island`` is not true.

    Each group is sorted in a single task, so pre-aggregate it to a bounded size, such as one
    row per day.
    """
    window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    flagged = df.withColumn("run", F.when(is_same_island, 0).otherwise(1))
    return flagged.withColumn("run", F.sum("run").over(window))


def find_sequence_gaps(
    df: DataFrame, keys: Sequence[str], sequence_column: str
) -> DataFrame:
    """Return each group's sequence gaps as ranges from ``first_missing`` to ``last_missing``.

    Values are bucketed into blocks of bounded size, and gaps within a block are detected locally.
    Only each block's minimum and maximum are compared across the whole group.
    """
    blocks = (
        df.where(F.col(sequence_column).isNotNull())
        .groupBy(
            *keys, F.expr(f"{sequence_column} DIV {_NUMBERS_PER_BLOCK}").alias("block")
        )
        .agg(F.sort_array(F.collect_set(sequence_column)).alias("numbers"))
    )
    numbers = F.col("numbers")
    shifted = F.slice(numbers, 2, F.size(numbers))
    pairs = F.zip_with(
        numbers, shifted, lambda a, b: F.struct(a.alias("low"), b.alias("high"))
    )
    within_blocks = blocks.select(*keys, F.inline(pairs))
    between_blocks = blocks.select(
        *keys,
        F.lag(F.array_max(numbers))
        .over(Window.partitionBy(*keys).orderBy("block"))
        .alias("low"),
        F.array_min(numbers).alias("high"),
    )
    return (
        within_blocks.unionByName(between_blocks)
        .where("try_add(low, 1) < high")
        .selectExpr(*keys, "low + 1 AS first_missing", "high - 1 AS last_missing")
    )
