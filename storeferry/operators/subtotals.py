"""Subtotals over two dimensions, labelled by their grain."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Indexed by Spark's grouping id, in which a set bit marks a rolled-up column.
_GRAINS = ["month_store", "month", "store", "total"]


def cube_by_month_and_store(
    df: DataFrame, month_col: str, store_col: str, *aggs: Column
) -> DataFrame:
    """Aggregate at all four grains; ``grain`` distinguishes a null store from a subtotal.

    A cube processes each row four times, so pre-aggregate ``df`` to one row per month and store.
    """
    grain = F.lit(_GRAINS)[F.grouping_id().cast("int")]
    cube_df = df.cube(month_col, store_col).agg(*aggs, grain.alias("grain"))
    return cube_df.select("grain", *cube_df.columns[:-1])
