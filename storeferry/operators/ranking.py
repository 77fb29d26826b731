"""Top-N rows per group and global running totals."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from storeferry.sources.files import Snapshot


def get_top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a 1-based rank in ``rank_no``.

    Spark applies a limit on ``row_number`` both before and after the shuffle, so each task
    shuffles at most ``n`` rows per group, regardless of group size.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank_no", rank).where(F.col("rank_no") <= n)


def get_latest_rows(df: DataFrame, keys: Sequence[str], order_column: str) -> DataFrame:
    """Return one row per group: the one with the largest ``order_column`` value."""
    return get_top_n_per_group(df, keys, [F.desc(order_column)], 1).drop("rank_no")


def get_earliest_rows(
    df: DataFrame, keys: Sequence[str], order_column: str
) -> DataFrame:
    return get_top_n_per_group(df, keys, [order_column], 1).drop("rank_no")


def with_running_totals(
    df: DataFrame, order_by: Sequence[Column | str], **amounts: Column
) -> DataFrame:
    """Add each amount's running total as ``<name>`` and its grand total as ``final_<name>``.

    An unpartitioned window would sort the whole table in one task. Instead, the data is
    range-partitioned, and each partition is summed separately and offset by the total of the
    preceding ones. The partitions are checkpointed because Spark resamples the range boundaries
    on every evaluation.
    """
    partitioned = df.repartitionByRange(*order_by).withColumn(
        "_range", F.spark_partition_id()
    )
    partitioned = Snapshot(partitioned, "ranges").rows

    # Safe to collect: one row per shuffle partition, regardless of table size.
    sum_exprs = [
        F.zeroifnull(F.sum(amount)).alias(name) for name, amount in amounts.items()
    ]
    partition_totals = partitioned.groupBy("_range").agg(*sum_exprs)
    totals_by_id = {row["_range"]: row for row in partition_totals.collect()}
    partition_ids = range(max(totals_by_id, default=0) + 1)

    window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_totals, grand_totals = {}, {}
    for name, amount in amounts.items():
        data_type = partition_totals.schema[name].dataType
        subtotals = (
            totals_by_id[i][name] if i in totals_by_id else 0 for i in partition_ids
        )
        *offsets, grand_total = accumulate(subtotals, initial=0)
        offset_array = F.split(F.lit(",".join(map(str, offsets))), ",").cast(
            ArrayType(data_type)
        )
        running_totals[name] = offset_array[F.col("_range")] + F.zeroifnull(
            F.sum(amount).over(window)
        )
        grand_totals[f"final_{name}"] = F.lit(grand_total)
    return partitioned.withColumns(running_totals | grand_totals).drop("_range")


def with_row_numbers(
    df: DataFrame, name: str, order_by: Sequence[Column | str], after: int = 0
) -> DataFrame:
    """Prepend consecutive row numbers, starting at ``after + 1``, to a DataFrame of any size."""
    numbered = with_running_totals(df, order_by, position=F.lit(1))
    return numbered.select((F.col("position") + after).alias(name), *df.columns)
