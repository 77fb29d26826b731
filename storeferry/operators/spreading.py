"""Repartitioning by row count, for operations that hold a whole partition in memory.

Adaptive query execution sizes partitions by compressed bytes, but highly compressible rows take
many times that space in memory.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

TASK_ROWS = 250_000
RANGE_NO = "_range_no"


@dataclass(frozen=True, eq=False)
class Histogram:
    """Row counts per ``bucket``, a bounded integer expression, listed in the rows' sort order."""

    bucket: Column
    counts: Mapping[int, int]

    @property
    def largest(self) -> int:
        return max(self.counts.values())

    @property
    def is_even(self) -> bool:
        return self.largest <= TASK_ROWS

    def ranges(self, limit: float) -> tuple[int, Column]:
        """Merge adjacent buckets into ranges of up to ``limit`` rows.

        Return the number of ranges and an expression for each row's range id.
        """
        range_ids = [0] * (max(self.counts) + 1)
        range_id = 0
        range_size = 0
        for bucket, count in self.counts.items():
            if range_size + count > limit:
                range_id, range_size = range_id + 1, 0
            range_ids[bucket], range_size = range_id, range_size + count
        range_by_bucket = F.split(F.lit(",".join(map(str, range_ids))), ",").cast(
            "array<int>"
        )
        return range_id + 1, range_by_bucket[self.bucket.cast("int")]


def get_num_partitions(spark: SparkSession, row_count: int) -> int:
    """Return the partition count for ``row_count`` rows, at least the default parallelism."""
    return max(math.ceil(row_count / TASK_ROWS), spark.sparkContext.defaultParallelism)


def repartition_by_range(
    df: DataFrame,
    row_count: int,
    sort_cols: Sequence[str],
    histogram: Histogram | None = None,
) -> DataFrame:
    """Range-partition at most ``row_count`` rows evenly by ``sort_cols``.

    Spark evaluates the input twice for this, first to sample the range bounds. Sampling is skipped
    if every bucket of ``histogram`` fits in a partition. The result then includes ``RANGE_NO``,
    which a downstream aggregation must have among its grouping keys to avoid another shuffle.
    """
    num_partitions = get_num_partitions(df.sparkSession, row_count)
    if histogram and histogram.largest <= row_count / num_partitions:
        num_ranges, range_id = histogram.ranges(row_count / num_partitions)
        return df.withColumn(RANGE_NO, range_id).repartitionById(num_ranges, RANGE_NO)
    return df.repartitionByRange(num_partitions, *sort_cols)
