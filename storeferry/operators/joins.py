"""Join helpers for skewed keys and inputs of very different sizes."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from itertools import accumulate, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeferry.functions.ids import IdRange
from storeferry.operators.spreading import Histogram
from storeferry.sources.files import BROADCAST_ROWS

_PARTITION_COUNT_UPPER_BOUND = 10_000_000
_IDS_PER_BUCKET = 1 << 16
_NUM_BUCKETS = 1 << 14
_MAX_RANGES = 32


def skew_join(
    left: DataFrame,
    right: DataFrame,
    on: str | list[str] | Column | list[Column],
    how: str = "inner",
) -> DataFrame:
    """Build an equi-join that adaptive query execution (AQE) can broadcast or split on skew.

    Spark splits a skewed partition only if both sides come directly from a shuffle introduced
    for the join. A side that was just grouped by the join key, such as a deduplicated lookup,
    reuses that partitioning and silently disables skew handling. Coalescing to more partitions
    than exist moves no data, but hides the existing partitioning from the planner.
    """
    num_partitions = _PARTITION_COUNT_UPPER_BOUND
    return left.coalesce(num_partitions).join(right.coalesce(num_partitions), on, how)


@dataclass(frozen=True)
class BatchStats:
    """Statistics for a batch: its row count, its partitions, and a few ranges covering its ids.

    Used as literal predicates, these enable partition pruning and data skipping when scanning a
    large table. An old outlier row gets its own range, whereas a single lower bound would widen
    the whole scan. The id ``histogram`` is ``None`` if any id is null or the ids are too scattered.
    """

    count: int
    partitions: list
    ids: list[IdRange]
    histogram: Histogram | None = field(default=None, compare=False)

    @classmethod
    def of(cls, df: DataFrame, id_column: str, partition: Column) -> BatchStats:
        """Compute batch statistics. ``partition`` must be non-null and low-cardinality, e.g. days."""
        bucket = F.expr(f"pmod({id_column} DIV {_IDS_PER_BUCKET}, {_NUM_BUCKETS})")
        aggs = F.min(id_column), F.max(id_column), F.count("*").alias("rows")
        buckets = (
            df.groupBy(bucket.alias("slot"))
            .agg(*aggs, F.collect_set(partition))
            .collect()
        )
        count = sum(row.rows for row in buckets)
        if not (
            stats := sorted(
                (*row[1:], row.slot) for row in buckets if row.slot is not None
            )
        ):
            return cls(count, [], [IdRange(None, None)])
        min_ids, max_ids, counts, partitions, bucket_ids = zip(*stats)
        has_collisions = any(
            high - low >= _IDS_PER_BUCKET for low, high in zip(min_ids, max_ids)
        )
        is_histogram_valid = sum(counts) == count and not has_collisions
        histogram = (
            Histogram(bucket, dict(zip(bucket_ids, counts)))
            if is_histogram_valid
            else None
        )
        max_ids = list(accumulate(max_ids, max))
        widest_gaps = sorted(
            range(1, len(min_ids)), key=lambda i: max_ids[i - 1] - min_ids[i]
        )
        boundaries = [0, *sorted(widest_gaps[: _MAX_RANGES - 1]), len(min_ids)]
        id_ranges = [
            IdRange(min_ids[start], max_ids[end - 1])
            for start, end in pairwise(boundaries)
        ]
        return cls(count, sorted(set().union(*partitions)), id_ranges, histogram)

    @property
    def is_even(self) -> bool:
        """Whether the histogram guarantees that no id has too many rows for a single task."""
        return self.histogram is not None and self.histogram.is_even

    def matching(
        self,
        target_df: DataFrame,
        partition_column: str,
        batch_df: DataFrame,
        keys: Sequence[str],
    ) -> DataFrame:
        """Filter ``target_df`` to rows that may match the batch on ``keys`` (id column first)."""
        target_df = target_df.where(F.col(partition_column).isin(self.partitions))
        target_df = target_df.where(
            " OR ".join(ids.contains(keys[0]) for ids in self.ids)
        )
        if self.count > BROADCAST_ROWS:
            return target_df
        return target_df.join(
            F.broadcast(batch_df.select(*keys)), list(keys), "left_semi"
        )
