"""Compare DataFrames by key, by full row, or by per-group checksum."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeferry.operators.joins import skew_join

_COPIES_PER_CHUNK = 1000


def missing_keys(df: DataFrame, target_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the distinct keys of ``df`` missing from ``target_df``, using null-safe equality."""
    combined = df.selectExpr(*keys, "false AS _held").union(
        target_df.selectExpr(*keys, "true")
    )
    return (
        combined.groupBy(*keys)
        .agg(F.max("_held").alias("_held"))
        .where("NOT _held")
        .drop("_held")
    )


def anti_join(df: DataFrame, target_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``df`` with no null-safe key match in ``target_df``, keeping duplicates."""
    target_keys = target_df.select(
        *(F.col(key).alias(f"_held_{key}") for key in keys)
    ).distinct()
    join_condition = [F.col(key).eqNullSafe(F.col(f"_held_{key}")) for key in keys]
    return skew_join(df, target_keys, join_condition, "left_anti")


def missing_copies(df: DataFrame, target_df: DataFrame) -> DataFrame:
    """Return the multiset difference of ``df`` and ``target_df``, using null-safe equality.

    Equivalent to ``exceptAll``, but avoids materializing all copies of a row in one task's memory.
    """
    columns = df.columns
    signed_rows = df.withColumn("_copies", F.lit(1)).unionByName(
        target_df.select(*columns, F.lit(-1).alias("_copies"))
    )
    net_counts = signed_rows.groupBy(*columns).agg(F.sum("_copies").alias("_copies"))
    return explode_copies(net_counts, "_copies").drop("_copies")


def explode_copies(df: DataFrame, count_column: str) -> DataFrame:
    """Replicate each row ``count_column`` times, replacing the count with a 1-based copy index.

    Large counts are split into chunks to distribute the work across tasks.
    """
    last = F.col(count_column)
    chunk_size = F.lit(_COPIES_PER_CHUNK)
    # Fix the partition count: chunk rows are tiny, so size-based coalescing would merge them all.
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    chunks = (
        df.where(last > chunk_size)
        .withColumn(count_column, F.explode(F.sequence(last, F.lit(1), -chunk_size)))
        .repartition(num_partitions, *df.columns)
        .union(df.where(last.between(1, chunk_size)))
    )
    first = F.greatest(last - chunk_size + 1, F.lit(1))
    return chunks.withColumn(count_column, F.explode(F.sequence(first, last)))


def hash_columns(columns: Iterable[str]) -> Column:
    """Return a 64-bit hash of ``columns``, adding null flags because Spark's hash skips nulls."""
    return F.expr(
        f"xxhash64({', '.join(f'`{name}`, isnull(`{name}`)' for name in columns)})"
    )


def differing_groups(
    df: DataFrame, target_df: DataFrame, group_key: Column
) -> DataFrame:
    """Return each ``group`` whose rows differ between the two DataFrames, with both row counts.

    Groups are compared by checksum: the sum of their 64-bit row hashes. The sum is aggregated
    map-side, so very little data is shuffled when there are few groups, such as days.
    """
    row_hash = hash_columns(df.columns).cast("decimal(19,0)").alias("digest")
    source_hashes, target_hashes = (
        side.select(group_key.alias("group"), row_hash, F.lit(sign).alias("sign"))
        for side, sign in ((df, 1), (target_df, -1))
    )
    comparison = (
        source_hashes.union(target_hashes)
        .groupBy("group")
        .agg(
            F.count_if(F.col("sign") > 0).alias("rows"),
            F.count_if(F.col("sign") < 0).alias("stored_rows"),
            F.sum(F.col("digest") * F.col("sign")).alias("imbalance"),
        )
    )
    return comparison.where("imbalance <> 0 OR rows <> stored_rows").drop("imbalance")
