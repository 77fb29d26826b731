"""DataFrame helpers for passing through arbitrarily named columns and for sampling rows."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def columns_except(df: DataFrame, names: Iterable[str] = ()) -> list[Column]:
    """Return all columns not in ``names`` (case-insensitive), quoted for special characters."""
    excluded = {name.lower() for name in names}
    return [column(name) for name in df.columns if name.lower() not in excluded]


def column(name: str) -> Column:
    return F.col(f"`{name.replace('`', '``')}`")


def pack_rows(df: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Pack all columns into a ``row`` struct to avoid name collisions, alongside ``extra_cols``."""
    return df.select(F.struct(*columns_except(df)).alias("row"), *extra_cols)


def unpack_rows(df: DataFrame, *extra_cols: str) -> DataFrame:
    """Flatten the ``pack_rows`` struct and append ``extra_cols``, replacing same-named columns."""
    names = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in extra_cols
    ]
    return df.select(*(F.col("row")[name].alias(name) for name in names), *extra_cols)


def with_new_text(df: DataFrame, text: Column) -> DataFrame:
    """Update the packed ``text``, and ``n_chars`` if present, wherever the new text is not null."""
    row = F.col("row").withField("text", F.coalesce(text, "row.text"))
    if "n_chars" in df.schema["row"].dataType.names:
        row = row.withField("n_chars", F.coalesce(F.length(text), "row.n_chars"))
    return df.withColumn("row", row)


def hash_sample(
    df: DataFrame, sample_size: int, total_rows: int, *key_cols: Column | str
) -> DataFrame:
    """Return up to ``sample_size`` rows with the smallest hashes of ``key_cols``.

    The approximate row count ``total_rows`` sets a hash threshold that filters rows before the
    sort, so the tasks together send only about twice the sample size.
    """
    hash_fraction = F.shiftrightunsigned(F.xxhash64(*key_cols), 11) / 2.0**53
    return (
        df.where(hash_fraction * total_rows < 2 * sample_size + 64)
        .orderBy(hash_fraction)
        .limit(sample_size)
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
