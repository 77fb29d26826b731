"""Build SCD Type 2 version history from repeated row snapshots."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storeferry.functions.dates import hour_start
from storeferry.operators.joins import skew_join
from storeferry.sources.files import Snapshot


def version_history(
    df: DataFrame, keys: Sequence[str], time_column: str, skew_threshold: int = 50_000
) -> DataFrame:
    """Return one row per key and ``version_no``, valid from ``valid_from`` until ``valid_to``.

    Ordered by ``time_column``, a row starts a new version if any other column differs from the
    previous row. Keys must not be null, and rows with the same key and timestamp must be exact
    duplicates.

    Keys with at most ``skew_threshold`` rows are sorted in a single task. Hot keys above the
    threshold are processed in hourly buckets, which are then merged.
    """
    keys = list(keys)
    tracked = [column for column in df.columns if column not in (*keys, time_column)]
    states = df.select(
        *keys, F.col(time_column).alias("valid_from"), F.struct(*tracked).alias("state")
    )
    key_counts = df.groupBy(*keys).count()
    hot_keys = Snapshot(
        key_counts.where(F.col("count") > skew_threshold).select(*keys), "busy-keys"
    )
    if hot_keys.count:
        versions = _build_versions(
            skew_join(states, hot_keys.rows, keys, "left_anti"), keys
        ).unionByName(
            _build_versions_by_hour(
                skew_join(states, hot_keys.rows, keys, "left_semi").distinct(), keys
            )
        )
    else:
        versions = _build_versions(states, keys)
    return versions.select(*keys, "version_no", "valid_from", "valid_to", "state.*")


def _build_versions(states: DataFrame, keys: list[str]) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy("valid_from")
    has_changed = ~F.col("state").eqNullSafe(F.lag("state").over(window))
    changes = states.withColumn("changed", has_changed).where("changed").drop("changed")
    return changes.select(
        "*",
        F.row_number().over(window).alias("version_no"),
        F.lead("valid_from").over(window).alias("valid_to"),
    )


def _build_versions_by_hour(states: DataFrame, keys: list[str]) -> DataFrame:
    bucket_keys = [*keys, "hour"]
    hourly_versions = _build_versions(
        states.withColumn("hour", hour_start("valid_from")), bucket_keys
    )
    hourly_stats = hourly_versions.groupBy(*bucket_keys).agg(
        F.count("*").alias("pieces"),
        F.min_by("state", "version_no").alias("opening"),
        F.max_by("state", "version_no").alias("closing"),
        F.min("valid_from").alias("first_piece_from"),
        F.min("valid_to").alias("second_piece_from"),
    )

    # If an hour's first state matches the previous hour's last state, they are the same version.
    asc_window = Window.partitionBy(*keys).orderBy("hour")
    hourly_stats = hourly_stats.withColumn(
        "continues", F.col("opening").eqNullSafe(F.lag("closing").over(asc_window))
    )
    new_version_count = F.col("pieces") - F.col("continues").cast("int")
    first_change = F.expr("IF(continues, second_piece_from, first_piece_from)")
    desc_window = Window.partitionBy(*keys).orderBy(F.desc("hour"))
    later_hours_window = desc_window.rowsBetween(Window.unboundedPreceding, -1)
    hourly_stats = hourly_stats.select(
        *bucket_keys,
        "continues",
        (F.sum(new_version_count).over(asc_window) - F.col("pieces")).alias("shift"),
        F.min(first_change).over(later_hours_window).alias("next_change"),
    )
    return (
        hourly_versions.join(hourly_stats, bucket_keys)
        .where("version_no > 1 OR NOT continues")
        .select(
            *keys,
            "valid_from",
            "state",
            (F.col("version_no") + F.col("shift")).cast("int").alias("version_no"),
            F.coalesce("valid_to", "next_change").alias("valid_to"),
        )
    )
