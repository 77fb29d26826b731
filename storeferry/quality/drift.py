"""Detect drift between a target and its source, or between two warehouses."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storeferry.operators.differences import differing_groups
from storeferry.plans import feeds
from storeferry.plans.cursors import Run
from storeferry.plans.feeds import Feed
from storeferry.plans.replays import as_legacy, replay
from storeferry.schemas import DATE, LONG
from storeferry.session import JobPool
from storeferry.sources.backoffice import Source, SourceLike, open_source
from storeferry.sources.warehouse import ParquetWarehouse, Warehouse


def detect_target_drift(
    source: Source,
    warehouse: Warehouse,
    run: Run,
    feeds_to_check: Sequence[Feed] = feeds.ALL_FEEDS,
    ids_per_range: int = 1000,
) -> DataFrame:
    """Compare each target with all rows its feed could have loaded as of the run date.

    This detects updates, deletes and late-arriving rows, which cursors miss. Dated targets are
    compared by ``datum``. Master data is compared in ranges from ``first_id`` to ``last_id`` of
    the target's first column.
    """
    diff_dfs = []
    for feed in feeds_to_check:
        expected_df = feed.due(run.view(source), run)
        dfs = expected_df, warehouse.table(feed.target).read().select(
            expected_df.columns
        )
        dfs = [df.distinct() for df in dfs] if feed.is_set else dfs
        date_col = _date_column_or_null(expected_df)
        first_id = F.lit(None).cast(LONG)
        if "datum" not in expected_df.columns:
            first_id = F.col(expected_df.columns[0]) - F.pmod(
                expected_df.columns[0], F.lit(ids_per_range)
            )
        group_key = F.struct(date_col.alias("datum"), first_id.alias("first_id"))
        diff_dfs.append(
            differing_groups(*dfs, group_key).withColumn("feed", F.lit(feed.name))
        )
    # Ignore future dates: a run with explicit dates may load them, but no rows are expected yet.
    drift_df = reduce(DataFrame.union, diff_dfs).where(
        f"(group.datum > '{run.day}') IS NOT TRUE"
    )
    return drift_df.selectExpr(
        "feed",
        "group.*",
        f"try_add(group.first_id, {ids_per_range - 1}) AS last_id",
        "rows AS source_rows",
        "stored_rows AS target_rows",
    )


def detect_drift_after_runs(
    spark: SparkSession, source: SourceLike, runs: Sequence[Run]
) -> DataFrame:
    """Replay ``runs`` into a fresh warehouse and return the result of ``detect_target_drift``."""
    source = open_source(spark, source)
    warehouse = ParquetWarehouse.at(spark)
    replay(source, warehouse, runs, feeds.ALL_FEEDS)
    return detect_target_drift(source, warehouse, runs[-1])


def legacy_differences(
    spark: SparkSession, source: SourceLike, runs: Sequence[Run]
) -> DataFrame:
    """Return the feeds and dates that differ when ``runs`` use current instead of legacy rules.

    Review these differences with the warehouse's users before a migration.
    """
    source = open_source(spark, source)
    current = ParquetWarehouse.at(spark)
    legacy = ParquetWarehouse.at(spark)
    with JobPool(spark) as pool:
        legacy_future = pool.submit(
            replay, source, legacy, as_legacy(runs), feeds.ALL_FEEDS
        )
        replay(source, current, runs, feeds.ALL_FEEDS)
        legacy_future.result()
    diff_dfs = []
    for feed in feeds.ALL_FEEDS:
        # Drop the surrogate key, which depends on load order rather than row content.
        dfs = [
            warehouse.table(feed.target).read().drop("new_id")
            for warehouse in (current, legacy)
        ]
        diff_dfs.append(
            differing_groups(*dfs, _date_column_or_null(dfs[0])).select(
                F.lit(feed.name), "*"
            )
        )
    return reduce(DataFrame.union, diff_dfs).toDF(
        "feed", "datum", "current_rows", "legacy_rows"
    )


def _date_column_or_null(df: DataFrame) -> Column:
    return F.col("datum") if "datum" in df.columns else F.lit(None).cast(DATE)
