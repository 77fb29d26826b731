"""Streaming ingestion metrics for detecting stores and tills with missing or late data."""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from storeferry.functions.amounts import total
from storeferry.functions.dates import day_of, hour_start, month_number
from storeferry.operators.sequences import with_island_ids
from storeferry.schemas import (
    DATE,
    LINE_VERSION_KEY,
    INT,
    LONG,
    RECEIPTS_SCHEMA,
    STORE_KEY,
    STRING,
    TILL_KEY,
    TIMESTAMP_NTZ,
    TOTAL,
    make_schema,
)
from storeferry.sources.files import Folder
from storeferry.sources.tables import VersionedTable
from storeferry.streaming.arrivals import LandingZone, DeduplicatedTable, merge_batch
from storeferry.views.receipts import is_late

# Partition for the few sessions that cross a month boundary.
_CROSS_MONTH_PARTITION = 0

HOURLY_INTAKE_SCHEMA = make_schema(
    site=STRING,
    egyseg=STRING,
    hour_start=TIMESTAMP_NTZ,
    row_count=LONG,
    late_rows=LONG,
    max_id=LONG,
    gross=TOTAL,
)
TILL_SESSIONS_SCHEMA = make_schema(
    site=STRING,
    egyseg=STRING,
    pt_gep=INT,
    first_seen=TIMESTAMP_NTZ,
    last_seen=TIMESTAMP_NTZ,
    row_count=LONG,
    oldest_datum=DATE,
)


def track_hourly_intake(landing: LandingZone, output: Folder) -> DataFrame:
    """Count total rows and rows that missed the lookback window, per store and arrival hour."""
    table = VersionedTable(
        output, HOURLY_INTAKE_SCHEMA, month_number(day_of("hour_start"))
    )

    def process_batch(batch_df: DataFrame, batch_no: int) -> None:
        metrics_df = batch_df.select(
            *STORE_KEY,
            hour_start("recorded_at").alias("hour_start"),
            F.lit(1).alias("row_count"),
            F.when(is_late(), 1).otherwise(0).alias("late_rows"),
            F.col("trx_id").alias("max_id"),
            F.col("bteny_ert").alias("gross"),
        )
        merge_batch(table, metrics_df, _aggregate_by_hour, batch_no)

    _process_deduplicated_deliveries(
        landing, output, ["egyseg", "datum", "bteny_ert"], process_batch
    )
    return table.read()


def track_till_sessions(
    landing: LandingZone, output: Folder, gap: timedelta = timedelta(minutes=60)
) -> DataFrame:
    """Sessionize each till's deliveries, ending a session after more than ``gap`` of inactivity.

    A late row can extend a stored session or merge two, so batch boundaries never split one.
    """
    start_month, end_month = (
        month_number(day_of(column)) for column in ("first_seen", "last_seen")
    )
    partition = F.when(start_month == end_month, start_month).otherwise(
        _CROSS_MONTH_PARTITION
    )
    table = VersionedTable(output, TILL_SESSIONS_SCHEMA, partition)

    def process_batch(batch_df: DataFrame, batch_no: int) -> None:
        if table.version() < batch_no:
            _merge_sessions(
                table, batch_df.dropna(subset=TILL_KEY), F.lit(gap), batch_no
            )

    _process_deduplicated_deliveries(
        landing, output, ["egyseg", "pt_gep", "datum"], process_batch
    )
    return table.read()


def _process_deduplicated_deliveries(
    landing: LandingZone,
    output: Folder,
    columns: list[str],
    process_batch: Callable[[DataFrame, int], None],
) -> None:
    """Deduplicate each batch against a table of seen deliveries, then call ``process_batch``."""
    schema = StructType(
        [RECEIPTS_SCHEMA[column] for column in (*LINE_VERSION_KEY, *columns)]
    )
    seen_table = DeduplicatedTable.of_deliveries(output / "seen", schema)

    def deduplicate_and_process(batch_df: DataFrame, batch_no: int) -> None:
        seen_table.append_unseen(batch_df, batch_no)
        process_batch(seen_table.appended_by(batch_no), batch_no)

    landing.drain(schema, output, deduplicate_and_process)


def _aggregate_by_hour(counted: DataFrame) -> DataFrame:
    return counted.groupBy(*STORE_KEY, "hour_start").agg(
        F.sum("row_count").alias("row_count"),
        F.sum("late_rows").alias("late_rows"),
        F.max("max_id").alias("max_id"),
        total("gross").alias("gross"),
    )


def _merge_sessions(
    table: VersionedTable, batch_df: DataFrame, gap: Column, batch_no: int
) -> None:
    date_range = F.sequence(
        *((F.col("recorded_at") + offset).cast("date") for offset in (-gap, gap))
    )
    days_df = batch_df.select(F.explode(date_range).alias("day"))
    if not (months := days_df.agg(F.collect_set(month_number("day"))).first()[0]):
        return
    affected_partitions = {_CROSS_MONTH_PARTITION, *months}
    events_df = batch_df.selectExpr(
        *TILL_KEY,
        "recorded_at AS first_seen",
        "recorded_at AS last_seen",
        "1 AS row_count",
        "datum AS oldest_datum",
    )

    # Rows in the same gap-sized time bucket share a session. Pre-aggregating them before the
    # shuffle leaves at most one row per bucket to sort, even for the busiest till.
    elapsed = F.col("first_seen") - F.lit("0001-01-01").cast(TIMESTAMP_NTZ)
    partial_sessions_df = _aggregate_sessions(
        events_df.withColumn("slot", F.call_function("div", elapsed, gap)), "slot"
    )
    partial_sessions_df = partial_sessions_df.unionByName(
        table.read(affected_partitions)
    )

    order_cols = ["first_seen", "last_seen"]
    window = Window.partitionBy(*TILL_KEY).orderBy(*order_cols)
    max_previous_end = F.max("last_seen").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    sessionized_df = with_island_ids(
        partial_sessions_df,
        TILL_KEY,
        order_cols,
        F.col("first_seen") <= max_previous_end + gap,
    )
    table.replace(
        _aggregate_sessions(sessionized_df, "run"), affected_partitions, batch_no
    )


def _aggregate_sessions(sessions_df: DataFrame, group_col: str) -> DataFrame:
    aggregated_df = sessions_df.groupBy(*TILL_KEY, group_col).agg(
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.sum("row_count").alias("row_count"),
        F.min("oldest_datum").alias("oldest_datum"),
    )
    return aggregated_df.drop(group_col)
