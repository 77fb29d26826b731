"""Backfill rows missed by incremental loads and compact append-only tables."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeferry.functions.amounts import total
from storeferry.functions.dates import format_dotted, parse_dotted
from storeferry.operators.differences import (
    differing_groups,
    hash_columns,
    missing_copies,
    anti_join,
)
from storeferry.operators.spreading import repartition_by_range
from storeferry.plans.cursors import Run
from storeferry.plans.feeds import Feed, make_receipt_feed
from storeferry.plans.sync import RunReport, sync
from storeferry.schemas import conform_to_schema
from storeferry.sources.backoffice import Source
from storeferry.sources.files import Folder
from storeferry.sources.tables import AppendTable, TableSpec, Target
from storeferry.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def backfill(source: Source, warehouse: Warehouse, start: str, end: str) -> RunReport:
    """Append each site's missing receipt lines between two dotted dates, ignoring id cursors.

    Existing lines are left unchanged. Invalid dates raise before anything is written.
    """
    run = Run.dated(start, end)
    return sync(
        source, warehouse, run, [make_receipt_feed(site) for site in source.sites()]
    )


def validate_backfill_requests(requests: DataFrame, source: Source) -> DataFrame:
    """Validate each ``start_text`` to ``end_text`` date range and count the rows it would read.

    A request's ``status`` is ``ok``, ``bad_date`` or ``reversed``; only ``ok`` has a row count.
    """
    start, end = F.col("start"), F.col("end")
    status = (
        F.when(start <= end, "ok").when(start > end, "reversed").otherwise("bad_date")
    )
    windows = requests.select(
        "request_no",
        parse_dotted("start_text").alias("start"),
        parse_dotted("end_text").alias("end"),
    )
    # Use the year as a join key to turn the range join of windows and days into an equi-join.
    years = F.when(start <= end, F.sequence(F.year(start), F.year(end)))
    counts = (
        source.table("blokk_tet")
        .groupBy("datum")
        .count()
        .withColumn("year", F.year("datum"))
    )
    count_in_window = F.when(
        F.col("datum").between(start, end), F.col("count")
    ).otherwise(0)
    return (
        windows.withColumn("year", F.explode_outer(years))
        .join(counts, "year", "left")
        .groupBy("request_no", "start", "end")
        .agg(F.sum(F.when(start <= end, count_in_window)).alias("row_count"))
        .select(
            "request_no",
            format_dotted("start").alias("start_text"),
            format_dotted("end").alias("end_text"),
            status.alias("status"),
            "row_count",
        )
    )


def restore_missing_rows(target: Target, expected: DataFrame) -> DataFrame:
    """Append the ``expected`` rows that are missing from the target, including missing duplicates.

    Cursors are ignored, so this also repairs a partially committed load.
    If the table has a ``datum`` column, only days with mismatched fingerprints are compared row by
    row. Returns the repaired target, with ``restored`` set on the rows that this call appended.
    """
    run_no = target.last_run() + 1
    stored = target.read()
    expected = conform_to_schema(expected, target.spec.schema)
    if "datum" in stored.columns:
        days = [
            row.group
            for row in differing_groups(expected, stored, F.col("datum")).collect()
        ]
        is_mismatched_day = F.col("datum").isin(days) | (
            F.isnull("datum") & F.lit(None in days)
        )
        expected, stored = expected.where(is_mismatched_day), stored.where(
            is_mismatched_day
        )
    n_restored = target.append(missing_copies(expected, stored), run_no)
    log.info("restored %d rows of %s", n_restored, target.spec.name)
    return (
        target.read_with_runs()
        .withColumn("restored", F.col("run_no") == run_no)
        .drop("run_no")
    )


def resync(source: Source, warehouse: Warehouse, feed: Feed) -> DataFrame:
    """Run ``restore_missing_rows`` on an id feed's target against a full extract.

    A cursor on a parent table misses late-arriving child rows, such as a base unit added after
    the cursor has passed its product.
    """
    target = warehouse.table(feed.target)
    expected = feed.due(source, Run())
    return restore_missing_rows(
        target,
        (
            anti_join(expected, target.read(), expected.columns)
            if feed.is_set
            else expected
        ),
    )


def build_repair_report(repaired: DataFrame) -> DataFrame:
    """Summarize ``restore_missing_rows`` output: row counts and gross per site and sale date."""
    return repaired.groupBy("site", "datum").agg(
        F.count_if(~F.col("restored")).alias("rows_before"),
        F.count_if("restored").alias("rows_restored"),
        F.count("*").alias("rows_after"),
        total("bteny_ert").alias("gross"),
    )


def compact_receipts(receipts: DataFrame, destination: Folder) -> DataFrame:
    """Compact daily appends into a table partitioned by site and sale date, dropping duplicates.

    The input is not modified, and the new table is published atomically. All distinct versions of
    a line are kept, so cursors are unaffected. Returns before and after row counts per partition.
    """
    partition_cols = ("site", "datum")
    spec = TableSpec("compacted", receipts.schema, (), partition_cols)
    compacted = AppendTable(destination, spec, gather=False)
    if compacted.last_run():
        raise FileExistsError(f"{destination.path} already holds a table")
    # One shuffle co-locates duplicates and clusters rows by date. Deduplicating before it would
    # hold whole input splits in memory. The hash reduces skew from lines with many versions.
    hashed = receipts.withColumn("_digest", hash_columns(receipts.columns))
    compacted.append(
        repartition_by_range(
            hashed, receipts.count(), [*partition_cols, "trx_id", "_digest"]
        ).distinct()
    )

    # An empty string in a partition column is read back as null, and a site is never null.
    after = (
        compacted.read()
        .fillna({"site": ""})
        .select(*partition_cols, "trx_id", "bteny_ert")
    )
    before = receipts.select(*partition_cols, F.lit(True).alias("old"))
    return (
        after.unionByName(before, allowMissingColumns=True)
        .groupBy(*partition_cols)
        .agg(
            F.count("old").alias("rows_before"),
            F.count_if(F.isnull("old")).alias("rows_after"),
            F.max("trx_id").alias("max_id"),
            total("bteny_ert").alias("gross"),
        )
    )
