"""Apply master data updates and deletes, which id cursors cannot detect, to stored tables."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeferry.operators.differences import explode_copies
from storeferry.operators.joins import skew_join
from storeferry.plans.cursors import Run
from storeferry.plans.feeds import MASTER_FEEDS, Feed
from storeferry.plans.sync import sync
from storeferry.reports.sales import FACTS_SCHEMA, RECEIPT_FACTS_SQL, receipt_facts
from storeferry.schemas import LATER_TABLES, LINE_KEY, to_string_array
from storeferry.session import JobPool
from storeferry.sources.backoffice import (
    Source,
    SourceLike,
    get_later_snapshot,
    open_source,
)
from storeferry.sources.files import Snapshot
from storeferry.sources.keyed import KeyedTable
from storeferry.sources.tables import RUN_NO, resolve_output_folder
from storeferry.sources.warehouse import ParquetWarehouse, Warehouse
from storeferry.views import products
from storeferry.views.products import BAN_ROWS_SQL, PRODUCT_ROWS_SQL, UNIT_CODES_SQL


def align_target(source: Source, warehouse: Warehouse, feed: Feed) -> DataFrame:
    """Atomically reconcile a master target so that it contains exactly the expected rows.

    Rows are compared on all columns, counting duplicates, so an update is a delete plus an insert.
    The write is skipped if the target already matches. Returns the target rows and the deleted
    rows, each with an ``outcome`` of ``kept``, ``inserted`` or ``deleted``. The first two are
    distinguished by run number, so a warehouse without run numbers reports both as ``kept``.
    """
    target = warehouse.table(feed.target)
    expected = feed.due(source, Run())
    columns = expected.columns
    run_no = target.last_run() + 1
    combined = expected.withColumn("is_due", F.lit(True)).unionByName(
        target.read_with_runs(), True
    )
    n_expected = F.count("is_due")
    n_stored = F.count_if(F.isnull("is_due"))
    if feed.is_set:
        n_expected = F.when((n_expected > 0) & (n_stored > 0), n_stored).otherwise(
            n_expected
        )
    diff = combined.groupBy(*columns).agg(
        F.min(RUN_NO).alias(RUN_NO),
        F.least(n_expected, n_stored).alias("kept"),
        (n_expected - n_stored).alias("inserted"),
        (n_stored - n_expected).alias("deleted"),
    )
    diff = Snapshot(diff, "tally").rows

    if not diff.where("inserted <> 0").isEmpty():
        stack_expr = (
            f"stack(2, {RUN_NO}, kept, {run_no}, inserted) AS ({RUN_NO}, copies)"
        )
        target.rewrite(explode_copies(diff.selectExpr(*columns, stack_expr), "copies"))
    outcome = (
        F.when(F.col(RUN_NO) == run_no, "inserted").otherwise("kept").alias("outcome")
    )
    deleted = explode_copies(diff, "deleted").select(F.lit("deleted"), *columns)
    return target.read_with_runs().select(outcome, *columns).union(deleted)


def reconcile_master_data(source: Source, warehouse: Warehouse) -> DataFrame:
    """Run ``align_target`` on all six master feeds; ``fields`` holds row values as strings."""
    with JobPool(source.spark) as pool:
        aligned = pool.map(partial(align_target, source, warehouse), MASTER_FEEDS)
    reports = (
        df.select(
            F.lit(feed.name).alias("feed"), "outcome", to_string_array(df.columns[1:])
        )
        for feed, df in zip(MASTER_FEEDS, aligned)
    )
    return reduce(DataFrame.union, reports)


def apply_master_changes(
    spark: SparkSession, source: SourceLike, output_dir: str | None = None
) -> DataFrame:
    """Load the master targets from the initial snapshot, then reconcile with the later one."""
    source = open_source(spark, source)
    warehouse = ParquetWarehouse.at(spark, output_dir)
    if not any(warehouse.table(feed.target).last_run() for feed in MASTER_FEEDS):
        sync(source, warehouse, Run(), MASTER_FEEDS)
    return reconcile_master_data(get_later_snapshot(source), warehouse)


def restate_facts(table: KeyedTable, source: Source) -> DataFrame:
    """Update a fact table's product attributes from the master data, upserting only changed lines.

    Codes with changed attributes are found first, by deduplicating the table to one row per code.
    There are few of them, so the fact rows need no shuffle. Returns the restated lines, with their
    previous values in columns prefixed with ``old_``.
    """
    facts = table.read()
    version = table.version()
    attrs = products.PRODUCT_ATTRIBUTE_COLUMNS
    stored = facts.select("arukod", F.struct(*attrs).alias("old")).distinct()
    changed = products.with_product_attributes(stored, source).where(
        F.struct(*attrs) != F.col("old")
    )
    with Snapshot(changed.drop("old").distinct(), "changed-codes") as changed_codes:
        table.upsert(skew_join(facts.drop(*attrs), changed_codes.lookup(), "arukod"))
    old_attrs = (F.col(f"old.{name}").alias(f"old_{name}") for name in attrs)
    return table.changes(version).select(
        "site", "trx_id", "datum", "bteny_ert", *attrs, *old_attrs
    )


def restate_receipt_facts(
    spark: SparkSession, source: SourceLike, output_dir: str | None = None
) -> DataFrame:
    """Load the fact table from the initial snapshot, then restate it with the later master data."""
    source = open_source(spark, source)
    table = KeyedTable(
        resolve_output_folder(spark, output_dir) / "restated_facts",
        FACTS_SCHEMA,
        LINE_KEY,
    )
    if not table.version():
        table.upsert(receipt_facts(source))
    return restate_facts(table, get_later_snapshot(source))


# Equivalent DuckDB queries, used as the expected results in tests.

_LATER_SNAPSHOT_SQL = "WITH " + ", ".join(
    f"{a} AS (FROM {b})" for a, b in LATER_TABLES.items()
)

MASTER_FIELDS_SQL = f"""
SELECT 'cikk' AS feed, [cikk_id::TEXT, kod, nev, mny_kod, afa_id::TEXT] AS fields
FROM ({PRODUCT_ROWS_SQL}) WHERE cikk_id > 0
UNION ALL SELECT 'ean', [cik_id::TEXT, cikmny_id::TEXT, kod]
FROM ({UNIT_CODES_SQL}) WHERE kpc_id = 3 AND cikmny_id > 0
UNION ALL SELECT 'taltos', [cik_id::TEXT, kod]
FROM ({UNIT_CODES_SQL}) WHERE kpc_id = 10 AND cikmny_id > 0
UNION ALL SELECT 'tiltas', [tiltas_id::TEXT, cik_id::TEXT, uzf_id::TEXT, nev]
FROM ({BAN_ROWS_SQL}) WHERE tiltas_id > 0
UNION ALL SELECT 'nomenklatura', [id::TEXT, kod, nev, hierarchia_szint::TEXT]
FROM ccs WHERE id BETWEEN 1 AND (SELECT max(id) FROM ccs WHERE hierarchia_szint = 5)
UNION ALL SELECT 'cikk_csoport', [id::TEXT, ccs_id::TEXT, cik_id::TEXT] FROM ccscik WHERE id > 0
"""

MASTER_CHANGES_SQL = f"""
WITH states AS (
    SELECT false AS later, * FROM ({MASTER_FIELDS_SQL})
    UNION ALL SELECT true, * FROM ({_LATER_SNAPSHOT_SQL} FROM ({MASTER_FIELDS_SQL}))),
copies AS (
    SELECT *, row_number() OVER (PARTITION BY feed, fields, later) AS copy,
           count(*) FILTER (later) OVER same AS due, count(*) FILTER (NOT later) OVER same AS held
    FROM states WINDOW same AS (PARTITION BY feed, fields))
SELECT feed, CASE WHEN later THEN 'inserted'
                  WHEN copy <= due OR feed = 'taltos' AND due > 0 THEN 'kept'
                  ELSE 'deleted' END AS outcome, fields
FROM copies WHERE NOT later OR copy > held AND (feed <> 'taltos' OR held = 0)
"""

RESTATED_FACTS_SQL = f"""
SELECT site, trx_id, new.datum, new.bteny_ert,
       {", ".join(f"new.{name}" for name in products.PRODUCT_ATTRIBUTE_COLUMNS)},
       {", ".join(f"old.{name} AS old_{name}" for name in products.PRODUCT_ATTRIBUTE_COLUMNS)}
FROM ({RECEIPT_FACTS_SQL}) old
JOIN ({_LATER_SNAPSHOT_SQL} FROM ({RECEIPT_FACTS_SQL})) new USING (site, trx_id)
WHERE {" OR ".join(f"new.{name} IS DISTINCT FROM old.{name}" for name in products.PRODUCT_ATTRIBUTE_COLUMNS)}
"""
