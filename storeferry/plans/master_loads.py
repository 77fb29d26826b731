"""Initial master data loads, batched by id range.

Each batch is a separate run that is committed before the next begins, so a failure during a long
initial load loses only one batch. Each job returns its target table with each row's run number.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from storeferry.plans import feeds
from storeferry.plans.cursors import Run
from storeferry.plans.feeds import Feed
from storeferry.plans.sync import sync
from storeferry.sources.backoffice import Source, SourceLike, open_source
from storeferry.sources.warehouse import ParquetWarehouse, Warehouse
from storeferry.views.products import BAN_ROWS_SQL, PRODUCT_ROWS_SQL, UNIT_CODES_SQL


def load_in_batches(
    source: Source,
    warehouse: Warehouse,
    run: Run,
    id_feeds: Sequence[Feed],
    n_batches: int = 2,
) -> None:
    """Sync feeds that share one id cursor in ``n_batches`` runs."""
    (cursor,) = {feed.cursor for feed in id_feeds}
    for ids in source.id_range(cursor.table, cursor.column).growing_slices(n_batches):
        sync(
            source.where(cursor.table, ids.contains(cursor.column)),
            warehouse,
            run,
            id_feeds,
        )


def load_products(
    spark: SparkSession, source: SourceLike, output_dir: str | None = None
) -> DataFrame:
    """Load products with their base unit and VAT id into ``cikk``."""
    return _load_feeds(spark, source, output_dir, feeds.PRODUCTS)


def load_barcodes(
    spark: SparkSession, source: SourceLike, output_dir: str | None = None
) -> DataFrame:
    """Load barcodes into ``ean``, plus alternative codes so the shared cursor doesn't skip them."""
    return _load_feeds(spark, source, output_dir, *feeds.UNIT_CODE_FEEDS)


def load_bans(
    spark: SparkSession, source: SourceLike, output_dir: str | None = None
) -> DataFrame:
    """Load product bans with their ban type name into ``tiltas``."""
    return _load_feeds(spark, source, output_dir, feeds.BANS)


def load_categories(
    spark: SparkSession, source: SourceLike, output_dir: str | None = None
) -> DataFrame:
    """Load categories of all levels, up to the max leaf-level id, into ``nomenklatura``."""
    return _load_feeds(spark, source, output_dir, feeds.CATEGORIES)


def load_category_links(
    spark: SparkSession, source: SourceLike, output_dir: str | None = None
) -> DataFrame:
    """Load product-category links into ``cikk_csoport``."""
    return _load_feeds(spark, source, output_dir, feeds.CATEGORY_LINKS)


def load_alt_codes(
    spark: SparkSession,
    source: SourceLike,
    output_dir: str | None = None,
    legacy: bool = False,
) -> DataFrame:
    """Load alternative codes into ``taltos`` with an initial load followed by one daily run.

    They share the barcode cursor, so the daily run re-reads the units after the last barcode.
    """
    source = open_source(spark, source)
    warehouse = ParquetWarehouse.at(spark, output_dir)
    run = Run(legacy=legacy)
    load_in_batches(source, warehouse, run, feeds.UNIT_CODE_FEEDS)
    sync(source, warehouse, run, feeds.UNIT_CODE_FEEDS)
    return warehouse.table(feeds.ALT_CODES.target).read_with_runs()


def load_alt_codes_legacy(
    spark: SparkSession, source: SourceLike, output_dir: str | None = None
) -> DataFrame:
    """Run ``load_alt_codes`` in legacy mode, where every run re-appends codes above the cursor."""
    return load_alt_codes(spark, source, output_dir, legacy=True)


def _load_feeds(
    spark: SparkSession, source: SourceLike, output_dir: str | None, *id_feeds: Feed
) -> DataFrame:
    warehouse = ParquetWarehouse.at(spark, output_dir)
    load_in_batches(open_source(spark, source), warehouse, Run(), id_feeds)
    return warehouse.table(id_feeds[-1].target).read_with_runs()


# Equivalent DuckDB queries, used as the expected results in tests.

LOADED_PRODUCTS_SQL = f"""
SELECT *, if(2 * cikk_id <= (SELECT min(id) + max(id) FROM cik), 1, 2) AS run_no
FROM ({PRODUCT_ROWS_SQL}) WHERE cikk_id > 0
"""

_BATCHED_CODES_SQL = f"""
SELECT *, if(2 * cikmny_id <= (SELECT min(id) + max(id) FROM cikmny), 1, 2) AS slice
FROM ({UNIT_CODES_SQL}) WHERE cikmny_id > 0
"""

LOADED_BARCODES_SQL = f"""
SELECT cik_id AS arukod_id, cikmny_id, kod AS ean_kod, slice AS run_no
FROM ({_BATCHED_CODES_SQL}) WHERE kpc_id = 3
"""

RESENT_ALT_CODES_SQL = f"""
WITH codes AS ({_BATCHED_CODES_SQL})
SELECT cik_id, kod, run_no
FROM codes JOIN (VALUES (1), (2), (3)) runs(run_no) ON slice <= run_no
WHERE kpc_id = 10 AND cikmny_id > (
    SELECT coalesce(max(b.cikmny_id), 0) FROM codes b WHERE b.kpc_id = 3 AND b.slice < run_no)
"""

LOADED_ALT_CODES_SQL = f"""
SELECT * FROM ({RESENT_ALT_CODES_SQL}) QUALIFY run_no = min(run_no) OVER (PARTITION BY cik_id, kod)
"""

LOADED_BANS_SQL = f"""
SELECT *, if(2 * tiltas_id <= (SELECT min(id) + max(id) FROM cikuzf), 1, 2) AS run_no
FROM ({BAN_ROWS_SQL}) WHERE tiltas_id > 0
"""

LOADED_CATEGORIES_SQL = """
WITH bounds AS (
    SELECT max(id) FILTER (2 * id <= (SELECT min(id) + max(id) FROM ccs)) AS first_run,
           max(id) AS second_run
    FROM ccs WHERE hierarchia_szint = 5)
SELECT ccs.*, if(id <= first_run, 1, 2) AS run_no FROM ccs, bounds WHERE id BETWEEN 1 AND second_run
"""

LOADED_CATEGORY_LINKS_SQL = """
SELECT *, if(2 * id <= (SELECT min(id) + max(id) FROM ccscik), 1, 2) AS run_no
FROM ccscik WHERE id > 0
"""
