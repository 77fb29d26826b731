"""Views of products and their units, codes, categories and bans."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeferry.operators.joins import skew_join
from storeferry.operators.ranking import get_latest_rows
from storeferry.schemas import ALT_CODE, BARCODE, BASE_UNIT
from storeferry.sources.backoffice import Source

# Master data attributes looked up by a receipt line's product code.
PRODUCT_ATTRIBUTE_COLUMNS = (
    "cik_id",
    "product_nev",
    "ccs_id",
    "category_kod",
    "banned",
)


def get_tax_classes(source: Source) -> DataFrame:
    """Return ``cik_id`` and ``afa_id`` for each attribute row with a known tax class."""
    tax_classes_df = source.code_list("bsr").withColumnRenamed("id", "bsr_id")
    return (
        source.table("cikadt").join(tax_classes_df, "bsr_id").select("cik_id", "afa_id")
    )


def base_units(source: Source) -> DataFrame:
    """Return ``cik_id`` and ``mny_kod`` for each base unit with a known unit of measure."""
    units_of_measure_df = source.code_list("mny").selectExpr(
        "id AS mny_id", "kod AS mny_kod"
    )
    units_df = source.table("cikmny").where(F.col("kpc_id") == BASE_UNIT)
    return units_df.join(units_of_measure_df, "mny_id").select("cik_id", "mny_kod")


def product_rows(source: Source) -> DataFrame:
    """Return one row per product, tax class and base unit, excluding products missing either."""
    products_df = source.table("cik").withColumnRenamed("id", "cik_id")
    with_tax_class_df = skew_join(products_df, get_tax_classes(source), "cik_id")
    return skew_join(with_tax_class_df, base_units(source), "cik_id").selectExpr(
        "cik_id AS cikk_id", "kod", "nev", "mny_kod", "afa_id"
    )


def unit_codes(source: Source) -> DataFrame:
    """Return packaging unit codes of all types for existing products."""
    products_df = source.table("cik").selectExpr("id AS cik_id")
    units_df = (
        source.table("cikmny")
        .selectExpr("id AS cikmny_id", "cik_id")
        .join(products_df, "cik_id")
    )
    codes_df = source.table("cikkod").join(units_df, "cikmny_id")
    return codes_df.select("cik_id", "cikmny_id", "kpc_id", "kod")


def fed_codes(source: Source) -> DataFrame:
    """Return barcodes and alternate codes, using the source's materialized copy if available."""
    if source.fed_codes is not None:
        return source.fed_codes
    return unit_codes(source).where(F.col("kpc_id").isin(BARCODE, ALT_CODE))


def barcode_rows(source: Source) -> DataFrame:
    barcodes_df = fed_codes(source).where(F.col("kpc_id") == BARCODE)
    return barcodes_df.selectExpr("cik_id AS arukod_id", "cikmny_id", "kod AS ean_kod")


def alt_code_rows(source: Source) -> DataFrame:
    return fed_codes(source).where(F.col("kpc_id") == ALT_CODE).select("cik_id", "kod")


def ban_rows(source: Source) -> DataFrame:
    """Return all bans of a known type, with the ban type's name."""
    ban_types_df = source.code_list("uzf").withColumnRenamed("id", "uzf_id")
    bans_df = source.table("cikuzf").join(ban_types_df, "uzf_id")
    return bans_df.selectExpr("id AS tiltas_id", "cik_id", "uzf_id", "nev")


def get_products_by_code(source: Source) -> DataFrame:
    """Map each receipt product code (``arukod``) to the latest product with that code."""
    products_df = source.table("cik").where(F.col("kod").isNotNull())
    latest_df = get_latest_rows(products_df, ["kod"], "id")
    return latest_df.selectExpr("kod AS arukod", "id AS cik_id", "nev AS product_nev")


def get_product_categories(source: Source) -> DataFrame:
    """Return each product's category, based on its latest assignment to an existing category."""
    categories_df = source.table("ccs").selectExpr(
        "id AS ccs_id", "kod AS category_kod"
    )
    assignments_df = source.table("ccscik").join(categories_df, "ccs_id")
    return get_latest_rows(assignments_df, ["cik_id"], "id").select(
        "cik_id", "ccs_id", "category_kod"
    )


def get_products_with_categories(source: Source) -> DataFrame:
    """Return ``get_products_by_code`` left-joined to each product's category."""
    return get_products_by_code(source).join(
        get_product_categories(source), "cik_id", "left"
    )


def with_product_attributes(rows: DataFrame, source: Source) -> DataFrame:
    """Add ``PRODUCT_ATTRIBUTE_COLUMNS`` with a single join to a lookup keyed by ``arukod``."""
    banned_df = source.table("cikuzf").selectExpr("cik_id", "true AS banned").distinct()
    lookup_df = get_products_with_categories(source).join(banned_df, "cik_id", "left")
    return skew_join(rows, lookup_df, "arukod", "left").withColumn(
        "banned", F.isnotnull("banned")
    )


def get_bans_by_code(source: Source) -> DataFrame:
    """Return one row per banned ``arukod`` and ban type, keeping the lowest ban id."""
    grouped = ban_rows(source).groupBy("cik_id", "uzf_id", "nev")
    earliest_bans_df = grouped.agg(F.min("tiltas_id").alias("tiltas_id"))
    return (
        get_products_by_code(source)
        .select("arukod", "cik_id")
        .join(earliest_bans_df, "cik_id")
    )


# DuckDB SQL equivalents of these views, used in the reference queries that jobs are tested against.

PRODUCT_ROWS_SQL = """
SELECT p.id AS cikk_id, p.kod, p.nev, measure.kod AS mny_kod, tax.afa_id
FROM cik p, cikadt a, code_lists tax, cikmny u, code_lists measure
WHERE a.cik_id = p.id AND tax.list_name = 'bsr' AND tax.id = a.bsr_id
  AND u.cik_id = p.id AND u.kpc_id = 1 AND measure.list_name = 'mny' AND measure.id = u.mny_id
"""

UNIT_CODES_SQL = """
SELECT u.cik_id, c.cikmny_id, c.kpc_id, c.kod
FROM cikkod c JOIN cikmny u ON u.id = c.cikmny_id
WHERE u.cik_id IN (SELECT id FROM cik)
"""

BAN_ROWS_SQL = """
SELECT b.id AS tiltas_id, b.cik_id, b.uzf_id, kind.nev
FROM cikuzf b JOIN code_lists kind ON kind.list_name = 'uzf' AND kind.id = b.uzf_id
"""

PRODUCTS_BY_CODE_SQL = """
SELECT kod AS arukod, id AS cik_id, nev AS product_nev FROM cik
WHERE id IN (SELECT max(id) FROM cik WHERE kod IS NOT NULL GROUP BY kod)
"""

PRODUCT_CATEGORIES_SQL = """
SELECT link.cik_id, link.ccs_id, ccs.kod AS category_kod
FROM ccscik link JOIN ccs ON ccs.id = link.ccs_id
QUALIFY link.id = max(link.id) OVER (PARTITION BY link.cik_id)
"""
