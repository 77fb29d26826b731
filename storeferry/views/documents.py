"""Views of stock documents, their lines, and line values per price type."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeferry.functions.amounts import total
from storeferry.functions.dates import day_of
from storeferry.schemas import (
    BOOK_VALUE,
    GOODS_IN,
    GOODS_OUT,
    GRILL_MOVEMENTS,
    GROSS_VALUE,
    NET_VALUE,
)
from storeferry.sources.backoffice import Source

# Maps each logistics measure to (document type, price type, column to sum).
# Quantity is restricted to one price type to avoid counting a line once per price type.
LOGISTICS_MEASURES = {
    "forg_brutto": (GOODS_IN, GROSS_VALUE, "ertek"),
    "forg_netto": (GOODS_IN, NET_VALUE, "ertek"),
    "forg_netto_nyilv": (GOODS_OUT, BOOK_VALUE, "ertek"),
    "vevo": (GOODS_IN, NET_VALUE, "mennyiseg"),
}


def filter_documents(source: Source, condition: str) -> Source | None:
    """Filter the source to documents matching ``condition``; return None if they have no lines.

    Lines and values have no date column, so a date filter alone would still scan them in full.
    The filter is pushed down to those two larger tables as parent id ranges.
    """
    source = source.where("bzn", condition)
    for parent, child, foreign_key in (
        ("bzn", "bzntet", "bzn_id"),
        ("bzntet", "bzntetart", "bzntet_id"),
    ):
        id_range = source.id_range(parent, "id")
        if id_range.is_empty:
            return None
        source = source.where(child, id_range.contains(foreign_key))
    return source


def get_document_types(source: Source) -> DataFrame:
    """Return the document type lookup, trimming the source's space-padded codes."""
    return source.code_list("bzntpshis").selectExpr(
        "id AS bzntpshis_id", "rtrim(kod) AS type_kod"
    )


def get_document_values(
    source: Source, values_df: DataFrame | None = None
) -> DataFrame:
    """Join each value to its line and document, adding the document date as ``datum``.

    ``values_df`` overrides the source's values table, for example with a streaming micro-batch.
    """
    values_df = source.table("bzntetart") if values_df is None else values_df
    documents_df = source.table("bzn").withColumnRenamed("id", "bzn_id")
    lines_df = (
        source.table("bzntet")
        .withColumnRenamed("id", "bzntet_id")
        .join(documents_df, "bzn_id")
    )
    return values_df.join(lines_df, "bzntet_id").withColumn(
        "datum", day_of("bizonylat_datum")
    )


def is_grill_purchase() -> Column:
    """Return a predicate matching the book value of a grill purchase line."""
    movement_code = F.rtrim("mozgas_minosito_kod")
    return (F.col("bznarttps_id") == BOOK_VALUE) & movement_code.isin(*GRILL_MOVEMENTS)


def get_movement_totals(source: Source) -> DataFrame:
    """Sum stock movement values by document timestamp, store, movement code and price type."""
    grouped = get_document_values(source).groupBy(
        "bizonylat_datum",
        F.rtrim("egyseg_kod").alias("egyseg_kod"),
        F.rtrim("mozgas_minosito_kod").alias("mozgas_minosito_kod"),
        "bznarttps_id",
    )
    return grouped.agg(total("ertek").alias("ertek"))


def grill_purchases(source: Source) -> DataFrame:
    """Sum grill purchases by document time, store and movement code; a day can have many rows."""
    purchases_df = get_movement_totals(source).where(is_grill_purchase())
    document_date = day_of("bizonylat_datum").alias("datum")
    return purchases_df.select(
        document_date, "egyseg_kod", "ertek", "mozgas_minosito_kod"
    )


def get_logistics_values(
    source: Source, values_df: DataFrame | None = None
) -> DataFrame:
    """Return dated values of known document and price types, with the four logistics measures.

    Rows that contribute to no measure are retained so that their date still appears in the totals.
    """
    price_types_df = source.code_list("bznarttps").withColumnRenamed(
        "id", "bznarttps_id"
    )
    measure_exprs = {
        name: F.when(
            (F.col("type_kod") == doc_type) & (F.col("bznarttps_id") == price_type),
            F.col(amount_col),
        )
        for name, (doc_type, price_type, amount_col) in LOGISTICS_MEASURES.items()
    }
    return (
        get_document_values(source, values_df)
        .where(F.col("bizonylat_datum").isNotNull())
        .join(price_types_df, "bznarttps_id", "left_semi")
        .join(get_document_types(source), "bzntpshis_id")
        .withColumns(measure_exprs)
    )


def build_logistics_sums() -> list[Column]:
    return [total(name).alias(name) for name in LOGISTICS_MEASURES]


def logistics_days(source: Source) -> DataFrame:
    """Return daily totals for the four logistics measures."""
    return get_logistics_values(source).groupBy("datum").agg(*build_logistics_sums())


# DuckDB SQL equivalents of these views, used in the reference queries that jobs are tested against.

DOCUMENT_VALUES_SQL = """
SELECT v.*, line.* EXCLUDE (id), doc.* EXCLUDE (id), doc.bizonylat_datum::DATE AS datum
FROM bzntetart v JOIN bzntet line ON line.id = v.bzntet_id JOIN bzn doc ON doc.id = line.bzn_id
"""

GRILL_VALUES_SQL = f"""
SELECT * REPLACE (rtrim(egyseg_kod, ' ') AS egyseg_kod,
                  rtrim(mozgas_minosito_kod, ' ') AS mozgas_minosito_kod)
FROM ({DOCUMENT_VALUES_SQL})
WHERE bznarttps_id = 17 AND rtrim(mozgas_minosito_kod, ' ') IN ('103', '114')
"""

TYPED_VALUES_SQL = f"""
SELECT v.*, rtrim(kind.kod, ' ') AS type_kod
FROM ({DOCUMENT_VALUES_SQL}) v
JOIN code_lists kind ON kind.list_name = 'bzntpshis' AND kind.id = v.bzntpshis_id
WHERE v.datum IS NOT NULL
"""

LOGISTICS_VALUES_SQL = f"""
SELECT * FROM ({TYPED_VALUES_SQL})
WHERE bznarttps_id IN (SELECT id FROM code_lists WHERE list_name = 'bznarttps')
"""

LOGISTICS_SUMS_SQL = """
(sum(ertek) FILTER (type_kod = 'BEVGYAR' AND bznarttps_id = 19))::DECIMAL(28,4) AS forg_brutto,
(sum(ertek) FILTER (type_kod = 'BEVGYAR' AND bznarttps_id = 18))::DECIMAL(28,4) AS forg_netto,
(sum(ertek) FILTER (type_kod = 'KIADGYAR' AND bznarttps_id = 17))::DECIMAL(28,4)
    AS forg_netto_nyilv,
(sum(mennyiseg) FILTER (type_kod = 'BEVGYAR' AND bznarttps_id = 18))::DECIMAL(28,4) AS vevo
"""
