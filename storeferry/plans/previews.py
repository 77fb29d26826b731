"""Read-only previews of intermediate feed steps, for debugging why a row does or does not load."""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeferry.functions.amounts import total
from storeferry.functions.dates import DateWindow, day_of
from storeferry.functions.ids import IdRange
from storeferry.operators.ranking import with_row_numbers
from storeferry.plans.feeds import RECEIPT_TARGET_SCHEMA
from storeferry.schemas import (
    BARCODE,
    BOOK_VALUE,
    LONG,
    MONEY,
    STRING,
    TIMESTAMP_NTZ,
    make_schema,
)
from storeferry.sources.backoffice import Source, SourceLike, open_source
from storeferry.sources.jdbc import Database
from storeferry.views import documents, products
from storeferry.views.documents import (
    DOCUMENT_VALUES_SQL,
    GRILL_VALUES_SQL,
    LOGISTICS_SUMS_SQL,
    LOGISTICS_VALUES_SQL,
)
from storeferry.views.products import UNIT_CODES_SQL
from storeferry.views.receipts import SALE_COLUMNS_SQL

_VALUE_COLUMNS = (
    "bzn_id",
    "bizonylat_datum",
    "egyseg_kod",
    "bzntet_id",
    "mozgas_minosito_kod",
    "mennyiseg",
    "bznarttps_id",
    "ertek",
)

DOCUMENT_LINES_SQL = """
SELECT l.id, l.bzn_id, d.bizonylat_datum, d.egyseg_kod, l.mozgas_minosito_kod, l.mennyiseg
FROM bzntet l JOIN bzn d ON d.id = l.bzn_id
"""

_DOCUMENT_LINES_SCHEMA = make_schema(
    id=LONG,
    bzn_id=LONG,
    bizonylat_datum=TIMESTAMP_NTZ,
    egyseg_kod=STRING,
    mozgas_minosito_kod=STRING,
    mennyiseg=MONEY,
)


def get_products_after_cursor(
    spark: SparkSession, source: SourceLike, cursor: int = 0
) -> DataFrame:
    """Return products with ids above ``cursor``, up to the current max id."""
    return _get_rows_after_cursor(open_source(spark, source), "cik", "id", cursor)


def flatten_products(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Join all products to their tax classes and base units, without applying a cursor."""
    return products.product_rows(open_source(spark, source))


def get_bans_with_names(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return bans with their type name, dropping those whose type is not in the lookup."""
    return products.ban_rows(open_source(spark, source))


def get_codes_by_type(
    spark: SparkSession, source: SourceLike, code_type: int = BARCODE
) -> DataFrame:
    """Return unit codes of the given type, including orphans whose unit does not exist."""
    return (
        open_source(spark, source).table("cikkod").where(F.col("kpc_id") == code_type)
    )


def get_codes_with_types(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return all product codes with their type, which is null if missing from the lookup."""
    source = open_source(spark, source)
    code_types = source.code_list("cikkodkpc").toDF("kind_id", "kind_nev")
    return products.unit_codes(source).join(
        code_types, F.col("kpc_id") == F.col("kind_id"), "left"
    )


def get_receipts_in_target_schema(
    spark: SparkSession, source: SourceLike, site: str | None = None
) -> DataFrame:
    """Return receipt rows for one or all sites, with ``site`` followed by the target columns."""
    source = open_source(spark, source)
    receipts = (source if site is None else source.at_site(site)).table("blokk_tet")
    return receipts.withColumnRenamed("trx_id", "id").select(
        "site", *RECEIPT_TARGET_SCHEMA.names
    )


def receipts_in_window(
    spark: SparkSession, source: SourceLike, period: DateWindow
) -> DataFrame:
    """Return receipt rows with a sale date in ``period``."""
    filtered = open_source(spark, source).where("blokk_tet", period.contains("datum"))
    return filtered.table("blokk_tet")


def get_receipts_after_cursor(
    spark: SparkSession, source: SourceLike, period: DateWindow, site: str, cursor: int
) -> DataFrame:
    """Return the rows that a run over ``period`` would extract for a site, given its cursor."""
    filtered = (
        open_source(spark, source)
        .at_site(site)
        .where("blokk_tet", period.contains("datum"))
    )
    return filtered.where("blokk_tet", f"trx_id > {cursor}").table("blokk_tet")


def get_pending_receipts(
    spark: SparkSession, source: SourceLike, period: DateWindow, last_run: date
) -> DataFrame:
    """Return receipts above each site's cursor, as set by a run over ``period`` on ``last_run``."""
    source = open_source(spark, source)
    loaded = receipts_in_window(spark, source.recorded_by(last_run), period)
    cursors = dict(
        loaded.where("trx_id > 0").groupBy("site").agg(F.max("trx_id")).collect()
    )
    dfs = (
        get_receipts_after_cursor(spark, source, period, s, cursors.get(s, 0))
        for s in source.sites()
    )
    return reduce(DataFrame.union, dfs, loaded.where("false"))


def get_documents_in_window(
    spark: SparkSession, source: SourceLike, period: DateWindow
) -> DataFrame:
    """Return documents with a timestamp in ``period``, including all of its last day."""
    in_period = period.contains_time("bizonylat_datum")
    return open_source(spark, source).where("bzn", in_period).table("bzn")


def get_document_arrival_lag(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return each document's business date, arrival date and the lag between them in days."""
    document_date = day_of("bizonylat_datum")
    arrival_date = day_of("recorded_at")
    return (
        open_source(spark, source)
        .table("bzn")
        .select(
            "id",
            document_date.alias("datum"),
            arrival_date.alias("recorded_on"),
            F.datediff(arrival_date, document_date).alias("delay_days"),
        )
    )


def read_live_document_lines(database: Database) -> DataFrame:
    """Read lines with their document's timestamp and store, pushing the join down to the database.

    The id range is queried first, so all parallel reads use the same upper bound.
    """
    ids = database.id_range("SELECT id FROM bzntet", "id")
    query = f"{DOCUMENT_LINES_SQL} WHERE {ids.contains('l.id')}"
    return database.scan(query, _DOCUMENT_LINES_SCHEMA, split_by="id", bounds=ids)


def flatten_documents(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return the logistics feed's value rows with their line, document and document type."""
    values = documents.get_logistics_values(open_source(spark, source))
    return values.select(*_VALUE_COLUMNS, "type_kod")


def compute_logistics_contributions(
    spark: SparkSession, source: SourceLike
) -> DataFrame:
    """Compute each value row's contribution to the four logistics measures, or null if none."""
    values = documents.get_logistics_values(open_source(spark, source))
    return values.select(
        "datum", "bzntet_id", "bznarttps_id", *documents.LOGISTICS_MEASURES
    )


def aggregate_logistics_by_day(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Aggregate the logistics measures by day over all documents, including open days."""
    return documents.logistics_days(open_source(spark, source))


def aggregate_book_value_by_day(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Sum the book value of movements by day across all document types."""
    values = documents.get_document_values(open_source(spark, source))
    by_day = values.where(F.col("bznarttps_id") == BOOK_VALUE).groupBy("datum")
    return by_day.agg(
        F.count("*").alias("value_rows"), total("ertek").alias("book_value")
    )


def compute_movement_totals(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Sum movement values by document timestamp, store, movement code and price type."""
    return documents.get_movement_totals(open_source(spark, source))


def compute_grill_movement_totals(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return movement totals for grill purchases; the filter is pushed down to the scans."""
    return compute_movement_totals(spark, source).where(documents.is_grill_purchase())


def get_grill_value_details(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return the unaggregated value rows for grill purchases."""
    values = documents.get_document_values(open_source(spark, source))
    return values.where(documents.is_grill_purchase()).select(*_VALUE_COLUMNS)


def get_ordered_grill_purchases(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return all grill purchases in ascending date order."""
    return documents.grill_purchases(open_source(spark, source)).orderBy("datum")


def get_numbered_grill_purchases(
    spark: SparkSession, source: SourceLike, offset: int = 0
) -> DataFrame:
    """Return all grill purchases with a ``new_id`` starting after ``offset``, the max target id."""
    purchases = documents.grill_purchases(open_source(spark, source))
    return with_row_numbers(purchases, "new_id", purchases.columns, offset)


def _get_rows_after_cursor(
    source: Source, table: str, column: str, cursor: int
) -> DataFrame:
    ids = IdRange(cursor + 1, source.id_range(table, column).high)
    return source.where(table, ids.contains(column)).table(table)


# Equivalent DuckDB queries, used as the expected results in tests.

PRODUCTS_AFTER_CURSOR_SQL = "SELECT * FROM cik WHERE id > 0"

CODES_BY_TYPE_SQL = "SELECT * FROM cikkod WHERE kpc_id = 3"

CODES_WITH_TYPES_SQL = f"""
SELECT c.*, kind.id AS kind_id, kind.nev AS kind_nev
FROM ({UNIT_CODES_SQL}) c
LEFT JOIN code_lists kind ON kind.list_name = 'cikkodkpc' AND kind.id = c.kpc_id
"""

RECEIPTS_IN_TARGET_SCHEMA_SQL = (
    f"SELECT site, trx_id AS id, {SALE_COLUMNS_SQL} FROM blokk_tet"
)

RECEIPTS_IN_WINDOW_SQL = f"""
SELECT site, trx_id, {SALE_COLUMNS_SQL}, recorded_at FROM blokk_tet
WHERE datum >= DATE '2024-01-01' AND datum < DATE '2024-05-01'
"""

PENDING_RECEIPTS_SQL = f"""
{RECEIPTS_IN_WINDOW_SQL}
QUALIFY trx_id > greatest(
    0, max(trx_id) FILTER (recorded_at < TIMESTAMP '2024-04-01') OVER (PARTITION BY site))
"""

DOCUMENTS_IN_WINDOW_SQL = """
SELECT * FROM bzn WHERE bizonylat_datum::DATE BETWEEN DATE '2024-01-01' AND DATE '2024-04-30'
"""

DOCUMENT_ARRIVAL_LAG_SQL = """
SELECT id, bizonylat_datum::DATE AS datum, recorded_at::DATE AS recorded_on,
       (recorded_on - datum)::INT AS delay_days
FROM bzn
"""

FLATTENED_DOCUMENTS_SQL = f"""
SELECT {", ".join(_VALUE_COLUMNS)}, type_kod FROM ({LOGISTICS_VALUES_SQL})
"""

LOGISTICS_CONTRIBUTIONS_SQL = f"""
SELECT datum, bzntet_id, bznarttps_id,
       if(type_kod = 'BEVGYAR' AND bznarttps_id = 19, ertek, NULL) AS forg_brutto,
       if(type_kod = 'BEVGYAR' AND bznarttps_id = 18, ertek, NULL) AS forg_netto,
       if(type_kod = 'KIADGYAR' AND bznarttps_id = 17, ertek, NULL) AS forg_netto_nyilv,
       if(type_kod = 'BEVGYAR' AND bznarttps_id = 18, mennyiseg, NULL) AS vevo
FROM ({LOGISTICS_VALUES_SQL})
"""

LOGISTICS_BY_DAY_SQL = f"""
SELECT datum, {LOGISTICS_SUMS_SQL} FROM ({LOGISTICS_VALUES_SQL}) GROUP BY datum
"""

BOOK_VALUE_BY_DAY_SQL = f"""
SELECT datum, count(*) AS value_rows, sum(ertek)::DECIMAL(28,4) AS book_value
FROM ({DOCUMENT_VALUES_SQL}) WHERE bznarttps_id = 17 GROUP BY datum
"""

MOVEMENT_TOTALS_SQL = f"""
SELECT bizonylat_datum, rtrim(egyseg_kod, ' ') AS egyseg_kod,
       rtrim(mozgas_minosito_kod, ' ') AS mozgas_minosito_kod, bznarttps_id,
       sum(ertek)::DECIMAL(28,4) AS ertek
FROM ({DOCUMENT_VALUES_SQL}) GROUP BY 1, 2, 3, 4
"""

GRILL_MOVEMENT_TOTALS_SQL = f"""
SELECT bizonylat_datum, egyseg_kod, mozgas_minosito_kod, bznarttps_id,
       sum(ertek)::DECIMAL(28,4) AS ertek
FROM ({GRILL_VALUES_SQL}) GROUP BY ALL
"""

GRILL_VALUE_DETAILS_SQL = f"""
SELECT {", ".join(_VALUE_COLUMNS)} FROM ({DOCUMENT_VALUES_SQL})
WHERE bznarttps_id = 17 AND regexp_full_match(mozgas_minosito_kod, '(103|114) *')
"""

ORDERED_GRILL_PURCHASES_SQL = f"""
SELECT bizonylat_datum::DATE AS datum, egyseg_kod, ertek, mozgas_minosito_kod
FROM ({GRILL_MOVEMENT_TOTALS_SQL}) ORDER BY datum NULLS FIRST
"""

NUMBERED_GRILL_PURCHASES_SQL = f"""
SELECT row_number() OVER (ORDER BY datum NULLS FIRST, egyseg_kod NULLS FIRST, ertek NULLS FIRST,
                                   mozgas_minosito_kod) AS new_id, *
FROM ({ORDERED_GRILL_PURCHASES_SQL})
"""
