"""Feed joins and aggregations pushed down to the source database, so only results are fetched."""

from __future__ import annotations

from pyspark.sql import DataFrame

from storeferry.schemas import (
    ALT_CODE,
    BARCODE,
    BASE_UNIT,
    BOOK_VALUE,
    DATE,
    GRILL_MOVEMENTS,
    LONG,
    STRING,
    TOTAL,
    make_schema,
)
from storeferry.sources.backoffice import DatabaseSource
from storeferry.views.documents import LOGISTICS_MEASURES

# A {table} placeholder expands to that table with the source's filters applied. The queries use
# comma joins because Derby ignores indexes for such a subquery inside a JOIN clause.
_PRODUCT_ROWS_SQL = f"""
SELECT p.id AS cikk_id, p.kod, p.nev, measure.kod AS mny_kod, tax.afa_id
FROM {{cik}} p, {{cikadt}} a, bsr tax, {{cikmny}} u, mny measure
WHERE a.cik_id = p.id AND tax.id = a.bsr_id
  AND u.cik_id = p.id AND measure.id = u.mny_id AND u.kpc_id = {BASE_UNIT}
"""

_FEED_CODES_SQL = f"""
SELECT u.cik_id, u.id AS cikmny_id, c.kpc_id, c.kod
FROM {{cikmny}} u, {{cikkod}} c, {{cik}} p
WHERE c.cikmny_id = u.id AND p.id = u.cik_id AND c.kpc_id IN ({BARCODE}, {ALT_CODE})
"""

_BAN_ROWS_SQL = """
SELECT b.id AS tiltas_id, b.cik_id, b.uzf_id, kind.nev
FROM {cikuzf} b, uzf kind WHERE kind.id = b.uzf_id
"""

_DOCUMENT_VALUES_JOIN_SQL = (
    "{bzn} d, {bzntet} l, {bzntetart} v WHERE l.bzn_id = d.id AND v.bzntet_id = l.id"
)

_GRILL_PURCHASES_SQL = f"""
SELECT CAST(timed AS DATE) AS datum, egyseg_kod, SUM(ertek) AS ertek, movement
FROM (SELECT d.bizonylat_datum AS timed, TRIM(TRAILING FROM d.egyseg_kod) AS egyseg_kod, v.ertek,
             TRIM(TRAILING FROM l.mozgas_minosito_kod) AS movement
      FROM {_DOCUMENT_VALUES_JOIN_SQL} AND v.bznarttps_id = {BOOK_VALUE}) book_values
WHERE movement IN {GRILL_MOVEMENTS}
GROUP BY timed, egyseg_kod, movement
"""

_MEASURE_SUMS_SQL = ", ".join(
    f"SUM(CASE WHEN type_kod = '{doc_type}' AND price_type = {price_type} THEN {amount_col} END) AS {name}"
    for name, (doc_type, price_type, amount_col) in LOGISTICS_MEASURES.items()
)

_DAILY_LOGISTICS_SQL = f"""
SELECT datum, {_MEASURE_SUMS_SQL}
FROM (SELECT CAST(d.bizonylat_datum AS DATE) AS datum, TRIM(TRAILING FROM kind.kod) AS type_kod,
             v.bznarttps_id AS price_type, v.ertek, l.mennyiseg
      FROM bznarttps price, bzntpshis kind, {_DOCUMENT_VALUES_JOIN_SQL}
        AND price.id = v.bznarttps_id AND kind.id = d.bzntpshis_id
        AND d.bizonylat_datum IS NOT NULL) typed_values
GROUP BY datum
"""


def product_rows(source: DatabaseSource) -> DataFrame:
    schema = make_schema(
        cikk_id=LONG, kod=STRING, nev=STRING, mny_kod=STRING, afa_id=LONG
    )
    return source.query(_PRODUCT_ROWS_SQL, schema, "cikk_id", ids_of="cik")


def fed_codes(source: DatabaseSource) -> DataFrame:
    schema = make_schema(cik_id=LONG, cikmny_id=LONG, kpc_id=LONG, kod=STRING)
    return source.query(_FEED_CODES_SQL, schema, "cikmny_id", ids_of="cikmny")


def ban_rows(source: DatabaseSource) -> DataFrame:
    schema = make_schema(tiltas_id=LONG, cik_id=LONG, uzf_id=LONG, nev=STRING)
    return source.query(_BAN_ROWS_SQL, schema, "tiltas_id", ids_of="cikuzf")


def grill_purchases(source: DatabaseSource) -> DataFrame:
    schema = make_schema(
        datum=DATE, egyseg_kod=STRING, ertek=TOTAL, mozgas_minosito_kod=STRING
    )
    return source.query(_GRILL_PURCHASES_SQL, schema)


def logistics_days(source: DatabaseSource) -> DataFrame:
    schema = make_schema(datum=DATE, **dict.fromkeys(LOGISTICS_MEASURES, TOTAL))
    return source.query(_DAILY_LOGISTICS_SQL, schema)
