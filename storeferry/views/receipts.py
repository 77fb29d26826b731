"""Receipt line views. The source holds every delivery: duplicates, resends and corrections."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeferry.functions.dates import LOOKBACK_DAYS, day_of
from storeferry.operators.ranking import get_earliest_rows, get_latest_rows
from storeferry.schemas import LINE_KEY, RECEIPT_KEY, SALE_COLUMNS, STORE_KEY
from storeferry.sources.backoffice import Source


def site_receipts(source: Source, site: str) -> DataFrame:
    """Return all deliveries for ``site``, renaming ``trx_id`` to ``id`` to match the targets."""
    return source.at_site(site).table("blokk_tet").withColumnRenamed("trx_id", "id")


def current_lines(source: Source) -> DataFrame:
    """Return the latest version of each receipt line."""
    if source.current_lines is not None:
        return source.current_lines
    return get_latest_rows(source.table("blokk_tet"), LINE_KEY, "recorded_at")


def get_first_deliveries(source: Source) -> DataFrame:
    """Return the earliest version of each receipt line."""
    return get_earliest_rows(source.table("blokk_tet"), LINE_KEY, "recorded_at")


def basket_items(source: Source) -> DataFrame:
    """Return distinct pairs of receipt key (``basket``) and sold product code (``item``)."""
    sales_df = (
        current_lines(source).where("menny > 0").dropna(subset=[*RECEIPT_KEY, "arukod"])
    )
    # Strings group and sort much faster than structs. The length prevents site/store collisions.
    basket_key = F.concat_ws(
        "/", "sorszam", "pt_gep", F.unix_date("datum"), F.length("site"), *STORE_KEY
    )
    return sales_df.select(
        basket_key.alias("basket"), F.col("arukod").alias("item")
    ).distinct()


def lag_days() -> Column:
    """Return the calendar days from sale to arrival; negative for future-dated sales."""
    return F.datediff(day_of("recorded_at"), "datum")


def is_late(lookback_days: int = LOOKBACK_DAYS) -> Column:
    """Return a predicate matching rows that were older than the lookback window on arrival."""
    return lag_days() > lookback_days


def is_on_time(lookback_days: int = LOOKBACK_DAYS) -> Column:
    """Return a predicate matching rows that were within the lookback window on arrival."""
    return lag_days().between(0, lookback_days)


# DuckDB SQL equivalents of these views, used in the reference queries that jobs are tested against.

SALE_COLUMNS_SQL = ", ".join(SALE_COLUMNS)

CURRENT_LINES_SQL = """
SELECT * FROM blokk_tet
QUALIFY row_number() OVER (PARTITION BY site, trx_id ORDER BY recorded_at DESC) = 1
"""

FIRST_DELIVERIES_SQL = """
SELECT *, recorded_at::DATE - datum AS lag_days FROM blokk_tet
QUALIFY row_number() OVER (PARTITION BY site, trx_id ORDER BY recorded_at) = 1
"""
