"""Source high-water marks, expected cursor positions and statistics to plan and validate runs."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeferry.functions.dates import (
    LOOKBACK_DAYS,
    ONE_DAY,
    DateWindow,
    before_day,
    day_of,
    format_dotted,
)
from storeferry.plans import feeds
from storeferry.plans.cursors import Run
from storeferry.plans.sync import sync
from storeferry.sources.backoffice import SourceLike, open_source
from storeferry.sources.warehouse import ParquetWarehouse
from storeferry.views import products
from storeferry.views.documents import GRILL_VALUES_SQL, LOGISTICS_VALUES_SQL
from storeferry.views.products import BAN_ROWS_SQL, PRODUCT_ROWS_SQL, UNIT_CODES_SQL


def get_max_source_ids(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return the max id of each master table with an unfiltered cursor, omitting empty tables."""
    source = open_source(spark, source)
    tables = dict.fromkeys(
        f.cursor.table for f in feeds.MASTER_FEEDS if not f.cursor.bounded_by
    )
    return _union_by_name(
        _get_max_id_row(source.table(table)).select(
            F.lit(table).alias("source_table"), "id"
        )
        for table in tables
    )


def get_max_filtered_ids(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return the max id of each feed whose upper bound comes from a subset of its table.

    Categories are filtered to the leaf level, and receipts to the feed's site.
    """
    source, cursor = open_source(spark, source), feeds.CATEGORIES.cursor
    feed_dfs = {feed.name: feed.extract(source) for feed in feeds.RECEIPT_FEEDS}
    feed_dfs[feeds.CATEGORIES.name] = source.table(cursor.table).where(
        cursor.bounded_by
    )
    return _union_by_name(
        _get_max_id_row(df).select(F.lit(name).alias("feed"), "id")
        for name, df in feed_dfs.items()
    )


def get_final_id_cursors(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return the final cursor of each join-based master feed, or 0 if it loads nothing.

    Joins drop rows, so this can be lower than the source's max id. A feed that has reached this
    high-water mark has nothing left to load, even if it is reported as lagging.
    """
    source = open_source(spark, source)
    return _union_by_name(
        feed.extract(source).agg(
            F.lit(feed.name).alias("feed"),
            F.greatest(F.max(feed.cursor.target_column), F.lit(0)).alias("hwm_id"),
        )
        for feed in (feeds.PRODUCTS, feeds.BARCODES, feeds.BANS)
    )


def get_final_day_cursors(
    spark: SparkSession, source: SourceLike, period: DateWindow
) -> DataFrame:
    """Return each day feed's final cursor: its latest closed day with rows as of ``period.end``."""
    is_closed = before_day("bizonylat_datum", period.end)
    source = open_source(spark, source).recorded_by(period.end).where("bzn", is_closed)
    return _union_by_name(
        feed.extract(source).agg(
            F.lit(feed.name).alias("feed"), F.max("datum").alias("hwm_date")
        )
        for feed in feeds.DAY_FEEDS
    )


def get_barcode_watermarks(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return the cursor at which each product's barcodes are fully loaded, or 0 if it has none."""
    source = open_source(spark, source)
    barcodes = products.barcode_rows(source).groupBy(F.col("arukod_id").alias("id"))
    max_unit_ids = barcodes.agg(F.max("cikmny_id").alias("unit"))
    joined = source.table("cik").join(max_unit_ids, "id", "left")
    return joined.select(
        F.col("id").alias("cik_id"), F.zeroifnull("unit").alias("last_unit_id")
    )


def count_target_rows(
    spark: SparkSession, source: SourceLike, output_dir: str | None = None
) -> DataFrame:
    """Sync the master data, then count rows in all ten targets, including any not yet created."""
    warehouse = ParquetWarehouse.at(spark, output_dir)
    sync(open_source(spark, source), warehouse, Run(), feeds.MASTER_FEEDS)
    return _union_by_name(
        warehouse.table(feed.target)
        .read()
        .agg(F.lit(feed.name).alias("target"), F.count("*").alias("row_count"))
        for feed in feeds.ALL_FEEDS
    )


def build_run_calendar(
    spark: SparkSession, source: SourceLike, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Return the run's date boundaries and row count for each day on which receipts arrived."""
    receipts = open_source(spark, source).table("blokk_tet")
    return (
        receipts.groupBy(day_of("recorded_at").alias("run_day"))
        .count()
        .select(
            "run_day",
            F.date_sub("run_day", lookback_days).alias("window_start"),
            F.date_sub("run_day", 1).alias("last_closed_day"),
            F.date_add("run_day", 1).alias("next_run_day"),
            F.col("count").alias("rows_arrived"),
        )
    )


def format_sale_dates(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return each sale date in the dotted format used by date-range runs, with its row count."""
    daily_counts = (
        open_source(spark, source).table("blokk_tet").groupBy("datum").count()
    )
    return daily_counts.select(
        "datum",
        format_dotted("datum").alias("datum_text"),
        F.col("count").alias("row_count"),
    )


def window_extents(
    spark: SparkSession,
    source: SourceLike,
    period: DateWindow,
    lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Return lookback window id bounds and counts per site and run day, for partitioning extracts.

    Run days range from the last whose window ends before the period to the first whose window
    starts after it. Rows are pre-aggregated by day before being exploded across the windows.
    """
    run_days = DateWindow(
        period.start - ONE_DAY, period.end + (lookback_days + 1) * ONE_DAY
    )
    sale_days = DateWindow(run_days.start - lookback_days * ONE_DAY, run_days.end)
    source = open_source(spark, source)
    sites = source.table("blokk_tet").select("site").distinct()
    rows = source.where("blokk_tet", sale_days.contains("datum")).table("blokk_tet")
    daily_stats = rows.groupBy("site", "datum").agg(
        F.min("trx_id").alias("min_id"),
        F.max("trx_id").alias("max_id"),
        F.count("*").alias("rows"),
    )

    # When a line has several dates, count each date only once the previous one has left the
    # lookback window. This keeps the distinct line counts additive.
    dates = rows.groupBy("site", "trx_id").agg(
        F.sort_array(F.collect_set("datum")).alias("dates")
    )
    prev_date_expiry = F.date_add(F.get("dates", F.col("place") - 1), lookback_days + 1)
    line_counts = (
        dates.select("site", "dates", F.posexplode("dates").alias("place", "datum"))
        .groupBy(
            "site", "datum", F.greatest("datum", prev_date_expiry).alias("first_run")
        )
        .agg(F.count("*").alias("lines"))
    )

    last_run = F.date_add("datum", lookback_days)
    exploded_dfs = [
        daily_stats.withColumn("run_day", F.explode(F.sequence("datum", last_run))),
        line_counts.withColumn("run_day", F.explode(F.sequence("first_run", last_run))),
        sites.withColumn("run_day", run_days.each_day()),
    ]
    return (
        _union_by_name(exploded_dfs)
        .where(run_days.contains("run_day"))
        .groupBy("site", "run_day")
        .agg(
            F.date_sub("run_day", lookback_days).alias("window_start"),
            F.min("min_id").alias("min_id"),
            F.max("max_id").alias("max_id"),
            F.zeroifnull(F.sum("rows")).alias("row_count"),
            F.zeroifnull(F.sum("lines")).alias("line_count"),
        )
    )


def _get_max_id_row(df: DataFrame) -> DataFrame:
    return df.orderBy(F.desc("id")).limit(1)


def _union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


# Equivalent DuckDB queries, used as the expected results in tests.

MAX_SOURCE_IDS_SQL = """
SELECT source_table, max(id) AS id FROM (
    SELECT 'cik' AS source_table, id FROM cik UNION ALL SELECT 'cikmny', id FROM cikmny
    UNION ALL SELECT 'cikuzf', id FROM cikuzf UNION ALL SELECT 'ccscik', id FROM ccscik)
GROUP BY source_table
"""

MAX_FILTERED_IDS_SQL = """
SELECT feed, max(id) AS id FROM (
    SELECT 'nomenklatura' AS feed, id FROM ccs WHERE hierarchia_szint = 5
    UNION ALL SELECT 'blokk', trx_id FROM blokk_tet WHERE site = 'main'
    UNION ALL SELECT 'trafik_blokk', trx_id FROM blokk_tet WHERE site = 'trafik')
GROUP BY feed
"""

FINAL_ID_CURSORS_SQL = f"""
SELECT 'cikk' AS feed, greatest(max(cikk_id), 0) AS hwm_id FROM ({PRODUCT_ROWS_SQL})
UNION ALL SELECT 'ean', greatest(max(cikmny_id), 0) FROM ({UNIT_CODES_SQL}) WHERE kpc_id = 3
UNION ALL SELECT 'tiltas', greatest(max(tiltas_id), 0) FROM ({BAN_ROWS_SQL})
"""

FINAL_DAY_CURSORS_SQL = f"""
SELECT 'grill_besz' AS feed, max(datum) AS hwm_date FROM ({GRILL_VALUES_SQL})
WHERE datum < DATE '2024-04-30' AND recorded_at::DATE <= DATE '2024-04-30'
UNION ALL SELECT 'logisztika', max(datum) FROM ({LOGISTICS_VALUES_SQL})
WHERE datum < DATE '2024-04-30' AND recorded_at::DATE <= DATE '2024-04-30'
"""

BARCODE_WATERMARKS_SQL = f"""
SELECT cik.id AS cik_id, coalesce(max(c.cikmny_id), 0) AS last_unit_id
FROM cik LEFT JOIN ({UNIT_CODES_SQL}) c ON c.cik_id = cik.id AND c.kpc_id = 3 GROUP BY cik.id
"""

TARGET_ROW_COUNTS_SQL = f"""
SELECT 'cikk' AS target, count(*) AS row_count FROM ({PRODUCT_ROWS_SQL}) WHERE cikk_id > 0
UNION ALL SELECT 'ean', count(*) FROM ({UNIT_CODES_SQL}) WHERE cikmny_id > 0 AND kpc_id = 3
UNION ALL SELECT 'taltos', count(*) FROM ({UNIT_CODES_SQL}) WHERE cikmny_id > 0 AND kpc_id = 10
UNION ALL SELECT 'tiltas', count(*) FROM ({BAN_ROWS_SQL}) WHERE tiltas_id > 0
UNION ALL SELECT 'nomenklatura', count(*) FROM ccs
WHERE id BETWEEN 1 AND (SELECT max(id) FROM ccs WHERE hierarchia_szint = 5)
UNION ALL SELECT 'cikk_csoport', count(*) FROM ccscik WHERE id > 0
UNION ALL SELECT unnest(['blokk', 'trafik_blokk', 'grill_besz', 'logisztika']), 0
"""

RUN_CALENDAR_SQL = """
SELECT run_day, run_day - 5 AS window_start, run_day - 1 AS last_closed_day,
       run_day + 1 AS next_run_day, count(*) AS rows_arrived
FROM (SELECT recorded_at::DATE AS run_day FROM blokk_tet) GROUP BY run_day
"""

FORMATTED_SALE_DATES_SQL = """
SELECT datum, strftime(datum, '%Y.%m.%d') AS datum_text, count(*) AS row_count
FROM blokk_tet GROUP BY datum
"""

WINDOW_BOUNDS_SQL = """
WITH runs AS (
    SELECT site, day::DATE AS run_day, run_day - 5 AS window_start
    FROM (SELECT DISTINCT site FROM blokk_tet),
         generate_series(DATE '2023-12-31', DATE '2024-05-06', INTERVAL 1 DAY) days(day))
SELECT runs.*, min(trx_id) AS min_id, max(trx_id) AS max_id, count(trx_id) AS row_count,
       count(DISTINCT trx_id) AS line_count
FROM runs LEFT JOIN blokk_tet r ON r.site = runs.site AND r.datum BETWEEN window_start AND run_day
GROUP BY ALL
"""
