"""Sales reports by line, receipt, store and category, using the latest version of each line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from storeferry.functions.amounts import total, sum_or_zero
from storeferry.functions.codes import ancestor_code, loyalty_card
from storeferry.functions.dates import DateWindow, month_start, week_start
from storeferry.schemas import (
    CATEGORY_LEVELS,
    BOOLEAN,
    LONG,
    RECEIPT_KEY,
    RECEIPTS_SCHEMA,
    STORE_KEY,
    STRING,
    TOTAL,
    make_schema,
)
from storeferry.sources.backoffice import Source, SourceLike, open_source
from storeferry.sources.tables import publish_table
from storeferry.views import products
from storeferry.views.products import (
    BAN_ROWS_SQL,
    PRODUCT_CATEGORIES_SQL,
    PRODUCTS_BY_CODE_SQL,
)
from storeferry.views.receipts import CURRENT_LINES_SQL, current_lines

FACTS_SCHEMA = StructType(
    [
        *(
            RECEIPTS_SCHEMA[c]
            for c in "site trx_id datum egyseg arukod menny bteny_ert".split()
        ),
        *make_schema(
            cik_id=LONG,
            product_nev=STRING,
            ccs_id=LONG,
            category_kod=STRING,
            banned=BOOLEAN,
        ),
    ]
)


def receipt_facts(source: Source) -> DataFrame:
    return products.with_product_attributes(current_lines(source), source).select(
        FACTS_SCHEMA.names
    )


def enrich_receipt_lines(
    spark: SparkSession, source: SourceLike, output_dir: str | None = None
) -> DataFrame:
    """Publish the fact table of receipt lines enriched with product, category and ban status."""
    facts = receipt_facts(open_source(spark, source))
    return publish_table(facts, "receipt_facts", output_dir, partition_by=["datum"])


def receipt_totals(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return one row per receipt with its line counts, value, discount and loyalty card."""
    lines = current_lines(open_source(spark, source)).dropna(subset=RECEIPT_KEY)
    # The card column forces a sort-based aggregation, which is fastest with receipt number first.
    receipts = lines.groupBy(*reversed(RECEIPT_KEY)).agg(
        F.count("*").alias("line_count"),
        F.count_distinct("arukod").alias("product_count"),
        F.count_if(F.col("menny") < 0).alias("return_lines"),
        total("bteny_ert").alias("gross"),
        total("nteny_ert").alias("net"),
        total("beng_ert").alias("discount"),
        F.max(loyalty_card()).alias("tvr_azon"),
    )
    return receipts.select(*RECEIPT_KEY, *receipts.columns[len(RECEIPT_KEY) :])


def compute_store_turnover_trend(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Compute daily store turnover with rolling 7-day, month-to-date and 7-day lagged values."""
    lines = current_lines(open_source(spark, source)).where("datum IS NOT NULL")
    daily_totals = lines.groupBy(*STORE_KEY, "datum").agg(
        sum_or_zero("bteny_ert").alias("gross"),
        F.count_distinct("pt_gep", "sorszam").alias("receipt_count"),
    )
    store_window = Window.partitionBy(*STORE_KEY).orderBy(F.unix_date("datum"))
    month_window = Window.partitionBy(*STORE_KEY, month_start("datum")).orderBy("datum")
    windows = {
        "gross_7_days": store_window.rangeBetween(-6, 0),
        "gross_month_to_date": month_window,
        "gross_week_before": store_window.rangeBetween(-7, -7),
    }
    sums = {
        name: F.sum("gross").over(window).cast(TOTAL)
        for name, window in windows.items()
    }
    return daily_totals.withColumns(sums)


def vat_summary(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Sum gross, net, VAT, discounts and returns per store, month and VAT rate.

    VAT is the amount charged (gross minus net) and is not recomputed from the rate.
    """
    lines = current_lines(open_source(spark, source))
    return (
        lines.dropna(subset=["datum", "bteny_ert", "nteny_ert"])
        .groupBy(
            *STORE_KEY, month_start("datum").alias("month_start"), "afa_kod", "afa_szaz"
        )
        .agg(
            F.count("*").alias("line_count"),
            total("bteny_ert").alias("gross"),
            total("nteny_ert").alias("net"),
            (total("bteny_ert") - total("nteny_ert")).cast(TOTAL).alias("vat"),
            sum_or_zero("beng_ert").alias("discount"),
            sum_or_zero(F.when(F.col("menny") < 0, F.col("bteny_ert"))).alias(
                "returned_gross"
            ),
        )
    )


def compute_category_turnover(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Compute monthly turnover at each category level, grouping uncategorized sales under null.

    Lines are aggregated per product before the join, and per category before exploding the levels.
    """
    source = open_source(spark, source)
    aggs = [
        F.sum("line_count").alias("line_count"),
        total("gross").alias("gross"),
        total("net").alias("net"),
    ]
    product_totals = (
        current_lines(source)
        .where("datum IS NOT NULL")
        .selectExpr(
            "datum",
            "arukod",
            "1 AS line_count",
            "bteny_ert AS gross",
            "nteny_ert AS net",
        )
        .groupBy(month_start("datum").alias("month_start"), "arukod")
        .agg(*aggs)
    )
    category = ancestor_code("category_kod", F.col("level_no")).alias("category_kod")
    return (
        product_totals.join(
            products.get_products_with_categories(source), "arukod", "left"
        )
        .groupBy("month_start", "category_kod")
        .agg(*aggs)
        .withColumn("level_no", F.explode(F.sequence(F.lit(1), F.lit(CATEGORY_LEVELS))))
        .groupBy("month_start", "level_no", category)
        .agg(*aggs)
    )


def compute_banned_product_turnover(
    spark: SparkSession, source: SourceLike
) -> DataFrame:
    """Compute turnover and first and last sale dates of banned products per store and ban type."""
    source = open_source(spark, source)
    product_sales = (
        current_lines(source)
        .groupBy(*STORE_KEY, "arukod")
        .agg(
            F.count("*").alias("lines"),
            F.sum("bteny_ert").alias("gross"),
            F.min("datum").alias("first_datum"),
            F.max("datum").alias("last_datum"),
        )
    )
    return (
        product_sales.join(products.get_bans_by_code(source), "arukod")
        .groupBy("uzf_id", *STORE_KEY, "nev")
        .agg(
            F.sum("lines").alias("line_count"),
            F.count("*").alias("product_count"),
            total("gross").alias("gross"),
            F.min("first_datum").alias("first_datum"),
            F.max("last_datum").alias("last_datum"),
        )
    )


def loyalty_cohorts(
    spark: SparkSession, source: SourceLike, period: DateWindow
) -> DataFrame:
    """Compute weekly retention and spend of loyalty cards by first purchase week in ``period``."""
    card_weeks = (
        current_lines(open_source(spark, source))
        .where(period.contains("datum"))
        .where(loyalty_card().isNotNull())
        .groupBy("tvr_azon", week_start("datum").alias("week"))
        .agg(F.sum("bteny_ert").alias("gross"))
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy("tvr_azon")))
    )
    week_no = (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_no")
    cohort_activity = card_weeks.groupBy("cohort_week", week_no).agg(
        F.count("*").alias("active_cards"), total("gross").alias("gross")
    )
    # Every card is active in its cohort's first week, so the maximum is the cohort size.
    cohort_size = F.max("active_cards").over(Window.partitionBy("cohort_week"))
    return cohort_activity.withColumn("retention", F.col("active_cards") / cohort_size)


# DuckDB reference queries that the tests use to verify the jobs above.

_CATEGORIZED_LINES_SQL = f"""
FROM ({CURRENT_LINES_SQL})
LEFT JOIN ({PRODUCTS_BY_CODE_SQL}) USING (arukod)
LEFT JOIN ({PRODUCT_CATEGORIES_SQL}) USING (cik_id)
"""

RECEIPT_FACTS_SQL = f"""
SELECT site, trx_id, datum, egyseg, arukod, menny, bteny_ert, cik_id, product_nev, ccs_id,
       category_kod, EXISTS (FROM cikuzf b WHERE b.cik_id = line.cik_id) AS banned
FROM ({_CATEGORIZED_LINES_SQL}) line
"""

RECEIPT_TOTALS_SQL = f"""
SELECT site, egyseg, pt_gep, datum, sorszam, count(*) AS line_count,
       count(DISTINCT arukod) AS product_count, count(*) FILTER (menny < 0) AS return_lines,
       sum(bteny_ert)::DECIMAL(28,4) AS gross, sum(nteny_ert)::DECIMAL(28,4) AS net,
       sum(beng_ert)::DECIMAL(28,4) AS discount, max(nullif(tvr_azon, '')) AS tvr_azon
FROM ({CURRENT_LINES_SQL})
WHERE egyseg IS NOT NULL AND pt_gep IS NOT NULL AND datum IS NOT NULL AND sorszam IS NOT NULL
GROUP BY 1, 2, 3, 4, 5
"""

TURNOVER_TREND_SQL = f"""
WITH days AS (
    SELECT site, egyseg, datum, coalesce(sum(bteny_ert), 0)::DECIMAL(28,4) AS gross,
           count(DISTINCT pt_gep || '/' || sorszam) AS receipt_count
    FROM ({CURRENT_LINES_SQL}) WHERE datum IS NOT NULL GROUP BY ALL)
SELECT d.*, (sum(e.gross) FILTER (e.datum > d.datum - 7))::DECIMAL(28,4) AS gross_7_days,
       (sum(e.gross) FILTER (e.datum >= date_trunc('month', d.datum)))::DECIMAL(28,4)
           AS gross_month_to_date,
       max(e.gross) FILTER (e.datum = d.datum - 7) AS gross_week_before
FROM days d JOIN days e
  ON e.site = d.site AND e.egyseg IS NOT DISTINCT FROM d.egyseg AND e.datum <= d.datum
GROUP BY ALL
"""

VAT_SUMMARY_SQL = f"""
SELECT site, egyseg, date_trunc('month', datum)::DATE AS month_start, afa_kod, afa_szaz,
       count(*) AS line_count, sum(bteny_ert)::DECIMAL(28,4) AS gross,
       sum(nteny_ert)::DECIMAL(28,4) AS net, sum(bteny_ert - nteny_ert)::DECIMAL(28,4) AS vat,
       coalesce(sum(beng_ert), 0)::DECIMAL(28,4) AS discount,
       coalesce(sum(bteny_ert) FILTER (menny < 0), 0)::DECIMAL(28,4) AS returned_gross
FROM ({CURRENT_LINES_SQL})
WHERE datum IS NOT NULL AND bteny_ert IS NOT NULL AND nteny_ert IS NOT NULL GROUP BY ALL
"""

CATEGORY_TURNOVER_SQL = f"""
SELECT date_trunc('month', datum)::DATE AS month_start, n::INT AS level_no,
       if(length(line.category_kod) >= 2 * n, line.category_kod[1:2 * n], NULL) AS category_kod,
       count(*) AS line_count, sum(bteny_ert)::DECIMAL(28,4) AS gross,
       sum(nteny_ert)::DECIMAL(28,4) AS net
FROM ({_CATEGORIZED_LINES_SQL}) line, generate_series(1, 5) levels(n)
WHERE datum IS NOT NULL GROUP BY 1, 2, 3
"""

BANNED_TURNOVER_SQL = f"""
SELECT uzf_id, site, egyseg, nev, count(*) AS line_count, count(DISTINCT cik_id) AS product_count,
       sum(bteny_ert)::DECIMAL(28,4) AS gross, min(datum) AS first_datum, max(datum) AS last_datum
FROM ({CURRENT_LINES_SQL}) JOIN ({PRODUCTS_BY_CODE_SQL}) USING (arukod)
JOIN (SELECT DISTINCT cik_id, uzf_id, nev FROM ({BAN_ROWS_SQL})) USING (cik_id)
GROUP BY ALL
"""

LOYALTY_COHORTS_SQL = f"""
WITH lines AS (
    SELECT *, date_trunc('week', min(datum) OVER (PARTITION BY tvr_azon))::DATE AS cohort_week
    FROM ({CURRENT_LINES_SQL})
    WHERE tvr_azon <> '' AND datum BETWEEN DATE '2024-01-01' AND DATE '2024-04-30'),
cohorts AS (SELECT cohort_week, count(DISTINCT tvr_azon) AS cards FROM lines GROUP BY 1)
SELECT cohort_week, ((datum - cohort_week) // 7)::INT AS week_no,
       count(DISTINCT tvr_azon) AS active_cards, sum(bteny_ert)::DECIMAL(28,4) AS gross,
       active_cards / max(cards) AS retention
FROM lines JOIN cohorts USING (cohort_week) GROUP BY 1, 2
"""
