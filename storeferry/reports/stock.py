"""Reports on stock documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storeferry.functions.amounts import safe_divide, total, sum_or_zero
from storeferry.functions.dates import day_of, month_start, week_start
from storeferry.operators.subtotals import cube_by_month_and_store
from storeferry.schemas import (
    BOOK_VALUE,
    GOODS_IN,
    GOODS_OUT,
    GROSS_VALUE,
    MAIN_SITE,
    NET_VALUE,
    TOTAL,
)
from storeferry.sources.backoffice import SourceLike, open_source
from storeferry.views import documents
from storeferry.views.documents import (
    GRILL_VALUES_SQL,
    LOGISTICS_SUMS_SQL,
    LOGISTICS_VALUES_SQL,
    TYPED_VALUES_SQL,
)
from storeferry.views.receipts import CURRENT_LINES_SQL, current_lines

_PRICE_TYPE_IDS = {
    "book_value": BOOK_VALUE,
    "net_value": NET_VALUE,
    "gross_value": GROSS_VALUE,
}


def compute_document_totals(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return one row per stock document with its quantity and its book, net and gross values.

    Values are aggregated per line, and lines per document, before joining to avoid double counting.
    """
    source = open_source(spark, source)
    price_type = F.col("bznarttps_id")
    line_values = (
        source.table("bzntetart")
        .where(price_type.isin(*_PRICE_TYPE_IDS.values()))
        .groupBy(F.col("bzntet_id").alias("id"))
        .agg(
            *(
                F.sum(_value_if(price_type == code)).alias(name)
                for name, code in _PRICE_TYPE_IDS.items()
            )
        )
    )
    totals = (
        source.table("bzntet")
        .join(line_values, "id", "left")
        .groupBy("bzn_id")
        .agg(
            F.count("*").alias("line_count"),
            total("mennyiseg").alias("quantity"),
            *(total(name).alias(name) for name in _PRICE_TYPE_IDS),
            F.count_if(F.greatest(*map(F.isnull, _PRICE_TYPE_IDS))).alias(
                "incomplete_lines"
            ),
        )
    )
    headers = source.table("bzn").join(
        documents.get_document_types(source), "bzntpshis_id", "left"
    )
    headers = headers.select(
        F.col("id").alias("bzn_id"),
        day_of("bizonylat_datum").alias("datum"),
        "egyseg_kod",
        "type_kod",
    )
    return headers.join(totals, "bzn_id", "left").fillna(
        0, ["line_count", "incomplete_lines"]
    )


def compute_logistics_subtotals(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Aggregate the logistics measures by month and store, by month, by store and overall."""
    values = documents.get_logistics_values(open_source(spark, source))
    aggs = documents.build_logistics_sums()
    monthly_df = values.groupBy(
        month_start("datum").alias("month_start"), "egyseg_kod"
    ).agg(*aggs)
    return cube_by_month_and_store(monthly_df, "month_start", "egyseg_kod", *aggs)


def compute_stock_value_balance(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Compute each store's daily inbound and outbound book value and its running balance."""
    source = open_source(spark, source)
    doc_type = F.col("type_kod")
    movement_types = documents.get_document_types(source).where(
        doc_type.isin(GOODS_IN, GOODS_OUT)
    )
    daily_totals = (
        documents.get_document_values(source)
        .where((F.col("bznarttps_id") == BOOK_VALUE) & F.isnotnull("bizonylat_datum"))
        .join(movement_types, "bzntpshis_id")
        .groupBy("egyseg_kod", "datum")
        .agg(
            sum_or_zero(_value_if(doc_type == GOODS_IN)).alias("value_in"),
            sum_or_zero(_value_if(doc_type == GOODS_OUT)).alias("value_out"),
        )
    )
    cumulative_window = Window.partitionBy("egyseg_kod").orderBy("datum")
    balance = F.sum(F.col("value_in") - F.col("value_out")).over(cumulative_window)
    return daily_totals.withColumn("balance", balance.cast(TOTAL))


def grill_share_of_turnover(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Compute each store's weekly grill purchases as a share of its main-site net turnover."""
    source = open_source(spark, source)
    purchases = documents.grill_purchases(source).withColumnRenamed(
        "egyseg_kod", "egyseg"
    )
    sales = current_lines(source.at_site(MAIN_SITE)).select(
        "egyseg", "datum", "nteny_ert"
    )
    return (
        purchases.unionByName(sales, allowMissingColumns=True)
        .dropna(subset=["egyseg", "datum"])
        .groupBy(
            F.rtrim("egyseg").alias("egyseg"), week_start("datum").alias("week_start")
        )
        .agg(
            total("ertek").alias("purchase_value"),
            total("nteny_ert").alias("net_turnover"),
        )
        .withColumn(
            "purchase_share",
            safe_divide(F.col("purchase_value"), F.col("net_turnover")),
        )
    )


def _value_if(condition: Column) -> Column:
    return F.when(condition, F.col("ertek"))


# DuckDB reference queries that the tests use to verify the jobs above.

DOCUMENT_TOTALS_SQL = """
WITH valued AS (SELECT line.bzn_id, v.* FROM bzntetart v JOIN bzntet line ON line.id = v.bzntet_id),
complete AS (
    SELECT bzntet_id FROM bzntetart WHERE ertek IS NOT NULL AND bznarttps_id BETWEEN 17 AND 19
    GROUP BY 1 HAVING count(DISTINCT bznarttps_id) = 3)
SELECT d.id AS bzn_id, d.bizonylat_datum::DATE AS datum, d.egyseg_kod,
    (SELECT rtrim(kod, ' ') FROM code_lists l
     WHERE list_name = 'bzntpshis' AND l.id = d.bzntpshis_id) AS type_kod,
    (SELECT count(*) FROM bzntet l WHERE l.bzn_id = d.id) AS line_count,
    (SELECT sum(mennyiseg)::DECIMAL(28,4) FROM bzntet l WHERE l.bzn_id = d.id) AS quantity,
    (SELECT sum(ertek)::DECIMAL(28,4) FROM valued v
     WHERE v.bzn_id = d.id AND bznarttps_id = 17) AS book_value,
    (SELECT sum(ertek)::DECIMAL(28,4) FROM valued v
     WHERE v.bzn_id = d.id AND bznarttps_id = 18) AS net_value,
    (SELECT sum(ertek)::DECIMAL(28,4) FROM valued v
     WHERE v.bzn_id = d.id AND bznarttps_id = 19) AS gross_value,
    (SELECT count(*) FROM bzntet l
     WHERE l.bzn_id = d.id AND l.id NOT IN (FROM complete)) AS incomplete_lines
FROM bzn d
"""

LOGISTICS_SUBTOTALS_SQL = f"""
SELECT grain, if(grain LIKE 'month%', date_trunc('month', datum)::DATE, NULL) AS month_start,
       if(grain LIKE '%store', v.egyseg_kod, NULL) AS egyseg_kod, {LOGISTICS_SUMS_SQL}
FROM ({LOGISTICS_VALUES_SQL}) v, unnest(['month_store', 'month', 'store', 'total']) grains(grain)
GROUP BY 1, 2, 3
"""

STOCK_BALANCE_SQL = f"""
WITH days AS (
    SELECT egyseg_kod, datum,
           coalesce(sum(ertek) FILTER (type_kod = 'BEVGYAR'), 0)::DECIMAL(28,4) AS value_in,
           coalesce(sum(ertek) FILTER (type_kod = 'KIADGYAR'), 0)::DECIMAL(28,4) AS value_out
    FROM ({TYPED_VALUES_SQL}) WHERE bznarttps_id = 17 AND type_kod IN ('BEVGYAR', 'KIADGYAR')
    GROUP BY ALL)
SELECT *, (SELECT sum(e.value_in - e.value_out)::DECIMAL(28,4) FROM days e
           WHERE e.egyseg_kod IS NOT DISTINCT FROM d.egyseg_kod AND e.datum <= d.datum) AS balance
FROM days d
"""

GRILL_SHARE_SQL = f"""
WITH purchases AS (
    SELECT egyseg_kod AS egyseg, date_trunc('week', datum)::DATE AS week_start,
           sum(ertek)::DECIMAL(28,4) AS purchase_value
    FROM ({GRILL_VALUES_SQL}) GROUP BY 1, 2),
sales AS (
    SELECT rtrim(egyseg, ' ') AS egyseg, date_trunc('week', datum)::DATE AS week_start,
           sum(nteny_ert)::DECIMAL(28,4) AS net_turnover
    FROM ({CURRENT_LINES_SQL}) WHERE site = 'main' GROUP BY 1, 2)
SELECT *, purchase_value::DOUBLE / nullif(net_turnover, 0)::DOUBLE AS purchase_share
FROM purchases FULL JOIN sales USING (egyseg, week_start)
WHERE egyseg IS NOT NULL AND week_start IS NOT NULL
"""
