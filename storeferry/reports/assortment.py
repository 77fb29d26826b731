"""Product margin, turnover and price reports, based on the latest version of each receipt line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storeferry.functions.amounts import safe_divide, total
from storeferry.functions.dates import month_start
from storeferry.operators.ranking import get_top_n_per_group, with_running_totals
from storeferry.operators.sequences import with_island_ids
from storeferry.schemas import STORE_KEY, TOTAL
from storeferry.sources.backoffice import SourceLike, open_source
from storeferry.views.receipts import CURRENT_LINES_SQL, current_lines


def get_top_products_by_margin(
    spark: SparkSession, source: SourceLike, top_n: int = 10
) -> DataFrame:
    """Return the top products per store and month by margin (net value paid minus book value)."""
    group_keys = [*STORE_KEY, "month_start"]
    margins_df = (
        current_lines(open_source(spark, source))
        .dropna(subset=["egyseg", "datum", "arukod", "nteny_ert", "nyilv_ert"])
        .withColumn("month_start", month_start("datum"))
        .groupBy(*group_keys, "arukod")
        .agg(
            total("nteny_ert").alias("net"),
            (total("nteny_ert") - total("nyilv_ert")).cast(TOTAL).alias("margin"),
        )
    )
    top_df = get_top_n_per_group(
        margins_df, group_keys, [F.desc("margin"), "arukod"], top_n
    )
    margin_rate = safe_divide(F.col("margin"), F.col("net")).alias("margin_rate")
    return top_df.select(*group_keys, "rank_no", "arukod", "net", "margin", margin_rate)


def classify_products_abc(
    spark: SparkSession, source: SourceLike, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank products by turnover and assign ABC classes by the share of higher-ranked products."""
    sales_df = (
        current_lines(open_source(spark, source))
        .where("arukod IS NOT NULL")
        .groupBy("arukod")
        .agg(total("bteny_ert").alias("gross"))
        .where("gross > 0")
    )
    ranked_df = with_running_totals(
        sales_df, [F.desc("gross"), "arukod"], rank_no=F.lit(1), so_far=F.col("gross")
    )
    preceding_gross = F.col("so_far") - F.col("gross")
    total_gross = F.col("final_so_far")
    abc_class = (
        F.when(preceding_gross * 100 < total_gross * a_percent, "A")
        .when(preceding_gross * 100 < total_gross * b_percent, "B")
        .otherwise("C")
    )
    cumulative_share = safe_divide(F.col("so_far"), total_gross).alias(
        "cumulative_share"
    )
    return ranked_df.select(
        "arukod", "gross", "rank_no", cumulative_share, abc_class.alias("abc_class")
    )


def build_list_price_history(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Derive each product's periods of constant list price from the receipt lines.

    The daily price is the most frequent one on that day's lines; ties go to the lowest price.
    """
    daily_prices_df = (
        current_lines(open_source(spark, source))
        .dropna(subset=["arukod", "datum", "bfogy_ar"])
        .groupBy("arukod", "datum", "bfogy_ar")
        .count()
        .groupBy("arukod", "datum")
        .agg(
            F.min_by("bfogy_ar", F.struct(-F.col("count"), "bfogy_ar")).alias("price"),
            F.sum("count").alias("lines"),
        )
    )
    product_window = Window.partitionBy("arukod")
    is_same_price = F.col("price") == F.lag("price").over(
        product_window.orderBy("datum")
    )
    periods_df = (
        with_island_ids(daily_prices_df, ["arukod"], ["datum"], is_same_price)
        .groupBy("arukod", "run", "price")
        .agg(
            F.min("datum").alias("first_datum"),
            F.max("datum").alias("last_datum"),
            F.sum("lines").alias("line_count"),
        )
    )
    previous_price = (
        F.lag("price").over(product_window.orderBy("run")).alias("previous_price")
    )
    return periods_df.select(
        "arukod", "first_datum", "last_datum", "price", previous_price, "line_count"
    )


# Equivalent DuckDB queries, used as reference implementations in the tests.

TOP_MARGINS_SQL = f"""
WITH margins AS (
    SELECT site, egyseg, date_trunc('month', datum)::DATE AS month_start, arukod,
           sum(nteny_ert)::DECIMAL(28,4) AS net, sum(nteny_ert - nyilv_ert)::DECIMAL(28,4) AS margin
    FROM ({CURRENT_LINES_SQL})
    WHERE egyseg IS NOT NULL AND datum IS NOT NULL AND arukod IS NOT NULL
      AND nteny_ert IS NOT NULL AND nyilv_ert IS NOT NULL
    GROUP BY ALL)
SELECT site, egyseg, month_start,
       (row_number() OVER (PARTITION BY site, egyseg, month_start
                           ORDER BY margin DESC, arukod))::INT AS rank_no,
       arukod, net, margin, margin::DOUBLE / nullif(net, 0)::DOUBLE AS margin_rate
FROM margins QUALIFY rank_no <= 10
"""

ABC_CLASSES_SQL = f"""
WITH sold AS (
    SELECT arukod, sum(bteny_ert)::DECIMAL(28,4) AS gross FROM ({CURRENT_LINES_SQL})
    WHERE arukod IS NOT NULL GROUP BY 1 HAVING gross > 0),
ranked AS (
    SELECT *, row_number() OVER best AS rank_no, sum(gross) OVER best AS so_far,
           sum(gross) OVER () AS overall
    FROM sold WINDOW best AS (ORDER BY gross DESC, arukod))
SELECT arukod, gross, rank_no, so_far::DOUBLE / overall::DOUBLE AS cumulative_share,
       CASE WHEN so_far - gross < 0.80 * overall THEN 'A'
            WHEN so_far - gross < 0.95 * overall THEN 'B' ELSE 'C' END AS abc_class
FROM ranked
"""

PRICE_PERIODS_SQL = f"""
WITH days AS (
    SELECT arukod, datum, bfogy_ar AS price,
           sum(count(*)) OVER (PARTITION BY arukod, datum) AS lines
    FROM ({CURRENT_LINES_SQL})
    WHERE arukod IS NOT NULL AND datum IS NOT NULL AND bfogy_ar IS NOT NULL
    GROUP BY arukod, datum, bfogy_ar
    QUALIFY row_number() OVER (PARTITION BY arukod, datum ORDER BY count(*) DESC, bfogy_ar) = 1),
runs AS (
    SELECT *, row_number() OVER (PARTITION BY arukod ORDER BY datum)
              - row_number() OVER (PARTITION BY arukod, price ORDER BY datum) AS run
    FROM days)
SELECT arukod, min(datum) AS first_datum, max(datum) AS last_datum, price,
       lag(price) OVER (PARTITION BY arukod ORDER BY min(datum)) AS previous_price,
       sum(lines)::BIGINT AS line_count
FROM runs GROUP BY arukod, price, run
"""
