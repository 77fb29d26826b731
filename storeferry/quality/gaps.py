"""Completeness checks for the receipt data delivered by tills and stores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storeferry.functions.amounts import sum_or_zero
from storeferry.functions.dates import DateWindow
from storeferry.operators.sequences import find_sequence_gaps
from storeferry.schemas import STORE_KEY, TILL_KEY
from storeferry.sources.backoffice import SourceLike, open_source
from storeferry.views.receipts import CURRENT_LINES_SQL, current_lines


def find_receipt_serial_gaps(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return the ranges of receipt numbers missing from each till's sequence."""
    receipts_df = open_source(spark, source).table("blokk_tet").dropna(subset=TILL_KEY)
    gaps_df = find_sequence_gaps(receipts_df, TILL_KEY, "sorszam")
    return gaps_df.withColumn(
        "missing_count", F.expr("last_missing - first_missing + 1")
    )


def find_missing_store_days(
    spark: SparkSession, source: SourceLike, period: DateWindow
) -> DataFrame:
    """Return the days with no receipts between each store's first and last trading day.

    A missing day likely indicates data loss, unless the store is ``usually_closed`` on that
    weekday or few of the site's other stores traded.
    """
    receipts_df = (
        open_source(spark, source).table("blokk_tet").where(period.contains("datum"))
    )
    # The join would infer the null filter on site for one side only, preventing scan reuse.
    receipts_df = receipts_df.where("site IS NOT NULL AND egyseg IS NOT NULL")
    trading_days_df = receipts_df.select(*STORE_KEY, "datum").distinct()
    # The size of each collected list is bounded by the number of days in the period.
    stores_df = trading_days_df.groupBy(*STORE_KEY).agg(
        F.collect_list("datum").alias("days")
    )
    days, date_col = F.col("days"), F.col("datum")
    missing_days = F.array_except(
        F.sequence(F.array_min(days), F.array_max(days)), days
    )
    return (
        stores_df.withColumn("datum", F.explode(missing_days))
        .select(
            *STORE_KEY,
            date_col,
            F.forall(days, lambda day: F.weekday(day) != F.weekday(date_col)).alias(
                "usually_closed"
            ),
            F.array_max(F.filter(days, lambda day: day < date_col)).alias(
                "last_traded"
            ),
        )
        .join(
            trading_days_df.groupBy("site", "datum").count(), ["site", "datum"], "left"
        )
        .select(
            *STORE_KEY,
            date_col,
            "usually_closed",
            "last_traded",
            F.zeroifnull("count").alias("stores_trading"),
        )
    )


def detect_store_day_anomalies(
    spark: SparkSession, source: SourceLike, period: DateWindow, min_samples: int = 5
) -> DataFrame:
    """Score each store's daily turnover against its baseline for the same weekday.

    The score is the signed distance from the median in median absolute deviations (MAD), so a
    partially loaded day shows up as an outlier without skewing the baseline.
    """
    lines_df = current_lines(open_source(spark, source)).where(period.contains("datum"))
    by_store_day = lines_df.where("egyseg IS NOT NULL").groupBy(*STORE_KEY, "datum")
    weekday_window = Window.partitionBy(*STORE_KEY, "weekday")
    deviation = F.col("gross").cast("double") - F.col("usual_gross")
    score = F.when(
        F.count("*").over(weekday_window) >= min_samples,
        F.try_divide(deviation, F.col("spread")),
    )
    return (
        by_store_day.agg(sum_or_zero("bteny_ert").alias("gross"))
        .withColumn("weekday", F.weekday("datum"))
        .withColumn("usual_gross", F.median("gross").over(weekday_window))
        .withColumn("spread", F.median(F.abs(deviation)).over(weekday_window))
        .withColumn("score", score)
        .drop("weekday")
    )


# Equivalent DuckDB queries, used as reference implementations in the tests.

SERIAL_GAPS_SQL = """
SELECT site, egyseg, pt_gep,
       lag(sorszam) OVER (PARTITION BY site, egyseg, pt_gep ORDER BY sorszam) + 1 AS first_missing,
       sorszam - 1 AS last_missing, sorszam - first_missing AS missing_count
FROM blokk_tet WHERE egyseg IS NOT NULL AND pt_gep IS NOT NULL AND sorszam IS NOT NULL
QUALIFY missing_count > 0
"""

MISSING_STORE_DAYS_SQL = """
WITH traded AS (
    SELECT DISTINCT site, egyseg, datum FROM blokk_tet
    WHERE egyseg IS NOT NULL AND datum BETWEEN DATE '2024-01-01' AND DATE '2024-04-30'),
silent AS (
    SELECT site, egyseg,
           unnest(generate_series(min(datum), max(datum), INTERVAL 1 DAY))::DATE AS datum
    FROM traded GROUP BY site, egyseg
    EXCEPT FROM traded)
SELECT s.site, s.egyseg, s.datum, bool_and(isodow(t.datum) <> isodow(s.datum)) AS usually_closed,
       max(t.datum) FILTER (t.datum < s.datum) AS last_traded,
       (SELECT count(*) FROM traded o WHERE o.site = s.site AND o.datum = s.datum) AS stores_trading
FROM silent s JOIN traded t ON t.site = s.site AND t.egyseg = s.egyseg
GROUP BY s.site, s.egyseg, s.datum
"""

STORE_DAY_ANOMALIES_SQL = f"""
WITH days AS (
    SELECT site, egyseg, datum, coalesce(sum(bteny_ert), 0)::DECIMAL(28,4) AS gross
    FROM ({CURRENT_LINES_SQL})
    WHERE egyseg IS NOT NULL AND datum BETWEEN DATE '2024-01-01' AND DATE '2024-04-30'
    GROUP BY ALL),
usual AS (
    SELECT *, median(gross::DOUBLE) OVER (PARTITION BY site, egyseg, isodow(datum)) AS usual_gross
    FROM days)
SELECT *, median(abs(gross - usual_gross)) OVER peers AS spread,
       if(spread > 0 AND count(*) OVER peers >= 5, (gross - usual_gross) / spread, NULL) AS score
FROM usual WINDOW peers AS (PARTITION BY site, egyseg, isodow(datum))
"""
