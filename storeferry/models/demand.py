"""Demand models fitted per store or product using aggregations."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storeferry.functions.amounts import sum_or_zero
from storeferry.functions.dates import ONE_DAY, DateWindow
from storeferry.schemas import STORE_KEY, TOTAL
from storeferry.sources.backoffice import SourceLike, open_source
from storeferry.views.receipts import CURRENT_LINES_SQL, current_lines

_EPSILON = 1e-6


def forecast_store_turnover(
    spark: SparkSession, source: SourceLike, period: DateWindow, horizon_days: int = 14
) -> DataFrame:
    """Return each store's forecast and actual daily turnover after the training period.

    The forecast is the median for the same weekday since the store's first sale, counting days
    without sales as 0. The median minimizes absolute error, is robust to partially loaded days,
    and predicts 0 for weekdays on which the store is normally closed.
    """
    horizon = DateWindow(
        period.end + ONE_DAY, period.end + timedelta(days=horizon_days)
    )
    stores = (
        current_lines(open_source(spark, source))
        .where(DateWindow(period.start, horizon.end).contains("datum"))
        .where("egyseg IS NOT NULL")
        .groupBy(*STORE_KEY, "datum")
        .agg(sum_or_zero("bteny_ert").alias("gross"))
        .groupBy(*STORE_KEY)
        .agg(
            F.min("datum").alias("opened"),
            F.map_from_entries(F.collect_list(F.struct("datum", "gross"))).alias(
                "by_day"
            ),
        )
        .where(period.contains("opened"))
    )

    def get_turnover(day: Column) -> Column:
        return F.zeroifnull(F.try_element_at("by_day", day))

    same_weekdays = F.sequence("datum", "opened", F.expr("INTERVAL -7 DAYS"))
    training_days = F.filter(same_weekdays, lambda day: day <= F.lit(period.end))
    return (
        stores.withColumn("datum", horizon.each_day())
        .withColumn("past", F.sort_array(F.transform(training_days, get_turnover)))
        .select(
            *STORE_KEY,
            "datum",
            get_turnover(F.col("datum")).cast(TOTAL).alias("actual"),
            F.greatest(_median_of_sorted("past").cast("double"), F.lit(0.0)).alias(
                "forecast"
            ),
        )
    )


def price_elasticity(
    spark: SparkSession, source: SourceLike, min_days: int = 10
) -> DataFrame:
    """Fit an OLS regression of log daily quantity on log maximum daily price for each product."""
    observations = (
        current_lines(open_source(spark, source))
        .dropna(subset=["arukod", "datum"])
        .where("menny > 0 AND bteny_ar > 0")
        .groupBy("arukod", "datum")
        .agg(F.log(F.max("bteny_ar")).alias("x"), F.log(F.sum("menny")).alias("y"))
    )
    fits = observations.groupBy("arukod").agg(
        F.count("*").alias("day_count"),
        _zero_if_negligible(F.regr_slope("y", "x")).alias("elasticity"),
        _zero_if_negligible(F.regr_intercept("y", "x")).alias("intercept"),
        (F.min("x") < F.max("x")).alias("price_varies"),
    )
    return fits.where(F.col("price_varies") & (F.col("day_count") >= min_days)).drop(
        "price_varies"
    )


def _median_of_sorted(column: str) -> Column:
    """Return the median of a sorted array column, or null if the array is empty."""
    size = F.size(column)
    return (
        F.get(column, F.shiftright(size - 1, 1)) + F.get(column, F.shiftright(size, 1))
    ) / 2


def _zero_if_negligible(coefficient: Column) -> Column:
    return F.when(F.abs(coefficient) < _EPSILON, 0.0).otherwise(coefficient)


# Equivalent DuckDB queries, used as reference implementations in the tests.

WEEKDAY_FORECAST_SQL = f"""
WITH sold AS (
    SELECT site, egyseg, datum, sum(bteny_ert) AS gross FROM ({CURRENT_LINES_SQL})
    WHERE egyseg IS NOT NULL AND datum >= DATE '2024-01-01' GROUP BY ALL),
calendar AS (
    SELECT site, egyseg,
           unnest(generate_series(min(datum), DATE '2024-04-30', INTERVAL 1 DAY))::DATE AS datum
    FROM sold WHERE sold.datum <= DATE '2024-04-16' GROUP BY site, egyseg)
SELECT site, egyseg, datum, coalesce(gross, 0)::DECIMAL(28,4) AS actual,
       greatest(0, median(actual::DOUBLE) FILTER (datum <= DATE '2024-04-16')
                   OVER (PARTITION BY site, egyseg, isodow(datum))) AS forecast
FROM calendar LEFT JOIN sold USING (site, egyseg, datum) QUALIFY datum > DATE '2024-04-16'
"""

PRICE_ELASTICITY_SQL = f"""
WITH points AS (
    SELECT arukod, ln(max(bteny_ar)) AS x, ln(sum(menny)) AS y FROM ({CURRENT_LINES_SQL})
    WHERE arukod IS NOT NULL AND datum IS NOT NULL AND menny > 0 AND bteny_ar > 0
    GROUP BY arukod, datum),
fits AS (
    SELECT arukod, count(*) AS day_count, covar_pop(y, x) / var_pop(x) AS slope,
           avg(y) - slope * avg(x) AS height
    FROM points GROUP BY arukod HAVING count(*) >= 10 AND count(DISTINCT x) > 1)
SELECT arukod, day_count, if(abs(slope) < 1e-6, 0, slope) AS elasticity,
       if(abs(height) < 1e-6, 0, height) AS intercept
FROM fits
"""
