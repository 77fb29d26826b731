"""Approximate aggregates that merge bounded-size sketches instead of shuffling rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storeferry.functions.amounts import total
from storeferry.functions.codes import loyalty_card
from storeferry.functions.dates import month_start
from storeferry.operators.subtotals import cube_by_month_and_store
from storeferry.schemas import RECEIPT_KEY, STORE_KEY
from storeferry.sources.backoffice import SourceLike, open_source
from storeferry.sources.tables import publish_table
from storeferry.views.receipts import current_lines

# A theta sketch of 2**13 entries is exact up to that cardinality, with about 1.1% error above it.
_SKETCH_LG_NOM_ENTRIES = 13
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# Tracking this many codes keeps the count error within 0.04% of the total row count.
_MAX_TRACKED_CODES = 10_000


def daily_sketches(df: DataFrame) -> DataFrame:
    """Count receipt rows and sketch the distinct cards and products per store and day.

    Theta sketch unions are unaffected by input order and duplicates.
    """
    return (
        df.dropna(subset=["egyseg", "datum"])
        .groupBy("egyseg", "datum")
        .agg(
            F.count("*").alias("row_count"),
            _build_theta_sketch(loyalty_card()).alias("cards"),
            _build_theta_sketch(F.col("arukod")).alias("products"),
        )
    )


def merge_sketches(sketches: DataFrame) -> DataFrame:
    """Merge ``daily_sketches`` into estimates by month and store, by month, by store and overall."""
    aggs = [
        F.sum("row_count").alias("row_count"),
        F.theta_union_agg("cards", _SKETCH_LG_NOM_ENTRIES).alias("cards"),
        F.theta_union_agg("products", _SKETCH_LG_NOM_ENTRIES).alias("products"),
    ]
    monthly_df = sketches.groupBy(
        month_start("datum").alias("month_start"), "egyseg"
    ).agg(*aggs)
    return cube_by_month_and_store(monthly_df, "month_start", "egyseg", *aggs).select(
        *("grain", "month_start", "egyseg", "row_count"),
        F.theta_sketch_estimate("cards").alias("card_estimate"),
        F.theta_sketch_estimate("products").alias("product_estimate"),
    )


def distinct_cards(
    spark: SparkSession, source: SourceLike, output_dir: str | None = None
) -> DataFrame:
    """Publish the daily sketches and use them to estimate distinct card and product counts."""
    sketches = daily_sketches(open_source(spark, source).table("blokk_tet"))
    return merge_sketches(publish_table(sketches, "daily_sketches", output_dir))


def receipt_quantiles(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Estimate the p50, p90 and p99 receipt value for each store."""
    receipts = (
        current_lines(open_source(spark, source))
        .dropna(subset=[*RECEIPT_KEY, "bteny_ert"])
        .groupBy(*RECEIPT_KEY)
        .agg(total("bteny_ert").alias("value"))
    )
    quantiles = F.percentile_approx(
        "value", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return receipts.groupBy(*STORE_KEY).agg(
        F.count("*").alias("receipt_count"),
        *(quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)),
    )


def dominant_products(
    spark: SparkSession, source: SourceLike, min_share: float = 0.005
) -> DataFrame:
    """Find hot keys that skew joins: product codes on at least ``min_share`` of a site's rows.

    The threshold is lowered by 10% so that underestimated counts do not cause false negatives.
    """
    threshold = 0.9 * min_share
    top_k = F.expr(f"approx_top_k(arukod, {int(2 / threshold)}, {_MAX_TRACKED_CODES})")
    lines = open_source(spark, source).table("blokk_tet").where("arukod IS NOT NULL")
    return (
        lines.groupBy("site")
        .agg(F.count("*").alias("site_rows"), top_k.alias("leaders"))
        .select("site", "site_rows", F.inline("leaders"))
        .where(F.col("count") >= threshold * F.col("site_rows"))
        .selectExpr("site", "item AS arukod", "site_rows", "count AS row_estimate")
    )


def _build_theta_sketch(col: Column) -> Column:
    # Hash the values first so that empty strings are counted; the sketch would otherwise skip them.
    return F.theta_sketch_agg(
        F.when(col.isNotNull(), F.xxhash64(col)), _SKETCH_LG_NOM_ENTRIES
    )
