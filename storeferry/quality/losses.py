"""Find receipt lines missed by daily append-only runs and plan their backfill."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storeferry.functions.amounts import total, sum_or_zero
from storeferry.functions.dates import LOOKBACK_DAYS, DateWindow, format_dotted
from storeferry.operators.differences import hash_columns
from storeferry.operators.sequences import with_island_ids
from storeferry.plans.catch_up import (
    DAILY_VISIBLE_ROWS_SQL,
    compute_daily_cursors,
    with_first_run,
)
from storeferry.schemas import LINE_KEY, SALE_COLUMNS, STORE_KEY
from storeferry.sources.backoffice import SourceLike, open_source
from storeferry.views import receipts
from storeferry.views.receipts import (
    CURRENT_LINES_SQL,
    FIRST_DELIVERIES_SQL,
    SALE_COLUMNS_SQL,
)


def find_missed_receipt_lines(
    spark: SparkSession,
    source: SourceLike,
    period: DateWindow,
    lookback_days: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Return the first version of each line that the period's daily runs miss entirely.

    ``reason`` is ``no_date``, ``too_late``, ``dated_ahead`` or ``below_cursor``. The last means
    the line arrived on time, but a higher id had already advanced the cursor past it.
    """
    receipts_df = with_first_run(
        open_source(spark, source).recorded_by(period.end), period, lookback_days
    )
    lines_df = (
        receipts_df.join(
            compute_daily_cursors(receipts_df, period), ["site", "run_day"], "left"
        )
        .groupBy(*LINE_KEY)
        .agg(
            F.min_by("datum", "recorded_at").alias("datum"),
            F.min("recorded_at").alias("recorded_at"),
            F.min_by("bteny_ert", "recorded_at").alias("bteny_ert"),
            F.count_if(F.col("trx_id") > F.col("cursor_before")).alias("loaded_rows"),
        )
    )
    reason = (
        F.when(F.isnull("datum"), "no_date")
        .when(receipts.is_late(lookback_days), "too_late")
        .when(receipts.lag_days() < 0, "dated_ahead")
        .otherwise("below_cursor")
    )
    return lines_df.where("loaded_rows = 0").select(
        "site", "trx_id", "datum", "recorded_at", "bteny_ert", reason.alias("reason")
    )


def reconcile_receipts(
    spark: SparkSession, source: SourceLike, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Reconcile the source's current lines with a simulated append-only target, by site and date.

    The target holds the first version of each line, if it arrived on time. A line whose date was
    corrected is therefore surplus on one day and missing on another. A single aggregation gives
    both versions of a line, with a hash in place of all columns except the date and gross value.
    """
    comparison_cols = {
        "datum": F.col("datum"),
        "gross": F.col("bteny_ert"),
        "digest": hash_columns(SALE_COLUMNS),
        "timely": receipts.is_on_time(lookback_days),
    }
    receipts_df = (
        open_source(spark, source).table("blokk_tet").withColumns(comparison_cols)
    )
    lines_df = receipts_df.groupBy(*LINE_KEY).agg(
        *(
            F.max_by(name, "recorded_at").alias(f"source_{name}")
            for name in comparison_cols
        ),
        *(
            F.min_by(name, "recorded_at").alias(f"target_{name}")
            for name in comparison_cols
        ),
    )
    in_target = F.expr("target_timely IS TRUE")
    is_matched = in_target & F.expr("source_datum <=> target_datum")
    is_changed = is_matched & F.expr("source_digest <> target_digest")

    def build_entry(side: str, sign: int) -> Column:
        return F.struct(
            F.col(f"{side}_datum").alias("datum"),
            F.lit(side == "source").alias("in_source"),
            (F.col(f"{side}_gross") * sign).alias("gross"),
        )

    entries = F.array_compact(
        F.array(build_entry("source", 1), F.when(in_target, build_entry("target", -1)))
    )
    in_source = F.col("in_source")
    is_unmatched = ~F.col("matched")
    return (
        lines_df.select(
            "site",
            is_matched.alias("matched"),
            is_changed.alias("changed"),
            F.inline(entries),
        )
        .groupBy("site", "datum")
        .agg(
            F.count_if(in_source).alias("source_lines"),
            F.count_if(~in_source).alias("target_lines"),
            F.count_if(in_source & is_unmatched).alias("missing_lines"),
            F.count_if(~in_source & is_unmatched).alias("surplus_lines"),
            F.count_if(in_source & F.col("changed")).alias("changed_lines"),
            sum_or_zero("gross").alias("gross_difference"),
        )
    )


def build_backfill_plan(
    spark: SparkSession, source: SourceLike, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Return each store's backfill windows, merging consecutive days with late-arriving lines."""
    late_df = receipts.get_first_deliveries(open_source(spark, source)).where(
        receipts.is_late(lookback_days)
    )
    daily_df = late_df.groupBy(*STORE_KEY, "datum").agg(
        F.count("*").alias("lines"), F.sum("bteny_ert").alias("gross")
    )
    previous_date = F.lag("datum").over(Window.partitionBy(*STORE_KEY).orderBy("datum"))
    return (
        with_island_ids(
            daily_df, STORE_KEY, ["datum"], F.datediff("datum", previous_date) == 1
        )
        .withColumn("text", format_dotted("datum"))
        .groupBy(*STORE_KEY, "run")
        .agg(
            F.min_by("text", "datum").alias("start_text"),
            F.max_by("text", "datum").alias("end_text"),
            F.count("*").cast("int").alias("day_count"),
            F.sum("lines").alias("line_count"),
            total("gross").alias("gross"),
        )
        .drop("run")
    )


def compute_lookback_coverage(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return the arrival lag distribution and the share of lines each lookback length covers."""
    lines_df = receipts.get_first_deliveries(open_source(spark, source)).where(
        "datum IS NOT NULL"
    )
    lags_df = lines_df.groupBy("site", receipts.lag_days().alias("lag_days")).agg(
        F.count("*").alias("line_count"),
        F.count_distinct("egyseg").alias("store_count"),
        total("bteny_ert").alias("gross"),
    )
    site_window = Window.partitionBy("site")
    cumulative_lines = F.sum("line_count").over(site_window.orderBy("lag_days"))
    return lags_df.withColumn(
        "covered_share", cumulative_lines / F.sum("line_count").over(site_window)
    )


# Equivalent DuckDB queries, used as reference implementations in the tests.

MISSED_LINES_SQL = f"""
SELECT site, trx_id, datum, recorded_at, bteny_ert,
       CASE WHEN datum IS NULL THEN 'no_date' WHEN lag_days > 5 THEN 'too_late'
            WHEN lag_days < 0 THEN 'dated_ahead' ELSE 'below_cursor' END AS reason
FROM ({FIRST_DELIVERIES_SQL})
ANTI JOIN (FROM ({DAILY_VISIBLE_ROWS_SQL}) WHERE loaded) USING (site, trx_id)
WHERE recorded_at::DATE <= DATE '2024-04-30'
"""

RECONCILIATION_SQL = f"""
WITH s AS (SELECT site, trx_id, datum, bteny_ert, struct_pack({SALE_COLUMNS_SQL}) AS sale
           FROM ({CURRENT_LINES_SQL})),
t AS (SELECT site, trx_id, datum, bteny_ert, struct_pack({SALE_COLUMNS_SQL}) AS sale
      FROM ({FIRST_DELIVERIES_SQL}) WHERE lag_days BETWEEN 0 AND 5)
SELECT coalesce(s.site, t.site) AS site, coalesce(s.datum, t.datum) AS datum,
       count(s.site) AS source_lines, count(t.site) AS target_lines,
       count(*) FILTER (t.site IS NULL) AS missing_lines,
       count(*) FILTER (s.site IS NULL) AS surplus_lines,
       count(*) FILTER (s.site = t.site AND s.sale IS DISTINCT FROM t.sale) AS changed_lines,
       (coalesce(sum(s.bteny_ert), 0) - coalesce(sum(t.bteny_ert), 0))::DECIMAL(28,4)
           AS gross_difference
FROM s FULL JOIN t
  ON s.site = t.site AND s.trx_id = t.trx_id AND s.datum IS NOT DISTINCT FROM t.datum
GROUP BY 1, 2
"""

BACKFILL_PLAN_SQL = f"""
WITH late AS (
    SELECT *, datum - (dense_rank() OVER (PARTITION BY site, egyseg ORDER BY datum))::INT AS run
    FROM ({FIRST_DELIVERIES_SQL}) WHERE lag_days > 5)
SELECT site, egyseg, strftime(min(datum), '%Y.%m.%d') AS start_text,
       strftime(max(datum), '%Y.%m.%d') AS end_text, count(DISTINCT datum)::INT AS day_count,
       count(*) AS line_count, sum(bteny_ert)::DECIMAL(28,4) AS gross
FROM late GROUP BY site, egyseg, run
"""

LOOKBACK_COVERAGE_SQL = f"""
WITH lines AS (
    SELECT *, cume_dist() OVER (PARTITION BY site ORDER BY lag_days) AS share
    FROM ({FIRST_DELIVERIES_SQL}) WHERE datum IS NOT NULL)
SELECT site, lag_days::INT AS lag_days, count(*) AS line_count,
       count(DISTINCT egyseg) AS store_count, sum(bteny_ert)::DECIMAL(28,4) AS gross,
       max(share) AS covered_share
FROM lines GROUP BY 1, 2
"""
