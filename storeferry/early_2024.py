"""Date-dependent jobs configured for the January to April 2024 trading period.

The underlying jobs do not hardcode a period or run schedule. This module binds the values that
their SQL statements assume, and serves as a template for other periods.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from storeferry.functions.dates import DateWindow
from storeferry.models import demand
from storeferry.plans import catch_up, corrections, marks, previews, replays
from storeferry.plans.cursors import Run
from storeferry.quality import drift, gaps, losses
from storeferry.reports import sales
from storeferry.sources.backoffice import SourceLike

PERIOD = DateWindow(date(2024, 1, 1), date(2024, 4, 30))
TRAINING_PERIOD = DateWindow(PERIOD.start, date(2024, 4, 16))

DAILY_WITH_RERUN = (Run(date(2024, 4, 29)), Run(PERIOD.end), Run(PERIOD.end))
DAILY_THEN_RECOVERY = (
    Run(date(2024, 4, 20)),
    Run.dated("2024.1.1", "2024.04.25", PERIOD.end),
)
FIRST_LOAD_THEN_OUTAGE = (
    Run(date(2024, 4, 18), DateWindow(PERIOD.start, date(2024, 4, 18))),
    Run(date(2024, 4, 19)),
    Run(PERIOD.end),
)
TWO_MONTHS_APART = (Run(date(2024, 3, 1)), Run(PERIOD.end))

# The second batch is repeated to simulate a job rerun.
BATCHES = (
    (None, date(2024, 2, 29)),
    (date(2024, 3, 1), date(2024, 4, 24)),
    (date(2024, 4, 25), None),
    (date(2024, 3, 1), date(2024, 4, 24)),
)


def replay_daily_sync(spark: SparkSession, source: SourceLike) -> DataFrame:
    return replays.replay_daily_sync(spark, source, DAILY_WITH_RERUN)


def replay_dated_sync(spark: SparkSession, source: SourceLike) -> DataFrame:
    return replays.replay_dated_sync(spark, source, DAILY_THEN_RECOVERY)


def status_after_pause(spark: SparkSession, source: SourceLike) -> DataFrame:
    return replays.status_after_pause(spark, source, date(2024, 4, 27), PERIOD.end)


def replay_main_receipts(spark: SparkSession, source: SourceLike) -> DataFrame:
    return replays.replay_main_receipts(spark, source, FIRST_LOAD_THEN_OUTAGE)


def replay_tobacco_receipts(spark: SparkSession, source: SourceLike) -> DataFrame:
    return replays.replay_tobacco_receipts(spark, source, FIRST_LOAD_THEN_OUTAGE)


def replay_lookback(spark: SparkSession, source: SourceLike) -> DataFrame:
    return replays.replay_lookback(spark, source, FIRST_LOAD_THEN_OUTAGE)


def replay_receipts_legacy(spark: SparkSession, source: SourceLike) -> DataFrame:
    runs = (*FIRST_LOAD_THEN_OUTAGE, Run(PERIOD.end, PERIOD))
    return replays.replay_receipts_legacy(spark, source, runs)


def replay_grill_purchases(spark: SparkSession, source: SourceLike) -> DataFrame:
    return replays.replay_grill_purchases(spark, source, TWO_MONTHS_APART)


def replay_grill_purchases_legacy(spark: SparkSession, source: SourceLike) -> DataFrame:
    return replays.replay_grill_purchases_legacy(spark, source, TWO_MONTHS_APART)


def replay_logistics(spark: SparkSession, source: SourceLike) -> DataFrame:
    return replays.replay_logistics(spark, source, TWO_MONTHS_APART)


def replay_store_logistics(spark: SparkSession, source: SourceLike) -> DataFrame:
    return replays.replay_store_logistics(spark, source, TWO_MONTHS_APART)


def catch_up_receipts(spark: SparkSession, source: SourceLike) -> DataFrame:
    return catch_up.catch_up_receipts(spark, source, PERIOD)


def catch_up_logistics_legacy(spark: SparkSession, source: SourceLike) -> DataFrame:
    return catch_up.catch_up_logistics_legacy(spark, source, PERIOD)


def merge_receipt_batches(spark: SparkSession, source: SourceLike) -> DataFrame:
    return corrections.merge_receipt_batches(spark, source, BATCHES)


def refresh_daily_turnover(spark: SparkSession, source: SourceLike) -> DataFrame:
    return corrections.refresh_daily_turnover(spark, source, date(2024, 3, 31))


def restate_closed_days(spark: SparkSession, source: SourceLike) -> DataFrame:
    return corrections.restate_closed_days(spark, source, date(2024, 4, 1), PERIOD.end)


def receipts_in_window(spark: SparkSession, source: SourceLike) -> DataFrame:
    return previews.receipts_in_window(spark, source, PERIOD)


def receipts_pending(spark: SparkSession, source: SourceLike) -> DataFrame:
    return previews.get_pending_receipts(
        spark, source, PERIOD, last_run=date(2024, 3, 31)
    )


def documents_in_window(spark: SparkSession, source: SourceLike) -> DataFrame:
    return previews.get_documents_in_window(spark, source, PERIOD)


def final_day_cursors(spark: SparkSession, source: SourceLike) -> DataFrame:
    return marks.get_final_day_cursors(spark, source, PERIOD)


def window_extents(spark: SparkSession, source: SourceLike) -> DataFrame:
    return marks.window_extents(spark, source, PERIOD)


def missed_receipt_lines(spark: SparkSession, source: SourceLike) -> DataFrame:
    return losses.find_missed_receipt_lines(spark, source, PERIOD)


def missing_store_days(spark: SparkSession, source: SourceLike) -> DataFrame:
    return gaps.find_missing_store_days(spark, source, PERIOD)


def store_day_anomalies(spark: SparkSession, source: SourceLike) -> DataFrame:
    return gaps.detect_store_day_anomalies(spark, source, PERIOD)


def drift_after_runs(spark: SparkSession, source: SourceLike) -> DataFrame:
    return drift.detect_drift_after_runs(spark, source, FIRST_LOAD_THEN_OUTAGE)


def legacy_differences(spark: SparkSession, source: SourceLike) -> DataFrame:
    return drift.legacy_differences(spark, source, FIRST_LOAD_THEN_OUTAGE)


def loyalty_cohorts(spark: SparkSession, source: SourceLike) -> DataFrame:
    return sales.loyalty_cohorts(spark, source, PERIOD)


def forecast_store_turnover(spark: SparkSession, source: SourceLike) -> DataFrame:
    return demand.forecast_store_turnover(spark, source, TRAINING_PERIOD)
