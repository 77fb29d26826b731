"""Tables that apply source corrections, which the append-only feeds ignore by design.

They rely on ``recorded_at``, so their source must be extracts: a live database has no history.
"""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import ExitStack
from datetime import date

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from storeferry.functions.amounts import sum_or_zero
from storeferry.functions.dates import (
    ONE_DAY,
    DateWindow,
    before_day,
    day_of,
    on_or_after_day,
    month_number,
)
from storeferry.operators.history import version_history
from storeferry.operators.joins import BatchStats
from storeferry.operators.ranking import get_latest_rows
from storeferry.operators.spreading import RANGE_NO, TASK_ROWS, repartition_by_range
from storeferry.schemas import (
    DATE,
    LINE_KEY,
    LONG,
    RECEIPTS_SCHEMA,
    STRING,
    TOTAL,
    make_schema,
)
from storeferry.sources.backoffice import Source, SourceLike, open_source
from storeferry.sources.files import BROADCAST_ROWS, Folder, Snapshot
from storeferry.sources.intake import IngestionLedger
from storeferry.sources.keyed import KeyedTable
from storeferry.sources.tables import (
    VersionedTable,
    resolve_output_folder,
    publish_table,
)
from storeferry.views.documents import (
    LOGISTICS_MEASURES,
    LOGISTICS_SUMS_SQL,
    LOGISTICS_VALUES_SQL,
    filter_documents,
    logistics_days,
)
from storeferry.views.receipts import CURRENT_LINES_SQL, SALE_COLUMNS_SQL

_STORE_DAY = ("site", "egyseg", "datum")


class CurrentLines:
    """The latest state of every receipt line."""

    def __init__(self, folder: Folder):
        self.table = KeyedTable(folder / "current_lines", RECEIPTS_SCHEMA, LINE_KEY)
        self._intake = IngestionLedger(self.table.folder / "_intake", "blokk_tet")

    def read(self) -> DataFrame:
        """Read the table for ``Source.with_current_lines``.

        Raise if it does not exist, so that a wrong path is not mistaken for zero sales.
        """
        if not self.table.version():
            raise FileNotFoundError(f"there is no table in {self.table.folder.path}")
        return self.table.read()

    def refresh(self, source: Source) -> None:
        """Merge all rows not yet ingested, regardless of when they were recorded."""
        self._intake.take(source, self.merge)

    def merge(self, batch_df: DataFrame) -> int:
        """Upsert a batch, writing only new and updated lines, and return the number written.

        A large batch is first compared on keys and timestamps alone, so few full rows are shuffled
        when little has changed. The remaining rows are shuffled once, into their storage ranges.
        Each step relies on the results of earlier ones, so the batch must not change mid-merge.
        """
        extent = self.table.extent_of(batch_df)
        if extent.count <= TASK_ROWS:
            return self._upsert_latest(batch_df, extent=extent)
        if extent.is_even and not self.table.version():
            return self._upsert_latest(batch_df, extent.count, extent)
        return self._merge_by_keys(batch_df, extent)

    def _merge_by_keys(self, batch_df: DataFrame, extent: BatchStats) -> int:
        observation = Observation()
        keys_df = self.table.keys_ahead(batch_df, "recorded_at", extent).observe(
            observation,
            F.count_if("is_ahead").alias("ahead"),
            F.sum(F.when(F.col("is_ahead"), F.col("row_count"))).alias("wanted"),
            F.max("row_count").alias("busiest"),
        )
        with ExitStack() as stack:
            keys_df = stack.enter_context(
                Snapshot(keys_df, "keys", ["is_ahead", "is_stored"])
            ).rows
            if not (metrics := observation.get)["ahead"]:
                return 0
            row_count, matched_keys_df = extent.count, keys_df.where(
                "is_stored"
            ).select(*LINE_KEY)
            if metrics["ahead"] <= BROADCAST_ROWS:
                upsert_keys = keys_df.where("is_ahead").select(*LINE_KEY)
                if (
                    upsert_keys := stack.enter_context(
                        Snapshot(upsert_keys, "keys-ahead")
                    )
                ).is_small:
                    batch_df = batch_df.join(
                        upsert_keys.lookup(), list(LINE_KEY), "left_semi"
                    )
                    # Discard the full batch's stats; the filtered batch has tighter bounds.
                    row_count, extent, matched_keys_df = metrics["wanted"], None, None
            # Skewed keys must be reduced before the shuffle, which range partitioning prevents.
            use_ranges = row_count > TASK_ROWS and metrics["busiest"] <= TASK_ROWS
            return self._upsert_latest(
                batch_df, row_count if use_ranges else 0, extent, matched_keys_df
            )

    def _upsert_latest(
        self,
        batch_df: DataFrame,
        row_count: int = 0,
        extent: BatchStats | None = None,
        matched_keys_df: DataFrame | None = None,
    ) -> int:
        """Upsert the latest record for each line.

        A nonzero ``row_count`` is an upper bound on the batch size, used to range-partition the
        batch by id first. Pass 0 to skip repartitioning.
        """
        if row_count:
            batch_df = repartition_by_range(
                batch_df, row_count, ["trx_id"], extent and extent.histogram
            )
        key_cols = [*LINE_KEY, RANGE_NO] if RANGE_NO in batch_df.columns else LINE_KEY
        latest_df = get_latest_rows(batch_df, key_cols, "recorded_at")
        return self.table.upsert(
            latest_df,
            _resolve_latest_record,
            ranged=row_count > 0,
            extent=extent,
            shared=matched_keys_df,
        )


class DailyTurnover:
    """Line count, gross and net per store and sale date, based on each line's latest state.

    Maintained incrementally from the changes to ``CurrentLines`` in the same folder. Each version
    is numbered after the last upstream version applied, so an interrupted refresh can resume.
    """

    SCHEMA = make_schema(
        site=STRING, egyseg=STRING, datum=DATE, line_count=LONG, gross=TOTAL, net=TOTAL
    )

    def __init__(self, folder: Folder):
        self.table = VersionedTable(
            folder / "daily_turnover", self.SCHEMA, month_number("datum")
        )
        self._lines = CurrentLines(folder)

    def refresh(self, source: Source) -> None:
        """Add new line versions to the totals and subtract the versions they replace."""
        self._lines.refresh(source)
        applied_version = self.table.version()
        latest_version = self._lines.table.version()
        if applied_version >= latest_version:
            return
        changes_df = self._lines.table.changes(applied_version)
        replaced_df = changes_df.where("old IS NOT NULL").select("old.*")
        deltas_df = self._effect(changes_df, 1).union(self._effect(replaced_df, -1))
        with Snapshot(self._add_up(deltas_df), "changes") as sums:
            self.table.merge(
                sums.rows,
                lambda df: self._add_up(df).where("line_count > 0"),
                latest_version,
            )

    @staticmethod
    def _effect(lines_df: DataFrame, sign: int) -> DataFrame:
        return lines_df.selectExpr(
            *_STORE_DAY,
            f"{sign} AS line_count",
            f"{sign} * bteny_ert AS gross",
            f"{sign} * nteny_ert AS net",
        )

    @staticmethod
    def _add_up(deltas_df: DataFrame) -> DataFrame:
        return deltas_df.groupBy(*_STORE_DAY).agg(
            F.sum("line_count").alias("line_count"),
            sum_or_zero("gross").alias("gross"),
            sum_or_zero("net").alias("net"),
        )


class RestatedLogistics:
    """The daily logistics totals, corrected when backdated documents arrive.

    The ``as_of`` column holds the run date for which each day's totals were computed.
    """

    SCHEMA = make_schema(
        datum=DATE, **dict.fromkeys(LOGISTICS_MEASURES, TOTAL), as_of=DATE
    )

    def __init__(self, folder: Folder):
        self.table = VersionedTable(folder / "logisztika_restated", self.SCHEMA)
        self._intake = IngestionLedger(self.table.folder / "_intake", "bzn")

    def restate(self, source: Source, day: date) -> None:
        """Recompute the closed days that are new or have new documents since the last run."""
        closed_source = source.recorded_by(day).where(
            "bzn", before_day("bizonylat_datum", day)
        )

        def recompute(new_documents_df: DataFrame) -> None:
            affected_days = new_documents_df.agg(
                F.collect_set(day_of("bizonylat_datum"))
            ).first()[0]
            if affected := affected_days and filter_documents(
                closed_source, _build_days_predicate(affected_days)
            ):
                restated_df = logistics_days(affected).withColumn("as_of", F.lit(day))
                unchanged_df = self.table.read().where(
                    ~F.col("datum").isin(affected_days)
                )
                self.table.replace(unchanged_df.union(restated_df).hint("rebalance"))

        self._intake.take(closed_source, recompute)


def apply_corrections(source: Source, folder: Folder, day: date) -> None:
    """Run the idempotent daily refresh of all three tables in ``folder``."""
    DailyTurnover(folder).refresh(source.recorded_by(day))
    RestatedLogistics(folder).restate(source, day)


def _resolve_latest_record(new: Column, old: Column) -> Column:
    return F.when(new["recorded_at"] > old["recorded_at"], new).otherwise(old)


def _build_days_predicate(days: Sequence[date]) -> str:
    """Build a SQL predicate on documents, with one range per sequence of consecutive days."""
    ordinals = {day.toordinal() for day in days}
    starts = sorted(day for day in days if day.toordinal() - 1 not in ordinals)
    ends = sorted(day for day in days if day.toordinal() + 1 not in ordinals)
    windows = map(DateWindow, starts, ends)
    return " OR ".join(window.contains_time("bizonylat_datum") for window in windows)


def merge_receipt_batches(
    spark: SparkSession,
    source: SourceLike,
    batches: Sequence[tuple[date | None, date | None]] = ((None, None),),
    output_dir: str | None = None,
) -> DataFrame:
    """Merge batches of new, resent and corrected lines, in any order, into their latest state.

    Each batch is an inclusive date range on ``recorded_at``; None leaves that end unbounded.
    """
    receipts_df = open_source(spark, source).table("blokk_tet")
    current_lines = CurrentLines(resolve_output_folder(spark, output_dir))
    for start, end in batches:
        batch_df = (
            receipts_df.where(on_or_after_day("recorded_at", start))
            if start
            else receipts_df
        )
        current_lines.merge(
            batch_df.where(before_day("recorded_at", end + ONE_DAY))
            if end
            else batch_df
        )
    return current_lines.table.read()


def refresh_daily_turnover(
    spark: SparkSession,
    source: SourceLike,
    built_on: date,
    output_dir: str | None = None,
) -> DataFrame:
    """Build the turnover summary as of ``built_on``, refresh it, and return totals with deltas."""
    source = open_source(spark, source)
    summary = DailyTurnover(resolve_output_folder(spark, output_dir))
    summary.refresh(source.recorded_by(built_on))
    before_df = summary.table.read().alias("before")
    summary.refresh(source)
    after_df = summary.table.read().alias("after")
    join_condition = [F.expr(f"after.{key} <=> before.{key}") for key in _STORE_DAY]
    return after_df.join(before_df, join_condition, "left").select(
        "after.*",
        F.expr("after.line_count - zeroifnull(before.line_count)").alias("line_change"),
        F.expr("after.gross - zeroifnull(before.gross)")
        .cast(TOTAL)
        .alias("gross_change"),
    )


def restate_closed_days(
    spark: SparkSession,
    source: SourceLike,
    loaded_on: date,
    day: date,
    output_dir: str | None = None,
) -> DataFrame:
    """Load the logistics totals as of ``loaded_on``, then restate them as of ``day``.

    Each returned row is labelled as inserted, updated or unchanged.
    """
    source = open_source(spark, source)
    totals = RestatedLogistics(resolve_output_folder(spark, output_dir))
    measures = F.struct(*LOGISTICS_MEASURES)
    totals.restate(source, loaded_on)
    before_df = totals.table.read().select("datum", measures.alias("before"))
    totals.restate(source, day)
    outcome = (
        F.when(F.isnull("before"), "inserted")
        .when(measures.eqNullSafe(F.col("before")), "unchanged")
        .otherwise("updated")
    )
    comparison_df = totals.table.read().join(before_df, "datum", "left")
    return comparison_df.select("datum", *LOGISTICS_MEASURES, outcome.alias("outcome"))


def receipt_line_history(
    spark: SparkSession, source: SourceLike, output_dir: str | None = None
) -> DataFrame:
    """Publish the SCD Type 2 history of receipt lines; unchanged resends add no version."""
    receipts_df = open_source(spark, source).table("blokk_tet")
    versions_df = version_history(receipts_df, LINE_KEY, "recorded_at")
    history_df = versions_df.select(
        "site",
        "trx_id",
        "version_no",
        "valid_from",
        "valid_to",
        "datum",
        "menny",
        "bteny_ert",
    )
    return publish_table(history_df, "receipt_line_history", output_dir)


# Equivalent DuckDB queries, used by the tests as reference results for these jobs.

MERGED_LINES_SQL = f"""
SELECT site, trx_id, {SALE_COLUMNS_SQL}, recorded_at FROM ({CURRENT_LINES_SQL})
"""

REFRESHED_TURNOVER_SQL = f"""
WITH states AS (
    SELECT true AS now, * FROM ({CURRENT_LINES_SQL})
    UNION ALL
    SELECT false, * FROM blokk_tet WHERE recorded_at < TIMESTAMP '2024-04-01'
    QUALIFY row_number() OVER (PARTITION BY site, trx_id ORDER BY recorded_at DESC) = 1)
SELECT site, egyseg, datum, count(*) FILTER (now) AS line_count,
       coalesce(sum(bteny_ert) FILTER (now), 0)::DECIMAL(28,4) AS gross,
       coalesce(sum(nteny_ert) FILTER (now), 0)::DECIMAL(28,4) AS net,
       sum(if(now, 1, -1))::BIGINT AS line_change,
       coalesce(sum(if(now, bteny_ert, -bteny_ert)), 0)::DECIMAL(28,4) AS gross_change
FROM states GROUP BY ALL HAVING bool_or(now)
"""

RESTATED_DAYS_SQL = f"""
WITH loads AS (
    SELECT day, datum, {LOGISTICS_SUMS_SQL}
    FROM ({LOGISTICS_VALUES_SQL})
    JOIN (VALUES (DATE '2024-04-01'), (DATE '2024-04-30')) runs(day)
      ON recorded_at::DATE <= day AND datum < day
    GROUP BY ALL),
compared AS (
    SELECT *, [forg_brutto, forg_netto, forg_netto_nyilv, vevo] AS figures,
           lag(figures) OVER (PARTITION BY datum ORDER BY day) AS earlier
    FROM loads)
SELECT datum, forg_brutto, forg_netto, forg_netto_nyilv, vevo,
       CASE WHEN earlier IS NULL THEN 'inserted'
            WHEN earlier IS DISTINCT FROM figures THEN 'updated' ELSE 'unchanged' END AS outcome
FROM compared WHERE day = DATE '2024-04-30'
"""

LINE_HISTORY_SQL = f"""
WITH changes AS (
    SELECT *, struct_pack({SALE_COLUMNS_SQL}) AS state FROM (SELECT DISTINCT * FROM blokk_tet)
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY site, trx_id ORDER BY recorded_at))
SELECT site, trx_id, (row_number() OVER line)::INT AS version_no, recorded_at AS valid_from,
       lead(recorded_at) OVER line AS valid_to, datum, menny, bteny_ert
FROM changes WINDOW line AS (PARTITION BY site, trx_id ORDER BY recorded_at)
"""
