"""Backfills that compute the result of a period's daily runs in a single pass.

A row can only be loaded by the first run that sees it in its window, because that run either loads
it or finds the cursor already past it. The cursor after a run is the running maximum over the rows
eligible so far. The cost therefore does not grow with the number of days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storeferry.functions.amounts import total
from storeferry.functions.dates import LOOKBACK_DAYS, ONE_DAY, DateWindow, day_of
from storeferry.operators.ranking import with_row_numbers
from storeferry.plans.feeds import LOGISTICS, make_receipt_feed
from storeferry.schemas import DATE, TOTAL, make_schema
from storeferry.session import JobPool, create_small_df
from storeferry.sources.backoffice import Source, SourceLike, open_source
from storeferry.sources.files import Snapshot
from storeferry.sources.tables import TableSpec, Target, publish_table
from storeferry.sources.warehouse import ParquetWarehouse
from storeferry.views import documents
from storeferry.views.documents import LOGISTICS_SUMS_SQL, LOGISTICS_VALUES_SQL


def with_first_run(source: Source, period: DateWindow, lookback_days: int) -> DataFrame:
    """Return receipt rows with ``run_day``, the first run to see each in its window, or null."""
    first_run = F.greatest(day_of("recorded_at"), "datum", F.lit(period.start))
    in_window = (F.datediff(first_run, "datum") <= lookback_days) & (
        first_run <= F.lit(period.end)
    )
    return source.table("blokk_tet").withColumn("run_day", F.when(in_window, first_run))


def compute_daily_cursors(receipts_df: DataFrame, period: DateWindow) -> DataFrame:
    """Compute ``cursor_before`` and ``cursor_after`` per site and day from ``with_first_run`` rows.

    The result is checkpointed so that the optimizer knows how small it is before joining it.
    """
    max_ids_df = receipts_df.groupBy("site", "run_day").agg(
        F.max("trx_id").alias("peak")
    )
    entry = F.when(F.col("run_day").isNotNull(), F.struct("run_day", "peak"))
    sites_df = max_ids_df.groupBy("site").agg(
        F.map_from_entries(F.collect_list(entry)).alias("peaks")
    )
    site_days_df = sites_df.withColumn("run_day", period.each_day()).selectExpr(
        "site", "run_day", "greatest(try_element_at(peaks, run_day), 0) AS peak"
    )
    site_window = Window.partitionBy("site").orderBy("run_day")
    cursors_df = site_days_df.withColumn(
        "cursor_after", F.max("peak").over(site_window)
    ).select(
        "site",
        "run_day",
        F.lag("cursor_after", default=0).over(site_window).alias("cursor_before"),
        "cursor_after",
    )
    return Snapshot(cursors_df, "cursors").rows


def catch_up_receipts(
    spark: SparkSession,
    source: SourceLike,
    period: DateWindow,
    lookback_days: int = LOOKBACK_DAYS,
    output_dir: str | None = None,
) -> DataFrame:
    """Backfill each site's empty receipt target as daily runs would, and return the run ledger."""
    warehouse = ParquetWarehouse.at(spark, output_dir)
    receipts_df = with_first_run(open_source(spark, source), period, lookback_days)
    cursors_df = compute_daily_cursors(receipts_df, period)
    loaded_df = receipts_df.join(cursors_df, ["site", "run_day"]).where(
        "trx_id > cursor_before"
    )

    sites = cursors_df.agg(F.collect_set("site")).first()[0]
    targets = {
        site: _require_empty_target(warehouse.table(make_receipt_feed(site).target))
        for site in sites
    }

    def backfill_site(site: str) -> None:
        targets[site].append(
            loaded_df.where(F.col("site") == site).withColumnRenamed("trx_id", "id")
        )

    with JobPool(spark) as pool:
        list(pool.map(backfill_site, sites))

    volumes_df = loaded_df.groupBy("site", "run_day").agg(
        F.count("*").alias("rows_appended"), total("bteny_ert").alias("gross")
    )
    ledger_df = cursors_df.join(volumes_df, ["site", "run_day"], "left").withColumns(
        {
            "rows_appended": F.zeroifnull("rows_appended"),
            "gross": F.zeroifnull("gross").cast(TOTAL),
        }
    )
    return publish_table(ledger_df, "receipt_ledger", warehouse.folder.path)


def catch_up_logistics_legacy(
    spark: SparkSession,
    source: SourceLike,
    period: DateWindow,
    output_dir: str | None = None,
) -> DataFrame:
    """Backfill an empty logistics target as legacy runs would, from the period's second day on.

    Each day also gets ``run_day``, the run that appended it. That run misses late-arriving
    documents and those timestamped within the last second of the day before the run.
    """
    cutoff = F.concat_ws(" ", "datum", F.lit(str(LOGISTICS.cursor.legacy_cutoff)))
    delay_days = F.when(
        F.col("bizonylat_datum") <= cutoff.cast("timestamp_ntz"), 1
    ).otherwise(2)
    first_run = F.greatest(
        day_of("recorded_at"),
        F.date_add("datum", delay_days),
        F.lit(period.start + ONE_DAY),
    )
    candidates_df = (
        documents.get_logistics_values(open_source(spark, source))
        .withColumn("run_day", first_run)
        .where(F.col("run_day") <= F.lit(period.end))
        .groupBy("run_day", "datum")
        .agg(*documents.build_logistics_sums())
    )
    candidates_df = Snapshot(candidates_df, "offers").rows

    # One row per run; its cursor is the latest candidate date across all earlier runs.
    cursors, hwm = [], None
    for run_day, max_date in sorted(
        candidates_df.groupBy("run_day").agg(F.max("datum")).collect()
    ):
        cursors.append((run_day, hwm))
        hwm = max(max_date, hwm or max_date)
    cursors = create_small_df(spark, cursors, make_schema(run_day=DATE, cursor=DATE))
    loaded_df = candidates_df.join(cursors, "run_day").where(
        "cursor IS NULL OR datum > cursor"
    )

    base_spec = LOGISTICS.target
    spec = TableSpec(
        base_spec.name, base_spec.schema[:].add("run_day", DATE), base_spec.tracked
    )
    target = _require_empty_target(ParquetWarehouse.at(spark, output_dir).table(spec))
    target.append(with_row_numbers(loaded_df, "new_id", ["datum"]))
    return target.read()


def _require_empty_target(target: Target) -> Target:
    if target.state().rows:
        raise ValueError(
            f"catching up rebuilds {target.spec.name}, which must start empty"
        )
    return target


# Equivalent DuckDB queries, used by the tests as reference results for these jobs.

# The rows visible in each daily run's window, with the cursor left by earlier runs.
DAILY_VISIBLE_ROWS_SQL = """
WITH runs AS (
    SELECT site, day::DATE AS run_day
    FROM (SELECT DISTINCT site FROM blokk_tet),
         generate_series(DATE '2024-01-01', DATE '2024-04-30', INTERVAL 1 DAY) days(day)),
seen AS (
    SELECT runs.*, r.trx_id, r.bteny_ert
    FROM runs LEFT JOIN blokk_tet r ON r.site = runs.site AND r.recorded_at::DATE <= run_day
                                   AND r.datum BETWEEN run_day - 5 AND run_day),
cursors AS (
    SELECT site, run_day, greatest(0, max(max(trx_id)) OVER (
        PARTITION BY site ORDER BY run_day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )) AS cursor_before
    FROM seen GROUP BY site, run_day)
SELECT *, trx_id > cursor_before AS loaded FROM seen JOIN cursors USING (site, run_day)
"""

RECEIPT_LEDGER_SQL = f"""
SELECT site, run_day, cursor_before, greatest(cursor_before, max(trx_id)) AS cursor_after,
       count(*) FILTER (loaded) AS rows_appended,
       coalesce(sum(bteny_ert) FILTER (loaded), 0)::DECIMAL(28,4) AS gross
FROM ({DAILY_VISIBLE_ROWS_SQL}) GROUP BY site, run_day, cursor_before
"""

LEGACY_LOGISTICS_TARGET_SQL = f"""
WITH seen AS (
    SELECT day::DATE AS run_day, v.*
    FROM generate_series(DATE '2024-01-02', DATE '2024-04-30', INTERVAL 1 DAY) days(day)
    JOIN ({LOGISTICS_VALUES_SQL}) v
      ON v.recorded_at::DATE <= day AND v.bizonylat_datum <= day - INTERVAL 1 SECOND),
cursors AS (
    SELECT run_day, lag(max(datum)) OVER (ORDER BY run_day) AS hwm FROM seen GROUP BY run_day)
SELECT row_number() OVER (ORDER BY datum) AS new_id, datum, {LOGISTICS_SUMS_SQL}, run_day
FROM seen JOIN cursors USING (run_day) WHERE hwm IS NULL OR datum > hwm GROUP BY datum, run_day
"""
