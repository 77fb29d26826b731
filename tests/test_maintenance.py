"""Tests for recovery jobs and for tables that apply source corrections."""

import itertools
from pathlib import Path

import pytest

from storeferry.plans import feeds, recovery
from storeferry.plans.corrections import (
    CurrentLines,
    DailyTurnover,
    RestatedLogistics,
    apply_corrections,
)
from storeferry.plans.cursors import Run
from storeferry.plans.master_changes import align_target, restate_receipt_facts
from storeferry.plans.sync import sync
from storeferry.schemas import INT, RECEIPTS_SCHEMA, STRING, make_schema
from storeferry.session import create_small_df
from storeferry.sources.backoffice import DatabaseSource, open_source
from storeferry.sources.tables import AppendTable, TableSpec
from storeferry.sources.warehouse import DatabaseWarehouse
from tests.builders import day, documents, line, rows_of, collect_column, write_table
from tests.comparison import corrupt_files


@pytest.mark.parametrize(
    "window", [("2024.02.30", "2024.3.1"), ("2024.3.10", "2024.03.9")]
)
def test_backfill_with_invalid_dates_writes_nothing(source_of, warehouse, window):
    with pytest.raises(ValueError):
        recovery.backfill(source_of(blokk_tet=[line(1, "03-01")]), warehouse, *window)
    assert not warehouse.folder.exists()


def test_backfill_processes_sites_independently(source_of, warehouse):
    source = source_of(
        blokk_tet=[line(1, "03-01"), line(1, "03-01", "03-20 08:00", site="trafik")]
    )
    sync(source, warehouse, Run(day("03-01")), feeds.RECEIPT_FEEDS)
    report = recovery.backfill(source, warehouse, "2024.3.1", "2024.3.1")
    assert [(r.rows_appended, r.rows_total) for r in report.results] == [(0, 1), (1, 1)]


def test_backfill_request_validation_reports_status_and_row_count(spark, source_of):
    old_row = line(3, "03-01", datum=day("03-01").replace(year=2000))
    source = source_of(
        blokk_tet=[line(1, "02-09"), line(1, "02-09"), line(2, "02-11"), old_row]
    )
    windows = [
        ("2024.2.9", "2024.2.10"),
        ("0001.1.1", "9999.12.31"),
        ("2023.9.1", "2023.10.1"),
        ("2024.2.10", "2024.2.9"),
        (None, "2024.2.9"),
    ]
    schema = make_schema(request_no=INT, start_text=STRING, end_text=STRING)
    requests = create_small_df(
        spark, [(n, *window) for n, window in enumerate(windows)], schema
    )
    assert rows_of(recovery.validate_backfill_requests(requests, source)) == [
        (0, "2024.02.09", "2024.02.10", "ok", 2),
        (1, "0001.01.01", "9999.12.31", "ok", 4),
        (2, "2023.09.01", "2023.10.01", "ok", 0),
        (3, "2024.02.10", "2024.02.09", "reversed", None),
        (4, None, "2024.02.09", "bad_date", None),
    ]


def test_repair_restores_duplicates_and_null_date_rows_idempotently(source_of, folder):
    rows = [
        line(1, "03-01"),
        line(1, "03-01"),
        line(2, None, "03-01 09:00"),
        line(9, "03-01"),
    ]
    expected = source_of(blokk_tet=rows).table("blokk_tet")
    target = AppendTable(folder, TableSpec("receipts", RECEIPTS_SCHEMA))
    target.append(source_of(blokk_tet=[rows[0], rows[3]]).table("blokk_tet"))
    assert rows_of(
        recovery.build_repair_report(recovery.restore_missing_rows(target, expected))
    ) == [
        ("main", None, 0, 1, 1, 100),
        ("main", day("03-01"), 2, 1, 3, 300),
    ]
    assert (
        collect_column(recovery.restore_missing_rows(target, expected), "restored")
        == [False] * 4
    )
    assert rows_of(target.read()) == rows_of(expected)


def test_resync_restores_product_with_late_arriving_unit(source_of, warehouse):
    source = source_of(
        cik=[(0, "", ""), (1, "", ""), (2, "", "")],
        cikadt=[(0, 1), (1, 1), (2, 1)],
        cikmny=[(1, 2, 1, 1), (2, 1, 1, 1), (3, 0, 1, 1)],
    )
    sync(source.where("cikmny", "id = 1"), warehouse, Run(), [feeds.PRODUCTS])
    assert sync(source, warehouse, Run(), [feeds.PRODUCTS]).results[0].status == "empty"
    for restored in (True, False):
        target = recovery.resync(source, warehouse, feeds.PRODUCTS)
        assert rows_of(target, "cikk_id", "restored") == [(1, restored), (2, False)]


def test_resync_does_not_duplicate_alternative_codes(source_of, warehouse):
    units = [(1, 7, 1, 1), (2, 7, 1, 2)]
    source = source_of(
        cik=[(7, "", "")], cikmny=units, cikkod=[(1, 10, "X"), (2, 10, "X")]
    )
    for snapshot in (source.where("cikmny", "id = 1"), source):
        sync(snapshot, warehouse, Run(), feeds.UNIT_CODE_FEEDS)
    assert rows_of(recovery.resync(source, warehouse, feeds.ALT_CODES)) == [
        (7, "X", False)
    ]


@pytest.mark.parametrize("kind", ["folder", "database"])
def test_align_target_updates_and_deletes_idempotently(
    source_of, warehouse, new_database, kind
):
    warehouse = (
        warehouse if kind == "folder" else DatabaseWarehouse(new_database(), True)
    )
    feed = feeds.CATEGORY_LINKS
    updated = source_of(ccscik=[(1, 1, 1), (2, None, 1)])
    sync(source_of(ccscik=[(1, 1, 1), (2, 1, 1), (3, 1, 1)]), warehouse, Run(), [feed])
    changes = rows_of(align_target(updated, warehouse, feed), "id", "outcome")
    assert changes == [(1, "kept"), (2, "deleted"), (2, "inserted"), (3, "deleted")]
    assert collect_column(align_target(updated, warehouse, feed), "outcome") == [
        "kept",
        "kept",
    ]
    assert sync(updated, warehouse, Run(), [feed]).results[0].status == "empty"
    assert (
        collect_column(align_target(source_of(), warehouse, feed), "outcome")
        == ["deleted"] * 2
    )
    assert warehouse.table(feed.target).read().isEmpty()


def test_fact_restatement_is_idempotent(spark, source_of, folder):
    lines = [
        line(1, "03-01"),
        line(2, "03-01", arukod="B"),
        line(3, "03-01", arukod=None),
    ]
    products = [(1, "A", "tea"), (2, "B", "milk")]
    source = source_of(
        blokk_tet=lines, cik=products, cik_later=[*products, (3, "A", "new tea")]
    )
    for expected in ([(1, 1, 3)], []):
        restated = restate_receipt_facts(spark, source, folder.path)
        assert rows_of(restated, "trx_id", "old_cik_id", "cik_id") == expected


def test_refresh_includes_lagging_site_and_skips_processed_files(
    spark, tmp_path, folder
):
    extracts = tmp_path / "blokk_tet.parquet"
    extracts.mkdir()
    source = open_source(spark, tmp_path)
    summary = DailyTurnover(folder)
    write_table(
        extracts / "first.parquet", "blokk_tet", [line(1, "03-01", "03-01 20:00")]
    )
    summary.refresh(source)
    corrupt_files([extracts / "first.parquet"])

    late_row = line(1, "03-01", "03-01 19:00", site="trafik")
    rows = [late_row, line(2, "03-01", "03-01 20:00"), line(3, "03-02")]
    write_table(extracts / "second one.parquet", "blokk_tet", rows)
    for snapshot in (source.recorded_by(day("03-01")), source):
        summary.refresh(snapshot)
    stored = rows_of(CurrentLines(folder).read(), "site", "trx_id")
    assert stored == [("main", 1), ("main", 2), ("main", 3), ("trafik", 1)]
    assert collect_column(summary.table.read(), "line_count") == [1, 1, 2]

    files = sorted(Path(folder.path).rglob("*"))
    summary.refresh(source)
    assert sorted(Path(folder.path).rglob("*")) == files


def test_compaction_removes_duplicates_and_keeps_distinct_versions(
    spark, source_of, folder
):
    rows = [
        line(1, "03-01"),
        line(1, "03-01", "03-02 08:00"),
        line(1, "03-01", "03-03 08:00", menny=2),
        line(2, None, "03-03 08:00", site=""),
    ]
    appended_df = source_of(blokk_tet=rows).table("blokk_tet").drop("recorded_at")
    assert rows_of(recovery.compact_receipts(appended_df, folder)) == [
        ("", None, 1, 1, 2, 100),
        ("main", day("03-01"), 3, 2, 1, 200),
    ]
    (partition_dir,) = Path(folder.path).glob("*/site=main/datum=2024-03-01")
    assert collect_column(spark.read.parquet(str(partition_dir)), "menny") == [1, 2]
    with pytest.raises(FileExistsError):
        recovery.compact_receipts(appended_df, folder)


def test_merge_is_independent_of_batch_order(source_of, folder):
    first = [line(1, "03-01"), line(1, "03-01"), line(2**40, "03-01")]
    second = [
        line(1, "03-05", "03-06 08:00", bteny_ert=None),
        line(1, "03-01", site="trafik"),
    ]
    batches = [source_of(blokk_tet=rows).table("blokk_tet") for rows in (first, second)]
    for index, permutation in enumerate(itertools.permutations(batches)):
        lines = CurrentLines(folder / f"order{index}")
        for batch in permutation * 2:
            lines.merge(batch)
        assert lines.table.version() == 2
        assert rows_of(lines.table.read(), "site", "trx_id", "datum", "bteny_ert") == [
            ("main", 1, day("03-05"), None),
            ("main", 2**40, day("03-01"), 100),
            ("trafik", 1, day("03-01"), 100),
        ]


def test_corrected_line_moves_between_turnover_groups(source_of, folder):
    source = source_of(
        blokk_tet=[
            line(1, "01-31"),
            line(2, "02-01"),
            line(1, "02-01", "02-02 08:00", bteny_ert=70),
            line(2, "02-01", "02-03 08:00", bteny_ert=None),
        ]
    )
    summary = DailyTurnover(folder)
    expected = {
        "02-01": [(day("01-31"), 1, 100), (day("02-01"), 1, 100)],
        "02-02": [(day("02-01"), 2, 170)],
        "02-03": [(day("02-01"), 2, 70)],
        "02-04": [(day("02-01"), 2, 70)],
    }
    for today, groups in expected.items():
        summary.refresh(source.recorded_by(day(today)))
        assert rows_of(summary.table.read(), "datum", "line_count", "gross") == groups
    assert summary.table.version() == 3


def test_restatement_recomputes_only_affected_days(source_of, folder):
    source = source_of(
        **documents(
            ("03-01 09:00", 1),
            ("03-02 09:00", 1),
            ("03-01 10:00", 1, "03-05 08:00"),
            ("03-04 09:00", 1, "03-01 08:00"),
        )
    )
    totals = RestatedLogistics(folder)
    for today in ("03-03", "03-06", "03-06"):
        totals.restate(source, day(today))
    assert totals.table.version() == 2
    assert rows_of(totals.table.read(), "datum", "forg_brutto", "as_of") == [
        (day("03-01"), 120, day("03-06")),
        (day("03-02"), 60, day("03-03")),
        (day("03-04"), 120, day("03-06")),
    ]


def test_restatement_includes_document_recorded_later_on_previous_run_date(
    source_of, folder
):
    source = source_of(
        **documents(("03-01 09:00", 1), ("03-01 10:00", 1, "03-03 15:00"))
    )
    totals = RestatedLogistics(folder)
    totals.restate(
        source.where("bzn", "recorded_at < '2024-03-03 06:00:00'"), day("03-03")
    )
    totals.restate(source, day("03-04"))
    assert collect_column(totals.table.read(), "forg_brutto") == [90]


def test_incremental_corrections_match_full_build(spark, messy_dir, folder):
    source = open_source(spark, messy_dir)
    for today in ("02-29", "04-20", "06-30"):
        apply_corrections(source, folder / "stepwise", day(today))
    apply_corrections(source, folder / "at_once", day("06-30"))
    for table_cls in (CurrentLines, DailyTurnover, RestatedLogistics):
        incremental_rows, full_build_rows = (
            rows_of(table_cls(folder / name).table.read().drop("recorded_at", "as_of"))
            for name in ("stepwise", "at_once")
        )
        assert incremental_rows == full_build_rows != []


def test_apply_corrections_rejects_source_without_history(spark, folder):
    with pytest.raises(ValueError, match="extracts"):
        apply_corrections(DatabaseSource(spark, {}), folder, day("03-01"))
