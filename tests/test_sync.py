from dataclasses import replace
from pathlib import Path
from unittest.mock import Mock, patch

import pytest
from pyspark.sql import functions as F

from storeferry.plans import feeds, previews
from storeferry.plans.cursors import Run
from storeferry.plans.sync import SyncError, read_sync_log, sync, get_sync_status
from storeferry.sources.backoffice import open_source
from storeferry.sources.warehouse import DatabaseWarehouse, ParquetWarehouse
from storeferry.views import products
from tests.builders import day, documents, line, rows_of, collect_column, write_table
from tests.comparison import corrupt_files

CURRENT_RUN = Run(day("04-30"))


def make_failing_feed(feed):
    """Return a copy of the feed that fails while its rows are being written."""
    column = feed.target.schema.names[-1]
    return replace(
        feed, prepare=lambda df, load: df.withColumn(column, F.raise_error("lost"))
    )


def read_target_tables(warehouse, selected_feeds=feeds.ALL_FEEDS):
    return {
        feed.name: rows_of(warehouse.table(feed.target).read())
        for feed in selected_feeds
    }


def list_warehouse_files(warehouse):
    return sorted(Path(warehouse.folder.path).rglob("*"))


def test_sync_stops_on_failure_and_completes_on_restart(spark, messy_dir, warehouse):
    source = open_source(spark, messy_dir)
    baseline_warehouse = ParquetWarehouse.at(spark)
    sync(source, baseline_warehouse, CURRENT_RUN)

    feeds_with_failure = [
        make_failing_feed(feed) if feed is feeds.BARCODES else feed
        for feed in feeds.ALL_FEEDS
    ]
    with pytest.raises(SyncError, match="stopped at ean") as exc_info:
        sync(source, warehouse, CURRENT_RUN, feeds_with_failure)
    statuses = [result.status for result in exc_info.value.report.results]
    assert statuses == ["loaded", "loaded", "failed", *["not_run"] * 7]
    assert [name for name, rows in read_target_tables(warehouse).items() if rows] == [
        "cikk",
        "taltos",
    ]
    (log_entry,) = read_sync_log(warehouse).where("error IS NOT NULL").collect()
    assert (
        log_entry.feed == "ean" and "lost" in log_entry.error and log_entry.seconds > 0
    )

    sync(source, warehouse, CURRENT_RUN)
    assert {
        result.status for result in sync(source, warehouse, CURRENT_RUN).results
    } == {"empty"}
    assert read_target_tables(warehouse) == read_target_tables(baseline_warehouse)


@pytest.mark.parametrize(("workers", "extracts"), [(1, 0), (2, 1)])
def test_staged_feed_is_discarded_when_earlier_feed_fails(
    source_of, warehouse, workers, extracts
):
    extract_spy = Mock(wraps=feeds.CATEGORY_LINKS.extract)
    selected_feeds = [
        make_failing_feed(feeds.BANS),
        replace(feeds.CATEGORY_LINKS, extract=extract_spy),
    ]
    with pytest.raises(SyncError, match="stopped at tiltas"):
        sync(
            source_of(cikuzf=[(1, 1, 1)], ccscik=[(1, 1, 1)]),
            warehouse,
            CURRENT_RUN,
            selected_feeds,
            workers,
        )
    assert extract_spy.call_count == extracts
    assert warehouse.table(feeds.CATEGORY_LINKS.target).folder.names() == []


def test_source_probe_failure_is_attributed_to_affected_feed(
    spark, tmp_path, warehouse
):
    write_table(tmp_path / "ccscik.parquet", "ccscik", [(1, 1, 1)])
    selected_feeds = [feeds.CATEGORY_LINKS, *feeds.RECEIPT_FEEDS]
    with pytest.raises(SyncError) as exc_info:
        sync(open_source(spark, tmp_path), warehouse, CURRENT_RUN, selected_feeds)
    outcomes = [
        (result.status, result.rows_total) for result in exc_info.value.report.results
    ]
    assert outcomes == [("loaded", 1), ("failed", 0), ("not_run", 0)]


def test_long_error_is_logged_without_truncation(source_of, warehouse):
    message = "at some.Frame\n" * 1000 + "the root cause"
    feed = replace(feeds.CATEGORY_LINKS, extract=Mock(side_effect=OSError(message)))
    with pytest.raises(SyncError):
        sync(source_of(ccscik=[(1, 1, 1)]), warehouse, CURRENT_RUN, [feed])
    assert collect_column(read_sync_log(warehouse), "error") == [f"OSError: {message}"]


def test_noop_sync_does_not_read_target_data_files(source_of, warehouse):
    tables = {"blokk_tet": [line(4, "04-30")], "ccscik": [(9, 1, 1)]}
    source = source_of(**tables, **documents(("04-29 10:00", 1)))
    sync(source, warehouse, CURRENT_RUN)
    corrupt_files(Path(warehouse.folder.path).rglob("*.parquet"))
    results = sync(source, warehouse, CURRENT_RUN).results
    assert {r.status for r in results} == {"empty"} and sum(
        r.rows_total for r in results
    ) == 4


def test_unit_code_feeds_share_one_join(source_of, warehouse):
    source = source_of(
        cik=[(7, "", "")], cikmny=[(1, 7, 1, 1)], cikkod=[(1, 3, "B"), (1, 10, "A")]
    )
    with patch.object(products, "unit_codes", wraps=products.unit_codes) as join_spy:
        report = sync(source, warehouse, CURRENT_RUN, feeds.UNIT_CODE_FEEDS)
    assert join_spy.call_count == 1 and [
        result.rows_total for result in report.results
    ] == [1, 1]


def test_preview_applies_cursor_to_selected_site_only(spark, source_of):
    lines = [
        line(n, "04-30", site=site) for n in (1, 2, 3) for site in ("main", "trafik")
    ]
    source = source_of(blokk_tet=lines)
    pending_df = previews.get_receipts_after_cursor(
        spark, source, CURRENT_RUN.receipt_window, "trafik", cursor=2
    )
    assert rows_of(pending_df, "site", "trx_id") == [("trafik", 3)]
    assert collect_column(
        previews.get_receipts_in_target_schema(spark, source, "main"), "id"
    ) == [1, 2, 3]


def test_empty_source_creates_no_target_tables(spark, empty_dir, warehouse):
    sync(open_source(spark, empty_dir), warehouse, CURRENT_RUN)
    assert warehouse.folder.names() == ["sync_log"]


def test_rows_inserted_during_sync_are_deferred_to_next_run(source_of, warehouse):
    codes = [
        (unit_id, code_type, f"{unit_id}/{code_type}")
        for unit_id in (1, 2)
        for code_type in (3, 10)
    ]
    source = source_of(cik=[(7, "", "")], cikmny=[(1, 7, 1, 1)], cikkod=codes)

    def insert_unit_and_extract(pending):
        write_table(
            Path(source.path) / "cikmny.parquet", "cikmny", [(1, 7, 1, 1), (2, 7, 1, 1)]
        )
        return feeds.BARCODES.extract(pending)

    feeds_with_insert = [
        feeds.ALT_CODES,
        replace(feeds.BARCODES, extract=insert_unit_and_extract),
    ]
    report = sync(source, warehouse, CURRENT_RUN, feeds_with_insert, workers=1)
    assert [result.rows_total for result in report.results] == [1, 1]
    sync(source, warehouse, CURRENT_RUN, feeds.UNIT_CODE_FEEDS)
    assert collect_column(warehouse.table(feeds.ALT_CODES.target).read(), "kod") == [
        "1/10",
        "2/10",
    ]


@pytest.mark.parametrize("kind", ["folder", "database"])
def test_sync_aborts_when_concurrent_run_commits_first(
    source_of, warehouse, new_database, kind
):
    source = source_of(ccscik=[(1, 1, 1)])
    feed = feeds.CATEGORY_LINKS
    warehouse = warehouse if kind == "folder" else DatabaseWarehouse(new_database())

    def simulate_concurrent_commit(df, load):
        load.target.append(df, run_no=2)
        return df

    with pytest.raises(SyncError, match="another job"):
        sync(
            source,
            warehouse,
            CURRENT_RUN,
            [replace(feed, prepare=simulate_concurrent_commit)],
        )
    assert collect_column(warehouse.table(feed.target).read(), "id") == [1]


def test_feed_that_advances_shared_cursor_must_run_last(source_of, warehouse):
    with pytest.raises(ValueError, match="taltos must load before ean"):
        sync(source_of(), warehouse, CURRENT_RUN, [feeds.BARCODES, feeds.ALT_CODES])


def test_run_number_is_not_reused_after_crash_before_logging(source_of, warehouse):
    source = source_of(ccscik=[(1, 1, 1), (2, 1, 1)])
    target = warehouse.table(feeds.CATEGORY_LINKS.target)
    target.append(source.table("ccscik").where("id = 1"), run_no=4)
    sync(source, warehouse, CURRENT_RUN, [feeds.CATEGORY_LINKS])
    assert rows_of(target.read_with_runs(), "id", "run_no") == [(1, 4), (2, 5)]


def test_status_reports_ahead_behind_and_current_without_writing(source_of, warehouse):
    unchanged_tables = {
        "blokk_tet": [line(4, "04-30")],
        **documents(("04-29 10:00", 1)),
    }
    sync(source_of(ccscik=[(9, 1, 1)], **unchanged_tables), warehouse, CURRENT_RUN)
    files_before = list_warehouse_files(warehouse)
    updated_source = source_of(
        ccscik=[(5, 1, 1)], cikuzf=[(3, 1, 1)], **unchanged_tables
    )
    status = {
        row[0]: row[1:]
        for row in rows_of(get_sync_status(updated_source, warehouse, CURRENT_RUN))
    }
    assert status["cikk_csoport"] == (9, 5, None, None, "ahead")
    assert status["tiltas"] == (0, 3, None, None, "behind")
    assert status["blokk"] == (4, 4, None, None, "current")
    assert status["cikk"] == (0, None, None, None, "current")
    assert status["logisztika"] == (None, None, day("04-29"), day("04-29"), "current")
    assert "taltos" not in status and list_warehouse_files(warehouse) == files_before
