from collections import Counter

from storeferry.plans import feeds
from storeferry.plans.cursors import Run
from storeferry.plans.sync import sync
from storeferry.quality.drift import (
    detect_drift_after_runs,
    legacy_differences,
    detect_target_drift,
)
from storeferry.sources.backoffice import open_source
from tests.builders import day, documents, line, rows_of


def test_detects_updates_deletes_and_duplicates(source_of, warehouse):
    unchanged_tables = {"cikuzf": [(1, 1, 1)], **documents(("03-01 09:00", 1))}
    lines = [line(1, "03-01"), line(2, "03-02"), line(3, "03-03")]
    original_source = source_of(
        blokk_tet=lines,
        ccscik=[(1, 7, None)],
        ccs=[(1, "01", "", 5)],
        **unchanged_tables,
    )
    sync(original_source, warehouse, Run(day("03-03")))
    assert detect_target_drift(original_source, warehouse, Run()).isEmpty()

    updated_lines = [line(1, "03-01", tvr_azon=""), lines[1], lines[1], lines[2]]
    updated_source = source_of(
        blokk_tet=updated_lines, ccscik=[(1, None, 7)], **unchanged_tables
    )
    assert rows_of(detect_target_drift(updated_source, warehouse, Run())) == [
        ("blokk", day("03-01"), None, None, 1, 1),
        ("blokk", day("03-02"), None, None, 2, 1),
        ("cikk_csoport", None, 0, 999, 1, 1),
        ("nomenklatura", None, 0, 999, 0, 1),
    ]


def test_no_drift_after_full_sync(spark, data_dir):
    full_run = Run.dated("1900.1.1", "2999.12.31", day("04-30"))
    assert (
        rows_of(detect_drift_after_runs(spark, data_dir / "sf0.01", [full_run])) == []
    )


def test_renamed_product_is_reported_as_single_id_range(source_of, warehouse):
    ids = (5, 1500, 7000)
    unchanged_tables = {
        "cikadt": [(n, 1) for n in ids],
        "cikmny": [(n, n, 1, 1) for n in ids],
    }
    sync(
        source_of(cik=[(n, "", "old") for n in ids], **unchanged_tables),
        warehouse,
        Run(),
        [feeds.PRODUCTS],
    )
    updated_source = source_of(
        cik=[(n, "", "new" if n == 1500 else "old") for n in ids], **unchanged_tables
    )
    drift_df = detect_target_drift(updated_source, warehouse, Run(), [feeds.PRODUCTS])
    assert rows_of(drift_df) == [("cikk", None, 1000, 1999, 1, 1)]


def test_fingerprints_detect_same_days_as_row_level_diff(spark, messy_dir, warehouse):
    source = open_source(spark, messy_dir)
    run = Run(day("04-30"))
    dated_feeds = feeds.RECEIPT_FEEDS + feeds.DAY_FEEDS
    sync(
        source, warehouse, Run.dated("2024.1.1", "2024.4.1", day("04-20")), dated_feeds
    )
    expected = set()
    for feed in dated_feeds:
        target_df = warehouse.table(feed.target).read().drop("new_id")
        last_day = "2024-04-29" if feed in feeds.DAY_FEEDS else "2024-04-30"
        source_df = feed.extract(run.view(source)).where(f"datum <= '{last_day}'")
        source_df = (
            source_df.where("id > 0") if feed in feeds.RECEIPT_FEEDS else source_df
        )
        target_counts, source_counts = Counter(target_df.collect()), Counter(
            source_df.select(target_df.columns).collect()
        )
        expected |= {
            (feed.name, row.datum)
            for row in (target_counts - source_counts) + (source_counts - target_counts)
        }
    assert (
        set(
            rows_of(
                detect_target_drift(source, warehouse, run, dated_feeds),
                "feed",
                "datum",
            )
        )
        == expected
    )


def test_legacy_differences_reports_each_legacy_bug(spark, source_of):
    source = source_of(
        cik=[(7, "", "")],
        cikmny=[(1, 7, 1, 1)],
        cikkod=[(1, 10, "X")],
        blokk_tet=[line(1, "03-01"), line(2, "03-01")],
        **documents(("03-01 00:00", 1), ("03-01 23:59:59.5", 1)),
    )
    assert rows_of(
        legacy_differences(spark, source, [Run(day("03-02")), Run(day("03-03"))])
    ) == [
        ("blokk", day("03-01"), 2, 1),
        ("grill_besz", day("03-01"), 2, 1),
        ("logisztika", day("03-01"), 1, 1),
        ("taltos", None, 1, 2),
    ]
