"""Test the physical plan properties that the jobs rely on at scale."""

import re

import pytest
from pyspark.sql import functions as F

from storeferry import early_2024
from storeferry.operators.joins import skew_join
from storeferry.plans import feeds, previews
from storeferry.plans.corrections import CurrentLines
from storeferry.plans.cursors import Run
from storeferry.plans.sync import sync
from storeferry.reports import assortment, sales, stock
from storeferry.sources.backoffice import open_source
from storeferry.sources.sites import read_sites
from tests.builders import day, rows_of
from tests.comparison import get_physical_plan

CURRENT_RUN = Run(day("04-30"))


@pytest.fixture
def source(spark, data_dir, configure):
    configure({"spark.sql.maxMetadataStringLength": "10000"})
    return open_source(spark, data_dir / "sf0.01")


def get_scan_node(df, table: str) -> str:
    (scan,) = re.findall(rf"FileScan.*/{table}\b.*", get_physical_plan(df))
    return scan


def get_pushed_filters(df, table: str) -> str:
    return get_scan_node(df, table).partition("PushedFilters:")[2]


def extract_daily_delta(source, feed, hwm):
    position = feed.cursor.probe(source, CURRENT_RUN, hwm)
    return feed.extract(feed.cursor.pending(source, CURRENT_RUN, position))


def test_id_range_is_pushed_down_to_all_joined_tables(source):
    products_df = extract_daily_delta(source, feeds.PRODUCTS, hwm=900)
    assert "GreaterThanOrEqual(id,901)" in get_pushed_filters(products_df, "cik")
    assert "GreaterThanOrEqual(cik_id,901)" in get_pushed_filters(products_df, "cikadt")
    assert "GreaterThanOrEqual(cik_id,901)" in get_pushed_filters(products_df, "cikmny")
    barcodes_df = extract_daily_delta(source, feeds.BARCODES, hwm=900)
    assert "GreaterThanOrEqual(cikmny_id,901)" in get_pushed_filters(
        barcodes_df, "cikkod"
    )
    assert re.search(
        r"GreaterThanOrEqual\(id,.*LessThanOrEqual\(id,",
        get_pushed_filters(barcodes_df, "cik"),
    )


def test_window_extents_pushes_down_period_filter(spark, source):
    scans = re.findall(
        r"FileScan.*trx_id.*",
        get_physical_plan(early_2024.window_extents(spark, source)),
    )
    assert scans and all(
        "GreaterThanOrEqual(datum,2023-12-26)" in scan for scan in scans
    )


def test_receipt_delta_is_single_filtered_scan(source):
    delta_df = extract_daily_delta(source, feeds.TOBACCO_RECEIPTS, hwm=41)
    expected_filters = [
        "EqualTo(site,trafik)",
        "(datum,2024-04-25)",
        "GreaterThanOrEqual(trx_id,42)",
    ]
    for condition in expected_filters:
        assert condition in get_pushed_filters(delta_df, "blokk_tet")
    assert "Exchange" not in get_physical_plan(delta_df)


def test_closed_day_delta_pushes_filters_to_document_lines_and_values(source):
    delta_df = extract_daily_delta(source, feeds.GRILL_PURCHASES, hwm=day("04-28"))
    assert "GreaterThanOrEqual(bizonylat_datum,2024-04-29" in get_pushed_filters(
        delta_df, "bzn"
    )
    assert "GreaterThanOrEqual(bzn_id," in get_pushed_filters(delta_df, "bzntet")
    assert "GreaterThanOrEqual(bzntet_id," in get_pushed_filters(delta_df, "bzntetart")
    assert "EqualTo(bznarttps_id,17)" in get_pushed_filters(delta_df, "bzntetart")


def test_date_filter_prunes_receipt_target_partitions(source, warehouse):
    sync(source, warehouse, CURRENT_RUN, [feeds.MAIN_RECEIPTS])
    single_day_df = (
        warehouse.table(feeds.MAIN_RECEIPTS.target).read().where("datum = '2024-04-29'")
    )
    assert re.search(
        r"PartitionFilters: \[[^]]*datum#\d+ = 2024-04-29",
        get_scan_node(single_day_df, "blokk"),
    )


def test_site_filter_prunes_scans_of_other_sites(spark, source):
    path = f"{source.path}/blokk_tet.parquet"
    north_df = read_sites(spark, {"north": path, "south": path}).where("site = 'north'")
    assert get_physical_plan(north_df).count("FileScan") == 1


def test_reports_prune_columns_and_deduplicate_before_shuffle(spark, source):
    report_df = sales.compute_store_turnover_trend(spark, source)
    columns = re.findall(
        r"(\w+):", get_scan_node(report_df, "blokk_tet").partition("ReadSchema:")[2]
    )
    assert (
        columns
        == "site trx_id egyseg pt_gep datum sorszam bteny_ert recorded_at".split()
    )
    assert re.search(
        r"Exchange.*trx_id.*\n.*WindowGroupLimit.*1, Partial",
        get_physical_plan(report_df),
    )


@pytest.mark.parametrize("report", [sales.vat_summary, stock.grill_share_of_turnover])
def test_materialized_current_lines_avoid_deduplication_shuffle(
    spark, source, folder, report
):
    current_lines = CurrentLines(folder)
    current_lines.refresh(source)
    materialized_source = source.with_current_lines(current_lines.read())
    assert "trx_id" not in get_physical_plan(report(spark, materialized_source))
    assert rows_of(report(spark, materialized_source)) == rows_of(report(spark, source))
    assert "trx_id" in get_physical_plan(
        report(spark, materialized_source.recorded_by(day("03-01")))
    )


def test_top_ten_limit_is_applied_before_shuffle(spark, source):
    report_df = assortment.get_top_products_by_margin(spark, source)
    assert re.search(
        r"Exchange.*\n.*WindowGroupLimit.*10, Partial", get_physical_plan(report_df)
    )


def test_skew_join_splits_hot_key_against_aggregated_lookup(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        }
    )
    ids_df = spark.range(0, 90_000, numPartitions=8)
    facts_df = ids_df.selectExpr("IF(id % 3 = 0, 0, id) AS key", "hash(id)")
    lookup_df = spark.range(180_000).groupBy(F.expr("id DIV 2 AS key")).count()
    plain_join_df = facts_df.join(lookup_df, "key")
    skew_join_df = skew_join(facts_df, lookup_df, "key")
    assert len(plain_join_df.collect()) == len(skew_join_df.collect()) == 90_000
    assert "skew=true" not in get_physical_plan(plain_join_df)
    assert "skew=true" in get_physical_plan(skew_join_df)


def test_grill_purchases_are_sorted_by_date(spark, source):
    dates = [
        row.datum
        for row in previews.get_ordered_grill_purchases(spark, source).collect()
    ]
    non_null_dates = [
        purchase_date for purchase_date in dates if purchase_date is not None
    ]
    assert len(set(non_null_dates)) > 1 and non_null_dates == sorted(non_null_dates)
