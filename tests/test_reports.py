"""Cases not covered by the SQL comparison: persisted tables, boundary values and large baskets."""

import math
from decimal import Decimal

import pytest

from storeferry.early_2024 import PERIOD
from storeferry.models.demand import price_elasticity
from storeferry.quality import losses, receipt_checks
from storeferry.reports import assortment, baskets, catalog
from storeferry.schemas import RECEIPTS_SCHEMA
from storeferry.sources.backoffice import open_source
from storeferry.sources.tables import VersionedTable
from tests.builders import line, rows_of, collect_column


def test_validation_splits_source_into_accepted_and_quarantined_rows(
    spark, messy_dir, folder
):
    invalid_df = receipt_checks.validate_receipt_lines(spark, messy_dir, folder.path)
    table = VersionedTable(folder / "checked_receipts", RECEIPTS_SCHEMA)
    assert rows_of(table.read()) == rows_of(
        open_source(spark, messy_dir).table("blokk_tet")
    )
    assert table.read([receipt_checks.QUARANTINED]).count() == invalid_df.count()
    assert not table.read([receipt_checks.ACCEPTED]).isEmpty()


def test_value_check_tolerates_difference_of_exactly_one(spark, source_of):
    prices = [Decimal("99"), Decimal("98.9999"), None]
    rows = [line(n, "03-01", bteny_ar=price) for n, price in enumerate(prices)]
    source = source_of(blokk_tet=rows, cik=[(1, "A", "")])
    invalid_df = receipt_checks.validate_receipt_lines(spark, source)
    assert rows_of(invalid_df, "trx_id", "bad_value") == [(1, True)]


def test_missed_lines_are_classified_by_reason(spark, source_of):
    rows = [
        line(1, None, "03-01 08:00"),
        line(2, "02-01", "03-01 08:00"),
        line(3, "03-04", "03-01 08:00"),
        line(4, "03-01", "03-02 08:00"),
        line(5, "03-01"),
        line(6, "03-09", "03-01 13:00"),
    ]
    missed_df = losses.find_missed_receipt_lines(
        spark, source_of(blokk_tet=rows), PERIOD
    )
    reasons = ["no_date", "too_late", "dated_ahead", "below_cursor"]
    assert rows_of(missed_df, "trx_id", "reason") == list(enumerate(reasons, 1))


def test_rerun_overwrites_persisted_report(spark, source_of, folder):
    for product_id in (1, 2):
        catalog_df = catalog.product_catalog(
            spark, source_of(cik=[(product_id, "", "")]), folder.path
        )
        assert rows_of(catalog_df) == [(product_id, "", "", 0, [], [], [], [])]


def test_abc_class_upper_bounds_are_inclusive(spark, source_of):
    turnover = {"a": 80, "b": 15, "c": 5, "returned": -1}
    rows = [
        line(n, "03-01", arukod=code, bteny_ert=value)
        for n, (code, value) in enumerate(turnover.items())
    ]
    classes_df = assortment.classify_products_abc(spark, source_of(blokk_tet=rows))
    assert rows_of(classes_df) == [
        ("a", 80, 1, 0.8, "A"),
        ("b", 15, 2, 0.95, "B"),
        ("c", 5, 3, 1.0, "C"),
    ]


def test_constant_revenue_has_elasticity_of_minus_one(spark, source_of):
    rows = [
        line(n, f"03-{n:02}", bteny_ar=2**n, menny=2 ** (10 - n)) for n in range(1, 11)
    ]
    fits = rows_of(price_elasticity(spark, source_of(blokk_tet=rows)))
    assert fits == [("A", 10, pytest.approx(-1), pytest.approx(math.log(1024)))]


def test_frequent_itemsets_handle_receipt_containing_all_products(spark, source_of):
    groups = [[f"{group_id:03}{suffix}" for suffix in "abc"] for group_id in range(900)]
    receipts = [*groups, [code for group in groups for code in group]]
    sales = [
        (receipt_no, code)
        for receipt_no, codes in enumerate(receipts)
        for code in codes
    ]
    rows = [
        line(n, "03-01", sorszam=receipt_no, arukod=code)
        for n, (receipt_no, code) in enumerate(sales)
    ]
    itemsets_df = baskets.find_frequent_product_sets(
        spark, source_of(blokk_tet=rows), min_receipts=2
    )
    assert collect_column(itemsets_df.where("set_size = 3"), "products") == groups
    assert rows_of(itemsets_df.groupBy("receipt_count").count()) == [
        (2, 7 * len(groups))
    ]
