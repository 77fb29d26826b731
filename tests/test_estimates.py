"""Tests that compare sketch-based reports with exact results."""

import bisect
import random
from collections import Counter, defaultdict

import pytest

from storeferry.reports import estimates, sales
from storeferry.sources.backoffice import open_source
from tests.builders import line, rows_of


@pytest.fixture(params=["sample", "messy"])
def source(request, spark, data_dir, messy_dir):
    return open_source(
        spark, data_dir / "sf0.01" if request.param == "sample" else messy_dir
    )


def test_small_distinct_counts_are_exact_at_every_grain(spark, source):
    groups = defaultdict(list)
    source_rows = rows_of(
        source.table("blokk_tet"), "egyseg", "datum", "tvr_azon", "arukod"
    )
    for store, sale_date, *row in source_rows:
        if store is not None and sale_date is not None:
            month = sale_date.replace(day=1)
            grains = [
                ("month_store", month, store),
                ("month", month, None),
                ("store", None, store),
            ]
            for grain in (*grains, ("total", None, None)):
                groups[grain].append(row)
    expected = set()
    for grain, rows in groups.items():
        cards, products = map(set, zip(*rows))
        expected.add(
            (*grain, len(rows), len(cards - {None, ""}), len(products - {None}))
        )
    assert Counter(rows_of(estimates.distinct_cards(spark, source))) == Counter(
        expected
    )


def test_large_distinct_counts_are_within_tolerance_and_ignore_duplicates(spark):
    lines_df = spark.range(120_000).selectExpr(
        "string(id % 2) AS egyseg",
        "date_add(DATE '2024-01-30', int(id % 3)) AS datum",
        "concat('K', id) AS tvr_azon",
        "string(NULL) AS arukod",
    )
    baseline, with_duplicates = (
        estimates.merge_sketches(estimates.daily_sketches(df))
        for df in (lines_df, lines_df.union(lines_df).repartition(7))
    )
    for *_, card_count, estimate, product_count in rows_of(baseline):
        assert estimate == pytest.approx(card_count, rel=0.04) and product_count == 0
    assert rows_of(baseline.drop("row_count")) == rows_of(
        with_duplicates.drop("row_count")
    )


def test_quantiles_are_receipt_values_within_rank_tolerance(spark, source):
    receipts = sales.receipt_totals(spark, source).where("gross IS NOT NULL")
    totals_by_store = defaultdict(list)
    for site, store, value in rows_of(receipts, "site", "egyseg", "gross"):
        totals_by_store[site, store].append(value)
    result = rows_of(estimates.receipt_quantiles(spark, source))
    assert [row[:3] for row in result] == [
        (*key, len(values)) for key, values in totals_by_store.items()
    ]
    for site, store, count, *quantiles in result:
        values = totals_by_store[site, store]
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles):
            first = bisect.bisect_left(values, estimate) + 1
            last = bisect.bisect(values, estimate)
            tolerance = 0.005 * count + 1
            assert (
                first <= last
                and first - tolerance <= probability * count <= last + tolerance
            )


def assert_dominant_products(spark, source):
    counts = Counter(
        rows_of(source.table("blokk_tet").dropna(subset="arukod"), "site", "arukod")
    )
    site_totals = Counter(site for site, _ in counts.elements())
    reported = {
        row[:2]: row[2:] for row in rows_of(estimates.dominant_products(spark, source))
    }
    for (site, code), count in counts.items():
        if (site, code) in reported:
            assert count >= 0.004 * site_totals[site]
            expected_count = pytest.approx(count, abs=site_totals[site] / 1000)
            assert reported[site, code] == (site_totals[site], expected_count)
        else:
            assert count < 0.005 * site_totals[site]


def test_dominant_products(spark, source):
    assert_dominant_products(spark, source)


def test_dominant_products_when_cardinality_exceeds_sketch_capacity(spark, source_of):
    frequent = [
        f"leader {n}"
        for n in range(40)
        for _ in range(random.Random(n).randint(330, 480))
    ]
    codes = frequent + [f"rare {n}" for n in range(90_000 - len(frequent))]
    rows = [line(1, "01-01", arukod=code) for code in codes]
    assert_dominant_products(spark, source_of(blokk_tet=rows))


@pytest.mark.parametrize(
    "job",
    [
        estimates.distinct_cards,
        estimates.receipt_quantiles,
        estimates.dominant_products,
    ],
)
def test_empty_input_returns_no_estimates(spark, empty_dir, job):
    assert job(spark, empty_dir).isEmpty()
