"""Tests for the models, using held-out data and small cases with known results."""

from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pytest

from storeferry.early_2024 import forecast_store_turnover
from storeferry.models.departments import classify_departments
from storeferry.models.loyalty import loyalty_segments, recommend_products
from storeferry.reports.sales import compute_store_turnover_trend
from storeferry.sources.backoffice import open_source
from tests.builders import day, line, rows_of, collect_column


@pytest.fixture
def sample(spark, data_dir):
    return open_source(spark, data_dir / "sf0.01")


@pytest.mark.parametrize(
    "job",
    [
        forecast_store_turnover,
        classify_departments,
        loyalty_segments,
        recommend_products,
    ],
)
def test_models_are_deterministic_and_handle_empty_input(
    spark, data_dir, empty_dir, configure, job
):
    baseline = rows_of(job(spark, data_dir / "sf0.001"))
    configure(
        {
            "spark.sql.shuffle.partitions": "7",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    assert rows_of(job(spark, data_dir / "sf0.001")) == baseline != []
    assert job(spark, empty_dir).isEmpty()


def test_forecast_outperforms_seasonal_naive_baseline(spark, sample):
    daily_rows = rows_of(
        compute_store_turnover_trend(spark, sample), "site", "egyseg", "datum", "gross"
    )
    turnover = defaultdict(int, {row[:3]: row[3] for row in daily_rows})
    error = naive_error = 0
    for site, store, sale_date, actual, forecast in rows_of(
        forecast_store_turnover(spark, sample)
    ):
        assert actual == turnover[site, store, sale_date]
        baseline_date = sale_date - timedelta(7 if sale_date <= day("04-23") else 14)
        error += abs(float(actual) - forecast)
        naive_error += abs(float(actual - turnover[site, store, baseline_date]))
    assert error < 0.85 * naive_error


def test_forecast_learns_weekly_seasonality_without_data_leakage(spark, source_of):
    mondays = {"04-01": 100, "04-08": 9000, "04-15": 120, "04-22": 7777}
    rows = [
        line(n, sale_date, bteny_ert=value)
        for n, (sale_date, value) in enumerate(mondays.items())
    ]
    rows += [
        line(10, "04-16", egyseg="returns", bteny_ert=-50),
        line(11, "04-17", egyseg="new"),
    ]
    forecast = forecast_store_turnover(spark, source_of(blokk_tet=rows))
    assert Counter(collect_column(forecast, "egyseg")) == {"001": 14, "returns": 14}
    assert rows_of(forecast.where("forecast <> 0"), "datum", "actual", "forecast") == [
        (day("04-22"), 7777, 120),
        (day("04-29"), 0, 120),
    ]


def test_department_classifier_outperforms_majority_class_on_held_out_products(
    spark, sample
):
    result = classify_departments(spark, sample).where("label IS NOT NULL")
    ((majority_label, _),) = Counter(
        collect_column(result.where("NOT held_out"), "label")
    ).most_common(1)
    held_out = rows_of(result.where("held_out"), "label", "predicted")
    accuracy = np.mean([label == predicted for label, predicted in held_out])
    assert accuracy > np.mean([label == majority_label for label, _ in held_out]) + 0.4


def test_department_classifier_ignores_case_and_held_out_labels(spark, source_of):
    names = ["Fresh milk", "milk 1 l", "Sajt", "Rye bread", "RYE", None, "BREAD!"]
    source = source_of(
        cik=[(product_id, "", name) for product_id, name in enumerate(names, 1)],
        ccs=[
            (1, "0101", "", 2),
            (2, "0201", "", 2),
            (3, "0301", "", 2),
            (4, None, "", 2),
        ],
        ccscik=[(1, 1, 1), (2, 1, 2), (3, 1, 3), (4, 2, 4), (5, 3, 5), (6, 4, 4)],
    )
    assert rows_of(classify_departments(spark, source))[3:] == [
        (4, "02", False, "02"),
        (5, "03", True, "02"),
        (6, None, False, "01"),
        (7, None, False, "02"),
    ]
    untrained = classify_departments(spark, source.where("ccscik", "cik_id = 5"))
    assert collect_column(untrained, "predicted") == [None] * 7


def test_segments_are_compact_and_ordered_by_centroid(spark, sample):
    cards = np.array(
        rows_of(loyalty_segments(spark, sample).drop("tvr_azon")), dtype=float
    )
    log_features = np.log1p(cards[:, :3].clip(min=0))
    segments = cards[:, 3].astype(int)
    points = (log_features - log_features.mean(axis=0)) / log_features.std(axis=0)
    assert set(segments) == set(range(5))
    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(5)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert np.mean(distances.argmin(axis=1) == segments) >= 0.95
    assert ((points - centroids[segments]) ** 2).sum() <= 0.2 * (points**2).sum()
    assert list(centroids.sum(axis=1).argsort()) == list(range(5))


def test_cards_with_identical_features_share_one_segment(spark, source_of):
    cards = ["K1", "K2", "K3", "", None]
    source = source_of(
        blokk_tet=[line(n, "01-01", tvr_azon=c) for n, c in enumerate(cards)]
    )
    assert rows_of(loyalty_segments(spark, source)) == [
        (card, 1, 1, 100, 0) for card in cards[:3]
    ]


def test_recommendations_use_baskets_and_exclude_banned_unknown_and_purchased(
    spark, source_of
):
    baskets = [(f"cook {n}", ["pasta", "sauce", "wine", "unlisted"]) for n in range(5)]
    baskets += [(f"other {n}", ["milk"]) for n in range(9)] + [("newcomer", ["pasta"])]
    sales = [
        (n, card, code) for n, (card, codes) in enumerate(baskets) for code in codes
    ]
    source = source_of(
        blokk_tet=[
            line(trx_id, "01-01", sorszam=receipt, tvr_azon=card, arukod=code)
            for trx_id, (receipt, card, code) in enumerate(sales)
        ],
        cik=[
            (n, code, "") for n, code in enumerate(["pasta", "sauce", "wine", "milk"])
        ],
        cikuzf=[(1, 2, None)],
    )
    recommendations = defaultdict(list)
    for card, _, code, *_ in rows_of(recommend_products(spark, source, count=2)):
        recommendations[card].append(code)
    assert recommendations["newcomer"] == ["sauce", "milk"]
    assert recommendations["other 0"] == ["pasta", "sauce"]
    assert recommendations["cook 0"] == ["milk"]


def test_recommendations_outperform_best_seller_baseline(spark, sample):
    training_source = sample.recorded_by(day("03-31"))
    recommendations = rows_of(
        recommend_products(spark, training_source), "tvr_azon", "arukod"
    )
    baseline_df = recommend_products(spark, training_source, min_confidence=2)
    best_sellers = rows_of(baseline_df, "tvr_azon", "arukod")
    held_out_df = sample.table("blokk_tet").where("datum >= '2024-04-01' AND menny > 0")
    purchases = set(rows_of(held_out_df, "tvr_azon", "arukod"))
    assert len(recommendations) == len(best_sellers)
    assert len(purchases.intersection(recommendations)) > len(
        purchases.intersection(best_sellers)
    )
