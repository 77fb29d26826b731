"""Tests for feed loading rules in default and legacy mode, using hand-computed cases."""

import random
from datetime import timedelta

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from storeferry.functions.dates import DateWindow
from storeferry.plans import catch_up, feeds
from storeferry.plans.cursors import Run
from storeferry.plans.sync import sync
from storeferry.sources.warehouse import ParquetWarehouse
from tests.builders import day, documents, line, rows_of, collect_column

GOODS_IN, GOODS_OUT, STOCKTAKE = 1, 2, 3

DAY_BOUNDARY_DOCUMENTS = documents(
    ("03-01 00:00", GOODS_IN),
    ("03-01 09:00", GOODS_OUT),
    ("03-02 00:00", STOCKTAKE),
    ("03-02 09:00", STOCKTAKE),
    ("03-02 23:59:59.5", GOODS_IN),
    ("03-03 00:00", GOODS_IN),
)


def load(source, warehouse, feed, config=Run()):
    sync(source, warehouse, config, [feed])
    return warehouse.table(feed.target).read()


def links(*ids):
    return [(link_id, None, None) for link_id in ids]


def test_loads_only_ids_above_cursor(source_of, warehouse):
    load(source_of(ccscik=links(-1, 0, 1, 3)), warehouse, feeds.CATEGORY_LINKS)
    target = load(
        source_of(ccscik=links(1, 2, 3, 4, 2**63 - 1)), warehouse, feeds.CATEGORY_LINKS
    )
    assert collect_column(target, "id") == [1, 3, 4, 2**63 - 1]


@settings(
    max_examples=4,
    deadline=None,
    derandomize=True,
    suppress_health_check=[HealthCheck.function_scoped_fixture],
)
@given(
    ids=st.sets(st.integers(-3, 30), min_size=5),
    sizes=st.lists(st.integers(-3, 30), min_size=2, max_size=3),
)
def test_incremental_loads_match_full_load(spark, source_of, ids, sizes):
    source = source_of(ccscik=links(*ids))
    warehouse = ParquetWarehouse.at(spark)
    for max_id in sizes:
        load(source.where("ccscik", f"id <= {max_id}"), warehouse, feeds.CATEGORY_LINKS)
    target = load(source, warehouse, feeds.CATEGORY_LINKS)
    assert collect_column(target, "id") == sorted(
        link_id for link_id in ids if link_id > 0
    )


def test_product_has_one_row_per_tax_class_and_base_unit(source_of, warehouse):
    source = source_of(
        cik=[
            (1, "001", " twice "),
            (2, "002", "no base unit"),
            (3, None, "unlisted tax class"),
        ],
        cikadt=[(1, 1), (2, 1), (3, 99)],
        cikmny=[(1, 1, 1, 1), (2, 1, 2, 1), (3, 2, 1, 2), (4, 3, 1, 1)],
    )
    assert rows_of(load(source, warehouse, feeds.PRODUCTS)) == [
        (1, "001", " twice ", "DB", 27),
        (1, "001", " twice ", "KG  ", 27),
    ]


def test_categories_load_up_to_max_leaf_level_id(source_of, warehouse):
    tree = [(1, "", "", 3), (2, "", "", 5), (3, "", "", 4)]
    assert collect_column(
        load(source_of(ccs=tree), warehouse, feeds.CATEGORIES), "id"
    ) == [1, 2]
    updated = source_of(ccs=[*tree, (4, "", "", 5)])
    assert collect_column(load(updated, warehouse, feeds.CATEGORIES), "id") == [
        1,
        2,
        3,
        4,
    ]


@pytest.mark.parametrize(("legacy", "times"), [(False, 1), (True, 2)])
def test_codes_after_last_barcode_reload_only_in_legacy_mode(
    source_of, warehouse, legacy, times
):
    source = source_of(
        cik=[(7, "007", "")],
        cikmny=[(1, 7, 1, 1), (2, 7, 1, 2)],
        cikkod=[(1, 3, "96385074"), (2, 10, None)],
    )
    for _ in range(2):
        sync(source, warehouse, Run(legacy=legacy), feeds.UNIT_CODE_FEEDS)
    assert (
        rows_of(warehouse.table(feeds.ALT_CODES.target).read()) == [(7, None)] * times
    )
    assert rows_of(warehouse.table(feeds.BARCODES.target).read()) == [
        (7, 1, "96385074")
    ]


@pytest.mark.parametrize(
    ("legacy", "ids"), [(False, [5, 10, 11, 12]), (True, [5, 11, 12])]
)
def test_only_legacy_mode_skips_first_id_of_window_above_cursor(
    source_of, warehouse, legacy, ids
):
    source = source_of(
        blokk_tet=[line(5, "03-01"), *(line(n, "03-20") for n in (10, 11, 12))]
    )
    load(source, warehouse, feeds.MAIN_RECEIPTS, Run(day("03-01")))
    target = load(
        source, warehouse, feeds.MAIN_RECEIPTS, Run(day("03-20"), legacy=legacy)
    )
    assert collect_column(target, "id") == ids


def test_lookback_window_boundaries(source_of, warehouse):
    rows = [
        line(1, "03-04", "03-10 09:00"),
        line(2, "03-05", "03-10 09:00"),
        line(3, "03-10", "03-10 23:59:59.999999"),
        line(4, "03-10", "03-11 00:00"),
        line(5, "03-11", "03-10 09:00"),
        line(6, None, "03-10 09:00"),
        line(7, "03-10", site="trafik"),
    ]
    target = load(
        source_of(blokk_tet=rows), warehouse, feeds.MAIN_RECEIPTS, Run(day("03-10"))
    )
    assert collect_column(target, "id") == [2, 3]


@pytest.mark.parametrize(
    ("legacy", "ids"), [(False, [1, 2, 3, 3, 4, 5]), (True, [1, 2, 5])]
)
def test_dated_run_backfills_gap_below_cursor_unless_legacy(
    source_of, warehouse, legacy, ids
):
    on_time_rows = [line(1, "03-02"), line(2, "02-28"), line(5, "03-02")]
    # A correction moves line 2 into the window, but it is already stored under its original date.
    late_rows = [line(n, "03-02", "03-15 08:00") for n in (2, 3, 3, 4)]
    source = source_of(blokk_tet=on_time_rows + late_rows)
    load(source, warehouse, feeds.MAIN_RECEIPTS, Run(day("03-02")))
    for _ in range(2):
        config = Run.dated("2024.3.1", "2024.3.3", day("03-20"), legacy)
        assert (
            collect_column(load(source, warehouse, feeds.MAIN_RECEIPTS, config), "id")
            == ids
        )


@pytest.mark.parametrize(("recover", "ids"), [(False, [2]), (True, [1, 2])])
def test_out_of_order_line_loads_only_with_recovery(source_of, warehouse, recover, ids):
    source = source_of(blokk_tet=[line(1, "03-01", "03-02 08:00"), line(2, "03-01")])
    for today in ("03-01", "03-02"):
        target = load(
            source, warehouse, feeds.MAIN_RECEIPTS, Run(day(today), recover=recover)
        )
    assert collect_column(target, "id") == ids


def test_receipt_feed_names_are_sanitized_and_unique_per_site():
    sites = ["main", "Main", "main ", "trafik", "", "../up", "_2e_", "."]
    names = {feeds.make_receipt_feed(site).name for site in sites}
    assert len(names) == len(sites)
    assert all(name.isidentifier() and name.islower() for name in names)


@pytest.mark.parametrize(
    ("legacy", "values"), [(False, [10, 20, 30, 40, 50, 60]), (True, [10, 20, 30, 60])]
)
def test_grill_purchases_at_day_boundaries(source_of, warehouse, legacy, values):
    source = source_of(**DAY_BOUNDARY_DOCUMENTS)
    for today in ("03-03", "03-04"):
        target = load(
            source, warehouse, feeds.GRILL_PURCHASES, Run(day(today), legacy=legacy)
        )
    assert rows_of(target, "new_id", "ertek") == list(enumerate(values, 1))


@pytest.mark.parametrize(
    ("legacy", "second_day"),
    [(False, (150, 100, None, 2)), (True, (None, None, None, None))],
)
def test_logistics_at_day_boundaries(source_of, warehouse, legacy, second_day):
    config = Run(day("03-03"), legacy=legacy)
    assert rows_of(
        load(source_of(**DAY_BOUNDARY_DOCUMENTS), warehouse, feeds.LOGISTICS, config)
    ) == [
        (1, day("03-01"), 30, 20, 20, 2),
        (2, day("03-02"), *second_day),
    ]


def test_loaded_day_is_not_reprocessed(source_of, warehouse):
    backdated = ("03-01 10:00", GOODS_IN, "03-03 10:00")
    source = source_of(
        **documents(("03-01 09:00", GOODS_IN), backdated, ("03-03 09:00", GOODS_IN))
    )
    for today in ("03-02", "03-04", "03-04"):
        target = load(source, warehouse, feeds.LOGISTICS, Run(day(today)))
    assert rows_of(target, "new_id", "forg_brutto") == [(1, 30), (2, 90)]


def test_catch_up_matches_daily_runs(spark, source_of, warehouse, tmp_path):
    rng = random.Random(8)

    def random_timestamp(time_of_day="12:00"):
        return f"03-{rng.randint(1, 12):02} {time_of_day}"

    times = ["00:00", "23:59:59", "23:59:59.5"]
    source = source_of(
        blokk_tet=[
            line(
                rng.randrange(-2, 25) + 3 * n,
                random_timestamp()[:5],
                f"03-{1 + n // 5:02} 08:00",
            )
            for n in range(60)
        ],
        **documents(
            *(
                (random_timestamp(rng.choice(times)), GOODS_IN, random_timestamp())
                for _ in range(40)
            )
        ),
    )
    period = DateWindow(day("03-03"), day("03-10"))
    for today in (period.start + timedelta(offset) for offset in range(8)):
        receipts = load(source, warehouse, feeds.MAIN_RECEIPTS, Run(today))
        if today > period.start:
            logistics = load(
                source, warehouse, feeds.LOGISTICS, Run(today, legacy=True)
            )

    rebuilt = ParquetWarehouse.at(spark, str(tmp_path / "rebuilt"))
    catch_up.catch_up_receipts(spark, source, period, output_dir=rebuilt.folder.path)
    assert (
        rows_of(rebuilt.table(feeds.MAIN_RECEIPTS.target).read())
        == rows_of(receipts)
        != []
    )
    daily_totals = catch_up.catch_up_logistics_legacy(spark, source, period)
    assert rows_of(daily_totals.drop("run_day")) == rows_of(logistics) != []
    with pytest.raises(ValueError, match="must start empty"):
        catch_up.catch_up_receipts(
            spark, source, period, output_dir=rebuilt.folder.path
        )
