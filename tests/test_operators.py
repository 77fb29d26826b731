"""Test each operator against a brute-force reference implementation in plain Python."""

import itertools
import random
from collections import Counter
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from storeferry.functions.ids import IdRange
from storeferry.operators.components import component_roots
from storeferry.operators.differences import (
    missing_copies,
    missing_keys,
    explode_copies,
    anti_join,
)
from storeferry.operators.history import version_history
from storeferry.operators.itemsets import find_frequent_itemsets
from storeferry.operators.joins import BatchStats
from storeferry.operators.pairs import find_frequent_pairs
from storeferry.operators.ranking import with_row_numbers, with_running_totals
from storeferry.operators.sequences import find_sequence_gaps
from storeferry.schemas import LONG, STRING, TIMESTAMP_NTZ, make_schema
from storeferry.session import create_small_df
from tests.builders import parse_timestamp, rows_of, collect_column

KEYED_SCHEMA = make_schema(key=STRING, number=LONG)


def test_anti_join_excludes_rows_with_existing_keys(spark):
    source_df = create_small_df(
        spark, [("a", 1), ("a", 1), ("a ", 2), (None, 2), (None, None)], KEYED_SCHEMA
    )
    target_df = create_small_df(
        spark, [("a", 2), (None, None), (None, None)], KEYED_SCHEMA
    )
    unmatched_df = anti_join(source_df, target_df, ["key", "number"])
    assert rows_of(unmatched_df) == [(None, 2), ("a", 1), ("a", 1), ("a ", 2)]
    assert rows_of(missing_keys(source_df, target_df, ["key", "number"])) == rows_of(
        unmatched_df.distinct()
    )


def test_missing_copies_returns_multiset_difference(spark):
    source_counts = Counter(
        {("hot", 1): 3503, ("even", 1): 2001, (None, None): 3, ("whole", 1): 2}
    )
    target_counts = Counter(
        {("hot", 1): 2, ("even", 1): 1, (None, None): 1, ("whole", 1): 3, ("x", 1): 1}
    )
    source_df, target_df = (
        create_small_df(spark, counts.elements(), KEYED_SCHEMA)
        for counts in (source_counts, target_counts)
    )
    assert (
        Counter(rows_of(missing_copies(source_df, target_df)))
        == source_counts - target_counts
    )


def test_explode_copies_distributes_one_row_across_partitions(spark):
    copies_df = explode_copies(
        create_small_df(spark, [("hot", 20_500), ("none", 0)], KEYED_SCHEMA), "number"
    )
    assert collect_column(copies_df, "number") == list(range(1, 20_501))
    assert (
        max(collect_column(copies_df.groupBy(F.spark_partition_id()).count(), "count"))
        < 10_000
    )


def test_outlier_id_does_not_widen_batch_id_range(spark):
    batch_df = spark.range(9_000_000, 9_000_100).union(spark.range(5, 6))
    stats = BatchStats.of(batch_df, "id", F.expr("id DIV 1000"))
    assert stats == BatchStats(
        101, [0, 9000], [IdRange(5, 5), IdRange(9_000_000, 9_000_099)]
    )


@pytest.mark.parametrize("count", [0, 500])
def test_batch_stats_matches_all_sparse_ids(spark, count):
    target_df = spark.range(1000).selectExpr(
        "xxhash64(id) AS id", "id AS n", "0 AS part"
    )
    batch_df = target_df.where(F.col("n") < count)
    matched_df = BatchStats.of(batch_df, "id", F.col("part")).matching(
        target_df, "part", batch_df, ["id"]
    )
    assert collect_column(matched_df, "n") == list(range(count))


def test_running_totals_accumulate_across_range_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = random.Random(3)
    rows = [(f"{n:03}", rng.choice([None, -5, 1, 40])) for n in range(500)]
    totals = list(itertools.accumulate(number or 0 for _, number in rows))
    df = create_small_df(spark, rng.sample(rows, len(rows)), KEYED_SCHEMA)
    totals_df = with_running_totals(df, ["key"], so_far=F.col("number"))
    assert rows_of(totals_df) == [
        (*row, total, totals[-1]) for row, total in zip(rows, totals)
    ]


def test_row_numbers_are_consecutive_with_many_ties(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = spark.range(900).selectExpr("greatest(id, 300) AS day")
    numbered_rows = rows_of(with_row_numbers(df, "new_id", ["day"], after=2**40))
    assert numbered_rows == [(2**40 + 1 + n, max(n, 300)) for n in range(900)]


def test_finds_sequence_gaps_within_and_between_blocks(spark):
    rng = random.Random(4)
    groups = {
        "dense": [n for n in range(-5000, 9000) if rng.random() < 0.99],
        "edges": [4095, 4096, 8191, 8193, 8193, 10**12],
        "extreme": [2**63 - 4, 2**63 - 1],
        "single": [7],
    }
    expected = [
        (key, low + 1, high - 1)
        for key, numbers in groups.items()
        for low, high in itertools.pairwise(numbers)
        if high - low > 1
    ]
    rows = [
        (key, number) for key, numbers in groups.items() for number in [*numbers, None]
    ]
    assert (
        rows_of(
            find_sequence_gaps(
                create_small_df(spark, rows, KEYED_SCHEMA), ["key"], "number"
            )
        )
        == expected
    )


@pytest.mark.parametrize("busy_rows", [1, 40, 10_000])
def test_version_history_is_independent_of_hot_key_threshold(spark, busy_rows):
    rng = random.Random(5)
    rows, expected = [], []
    for key, count in {"a": 300, "b": 30, "c": 2, "d": 1}.items():
        minutes = sorted(rng.sample(range(2000), count))
        events = [
            (
                parse_timestamp("03-30 20:00") + timedelta(minutes=minute),
                rng.choice([None, *[1] * 9, 2]),
            )
            for minute in minutes
        ]
        rows += [(key, *event) for event in events + events[::3]]
        changes = [
            next(group)
            for _, group in itertools.groupby(events, key=lambda row: row[1])
        ]
        end_times = [timestamp for timestamp, _ in changes[1:]] + [None]
        for version, ((valid_from, value), valid_to) in enumerate(
            zip(changes, end_times), 1
        ):
            expected.append((key, version, valid_from, valid_to, value))
    df = create_small_df(
        spark, rows, make_schema(key=STRING, time=TIMESTAMP_NTZ, value=LONG)
    )
    assert rows_of(version_history(df, ["key"], "time", busy_rows)) == expected


def test_connected_components_handle_chain_star_cycle_and_degenerate_edges(spark):
    rng = random.Random(6)
    ids = rng.sample(range(-500, 5000), 700)
    chain = ids[:200]
    star = ids[200:690]
    cycle = ids[690:]
    edges = [
        *itertools.pairwise(chain),
        *((max(star), node) for node in star),
        *itertools.pairwise(cycle + cycle),
        (9000, 9000),
        (9001, None),
    ]
    expected = [
        (node, min(component))
        for component in (chain, star, cycle)
        for node in sorted(component)[1:]
    ]
    roots_df = component_roots(
        create_small_df(spark, edges, make_schema(one=LONG, other=LONG))
    )
    assert rows_of(roots_df) == sorted(expected)


@pytest.mark.parametrize(
    ("min_baskets", "tile_items"), [(3, 1000), (3, 6), (5, 2), (1, 6)]
)
def test_pair_counts_are_exact_for_all_basket_sizes(spark, min_baskets, tile_items):
    rng = random.Random(7)
    sizes = [1, 2, 3, 4, 6] * 12 + [7, 15, 15, 15, 30, 45, 60]
    baskets = [sorted(rng.sample(range(60), size)) for size in sizes]
    pair_counts = Counter(
        pair for basket in baskets for pair in itertools.combinations(basket, 2)
    )
    item_counts = Counter(itertools.chain(*baskets))
    expected = sorted(
        (a, b, count, item_counts[a], item_counts[b])
        for (a, b), count in pair_counts.items()
        if count >= min_baskets
    )
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    items_df = create_small_df(spark, rows, make_schema(basket=LONG, item=LONG))
    assert rows_of(find_frequent_pairs(items_df, min_baskets, tile_items)) == expected


@pytest.mark.parametrize(("min_baskets", "chunk"), [(4, 64), (4, 3), (100, 64)])
def test_finds_frequent_itemsets_of_all_sizes(spark, monkeypatch, min_baskets, chunk):
    monkeypatch.setattr("storeferry.operators.itemsets._PROJECTIONS_PER_CHUNK", chunk)
    rng = random.Random(8)
    baskets = [sorted(rng.sample(range(12), rng.randint(1, 8))) for _ in range(50)] + [
        [0, 1]
    ] * 5
    itemset_counts = Counter(
        itemset
        for basket in baskets
        for size in range(1, len(basket) + 1)
        for itemset in itertools.combinations(basket, size)
    )
    expected = sorted(
        (list(itemset), count)
        for itemset, count in itemset_counts.items()
        if count >= min_baskets
    )
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    items_df = create_small_df(spark, rows, make_schema(basket=LONG, item=LONG))
    assert rows_of(find_frequent_itemsets(items_df, min_baskets)) == expected


def test_oversized_basket_is_counted_without_generating_all_pairs(spark):
    # Pairing all 60,000 items in this basket would generate 1.8 billion rows.
    large_basket_df = spark.range(60_000).selectExpr("-1L AS basket", "id AS item")
    small_baskets_df = spark.range(120_000).selectExpr(
        "id DIV 2 AS basket", "id % 60000 AS item"
    )
    pairs_df = find_frequent_pairs(
        large_basket_df.union(small_baskets_df), min_baskets=3
    )
    assert rows_of(pairs_df) == [
        (item, item + 1, 3, 3, 3) for item in range(0, 60_000, 2)
    ]
