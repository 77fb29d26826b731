"""Tests for loads that are too large for a single task or a broadcast."""

import pytest
from pyspark.sql import functions as F

from storeferry.plans.corrections import CurrentLines
from storeferry.plans.recovery import compact_receipts
from storeferry.schemas import LONG, RECEIPTS_SCHEMA, make_schema
from storeferry.sources.keyed import KeyedTable
from storeferry.streaming.arrivals import LandingZone
from storeferry.streaming.receipts import track_line_states
from tests.builders import day, rows_of
from tests.workload import workload

TASK_ROWS = 200
TEXT_BYTES = 512
# Space out the IDs so that histogram resolution relative to task size matches a full-scale load.
SPARSE_ID_EXPR = "id * 1000"


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch):
    """Lower the task and broadcast thresholds so a few thousand rows count as a large load."""
    for name in (
        "operators.spreading.TASK_ROWS",
        "plans.corrections.TASK_ROWS",
        "plans.corrections.BROADCAST_ROWS",
        "operators.joins.BROADCAST_ROWS",
        "sources.files.BROADCAST_ROWS",
    ):
        monkeypatch.setattr(f"storeferry.{name}", TASK_ROWS)


def deliveries(spark, start, end, hour, trx_id="id"):
    """Generate synthetic receipt rows with incompressible text and the quantity set to `hour`."""
    exprs = {
        "site": "'main'",
        "trx_id": trx_id,
        "datum": "'2024-03-01'",
        "menny": hour,
        "tvr_azon": " || ".join(
            f"sha2(concat({trx_id}, '/{n}'), 512)" for n in range(4)
        ),
        "recorded_at": f"'2024-03-01 {hour:02}:00:00'",
    }
    columns = (
        F.expr(str(exprs.get(f.name, "NULL"))).cast(f.dataType) for f in RECEIPTS_SCHEMA
    )
    return (
        spark.range(start, end, numPartitions=2)
        .select(*columns)
        .toDF(*RECEIPTS_SCHEMA.names)
    )


def with_null_column(df, column):
    return df.withColumn(column, F.lit(None).cast(RECEIPTS_SCHEMA[column].dataType))


def get_max_rows_per_file(df):
    return df.groupBy(F.input_file_name()).count().agg(F.max("count")).first()[0]


def test_merge_shuffles_new_lines_once_and_skips_replayed_lines(spark, folder):
    lines = CurrentLines(folder)
    batch_bytes = 4000 * TEXT_BYTES
    first = deliveries(spark, 0, 4000, 8)
    second = deliveries(spark, 3950, 7950, 9)
    replayed = second.union(deliveries(spark, 10, 15, 10))
    steps = [
        (first, 4000, 1.5),
        (second, 4000, 1.5),
        (second, 0, 0.2),
        (replayed, 5, 0.2),
    ]
    for batch, expected_changes, max_shuffle_ratio in steps:
        with workload(spark) as metrics:
            assert lines.merge(batch) == expected_changes
        assert metrics.shuffled_bytes < max_shuffle_ratio * batch_bytes
    assert rows_of(lines.read().groupBy("menny").count()) == [
        (8, 3945),
        (9, 4000),
        (10, 5),
    ]


def test_merge_handles_bulk_corrections_and_duplicate_keys(spark, folder):
    lines = CurrentLines(folder)
    assert (
        lines.merge(deliveries(spark, 0, 1000, 8).union(deliveries(spark, 0, 100, 11)))
        == 1000
    )
    assert lines.merge(deliveries(spark, 0, 600, 9)) == 500
    duplicates_df = deliveries(spark, 0, 900, 10, trx_id="999")
    assert lines.merge(duplicates_df.union(deliveries(spark, 900, 1300, 7))) == 301
    expected = [(7, 300), (8, 399), (9, 500), (10, 1), (11, 100)]
    assert rows_of(lines.read().groupBy("menny").count()) == expected


def test_merge_profiles_and_compares_each_batch_once(spark, folder):
    lines = CurrentLines(folder)
    first = deliveries(spark, 0, 4000, 8, SPARSE_ID_EXPR)
    second = deliveries(spark, 3950, 7950, 9, SPARSE_ID_EXPR)
    for batch, expected_changes, max_scans in [
        (first, 4000, 2),
        (second, 4000, 3),
        (second, 0, 3),
    ]:
        with workload(spark) as metrics:
            assert lines.merge(batch) == expected_changes
        assert metrics.read_rows < (max_scans + 0.5) * 4000
        assert metrics.shuffled_bytes < 1.5 * 4000 * TEXT_BYTES
    assert rows_of(lines.read().groupBy("menny").count()) == [(8, 3950), (9, 4000)]
    assert get_max_rows_per_file(lines.table.changes(after=0)) <= TASK_ROWS


@pytest.mark.parametrize("overlap", [50, 500])
def test_merge_ignores_stale_rows_in_large_batch(spark, folder, overlap):
    lines = CurrentLines(folder)
    lines.merge(deliveries(spark, 0, 1000, 9, SPARSE_ID_EXPR))
    assert (
        lines.merge(deliveries(spark, 1000 - overlap, 2000, 8, SPARSE_ID_EXPR)) == 1000
    )
    assert rows_of(lines.read().groupBy("menny").count()) == [(8, 1000), (9, 1000)]


@pytest.mark.parametrize("count", [50, 1000])
def test_merge_handles_null_keys_null_timestamps_duplicates_and_empty_batches(
    spark, folder, count
):
    lines = CurrentLines(folder)
    line = deliveries(spark, 0, 1, 7, SPARSE_ID_EXPR)
    first = deliveries(spark, 0, count, 8, SPARSE_ID_EXPR)
    second = deliveries(spark, 1, count, 9, SPARSE_ID_EXPR)
    assert lines.merge(first.limit(0)) == 0
    assert (
        lines.merge(first.union(first).union(with_null_column(line, "trx_id")))
        == count + 1
    )
    nulls_df = with_null_column(line, "site").union(
        with_null_column(line, "recorded_at")
    )
    assert lines.merge(second.union(second).union(nulls_df)) == count
    assert lines.merge(first.limit(0)) == 0
    assert rows_of(lines.read().groupBy("menny").count()) == [
        (7, 2),
        (8, 1),
        (9, count - 1),
    ]


def test_merge_pre_aggregates_hot_key_before_shuffle(spark, folder):
    lines = CurrentLines(folder)
    for hour in (8, 9):
        hot_key_df = deliveries(spark, 0, 20_000, hour, trx_id="0")
        with workload(spark) as metrics:
            assert (
                lines.merge(
                    deliveries(spark, 0, 1000, hour, SPARSE_ID_EXPR).union(hot_key_df)
                )
                == 1000
            )
        assert metrics.shuffled_rows < 15_000
    assert rows_of(lines.read().groupBy("menny").count()) == [(9, 1000)]


def test_compaction_splits_large_partition_and_hot_key_in_one_shuffle(spark, folder):
    lines_df = deliveries(spark, 0, 3000, 8).drop("recorded_at")
    hot_key_df = lines_df.withColumn("trx_id", F.lit(5000))
    appended_df = lines_df.union(lines_df.where("trx_id < 500")).union(hot_key_df)
    with workload(spark) as metrics:
        report = compact_receipts(appended_df, folder)
    assert rows_of(report) == [("main", day("03-01"), 6500, 6000, 5000, None)]
    assert metrics.shuffled_rows < 6600
    assert get_max_rows_per_file(spark.read.parquet(folder.path)) < 2 * TASK_ROWS


def test_keyed_table_splits_block_sort_across_tasks(spark, folder):
    table = KeyedTable(folder, make_schema(id=LONG, value=LONG), ["id"])
    for value, count in enumerate((4000, 3000)):
        assert (
            table.upsert(spark.range(count).withColumn("value", F.lit(value))) == count
        )
    assert rows_of(table.read().groupBy("value").count()) == [(0, 1000), (1, 3000)]
    for name in ("version=1", "version=2", "base=2"):
        assert (
            get_max_rows_per_file(spark.read.parquet((folder / name).path))
            < 2 * TASK_ROWS
        )


def test_upsert_range_partitions_rows_without_sampling(spark, folder):
    def make_batch(start, value):
        return spark.range(start, start + 4000).selectExpr(
            f"{SPARSE_ID_EXPR} AS id", f"{value} AS value"
        )

    table = KeyedTable(folder, make_schema(id=LONG, value=LONG), ["id"])
    table.upsert(make_batch(0, 0))
    with workload(spark) as metrics:
        assert table.upsert(make_batch(3950, 1)) == 4000
    # The batch is staged, profiled, matched and written; few existing rows are near its key range.
    assert metrics.read_rows < 4.5 * 4000
    assert rows_of(table.read().groupBy("value").count()) == [(0, 3950), (1, 4000)]
    inserted = table.changes(after=1).where("old IS NULL")
    assert get_max_rows_per_file(inserted) <= TASK_ROWS
    file_stats = (
        inserted.groupBy(F.input_file_name()).agg(F.min("id"), F.max("id")).collect()
    )
    bounds = [
        bound
        for id_range in sorted(row[1:] for row in file_stats)
        for bound in id_range
    ]
    assert bounds == sorted(bounds)


def test_large_stream_batches_handle_duplicates_late_rows_nulls_and_empty_files(
    spark, tmp_path, folder
):
    first = deliveries(spark, 0, 1000, 9, SPARSE_ID_EXPR)
    line = deliveries(spark, 0, 1, 7, SPARSE_ID_EXPR)
    late = deliveries(spark, 500, 1500, 8, SPARSE_ID_EXPR)
    batches = [
        first.union(with_null_column(line, "trx_id")),
        late.union(late).union(with_null_column(line, "recorded_at")),
        first.limit(0),
        with_null_column(
            deliveries(spark, 900, 1200, 10, SPARSE_ID_EXPR), "menny"
        ).union(with_null_column(line, "site")),
    ]
    landing = LandingZone(str(tmp_path / "landing"))
    for batch in batches:
        batch.write.parquet(landing.path, mode="append")
        states = track_line_states(landing, folder)
    counts_by_hour = states.groupBy(
        F.hour("first_seen"), F.hour("last_seen"), "menny"
    ).count()
    assert rows_of(counts_by_hour) == [
        (7, 7, 7, 2),
        (8, 8, 8, 300),
        (8, 9, 9, 400),
        (8, 10, None, 300),
        (9, 9, 9, 500),
    ]
