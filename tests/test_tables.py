from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark import TaskContext
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from storeferry.schemas import DATE, LONG, make_schema
from storeferry.session import create_small_df
from storeferry.sources.files import Snapshot, create_scratch_folder, scratch_scope
from storeferry.sources.keyed import KeyedTable
from storeferry.sources.tables import (
    AppendTable,
    TableSpec,
    TableState,
    VersionedTable,
    publish_table,
)
from tests.builders import day, rows_of, collect_column
from tests.comparison import corrupt_files

SCHEMA = make_schema(datum=DATE, id=LONG)
SPEC = TableSpec("sales", SCHEMA, tracked=("id",), partition_by=("datum",))


def dated(spark, *rows):
    return create_small_df(spark, rows, SCHEMA)


def make_failing_df(spark):
    ids_df = spark.range(0, 100, numPartitions=4)
    return ids_df.selectExpr(
        "current_date() AS datum", "IF(id < 99, id, raise_error('lost')) AS id"
    )


def test_missing_table_reads_as_empty_with_schema(folder):
    table = AppendTable(folder, SPEC)
    assert table.read().schema == SCHEMA and table.read().isEmpty()
    assert table.state() == TableState()
    assert not folder.exists()


def test_append_preserves_schema_column_order_and_run_number(spark, folder):
    table = AppendTable(folder, SPEC)
    assert (
        table.append(dated(spark, (day("01-01"), 5), (None, 9)).select("id", "datum"))
        == 2
    )
    assert table.append(dated(spark, (day("01-01"), 7)), run_no=12) == 1
    assert rows_of(table.read_with_runs()) == [
        (None, 9, 1),
        (day("01-01"), 5, 1),
        (day("01-01"), 7, 12),
    ]
    assert table.state() == TableState(3, {"id": 9})
    assert collect_column(spark.read.parquet(folder.path), "id") == [5, 7, 9]


def test_empty_append_leaves_no_files(spark, folder):
    table = AppendTable(folder, SPEC)
    assert table.append(dated(spark)) == 0
    assert folder.names() == [] and table.read().isEmpty()


def test_state_rejects_files_outside_run_partitions(spark, folder):
    dated(spark, (None, 1)).write.parquet(folder.path)
    with pytest.raises(ValueError, match="run_no"):
        AppendTable(folder, SPEC).state()


def test_append_rejects_missing_column(spark, folder):
    with pytest.raises(AnalysisException):
        AppendTable(folder, SPEC).append(spark.range(3))


def test_failed_append_commits_no_rows(spark, folder):
    table = AppendTable(folder, SPEC)
    table.append(dated(spark, (None, 1)))
    with pytest.raises(Exception, match="lost"):
        table.append(make_failing_df(spark))
    assert collect_column(table.read(), "id") == [1]
    assert table.state() == TableState(1, {"id": 1})


def test_task_retries_do_not_duplicate_rows(spark, folder):
    def fail_first_attempt(batches):
        for index, batch in enumerate(batches):
            if index == 2 and TaskContext.get().attemptNumber() == 0:
                raise OSError("executor lost")
            yield batch

    df = spark.range(0, 90_000, numPartitions=2).selectExpr("date(NULL) AS datum", "id")
    table = AppendTable(folder, TableSpec("sales", SCHEMA, tracked=("id",)))
    assert table.append(df.mapInArrow(fail_first_attempt, SCHEMA)) == 90_000
    assert table.state() == TableState(90_000, {"id": 89_999})


def test_append_rejects_duplicate_run_number(spark, folder):
    table = AppendTable(folder, SPEC)
    table.append(dated(spark, (None, 1)), run_no=1)
    with pytest.raises(FileExistsError):
        table.append(dated(spark, (None, 2)), run_no=1)
    assert table.state() == TableState(1, {"id": 1})


def test_state_does_not_read_data_files(spark, folder):
    table = AppendTable(folder, TableSpec("sales", SCHEMA, tracked=("id", "datum")))
    (folder / "run_no=1").write_parquet(dated(spark, (day("01-09"), 5)))
    table.append(dated(spark, (day("01-02"), 7)))
    corrupt_files(Path(folder.path).rglob("*.parquet"))
    table.append(dated(spark, (day("01-03"), 6)))
    assert table.state() == TableState(3, {"id": 7, "datum": day("01-09")})


def test_state_includes_out_of_order_runs(spark, folder):
    table = AppendTable(folder, SPEC)
    table.append(dated(spark, (None, 1)), run_no=5)
    table.append(dated(spark, (None, 2)), run_no=3)
    assert table.state() == TableState(2, {"id": 2})


def test_parquet_reader_sees_only_last_successful_publish(spark, folder):
    for count in (100, 60):
        publish_table(spark.range(count), "report", folder.path)
    with pytest.raises(Exception, match="lost"):
        publish_table(make_failing_df(spark), "report", folder.path)
    assert rows_of(spark.read.parquet(f"{folder.path}/report")) == rows_of(
        spark.range(60)
    )


def test_upsert_writes_only_changed_rows(spark, folder):
    def make_df(start, end, value):
        return spark.range(start, end).withColumn("value", F.lit(value))

    table = KeyedTable(folder, make_schema(id=LONG, value=LONG), ["id"])
    table.upsert(make_df(0, 50_000, 0))
    batch_df = make_df(7, 10, 1).union(make_df(49_990, 50_020, 0))
    assert (
        table.upsert(batch_df)
        == spark.read.parquet(f"{folder.path}/version=2").count()
        == 23
    )
    assert table.upsert(batch_df) == 0 and folder.names() == ["version=1", "version=2"]
    assert table.upsert(make_df(9, 11, None)) == 2
    assert rows_of(table.changes(after=2), "id", "old.value") == [(9, 1), (10, 0)]
    assert rows_of(table.read().groupBy("value").count()) == [
        (None, 2),
        (0, 50_016),
        (1, 2),
    ]

    table.upsert(make_df(0, 20_000, 2))
    assert "base=4" in folder.names()
    corrupt_files(Path(folder.path).glob("version=*/*/*/*.parquet"))
    table.upsert(make_df(0, 1, 3))
    assert rows_of(table.read().groupBy("value").count()) == [
        (0, 30_020),
        (2, 19_999),
        (3, 1),
    ]


@pytest.fixture
def by_tens(spark, folder):
    table = VersionedTable(folder, make_schema(id=LONG), F.expr("id DIV 10"))
    table.replace(spark.range(30))
    return table


def test_merge_rewrites_only_affected_partitions(spark, by_tens):
    snapshot_df = by_tens.read()
    by_tens.merge(spark.range(28, 32), lambda df: df.distinct())
    assert collect_column(by_tens.read(), "id") == list(range(32))
    partition_dirs = {Path(file).parts[-3:-1] for file in by_tens.read().inputFiles()}
    assert partition_dirs == {
        (f"version={1 + part // 2}", f"part={part}") for part in range(4)
    }
    assert [Path(path).parts[-2:] for path in by_tens.superseded()] == [
        ("version=1", "part=2")
    ]
    assert collect_column(snapshot_df, "id") == list(range(30))


def test_replace_drops_empty_partitions(spark, by_tens):
    by_tens.replace(spark.range(0), partitions={0, 1})
    assert collect_column(by_tens.read(), "id") == list(range(20, 30))


def test_replace_rejects_rows_outside_target_partitions(spark, by_tens):
    with pytest.raises(ValueError, match="not replaced"):
        by_tens.replace(spark.range(5, 15), partitions={0})
    assert by_tens.version() == 1


def test_failed_replace_leaves_table_unchanged(spark, by_tens):
    with pytest.raises(Exception, match="lost"):
        by_tens.replace(make_failing_df(spark))
    assert collect_column(by_tens.read(), "id") == list(range(30))


def test_scratch_folders_are_unique_and_under_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    first = create_scratch_folder(spark, "work")
    second = create_scratch_folder(spark, "work")
    assert first.path != second.path and first.path.startswith(checkpoint_dir)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_folder_requires_checkpoint_dir_on_cluster(master):
    sc = Mock(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(Mock(sparkContext=sc, conf={}), "work")


def test_scratch_scope_deletes_only_folders_created_in_scope(spark):
    outer_checkpoint = Snapshot(spark.range(3), "earlier")
    with scratch_scope():
        scoped_folder = create_scratch_folder(spark, "inside")
        scoped_folder.write_parquet(outer_checkpoint.rows)
    assert not scoped_folder.exists() and outer_checkpoint.rows.count() == 3
