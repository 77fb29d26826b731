"""Helpers for comparing a job's output with a DuckDB reference query over the same tables."""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from storeferry.schemas import LATER_TABLES, SOURCE_SCHEMAS
from storeferry.session import JobPool


def run_sql(sql: str, folder: str | Path) -> pa.Table:
    with duckdb.connect() as connection:
        for name in (*SOURCE_SCHEMAS, *LATER_TABLES.values()):
            connection.execute(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
        return pa.table(connection.sql(sql))


def assert_job_matches_sql(
    spark: SparkSession,
    job: Callable[..., DataFrame],
    sql: str,
    folders: Sequence[Path],
) -> None:
    """Assert equal columns, types and rows, ignoring row order, with a float tolerance of 1e-9."""
    with JobPool(spark) as pool:
        results = list(
            pool.map(lambda folder: _collect_as_arrow(job(spark, str(folder))), folders)
        )
    for folder, actual in zip(folders, results):
        expected = run_sql(sql, folder)
        assert _get_column_types(actual) == _get_column_types(expected), folder.name
        assert actual.num_rows == expected.num_rows, folder.name
        for row, expected_row in zip(_sort_rows(actual), _sort_rows(expected)):
            if row != expected_row:
                assert row == tuple(
                    _approx_if_float(value) for value in expected_row
                ), folder.name


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def corrupt_files(files: Iterable[Path]) -> None:
    """Zero out files, preserving size and timestamps, so that any job that reads one fails."""
    assert (files := list(files))
    for file in files:
        original_stat = file.stat()
        file.write_bytes(bytes(original_stat.st_size))
        os.utime(file, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))


def _collect_as_arrow(df: DataFrame) -> pa.Table:
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython", get_physical_plan(df)
    )
    return df.toArrow()


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(column.name, _format_type(column.type)) for column in table.schema]


def _format_type(dtype: pa.DataType) -> str:
    return f"list of {dtype.value_type}" if pa.types.is_list(dtype) else str(dtype)


def _sort_rows(table: pa.Table) -> list[tuple]:
    rows = zip(*(column.to_pylist() for column in table.columns))
    sort_indices = [
        i for i, dtype in enumerate(table.schema.types) if dtype != pa.float64()
    ]
    return sorted(rows, key=lambda row: [_sort_key(row[i]) for i in sort_indices])


def _sort_key(value) -> tuple:
    return value is not None, (
        list(map(_sort_key, value)) if isinstance(value, list) else value
    )


def _approx_if_float(value):
    return (
        pytest.approx(value, rel=1e-9, abs=1e-9) if isinstance(value, float) else value
    )
