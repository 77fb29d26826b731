from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from storeferry.session import build_session, get_local_conf
from storeferry.sources.backoffice import Source, open_source
from storeferry.sources.files import Folder, scratch_scope
from storeferry.sources.jdbc import Database
from storeferry.sources.warehouse import ParquetWarehouse
from tests.builders import generate_dirty_tables, write_extracts

pytest.register_assert_rewrite("tests.comparison")


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    conf = {
        # Retry failed tasks once, to mimic a cluster.
        "spark.master": "local[*,2]",
        # Use a time zone with DST, since results must not depend on the session time zone.
        "spark.sql.session.timeZone": "Europe/Budapest",
        "spark.log.level": "OFF",
        "spark.driver.memory": "3g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
    }
    session = build_session(get_local_conf(4) | conf)
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    with scratch_scope():
        yield session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory) -> Path:
    return write_extracts(
        tmp_path_factory.mktemp("messy"), **generate_dirty_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> Path:
    return write_extracts(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def table_sets(data_dir, messy_dir, empty_dir) -> list[Path]:
    return [data_dir / "sf0.001", messy_dir, empty_dir]


@pytest.fixture
def source_of(spark, tmp_path_factory) -> Callable[..., Source]:
    """Return a factory that builds a source from lists of rows. Omitted tables are empty."""
    return lambda **tables: open_source(
        spark, write_extracts(tmp_path_factory.mktemp("source"), **tables)
    )


@pytest.fixture
def folder(spark, tmp_path) -> Folder:
    return Folder(spark, tmp_path / "out")


@pytest.fixture
def warehouse(folder) -> ParquetWarehouse:
    return ParquetWarehouse(folder)


@pytest.fixture
def new_database(spark) -> Callable[..., Database]:
    """Return a factory that creates empty in-memory Derby databases in the test JVM."""
    spark._jvm.System.setProperty("derby.stream.error.file", os.devnull)

    def create_database(**options) -> Database:
        url = f"jdbc:derby:memory:db{uuid.uuid4().hex}"
        spark._jvm.java.sql.DriverManager.getConnection(f"{url};create=true").close()
        return Database(spark, url, **{"connections": 3, **options})

    return create_database


@pytest.fixture
def configure(spark) -> Iterator[Callable[[dict], None]]:
    """Yield a function that overrides Spark session config until the end of the test."""
    original_conf = {}

    def set_conf(overrides: dict) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
