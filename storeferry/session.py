"""Spark session setup tuned for these jobs. The jobs also run with Spark's default settings."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
from pyspark import SparkConf, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SPARK_CONF = {
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Above 2,000 partitions Spark averages shuffle block sizes, which would hide skew from AQE.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Recording the Python call site of every column makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A run compiles a few hundred small plans, which the next run or batch reuses.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a job's Spark session. The master and resources come from ``spark-submit``."""
    conf = SparkConf().setAll(list({**SPARK_CONF, **(overrides or {})}.items()))
    return SparkSession.builder.appName("storeferry").config(conf=conf).getOrCreate()


def get_local_conf(cores: int) -> dict[str, str]:
    """Return settings for local mode, where Spark's defaults would launch far too many tasks."""
    return {
        "spark.master": f"local[{cores}]",
        "spark.sql.shuffle.partitions": str(cores),
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
        # The plan is rendered after every stage, which locally can take longer than the stage.
        "spark.sql.ui.explainMode": "simple",
    }


class JobPool(ThreadPoolExecutor):
    """Thread pool for concurrent Spark jobs, in the caller's job group and scheduler pool."""

    def __init__(self, spark: SparkSession, workers: int = 8):
        super().__init__(workers)
        self._spark = spark

    def submit(self, action: Callable, /, *args, **kwargs) -> Future:
        return super().submit(
            inheritable_thread_target(self._spark)(action), *args, **kwargs
        )


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a small DataFrame, such as a run report, via Arrow without starting Python workers."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
