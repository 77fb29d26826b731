"""Read a receipt table that is stored across multiple sites."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from storeferry.schemas import SITE_RECEIPTS_SCHEMA
from storeferry.session import create_small_df
from storeferry.sources.jdbc import Database


def read_sites(
    spark: SparkSession,
    locations: Mapping[str, str | Database],
    condition: str = "1 = 1",
) -> DataFrame:
    """Read and union the given sites' receipt lines. Each location is a path or a database."""
    dfs_by_site = {
        site: _read_site(spark, location, condition)
        for site, location in locations.items()
    }
    return union_sites(spark, dfs_by_site, SITE_RECEIPTS_SCHEMA)


def union_sites(
    spark: SparkSession, dfs_by_site: Mapping[str, DataFrame], schema: StructType
) -> DataFrame:
    """Union per-site DataFrames that share ``schema``, adding a ``site`` column.

    Rows are not deduplicated, since each site has its own id sequence. The column is a literal,
    so filtering on it prunes the other sites' scans.
    """
    labeled_dfs = [
        df.select(F.lit(site).alias("site"), "*")
        for site, df in (
            dfs_by_site or {"": create_small_df(spark, [], schema)}
        ).items()
    ]
    return reduce(DataFrame.unionByName, labeled_dfs)


def _read_site(
    spark: SparkSession, location: str | Database, condition: str
) -> DataFrame:
    if isinstance(location, Database):
        query = f"SELECT {', '.join(SITE_RECEIPTS_SCHEMA.names)} FROM blokk_tet WHERE {condition}"
        return location.scan(query, SITE_RECEIPTS_SCHEMA, split_by="trx_id")
    return spark.read.schema(SITE_RECEIPTS_SCHEMA).parquet(location).where(condition)
