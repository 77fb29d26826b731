"""Master data reports for BI."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storeferry.functions.codes import ancestor_code, null_if_empty
from storeferry.operators.components import component_roots
from storeferry.operators.joins import skew_join
from storeferry.schemas import ALT_CODE, BARCODE, CATEGORY_LEVELS
from storeferry.sources.backoffice import SourceLike, open_source
from storeferry.sources.tables import publish_table
from storeferry.views import products
from storeferry.views.products import BAN_ROWS_SQL, UNIT_CODES_SQL


def product_catalog(
    spark: SparkSession, source: SourceLike, output_dir: str | None = None
) -> DataFrame:
    """Publish one row per product with sorted arrays of its codes, categories and bans.

    Each detail table is aggregated before the join to avoid row fan-out.
    """
    source = open_source(spark, source)
    code = null_if_empty(F.rtrim("kod"))
    code_type = F.col("kpc_id")
    codes = products.unit_codes(source).where(code_type.isin(BARCODE, ALT_CODE))
    categories = source.table("ccs").selectExpr("id AS ccs_id")
    links = source.table("ccscik").join(categories, "ccs_id", "left_semi")
    detail_dfs = [
        source.table("cikmny").groupBy("cik_id").agg(F.count("*").alias("unit_count")),
        codes.groupBy("cik_id").agg(
            F.collect_set(F.when(code_type == BARCODE, code)).alias("barcodes"),
            F.collect_set(F.when(code_type == ALT_CODE, code)).alias("alt_codes"),
        ),
        links.groupBy("cik_id").agg(F.collect_set("ccs_id").alias("category_ids")),
        products.ban_rows(source)
        .groupBy("cik_id")
        .agg(F.collect_set("nev").alias("ban_names")),
    ]
    catalog = source.table("cik").withColumnRenamed("id", "cik_id")
    for detail_df in detail_dfs:
        catalog = catalog.join(detail_df, "cik_id", "left")
    catalog = catalog.select(
        "cik_id",
        "kod",
        "nev",
        F.zeroifnull("unit_count").alias("unit_count"),
        *map(
            _sorted_array_or_empty,
            ("barcodes", "alt_codes", "category_ids", "ban_names"),
        ),
    )
    return publish_table(catalog, "product_catalog", output_dir)


def build_category_paths(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Return each product-category link with its ancestor category names, matched by code prefix.

    The hierarchy is flattened first, so the large link table is joined once, not once per level.
    """
    source = open_source(spark, source)
    tree = source.table("ccs")
    names = tree.groupBy(F.col("kod").alias("ancestor")).agg(
        F.max_by("nev", "id").alias("name")
    )
    level = F.col("level")
    level_name_aggs = [
        F.max(F.when(level == level_no, F.col("name"))).alias(f"level{level_no}_nev")
        for level_no in range(1, CATEGORY_LEVELS + 1)
    ]
    paths = (
        tree.withColumn(
            "level", F.explode(F.sequence(F.lit(1), F.lit(CATEGORY_LEVELS)))
        )
        .withColumn("ancestor", ancestor_code("kod", level))
        .join(names, "ancestor", "left")
        .groupBy(F.col("id").alias("ccs_id"), "kod")
        .agg(*level_name_aggs)
    )
    links = source.table("ccscik").withColumnRenamed("id", "link_id")
    return skew_join(links, paths, "ccs_id").drop("ccs_id")


def group_products_by_shared_barcode(
    spark: SparkSession, source: SourceLike
) -> DataFrame:
    """Group products that share barcodes, directly or transitively, as merge candidates.

    The group id is its smallest product id. All-zero barcodes are placeholders and are ignored.
    """
    source = open_source(spark, source)
    barcodes = (
        products.barcode_rows(source)
        .selectExpr("arukod_id AS cik_id", "rtrim(ean_kod) AS barcode")
        .where(F.col("barcode").rlike("[^0]"))
    )
    # Link each product only to the barcode's smallest product id to keep the edge count linear.
    bounds = barcodes.groupBy("barcode").agg(
        F.min("cik_id").alias("first"), F.max("cik_id").alias("last")
    )
    edges = skew_join(barcodes, bounds.where("first < last"), "barcode").select(
        "cik_id", "first"
    )
    members = component_roots(edges).toDF("cik_id", "root")
    group_sizes = members.groupBy(F.col("root").alias("group_id")).count()
    product_groups = (
        source.table("cik")
        .selectExpr("id AS cik_id")
        .join(members, "cik_id", "left")
        .withColumn("group_id", F.coalesce("root", "cik_id"))
    )
    return skew_join(product_groups, group_sizes, "group_id", "left").select(
        "cik_id", "group_id", (F.zeroifnull("count") + 1).alias("group_size")
    )


def _sorted_array_or_empty(name: str) -> Column:
    return F.coalesce(F.sort_array(name), F.array()).alias(name)


# DuckDB reference queries that the tests use to verify the jobs above.

PRODUCT_CATALOG_SQL = f"""
WITH codes AS (SELECT cik_id, kpc_id, rtrim(kod, ' ') AS code FROM ({UNIT_CODES_SQL}))
SELECT p.id AS cik_id, p.kod, p.nev,
    (SELECT count(*) FROM cikmny u WHERE u.cik_id = p.id) AS unit_count,
    list_sort(array(SELECT DISTINCT code FROM codes c
                    WHERE c.cik_id = p.id AND kpc_id = 3 AND code <> '')) AS barcodes,
    list_sort(array(SELECT DISTINCT code FROM codes c
                    WHERE c.cik_id = p.id AND kpc_id = 10 AND code <> '')) AS alt_codes,
    list_sort(array(SELECT DISTINCT ccs_id FROM ccscik l
                    WHERE l.cik_id = p.id AND ccs_id IN (SELECT id FROM ccs))) AS category_ids,
    list_sort(array(SELECT DISTINCT b.nev FROM ({BAN_ROWS_SQL}) b
                    WHERE b.cik_id = p.id AND b.nev IS NOT NULL)) AS ban_names
FROM cik p
"""

CATEGORY_PATHS_SQL = f"""
SELECT link.id AS link_id, link.cik_id, own.kod, {", ".join(
    f"(SELECT a.nev FROM ccs a WHERE length(a.kod) = {2 * n} AND starts_with(own.kod, a.kod)"
    f" ORDER BY a.id DESC LIMIT 1) AS level{n}_nev" for n in range(1, 6))}
FROM ccscik link JOIN ccs own ON own.id = link.ccs_id
"""

BARCODE_GROUPS_SQL = f"""
WITH RECURSIVE holders AS (
    SELECT DISTINCT cik_id, rtrim(kod, ' ') AS barcode FROM ({UNIT_CODES_SQL})
    WHERE kpc_id = 3 AND trim(rtrim(kod, ' '), '0') <> ''),
ties AS (SELECT DISTINCT a.cik_id AS here, b.cik_id AS there
         FROM holders a JOIN holders b USING (barcode)),
reach(cik_id, reached) AS (
    SELECT id, id FROM cik UNION SELECT cik_id, there FROM reach JOIN ties ON here = reached)
SELECT cik_id, min(reached) AS group_id, count(*) AS group_size FROM reach GROUP BY cik_id
"""
