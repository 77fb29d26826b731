"""Detect master data errors that cause the feeds' joins to drop or duplicate rows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storeferry.functions.codes import barcode_status
from storeferry.schemas import BARCODE, LONG, SOURCE_SCHEMAS, STRING, make_schema
from storeferry.session import create_small_df
from storeferry.sources.backoffice import CODE_LISTS, Source, SourceLike, open_source
from storeferry.views import products

# Maps each foreign key to what it references: a table column or the ids of a code list.
FOREIGN_KEYS = {
    "cikadt.cik_id": "cik.id",
    "cikadt.bsr_id": "bsr",
    "cikmny.cik_id": "cik.id",
    "cikmny.mny_id": "mny",
    "cikkod.cikmny_id": "cikmny.id",
    "cikkod.kpc_id": "cikkodkpc",
    "cikuzf.cik_id": "cik.id",
    "cikuzf.uzf_id": "uzf",
    "ccscik.cik_id": "cik.id",
    "ccscik.ccs_id": "ccs.id",
    "blokk_tet.arukod": "cik.kod",
    "bzn.bzntpshis_id": "bzntpshis",
    "bzn.egyseg_kod": "blokk_tet.egyseg",
    "bzntet.bzn_id": "bzn.id",
    "bzntetart.bzntet_id": "bzntet.id",
    "bzntetart.bznarttps_id": "bznarttps",
}

_KEY_VALUE_COLUMNS = ["parent", "number", "text"]


def audit_foreign_keys(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Count the null and orphaned references of each foreign key.

    All foreign and parent keys are unpivoted and checked in a single aggregation by value. This
    avoids sixteen separate joins, several of which would be heavily skewed.
    """
    source = open_source(spark, source)
    child_keys_df = _unpivot_key_columns(source, FOREIGN_KEYS)
    parent_columns = {
        name: name for name in FOREIGN_KEYS.values() if name not in CODE_LISTS
    }
    code_lists_df = source.table("code_lists").selectExpr(
        "list_name AS parent", "id AS number"
    )
    parent_keys_df = (
        _unpivot_key_columns(source, parent_columns)
        .drop("name")
        .unionByName(code_lists_df, True)
    )

    child_counts_df = (
        child_keys_df.groupBy(*_KEY_VALUE_COLUMNS, "name").count().alias("used")
    )
    distinct_parents_df = parent_keys_df.distinct().alias("known")
    join_condition = [
        F.expr(f"used.{column} <=> known.{column}") for column in _KEY_VALUE_COLUMNS
    ]
    is_null = F.isnull("used.number") & F.isnull("used.text")
    is_orphan = ~is_null & F.isnull("known.parent")
    counts_df = (
        child_counts_df.join(distinct_parents_df, join_condition, "left")
        .groupBy(F.col("name").alias("reference_name"))
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(F.when(is_null, F.col("count"))).alias("null_rows"),
            F.sum(F.when(is_orphan, F.col("count"))).alias("orphan_rows"),
            F.count_if(is_orphan).alias("orphan_values"),
        )
    )
    names_df = create_small_df(
        spark, ([name] for name in FOREIGN_KEYS), make_schema(reference_name=STRING)
    )
    return names_df.join(counts_df, "reference_name", "left").fillna(0)


def find_dropped_or_duplicated_products(
    spark: SparkSession, source: SourceLike
) -> DataFrame:
    """Return the products that do not have exactly one row in the product feed, with the reason.

    Tax classes and base units are counted separately and multiplied to avoid materializing the join.
    """
    source = open_source(spark, source)
    tax_counts_df = (
        products.get_tax_classes(source)
        .groupBy("cik_id")
        .agg(F.count("*").alias("tax_rows"))
    )
    unit_counts_df = (
        products.base_units(source)
        .groupBy("cik_id")
        .agg(F.count("*").alias("base_units"))
    )
    is_below_cursor = F.col("cik_id") < 1
    feed_rows = F.when(is_below_cursor, 0).otherwise(
        F.col("tax_rows") * F.col("base_units")
    )
    reason = (
        F.when(is_below_cursor, "id_below_one")
        .when(F.col("tax_rows") == 0, "no_tax_class")
        .when(F.col("base_units") == 0, "no_base_unit")
        .otherwise("multiplied")
    )
    return (
        source.table("cik")
        .selectExpr("id AS cik_id", "kod")
        .join(tax_counts_df, "cik_id", "left")
        .join(unit_counts_df, "cik_id", "left")
        .fillna(0, ["tax_rows", "base_units"])
        .withColumns({"feed_rows": feed_rows, "reason": reason})
        .where("feed_rows <> 1")
    )


def validate_barcodes(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Validate each barcode's format and check digit, and count the units and products using it."""
    source = open_source(spark, source)
    barcodes_df = source.table("cikkod").where(
        (F.col("kpc_id") == BARCODE) & F.isnotnull("kod")
    )
    units_df = source.table("cikmny").selectExpr("id AS cikmny_id", "cik_id")
    return (
        barcodes_df.select(F.rtrim("kod").alias("barcode"), "cikmny_id")
        .distinct()
        .join(units_df, "cikmny_id", "left")
        .groupBy("barcode")
        .agg(
            barcode_status("barcode").alias("status"),
            F.count("*").alias("unit_count"),
            F.count_distinct("cik_id").alias("product_count"),
        )
    )


def _unpivot_key_columns(source: Source, parent_by_column: dict[str, str]) -> DataFrame:
    """Unpivot each given ``table.column`` into one row per value, scanning each table once."""
    structs_by_table: dict[str, list[Column]] = {}
    for name, parent in parent_by_column.items():
        table, column = name.split(".")
        is_number = SOURCE_SCHEMAS[table][column].dataType == LONG
        number_sql, text_sql = (column, "NULL") if is_number else ("NULL", column)
        structs_by_table.setdefault(table, []).append(
            F.expr(
                f"struct('{name}' AS name, '{parent}' AS parent,"
                f" bigint({number_sql}) AS number, string({text_sql}) AS text)"
            )
        )
    dfs = (
        source.table(table).select(F.inline(F.array(*structs)))
        for table, structs in structs_by_table.items()
    )
    return reduce(DataFrame.unionByName, dfs)


# Equivalent DuckDB queries, used as reference implementations in the tests.

_KEY_COUNTS_SQL = """
SELECT '{name}' AS reference_name, count(*) AS row_count, count(*) - count({name}) AS null_rows,
       count({name}) FILTER (known IS NULL) AS orphan_rows,
       count(DISTINCT {name}) FILTER (known IS NULL) AS orphan_values
FROM {table} LEFT JOIN (SELECT DISTINCT {values}) parent(known) ON known = {name}
"""

FOREIGN_KEY_AUDIT_SQL = "UNION ALL".join(
    _KEY_COUNTS_SQL.format(
        name=name,
        table=name.split(".")[0],
        values=(
            f"id FROM code_lists WHERE list_name = '{parent}'"
            if parent in CODE_LISTS
            else f"{parent} FROM {parent.split('.')[0]}"
        ),
    )
    for name, parent in FOREIGN_KEYS.items()
)

DROPPED_OR_DUPLICATED_PRODUCTS_SQL = """
WITH counted AS (
    SELECT p.id AS cik_id, p.kod,
        (SELECT count(*) FROM cikadt a JOIN code_lists l ON l.list_name = 'bsr' AND l.id = a.bsr_id
         WHERE a.cik_id = p.id) AS tax_rows,
        (SELECT count(*) FROM cikmny u JOIN code_lists l ON l.list_name = 'mny' AND l.id = u.mny_id
         WHERE u.cik_id = p.id AND u.kpc_id = 1) AS base_units
    FROM cik p)
SELECT *, if(cik_id < 1, 0, tax_rows * base_units) AS feed_rows,
       CASE WHEN cik_id < 1 THEN 'id_below_one' WHEN tax_rows = 0 THEN 'no_tax_class'
            WHEN base_units = 0 THEN 'no_base_unit' ELSE 'multiplied' END AS reason
FROM counted WHERE feed_rows <> 1
"""

BARCODE_CHECK_SQL = """
WITH shared AS (
    SELECT rtrim(c.kod, ' ') AS barcode, count(DISTINCT c.cikmny_id) AS unit_count,
           count(DISTINCT u.cik_id) AS product_count
    FROM cikkod c LEFT JOIN cikmny u ON u.id = c.cikmny_id
    WHERE c.kpc_id = 3 AND c.kod IS NOT NULL GROUP BY 1)
SELECT barcode,
       CASE WHEN NOT regexp_full_match(barcode, '[0-9]{8}|[0-9]{13}') THEN 'bad_format'
            WHEN list_sum(list_transform(split(reverse(barcode), ''),
                     lambda digit, place: (ascii(digit) - 48) * if(place % 2 = 1, 1, 3))) % 10 = 0
            THEN 'ok' ELSE 'bad_check_digit' END AS status,
       unit_count, product_count
FROM shared
"""
