"""Validation and profiling of raw receipt rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StructField

from storeferry.operators.joins import skew_join
from storeferry.schemas import DATE, LONG, MONEY, SITE_RECEIPTS_SCHEMA, STRING, TOTAL
from storeferry.sources.backoffice import SourceLike, open_source
from storeferry.sources.tables import VersionedTable, resolve_output_folder
from storeferry.views.receipts import lag_days

ERROR_FLAGS = (
    "missing_field",
    "bad_date",
    "unknown_product",
    "bad_value",
    "bad_discount",
)

# Partition values of the checked_receipts table.
ACCEPTED = 0
QUARANTINED = 1

_REQUIRED_COLUMNS = (
    "egyseg",
    "pt_gep",
    "datum",
    "sorszam",
    "arukod",
    "menny",
    "bteny_ert",
)
_MAX_AGE_DAYS = 365
# Tills round to whole currency units, so a value may differ from quantity * price by this much.
_VALUE_TOLERANCE = 1

# Profiling stores each value in a field of the matching type to avoid casting it to a string.
_PROFILE_VALUE_TYPES = {"whole": LONG, "amount": MONEY, "day": DATE, "text": STRING}


def with_error_flags(receipts_df: DataFrame, products_df: DataFrame) -> DataFrame:
    """Add a non-null boolean column to the receipt rows for each check in ``ERROR_FLAGS``."""
    codes_df = products_df.selectExpr("kod AS known_code").distinct()
    deviation = F.abs(F.col("bteny_ert") - F.col("menny") * F.col("bteny_ar"))
    checks = {
        "missing_field": F.greatest(*map(F.isnull, _REQUIRED_COLUMNS)),
        "bad_date": ~lag_days().between(0, _MAX_AGE_DAYS),
        "unknown_product": F.isnotnull("arukod") & F.isnull("known_code"),
        "bad_value": deviation > _VALUE_TOLERANCE,
        "bad_discount": F.col("beng_ert") != F.col("bfogy_ert") - F.col("bteny_ert"),
    }
    flags = {name: F.coalesce(check, F.lit(False)) for name, check in checks.items()}
    joined_df = skew_join(
        receipts_df, codes_df, F.col("arukod") == F.col("known_code"), "left"
    )
    return joined_df.withColumns(flags).drop("known_code")


def validate_receipt_lines(
    spark: SparkSession, source: SourceLike, output_dir: str | None = None
) -> DataFrame:
    """Validate receipt rows and return the keys and error flags of the quarantined ones.

    All accepted and quarantined rows are written in a single pass, as two partitions of one table.
    """
    source = open_source(spark, source)
    flagged_df = with_error_flags(source.table("blokk_tet"), source.table("cik"))
    partition_col = F.when(F.greatest(*ERROR_FLAGS), QUARANTINED).otherwise(ACCEPTED)
    folder = resolve_output_folder(spark, output_dir) / "checked_receipts"
    table = VersionedTable(folder, flagged_df.schema, partition_col)
    table.replace(flagged_df, [ACCEPTED, QUARANTINED])
    return table.read([QUARANTINED]).select(
        "site", "trx_id", "recorded_at", *ERROR_FLAGS
    )


def profile_receipt_columns(spark: SparkSession, source: SourceLike) -> DataFrame:
    """Compute null counts, exact distinct counts and min/max values per site and receipt column.

    All statistics are derived from value counts computed in a single scan.
    """
    unpivot_expr = F.inline(F.array(*map(_build_profile_struct, SITE_RECEIPTS_SCHEMA)))
    receipts_df = open_source(spark, source).table("blokk_tet")
    counts_df = (
        receipts_df.select("site", unpivot_expr)
        .groupBy("site", "column_name", *_PROFILE_VALUE_TYPES)
        .count()
    )
    has_value = F.greatest(*map(F.isnotnull, _PROFILE_VALUE_TYPES))
    numeric_value = F.coalesce(F.col("whole").cast(TOTAL), F.col("amount").cast(TOTAL))
    return counts_df.groupBy("site", "column_name").agg(
        F.sum("count").alias("row_count"),
        F.sum(F.when(has_value, 0).otherwise(F.col("count"))).alias("null_count"),
        F.count_if(has_value).alias("distinct_count"),
        F.min(numeric_value).alias("min_number"),
        F.max(numeric_value).alias("max_number"),
        F.min("day").alias("min_date"),
        F.max("day").alias("max_date"),
        F.max(F.length("text")).alias("max_length"),
    )


def _build_profile_struct(column: StructField) -> Column:
    data_type = column.dataType
    numeric_field = "amount" if isinstance(data_type, DecimalType) else "whole"
    value_field = {DATE: "day", STRING: "text"}.get(data_type, numeric_field)
    field_exprs = (
        f"CAST({column.name if field == value_field else 'NULL'} AS {field_type.simpleString()}) AS {field}"
        for field, field_type in _PROFILE_VALUE_TYPES.items()
    )
    return F.expr(f"struct('{column.name}' AS column_name, {', '.join(field_exprs)})")


# Equivalent DuckDB queries, used as reference implementations in the tests.

QUARANTINE_SQL = """
WITH checked AS (
    SELECT site, trx_id, recorded_at,
        egyseg IS NULL OR pt_gep IS NULL OR datum IS NULL OR sorszam IS NULL OR arukod IS NULL
            OR menny IS NULL OR bteny_ert IS NULL AS missing_field,
        (datum > recorded_at::DATE OR datum < recorded_at::DATE - 365) IS TRUE AS bad_date,
        arukod IS NOT NULL AND NOT EXISTS (FROM cik WHERE kod = arukod) AS unknown_product,
        (abs(bteny_ert - menny::DECIMAL(19,4) * bteny_ar) > 1) IS TRUE AS bad_value,
        (beng_ert <> bfogy_ert::DECIMAL(19,4) - bteny_ert) IS TRUE AS bad_discount
    FROM blokk_tet)
FROM checked WHERE missing_field OR bad_date OR unknown_product OR bad_value OR bad_discount
"""

_COLUMN_STATS_SQL = """
SELECT site, '{name}' AS column_name, count(*) AS row_count,
       count(*) - count({name}) AS null_count, count(DISTINCT {name}) AS distinct_count,
       min({number})::DECIMAL(28,4) AS min_number, max({number})::DECIMAL(28,4) AS max_number,
       min({day}::DATE) AS min_date, max({day}::DATE) AS max_date,
       max(length({text}))::INT AS max_length
FROM blokk_tet GROUP BY site
"""

COLUMN_PROFILE_SQL = "UNION ALL".join(
    _COLUMN_STATS_SQL.format(
        name=column.name,
        number="NULL" if column.dataType in (DATE, STRING) else column.name,
        day=column.name if column.dataType == DATE else "NULL",
        text=column.name if column.dataType == STRING else "NULL",
    )
    for column in SITE_RECEIPTS_SCHEMA
)
