"""Ordered schemas of the source tables, and constants for their fixed code values.

Table and column names match the back-office system; see the glossary in the README.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

LONG = LongType()
INT = IntegerType()
STRING = StringType()
DATE = DateType()
TIMESTAMP_NTZ = TimestampNTZType()
BOOLEAN = BooleanType()
DOUBLE = DoubleType()
MONEY = DecimalType(18, 4)
TOTAL = DecimalType(28, 4)
PERCENT = DecimalType(5, 2)

# The two sites with receipt data: the grocery stores and the tobacco shops.
MAIN_SITE = "main"
TOBACCO_SITE = "trafik"

# Type ids (kpc_id) of packaging units and their codes.
BASE_UNIT = 1
BARCODE = 3
ALT_CODE = 10

# Price types (bznarttps_id) of a document line's values.
BOOK_VALUE = 17
NET_VALUE = 18
GROSS_VALUE = 19

# Document type codes, and the movement codes of grill purchases.
GOODS_IN = "BEVGYAR"
GOODS_OUT = "KIADGYAR"
GRILL_MOVEMENTS = ("103", "114")

# Depth of the category tree; products belong to the leaf level.
CATEGORY_LEVELS = 5


def make_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select, order and cast columns to match ``schema``. A missing column raises an error."""
    return df.selectExpr(
        *(
            f"CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`"
            for f in schema
        )
    )


def to_string_array(columns: Iterable[str]) -> Column:
    """Pack columns into a ``fields`` string array, so one report can combine different schemas."""
    return F.array(*(F.col(name).cast("string") for name in columns)).alias("fields")


# Sale columns of a receipt line, in the order used by the source and target tables.
SALE_COLUMNS = dict(
    egyseg=STRING,
    pt_gep=INT,
    datum=DATE,
    sorszam=LONG,
    arukod=STRING,
    menny=MONEY,
    me=STRING,
    afa_kod=STRING,
    afa_szaz=PERCENT,
    nyilv_ar=MONEY,
    nyilv_ert=MONEY,
    bfogy_ar=MONEY,
    bfogy_ert=MONEY,
    nfogy_ert=MONEY,
    bteny_ar=MONEY,
    bteny_ert=MONEY,
    nteny_ert=MONEY,
    neng_ert=MONEY,
    beng_ert=MONEY,
    tvr_azon=STRING,
)

# Receipt line schemas: as stored at a site, and as extracted with the site and arrival time added.
SITE_RECEIPTS_SCHEMA = make_schema(trx_id=LONG, **SALE_COLUMNS)
RECEIPTS_SCHEMA = make_schema(
    site=STRING, trx_id=LONG, **SALE_COLUMNS, recorded_at=TIMESTAMP_NTZ
)

# The id comes first because Spark sorts are only fast with a high-cardinality leading column.
LINE_KEY = ("trx_id", "site")
LINE_VERSION_KEY = (*LINE_KEY, "recorded_at")
STORE_KEY = ("site", "egyseg")
TILL_KEY = (*STORE_KEY, "pt_gep")
RECEIPT_KEY = (*TILL_KEY, "datum", "sorszam")

SOURCE_SCHEMAS = {
    "blokk_tet": RECEIPTS_SCHEMA,
    "bzn": make_schema(
        id=LONG,
        bizonylat_datum=TIMESTAMP_NTZ,
        egyseg_kod=STRING,
        bzntpshis_id=LONG,
        recorded_at=TIMESTAMP_NTZ,
    ),
    "bzntet": make_schema(
        id=LONG, bzn_id=LONG, mozgas_minosito_kod=STRING, mennyiseg=MONEY
    ),
    "bzntetart": make_schema(bzntet_id=LONG, bznarttps_id=LONG, ertek=MONEY),
    "cik": make_schema(id=LONG, kod=STRING, nev=STRING),
    "cikadt": make_schema(cik_id=LONG, bsr_id=LONG),
    "cikmny": make_schema(id=LONG, cik_id=LONG, mny_id=LONG, kpc_id=LONG),
    "cikkod": make_schema(cikmny_id=LONG, kpc_id=LONG, kod=STRING),
    "cikuzf": make_schema(id=LONG, cik_id=LONG, uzf_id=LONG),
    "ccs": make_schema(id=LONG, kod=STRING, nev=STRING, hierarchia_szint=INT),
    "ccscik": make_schema(id=LONG, ccs_id=LONG, cik_id=LONG),
    "code_lists": make_schema(
        list_name=STRING, id=LONG, kod=STRING, nev=STRING, afa_id=LONG
    ),
}

# Master tables that may have a later snapshot in the extract folder, mapped to the snapshot name.
LATER_TABLES = {name: f"{name}_later" for name in ("cik", "cikuzf", "ccs", "ccscik")}
