import csv
import io
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pytest

from storeferry.schemas import DATE, LONG, MONEY, STRING, TIMESTAMP_NTZ, make_schema
from storeferry.session import create_small_df
from storeferry.sources import csv_files
from storeferry.sources.csv_files import CRLF, LF
from storeferry.sources.tables import AppendTable, TableSpec
from tests.builders import EDGE_CASE_TEXTS, rows_of

SCHEMA = make_schema(
    text=STRING, id=LONG, amount=MONEY, day=DATE, time=TIMESTAMP_NTZ, last=STRING
)
BOUNDARY_VALUES = [
    (
        Decimal("99999999999999.9999"),
        date(9999, 12, 31),
        datetime(2024, 3, 31, 2, 30, 0, 1),
    ),
    (
        Decimal("-0.0001"),
        date(1582, 10, 10),
        datetime(1969, 12, 31, 23, 59, 59, 999_999),
    ),
    (None, None, None),
]
ROWS = [
    (text, n, *BOUNDARY_VALUES[n % 3], text) for n, text in enumerate(EDGE_CASE_TEXTS)
]
ID_NAME_SCHEMA = make_schema(id=LONG, name=STRING)


@pytest.fixture
def target(folder):
    return AppendTable(folder / "target", TableSpec("target", SCHEMA))


def test_lossless_csv_preserves_blank_rows_in_single_string_column(spark, folder):
    df = create_small_df(
        spark, ([text] for text in EDGE_CASE_TEXTS), make_schema(text=STRING)
    )
    csv_files.write_lossless_csv(df, folder.path)
    assert rows_of(
        csv_files.read_lossless_csv(spark, folder.path, df.schema)
    ) == rows_of(df)


@pytest.mark.parametrize("line_ending", [CRLF, LF])
def test_plain_csv_converts_only_empty_strings_to_null(spark, folder, line_ending):
    df = create_small_df(spark, enumerate(EDGE_CASE_TEXTS), ID_NAME_SCHEMA)
    csv_files.write_plain_csv(df, folder.path, line_ending)
    result = csv_files.read_plain_csv(spark, folder.path, ID_NAME_SCHEMA)
    assert rows_of(result) == [
        (n, text or None) for n, text in enumerate(EDGE_CASE_TEXTS)
    ]


def test_plain_csv_enforces_type_of_last_column(spark, tmp_path):
    schema = make_schema(name=STRING, id=LONG)
    (tmp_path / "good.csv").write_bytes(b"a,1\r\nb,\r\nc,3\nd,4")
    (tmp_path / "bad.csv").write_bytes(b"a,1.5\r\n")
    valid_df = csv_files.read_plain_csv(spark, str(tmp_path / "good.csv"), schema)
    assert rows_of(valid_df) == [("a", 1), ("b", None), ("c", 3), ("d", 4)]
    with pytest.raises(Exception, match="MALFORMED"):
        csv_files.read_plain_csv(spark, str(tmp_path / "bad.csv"), schema).collect()


def test_header_option_skips_only_first_row_of_each_file(spark, tmp_path):
    (tmp_path / "one.csv").write_text("a,b\n1,x\n")
    (tmp_path / "two.csv").write_text("a,b\na,b\n")
    (tmp_path / "none.csv").write_text("a,b\n")
    schema = make_schema(code=STRING, name=STRING)
    result = csv_files.read_plain_csv(spark, str(tmp_path), schema, header=True)
    assert rows_of(result) == [("1", "x"), ("a", "b")]
    assert csv_files.read_plain_csv(spark, str(tmp_path), schema).count() == 5
