from datetime import date, datetime

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from storeferry.functions.codes import ancestor_code, barcode_status
from storeferry.functions.dates import (
    DateWindow,
    format_dotted,
    hour_start,
    parse_day,
    parse_dotted,
)
from storeferry.functions.ids import IdRange, id_block
from storeferry.schemas import LONG, STRING, TIMESTAMP_NTZ, make_schema
from storeferry.session import create_small_df
from tests.builders import day, parse_timestamp, rows_of, collect_column

VALID_DATES = {
    "2024.2.9": "2024.02.09",
    "2024.02.29": "2024.02.29",
    "0999.12.1": "0999.12.01",
}
INVALID_DATES = [
    *(
        "",
        "2024.02.30",
        "2023.2.29",
        "2024.13.1",
        "0000.1.1",
        "2024-03-01",
        "24.3.1",
        "2024.3",
    ),
    *("2024.003.1", " 2024.3.1", "2024.3.1\n", "2024.3.1.", "٢٠٢٤.3.1"),
]


def make_single_column_df(spark, values, data_type=STRING):
    return create_small_df(
        spark, ([value] for value in values), make_schema(value=data_type)
    )


@pytest.mark.parametrize("text", INVALID_DATES)
def test_invalid_dates_are_rejected(text):
    with pytest.raises(ValueError):
        parse_day(text)


@given(st.dates())
def test_parse_day_accepts_padded_and_unpadded_dates(expected):
    assert parse_day(f"{expected.year:04}.{expected.month}.{expected.day}") == expected
    assert parse_day(expected.isoformat().replace("-", ".")) == expected


def test_column_date_parsing_matches_scalar_parsing(spark):
    df = make_single_column_df(spark, [*VALID_DATES, *INVALID_DATES, None])
    parsed_df = df.withColumn("day", parse_dotted("value")).select(
        "value", format_dotted("day")
    )
    assert (
        dict(rows_of(parsed_df)) == dict.fromkeys([*INVALID_DATES, None]) | VALID_DATES
    )


def test_window_bounds_are_compared_as_dates():
    assert DateWindow.parse("2024.9.1", "2024.10.1").end == date(2024, 10, 1)
    with pytest.raises(ValueError, match="after its end"):
        DateWindow.parse("2024.03.10", "2024.3.9")


def test_lookback_spans_six_days():
    assert DateWindow.lookback(day("03-02")) == DateWindow(day("02-26"), day("03-02"))


def test_window_includes_last_microsecond_of_end_date(spark):
    inside = [parse_timestamp("03-01 00:00"), parse_timestamp("03-02 23:59:59.999999")]
    outside = [
        parse_timestamp("02-29 23:59:59.999999"),
        parse_timestamp("03-03 00:00"),
        None,
    ]
    window = DateWindow(day("03-01"), day("03-02"))
    df = make_single_column_df(spark, inside + outside, TIMESTAMP_NTZ)
    assert collect_column(df.where(window.contains_time("value")), "value") == inside


def test_hour_start_ignores_session_time_zone_dst_gap(spark):
    df = make_single_column_df(
        spark, [parse_timestamp("03-31 02:30:15.5")], TIMESTAMP_NTZ
    )
    assert rows_of(df.select(hour_start("value"))) == [(datetime(2024, 3, 31, 2),)]


def test_barcode_status(spark):
    expected = {
        "96385074": "ok",
        "4006381333931": "ok",
        "0000000000000": "ok",
        "96385075": "bad_check_digit",
        "4006381333913": "bad_check_digit",
        **dict.fromkeys(
            ["", "9638507", "096385074", "9638507x", "96385074\n"], "bad_format"
        ),
    }
    status_df = make_single_column_df(spark, expected).select(
        "value", barcode_status("value")
    )
    assert dict(rows_of(status_df)) == expected


def test_ancestor_code_is_null_for_category_above_requested_level(spark):
    df = make_single_column_df(spark, ["010203", "010", None])
    ancestors_df = df.select("value", ancestor_code("value", F.lit(2)))
    assert dict(rows_of(ancestors_df)) == {"010203": "0102", "010": None, None: None}


@given(st.integers(-(2**63), 2**63 - 1), st.integers(0, 2**62), st.integers(1, 9))
def test_growing_slices_end_at_range_upper_bound(low, span, count):
    full_range = IdRange(low, low + span)
    ends = [id_range.high for id_range in full_range.growing_slices(count)]
    assert len(ends) == count and ends == sorted(ends) and ends[-1] == full_range.high


def test_empty_and_reversed_id_ranges_match_no_rows(spark):
    df = make_single_column_df(spark, [1, 2, 3], LONG)
    assert collect_column(df.where(IdRange(2, 3).contains("value")), "value") == [2, 3]
    assert df.where(IdRange(3, 2).contains("value")).isEmpty()
    assert df.where(IdRange(None, None).contains("value")).isEmpty()


def test_id_blocks_are_bounded_for_any_id(spark):
    df = make_single_column_df(spark, [-(2**63), -1, 0, 2**40, 2**63 - 1], LONG)
    assert all(0 <= block < 4096 for (block,) in rows_of(df.select(id_block("value"))))
