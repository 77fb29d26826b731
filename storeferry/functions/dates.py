"""Time-zone-independent helpers for dates, date windows and the ``YYYY.MM.DD`` format."""

from __future__ import annotations

import re
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

# A daily run reads receipts dated on the run date or up to this many days earlier.
LOOKBACK_DAYS = 5

ONE_DAY = timedelta(days=1)

# Dot-separated year, month and day. Zero-padding is optional for the month and day.
_DOTTED_DATE = r"(?!0000)[0-9]{4}\.[0-9]{1,2}\.[0-9]{1,2}"


def parse_day(text: str) -> date:
    """Parse a date such as ``2024.2.9`` or ``2024.02.09``, raising ``ValueError`` if invalid."""
    if not re.fullmatch(_DOTTED_DATE, text):
        raise ValueError(f"{text!r} is not a date of the form YYYY.MM.DD")
    try:
        return date(*map(int, text.split(".")))
    except ValueError:
        raise ValueError(f"{text!r} is not a day of the calendar") from None


@dataclass(frozen=True)
class DateWindow:
    """A date range with inclusive start and end dates."""

    start: date
    end: date

    def __post_init__(self) -> None:
        if self.start > self.end:
            raise ValueError(
                f"the window starts on {self.start}, after its end {self.end}"
            )

    @classmethod
    def parse(cls, start: str, end: str) -> DateWindow:
        return cls(parse_day(start), parse_day(end))

    @classmethod
    def lookback(cls, end_date: date, days: int = LOOKBACK_DAYS) -> DateWindow:
        return cls(end_date - timedelta(days=days), end_date)

    def contains(self, column: str) -> str:
        """Return a range predicate for a date column, valid in both Spark and SQL databases."""
        return f"{column} BETWEEN '{self.start}' AND '{self.end}'"

    def contains_time(self, column: str) -> str:
        """Return a range predicate for a timestamp column, including all of the end date."""
        return f"{on_or_after_day(column, self.start)} AND {before_day(column, self.end + ONE_DAY)}"

    def each_day(self) -> Column:
        """Explode the window into one row per date."""
        return F.explode(F.sequence(F.lit(self.start), F.lit(self.end)))


def on_or_after_day(column: str, day: date) -> str:
    """Return a SQL predicate for timestamps on or after ``day``.

    The column is not cast, so predicate pushdown and indexes still apply.
    """
    return f"{column} >= '{day} 00:00:00'"


def before_day(column: str, day: date) -> str:
    return f"{column} < '{day} 00:00:00'"


def day_of(timestamp_col: str) -> Column:
    return F.col(timestamp_col).cast("date")


def hour_start(timestamp_col: str) -> Column:
    """Truncate to the hour without ``date_trunc``, which depends on the session time zone."""
    day, zero = day_of(timestamp_col), F.lit(0)
    return F.make_timestamp_ntz(
        F.year(day), F.month(day), F.day(day), F.hour(timestamp_col), zero, zero
    )


def week_start(date_col: Column | str) -> Column:
    """Truncate a date to the Monday of its week."""
    return F.trunc(date_col, "week")


def month_start(date_col: Column | str) -> Column:
    return F.trunc(date_col, "month")


def month_number(date_col: Column | str) -> Column:
    """Return the month as a ``YYYYMM`` integer (e.g. 202403), or 0 for a null date."""
    return F.coalesce(F.year(date_col) * 100 + F.month(date_col), F.lit(0))


def parse_dotted(text: str) -> Column:
    """Parse a string column in the ``parse_day`` format, returning null for invalid values."""
    is_well_formed = F.col(text).rlike(rf"\A{_DOTTED_DATE}\z")
    return F.when(is_well_formed, F.translate(text, ".", "-").try_cast("date"))


def format_dotted(date_col: str) -> Column:
    """Format a date column as zero-padded ``YYYY.MM.DD``."""
    return F.translate(F.col(date_col).cast("string"), "-", ".")
