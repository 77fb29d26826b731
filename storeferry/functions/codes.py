"""Column expressions for barcodes, category codes and loyalty cards."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_LEVEL_WIDTH = 2
_BARCODE_LENGTH = 13


def null_if_empty(column: Column) -> Column:
    """Convert empty strings to null."""
    return F.nullif(column, F.lit(""))


def loyalty_card() -> Column:
    """Return a receipt line's loyalty card id, or null if there is none.

    POS terminals send either null or an empty string for a missing card.
    """
    return null_if_empty(F.col("tvr_azon"))


def ancestor_code(code_col: str, level: Column) -> Column:
    """Return the category's ancestor code at ``level``, or null if it is above that level."""
    prefix_length = level * _LEVEL_WIDTH
    return F.when(
        F.length(code_col) >= prefix_length, F.left(F.col(code_col), prefix_length)
    )


def barcode_status(barcode_col: str) -> Column:
    """Validate an EAN-8 or EAN-13 code, returning ``ok``, ``bad_check_digit`` or ``bad_format``."""
    # Leading zeros add nothing to the checksum, so both lengths can share one set of weights.
    digits = F.lpad(barcode_col, _BARCODE_LENGTH, "0")
    checksum = sum(
        (F.ascii(F.substring(digits, position, 1)) - ord("0"))
        * (1 if position % 2 else 3)
        for position in range(1, _BARCODE_LENGTH + 1)
    )
    return (
        F.when(~F.col(barcode_col).rlike(r"\A([0-9]{8}|[0-9]{13})\z"), "bad_format")
        .when(checksum % 10 == 0, "ok")
        .otherwise("bad_check_digit")
    )
