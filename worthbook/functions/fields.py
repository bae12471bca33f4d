"""Parsing and formatting of text fields in data files.

Spark's casts are too lenient for financial data: they trim whitespace and accept ``2024-1`` as a
date and ``NaN`` as an amount. Here malformed fields parse to null, regardless of ANSI mode.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    LongType,
    StringType,
)

WHOLE_NUMBER = r"-?[0-9]+"
DECIMAL_NUMBER = WHOLE_NUMBER + r"(?:\.[0-9]+)?"
JSON_NUMBER = DECIMAL_NUMBER + r"(?:[eE][-+]?[0-9]+)?"
ISO_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"

_PATTERNS = {
    LongType(): WHOLE_NUMBER,
    DoubleType(): DECIMAL_NUMBER,
    DateType(): ISO_DATE,
}
_FLOAT_DIGITS = 38
# Enough optional decimal places for every digit of the smallest double.
_FULL_PRECISION_FORMAT = "0.0" + "#" * 340


def parse_field(
    text: Column, data_type: DataType, pattern: str | None = None
) -> Column:
    """Parse ``text`` as ``data_type``, returning null if it is empty, malformed or out of range."""
    if data_type == StringType():
        return F.nullif(text, F.lit(""))
    is_valid = text.rlike(rf"\A{pattern or _PATTERNS[data_type]}\z")
    value = text.try_cast(data_type)
    if isinstance(data_type, (FloatType, DoubleType)):
        # Without an exponent, only a very long number can overflow.
        is_short = F.octet_length(text) < (0 if pattern else _FLOAT_DIGITS)
        is_valid &= is_short | (F.abs(value) < math.inf)
    return F.when(is_valid, value)


def decoded_path(col_name: str) -> Column:
    """Decode a percent-encoded Spark file metadata column, preserving literal plus signs."""
    return F.url_decode(F.replace(col_name, F.lit("+"), F.lit("%2B")))


def format_plain_number(col_name: str) -> Column:
    """Format a double column as a string that round-trips exactly, without scientific notation."""
    text = F.col(col_name).cast("string")
    fixed_point = F.call_function(
        "format_number", F.col(col_name), F.lit(_FULL_PRECISION_FORMAT)
    )
    return F.when(text.contains("E"), fixed_point).otherwise(text)


def format_four_decimals(number: Column) -> Column:
    """Format a number to four decimal places, rounding half away from zero, with no negative zero."""
    return number.cast(DecimalType(38, 4)).cast("string")
