"""Lenient, row-by-row parsing of export text into timestamps and numbers.

A value that does not convert becomes NULL; nothing throws.  The accepted shapes are checked with
a pattern first, because Spark's own casts accept more than a plain decimal (``NaN``, ``1d``,
hexadecimal floats) and more than one date layout (single-digit months and days).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ticketlens.functions.text import strip_whitespace

# Date and time: YYYY-MM-DD, a space or 'T', HH:MM, optionally :SS and a fraction of 1-6 digits.
TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,6})?)?$"

# Plain decimal number: optional sign, digits with an optional point and fraction, optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def blank_to_null(col: Column) -> Column:
    """An absent field and an empty field both mean 'no value'."""
    return F.when(col != "", col)


def parse_timestamp(col: Column) -> Column:
    """Text to ``timestamp_ntz``; NULL unless it is an ISO date-time naming a real instant."""
    text = strip_whitespace(col)
    iso = F.translate(text, "T", " ")
    return F.when(text.rlike(TIMESTAMP_PATTERN), iso.try_cast("timestamp_ntz"))


def parse_number(col: Column) -> Column:
    """Text to double; NULL unless a plain decimal number with a finite value."""
    text = strip_whitespace(col)
    value = text.try_cast("double")
    finite = (value != F.lit(float("inf"))) & (value != F.lit(float("-inf")))
    return F.when(text.rlike(NUMBER_PATTERN) & finite, value)
