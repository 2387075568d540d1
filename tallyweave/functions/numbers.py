"""Strict parsers for numeric strings. Invalid input returns null instead of raising an error.

A plain cast is too lenient: it accepts padded integers, `Infinity`, `1d` and hexadecimal floats.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lit, ltrim, pmod, try_subtract, when

_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
_DECIMAL_PATTERN = (
    r"\A *+(?:[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?|NaN) *\z"
)
_NUMERIC_ID_PATTERN = r"\A[0-9]{1,18}\z"


def whole_number(text: Column, data_type: str = "bigint") -> Column:
    """Parse an optionally signed integer of ASCII digits that fits in `data_type`."""
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast(data_type))


def decimal_number(text: Column) -> Column:
    """Parse a double with optional sign, fraction, exponent and surrounding spaces, or `NaN`."""
    # Fast path: digit-only strings are the common case and skip the regex.
    only_digits = ltrim(text, lit("0123456789")) == ""
    return when(only_digits | text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))


def numeric_id(text: Column) -> Column:
    """Parse an id of 1 to 18 ASCII digits, which always fits in 64 bits."""
    return when(text.rlike(_NUMERIC_ID_PATTERN), text.try_cast("bigint"))


def band(value: Column, width: int = 10) -> Column:
    """Bucket the integer `value` by rounding it down to a multiple of `width`."""
    return try_subtract(value, pmod(value, lit(width)))
