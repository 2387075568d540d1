"""Byte encodings used by wide-column stores."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import conv, encode, lpad, shiftleft, shiftright, unhex


def text_to_bytes(text: Column) -> Column:
    return encode(text, "UTF-8")


def bytes_to_text(value: Column) -> Column:
    return value.cast("string")


def int_to_bytes(number: Column) -> Column:
    """Encode an integer as four big-endian two's-complement bytes."""
    return unhex(lpad(F.hex(number.cast("bigint").bitwiseAND(0xFFFFFFFF)), 8, "0"))


def bytes_to_int(value: Column) -> Column:
    """Decode an integer encoded by `int_to_bytes`."""
    unsigned = conv(F.hex(value), 16, 10).cast("bigint")
    return shiftright(shiftleft(unsigned, 32), 32).cast("int")
