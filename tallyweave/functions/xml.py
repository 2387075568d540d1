"""Attribute parsing for XML with one element per line.

Dumps contain wrapper tags and truncated lines that an XML parser would reject, so attributes are
extracted by regex and every complete `Name="value"` pair on a line is kept.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    btrim,
    coalesce,
    concat,
    conv,
    decode,
    lit,
    map_from_entries,
    regexp_extract_all,
    size,
    struct,
    substring_index,
    transform,
    try_element_at,
    when,
)

from tallyweave.functions.binary import int_to_bytes

_ATTRIBUTE_PATTERN = r'(?<!\w)\w+="[^"]*"'

# The five predefined XML entities.
_ENTITIES = {"lt": "<", "gt": ">", "amp": "&", "quot": '"', "apos": "'"}
_ENTITY_PATTERN = "&(?:" + "|".join(_ENTITIES) + "|#0*[0-9]{1,7}|#x0*[0-9A-Fa-f]{1,6});"


def extract_attribute_pairs(line: Column) -> Column:
    """Extract the `Name="value"` pairs of a line as an array of strings, in order."""
    return regexp_extract_all(line, lit(_ATTRIBUTE_PATTERN), 0)


def get_attribute(pairs: Column, name: str) -> Column:
    """Return the raw value of the last attribute called `name`, or null if there is none."""
    matches = F.filter(pairs, lambda pair: pair.startswith(f'{name}="'))
    return _attribute_value(try_element_at(matches, lit(-1)))


def to_attribute_map(pairs: Column) -> Column:
    """Return a map of attribute names to raw values, keeping the last value of a duplicate name."""
    names = array_distinct(transform(pairs, _attribute_name))

    def get_last_pair(name: Column) -> Column:
        return try_element_at(
            F.filter(pairs, lambda pair: _attribute_name(pair) == name), lit(-1)
        )

    unique_pairs = when(size(names) == size(pairs), pairs).otherwise(
        transform(names, get_last_pair)
    )
    return map_from_entries(
        transform(
            unique_pairs,
            lambda pair: struct(_attribute_name(pair), _attribute_value(pair)),
        )
    )


def _attribute_name(pair: Column) -> Column:
    return substring_index(pair, "=", 1)


def _attribute_value(pair: Column) -> Column:
    return substring_index(substring_index(pair, '"', 2), '"', -1)


def decode_entities(text: Column) -> Column:
    """Decode entities and numeric character references once, leaving invalid ones unchanged."""
    pieces = regexp_extract_all(text, lit(f"{_ENTITY_PATTERN}|&|[^&]+"), 0)
    decoded = array_join(transform(pieces, _decode_entity), "")
    return when(text.contains("&"), decoded).otherwise(text)


def _decode_entity(piece: Column) -> Column:
    digits = btrim(piece, lit("&#x;"))
    decoded = when(
        piece.startswith("&#x"), _code_point_to_char(conv(digits, 16, 10).cast("int"))
    )
    decoded = decoded.when(
        piece.startswith("&#"), _code_point_to_char(digits.cast("int"))
    )
    for name, character in _ENTITIES.items():
        decoded = decoded.when(piece == f"&{name};", character)
    return coalesce(decoded, piece)


def _code_point_to_char(code_point: Column) -> Column:
    """Return the character for a code point, or null if it is not a valid XML character."""
    is_valid = (
        code_point.isin(0x9, 0xA, 0xD)
        | code_point.between(0x20, 0xD7FF)
        | code_point.between(0xE000, 0xFFFD)
        | code_point.between(0x10000, 0x10FFFF)
    )
    # Prepend a byte order mark, or the decoder would treat U+FEFF as one and strip it.
    return when(
        is_valid,
        decode(concat(lit(b"\0\0\xfe\xff"), int_to_bytes(code_point)), "UTF-32"),
    )
