"""Unicode-aware tokenization and keyword matching, and string formatting for reports."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    concat,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    split,
    transform,
)

_ALPHANUMERIC_CHARS = r"\p{L}\p{N}"


def extract_first_sentence(text: Column) -> Column:
    """Return the text before the first `.`, `!` or `?`, or the whole text if there is none."""
    return regexp_extract(text, r"\A[^.!?]*", 0)


def words(text: Column) -> Column:
    """Tokenize into lowercase runs of Unicode letters and digits, keeping order and duplicates."""
    cleaned = regexp_replace(text, f"[^{_ALPHANUMERIC_CHARS} ]", " ")
    return array_remove(split(lower(cleaned), " "), "")


def is_blank(text: Column) -> Column:
    """Check whether the text is null or contains only spaces, tabs and line breaks."""
    return text.isNull() | ~text.rlike(r"[^ \t\r\n]")


def contains_keyword(text: Column, keywords: Sequence[str]) -> Column:
    """Match any of the literal `keywords`, ignoring case, with no adjacent letter or digit."""
    if isinstance(keywords, str) or not keywords or not all(keywords):
        raise ValueError("keywords must be a non-empty sequence of non-empty strings")
    alternation = "|".join(re.escape(keyword) for keyword in keywords)
    # Consume the left boundary, because Java's lookbehind sees only half of a surrogate pair.
    pattern = f"[^{_ALPHANUMERIC_CHARS}](?iu:{alternation})(?![{_ALPHANUMERIC_CHARS}])"
    return concat(lit(" "), text).rlike(pattern)


def extract_hashtags(text: Column) -> Column:
    """Extract lowercase hashtags of letters, digits and `_`, whose `#` follows none of those."""
    pattern = f"[^{_ALPHANUMERIC_CHARS}_]#([{_ALPHANUMERIC_CHARS}_]+)"
    return transform(regexp_extract_all(concat(lit(" "), text), lit(pattern), 1), lower)


def format_template(template: str, *columns: str) -> Column:
    """Substitute a column value for each `%s` in the template, rendering nulls as `null`.

    The output matches `format_string`, but the template is not parsed again for every row.
    """
    prefix, *literals = template.split("%s")
    parts = [lit(prefix)]
    for name, literal in zip(columns, literals, strict=True):
        parts += [coalesce(col(name).cast("string"), lit("null")), lit(literal)]
    return concat(*parts)
