"""Column expressions and join helpers shared by the corpus operators.

Operators preserve all input columns and add their own, replacing any with the same name. These
helpers ensure that temporary columns never collide with the caller's columns.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    lit,
    regexp_extract_all,
    sha2,
    struct,
    substring,
    transform,
    unhex,
    xxhash64,
)

from tallyweave.operators.skew import lookup_join

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

OutputBuilder = Callable[[Column], Mapping[str, Column]]


def null_to_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def matches(text: Column | str, pattern: str, group: int = 0) -> Column:
    """Return all matches of `pattern` in `text`, or an empty array if `text` is null."""
    return regexp_extract_all(null_to_empty(text), lit(pattern), group)


def words(text: Column | str) -> Column:
    """Split `text` into words on ASCII whitespace, without normalising them."""
    return matches(text, WORD_PATTERN)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once even if `func` uses it per array element."""
    return transform(array(value), func)[0]


def text_digest(text: Column | str) -> Column:
    """Return the first 16 bytes of the SHA-256 of `text`, treating null as an empty string."""
    return unhex(substring(sha2(null_to_empty(text), 256), 1, 32))


def row_key(id_col: str, *content_cols: str) -> Column:
    """Build a join key from the row's id and content hash. It is never null, so no row is lost."""
    return struct(col(id_col).alias("id"), xxhash64(*content_cols).alias("content"))


def unused_column_name(df: DataFrame) -> str:
    """Return a column name that does not collide with any column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    name = "_work"
    while name in existing_names:
        name += "_"
    return name


def with_derived_columns(
    df: DataFrame, value: Column, build_outputs: OutputBuilder
) -> DataFrame:
    """Add the columns from `build_outputs(value)`, evaluating the expensive `value` once per row.

    Predicate pushdown would inline a plain projection into every filter. Wrapping `value` in a
    generator (`explode`) prevents that.
    """
    temp_col = unused_column_name(df)
    computed_df = df.withColumn(temp_col, explode(array(value)))
    return computed_df.withColumns(dict(build_outputs(col(temp_col)))).drop(temp_col)


def with_lookup_columns(
    df: DataFrame,
    join_key: Column,
    lookup_df: DataFrame,
    build_outputs: OutputBuilder,
    keys_like: DataFrame | None = None,
) -> DataFrame:
    """Left join `lookup_df` on `join_key` and add the columns from `build_outputs(found)`.

    `found` is the matching lookup row as a struct, or null if there is no match. If the join key
    may be skewed, pass a materialised DataFrame of every row's key as `keys_like`.
    """
    left_df = df.select(join_key.alias("key"), struct("*").alias("row"))
    right_df = lookup_df.select(
        "key", struct(*lookup_df.drop("key").columns).alias("found")
    )
    if keys_like is None:
        # With one key per row, the lookup table grows with the corpus, so never broadcast it.
        joined_df = left_df.join(right_df.hint("shuffle_hash"), "key", "left")
    else:
        joined_df = lookup_join(left_df, right_df, "key", "left", keys_like)
    temp_col = unused_column_name(df)
    flattened_df = joined_df.select("row.*", col("found").alias(temp_col))
    return flattened_df.withColumns(dict(build_outputs(col(temp_col)))).drop(temp_col)
