"""Deduplicate rows by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import max_by, struct


def latest_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: str | Column
) -> DataFrame:
    """Return the row with the highest `order_by` value for each key.

    Uses an aggregate rather than a window, so each task shuffles only one row per key no matter
    how many duplicates there are.
    """
    value_cols = [name for name in df.columns if name not in key_cols]
    latest_rows = df.groupBy(*key_cols).agg(
        max_by(struct(*value_cols), order_by).alias("_row")
    )
    return latest_rows.select(*key_cols, "_row.*").select(*df.columns)


def min_row_per_key(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return the first row for each key when sorted by the non-key columns in order, nulls first."""
    value_cols = [name for name in df.columns if name not in key_cols]
    if not value_cols:
        return df.distinct()
    min_rows = df.groupBy(*key_cols).agg(F.min(struct(*value_cols)).alias("_row"))
    return min_rows.select(*key_cols, "_row.*").select(*df.columns)
