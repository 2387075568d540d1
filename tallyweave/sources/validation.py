"""Handling of malformed rows in source readers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import raise_error, when


def filter_valid_rows(
    df: DataFrame, is_valid: Column, error_message: Column, strict: bool
) -> DataFrame:
    """Drop invalid rows or, if `strict`, fail the job with their `error_message`.

    An invalid row with a null `error_message` is expected noise, and is dropped in both modes.
    """
    if not strict:
        return df.filter(is_valid)
    return df.filter(
        when(is_valid, True).when(error_message.isNotNull(), raise_error(error_message))
    )
