"""Similarity measures for sets, represented as sorted arrays without duplicates or nulls."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, try_divide


def jaccard(intersection_size: Column, union_size: Column) -> Column:
    """Return the Jaccard similarity, or 0.0 for two empty sets."""
    return coalesce(try_divide(intersection_size, union_size), lit(0.0))


def is_similar(
    intersection_size: Column, union_size: Column, threshold: float
) -> Column:
    """Check whether `intersection_size > union_size * threshold` in double precision.

    The multiplication and its rounding are part of the definition: a threshold of 0.7 rejects
    7 of 10 but accepts 63 of 90.
    """
    return intersection_size > union_size * lit(float(threshold))
