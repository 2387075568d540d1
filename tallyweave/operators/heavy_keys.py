"""Approximate the most frequent keys (heavy hitters) in a stream with a fixed number of counters.

This is the mergeable Misra-Gries summary (Agarwal et al., PODS 2012). Each summary row has a key
and its count, `counted`. Two more columns are the same in every row: `total_count`, the number of
rows seen, and `max_error`, the maximum amount by which any key is undercounted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, when


def update_summary(
    summary: DataFrame, batch: DataFrame, key_col: str, counters: int
) -> DataFrame:
    """Merge `batch` into the summary, with at most `counters` keys and error `total / counters`."""
    previous_stats = summary.select("total_count", "max_error").first()
    previous_total, previous_error = previous_stats or (0, 0)
    merged = (
        batch.select(key_col, lit(1).alias("counted"))
        .unionByName(summary.select(key_col, "counted"))
        .groupBy(key_col)
        .agg(F.sum("counted").alias("counted"))
        .orderBy(desc("counted"), key_col)
        .limit(counters)
    )
    global_window = Window.partitionBy()
    decrement = when(
        count("*").over(global_window) == counters, F.min("counted").over(global_window)
    ).otherwise(0)
    return merged.select(
        key_col,
        (col("counted") - decrement).alias("counted"),
        lit(previous_total + batch.count()).cast("bigint").alias("total_count"),
        (decrement + previous_error).alias("max_error"),
    )


def find_heavy_hitters(summary: DataFrame, key_col: str, min_share: float) -> DataFrame:
    """Return the keys whose upper-bound count, `est_count`, is at least `min_share` of all rows."""
    upper_bound = col("counted") + col("max_error")
    return summary.filter(upper_bound / col("total_count") >= min_share).select(
        key_col, upper_bound.alias("est_count"), "total_count"
    )
