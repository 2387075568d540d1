"""Top-k queries and global rankings that avoid sorting a whole table in a single task.

For deterministic results, every `ordering` must be a total order, i.e. end in a unique column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from tallyweave.operators.latest import latest_per_key
from tallyweave.operators.skew import lookup_join
from tallyweave.scratch import materialize

Ordering = Sequence[Column | str]


def take_ordered(df: DataFrame, ordering: Ordering, limit: int) -> DataFrame:
    """Return the first `limit` rows. Only each partition's local top rows are merged."""
    return df.orderBy(*ordering).limit(limit)


def top_k(df: DataFrame, ordering: Ordering, k: int) -> DataFrame:
    """Return the first `k` rows with a 1-based `rank` column."""
    rank = row_number().over(Window.orderBy(*ordering))
    return take_ordered(df, ordering, k).select(rank.alias("rank"), "*")


def top_k_distinct_scores(
    df: DataFrame, score_col: str, order_col: str, k: int
) -> DataFrame:
    """Return the row with the highest `order_col` for each of the top `k` distinct scores."""
    return top_k(latest_per_key(df, [score_col], order_col), [desc(score_col)], k)


def top_k_per_group(
    df: DataFrame, group_cols: Sequence[str], ordering: Ordering, k: int
) -> DataFrame:
    """Return the first `k` rows of each group with a 1-based `rank` column.

    For `k` up to 1000, Spark also applies the limit before the shuffle, so a skewed group
    shuffles at most `k` rows per input partition.
    """
    rank = row_number().over(Window.partitionBy(*group_cols).orderBy(*ordering))
    return df.withColumn("rank", rank).filter(col("rank") <= k)


def number_rows(
    df: DataFrame, segment_id: Column, output_col: str, start: int = 0
) -> DataFrame:
    """Number rows in their physical order, without sorting or moving them to one partition.

    `segment_id` identifies a contiguous run of rows within one partition, such as a file split,
    and defines the order of the segments. Positions are materialized so that executor loss cannot
    change them, and only one count per segment passes through a single task.
    """
    indexed_df = materialize(
        df.withColumns(
            {"_stretch": segment_id, "_position": monotonically_increasing_id()}
        )
    )
    segments_df = indexed_df.groupBy("_stretch").agg(
        count("*").alias("size"), F.min("_position").alias("first")
    )
    preceding_count = F.sum("size").over(Window.orderBy("_stretch")) - col("size")
    offsets_df = segments_df.select(
        "_stretch", (preceding_count - col("first") + start).alias("_shift")
    )
    return lookup_join(indexed_df, materialize(offsets_df), "_stretch").select(
        (col("_position") + col("_shift")).alias(output_col), *df.columns
    )


def rank_all(df: DataFrame, ordering: Ordering) -> DataFrame:
    """Add a global 1-based `rank`. The sort range-partitions rows, even those tied on a score."""
    return number_rows(df.orderBy(*ordering), spark_partition_id(), "rank", start=1)
