"""Exact overlap and Jaccard similarity for given pairs of sets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_intersect, col, size

from tallyweave.functions.evaluation import evaluate_once
from tallyweave.functions.sets import is_similar, jaccard
from tallyweave.operators.skew import lookup_join_endpoints

DEFAULT_THRESHOLD = 0.7


def score_pairs(pairs_df: DataFrame, sets_df: DataFrame) -> DataFrame:
    """Add `common`, `combined` and the Jaccard `weight` to any table of `src` and `dst` ids.

    Pairs that reference an id missing from `sets_df` are dropped.
    """
    total_size = size("src_elements") + size("dst_elements")
    return (
        lookup_join_endpoints(pairs_df, sets_df.select("id", "elements"))
        .withColumn(
            "common",
            evaluate_once(size(array_intersect("src_elements", "dst_elements"))),
        )
        .select(
            *pairs_df.columns, "common", (total_size - col("common")).alias("combined")
        )
        .withColumn("weight", jaccard(col("common"), col("combined")))
    )


def filter_similar_pairs(
    pairs_df: DataFrame, sets_df: DataFrame, threshold: float
) -> DataFrame:
    """Score the pairs and keep those with similarity above `threshold`."""
    return score_pairs(pairs_df, sets_df).filter(
        is_similar(col("common"), col("combined"), threshold)
    )
