"""Similarity join for sets of any size in long format (one row per element)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    floor,
    greatest,
    least,
    lit,
    log2,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from tallyweave.functions.sets import is_similar, jaccard
from tallyweave.operators.similarity.scores import DEFAULT_THRESHOLD
from tallyweave.operators.similarity.set_graph import SimilarityGraph
from tallyweave.operators.skew import lookup_join, tiled_join
from tallyweave.scratch import materialize, stage

_MAX_ARRAY_SIZE = 10_000
_FREQUENCY_BUCKETS_PER_DOUBLING = 64
# Maximum fraction of the required overlap that may fall in a set's suffix. Any value below 1 gives
# exact results; a lower value joins more rows but leaves fewer candidates.
_SUFFIX_FRACTION = 0.9


def find_similar_set_pairs(
    memberships_df: DataFrame,
    threshold: float = DEFAULT_THRESHOLD,
    min_size: int = 1,
    max_array_size: int = _MAX_ARRAY_SIZE,
) -> DataFrame:
    """Return all pairs of similar sets, with `src_id < dst_id`, from `(id, element)` rows.

    Only sets with up to `max_array_size` elements are collected into arrays. A set above that
    limit can only match another large set, so large sets stay in long format and are joined only
    on their rarest elements.
    """
    memberships_df = materialize(memberships_df.select("id", "element").distinct())
    staged_sizes = stage(
        memberships_df.groupBy("id")
        .agg(count("*").alias("size"))
        .filter(col("size") >= min_size),
        oversized=count_if(col("size") > max_array_size),
    )

    small_memberships_df = lookup_join(
        memberships_df, staged_sizes.rows.filter(col("size") <= max_array_size), "id"
    )
    sets_df = small_memberships_df.groupBy("id").agg(
        sort_array(collect_list("element")).alias("elements")
    )
    pairs_df = SimilarityGraph.build(materialize(sets_df), threshold).pairs()
    if not staged_sizes.metrics["oversized"]:
        return pairs_df

    large_sets_df = staged_sizes.rows.filter(col("size") > max_array_size * threshold)
    large_memberships_df = materialize(
        lookup_join(memberships_df, large_sets_df, "id", "left_semi")
    )
    return pairs_df.unionByName(
        _find_large_set_pairs(large_memberships_df, threshold, max_array_size)
    )


def mark_prefix_elements(memberships_df: DataFrame, threshold: float) -> DataFrame:
    """Flag each set's prefix as `in_head`: enough rare elements that any match must share one.

    Elements are ordered by frequency bucket (`grade`). There are at most a few thousand buckets,
    so the prefix cutoff is derived from per-bucket counts without sorting the set. Each row also
    gets its set's `size`, last prefix bucket (`last_grade`) and suffix length (`tail`).
    """
    log2_frequency = floor(log2("count"))
    bucket = log2_frequency * _FREQUENCY_BUCKETS_PER_DOUBLING + pmod(
        xxhash64("element"), _FREQUENCY_BUCKETS_PER_DOUBLING
    )
    element_buckets_df = materialize(
        memberships_df.groupBy("element")
        .count()
        .select("element", bucket.alias("grade"))
    )
    bucketed_df = materialize(
        lookup_join(memberships_df, element_buckets_df, "element")
    )

    set_window = Window.partitionBy("id")
    suffix_size = F.sum("count").over(set_window.orderBy(desc("grade"))) - col("count")
    cutoffs_df = materialize(
        bucketed_df.groupBy("id", "grade")
        .count()
        .withColumns({"size": F.sum("count").over(set_window), "later": suffix_size})
        .filter(col("later") <= _SUFFIX_FRACTION * threshold * col("size"))
        .groupBy("id", "size")
        .agg(F.min("grade").alias("last_grade"), F.max("later").alias("tail"))
    )
    in_prefix = col("grade") <= col("last_grade")
    return (
        lookup_join(bucketed_df, cutoffs_df, "id")
        .withColumn("in_head", in_prefix)
        .drop("grade")
    )


def _find_large_set_pairs(
    memberships_df: DataFrame, threshold: float, max_array_size: int
) -> DataFrame:
    """Join sets on their prefixes, then check suffixes only for pairs that could still match.

    `src` is the set whose prefix ends first, so the prefix join finds every shared element up to
    that cutoff.
    """
    memberships_df = materialize(mark_prefix_elements(memberships_df, threshold))
    set_metadata = struct("last_grade", "id", "size", "tail")
    prefix_dfs = [
        memberships_df.filter("in_head").select("element", set_metadata.alias(side))
        for side in ("src", "dst")
    ]

    def exceeds_threshold(overlap: Column) -> Column:
        return is_similar(overlap, col("sizes") - overlap, threshold)

    smaller_size = least("src.size", "dst.size")
    larger_size = greatest("src.size", "dst.size")
    candidates_df = materialize(
        tiled_join(*prefix_dfs, "element")
        .filter("src < dst")
        .filter(
            (larger_size > max_array_size)
            & is_similar(smaller_size, larger_size, threshold)
        )
        .groupBy("src", "dst")
        .agg(count("*").alias("in_heads"))
        .withColumn("sizes", smaller_size + larger_size)
        .filter(
            exceeds_threshold(least(col("in_heads") + col("src.tail"), smaller_size))
        )
        .selectExpr("src.id AS id", "dst.id AS partner", "sizes", "in_heads")
    )
    suffix_overlap_df = (
        tiled_join(
            memberships_df.filter("NOT in_head").select("id", "element"),
            candidates_df,
            "id",
        )
        .join(
            memberships_df.selectExpr("id AS partner", "element"),
            ["partner", "element"],
            "left_semi",
        )
        .groupBy("id", "partner")
        .agg(count("*").alias("in_tail"))
    )
    overlap = col("in_heads") + coalesce("in_tail", lit(0))
    union_size = col("sizes") - overlap
    return (
        candidates_df.join(suffix_overlap_df, ["id", "partner"], "left")
        .filter(exceeds_threshold(overlap))
        .select(
            least("id", "partner").alias("src_id"),
            greatest("id", "partner").alias("dst_id"),
            overlap.cast("int").alias("common"),
            union_size.cast("int").alias("combined"),
            jaccard(overlap, union_size).alias("weight"),
        )
    )
