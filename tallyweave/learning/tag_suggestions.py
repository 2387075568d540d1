"""Suggest missing song tags using pairwise association rules (tag a implies tag b)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    asc_nulls_last,
    col,
    desc,
    desc_nulls_last,
    explode,
    get,
    lit,
    log1p,
    pmod,
    sequence,
    size,
    when,
)

from tallyweave.operators.graph.edges import symmetrize_edges
from tallyweave.operators.itemsets import find_frequent_pairs
from tallyweave.operators.ranking import top_k, top_k_per_group
from tallyweave.operators.similarity.prefix_filter import count_element_frequencies
from tallyweave.operators.skew import lookup_join
from tallyweave.scratch import materialize, stage
from tallyweave.sizing import get_shuffle_partitions

_MIN_RULE_SUPPORT = 2
# Added to the denominator to keep confidence below 1 and to down-weight low-support rules.
_CONFIDENCE_SMOOTHING = 2


def hold_out_one_tag(songs: DataFrame, min_tags: int) -> DataFrame:
    """Move one tag from `elements` to `hidden` for each song with at least `min_tags` tags.

    The held-out tag is used for evaluation and is chosen deterministically from the song's id.
    `hidden` is null for all other songs.
    """
    num_tags = size("elements")
    held_out_tag = when(
        num_tags >= min_tags, get("elements", pmod("id", num_tags).cast("int"))
    )
    return songs.withColumn("hidden", held_out_tag).withColumn(
        "elements", array_except("elements", array("hidden"))
    )


def suggest_tags(
    training_songs: DataFrame,
    songs: DataFrame,
    k: int = 10,
    min_confidence: float = 0.3,
) -> DataFrame:
    """Return the `k` most likely missing tags for each of `songs`, learned from `training_songs`.

    Both inputs have `id` and `elements` columns. The model consists of all association rules that
    meet `min_confidence`. Rules matching a song are combined as independent evidence, and any
    remaining slots fall back to the most frequent tags.
    """
    confidence = col("count") / (col("src_count") + _CONFIDENCE_SMOOTHING)
    # Fixed-point integers make the sum order-independent, which keeps ties deterministic.
    evidence = (-log1p(-confidence) * 1e6).cast("bigint")
    rules = (
        symmetrize_edges(find_frequent_pairs(training_songs, _MIN_RULE_SUPPORT))
        .filter(confidence >= min_confidence)
        .select("src", col("dst").alias("tag"), evidence.alias("evidence"))
    )
    songs = stage(songs.select("id", "elements"), most_tags=F.max(size("elements")))
    popular_tags = top_k(
        count_element_frequencies(training_songs),
        [desc("count"), "element"],
        k + (songs.metrics["most_tags"] or 0),
    ).selectExpr("rank AS popularity", "element AS tag")

    # Repartition by song once; the joins, aggregation and ranking below reuse that partitioning.
    partitioned_songs = songs.rows.repartition(
        get_shuffle_partitions(training_songs.sparkSession), "id"
    )
    song_tags = partitioned_songs.withColumn("src", explode("elements"))
    rule_candidates = lookup_join(song_tags, materialize(rules), "src")
    ranks = explode(sequence(lit(1), size("elements") + k))
    fallback_candidates = lookup_join(
        partitioned_songs.withColumn("popularity", ranks), popular_tags, "popularity"
    )
    scored_df = (
        rule_candidates.unionByName(fallback_candidates, allowMissingColumns=True)
        .filter(~array_contains("elements", col("tag")))
        .groupBy("id", "tag")
        .agg(
            F.sum("evidence").alias("evidence"), F.min("popularity").alias("popularity")
        )
    )
    ordering = [desc_nulls_last("evidence"), asc_nulls_last("popularity"), "tag"]
    return top_k_per_group(scored_df, ["id"], ordering, k).select("id", "rank", "tag")
