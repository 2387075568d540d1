"""Candidate pair generation using MinHash LSH banding.

Sets that share a few very frequent elements often collide in a band without being similar, and
these false positives grow quadratically with the number of sets. Two filters prune them without
dropping any similar pair. In a hot bucket, sets are paired only if they also share one of their
rarest elements (prefix filtering). Before a pair is shuffled, an upper bound on its overlap is
computed from a 64-bit bitmap of each set (Sandes, Teodoro and Melo, "Bitmap Filter", Information
Systems 2020).
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    bit_count,
    call_function,
    col,
    explode,
    floor,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    shiftright,
    transform,
    when,
    xxhash64,
)

from tallyweave.functions.evaluation import evaluate_once
from tallyweave.functions.sets import is_similar
from tallyweave.operators.similarity.prefix_filter import (
    count_element_frequencies,
    sort_elements_by_frequency,
)
from tallyweave.operators.skew import lookup_join, tiled_join
from tallyweave.scratch import materialize
from tallyweave.sizing import get_shuffle_partitions

_SETS_PER_SAMPLE = 32
_MIN_CROWD = 256


def minhash_candidates(
    sets: DataFrame,
    threshold: float,
    hashes_per_band: int = 4,
    miss_rate: float = 0.005,
) -> DataFrame:
    """Return distinct `(src, dst)` pairs that collide in at least one band and may be similar.

    The number of bands is chosen so that a pair exactly at `threshold` is missed with probability
    `miss_rate`; more similar pairs are missed less often. The hash functions are fixed, so the
    output is deterministic.
    """
    if not 0 < threshold < 1:
        raise ValueError("the threshold must be above 0 and below 1")
    num_bands = math.ceil(
        math.log(miss_rate) / math.log1p(-(threshold**hashes_per_band))
    )

    sorted_sets_df = materialize(
        sort_elements_by_frequency(sets, materialize(count_element_frequencies(sets)))
    )
    sample_df = sorted_sets_df.filter(pmod(xxhash64("id"), _SETS_PER_SAMPLE) == 0)
    bucket_counts_df = (
        _assign_lsh_buckets(sample_df, num_bands, hashes_per_band)
        .groupBy("bucket")
        .count()
    )
    hot_buckets_df = materialize(
        bucket_counts_df.filter(col("count") * _SETS_PER_SAMPLE >= _MIN_CROWD)
    )
    buckets_df = materialize(
        _split(
            _assign_lsh_buckets(sorted_sets_df, num_bands, hashes_per_band),
            hot_buckets_df,
            threshold,
        )
    )

    def build_join_side(df: DataFrame, side: str) -> DataFrame:
        return df.drop("as_smaller").toDF(
            "bucket", side, f"{side}_size", f"{side}_bits"
        )

    return (
        tiled_join(
            build_join_side(buckets_df.filter("as_smaller"), "src"),
            build_join_side(buckets_df, "dst"),
            "bucket",
        )
        .filter("src_size < dst_size OR (src_size = dst_size AND src < dst)")
        .filter(_passes_bitmap_filter(threshold))
        .selectExpr("least(src, dst) AS src", "greatest(src, dst) AS dst")
        .distinct()
    )


def _assign_lsh_buckets(
    sorted_sets_df: DataFrame, num_bands: int, hashes_per_band: int
) -> DataFrame:
    """Return one row per set and band, with its LSH `bucket` and XOR element bitmap (`bits`)."""

    def toggle_bit(bitmap: Column, element_hash: Column) -> Column:
        position = pmod(element_hash, 64).cast("int")
        return bitmap.bitwiseXOR(
            call_function("shiftleft", lit(1).cast("bigint"), position)
        )

    def compute_minhash(seed: int) -> Column:
        return array_min(transform("hashed", lambda h: xxhash64(h, "band", lit(seed))))

    return (
        sorted_sets_df.repartition(
            get_shuffle_partitions(sorted_sets_df.sparkSession), "id"
        )
        .withColumn("hashed", transform("ordered", lambda element: xxhash64(element)))
        .withColumn("bits", aggregate("hashed", lit(0).cast("bigint"), toggle_bit))
        .withColumn("band", explode(sequence(lit(1), lit(num_bands))))
        .withColumn(
            "bucket",
            evaluate_once(xxhash64(*map(compute_minhash, range(hashes_per_band)))),
        )
        .drop("hashed", "band")
    )


def _split(buckets_df: DataFrame, crowded: DataFrame, threshold: float) -> DataFrame:
    """Split the hot buckets in `crowded`, assigning each set one sub-bucket per prefix element.

    The prefix is one element longer than the number a similar set can be missing, so two similar
    sets always share a prefix element. A shorter prefix suffices against a set of equal or greater
    size; `as_smaller` flags the buckets needed for that case.
    """
    size = col("size")
    prefix_position = col("skipped")
    prefix = F.slice("ordered", 1, (size - floor(size * float(threshold))).cast("int"))
    sub_buckets = transform(prefix, lambda element: xxhash64("bucket", element))
    assigned_buckets = when(col("count").isNull(), array("bucket")).otherwise(
        sub_buckets
    )
    as_smaller = is_similar(
        size - prefix_position, size + prefix_position, threshold
    ).alias("as_smaller")
    return (
        lookup_join(buckets_df, crowded, "bucket", "left")
        .select(
            posexplode(assigned_buckets).alias("skipped", "bucket"),
            "id",
            "size",
            "bits",
        )
        .select("bucket", "id", "size", "bits", as_smaller)
    )


def _passes_bitmap_filter(threshold: float) -> Column:
    """Check if a pair can be similar, given that each differing bit implies an unshared element."""
    total_size = col("src_size") + col("dst_size")
    hamming_distance = bit_count(col("src_bits").bitwiseXOR(col("dst_bits")))
    max_overlap = least(
        "src_size", "dst_size", shiftright(total_size - hamming_distance, 1)
    )
    return is_similar(max_overlap, total_size - max_overlap, threshold)
