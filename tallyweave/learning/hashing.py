"""Feature hashing for term frequency vectors, avoiding a size-limited vocabulary that drops terms."""

from __future__ import annotations

from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame
from pyspark.sql.functions import approx_count_distinct, explode

_MIN_HASH_BUCKETS = 2**12


def build_term_hasher(
    df: DataFrame,
    input_col: str,
    output_col: str,
    buckets_per_term: int,
    max_slots: int,
) -> HashingTF:
    """Build a `HashingTF` from `input_col` to `output_col`, sized to the distinct terms in `df`.

    Every term maps to a hash bucket. The bucket count is capped at `max_slots`, beyond which
    collisions become more frequent.
    """
    num_terms = (
        df.select(explode(input_col)).agg(approx_count_distinct("col")).first()[0]
    )
    num_buckets = max(
        _MIN_HASH_BUCKETS, 2 ** (buckets_per_term * num_terms).bit_length()
    )
    return HashingTF(
        numFeatures=min(num_buckets, max_slots),
        inputCol=input_col,
        outputCol=output_col,
    )
