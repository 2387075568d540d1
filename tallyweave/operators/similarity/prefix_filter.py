"""Prefix filtering: candidate generation for an exact similarity join, with no false negatives.

When every set is sorted by ascending element frequency, two similar sets must have overlapping
prefixes (Bayardo, Ma and Srikant, WWW 2007). Requiring two or three shared prefix elements instead
of one (Wang, Li and Feng, SIGMOD 2012) keeps the join selective even when every individual element
is frequent. Each such combination of elements is a signature, which serves as the join key.
"""

from __future__ import annotations

import math
from itertools import groupby

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    explode,
    explode_outer,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tallyweave.functions.sets import is_similar
from tallyweave.operators.skew import lookup_join, tiled_join
from tallyweave.scratch import materialize

# Maximum signatures per set for each width, above which a narrower width is used.
_SIGNATURE_BUDGETS = {1: math.inf, 2: 500, 3: 40}
_MAX_SIGNATURE_WIDTH = max(_SIGNATURE_BUDGETS)
_MAX_BANDED_SET_SIZE = 1_024
_MAX_SET_SIZE = 2**31 - 1


def prefix_candidates(sets: DataFrame, threshold: float) -> DataFrame:
    """Return distinct `(src, dst)` candidates, including all with similarity above `threshold`."""
    signatures_df = materialize(
        signatures(sets, count_element_frequencies(sets), threshold)
    )
    return matching_signatures(signatures_df, signatures_df, threshold).distinct()


def count_element_frequencies(sets: DataFrame) -> DataFrame:
    """Count the sets that contain each `element`."""
    return sets.select(explode("elements").alias("element")).groupBy("element").count()


def compute_size_bands(threshold: float) -> list[tuple[int, int, int]]:
    """Return set size ranges as `(min size, max size, signature width)` tuples.

    Each size uses the widest signature that does not exceed its minimum required overlap and
    keeps the number of signatures per set within budget.
    """
    if not 0 <= threshold < 1:
        raise ValueError("the threshold must be at least 0 and below 1")

    def choose_width(size: int) -> int:
        min_overlap = math.floor(size * threshold) + 1
        return max(
            width
            for width, budget in _SIGNATURE_BUDGETS.items()
            if width <= min_overlap
            and math.comb(size - min_overlap + width, width) <= budget
        )

    width_by_size = {
        size: choose_width(size) for size in range(1, _MAX_BANDED_SET_SIZE + 1)
    }
    width_by_size[_MAX_BANDED_SET_SIZE + 1] = 1
    band_starts = [
        (next(sizes), width)
        for width, sizes in groupby(width_by_size, width_by_size.get)
    ]
    band_ends = [size - 1 for size, _ in band_starts[1:]] + [_MAX_SET_SIZE]
    return [
        (min_size, max_size, width)
        for (min_size, width), max_size in zip(band_starts, band_ends)
    ]


def signatures(
    sets: DataFrame, frequencies_df: DataFrame, threshold: float
) -> DataFrame:
    """Generate the signatures of each set, ordering its elements by `frequencies_df`.

    Any consistent order is correct, so the frequencies may be stale or incomplete. A pair uses the
    size band of its larger set; `as_larger` and `as_smaller` flag the role a signature is needed
    for. `most_common` is the upper bound on a pair's overlap if the signature holds its first
    shared elements.
    """
    bands = array(*(struct(*map(lit, band)) for band in compute_size_bands(threshold)))
    size, width = col("size"), col("width")
    min_larger_size = greatest(size, col("smallest"))
    min_overlap = (floor(min_larger_size * float(threshold)) + 1).cast("int")
    # Signature elements are selected right to left, so `position_0` is the index of the last one.
    max_overlap = size - col("position_0") - 1 + width
    positions_df = (
        sort_elements_by_frequency(sets, frequencies_df)
        .select("*", inline(bands).alias("smallest", "largest", "width"))
        .filter((size <= col("largest")) & (size >= min_overlap))
        .withColumn(
            "position_0", explode(sequence(width - 1, size - min_overlap + width - 1))
        )
        .withColumns(
            {
                "most_common": max_overlap,
                "as_larger": size >= col("smallest"),
                "as_smaller": is_similar(
                    max_overlap, size + min_larger_size - max_overlap, threshold
                ),
            }
        )
        .filter(col("as_larger") | col("as_smaller"))
    )
    for num_selected in range(1, _MAX_SIGNATURE_WIDTH):
        preceding_positions = sequence(
            width - num_selected - 1, col(f"position_{num_selected - 1}") - 1
        )
        position = explode_outer(when(width > num_selected, preceding_positions))
        positions_df = positions_df.withColumn(f"position_{num_selected}", position)
    signature_elements = [
        get("ordered", col(f"position_{n}")) for n in range(_MAX_SIGNATURE_WIDTH)
    ]
    signature = xxhash64("smallest", *signature_elements).alias("signature")
    return positions_df.select(
        signature, "id", "size", "most_common", "as_larger", "as_smaller"
    )


def sort_elements_by_frequency(sets: DataFrame, frequencies_df: DataFrame) -> DataFrame:
    """Return each set's `id`, `size` and elements sorted by ascending frequency (`ordered`)."""
    memberships_df = sets.select("id", explode("elements").alias("element"))
    sort_key = struct(coalesce("count", lit(0)).alias("count"), "element")
    return (
        lookup_join(memberships_df, frequencies_df, "element", "left")
        .groupBy("id")
        .agg(sort_array(collect_list(sort_key))["element"].alias("ordered"))
        .withColumn("size", F.size("ordered"))
    )


def matching_signatures(
    smaller: DataFrame,
    larger: DataFrame,
    threshold: float,
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Join on signature to pair sets in `smaller` with larger candidate sets in `larger`.

    The result may contain duplicate pairs. `sizes` is passed to `tiled_join`, with the smaller
    sets on the left side.
    """

    def build_join_side(
        signatures_df: DataFrame, role_col: str, side: str
    ) -> DataFrame:
        return signatures_df.filter(role_col).selectExpr(
            "signature",
            f"id AS {side}",
            f"size AS {side}_size",
            f"most_common AS {side}_most",
        )

    join_sides = build_join_side(smaller, "as_smaller", "src"), build_join_side(
        larger, "as_larger", "dst"
    )
    max_overlap = least("src_most", "dst_most")
    min_union_size = col("src_size") + col("dst_size") - max_overlap
    return (
        tiled_join(*join_sides, "signature", sizes)
        .filter("src_size < dst_size OR (src_size = dst_size AND src < dst)")
        .filter(is_similar(max_overlap, min_union_size, threshold))
        .select("src", "dst")
    )
