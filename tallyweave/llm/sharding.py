"""Partition ordered rows into a fixed number of shards, minimizing the size of the largest.

Rows are sorted, and shards may be split only at group boundaries. The minimum feasible capacity is
found by binary search, and each candidate capacity is checked by filling the shards greedily.

The full set of group boundaries stays in Spark. The driver searches a histogram with a fixed number
of buckets, and refines only the buckets that can affect the result.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Sequence
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, get, greatest, lit, struct, when

from tallyweave.llm.columns import unused_column_name
from tallyweave.operators.ranking import rank_all
from tallyweave.operators.running import compute_running_totals
from tallyweave.scratch import materialize, stage

_BUCKETS_PER_PASS = 8_192
_MIN_SPLITS_PER_BUCKET = 8


def assign_shards(
    rows: DataFrame,
    num_shards: int,
    size_col: str,
    group_cols: Sequence[str],
    order_cols: Sequence[str] = (),
    cells_per_look: int = _BUCKETS_PER_PASS,
) -> DataFrame:
    """Add each row's zero-based `shard` and `slot`, its consecutive index from 0 in that shard.

    Shards are contiguous ranges of the rows sorted by `group_cols` and then `order_cols`, and rows
    with equal `group_cols` share a shard. The size of the largest shard is minimal under these
    constraints. Spare capacity is used to balance the other shards; a shard is empty only if too
    few groups have a positive size.

    Null is a regular group value and sorts first. A null or negative size counts as 0. Duplicate
    rows each get a slot, and ties in the sort order get adjacent slots. Empty input gives empty
    output. Existing `shard` and `slot` columns are overwritten.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    keyed_df = rows.select(
        struct(*group_cols).alias("group"),
        struct(*order_cols, lit(0)).alias("order"),
        greatest(col(size_col).cast("bigint"), lit(0)).alias("size"),
        struct("*").alias("row"),
    )
    ranked_df = rank_all(materialize(keyed_df), ["group", "order"])
    groups_df = ranked_df.groupBy("group").agg(
        F.sum("size").alias("end"), F.max("rank").alias("rows")
    )
    boundaries = stage(
        compute_running_totals(
            materialize(groups_df.drop("group")), [], "rows", {"end": F.sum}
        ),
        total=F.max("end"),
    )

    histogram = _BoundaryHistogram(
        boundaries.rows, boundaries.metrics["total"] or 0, num_shards, cells_per_look
    )
    shard_offsets = histogram.even_cuts(histogram.smallest_capacity())
    temp_col = unused_column_name(rows)
    return (
        _with_shard(ranked_df, shard_offsets)
        .select("row.*", struct("shard", "slot").alias(temp_col))
        .withColumns({name: col(temp_col)[name] for name in ("shard", "slot")})
        .drop(temp_col)
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write one Parquet partition `shard=N` per shard, with its rows sorted by slot."""
    sharded_df.orderBy("shard", "slot").write.partitionBy("shard").parquet(path)


def _with_shard(ranked_df: DataFrame, shard_offsets: Sequence[int]) -> DataFrame:
    """Map `rank` to `shard` and `slot` by binary search of the offsets, one step per projection."""
    starts = expr(f"array({', '.join(f'{offset}L' for offset in shard_offsets)})")
    shard = col("shard")
    position = col("rank") - 1
    sharded_df = ranked_df.withColumn("shard", lit(0))
    for bit in reversed(range((len(shard_offsets) - 1).bit_length())):
        candidate = shard + 2**bit
        sharded_df = sharded_df.withColumn(
            "shard",
            when(get(starts, candidate) <= position, candidate).otherwise(shard),
        )
    return sharded_df.withColumn("slot", position - starts[shard])


class _BoundaryBucket(NamedTuple):
    """A bucket of `count` boundaries from `first` to `last`, differing only in their low `bits`."""

    first: int
    last: int
    count: int
    bits: int


class _BoundaryHistogram:
    """The group boundaries collected so far, and the unresolved buckets that contain the rest."""

    def __init__(
        self, ends: DataFrame, total: int, num_shards: int, cells_per_look: int
    ) -> None:
        self._ends = ends
        self._total = total
        self._shards = num_shards
        self._cells_per_look = max(cells_per_look, _MIN_SPLITS_PER_BUCKET * num_shards)
        self._rows_before = {0: 0}
        self._known = [0]
        self._hiding: dict[int, _BoundaryBucket] = {}
        self._look_into([_BoundaryBucket(0, total, total + 1, total.bit_length())])

    def smallest_capacity(self) -> int:
        infeasible = -(-self._total // self._shards) - 1
        feasible = self._total
        while feasible - infeasible > 1:
            mid = (infeasible + feasible) // 2
            if self._fits(mid):
                feasible = mid
            else:
                infeasible = mid
        return feasible

    def even_cuts(self, capacity: int) -> list[int]:
        """Return each shard's starting row offset, balancing shards as far as `capacity` allows."""
        while (
            self._hiding and len(self._known) <= _MIN_SPLITS_PER_BUCKET * self._shards
        ):
            self._look_into(sorted(self._hiding.values()))
        boundaries = self._known
        # Filling shards backwards from the end gives a lower bound for each split point.
        min_splits = [len(boundaries) - 1]
        for _ in range(self._shards - 1):
            min_splits.append(
                bisect_left(boundaries, boundaries[min_splits[-1]] - capacity)
            )

        splits = [0]
        for remaining_shards in range(self._shards - 1, 0, -1):
            start = boundaries[splits[-1]]
            target = start + (self._total - start) // (remaining_shards + 1)
            split = bisect_left(boundaries, target)
            if split and target - boundaries[split - 1] < boundaries[split] - target:
                split -= 1
            split = max(
                min(split, len(boundaries) - 1 - remaining_shards),
                splits[-1] + 1,
                min_splits[remaining_shards],
            )
            splits.append(min(split, bisect_right(boundaries, start + capacity) - 1))
        return [0, *(self._rows_before[boundaries[split]] for split in splits[1:])]

    def _fits(self, capacity: int) -> bool:
        """Return whether greedy filling fits all rows into shards of the given capacity.

        The exact fill has a lower bound, which splits only at known boundaries, and an upper bound,
        which may split anywhere inside a bucket. If they disagree, the buckets between them are
        refined and the check is repeated.
        """
        while True:
            lower_bound, upper_bound, to_refine = 0, 0, {}
            for _ in range(self._shards):
                low = bisect_right(self._known, lower_bound + capacity) - 1
                high = bisect_right(self._known, upper_bound + capacity) - 1
                if len(to_refine) < self._cells_per_look:
                    candidates = self._known[low : high + 1]
                    to_refine |= {
                        end: self._hiding[end]
                        for end in candidates
                        if end in self._hiding
                    }
                lower_bound = self._known[low]
                boundary = self._known[high]
                upper_bound = (
                    upper_bound + capacity if boundary in self._hiding else boundary
                )
            if lower_bound == self._total or upper_bound < self._total:
                return lower_bound == self._total
            self._look_into(list(to_refine.values()))

    def _look_into(self, buckets: Sequence[_BoundaryBucket]) -> None:
        """Refine a prefix of `buckets`, collecting at most `cells_per_look` sub-buckets in all."""
        buckets = buckets[: self._cells_per_look // _MIN_SPLITS_PER_BUCKET]
        split_bits = (self._cells_per_look // len(buckets)).bit_length() - 1

        def get_bit_widths(bucket: _BoundaryBucket) -> tuple[int, int]:
            return bucket.bits, (
                0
                if bucket.count <= 2**split_bits
                else max(0, bucket.bits - split_bits)
            )

        cases = []
        for (bits, refined_bits), group in groupby(
            sorted(buckets, key=get_bit_widths), get_bit_widths
        ):
            bucket_ids = ", ".join(str(bucket.first >> bits) for bucket in group)
            cases.append(
                f"WHEN shiftright(`end`, {bits}) IN ({bucket_ids}) THEN {refined_bits}"
            )
        sub_buckets_df = (
            self._ends.withColumn("bits", expr(f"CASE {' '.join(cases)} END"))
            .filter(col("bits").isNotNull())
            .groupBy("bits", expr("shiftright(`end`, bits)"))
            .agg(F.min("end"), F.min("rows"), F.max("end"), F.max("rows"), F.count("*"))
        )
        for bucket in buckets:
            self._hiding.pop(bucket.first, None)
        for (
            bits,
            _,
            first,
            first_offset,
            last,
            last_offset,
            count,
        ) in sub_buckets_df.collect():
            self._rows_before |= {first: first_offset, last: last_offset}
            if count > 2 and last - first > 1:
                self._hiding[first] = _BoundaryBucket(first, last, count, bits)
        self._known = sorted(self._rows_before)
