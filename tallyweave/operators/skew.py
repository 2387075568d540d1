"""Skew-resistant joins for data where a single key holds a large share of the rows.

Adaptive query execution splits a skewed partition only when both join inputs come directly from
a shuffle, and it measures input bytes rather than output rows per key. These joins detect hot
keys up front and salt only those. Sampling determines which keys are treated as hot but never
affects the join result. Sampling also executes the full upstream plan, so an expensive input is
materialized first and then read twice.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    broadcast,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from tallyweave.scratch import materialize_if_expensive
from tallyweave.sizing import fits_broadcast, get_shuffle_partitions

SALT = "_salt"

_ROWS_PER_SAMPLE = 100
_MIN_HOT_ROWS = 2_000
_MIN_TILE_ROWS = 200
# Salts and tiles are hash-partitioned, so load is balanced only if each task gets several.
_PIECES_PER_TASK = 8


def sample_for_skew(rows: DataFrame) -> DataFrame:
    """Return the sample of `rows` used to estimate the row counts of hot keys."""
    # PySpark ignores a keyword seed unless the fraction is also passed by keyword.
    return rows.sample(fraction=1 / _ROWS_PER_SAMPLE, seed=0)


def estimate_row_count(condition: Column) -> Column:
    """Estimate the total rows matching `condition`, as an aggregate over `sample_for_skew`."""
    return (count_if(condition) + 0.5) * _ROWS_PER_SAMPLE


def _sampled_hashes(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    return sample_for_skew(rows).select(xxhash64(*key).alias("_hash"))


def _explode_range(limit: Column) -> Column:
    return explode(sequence(lit(0), limit - 1))


@dataclass(frozen=True)
class HotKeys:
    """Keys that would each fill at least half a shuffle partition. Falsy if there are none.

    By definition, there are at most twice as many hot keys as partitions.
    """

    key: tuple[str, ...]
    hashes: tuple[int, ...]
    salts: int

    @classmethod
    def find(cls, rows: DataFrame, key: Sequence[str]) -> HotKeys:
        """Detect hot keys in one pass. Apply `materialize_if_expensive` to `rows` first."""
        num_partitions = get_shuffle_partitions(rows.sparkSession)
        num_salts = _PIECES_PER_TASK * num_partitions
        if fits_broadcast(rows):
            return cls(tuple(key), (), num_salts)
        # The first row of the rollup is the grand total across all keys.
        counts = (
            _sampled_hashes(rows, key)
            .rollup("_hash")
            .count()
            .filter(col("count") * _ROWS_PER_SAMPLE >= _MIN_HOT_ROWS)
            .orderBy(desc("count"), asc_nulls_first("_hash"))
            .take(2 * num_partitions + 1)
        )
        hashes = [
            key_hash
            for key_hash, n in counts[1:]
            if 2 * num_partitions * n >= counts[0][1]
        ]
        return cls(tuple(key), tuple(hashes), num_salts)

    @classmethod
    def among(
        cls, key_counts: DataFrame, key: Sequence[str], row_fraction: Column
    ) -> HotKeys:
        """Detect hot keys from a table with one row per key, given each key's `row_fraction`."""
        num_partitions = get_shuffle_partitions(key_counts.sparkSession)
        hash_rows = (
            key_counts.filter(2 * num_partitions * row_fraction >= 1)
            .select(xxhash64(*key))
            .collect()
        )
        return cls(
            tuple(key),
            tuple(row[0] for row in hash_rows),
            _PIECES_PER_TASK * num_partitions,
        )

    def __bool__(self) -> bool:
        return bool(self.hashes)

    def split(self, rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
        """Add a `SALT` column that distributes each hot key's rows across all partitions.

        The salt is derived from the row's input partition and its `by` columns. It does not
        depend on row order, so a retried task assigns the same salts as the failed attempt.
        """
        salt = pmod(
            spark_partition_id() + F.hash(*self.key, *by).cast("bigint"), self.salts
        )
        return rows.withColumn(
            SALT, when(self._is_hot(), salt).otherwise(0).cast("int")
        )

    def replicate(self, rows: DataFrame) -> DataFrame:
        """Add a `SALT` column, replicating each hot key's rows once per salt value."""
        return rows.withColumn(
            SALT, _explode_range(when(self._is_hot(), self.salts).otherwise(1))
        )

    def _is_hot(self) -> Column:
        return xxhash64(*self.key).isin(*self.hashes)


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: str | Sequence[str],
    how: str = "inner",
    keys_like: DataFrame | HotKeys | None = None,
) -> DataFrame:
    """Join `rows` to a lookup table with few rows per key, as an inner, left, semi or anti join.

    The lookup is broadcast if it is small enough; otherwise the hot keys of `rows` are salted. To
    avoid materializing an expensive `rows`, pass its hot keys, or a cheap DataFrame to detect them
    from, as `keys_like`.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a lookup cannot be joined with how={how!r}")
    key = _validate_join_key(rows, lookup, key)
    if fits_broadcast(lookup):
        return rows.join(broadcast(lookup), key, how)
    if keys_like is None:
        rows = keys_like = materialize_if_expensive(rows)
    hot_keys = (
        keys_like if isinstance(keys_like, HotKeys) else HotKeys.find(keys_like, key)
    )
    if not hot_keys:
        return rows.join(lookup, key, how)
    return (
        hot_keys.split(rows)
        .join(hot_keys.replicate(lookup), [*key, SALT], how)
        .drop(SALT)
    )


def lookup_join_endpoints(
    pairs: DataFrame,
    lookup: DataFrame,
    how: str = "inner",
    ends: Sequence[str] = ("src", "dst"),
) -> DataFrame:
    """Join each `ends` column to a lookup keyed by `id`, prefixing its columns, e.g. `src_name`."""
    if not fits_broadcast(lookup):
        pairs = materialize_if_expensive(pairs)
    joined = pairs
    for endpoint in ends:
        prefixed_cols = [
            endpoint if name == "id" else f"{endpoint}_{name}"
            for name in lookup.columns
        ]
        joined = lookup_join(
            joined, lookup.toDF(*prefixed_cols), endpoint, how, keys_like=pairs
        )
    return joined


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    key: str | Sequence[str],
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Inner join on keys that may have many rows on both sides.

    Each hot key's cross product is split into a grid of tiles distributed across tasks. Pass each
    key's estimated `left_rows` and `right_rows` as `sizes` to avoid a pass over both inputs.
    """
    key = _validate_join_key(left, right, key)
    left = materialize_if_expensive(left)
    right = materialize_if_expensive(right)
    grids = _grids(left, right, key, sizes)
    if grids is None:
        return left.join(right, key)

    tile_key = [*key, "_left_part", "_right_part"]

    def assign_tiles(rows: DataFrame, this_side: str, other_side: str) -> DataFrame:
        num_parts = {
            side: coalesce(f"_{side}_parts", lit(1)) for side in (this_side, other_side)
        }
        return (
            rows.join(broadcast(grids), xxhash64(*key) == col("_hash"), "left")
            .withColumn(
                f"_{this_side}_part",
                pmod(xxhash64(*rows.columns), num_parts[this_side]),
            )
            .withColumn(f"_{other_side}_part", _explode_range(num_parts[other_side]))
            .drop(*grids.columns)
            .repartition(get_shuffle_partitions(rows.sparkSession), *tile_key)
        )

    joined = assign_tiles(left, "left", "right").join(
        assign_tiles(right, "right", "left").hint("merge"), tile_key
    )
    return joined.drop("_left_part", "_right_part")


def _grids(
    left: DataFrame,
    right: DataFrame,
    key: Sequence[str],
    sizes: DataFrame | None = None,
) -> DataFrame | None:
    """Compute the number of splits per side for the hottest keys (up to two keys per partition).

    Tiles are roughly square, so the larger side of an unbalanced key is split but not replicated.
    """
    num_partitions = get_shuffle_partitions(left.sparkSession)
    if sizes is None:
        sizes = _estimate_key_counts(left, right, key)
    else:
        sizes = sizes.select(xxhash64(*key), "left_rows", "right_rows")
    hot_key_sizes = (
        sizes.filter(col("left_rows") + col("right_rows") >= _MIN_HOT_ROWS)
        .orderBy(desc(col("left_rows") * col("right_rows")))
        .take(2 * num_partitions)
    )
    if not hot_key_sizes:
        return None

    num_tiles = _PIECES_PER_TASK * num_partitions
    num_pairs = sum(
        left_rows * right_rows for _, left_rows, right_rows in hot_key_sizes
    )
    tile_rows = max(_MIN_TILE_ROWS, math.sqrt(num_pairs / num_tiles))
    hashes, *side_counts = zip(*hot_key_sizes)
    num_parts = [
        [min(num_tiles, math.ceil(n / tile_rows)) for n in counts]
        for counts in side_counts
    ]
    grids = pa.table(
        [hashes, *num_parts], names=["_hash", "_left_parts", "_right_parts"]
    )
    return left.sparkSession.createDataFrame(grids)


def _estimate_key_counts(
    left: DataFrame, right: DataFrame, key: Sequence[str]
) -> DataFrame:
    sampled = _sampled_hashes(left, key).withColumn("is_left", lit(True))
    sampled = sampled.union(
        _sampled_hashes(right, key).withColumn("is_left", lit(False))
    )
    return sampled.groupBy("_hash").agg(
        estimate_row_count(col("is_left")).alias("left_rows"),
        estimate_row_count(~col("is_left")).alias("right_rows"),
    )


def _validate_join_key(
    left: DataFrame, right: DataFrame, key: str | Sequence[str]
) -> list[str]:
    """Return the join key as a list. Types must match because hot keys are identified by hash."""
    key_cols = [key] if isinstance(key, str) else list(key)
    left_types = dict(left.dtypes)
    right_types = dict(right.dtypes)
    for name in key_cols:
        if left_types[name] != right_types[name]:
            raise TypeError(
                f"{name} is {left_types[name]} and {right_types[name]} in one join"
            )
    return key_cols
