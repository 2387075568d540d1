"""Data skipping: read only the part of a large table that matches a small batch of keys.

Parquet stores min/max statistics for every file, row group and page. When a table is sorted by
key, a pushed-down filter on the batch's keys therefore skips nearly all of the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    array_max,
    array_min,
    col,
    explode,
    isnull,
    struct,
    xxhash64,
)

from tallyweave.scratch import materialize, stage
from tallyweave.sizing import fits_broadcast

_MAX_LISTED_KEYS = 1_000


def cluster_by_key(rows: DataFrame, key: Sequence[str], *sort_cols: str) -> DataFrame:
    """Range-partition and sort rows so that output files are sorted and never share a `key`."""
    return rows.repartitionByRange(*key).sortWithinPartitions(*key, *sort_cols)


def prune_by_keys(
    table_df: DataFrame, keys: DataFrame, key_stats: dict | None = None
) -> DataFrame:
    """Filter `table_df` to a superset of the rows matching `keys`, using pushdown predicates.

    Uses an IN list for a small key set and a min/max range for a large one. Matching is null-safe.
    A table small enough to broadcast is returned as is, since pruning would not justify scanning
    `keys`. If `key_stats` (see `_summary`) is provided, a large key set is not scanned at all.
    """
    if fits_broadcast(table_df):
        return table_df
    # Compute statistics first for a large key table; they often rule out an IN list.
    if key_stats is None and not fits_broadcast(keys):
        key_stats = _summary(keys)
    use_in_list = key_stats is None or key_stats["_may_be_few"]
    if use_in_list:
        distinct_keys = keys.distinct().take(_MAX_LISTED_KEYS + 1)
        use_in_list = len(distinct_keys) <= _MAX_LISTED_KEYS
    for name in keys.columns:
        column = col(name)
        if use_in_list:
            values = {row[name] for row in distinct_keys}
            predicate = column.isin(list(values - {None}))
            has_null = None in values
        else:
            key_stats = key_stats or _summary(keys)
            min_value, max_value, has_null = key_stats[name]
            predicate = column.between(min_value, max_value)
        table_df = table_df.filter(
            predicate | column.isNull() if has_null else predicate
        )
    return table_df


def materialize_and_prune(
    rows: DataFrame, foreign_key_cols: Sequence[str], table_df: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Return materialized `rows`, and `table_df` pruned to the `key` values they reference.

    Statistics on `foreign_key_cols` are collected during the write, which avoids a second pass.
    See `prune_by_keys` for how the table is pruned.
    """
    foreign_keys = array(*foreign_key_cols)
    staged = stage(
        rows,
        low=F.min(array_min(foreign_keys)),
        high=F.max(array_max(foreign_keys)),
        has_null=F.max(array_max(array(*map(isnull, foreign_key_cols)))),
        may_be_few=_may_be_few(foreign_key_cols[:1]),
    )
    key_range = [staged.metrics[name] for name in ("low", "high", "has_null")]
    key_stats = {key: key_range, "_may_be_few": staged.metrics["may_be_few"]}
    return staged.rows, prune_by_keys(
        table_df, staged.rows.select(explode(foreign_keys).alias(key)), key_stats
    )


def prune_by_hashes(table_df: DataFrame, hashes_df: DataFrame) -> DataFrame:
    """Apply `prune_by_keys` to hash keys, returning a result that is cheap to read repeatedly.

    A min/max range over many hashes skips no data, so it is not computed. Rows matching a small
    set of hashes are scattered across pages, so they are read once and materialized.
    """
    if (
        fits_broadcast(table_df)
        or len(set(hashes_df.take(4 * _MAX_LISTED_KEYS))) > _MAX_LISTED_KEYS
    ):
        return table_df
    return materialize(prune_by_keys(table_df, hashes_df))


def _summary(keys: DataFrame) -> dict:
    """Compute each column's min, max and null flag, plus a low-cardinality flag, in one pass."""
    column_stats = [
        struct(F.min(name), F.max(name), F.max(isnull(name))).alias(name)
        for name in keys.columns
    ]
    return (
        keys.agg(*column_stats, _may_be_few(keys.columns).alias("_may_be_few"))
        .first()
        .asDict()
    )


def _may_be_few(columns: Sequence[str]) -> Column:
    return approx_count_distinct(xxhash64(*columns)) <= 2 * _MAX_LISTED_KEYS
