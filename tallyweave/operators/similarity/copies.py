"""Deduplicate items with identical sets, and expand set-level links back to item level."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    inline,
    lit,
    pmod,
    sequence,
    struct,
)

from tallyweave.operators.skew import lookup_join_endpoints, lookup_join
from tallyweave.scratch import materialize
from tallyweave.sizing import get_shuffle_partitions

_ROWS_PER_SHARD = 250


def deduplicate_sets(items_df: DataFrame) -> DataFrame:
    """Return one row per distinct set, using its minimum item id as the `id`."""
    return items_df.groupBy("elements").agg(F.min("id").alias("id"))


def assign_set_ids(items_df: DataFrame, sets_df: DataFrame) -> DataFrame:
    """Replace each item's `elements` with the matching `set_id`."""
    return lookup_join(
        items_df, sets_df.withColumnRenamed("id", "set_id"), "elements"
    ).drop("elements")


def build_self_links(sets_df: DataFrame) -> DataFrame:
    """Return a self-link for each set, which connects the items that share that set."""
    size = F.size("elements")
    return sets_df.select(
        col("id").alias("src"),
        col("id").alias("dst"),
        size.alias("common"),
        size.alias("combined"),
        lit(1.0).alias("weight"),
    )


def expand_links(links_df: DataFrame, members_df: DataFrame) -> DataFrame:
    """Expand each link into the cross product of the members of its two sets.

    `members_df` must have distinct rows and a `set_id`; its other columns are output with `src_`
    and `dst_` prefixes. Each set's members are grouped into shards of bounded size, and each pair
    of shards (a tile) is a separate unit of work. This prevents straggler tasks for sets with many
    duplicates or many links, and defers exploding the cross product until after the last shuffle.
    """
    attributes = [name for name in members_df.columns if name != "set_id"]
    shard_count = ceil(count("*") / _ROWS_PER_SHARD).cast("int").alias("shards")
    large_sets_df = materialize(
        members_df.groupBy("set_id").agg(shard_count).filter(col("shards") > 1)
    )
    shard_id = pmod(F.hash(*attributes), coalesce("shards", lit(1))).alias("shard")
    shards_df = materialize(
        lookup_join(members_df, large_sets_df, "set_id", "left")
        .groupBy(struct("set_id", shard_id).alias("id"))
        .agg(collect_list(struct(*attributes)).alias("rows"))
    )

    tiles_df = lookup_join_endpoints(
        links_df, large_sets_df.withColumnRenamed("set_id", "id"), "left"
    )
    for side in ("src", "dst"):
        last_shard = coalesce(f"{side}_shards", lit(1)) - 1
        tiles_df = tiles_df.withColumn("shard", explode(sequence(lit(0), last_shard)))
        tiles_df = tiles_df.withColumn(
            f"{side}_shard", struct(col(side).alias("set_id"), "shard")
        )
    tile_cols = ("src_shard", "dst_shard")
    joined_df = lookup_join_endpoints(
        tiles_df.select(*links_df.columns, *tile_cols), shards_df, ends=tile_cols
    )
    expanded_df = joined_df.repartition(
        get_shuffle_partitions(links_df.sparkSession), *tile_cols
    ).drop(*tile_cols)

    for side in ("src", "dst"):
        member_cols = inline(f"{side}_shard_rows").alias(
            *(f"{side}_{name}" for name in attributes)
        )
        expanded_df = expanded_df.select("*", member_cols).drop(f"{side}_shard_rows")
    return expanded_df
