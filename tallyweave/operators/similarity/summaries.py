"""Neighbors, clusters and link counts of a similarity graph, without expanding duplicate sets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    min_by,
    struct,
    when,
)

from tallyweave.operators.graph.components import connected_components
from tallyweave.operators.ranking import Ordering, top_k_per_group
from tallyweave.operators.running import compute_running_totals
from tallyweave.operators.similarity.copies import expand_links
from tallyweave.operators.similarity.set_graph import SimilarityGraph
from tallyweave.operators.skew import HotKeys, lookup_join_endpoints, lookup_join
from tallyweave.scratch import materialize, materialize_if_expensive


def find_nearest_neighbors(graph: SimilarityGraph, k: int) -> DataFrame:
    """Return the top `k` linked items by `weight` for each `id`, breaking ties by lowest id.

    Items with identical sets share one candidate list. Each item excludes only its own identity,
    so the top `2 * k` candidates, capped at `k` per identity, always contain its exact top `k`.
    """

    def select_candidates(
        df: DataFrame, group_col: str, ordering: Ordering
    ) -> DataFrame:
        capped = top_k_per_group(
            df, [group_col, "neighbor_identity"], ordering, k
        ).drop("rank")
        return top_k_per_group(capped, [group_col], ordering, 2 * k).drop("rank")

    rank_order = [desc("weight"), "neighbor_id"]
    members = graph.identified(graph.members)
    neighbors = members.toDF("dst", "neighbor_id", "neighbor_identity")
    dst_candidates = select_candidates(neighbors, "dst", ["neighbor_id"])
    link_candidates = lookup_join(graph.directed_links(), dst_candidates, "dst")
    per_set = select_candidates(
        link_candidates.withColumnRenamed("src", "set_id"), "set_id", rank_order
    )
    candidates = lookup_join(members, per_set, "set_id").filter(
        "identity != neighbor_identity"
    )
    ranked = top_k_per_group(candidates, ["id"], rank_order, k)
    return ranked.select("id", "rank", "neighbor_id", "weight")


def find_clusters(graph: SimilarityGraph) -> DataFrame:
    """Label each `id` with the lowest id in its connected component and the component's size.

    A link between sets connects all their items, unless they all share one identity, in which
    case it connects none. Components can therefore be computed at the set level.
    """
    sole_identity = when(F.min("identity") == F.max("identity"), F.min("identity"))
    sets = materialize(
        graph.identified(graph.members)
        .groupBy(col("set_id").alias("id"))
        .agg(sole_identity.alias("sole"), count("*").alias("size"))
    )
    connects_items = coalesce(col("src_sole") != col("dst_sole"), lit(True))
    edges = materialize(
        lookup_join_endpoints(graph.links, sets)
        .filter(connects_items)
        .select("src", "dst")
    )
    endpoints = edges.select(explode(array("src", "dst")).alias("id")).distinct()
    components = connected_components(
        sets.join(endpoints, "id"), edges, size=col("size")
    )
    per_set = components.withColumnRenamed("id", "set_id")
    return lookup_join(graph.members, per_set, "set_id", "left").select(
        "id",
        coalesce("component", "id").alias("cluster_id"),
        coalesce("component_size", lit(1)).alias("cluster_size"),
    )


def aggregate_links_by_attribute(graph: SimilarityGraph, attribute: str) -> DataFrame:
    """Aggregate links per pair of identity attribute values, without enumerating item pairs.

    The result has the `low` and `high` values, `link_count`, `mean_weight` and `max_weight`.
    """
    if attribute not in graph.identity:
        raise ValueError(f"{attribute} is not one of the identity attributes")
    value_counts = materialize(
        graph.members.groupBy("set_id", col(attribute).alias("value")).count()
    )
    pair_count = col("src_count") * col("dst_count")
    value_cols = ("src_value", "dst_value")
    return (
        expand_links(graph.links, value_counts)
        .filter("src_value < dst_value OR (src_value > dst_value AND src != dst)")
        .groupBy(least(*value_cols).alias("low"), greatest(*value_cols).alias("high"))
        .agg(
            F.sum(pair_count).alias("link_count"),
            (F.sum(pair_count * col("weight")) / F.sum(pair_count)).alias(
                "mean_weight"
            ),
            F.max("weight").alias("max_weight"),
        )
    )


def find_earlier_matches(graph: SimilarityGraph, new_members: DataFrame) -> DataFrame:
    """Count the linked items with a lower id for each member in `new_members`.

    The result has `match_count`, and `best_match_id` with its `weight`. New members with no such
    link are omitted. `graph` only needs to contain the links of the new members' sets.
    """
    links = graph.directed_links().selectExpr("src AS set_id", "dst", "weight")
    members = materialize_if_expensive(graph.identified(graph.members))
    # New members are a subset of all members, so both joins can reuse the same hot keys.
    hot_keys = HotKeys.find(members, ["set_id"])
    new_links = lookup_join(
        graph.identified(new_members), links, "set_id", keys_like=hot_keys
    )
    probes = new_links.selectExpr(
        "dst AS set_id", "id", "identity", "weight", "0 AS members"
    )
    if new_members is not graph.members:
        linked_sets = links.select("set_id").distinct()
        members = lookup_join(
            members, linked_sets, "set_id", "left_semi", keys_like=hot_keys
        )
    # One row per set and item, where the item is in the set, is new and linked to it, or both.
    set_items = materialize(
        probes.unionByName(
            members.withColumn("members", lit(1)), allowMissingColumns=True
        )
        .groupBy("set_id", "id", "identity")
        .agg(F.max("members").alias("members"), F.max("weight").alias("weight"))
    )
    return _count_matches(set_items).join(_find_best_matches(set_items), "id")


def _count_matches(set_items: DataFrame) -> DataFrame:
    """Count matches as each set's running member count minus that of the item's own identity."""
    scoped = set_items.withColumn("scope", explode(array(lit(None), "identity")))
    signed_count = when(col("scope").isNull(), col("members")).otherwise(
        -col("members")
    )
    return (
        compute_running_totals(
            scoped.drop("identity"), ["set_id", "scope"], "id", {"members": F.sum}
        )
        .filter(col("weight").isNotNull())
        .groupBy("id")
        .agg(F.sum(signed_count).alias("match_count"))
    )


def _find_best_matches(set_items: DataFrame) -> DataFrame:
    """Find each item's best match; within a set, that is the lowest id with another identity."""
    first_per_identity = (
        set_items.filter(col("members") == 1)
        .groupBy("set_id", col("identity").alias("match_identity"))
        .agg(F.min("id").alias("match_id"))
    )
    candidates = top_k_per_group(first_per_identity, ["set_id"], ["match_id"], 2)
    best_id = min_by("match_id", struct(-col("weight"), "match_id"))
    return (
        lookup_join(set_items.filter(col("weight").isNotNull()), candidates, "set_id")
        .filter("match_id < id AND match_identity != identity")
        .groupBy("id")
        .agg(best_id.alias("best_match_id"), F.max("weight").alias("weight"))
    )
