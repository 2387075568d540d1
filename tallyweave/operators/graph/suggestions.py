"""Exact friend-of-a-friend suggestions that avoid a cross join of each hub's neighbors.

A vertex with `i` incoming and `o` outgoing edges lies on `i * o` two-hop paths. These paths are
enumerated for ordinary vertices but not for hubs. All members who point at the same hubs get the
same counts through them, so those counts are computed once per hub set. A member then needs only
the hub counts of its existing candidates and the top of the hub ranking, because lower-ranked
candidates cannot reach its top `k` on hub paths alone.

Paths are shuffled by member as adjacency lists and exploded only afterwards, so they can be
counted and ranked without another shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    sort_array,
    xxhash64,
)

from tallyweave.operators.graph.edges import degrees, simplify_edges
from tallyweave.operators.ranking import Ordering, rank_all, top_k_per_group
from tallyweave.operators.skew import lookup_join_endpoints, lookup_join, tiled_join
from tallyweave.scratch import materialize, stage
from tallyweave.sizing import get_shuffle_partitions

_MIN_HUB_PATHS = 1_000_000
# Sentinel path count that marks the targets a member already points at.
_KNOWN = -1
# If no vertex has more targets than this, its square bounds the number of paths per member.
_TARGETS_PER_LIST = 1_000
# Partial and final aggregation run in one task and need two hash tables, so use smaller tasks.
_COUNTING_TASKS_PER_PARTITION = 3


def suggest_two_hop_neighbors(
    edges: DataFrame, k: int = 10, min_hub_paths: int = _MIN_HUB_PATHS
) -> DataFrame:
    """Return the top `k` two-hop neighbors of each `id` by path count, excluding direct targets.

    The result has `rank`, `suggested_id` and `via_count`, with ties broken by lowest id. Duplicate
    edges count once and self-loops are ignored.
    """
    edges = materialize(simplify_edges(edges))
    first_steps = edges.selectExpr("src AS id", "dst AS via")
    second_steps = edges.selectExpr("src AS via", "dst AS suggested_id")

    metrics = {"hubs": count_if("is_hub"), "cut": count_if(col("lists") > 1)}
    high_degree_vertices = stage(_find_hubs(edges, k, min_hub_paths), **metrics)
    lists = materialize(_build_adjacency_lists(second_steps, high_degree_vertices.rows))
    hot = (
        _find_skewed_ids(first_steps, lists, high_degree_vertices.rows)
        if high_degree_vertices.metrics["cut"]
        else []
    )
    if high_degree_vertices.metrics["hubs"]:
        hubs = high_degree_vertices.rows.filter("is_hub").select("via")
        count_dfs = [_counts_with_hubs(first_steps, second_steps, lists, hubs, hot, k)]
    else:
        count_dfs = _count_new(_paths(first_steps, lists), lists, hot)
    top_k_dfs = (
        top_k_per_group(df, ["id"], _suggestion_ordering(), k) for df in count_dfs
    )
    return reduce(DataFrame.union, top_k_dfs).select(
        "id", "rank", "suggested_id", "via_count"
    )


def _suggestion_ordering() -> Ordering:
    return [desc("via_count"), "suggested_id"]


def _find_hubs(edges: DataFrame, k: int, min_paths: int) -> DataFrame:
    """Return each `via` that is a hub (`is_hub`) or needs several adjacency `lists`.

    A hub lies on at least `min_paths` paths, and its in- and out-degree both exceed `k`.
    """
    num_paths = col("in_deg").cast("double") * col("out_deg")
    is_hub = (num_paths >= min_paths) & (least("in_deg", "out_deg") > k)
    num_lists = ceil(col("out_deg") / _TARGETS_PER_LIST)
    return (
        degrees(edges)
        .select(
            col("id").alias("via"), is_hub.alias("is_hub"), num_lists.alias("lists")
        )
        .filter("is_hub OR lists > 1")
    )


def _build_adjacency_lists(
    second_steps: DataFrame, high_degree_vertices: DataFrame
) -> DataFrame:
    """Collect the `targets` of each `via`, hashed into `lists` rows for high-degree vertices."""
    bucket = pmod(xxhash64("suggested_id"), coalesce("lists", lit(1)))
    return (
        lookup_join(
            second_steps, high_degree_vertices.select("via", "lists"), "via", "left"
        )
        .groupBy("via", bucket)
        .agg(collect_list("suggested_id").alias("targets"))
        .select("via", "targets")
    )


def _find_skewed_ids(
    first_steps: DataFrame, lists: DataFrame, high_degree_vertices: DataFrame
) -> list:
    """Return the ids with too many paths for a single task, at most two per counting task.

    Only a member that needs several lists, or points at a vertex that does, can have that many.
    """
    high_degree_by_id = high_degree_vertices.withColumnRenamed("via", "id")
    steps = lookup_join_endpoints(
        first_steps, high_degree_by_id, "left", ends=("id", "via")
    )
    skew_candidates = steps.filter(
        "(id_lists > 1 OR via_lists > 1) AND via_is_hub IS NOT TRUE"
    )
    list_lengths = lists.select("via", size("targets").alias("length"))
    loads = stage(
        lookup_join(skew_candidates.select("id", "via"), list_lengths, "via", "left")
        .groupBy("id")
        .agg(F.sum(coalesce("length", lit(0)) + 1).alias("load")),
        total=coalesce(F.sum("load"), lit(0)),
    )
    skew_threshold = loads.metrics["total"] / (2 * _num_counting_tasks(lists))
    return [
        row.id for row in loads.rows.filter(col("load") >= skew_threshold).collect()
    ]


def _num_counting_tasks(rows: DataFrame) -> int:
    return _COUNTING_TASKS_PER_PARTITION * get_shuffle_partitions(rows.sparkSession)


def _paths(first_steps: DataFrame, lists: DataFrame) -> DataFrame:
    return tiled_join(first_steps, lists, "via").drop("via").withColumn("paths", lit(1))


def _count_new(paths: DataFrame, lists: DataFrame, hot: list) -> list[DataFrame]:
    """Sum the paths per candidate, excluding the member itself and its existing targets.

    The first DataFrame is partitioned by member. Any `hot` members are returned in a second one,
    partitioned by member and candidate to avoid skew. Extra member-level columns are preserved.
    """
    existing_targets = lists.select(
        col("via").alias("id"), "targets", lit(_KNOWN).alias("paths")
    )
    extra_cols = paths.drop(*existing_targets.columns).columns
    combined = paths.unionByName(existing_targets, allowMissingColumns=True)
    is_hot = col("id").isin(hot)
    num_tasks = _num_counting_tasks(paths)
    exploded_cols = [
        "id",
        explode("targets").alias("suggested_id"),
        "paths",
        *extra_cols,
    ]
    extra_aggs = [F.max(name).alias(name) for name in extra_cols]
    path_dfs = [
        combined.filter(~is_hot).repartition(num_tasks, "id").select(*exploded_cols)
    ]
    if hot:
        path_dfs.append(
            combined.filter(is_hot)
            .select(*exploded_cols)
            .repartition(num_tasks, "id", "suggested_id")
        )
    return [
        df.filter(col("id") != col("suggested_id"))
        .groupBy("id", "suggested_id")
        .agg(
            F.sum("paths").alias("via_count"),
            F.min("paths").alias("least"),
            *extra_aggs,
        )
        .filter(col("least") != _KNOWN)
        .drop("least")
        for df in path_dfs
    ]


def _counts_with_hubs(
    first_steps: DataFrame,
    second_steps: DataFrame,
    lists: DataFrame,
    hubs: DataFrame,
    hot: list,
    k: int,
) -> DataFrame:
    edges_to_hubs = lookup_join(first_steps, hubs, "via", "left_semi")
    hubs_per_member = materialize(
        edges_to_hubs.groupBy("id").agg(sort_array(collect_list("via")).alias("hubs"))
    )
    # Identify each hub set by its lowest member id.
    hub_sets = materialize(
        hubs_per_member.groupBy("hubs").agg(F.min("id").alias("hub_set"))
    )
    # Take enough ranked candidates that `k` remain after excluding the member and its targets.
    candidate_limits = first_steps.groupBy("id").agg((count("*") + 1 + k).alias("head"))
    hub_set_members = materialize(
        lookup_join(hubs_per_member, hub_sets, "hubs")
        .drop("hubs")
        .join(candidate_limits, "id")
    )

    exploded_hub_sets = hub_sets.select("hub_set", explode("hubs").alias("via"))
    grouped_hub_paths = tiled_join(exploded_hub_sets, second_steps, "via").groupBy(
        "hub_set", "suggested_id"
    )
    hub_counts = materialize(grouped_hub_paths.agg(count("*").alias("hub_paths")))

    non_hub_steps = lookup_join(first_steps, hubs, "via", "left_anti")
    non_hub_steps = lookup_join(
        non_hub_steps, hub_set_members.drop("head"), "id", "left", keys_like=first_steps
    )
    paths = _paths(non_hub_steps, lists).unionByName(
        _get_top_hub_candidates(hub_set_members, hub_counts)
    )
    regular_counts, *skewed_counts = _count_new(paths, lists, hot)
    candidates = materialize(
        reduce(DataFrame.union, skewed_counts, _prune_candidates(regular_counts, k))
    )
    # A member without hubs uses its own id as the join key, which matches no hub set and avoids skew.
    keyed_candidates = candidates.withColumn("hub_set", coalesce("hub_set", "id"))
    total_paths = col("via_count") + coalesce("hub_paths", lit(0))
    return lookup_join(
        keyed_candidates, hub_counts, ["hub_set", "suggested_id"], "left"
    ).select("id", "suggested_id", total_paths.alias("via_count"))


def _prune_candidates(counts: DataFrame, k: int) -> DataFrame:
    """Keep only the top `k` candidates of members without hubs, whose counts are already final."""
    rank = row_number().over(Window.partitionBy("id").orderBy(*_suggestion_ordering()))
    should_keep = col("hub_set").isNotNull() | (col("place") <= k)
    return counts.withColumn("place", rank).filter(should_keep).drop("place")


def _get_top_hub_candidates(
    hub_set_members: DataFrame, hub_counts: DataFrame
) -> DataFrame:
    """Return the top-ranked candidates from each member's hub set, with a path count of zero."""
    ranking = rank_all(hub_counts, ["hub_set", desc("hub_paths"), "suggested_id"])
    rank_bounds = ranking.groupBy("hub_set").agg(
        F.min("rank").alias("top"), F.max("rank").alias("bottom")
    )
    ranks = sequence("top", least(col("top") + col("head") - 1, "bottom"))
    member_ranks = lookup_join(
        hub_set_members, materialize(rank_bounds), "hub_set"
    ).select("id", explode(ranks).alias("rank"))
    top_candidates = lookup_join(member_ranks, ranking, "rank")
    return top_candidates.selectExpr(
        "id", "hub_set", "array(suggested_id) AS targets", "0 AS paths"
    )
