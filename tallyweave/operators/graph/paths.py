"""Minimum-value propagation along directed edges, and shortest-path hop distances built on it."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tallyweave.operators.graph.edges import (
    degrees,
    to_undirected_edges,
    simplify_edges,
)
from tallyweave.operators.graph.fanout import PartitionedEdges
from tallyweave.operators.skew import lookup_join_endpoints, lookup_join
from tallyweave.scratch import StagedResult, materialize, stage
from tallyweave.sizing import fits_broadcast

_STEADY_ITERATIONS_BEFORE_SHORTCUTS = 6
_MAX_CHANGE_TABLES = 8


def propagate_minimum(edges: DataFrame, seeds: DataFrame, hop_cost: int) -> DataFrame:
    """Return the minimum of seed `value` plus `hop_cost` per edge for each reachable `id`.

    Each iteration writes only the vertices whose value decreased, and only this frontier sends
    messages in the next one. In a social graph the frontier grows and shrinks quickly. A steady
    size indicates long chains, so shortcuts of doubling length are added over the remaining ones.
    """
    frontier = stage(seeds.select("id", "value"))
    change_tables = [frontier]
    shortcut_tables = None
    shortcuts = None
    steady_iterations = 0
    with PartitionedEdges(edges) as partitioned_edges:
        while frontier.count:
            current_values = _union_tables(change_tables)
            if steady_iterations >= _STEADY_ITERATIONS_BEFORE_SHORTCUTS:
                if shortcut_tables is None:
                    relaxable_edges = _filter_relaxable_edges(
                        edges, current_values, frontier.rows, hop_cost
                    )
                    shortcut_tables = _chain_shortcuts(materialize(relaxable_edges))
                shortcuts = next(shortcut_tables, shortcuts)
            messages = partitioned_edges.send(frontier.rows).withColumn("hops", lit(1))
            if shortcuts is not None:
                shortcut_messages = shortcuts.join(
                    frontier.rows.withColumnRenamed("id", "src"), "src"
                )
                messages = messages.unionByName(shortcut_messages)
            if fits_broadcast(frontier.rows) and not fits_broadcast(current_values):
                # For a small frontier, a semi join is cheaper than shuffling all current values.
                messages = materialize(messages)
                current_values = current_values.join(
                    messages.selectExpr("dst AS id"), "id", "left_semi"
                )
            previous_frontier, frontier = frontier, stage(
                _find_improved_vertices(current_values, messages, hop_cost)
            )
            change_tables = [*_compact_small_tables(change_tables), frontier]
            steady_iterations += 0.5 < frontier.count / previous_frontier.count < 2
    return materialize(_min_value_per_id(_union_tables(change_tables)))


def _union_tables(tables: list[StagedResult]) -> DataFrame:
    return reduce(DataFrame.union, (table.rows for table in tables))


def _compact_small_tables(tables: list[StagedResult]) -> list[StagedResult]:
    """Merge the small tables once there are too many. The three largest are not rewritten."""
    if len(tables) < _MAX_CHANGE_TABLES:
        return tables
    largest, second, third, *small_tables = sorted(
        tables, key=lambda table: -table.count
    )
    merged = stage(_min_value_per_id(_union_tables(small_tables)))
    for table in small_tables:
        table.release()
    return [largest, second, third, merged]


def _min_value_per_id(values: DataFrame) -> DataFrame:
    return values.groupBy("id").agg(F.min("value").alias("value"))


def _find_improved_vertices(
    current_values: DataFrame, messages: DataFrame, hop_cost: int
) -> DataFrame:
    """Return the vertices that received a first or lower `value`, with the minimum received."""
    candidate_value = col("value") + col("hops") * hop_cost
    return (
        messages.select(col("dst").alias("id"), candidate_value.alias("value"))
        .unionByName(
            current_values.withColumnRenamed("value", "held"), allowMissingColumns=True
        )
        .groupBy("id")
        .agg(F.min("value").alias("value"), F.min("held").alias("held"))
        .filter("held IS NULL OR value < held")
        .drop("held")
    )


def _filter_relaxable_edges(
    edges: DataFrame, current_values: DataFrame, frontier: DataFrame, hop_cost: int
) -> DataFrame:
    """Return the edges into vertices whose value can still decrease. Few remain late in a search.

    All later messages originate from `frontier`, so its minimum plus `hop_cost` is a lower bound.
    """
    lower_bound = frontier.agg(F.min("value") + hop_cost).first()[0]
    finalized = current_values.filter(col("value") <= lower_bound).selectExpr(
        "id AS dst"
    )
    return lookup_join(edges, finalized, "dst", "left_anti").select("src", "dst")


def _chain_shortcuts(edges: DataFrame) -> Iterator[DataFrame]:
    """Yield cumulative tables of shortcuts over existing paths: 2 hops, then also 4, 8 and so on.

    Leaves are pruned first, since no path passes through one. Of the remaining vertices, only
    those with at most two neighbors are used, so each length adds at most two shortcuts per vertex.
    """
    degree = col("in_deg") + col("out_deg")
    undirected_edges = materialize(to_undirected_edges(edges))
    non_leaf_ids = materialize(
        degrees(undirected_edges).filter(degree > 1).select("id")
    )
    chain_vertices = degrees(
        lookup_join_endpoints(undirected_edges, non_leaf_ids, "left_semi")
    ).filter(degree <= 2)
    paths = stage(
        lookup_join_endpoints(
            edges, materialize(chain_vertices.select("id")), "left_semi"
        )
    )
    shortcuts, hops = None, 1
    # A chain long enough for a path of `2 * hops` has more than `hops` paths of the current length.
    while paths.count > hops:
        next_paths = paths.rows.selectExpr("src AS via", "dst")
        paths = stage(
            simplify_edges(
                paths.rows.selectExpr("src", "dst AS via").join(next_paths, "via")
            )
        )
        hops *= 2
        new_shortcuts = paths.rows.withColumn("hops", lit(hops))
        shortcuts = (
            new_shortcuts if shortcuts is None else shortcuts.union(new_shortcuts)
        )
        yield shortcuts


def compute_hop_distances(
    ids: DataFrame, edges: DataFrame, targets: DataFrame
) -> DataFrame:
    """Return each `id` with the minimum `hops` to any of `targets`, or null if none is reachable.

    `next_id` is the next vertex on a shortest path, with ties broken by lowest id.
    """
    edges = materialize(simplify_edges(edges))
    reversed_edges = edges.selectExpr("dst AS src", "src AS dst")
    seeds = targets.select("id", lit(0).alias("value"))
    distances = propagate_minimum(reversed_edges, seeds, hop_cost=1).withColumnRenamed(
        "value", "hops"
    )
    next_hops = (
        lookup_join_endpoints(edges, distances)
        .filter(col("dst_hops") == col("src_hops") - 1)
        .groupBy(col("src").alias("id"))
        .agg(F.min("dst").alias("next_id"))
    )
    return ids.join(distances, "id", "left").join(next_hops, "id", "left")
