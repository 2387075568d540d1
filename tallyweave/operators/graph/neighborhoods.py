"""Neighbourhood algorithms: triangle counting, label propagation and reach estimation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_intersect,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    min_by,
    struct,
    try_divide,
    when,
)

from tallyweave.operators.graph.edges import (
    symmetrize_edges,
    degrees,
    to_undirected_edges,
    simplify_edges,
)
from tallyweave.operators.graph.fanout import PartitionedEdges
from tallyweave.operators.skew import lookup_join_endpoints, lookup_join
from tallyweave.scratch import materialize


def _add_self_loops(edges: DataFrame, ids: DataFrame) -> DataFrame:
    """Add a self-loop to every vertex so that it also receives its own value."""
    return materialize(edges.unionByName(ids.selectExpr("id AS src", "id AS dst")))


def _get_self_loop_ids(edges: DataFrame) -> DataFrame:
    return edges.filter(col("src") == col("dst")).selectExpr("src AS id")


def count_triangles(ids: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each `id` with its `neighbor_count`, `triangles` and local `clustering` coefficient.

    Input direction is ignored, and each edge is oriented towards its higher-degree endpoint. With
    `m` edges, no out-degree then exceeds `sqrt(2m)`, so a hub's neighbours are never collected or
    paired, and each triangle is found exactly once, at its lowest-degree vertex.
    """
    undirected_edges = materialize(to_undirected_edges(edges))
    neighbor_counts = materialize(
        degrees(undirected_edges).selectExpr("id", "in_deg + out_deg AS neighbor_count")
    )
    keep_direction = col("src_neighbor_count") <= col("dst_neighbor_count")
    oriented_edges = lookup_join_endpoints(undirected_edges, neighbor_counts).select(
        when(keep_direction, col("src")).otherwise(col("dst")).alias("low"),
        when(keep_direction, col("dst")).otherwise(col("src")).alias("high"),
    )
    adjacency = materialize(
        oriented_edges.groupBy("low").agg(collect_list("high").alias("above"))
    )

    adjacency_pairs = lookup_join(
        adjacency.withColumn("middle", explode("above")),
        adjacency.selectExpr("low AS middle", "above AS above_middle"),
        "middle",
    )
    triangles = adjacency_pairs.withColumn(
        "top", explode(array_intersect("above", "above_middle"))
    )
    triangle_vertices = triangles.select(
        explode(array("low", "middle", "top")).alias("id")
    )
    triangle_counts = triangle_vertices.groupBy("id").agg(count("*").alias("triangles"))

    max_triangles = col("neighbor_count") * (col("neighbor_count") - 1.0) / 2
    return (
        ids.join(neighbor_counts, "id", "left")
        .join(triangle_counts, "id", "left")
        .fillna(0, ["neighbor_count", "triangles"])
        .withColumn(
            "clustering", coalesce(try_divide("triangles", max_triangles), lit(0.0))
        )
    )


def propagate_labels(ids: DataFrame, edges: DataFrame, steps: int = 5) -> DataFrame:
    """Return each `id` with its `community` and `community_size` after `steps` of label propagation.

    Updates are synchronous: each vertex takes the most frequent label among itself and its
    neighbours, with ties going to the lowest label. Votes are aggregated per label, so a hub's
    votes are never collected into one row.
    """
    edges_with_loops = _add_self_loops(
        symmetrize_edges(to_undirected_edges(edges)), ids
    )
    labels = _get_self_loop_ids(edges_with_loops).withColumn("community", col("id"))
    top_label = min_by("community", struct(-col("count"), "community")).alias(
        "community"
    )
    with PartitionedEdges(edges_with_loops) as partitioned_edges:
        for _ in range(steps):
            votes = (
                partitioned_edges.send(labels)
                .groupBy(col("dst").alias("id"), "community")
                .count()
            )
            labels = materialize(votes.groupBy("id").agg(top_label))
    community_sizes = labels.groupBy("community").agg(
        count("*").alias("community_size")
    )
    return lookup_join(labels, community_sizes, "community").select(
        "id", "community", "community_size"
    )


def estimate_reach(
    ids: DataFrame, edges: DataFrame, hops: int = 3, precision: int = 10
) -> DataFrame:
    """Return each `id` with `est_reach`, the estimated number of vertices within `hops` upstream.

    The count includes the vertex itself. Vertex sets are propagated as HyperLogLog sketches of
    `2**precision` registers (Boldi, Rosa and Vigna, WWW 2011), so even a hub's set takes only about
    half a kilobyte. The standard error is `1.04 / sqrt(2**precision)`.
    """
    if hops < 1:
        raise ValueError("hops must be at least 1")
    edges_with_loops = _add_self_loops(simplify_edges(edges), ids)
    dst_id = col("dst").alias("id")
    sketches = edges_with_loops.groupBy(dst_id).agg(
        hll_sketch_agg("src", precision).alias("audience")
    )
    with PartitionedEdges(edges_with_loops) as partitioned_edges:
        for _ in range(hops - 1):
            merged_sketch = hll_union_agg("audience").alias("audience")
            sketches = (
                partitioned_edges.send(sketches).groupBy(dst_id).agg(merged_sketch)
            )
        estimate = hll_sketch_estimate("audience").alias("est_reach")
        return materialize(sketches.select("id", estimate))
