"""Strongly connected components by forward-backward coloring.

Pivots get distinct priorities, and each vertex is labeled with the lowest priority that reaches it
and the lowest that it reaches. If the two match, the vertex is in that pivot's component. Otherwise
the pair still identifies a subgraph containing its whole component, so edges between subgraphs can
be dropped. Small subgraphs are solved in parallel, each within a single task. Large ones are split
into weakly connected components, and only those that are still large are colored again (see Slota,
Rajamanickam and Madduri, IPDPS 2014).

The first round uses a single pivot, the vertex with the highest product of in- and out-degree,
which removes the giant component of a social graph in two traversals. In later rounds every vertex
is a pivot.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64
from pyspark.sql.types import StructType

from tallyweave.operators.graph.components import (
    connected_components,
    label_components_by_min_id,
)
from tallyweave.operators.graph.edges import degrees, simplify_edges
from tallyweave.operators.graph.paths import propagate_minimum
from tallyweave.operators.groups import flat_map_sorted_groups
from tallyweave.operators.ranking import take_ordered
from tallyweave.operators.skew import lookup_join_endpoints, lookup_join
from tallyweave.scratch import materialize, stage

_MAX_EDGES_IN_TASK = 200_000
_BY_VERTEX_ID = -1


def strongly_connected_components(
    ids: DataFrame, edges: DataFrame, max_edges_in_task: int = _MAX_EDGES_IN_TASK
) -> DataFrame:
    """Label each `id` with the lowest id in its strongly connected component, as `component`.

    `component_size` is the number of vertices in it. `ids` must include all edge endpoints.
    """
    edges = materialize(simplify_edges(edges))
    is_resolved = coalesce(col("upstream") == col("downstream"), lit(False))
    subgraph_key = struct("upstream", "downstream").alias("part")
    assignments = []
    for attempt in count():
        colors = materialize(_colour(edges, attempt))
        assignments.append(
            colors.filter(is_resolved).select(
                "id", _component_label(attempt, "upstream")
            )
        )

        labeled_edges = lookup_join_endpoints(
            edges, colors.filter(~is_resolved).select("id", subgraph_key)
        )
        internal_edges = labeled_edges.filter("src_part = dst_part").selectExpr(
            "src_part AS part", "src", "dst"
        )
        roots, edges = _solve_small_subgraphs(internal_edges, max_edges_in_task)
        assignments.append(roots)
        if edges is not None:
            roots, edges = _solve_small_subgraphs(
                _label_weak_components(edges), max_edges_in_task
            )
            assignments.append(roots)
        if edges is None:
            break

    ids_with_roots = ids.join(reduce(DataFrame.union, assignments), "id", "left")
    root = coalesce("root", _component_label(_BY_VERTEX_ID, "id"))
    return label_components_by_min_id(
        ids_with_roots.withColumns({"root": root, "size": lit(1)})
    )


def _component_label(attempt: int, label_col: str) -> Column:
    """Build a component label from a pivot's priority in round `attempt`, or from a vertex id."""
    return struct(lit(attempt).alias("attempt"), col(label_col).alias("mark")).alias(
        "root"
    )


def _solve_small_subgraphs(
    edges: DataFrame, max_edges: int
) -> tuple[DataFrame, DataFrame | None]:
    """Return the `root` of each vertex in a small subgraph, and the remaining edges or None."""
    edges = materialize(edges)
    large_subgraphs = stage(
        edges.groupBy("part").count().filter(col("count") > max_edges).select("part")
    )
    small_subgraph_edges = lookup_join(edges, large_subgraphs.rows, "part", "left_anti")
    leader_schema = StructType.fromDDL("id bigint, leader bigint")
    components = flat_map_sorted_groups(
        small_subgraph_edges, ["part"], "src", _kosaraju_components, leader_schema
    )
    roots = components.select("id", _component_label(_BY_VERTEX_ID, "leader"))
    if not large_subgraphs.count:
        return roots, None
    return roots, materialize(
        lookup_join(edges, large_subgraphs.rows, "part", "left_semi").drop("part")
    )


def _label_weak_components(edges: DataFrame) -> DataFrame:
    """Label each edge with its weakly connected component, as `part`."""
    weak_components = connected_components(degrees(edges).select("id"), edges)
    src_components = materialize(
        weak_components.selectExpr("id AS src", "component AS part")
    )
    return lookup_join(edges, src_components, "src").select("part", "src", "dst")


def _colour(edges: DataFrame, attempt: int) -> DataFrame:
    """Return the lowest `upstream` and `downstream` priority of each vertex that may be on a cycle."""
    degree_product = col("in_deg").cast("double") * col("out_deg")
    cycle_candidates = materialize(degrees(edges).filter(degree_product > 0))
    pivots = (
        cycle_candidates
        if attempt
        else take_ordered(cycle_candidates, [degree_product.desc(), "id"], 1)
    )

    # The priorities are distinct because xxhash64 permutes the 64-bit integers.
    seeds = pivots.select("id", xxhash64(lit(attempt), "id").alias("value"))
    reversed_edges = edges.selectExpr("dst AS src", "src AS dst")
    upstream = propagate_minimum(edges, seeds, hop_cost=0).toDF("id", "upstream")
    downstream = propagate_minimum(reversed_edges, seeds, hop_cost=0).toDF(
        "id", "downstream"
    )
    return (
        cycle_candidates.select("id")
        .join(upstream, "id", "left")
        .join(downstream, "id", "left")
    )


def _kosaraju_components(edges: Iterable[tuple[int, int]]) -> Iterator[tuple[int, int]]:
    """Yield each vertex of an in-memory graph with its component leader (Kosaraju's algorithm)."""
    successors = defaultdict(list)
    predecessors = defaultdict(list)
    for src, dst in edges:
        successors[src].append(dst)
        predecessors[dst].append(src)

    finish_order, unassigned = [], set()
    for start in list(successors):
        forward_stack = [] if start in unassigned else [start]
        while forward_stack:
            unassigned.add(forward_stack[-1])
            if not successors[forward_stack[-1]]:
                finish_order.append(forward_stack.pop())
            elif (vertex := successors[forward_stack[-1]].pop()) not in unassigned:
                forward_stack.append(vertex)

    for leader in reversed(finish_order):
        backward_stack = [leader]
        while backward_stack:
            if (vertex := backward_stack.pop()) in unassigned:
                unassigned.remove(vertex)
                backward_stack.extend(predecessors[vertex])
                yield vertex, leader
