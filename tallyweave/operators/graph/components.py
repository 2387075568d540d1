"""Connected components by repeated local contraction.

Each task contracts the edges in its partition into local components. A vertex that appears in
several partitions links their components, and those links form the much smaller graph of the next
iteration (see Lacki, Mirrokni and Wlodarczyk, "Connected Components at Scale via Local Contractions").
The number of iterations is roughly logarithmic in the graph's size, regardless of its diameter.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, xxhash64

from tallyweave.operators.graph.edges import symmetrize_edges
from tallyweave.operators.skew import SALT, HotKeys, lookup_join
from tallyweave.scratch import materialize, materialize_if_expensive, stage
from tallyweave.sizing import get_shuffle_partitions

_MAX_EDGES_IN_MEMORY = 1_000_000
_MIN_EDGES_PER_TASK = 100_000


def connected_components(
    ids: DataFrame,
    edges: DataFrame,
    size: Column | None = None,
    min_edges_per_task: int = _MIN_EDGES_PER_TASK,
) -> DataFrame:
    """Return each `id` with its `component` (the minimum id in it) and `component_size`.

    Edge direction is ignored. `ids` must be unique and include every edge endpoint. Each vertex
    contributes 1 to its component's size, or the value of `size` for its row in `ids`.
    """
    # xxhash64 is a permutation of the 64-bit integers. Hashing the ids makes a chain of sorted ids
    # contract as fast as any other graph.
    hashed = {name: xxhash64(col(name).cast("bigint")) for name in ("id", "src", "dst")}
    hashed_edges = materialize_if_expensive(
        edges.select(hashed["src"].alias("src"), hashed["dst"].alias("dst"))
    )
    size = lit(1) if size is None else size
    nodes = ids.select("id", size.alias("size"), hashed["id"].alias("node"))
    node_roots = nodes.join(
        _find_roots(hashed_edges, min_edges_per_task), "node", "left"
    )
    return label_components_by_min_id(
        node_roots.select("id", "size", coalesce("root", "node").alias("root"))
    )


def label_components_by_min_id(node_roots: DataFrame) -> DataFrame:
    """Compute `component` and `component_size` from rows of `id`, `size` and an arbitrary `root`."""
    node_roots = materialize(node_roots)
    components = node_roots.groupBy("root").agg(
        F.min("id").alias("component"), F.sum("size").alias("component_size")
    )
    return lookup_join(node_roots, components, "root").select(
        "id", "component", "component_size"
    )


def _find_roots(edges: DataFrame, min_edges_per_task: int) -> DataFrame:
    """Map every `node` that has an edge to a `root` that uniquely identifies its component."""
    num_tasks = max_tasks = get_shuffle_partitions(edges.sparkSession)
    is_cross_link = col("local_root") != col("root")
    levels = []
    while num_tasks:
        # A node has one row per edge chunk that it appeared in, regardless of its degree.
        min_root = F.min("local_root").over(Window.partitionBy("node"))
        contracted = _contract_edges(edges, num_tasks, many_repeats=bool(levels))
        level = stage(
            contracted.withColumn("root", min_root), ties=count_if(is_cross_link)
        )
        levels.append(level.rows.filter(~is_cross_link).select("node", "root"))
        edges = level.rows.filter(is_cross_link).selectExpr(
            "root AS src", "local_root AS dst"
        )
        num_tasks = min(
            max_tasks, math.ceil(level.metrics["ties"] / min_edges_per_task)
        )

    roots = levels.pop().distinct()
    while levels:
        final_roots = roots.selectExpr("node AS root", "root AS final")
        level_roots = levels.pop()
        joined = lookup_join(
            level_roots.distinct(), final_roots, "root", "left", keys_like=level_roots
        )
        roots = joined.select("node", coalesce("final", "root").alias("root"))
        roots = materialize(roots) if levels else roots
    return roots


def _contract_edges(edges: DataFrame, num_tasks: int, many_repeats: bool) -> DataFrame:
    """Partition the edges by node and label each node with its local component within the task."""
    symmetric_edges = symmetrize_edges(edges.distinct() if many_repeats else edges)
    if hot_keys := HotKeys.find(symmetrize_edges(edges), ["src"]):
        partitioned = (
            hot_keys.split(symmetric_edges, by=["dst"])
            .repartition(num_tasks, "src", SALT)
            .drop(SALT)
        )
    else:
        partitioned = symmetric_edges.repartition(num_tasks, "src")
    # Sort so that a retried task splits the edges into the same chunks.
    sorted_edges = partitioned.sortWithinPartitions("src", "dst")
    return sorted_edges.mapInArrow(_label_chunks, "node bigint, local_root bigint")


def _label_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    chunk, num_rows = [], 0
    for batch in batches:
        chunk.append(batch)
        num_rows += batch.num_rows
        if num_rows >= _MAX_EDGES_IN_MEMORY:
            yield label_by_min_node(pa.Table.from_batches(chunk))
            chunk, num_rows = [], 0
    if num_rows:
        yield label_by_min_node(pa.Table.from_batches(chunk))


def label_by_min_node(edges: pa.Table) -> pa.RecordBatch:
    """Run vectorised union-find: attach higher roots to lower ones, then compress paths."""
    endpoints = np.concatenate([edges["src"].to_numpy(), edges["dst"].to_numpy()])
    nodes, node_indices = np.unique(endpoints, return_inverse=True)
    left, right = np.split(node_indices, 2)
    parent = np.arange(len(nodes))
    while len(left):
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        left, right = parent[left], parent[right]
        roots_differ = left != right
        left = left[roots_differ]
        right = right[roots_differ]
    return pa.record_batch([nodes, nodes[parent]], names=["node", "local_root"])
