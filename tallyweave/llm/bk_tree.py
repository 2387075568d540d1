"""A BK-tree over 64-bit values under Hamming distance (Burkhard and Keller, CACM 1973).

The tree is stored as two flat arrays so that it can be serialised in a DataFrame row, and is built
and searched one level at a time. `nodes[0]` is the root. `edges[i]` points to `nodes[i + 1]` and
packs the parent's index and the parent-child distance into one integer. Edges are sorted by parent
index, then distance.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from tallyweave.llm.arrays import concat_ranges

_HASH_BITS = 64


def _edge_key(parent: np.ndarray, distance: np.ndarray) -> np.ndarray:
    return parent * (_HASH_BITS + 1) + distance


def _hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int64)


class BKTree(NamedTuple):
    nodes: np.ndarray
    edges: np.ndarray

    @classmethod
    def build(cls, values: np.ndarray) -> BKTree:
        """Build a tree from a non-empty array of signed 64-bit values."""
        nodes, edges = values[:1], np.empty(0, np.int64)
        pending = values[1:]
        parents = np.zeros(len(values) - 1, np.int64)
        while len(pending):
            # The first value on each edge becomes the child node; the rest are inserted below it.
            edge_keys = _edge_key(parents, _hamming_distance(pending, nodes[parents]))
            level_edges, first_indices, child_indices = np.unique(
                edge_keys, return_index=True, return_inverse=True
            )
            parents = np.delete(child_indices + len(nodes), first_indices)
            nodes = np.append(nodes, pending[first_indices])
            edges = np.append(edges, level_edges)
            pending = np.delete(pending, first_indices)
        return cls(nodes, edges)

    def within(self, queries: np.ndarray, radius: int) -> np.ndarray:
        """Return all (query, tree value) pairs within Hamming distance `radius` as a 2 x N array.

        By the triangle inequality, only edges whose distance is within `radius` of the
        query-to-node distance can lead to a match.
        """
        matches = [np.empty((2, 0), np.int64)]
        node_indices = np.zeros(len(queries), np.int64)
        while len(queries):
            distance = _hamming_distance(queries, self.nodes[node_indices])
            is_match = distance <= radius
            matches.append(
                np.stack([queries[is_match], self.nodes[node_indices[is_match]]])
            )
            start = self.edges.searchsorted(
                _edge_key(node_indices, np.maximum(distance - radius, 0))
            )
            stop = self.edges.searchsorted(
                _edge_key(node_indices, np.minimum(distance + radius, _HASH_BITS)),
                "right",
            )
            queries = np.repeat(queries, stop - start)
            node_indices = concat_ranges(start + 1, stop - start)
        return np.concatenate(matches, axis=1)
