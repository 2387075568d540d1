"""Brute-force reference implementations of the graph and set algorithms, used as test oracles."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import combinations

import numpy as np


def build_adjacency(edges) -> dict[int, set[int]]:
    adjacency = defaultdict(set)
    for src, dst in edges:
        adjacency[src].add(dst)
    return adjacency


def reverse_edges(edges) -> list[tuple[int, int]]:
    return [(dst, src) for src, dst in edges]


def bfs_distances(start: int, adjacency, limit: int | None = None) -> dict[int, int]:
    distances, frontier, hops = {start: 0}, {start}, 0
    while frontier and hops != limit:
        hops += 1
        frontier = {
            dst
            for src in frontier
            for dst in adjacency.get(src, ())
            if dst not in distances
        }
        distances.update(dict.fromkeys(frontier, hops))
    return distances


def strong_components(vertex_ids, edges) -> list[tuple[int, int, int]]:
    forward = build_adjacency(edges)
    backward = build_adjacency(reverse_edges(edges))
    rows_by_vertex = {}
    for start in sorted(vertex_ids):
        if start not in rows_by_vertex:
            component = (
                bfs_distances(start, forward).keys()
                & bfs_distances(start, backward).keys()
            )
            rows_by_vertex.update(
                {vertex: (vertex, start, len(component)) for vertex in component}
            )
    return list(rows_by_vertex.values())


def components(vertex_ids, edges) -> list[tuple[int, int, int]]:
    return strong_components(vertex_ids, [*edges, *reverse_edges(edges)])


def pagerank(vertex_ids, edges) -> dict[int, float]:
    vertex_index = {vertex: i for i, vertex in enumerate(vertex_ids)}
    src, dst = (
        np.array([vertex_index[edge[endpoint]] for edge in edges])
        for endpoint in (0, 1)
    )
    out_degree = np.bincount(src, minlength=len(vertex_ids))
    scores = np.ones(len(vertex_ids))
    for _ in range(300):
        contributions = np.bincount(
            dst, scores[src] / out_degree[src], minlength=len(vertex_ids)
        )
        scores = 0.15 + 0.85 * (
            contributions + scores[out_degree == 0].sum() / len(vertex_ids)
        )
    return dict(zip(vertex_ids, scores))


def suggestions(edges, k: int) -> list[tuple[int, int, int, int]]:
    adjacency = build_adjacency(edge for edge in edges if edge[0] != edge[1])
    rows = []
    for vertex, neighbors in adjacency.items():
        counts = Counter(
            dst
            for via in neighbors
            for dst in adjacency.get(via, set()) - neighbors - {vertex}
        )
        top_k = sorted(counts.items(), key=lambda item: (-item[1], item[0]))[:k]
        rows += [(vertex, rank, *item) for rank, item in enumerate(top_k, start=1)]
    return rows


def similar_pairs(sets: dict[int, set], threshold: float) -> list[tuple]:
    rows = []
    for left, right in combinations(sorted(sets), 2):
        intersection_size = len(sets[left] & sets[right])
        union_size = len(sets[left] | sets[right])
        if intersection_size > union_size * threshold:
            rows.append(
                (
                    left,
                    right,
                    intersection_size,
                    union_size,
                    intersection_size / union_size,
                )
            )
    return rows
