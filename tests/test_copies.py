"""Tests for a skewed similarity graph: most items share one set and are duplicates of one song."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from tallyweave.operators.similarity import SimilarityGraph, summaries
from tests import brute_force
from tests.support import assert_rows_equal, frame

SONGS_SCHEMA = "id bigint, elements array<bigint>, title string"


@pytest.fixture(scope="module")
def items():
    rng = random.Random(4)
    element_sets = [range(8)] * 6 + [
        range(9),
        range(1, 10),
        range(2, 11),
        range(20, 28),
    ]
    titles = ["same"] * 30 + ["other", "third"]
    return {
        key: (rng.choice(titles), set(rng.choice(element_sets))) for key in range(700)
    }


@pytest.fixture(scope="module")
def graph(spark, items):
    rows = [(key, sorted(elements), title) for key, (title, elements) in items.items()]
    return SimilarityGraph.build(frame(spark, rows, SONGS_SCHEMA), identity=["title"])


@pytest.fixture(scope="module")
def links(items):
    pairs = brute_force.similar_pairs(
        {key: item[1] for key, item in items.items()}, 0.7
    )
    return [pair for pair in pairs if items[pair[0]][0] != items[pair[1]][0]]


@pytest.fixture(scope="module")
def best_first(links):
    adjacency = defaultdict(list)
    for low_id, high_id, _, _, weight in links:
        adjacency[low_id].append((high_id, weight))
        adjacency[high_id].append((low_id, weight))
    return {
        key: sorted(neighbors, key=lambda n: (-n[1], n[0]))
        for key, neighbors in adjacency.items()
    }


def test_links_are_stored_per_distinct_set(graph):
    assert graph.links.count() < 12


def test_pairs_match_brute_force(graph, links):
    assert_rows_equal(graph.pairs(), links)


def test_nearest_neighbors_match_brute_force(graph, best_first):
    expected = [
        (key, rank, *neighbor)
        for key, neighbors in best_first.items()
        for rank, neighbor in enumerate(neighbors[:10], start=1)
    ]
    assert_rows_equal(summaries.find_nearest_neighbors(graph, 10), expected)


def test_clusters_match_connected_components(graph, items, links):
    expected = brute_force.components(items, [link[:2] for link in links])
    assert_rows_equal(summaries.find_clusters(graph), expected)


def test_earlier_matches_agree_with_brute_force(graph, best_first):
    earlier_matches = {
        key: [n for n in neighbors if n[0] < key]
        for key, neighbors in best_first.items()
    }
    expected = [
        (key, len(matches), *matches[0])
        for key, matches in earlier_matches.items()
        if matches
    ]
    assert_rows_equal(summaries.find_earlier_matches(graph, graph.members), expected)
