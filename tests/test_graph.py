"""Test the property graph on a small example and its algorithms against brute-force results."""

from __future__ import annotations

import random
from itertools import pairwise

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size

from tallyweave.jobs import social
from tallyweave.operators.graph import (
    Graph,
    components,
    paths,
    strong_components,
    suggestions,
)
from tallyweave.operators.graph.pagerank import pagerank
from tallyweave.operators.graph.suggestions import suggest_two_hop_neighbors
from tallyweave.sinks.tables import read_output
from tallyweave.sources.social import build_like_graph
from tallyweave.sources.tables import SCHEMAS
from tests import brute_force
from tests.odd_tables import HIGHEST_ID, LOWEST_ID
from tests.support import (
    assert_rows_equal,
    frame,
    largest_partition_share,
    physical_plan,
    collect_rows,
)

# A six-person example network: vertices are (id, name, age), edges are (src, dst, like count).
PEOPLE = [
    (1, "Alice", 28),
    (2, "Bob", 27),
    (3, "Charlie", 65),
    (4, "David", 42),
    (5, "Ed", 55),
    (6, "Fran", 50),
]
LIKES = [
    (2, 1, 7),
    (2, 4, 2),
    (3, 2, 4),
    (3, 6, 3),
    (4, 1, 1),
    (5, 2, 2),
    (5, 3, 8),
    (5, 6, 3),
]

small_graphs = st.lists(
    st.tuples(st.integers(-9, 9), st.integers(-9, 9)), min_size=1, max_size=40
)


@pytest.fixture
def example(spark):
    return frame(spark, PEOPLE, SCHEMAS["members"]), frame(
        spark, LIKES, SCHEMAS["like_edges"]
    )


def get_vertex_ids(edges) -> list[int]:
    return sorted({vertex for edge in edges for vertex in edge})


def create_graph_dfs(spark, ids, edges):
    return frame(spark, zip(ids), "id bigint"), frame(
        spark, edges, "src bigint, dst bigint"
    )


def random_edges(seed: int, num_vertices: int, num_edges: int) -> list[tuple[int, int]]:
    """Generate random edges over ids including the extremes, plus a self-loop and a duplicate."""
    rng = random.Random(seed)
    ids = [LOWEST_ID, HIGHEST_ID, *range(-5, num_vertices)]
    return [
        (0, 0),
        (1, 2),
        (1, 2),
        *(tuple(rng.sample(ids, 2)) for _ in range(num_edges)),
    ]


def test_write_profiles_on_example_graph(spark, example, tmp_path):
    profiles_df = social.write_profiles(*example, str(tmp_path))
    assert_rows_equal(
        profiles_df.drop("id", "age", "oldest_follower_id"),
        [
            ("Alice", 2, 0, "David", 34.5, None),
            ("Bob", 2, 2, "Charlie", 60.0, None),
            ("Charlie", 1, 2, "Ed", 55.0, 3),
            ("David", 1, 1, "Bob", 27.0, 4),
            ("Ed", 0, 3, None, None, 3),
            ("Fran", 2, 0, "Charlie", 60.0, 3),
        ],
    )
    lines = {
        row[0]: row[1:]
        for row in collect_rows(read_output(spark, f"{tmp_path}/report_lines"))
    }
    assert lines[1] == (
        "User 1 is called Alice and is liked by 2 people.",
        "David is the oldest follower of Alice.",
        "The average age of Alice's followers is 34.5.",
        None,
    )
    assert lines[5][1:] == (
        *["Ed does not have any followers."] * 2,
        "Ed is in component 3",
    )


def test_triplets_can_be_filtered_on_edge_and_vertex_attributes(example):
    triplets_df = build_like_graph(*example).triplets()
    frequent_likes_df = triplets_df.filter("edge.likes > 5").selectExpr(
        "src.name AS fan", "dst.name"
    )
    assert_rows_equal(frequent_likes_df, [("Bob", "Alice"), ("Ed", "Charlie")])
    assert triplets_df.filter("src.age > dst.age").count() == 5


def test_vertex_joins_differ_only_on_unmatched_vertices(spark, example):
    graph = (
        build_like_graph(*example).subgraph(col("id") <= 3).map_vertices(age=col("age"))
    )
    new_ages_df = frame(spark, [(1, 29), (2, None), (99, 1)], "id bigint, age int")
    joined_graph = graph.join_vertices(new_ages_df, age=col("other.age"))
    outer_joined_graph = graph.outer_join_vertices(new_ages_df, age=col("other.age"))
    assert_rows_equal(joined_graph.vertices, [(1, 29), (2, None), (3, 65)])
    assert_rows_equal(outer_joined_graph.vertices, [(1, 29), (2, None), (3, None)])
    assert_rows_equal(joined_graph.edges, [(2, 1, 7), (3, 2, 4)])


def test_store_graph_preserves_edges_and_adds_missing_vertices(
    spark, example, tmp_path
):
    likes = [(1, 1, None), (1, 77, 2), (1, 77, 2)]
    edges_df = frame(spark, likes, SCHEMAS["like_edges"])
    stored_graph = social.store_graph(example[0], edges_df, str(tmp_path))
    assert_rows_equal(stored_graph.edges, likes)
    assert_rows_equal(stored_graph.vertices.select("id"), zip([1, 2, 3, 4, 5, 6, 77]))
    assert Graph.without_edges(stored_graph.vertices).triplets().isEmpty()


@given(small_graphs)
def test_local_union_find_matches_brute_force(edges):
    table = pa.table(dict(zip(("src", "dst"), zip(*edges))))
    labels = components.label_by_min_node(table)
    expected = [row[:2] for row in brute_force.components(get_vertex_ids(edges), edges)]
    assert_rows_equal(pa.Table.from_batches([labels]), expected)


@given(small_graphs)
def test_local_scc_matches_brute_force(edges):
    roots = dict(strong_components._kosaraju_components(edges))
    expected = {
        row[0]: row[1]
        for row in brute_force.strong_components(get_vertex_ids(edges), edges)
    }
    actual = {
        vertex: min(other for other in roots if roots[other] == roots[vertex])
        for vertex in roots
    }
    assert actual == expected


def test_connected_components_on_long_sorted_chain_needing_multiple_contractions(spark):
    edges = [*random_edges(1, 300, 170), *pairwise(range(1_000, 4_000))]
    ids = [*get_vertex_ids(edges), 9_999]
    result_df = components.connected_components(
        *create_graph_dfs(spark, ids, edges), min_edges_per_task=40
    )
    assert_rows_equal(result_df, brute_force.components(ids, edges))


def test_scc_when_subgraphs_exceed_task_edge_limit(spark):
    cycles = [
        edge
        for n in range(500, 540, 4)
        for edge in pairwise([n, n + 1, n + 2, n, n + 4])
    ]
    edges = [
        *random_edges(2, 40, 70),
        *cycles[:16],
        *((src + 900, dst + 900) for src, dst in cycles[:12]),
    ]
    ids = [*get_vertex_ids(edges), 9_999]
    result_df = strong_components.strongly_connected_components(
        *create_graph_dfs(spark, ids, edges), max_edges_in_task=7
    )
    assert_rows_equal(result_df, brute_force.strong_components(ids, edges))


def test_scc_colours_small_disconnected_subgraphs_only_once(spark, monkeypatch):
    edges = [edge for n in range(0, 120, 4) for edge in pairwise([n, n + 1, n, n + 2])]
    attempts = []
    original_colour = strong_components._colour
    monkeypatch.setattr(
        strong_components,
        "_colour",
        lambda *args: attempts.append(args[1]) or original_colour(*args),
    )
    ids = get_vertex_ids(edges)
    result_df = strong_components.strongly_connected_components(
        *create_graph_dfs(spark, ids, edges), max_edges_in_task=7
    )
    assert_rows_equal(result_df, brute_force.strong_components(ids, edges))
    assert attempts == [0]


def test_shortcut_search_uses_only_unvisited_edges(spark, monkeypatch):
    clique = [(src, dst) for src in range(30) for dst in range(30) if src != dst]
    chain = list(pairwise([0, *range(101, 113)]))
    edge_counts = []
    original_shortcuts = paths._chain_shortcuts
    monkeypatch.setattr(
        paths,
        "_chain_shortcuts",
        lambda edges: edge_counts.append(edges.count()) or original_shortcuts(edges),
    )
    seeds_df = frame(spark, [(0, 0)], "id bigint, value int")
    result_df = paths.propagate_minimum(
        create_graph_dfs(spark, [], clique + chain)[1], seeds_df, hop_cost=1
    )
    assert_rows_equal(
        result_df,
        brute_force.bfs_distances(
            0, brute_force.build_adjacency(clique + chain)
        ).items(),
    )
    assert len(edge_counts) == 1 and edge_counts[0] < len(chain)


def test_hop_distances_converge_in_few_iterations_on_long_chains(spark, monkeypatch):
    directed_chain = list(pairwise(range(1_000, 1_150)))
    bidirectional_chain = [
        edge for pair in pairwise(range(2_000, 2_150)) for edge in (pair, pair[::-1])
    ]
    cycle = list(pairwise([3_000, 3_001, 3_002, 3_000]))
    edges = [
        *random_edges(3, 30, 50),
        *directed_chain,
        *bidirectional_chain,
        *cycle,
        (1_149, 0),
        (2_000, 0),
        (2_149, 1_100),
    ]
    ids = get_vertex_ids(edges)
    send_calls = []
    original_send = paths.PartitionedEdges.send
    monkeypatch.setattr(
        paths.PartitionedEdges,
        "send",
        lambda *args: send_calls.append(1) or original_send(*args),
    )

    result_df = paths.compute_hop_distances(
        *create_graph_dfs(spark, ids, edges), frame(spark, [(0,)], "id bigint")
    )
    hops = brute_force.bfs_distances(
        0, brute_force.build_adjacency(brute_force.reverse_edges(edges))
    )
    next_hops = brute_force.build_adjacency(
        (src, dst) for src, dst in edges if dst in hops and hops[src] == hops[dst] + 1
    )
    assert_rows_equal(
        result_df, [(n, hops.get(n), min(next_hops[n], default=None)) for n in ids]
    )
    assert len(send_calls) < 30


def test_hop_distances_on_comb_graph_need_few_iterations_and_messages(
    spark, monkeypatch
):
    edges = [*pairwise(range(300, -1, -1)), *((1_000 + n, n) for n in range(301))]
    sender_counts = []
    original_send = paths.PartitionedEdges.send

    def spy_send(partitioned_edges, values):
        sender_counts.append(values.count())
        return original_send(partitioned_edges, values)

    monkeypatch.setattr(paths.PartitionedEdges, "send", spy_send)
    target_df = frame(spark, [(0,)], "id bigint")
    result_df = paths.compute_hop_distances(
        *create_graph_dfs(spark, get_vertex_ids(edges), edges), target_df
    )
    assert_rows_equal(
        result_df.drop("next_id"),
        [(n, n % 1_000 + n // 1_000) for n in get_vertex_ids(edges)],
    )
    assert len(sender_counts) < 40 and sum(sender_counts) == len(get_vertex_ids(edges))


def test_pagerank_with_dangling_vertices_cycles_and_duplicate_edges(spark):
    edges = [
        *random_edges(4, 60, 110),
        (100, 101),
        (101, 100),
        (102, 100),
        *pairwise(range(200, 230)),
    ]
    ids = [*get_vertex_ids(edges), 9_999]
    scores = dict(
        collect_rows(pagerank(*create_graph_dfs(spark, ids, edges), tolerance=0.02))
    )
    assert scores == pytest.approx(brute_force.pagerank(ids, edges), rel=0.02)


def test_suggestions_through_hubs_are_exact(spark):
    rng = random.Random(5)
    hub_edges = [
        edge
        for hub in (900, 901, 902)
        for member in range(80)
        for edge in ((member, hub), (hub, member))
        if rng.random() < 0.6
    ]
    high_fanout_edges = [
        (950, member) for member in (900, 901, *range(2_000, 3_000), *range(20))
    ]
    edges = [
        *random_edges(5, 80, 200),
        *hub_edges,
        (900, 901),
        (901, 900),
        *high_fanout_edges,
    ]
    result_df = suggest_two_hop_neighbors(
        create_graph_dfs(spark, [], edges)[1], k=3, min_hub_paths=500
    )
    assert_rows_equal(result_df, brute_force.suggestions(edges, k=3))


def test_suggestions_do_not_enumerate_paths_through_many_hubs(spark, monkeypatch):
    rng, hubs = random.Random(6), range(1_000, 1_100)
    edges = [(member, hub) for hub in hubs for member in rng.sample(range(60), 15)]
    edges += [
        (hub, target) for hub in hubs for target in rng.sample(range(100, 200), 15)
    ]
    path_dfs, original_paths = [], suggestions._paths

    def spy_paths(*args):
        path_dfs.append(original_paths(*args))
        return path_dfs[-1]

    monkeypatch.setattr(suggestions, "_paths", spy_paths)
    result_df = suggest_two_hop_neighbors(
        create_graph_dfs(spark, [], edges)[1], k=3, min_hub_paths=200
    )
    assert_rows_equal(result_df, brute_force.suggestions(edges, k=3))
    assert [df.count() for df in path_dfs] == [0]


def test_suggestions_are_counted_and_ranked_without_shuffling_exploded_paths(spark):
    edges = [
        *random_edges(7, 60, 400),
        (LOWEST_ID, 1),
        (1, HIGHEST_ID),
        (1, 2),
        (1, 2),
        (2, 2),
    ]
    edges_df = frame(
        spark, [*edges, (1, None), (None, 1), (None, None)], "src bigint, dst bigint"
    )
    result_df = suggest_two_hop_neighbors(edges_df, k=3)
    assert_rows_equal(result_df, brute_force.suggestions(edges, k=3))
    downstream_plan, explode_node, _ = physical_plan(result_df).partition(
        "Generate explode"
    )
    assert explode_node and "Exchange" not in downstream_plan
    assert_rows_equal(suggest_two_hop_neighbors(edges_df.filter("src = dst")), [])


@pytest.mark.parametrize("min_hub_paths", [500, 10**9])
def test_suggestions_spread_skewed_member_across_partitions(
    spark, monkeypatch, min_hub_paths
):
    neighbors = range(1_000, 2_500)
    edges = [(-1, via) for via in neighbors]
    edges += [
        (via, 2_000 + via * step % 4_001) for via in neighbors for step in (2, 3, 5)
    ]
    edges += [edge for n in range(25) for edge in ((n, 900), (900, 2_490 + n))]
    edges += [(-2, -1), (-1, 900), (1_000, -1), *random_edges(8, 30, 60)]
    count_results = []
    original_count = suggestions._count_new

    def spy_count_new(paths_df, adjacency_df, hot_keys):
        assert adjacency_df.agg(F.max(size("targets"))).first()[0] <= 1_000
        count_results.append(original_count(paths_df, adjacency_df, hot_keys))
        return count_results[-1]

    monkeypatch.setattr(suggestions, "_count_new", spy_count_new)
    result_df = suggest_two_hop_neighbors(
        create_graph_dfs(spark, [], edges)[1], 3, min_hub_paths
    )
    assert_rows_equal(result_df, brute_force.suggestions(edges, k=3))
    _, hot_counts_df = count_results[0]
    assert largest_partition_share(hot_counts_df.filter("id = -1")) < 0.3


def test_members_without_hubs_emit_only_top_k_candidates(spark, monkeypatch):
    edges = [edge for n in range(20) for edge in ((n, 900), (900, 30 + n))]
    edges += [*random_edges(9, 60, 400), (0, 900), (900, 900)]
    count_results = []
    original_count = suggestions._counts_with_hubs

    def spy_counts_with_hubs(*args):
        count_results.append(original_count(*args))
        return count_results[-1]

    monkeypatch.setattr(suggestions, "_counts_with_hubs", spy_counts_with_hubs)
    edges_df = frame(
        spark, [*edges, (None, 900), (900, None)], "src bigint, dst bigint"
    )
    result_df = suggest_two_hop_neighbors(edges_df, k=3, min_hub_paths=400)
    assert_rows_equal(result_df, brute_force.suggestions(edges, k=3))
    assert (
        max(
            n
            for _, n in collect_rows(
                count_results[0].filter("id >= 20").groupBy("id").count()
            )
        )
        == 3
    )
