"""Test the set similarity join and derived results against brute-force pairwise comparison."""

from __future__ import annotations

import math
import random
from collections import Counter
from itertools import combinations

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallyweave.operators.itemsets import find_frequent_itemsets
from tallyweave.operators.similarity import SimilarityGraph
from tallyweave.operators.similarity.membership_rows import (
    mark_prefix_elements,
    find_similar_set_pairs,
)
from tallyweave.operators.similarity.prefix_filter import compute_size_bands
from tallyweave.operators.similarity.scores import filter_similar_pairs, score_pairs
from tests import brute_force
from tests.support import (
    LARGE_INPUT_CONF,
    assert_rows_equal,
    frame,
    settings,
    run_cases_concurrently,
)

SETS_SCHEMA = "id bigint, elements array<bigint>"
THRESHOLDS = ["0", "0.2", "0.5", "0.7", "0.9", "0.99"]


def generate_near_duplicate_sets(seed: int) -> dict[int, set[int]]:
    """Generate sets of widely varying sizes, with near and exact duplicates."""
    rng = random.Random(seed)
    sets = []
    for size in (0, 1, 2, 3, 4, 6, 10, 15, 22, 30, 45, 64, 90, 130, 1_100):
        universe = range(max(12, 2 * size))
        base = set(rng.sample(universe, size))
        for _ in range(12):
            sets.append(base ^ set(rng.sample(universe, rng.randint(0, 1 + size // 3))))
    rng.shuffle(sets)
    return dict(enumerate(sets, start=-20))


def create_sets_df(spark, sets):
    return frame(
        spark, [(key, sorted(elements)) for key, elements in sets.items()], SETS_SCHEMA
    )


@pytest.fixture(scope="module")
def joined(request, spark):
    def check(threshold):
        sets = generate_near_duplicate_sets(seed=1)
        result_df = SimilarityGraph.build(
            create_sets_df(spark, sets), float(threshold)
        ).pairs()
        assert_rows_equal(result_df, brute_force.similar_pairs(sets, float(threshold)))

    return run_cases_concurrently(request, check)


@pytest.mark.parametrize("case", THRESHOLDS)
def test_similarity_join_matches_brute_force(case, joined):
    joined[case].result()


@given(st.floats(0, 1, exclude_max=True))
def test_size_bands_are_contiguous_and_widths_do_not_exceed_min_overlap(threshold):
    bands = compute_size_bands(threshold)
    assert [band[0] for band in bands] == [
        1,
        *(max_size + 1 for _, max_size, _ in bands[:-1]),
    ]
    assert all(
        width <= math.floor(min_size * threshold) + 1 for min_size, _, width in bands
    )


@pytest.mark.parametrize("threshold", [-0.1, 1.0])
def test_out_of_range_threshold_raises(threshold):
    with pytest.raises(ValueError, match="threshold"):
        compute_size_bands(threshold)


def test_scores_and_filters_candidate_pairs(spark):
    sizes = {0: 0, 1: 0, 6: 6, 7: 7, 8: 8, 10: 10, 63: 63, 90: 90}
    sets_df = create_sets_df(spark, {key: range(size) for key, size in sizes.items()})
    candidate_pairs = [(7, 6), (8, 6), (7, 10), (63, 90), (0, 1), (6, 404)]
    pairs_df = frame(spark, candidate_pairs, "src bigint, dst bigint")
    assert_rows_equal(
        score_pairs(pairs_df, sets_df).select("common", "combined", "weight"),
        [
            (6, 7, 0.8571428571428571),
            (6, 8, 0.75),
            (7, 10, 0.7),
            (63, 90, 0.7),
            (0, 0, 0.0),
        ],
    )
    assert_rows_equal(
        filter_similar_pairs(pairs_df, sets_df, 0.7).select("src", "dst"),
        [(7, 6), (8, 6), (63, 90)],
    )


@pytest.mark.parametrize(
    ("threshold", "session"), [(0.0, {}), (0.7, LARGE_INPUT_CONF), (0.9, {})]
)
def test_sets_exceeding_max_array_size_are_compared_as_rows(spark, threshold, session):
    sets = {
        key: elements
        for key, elements in generate_near_duplicate_sets(seed=2).items()
        if len(elements) >= 3
    }
    rows = [(key, element) for key, elements in sets.items() for element in elements]
    memberships_df = frame(
        spark, [*rows, *rows[:50], (999, 1)], "id bigint, element bigint"
    )
    with settings(spark, session):
        result_df = find_similar_set_pairs(
            memberships_df, threshold, min_size=3, max_array_size=30
        )
        assert_rows_equal(result_df, brute_force.similar_pairs(sets, threshold))


def test_prefixes_of_large_sets_exclude_elements_common_to_all_sets(spark):
    memberships_df = spark.range(200 * 1_000).selectExpr(
        "id DIV 1000 AS id", "IF(id % 1000 < 500, -1 - id % 1000, id) AS element"
    )
    prefix_df = mark_prefix_elements(memberships_df, 0.7).filter("in_head")
    assert prefix_df.filter("element < 0").isEmpty()
    assert prefix_df.groupBy("id").count().filter("count > 300").count() == 200


def test_frequent_itemsets_respect_max_size(spark):
    sets = {
        key: elements
        for key, elements in generate_near_duplicate_sets(seed=3).items()
        if len(elements) < 18
    }
    counts = Counter(
        items
        for elements in sets.values()
        for size in (1, 2, 3)
        for items in combinations(sorted(elements), size)
    )
    result_df = find_frequent_itemsets(
        create_sets_df(spark, sets), min_count=9, max_size=3
    )
    assert_rows_equal(
        result_df,
        [(list(items), count) for items, count in counts.items() if count >= 9],
    )


def test_set_split_across_tasks_counts_each_pair_once(spark):
    sets = {1: range(200), 2: range(60, 330), 3: range(60, 125), 4: range(60, 124)}
    counts = Counter(
        pair for elements in sets.values() for pair in combinations(elements, 2)
    )
    result_df = find_frequent_itemsets(
        create_sets_df(spark, sets), min_count=2, max_size=2
    )
    expected = [(list(pair), count) for pair, count in counts.items() if count >= 2]
    assert_rows_equal(result_df.filter("size(items) = 2"), expected)


def test_similarity_graph_on_example_songs(spark):
    # Tags for eight example songs with known similar pairs and scores.
    radio = ["rap", "wdzh-fm", "wjlb-fm", "whtd-fm", "wkqi-fm"]
    country = ["new country", "modern country", "country", "great song", "my favorite"]
    worship = [
        "rock",
        "worship",
        "christian",
        "contemporary christian",
        "christian rock",
    ]
    tags = [
        [*radio, "hip hop", "2010"],
        [*radio, "hip hop"],
        [*radio, "hip-hop"],
        [*country, "2010"],
        [*country, "female vocalists"],
        [*worship, "good stuff"],
        [*worship, "favorites"],
        [*worship, "favorites", "uplifting", "powerful"],
    ]
    songs_df = frame(spark, enumerate(tags), "id bigint, elements array<string>")
    assert_rows_equal(
        SimilarityGraph.build(songs_df).pairs().select("src_id", "dst_id", "weight"),
        [(0, 1, 6 / 7), (1, 2, 5 / 7), (3, 4, 5 / 7), (5, 6, 5 / 7), (6, 7, 0.75)],
    )
