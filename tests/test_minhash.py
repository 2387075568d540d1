"""Test MinHash candidate generation on sets that all share a few high-frequency elements."""

from __future__ import annotations

import random

from tallyweave.operators.similarity import minhash
from tests import brute_force
from tests.support import frame, collect_rows


def get_candidate_pairs(spark, sets, **options) -> set[tuple[int, int]]:
    rows = [(key, sorted(elements)) for key, elements in sets.items()]
    sets_df = frame(spark, rows, "id bigint, elements array<bigint>")
    return set(collect_rows(minhash.minhash_candidates(sets_df, 0.7, **options)))


def test_common_elements_do_not_produce_quadratic_candidate_pairs(spark, monkeypatch):
    sets = {n: {-1, -2, -3, -4, -5, -6, 3 * n, 3 * n + 1} for n in range(3_000)}
    sets |= {10_000 + n: sets[n] | {3 * n + 2} for n in range(100)}
    joined_dfs, original_join = [], minhash.tiled_join

    def spy_join(*args):
        joined_dfs.append(original_join(*args))
        return joined_dfs[-1]

    monkeypatch.setattr(minhash, "tiled_join", spy_join)
    candidates = get_candidate_pairs(spark, sets)
    assert candidates >= {(n, 10_000 + n) for n in range(100)}
    assert len(candidates) < len(sets)
    assert joined_dfs[0].filter("src < dst").count() < 20 * len(sets)


def test_no_false_negatives_when_all_buckets_are_treated_as_hot(spark, monkeypatch):
    rng, sets = random.Random(1), {}
    for size in (0, 1, 4, 7, 10, 20, 90, 300):
        base = set(rng.sample(range(2 * size), size))
        for _ in range(15):
            sets[len(sets)] = base ^ set(
                rng.sample(range(2 * size), rng.randint(0, size // 3))
            )
    sets |= {-1: set(range(63)), -2: set(range(90))}
    monkeypatch.setattr(minhash, "_SETS_PER_SAMPLE", 1)
    monkeypatch.setattr(minhash, "_MIN_CROWD", 1)
    expected_pairs = {pair[:2] for pair in brute_force.similar_pairs(sets, 0.7)}
    assert (-2, -1) in expected_pairs
    assert get_candidate_pairs(spark, sets, miss_rate=1e-9) >= expected_pairs
