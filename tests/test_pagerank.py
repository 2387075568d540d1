"""Test the scores and per-iteration shuffle volume of block-partitioned PageRank."""

from __future__ import annotations

import random

import pytest

from tallyweave.operators.graph import pagerank
from tests import brute_force
from tests.support import LARGE_INPUT_CONF, frame, collect_rows, settings


def compute_scores(spark, ids, edges, **options) -> dict[int, float]:
    graph_dfs = frame(spark, zip(ids), "id bigint"), frame(
        spark, edges, "src bigint, dst bigint"
    )
    return dict(collect_rows(pagerank.pagerank(*graph_dfs, **options)))


def shuffled_rows(plan) -> int:
    metric = plan.metrics().get("shuffleRecordsWritten")
    children = (plan.children().apply(n) for n in range(plan.children().size()))
    return (metric.get().value() if metric.isDefined() else 0) + sum(
        map(shuffled_rows, children)
    )


def test_iterations_shuffle_one_row_per_block_pair_not_per_edge(spark, monkeypatch):
    rng, ids = random.Random(1), range(4_000)
    edges = [(rng.randrange(400), rng.choice(ids)) for _ in range(55_000)]
    shuffle_counts = []
    original_stage = pagerank.stage

    def spy_stage(df, **metrics):
        if "gain" in metrics:
            df.collect()
            shuffle_counts.append(
                shuffled_rows(df._jdf.queryExecution().executedPlan())
            )
        return original_stage(df, **metrics)

    monkeypatch.setattr(pagerank, "stage", spy_stage)
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        scores = compute_scores(spark, ids, edges)
    assert scores == pytest.approx(brute_force.pagerank(ids, edges), rel=1e-3)
    assert 0 < max(shuffle_counts) < 100


def test_scores_are_independent_of_block_partitioning_and_hub_skew(spark, monkeypatch):
    rng, ids = random.Random(2), range(300)
    edges = [(rng.randrange(60), rng.randrange(250)) for _ in range(150)]
    edges += [(7, n % 250) for n in range(1_000)]
    single_block_scores = compute_scores(spark, ids, edges)
    monkeypatch.setattr("tallyweave.operators.graph.score_blocks._MAX_LOAD", 400)
    with settings(spark, LARGE_INPUT_CONF):
        scores = compute_scores(spark, ids, edges)
    assert scores == pytest.approx(single_block_scores, rel=1e-6)
    assert scores == pytest.approx(brute_force.pagerank(ids, edges), rel=1e-3)


def test_null_vertex_receives_rank_but_does_not_propagate_it(spark):
    scores = compute_scores(spark, [1, 2, None], [(1, 2), (1, None), (None, 1)])
    expected = brute_force.pagerank([1, 2, None], [(1, 2), (1, None)])
    assert scores == pytest.approx(expected)
