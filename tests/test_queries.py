"""Test named queries against reference SQL on sample and edge-case data, and on empty tables."""

from __future__ import annotations

import importlib
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameWriter

from tallyweave.operators import skew
from tallyweave.plans import get_named_queries
from tests.odd_tables import TABLES
from tests.support import (
    assert_matches_sql,
    physical_plan,
    settings,
    run_cases_concurrently,
    write_tables,
)

QUERIES = get_named_queries()
SQL = {
    name: sql
    for name, query in QUERIES.items()
    if (
        sql := getattr(
            importlib.import_module(f"{query.__module__}_sql"), name.upper(), None
        )
    )
}
QUERIES_REQUIRING_MODEL = {
    "sentiment_model_training",
    "model_sentiment_stream",
    "parse_tree_sentiment",
}
SLOW_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython")
# Queries that use a different join strategy when their tables are too large to broadcast.
JOIN_HEAVY_QUERIES = [
    "similarity_graph_job",
    "duplicate_song_scores",
    "new_song_matches",
    "frequent_tag_sets",
    "social_graph_job",
    "running_average_deduplicated",
    "sentiment_by_author_age",
]


@pytest.fixture(scope="module")
def on_sample(request, spark, sample_dir):
    """Run queries on sample data, also checking the physical plan of each intermediate write."""
    original_write = DataFrameWriter.parquet

    def checked_write(writer, *args, **kwargs):
        assert_no_slow_operators(writer._df)
        original_write(writer, *args, **kwargs)

    def assert_no_slow_operators(df):
        plan = physical_plan(df)
        assert not [operator for operator in SLOW_OPERATORS if operator in plan]

    def check(name):
        result_df = QUERIES[name](spark, sample_dir)
        assert_no_slow_operators(result_df)
        assert_matches_sql(result_df, SQL[name], sample_dir)

    with patch.object(DataFrameWriter, "parquet", checked_write):
        return run_cases_concurrently(request, check)


@pytest.fixture(scope="module")
def without_broadcasts(request, spark, odd_dir):
    original_sample = skew._sampled_hashes

    def checked_sample(df, key):
        assert "Join" not in physical_plan(df)
        return original_sample(df, key)

    def check(name):
        assert_matches_sql(QUERIES[name](spark, odd_dir), SQL[name], odd_dir)

    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        with patch.object(skew, "_sampled_hashes", checked_sample):
            return run_cases_concurrently(request, check)


@pytest.fixture(scope="module")
def on_odd_rows(request, spark, odd_dir):
    return run_cases_concurrently(
        request,
        lambda name: assert_matches_sql(
            QUERIES[name](spark, odd_dir), SQL[name], odd_dir
        ),
    )


@pytest.fixture(scope="module")
def on_nothing(request, spark, tmp_path_factory):
    empty_dir = write_tables(
        tmp_path_factory.mktemp("empty"), dict.fromkeys(TABLES, ())
    )

    def check(name):
        assert QUERIES[name](spark, empty_dir).collect() == []

    return run_cases_concurrently(request, check)


@pytest.mark.parametrize("case", SQL)
def test_query_matches_sql_on_sample_data(case, on_sample):
    on_sample[case].result()


@pytest.mark.parametrize("case", SQL)
def test_query_matches_sql_on_edge_case_data(case, on_odd_rows):
    on_odd_rows[case].result()


@pytest.mark.parametrize(
    "case", [name for name in QUERIES if name not in QUERIES_REQUIRING_MODEL]
)
def test_query_returns_no_rows_for_empty_tables(case, on_nothing):
    on_nothing[case].result()


@pytest.mark.parametrize("case", JOIN_HEAVY_QUERIES)
def test_hot_key_sampling_does_not_execute_joins(case, without_broadcasts):
    without_broadcasts[case].result()


def test_sentiment_counts_are_unchanged_with_large_lexicon(spark, odd_dir, tmp_path):
    lexicon = [
        *TABLES["sentiment_lexicon"],
        *((f"unused{n}", 1) for n in range(30_000)),
    ]
    data_dir = write_tables(tmp_path, {**TABLES, "sentiment_lexicon": lexicon})
    name = "sentiment_counts_latest"
    assert_matches_sql(QUERIES[name](spark, data_dir), SQL[name], odd_dir)


def test_posts_without_keyword_are_not_scored(spark, tmp_path):
    now = TABLES["posts"][0][1]
    texts = ["about covid19", "about cats"]
    posts = [(n, now, n, 1, now, text, "en", None) for n, text in enumerate(texts)]
    data_dir = write_tables(tmp_path, {"posts": posts})
    scored_sentences = []

    def fake_scorer(df):
        scored_sentences.extend(row.sentence for row in df.collect())
        return df.selectExpr("*", "2 AS cls")

    with patch("tallyweave.plans.posts._scorer", return_value=fake_scorer):
        QUERIES["keyword_daily_sentiment"](spark, data_dir)
    assert scored_sentences == ["about covid19"]
