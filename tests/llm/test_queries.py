"""Tests for the corpus reports and pipeline on sample data, edge-case rows and empty tables."""

from __future__ import annotations

import re
import zlib
from collections import Counter

import pytest

import corpus_pipeline
from tallyweave.llm import pieces, queries, queries_sql
from tests.llm.support import (
    assert_colliding_columns_preserved,
    assert_matches_sql,
    document_rows,
    documents,
    random_text,
    read_table_rows,
    with_colliding_columns,
    write_corpus,
)
from tests.support import assert_rows_equal, run_cases_concurrently

QUERIES_WITH_SQL = ["archived_pages", "repeated_passages", "quality_verdicts"]
QUERIES_WITHOUT_SQL = [
    "document_shards",
    "secret_findings",
    "encoded_documents",
    "benchmark_leaks",
    "simhash_components",
]
STAGES = dict(corpus_pipeline.STAGES)


@pytest.fixture(scope="module")
def against_sql(request, spark, sample_dir, tmp_path_factory):
    texts = [
        None,
        "",
        "\n",
        "a\xa0b",
        random_text(0, 60),
        random_text(0, 60),
        f"x {random_text(0, 40)}",
        "la " * 99,
    ]
    edge_case_dir = write_corpus(
        tmp_path_factory.mktemp("odd"),
        documents=document_rows(texts, source=None),
        pages=[(page_id, None, text) for page_id, text in enumerate(texts)],
    )

    def check_query(query_name):
        for data_dir in (sample_dir, edge_case_dir):
            result_df = getattr(queries, query_name)(spark, data_dir)
            assert_matches_sql(
                result_df, getattr(queries_sql, query_name.upper()), data_dir
            )

    return run_cases_concurrently(request, check_query)


@pytest.fixture(scope="module")
def on_nothing(request, spark, tmp_path_factory):
    empty_dir = write_corpus(tmp_path_factory.mktemp("empty"))

    def check_query(query_name):
        query = (
            corpus_pipeline.run
            if query_name == "pipeline"
            else getattr(queries, query_name)
        )
        assert query(spark, empty_dir).collect() == []

    return run_cases_concurrently(request, check_query)


@pytest.fixture(scope="module")
def on_odd_rows(request, spark, sample_dir):
    clean_row = (1, random_text(1, 80), "en", "a", 7)
    rows = [
        clean_row,
        (None, None),
        (2, ""),
        (3, random_text(3, 50_000)),
        *[(None, random_text(4, 60))] * 2,
    ]
    docs_df = with_colliding_columns(
        documents(spark, rows), "kept", "n_words", "n_secrets", "rest", "lossless"
    )

    def check_stage(stage_name):
        result_df = STAGES[stage_name](spark, docs_df, sample_dir)
        result_rows = result_df.collect()
        assert {1, 3} <= {row.doc_id for row in result_rows}
        if stage_name != "sentencepiece_encoding":
            assert result_df.dtypes == docs_df.dtypes and clean_row in [
                row[:5] for row in result_rows
            ]
            assert {value for row in result_rows for value in row[5:]} == {"mine"}
            assert_colliding_columns_preserved(result_rows)

    return run_cases_concurrently(request, check_stage)


@pytest.mark.parametrize("case", QUERIES_WITH_SQL)
def test_report_matches_reference_sql(case, against_sql):
    against_sql[case].result()


@pytest.mark.parametrize("case", ["pipeline", *QUERIES_WITH_SQL, *QUERIES_WITHOUT_SQL])
def test_empty_tables_return_no_rows(case, on_nothing):
    on_nothing[case].result()


@pytest.mark.parametrize("case", STAGES)
def test_stage_preserves_clean_documents_with_edge_cases_and_colliding_columns(
    case, on_odd_rows
):
    on_odd_rows[case].result()


def test_sample_documents_are_balanced_across_forty_shards(spark, sample_dir):
    texts_by_id = {
        row[0]: row[1].encode() for row in read_table_rows(sample_dir, "documents")
    }
    assignments = queries.document_shards(spark, sample_dir).collect()
    assert sorted(row[:3] for row in assignments) == sorted(
        (doc_id, len(text) + 16, zlib.crc32(text))
        for doc_id, text in texts_by_id.items()
    )
    shard_sizes, group_sizes = Counter(), Counter()
    for row in assignments:
        shard_sizes[row.shard] += row.size
        group_sizes[texts_by_id[row.doc_id], row.shard] += row.size
    assert sorted(shard_sizes) == list(range(40)) and len(group_sizes) == len(
        set(texts_by_id.values())
    )
    assert all(
        abs(size - shard_sizes.total() / 40) <= max(group_sizes.values())
        for size in shard_sizes.values()
    )


def test_detects_benchmark_leaks_and_secrets_in_sample_documents(spark, sample_dir):
    docs = read_table_rows(sample_dir, "documents")
    items = read_table_rows(sample_dir, "benchmark")
    exact_matches = {
        (doc[0], item_id) for doc in docs for item_id, item in items if item in doc[1]
    }
    leaks = {row[:2] for row in queries.benchmark_leaks(spark, sample_dir).collect()}
    assert (
        exact_matches
        and exact_matches <= leaks
        and len(leaks) <= 1.2 * len(exact_matches)
    )

    secret_pattern = re.compile(
        r'AKIA[A-Z0-9]{16}|password=\w{18}|token = "\w{40}"', re.IGNORECASE
    )
    findings = queries.secret_findings(spark, sample_dir).filter("is_secret").collect()
    assert {row.doc_id for row in findings} == {
        doc[0] for doc in docs if secret_pattern.search(doc[1])
    }


def test_pipeline_applies_every_stage(spark, tmp_path):
    item = random_text(100, 30)
    clean_texts = [random_text(seed, 80) for seed in range(8)]
    # This is a dummy password, not a real credential.
    text_with_secret = f"{random_text(20, 80)} password=9f3c07d1b2e4a85c60"
    texts = [f"{text}\nAll rights reserved" for text in clean_texts]
    texts += [
        text_with_secret,
        "too short",
        clean_texts[0].upper(),
        f"{random_text(21, 80)} {item}",
    ]
    data_dir = write_corpus(
        tmp_path, documents=document_rows(texts), benchmark=[(0, item)]
    )
    decoded_df = pieces.decode(corpus_pipeline.run(spark, data_dir))
    expected = [*clean_texts, f"{random_text(20, 80)} password=<SECRET>"]
    assert_rows_equal(decoded_df.select("doc_id", "text"), enumerate(expected))
