"""Tests for word statistics (against a Python reference) and per-host boilerplate line removal."""

from __future__ import annotations

import random
from collections import Counter

from tallyweave.llm.quality import STATISTICS, QualityRules, evaluate_quality
from tests.llm.support import (
    assert_colliding_columns_preserved,
    document_rows,
    documents,
    random_text,
    split_words,
    with_colliding_columns,
)
from tests.support import LARGE_INPUT_CONF, assert_rows_equal, settings


def reference_quality_stats(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + k
        for i, gram in enumerate(trigrams)
        if trigram_counts[gram] > 1
        for k in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words)
    n_duplicate_lines = len(lines) - len(set(lines))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        n_duplicate_lines,
        len(repeated_positions),
        failed,
    )


def test_statistics_match_python_reference(spark):
    rng = random.Random(0)
    fragments = [
        "a",
        "b",
        "é😀",
        "#",
        "<c>",
        " ",
        " ",
        "\n",
        "\t",
        "\r\n",
        "\xa0",
        " ",
        "\x1c",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(400))) for _ in range(150)]
    passage = random_text(1, 15)
    texts += [
        None,
        "",
        " \n \n",
        "a a a",
        "a a a a",
        f"{passage} {random_text(2, 30)} {passage}",
    ]
    texts += [
        f"{passage} {random_text(2, 29)} {passage}",
        f"{passage} {random_text(3, 150_000)} {passage}",
    ]
    result_df = evaluate_quality(documents(spark, document_rows(texts)))
    assert_rows_equal(
        result_df.select("doc_id", *STATISTICS, "base_failed"),
        [(doc_id, *reference_quality_stats(text)) for doc_id, text in enumerate(texts)],
    )


def test_removes_boilerplate_lines_and_rejects_documents_with_too_little_left(spark):
    boilerplate = random_text(100, 60)
    rows = [
        (i, f"Page  {i} OF 9\r\n{random_text(i, 60)}\n\n{boilerplate}", "en", "a", 0)
        for i in range(6)
    ]
    rows += [(10, f"{boilerplate}\n{random_text(10, 19)}", "en", "a", 0)]
    rows += [(11, f"{boilerplate}\n{random_text(11, 25)}", "en", "a", 0)]
    rows += [(12, f"{boilerplate}\n{random_text(12, 26)}", "en", "a", 0)]
    rows += [
        (20 + i, f"{boilerplate}\n{random_text(20 + i, 5)}", "en", "at the limit", 0)
        for i in range(5)
    ]
    rows += [(30 + i, random_text(30, 60), "en", "a", 0) for i in range(9)]
    results_by_id = {
        row.doc_id: row for row in evaluate_quality(documents(spark, rows)).collect()
    }

    assert results_by_id[3].kept_text == random_text(3, 60) + "\n"
    assert (results_by_id[3].n_removed_lines, results_by_id[3].n_kept_words) == (2, 60)
    assert [
        doc_id for doc_id, row in sorted(results_by_id.items()) if not row.kept
    ] == [10, 11]
    assert all(
        row.kept_text == row.text
        for doc_id, row in results_by_id.items()
        if doc_id >= 20
    )


def test_boilerplate_on_large_host_requires_minimum_document_fraction(spark):
    text_expr_template = "concat_ws('\n', translate(string(id), '0123456789', 'abcdefghij'), {}, {}) AS text"
    docs_df = spark.range(9_000).selectExpr(
        "id AS doc_id",
        "'hot' AS source",
        text_expr_template.format(
            "IF(id % 3 = 0, 'menu', NULL)", "IF(id < 90, 'rare', NULL)"
        ),
    )
    with settings(spark, LARGE_INPUT_CONF):
        counts_df = evaluate_quality(docs_df).groupBy("n_removed_lines").count()
        assert_rows_equal(counts_df, [(0, 6_000), (1, 3_000)])


def test_handles_null_ids_and_hosts_duplicate_rows_and_colliding_columns(spark):
    rows = [(None, f"menu\n{random_text(i, 50)}", None, None, None) for i in range(3)]
    rows += [rows[0], (1, None, None, None, None)]
    docs_df = with_colliding_columns(
        documents(spark, rows), "kept", "n_words", "host", "position"
    )
    result_df = evaluate_quality(docs_df, QualityRules(max_line_documents=2))
    expected = [(random_text(i, 50), 1, True) for i in (0, 0, 1, 2)] + [
        (None, 0, False)
    ]
    assert_rows_equal(
        result_df.select("kept_text", "n_removed_lines", "kept"), expected
    )
    assert_colliding_columns_preserved(result_df.collect())


def test_handles_empty_input(spark):
    assert evaluate_quality(documents(spark, [])).collect() == []
