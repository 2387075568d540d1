"""Tests for seed-and-extend substring deduplication against brute-force n-gram counting."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from tallyweave.llm.substrings import remove_repeated_passages
from tests.llm.support import (
    assert_colliding_columns_preserved,
    document_rows,
    documents,
    random_text,
    split_words,
    with_colliding_columns,
)
from tests.support import LARGE_INPUT_CONF, settings


def assert_matches_brute_force(spark, texts, min_words, **options):
    words_by_doc = [split_words(text) for text in texts]
    ngrams_by_doc = [
        list(zip(*(words[k:] for k in range(min_words)))) for words in words_by_doc
    ]
    ngram_counts = Counter(ngram for ngrams in ngrams_by_doc for ngram in ngrams)
    rows = remove_repeated_passages(
        documents(spark, document_rows(texts)), min_words, **options
    ).collect()
    assert len(rows) == len(texts)
    for row in rows:
        starts = [
            i
            for i, ngram in enumerate(ngrams_by_doc[row.doc_id])
            if ngram_counts[ngram] > 1
        ]
        removed_positions = {start + k for start in starts for k in range(min_words)}
        assert [i for start, end in row.repeats for i in range(start, end)] == sorted(
            removed_positions
        )
        assert all(
            span.end not in removed_positions for span in row.repeats
        ) and row.n_removed == len(removed_positions)
        expected_words = [
            word
            for i, word in enumerate(words_by_doc[row.doc_id])
            if i not in removed_positions
        ]
        assert split_words(row.kept_text) == expected_words


@pytest.mark.parametrize(
    "min_words, anchor_words, letters", [(1, 8, 400), (7, 2, 3), (13, 1, 2)]
)
def test_small_vocabulary_with_many_partial_matches(
    spark, min_words, anchor_words, letters
):
    rng = random.Random(min_words)
    texts = [
        " ".join(
            str(rng.randrange(letters)) for _ in range(rng.randrange(10 * min_words))
        )
        for _ in range(60)
    ]
    assert_matches_brute_force(spark, texts, min_words, anchor_words=anchor_words)


def test_min_words_boundary_and_repeats_within_document(spark):
    at_threshold = random_text(1, 35)
    below_threshold = random_text(2, 34)
    long_text = random_text(3, 60_000)
    texts = [
        f"{random_text(4, 10)} {at_threshold} {random_text(5, 10)} {below_threshold}",
        at_threshold.replace(" ", "\n\t ") + f" x {below_threshold}",
        f"{random_text(6, 40)} between {random_text(6, 40)}",
        " ".join(["la"] * 35),
        " ".join(["tra", "lo"] * 300),
        long_text,
        " ".join(long_text.split()[-50:]),
        at_threshold.upper(),
        below_threshold,
        below_threshold,
    ]
    assert_matches_brute_force(spark, texts, 35)


def test_high_frequency_passage_and_near_duplicates_with_shared_edits(spark):
    rng = random.Random(0)
    passage = random_text(0, 50)
    original_words = random_text(1, 120).split()
    texts = [
        f"{rng.choice('abc')} {i} {passage} {rng.choice('abc')} {i % 7}"
        for i in range(2_500)
    ]
    for _ in range(200):
        edited_words = list(original_words)
        for position in rng.sample(range(0, 120, 6), 3):
            edited_words[position] = rng.choice("xy")
        texts.append(" ".join(edited_words))
    with settings(spark, LARGE_INPUT_CONF):
        assert_matches_brute_force(spark, texts + [random_text(2, 40)] * 2_500, 35)


def test_handles_edge_cases_and_colliding_columns(spark):
    rows = [
        (None, "one\ttwo a b c\nthree \n four", "x"),
        (None, " a b c", "y"),
        (1, None, "z"),
    ]
    rows += [
        (2, "", "e"),
        (3, " left  alone ", "k"),
        (4, "p q r", "r"),
        (4, "p q r", "r"),
    ]
    docs_df = with_colliding_columns(
        documents(spark, rows), "anchors", "repeats", "words"
    )
    result_rows = remove_repeated_passages(docs_df, 3).collect()
    assert sorted((row.lang, row.kept_text) for row in result_rows) == [
        ("e", ""),
        ("k", " left  alone "),
        ("r", ""),
        ("r", ""),
        ("x", "one\ttwo three \n four"),
        ("y", ""),
        ("z", None),
    ]
    assert_colliding_columns_preserved(result_rows)


def test_handles_empty_input(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []
