"""Tests for CGK embeddings, exact edit-distance verification and recall on edited benchmark items."""

from __future__ import annotations

import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallyweave.llm.cgk import WalkHasher
from tallyweave.llm.decontamination import (
    LeakSearchConfig,
    find_best_alignment,
    drop_contaminated,
    find_leaks,
)
from tallyweave.llm.tables import SCHEMAS
from tests.llm.support import (
    assert_colliding_columns_preserved,
    document_rows,
    documents,
    random_text,
    with_colliding_columns,
)
from tests.support import assert_rows_equal, frame


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, left_symbol in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_symbol in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_symbol != right_symbol),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row[-1]


def apply_random_edits(text, n_edits, rng):
    words = text.split()
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = rng.choice(["", "changed", f"{words[position]} added"])
    return " ".join(words)


def benchmark(spark, texts):
    return frame(spark, enumerate(texts), SCHEMAS["benchmark"])


@given(st.lists(st.integers(0, 2), min_size=1, max_size=6), st.lists(st.integers(0, 3)))
def test_best_alignment_minimizes_edit_distance_over_all_spans(item, text):
    edits, start, end = find_best_alignment(np.array(item), np.array(text))
    spans = [text[i:j] for i in range(len(text) + 1) for j in range(i, len(text) + 1)]
    assert edits == min(edit_distance(item, span) for span in spans)
    assert edits == edit_distance(item, text[start:end])


def test_cgk_walk_advances_by_hash_of_step_and_symbol():
    rng = np.random.default_rng(0)
    hasher = WalkHasher.draw(9, 3, rng)
    symbols = rng.integers(1, 2**64, 9, np.uint64)
    for multipliers, embedding in zip(
        hasher.coins.tolist(), hasher.embed(symbols[None, :])
    ):
        padded, position = [*symbols.tolist(), 0], 0
        for multiplier, (symbol,) in zip(multipliers, embedding):
            assert symbol == padded[position]
            position += padded[position] * multiplier % 2**64 >> 63


def test_items_at_edit_limit_reach_target_recall(spark):
    rng = random.Random(0)
    lengths = [5, 9, 14, 20, 27, 35, 50, 64, 65, 300]
    items = [random_text(1_000 + i, lengths[i % 10]) for i in range(40)]
    texts = [
        " ".join(
            [
                random_text(i, i % 3 * 40),
                apply_random_edits(items[i % 40], lengths[i % 10] // 5, rng),
            ]
        )
        + " "
        + random_text(-i, i % 2 * 40)
        for i in range(800)
    ]
    leaks = find_leaks(
        documents(spark, document_rows(texts)), benchmark(spark, items)
    ).collect()
    assert len({leak.doc_id for leak in leaks}) == len(leaks) >= 0.99 * len(texts)
    for leak in leaks[::7]:
        span = texts[leak.doc_id].split()[leak.start_word : leak.end_word]
        item = items[leak.doc_id % 40].split()
        assert leak.item_id == leak.doc_id % 40
        assert leak.edits == edit_distance(item, span) <= len(item) // 5


@pytest.mark.parametrize("block_chars", [1, 2**21])
def test_only_spans_within_edit_limit_are_leaks(spark, block_chars):
    words = random_text(0, 20).split()
    items = [" ".join(words), "Ünïcode straße “quoted” 東京は首都です", None, " ... "]
    texts = [
        f"{random_text(1, 200_000)} {', '.join(words).upper()}!",
        "— üNÏCODE Straße, quoted:東京は首都ですね",
        " ".join(words[:8] + ["x"] * 4 + words[12:]),
        " ".join(words[:8] + ["x"] * 5 + words[13:]),
        " ".join(words[:10]),
        " ".join(words[10:]),
        " ".join(words[10:] + words[:10]),
        None,
        "",
    ]
    docs_df = documents(spark, document_rows(texts))
    config = LeakSearchConfig(block_chars=block_chars)
    assert_rows_equal(
        find_leaks(docs_df.coalesce(1), benchmark(spark, items), config),
        [(0, 0, 0, 200_000, 200_020), (1, 1, 0, 0, 10), (2, 0, 4, 0, 20)],
    )
    clean_df = drop_contaminated(docs_df, benchmark(spark, items), config)
    assert_rows_equal(clean_df, document_rows(texts)[3:])


def test_handles_null_ids_duplicate_rows_and_colliding_columns(spark):
    item = random_text(0, 15)
    items_df = frame(
        spark, [(None, item), (4, "word"), (4, "word")], SCHEMAS["benchmark"]
    )
    rows = [
        (None, f"{item} and {item}"),
        (None, f"{item} and {item}"),
        (1, "a Word"),
        (2, "clean"),
    ]
    docs_df = with_colliding_columns(documents(spark, rows), "item_id", "edits")
    assert_rows_equal(
        find_leaks(docs_df, items_df), [(None, None, 0, 0, 15), (1, 4, 0, 1, 2)] * 2
    )
    clean_rows = drop_contaminated(docs_df, items_df).collect()
    assert [row.doc_id for row in clean_rows] == [2]
    assert_colliding_columns_preserved(clean_rows)


def test_handles_empty_tables(spark):
    docs_df = documents(spark, [(1, "some text")])
    items_df = benchmark(spark, ["some text"])
    assert find_leaks(docs_df.limit(0), items_df).collect() == []
    assert find_leaks(docs_df, items_df.limit(0)).collect() == []
    assert drop_contaminated(docs_df, items_df.limit(0)).count() == 1
