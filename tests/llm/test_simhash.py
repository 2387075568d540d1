"""Tests for SimHash fingerprints, BK-trees and near-duplicate groups against all-pairs comparison."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
import xxhash
from hypothesis import given
from hypothesis import strategies as st

from tallyweave.llm import simhash
from tallyweave.llm.bk_tree import BKTree
from tallyweave.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from tallyweave.scratch import stage
from tests import brute_force
from tests.llm.support import (
    assert_colliding_columns_preserved,
    document_rows,
    documents,
    random_text,
    split_words,
    with_colliding_columns,
)
from tests.support import (
    LARGE_INPUT_CONF,
    assert_rows_equal,
    frame,
    collect_rows,
    settings,
)


def fingerprint(text):
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_components(fingerprints, radius):
    """Label each fingerprint with the smallest index in its connected component."""
    labels = [None] * len(fingerprints)
    for root in range(len(fingerprints)):
        stack = [root]
        while stack:
            if labels[node := stack.pop()] is None:
                labels[node] = root
                distances = [
                    (other ^ fingerprints[node]).bit_count() for other in fingerprints
                ]
                stack += [
                    i for i, distance in enumerate(distances) if distance <= radius
                ]
    return labels


def generate_near_duplicates(count):
    rng = random.Random(0)
    for i in range(count):
        words = random_text(i % 4, 150).split()
        for _ in range(rng.randrange(4)):
            words[rng.randrange(150)] = str(i)
        yield " ".join(words)


CLOSE_VALUES = st.integers(0, 255).map(
    lambda bits: bits << 56 >> (bits % 3)
) | st.integers(2**64 - 64, 2**64 - 1)


@given(
    st.lists(CLOSE_VALUES, min_size=1, unique=True),
    st.lists(CLOSE_VALUES),
    st.integers(0, 64),
)
def test_bk_tree_returns_exactly_the_values_within_radius(values, probes, radius):
    tree = BKTree.build(np.array(values, np.uint64).view(np.int64))
    actual = tree.within(np.array(probes, np.uint64).view(np.int64), radius).view(
        np.uint64
    )
    expected = [[p, v] for p in probes for v in values if (p ^ v).bit_count() <= radius]
    assert sorted(actual.T.tolist()) == sorted(expected)


@pytest.mark.parametrize("radius, tree_size", [(0, 2_048), (2, 8), (5, 64)])
def test_groups_match_all_pairs_comparison(spark, radius, tree_size):
    texts = [
        *generate_near_duplicates(300),
        None,
        "",
        " \n",
        "One",
        "one",
        "a\tB",
        "É b c d",
        "é b c d",
    ]
    texts.append(random_text(9, 70_000))
    fingerprints = [fingerprint(text) for text in texts]
    signed_fingerprints = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    docs_df = documents(spark, document_rows(texts))
    with settings(spark, LARGE_INPUT_CONF if radius == 2 else {}):
        groups_df = find_near_duplicate_groups(
            docs_df, max_distance=radius, tree_size=tree_size
        )
        assert_rows_equal(
            groups_df,
            zip(
                range(len(texts)),
                signed_fingerprints,
                reference_components(fingerprints, radius),
            ),
        )


def test_skewed_band_avoids_all_pairs_search(spark):
    rng = random.Random(0)
    values = [rng.getrandbits(32) << 32 for _ in range(700)]
    values += [
        value ^ 1 << rng.randrange(64) ^ 1 << rng.randrange(21, 64) for value in values
    ]
    fingerprints = np.unique(np.array(values, np.uint64))
    signed_fingerprints = fingerprints.view(np.int64)
    distinct_df = stage(
        frame(spark, zip(signed_fingerprints.tolist()), "fingerprint bigint")
    )

    trees_df = simhash._build_bk_trees(distinct_df, radius=2, tree_size=16)
    assert max(n_parts for (n_parts,) in collect_rows(trees_df.select("parts"))) <= 6

    near_pairs = signed_fingerprints[
        np.argwhere(np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= 2)
    ].tolist()
    edges = collect_rows(
        simhash._find_fingerprint_edges(distinct_df, radius=2, tree_size=16)
    )
    actual, expected = (
        brute_force.components(signed_fingerprints.tolist(), pairs)
        for pairs in (edges, near_pairs)
    )
    assert sorted(actual) == sorted(expected)


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    text_a, text_b, text_c = (random_text(seed, 30) for seed in range(3))
    rows = [(5, text_a), (2, text_a.upper()), (None, text_a), (7, text_b), (7, text_b)]
    rows += [(None, text_c), (None, text_c), (9, None), (8, "")]
    docs_df = with_colliding_columns(documents(spark, rows), "fingerprint")
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected = [(2, text_a.upper()), (7, text_b), (None, text_c), (8, "")]
    assert_rows_equal(deduplicated_df.select("doc_id", "text"), expected)
    assert_colliding_columns_preserved(deduplicated_df.collect())


def test_handles_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []
