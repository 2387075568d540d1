"""Tests for the block-wise separator scan against a sequential, token-by-token reference."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql.functions import substring_index, url_decode

from tallyweave.llm.token_counts import count_tokens
from tests.support import assert_rows_equal

END = 0x0102


def reference_chunks(file_name, tokens):
    start = doc_index = 0
    for position, token in enumerate(tokens):
        if token == END:
            yield file_name, doc_index, start, position - start, True
            start, doc_index = position + 1, doc_index + 1
    if start < len(tokens):
        yield file_name, doc_index, start, len(tokens) - start, False


@pytest.mark.parametrize(
    "token_type, block_tokens", [("<u2", 1), ("<u2", 7), (">i4", 1_000)]
)
def test_merges_documents_across_block_boundaries(
    spark, tmp_path, token_type, block_tokens
):
    tokens_by_file = {
        "random": np.random.default_rng(0)
        .choice([END, 1, 2, 3, 4, 5, 6], 900)
        .tolist(),
        "one long": [9] * 500 + [END],
        "empty documents": [END, END, 5, END, 5, END, END],
        "open": [5, END] + [6] * 20,
        "no separator": [0x0200, 0x0001, 0x0201],
        "empty": [],
    }
    for name, tokens in tokens_by_file.items():
        (tmp_path / name).write_bytes(np.array(tokens, token_type).tobytes())
    (tmp_path / "cut off").write_bytes(
        np.array([1, END], token_type).tobytes() + b"\x02"
    )
    tokens_by_file["cut off"] = [1, END]

    counts_df = count_tokens(spark, str(tmp_path), END, token_type, block_tokens)
    actual_df = counts_df.withColumn(
        "file", url_decode(substring_index("file", "/", -1))
    )
    assert_rows_equal(
        actual_df,
        [
            row
            for name, tokens in tokens_by_file.items()
            for row in reference_chunks(name, tokens)
        ],
    )


def test_empty_directory_returns_no_rows(spark, tmp_path):
    assert count_tokens(spark, str(tmp_path), END).collect() == []


def test_rejects_separator_out_of_range_for_token_type(spark, tmp_path):
    with pytest.raises(ValueError, match="no token"):
        count_tokens(spark, str(tmp_path), 70_000)
