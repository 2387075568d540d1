"""Tests for Viterbi encoding: parity with SentencePiece and brute force, and round-trip decoding."""

from __future__ import annotations

import random
import struct
from itertools import product
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallyweave.llm import pieces
from tallyweave.llm.piece_model import PieceModel
from tallyweave.llm.viterbi import Viterbi
from tests.llm.support import (
    assert_colliding_columns_preserved,
    documents,
    random_text,
    read_table_rows,
    with_colliding_columns,
)
from tests.support import assert_rows_equal, frame

BPE = PieceModel(Path(pieces.default_model_path()).read_bytes())
BPE_CODEC = pieces.PieceCodec(BPE)


def build_unigram_model(scores):
    """Build a unigram model from a hand-encoded protobuf with these scores and no normalization."""

    def encode_field(field_number, payload):
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    entries = [encode_field(1, b"<unk>") + b"\x18\x02"]
    entries += [
        encode_field(1, p.encode()) + b"\x15" + struct.pack("<f", s)
        for p, s in scores.items()
    ]
    return PieceModel(
        b"".join(encode_field(1, entry) for entry in entries)
        + encode_field(3, b"\x20\x00")
    )


def all_segmentations(text, vocabulary):
    if not text:
        yield []
    for end in range(1, len(text) + 1):
        if text[:end] in vocabulary:
            yield from (
                [text[:end], *rest]
                for rest in all_segmentations(text[end:], vocabulary)
            )


def assert_same_as_library(texts):
    token_ids = BPE_CODEC.encode(pa.array(texts, pa.string()))
    assert token_ids.to_pylist() == [BPE.processor.encode(text) for text in texts]
    assert BPE_CODEC.decode(token_ids).to_pylist() == [
        text.replace("▁", " ").encode() for text in texts
    ]


@given(st.lists(st.text() | st.text("ab eint.=-\n▁é東😀0", max_size=80), min_size=1))
def test_arbitrary_text_matches_sentencepiece(texts):
    assert_same_as_library(texts)


def test_sample_documents_match_sentencepiece(sample_dir):
    assert_same_as_library([row[1] for row in read_table_rows(sample_dir, "documents")])


def test_repeated_and_concatenated_pieces_match_sentencepiece():
    rng = random.Random(0)
    concatenated = ["".join(rng.choices(BPE.pieces[259:], k=3)) for _ in range(20_000)]
    repeated = [
        f"x{unit * length}y"
        for unit in (" ", "=", "-", "a", "ab")
        for length in range(70)
    ]
    assert_same_as_library([*concatenated, *repeated, "a" * 5_000, "<s><unk><0x41>"])


@pytest.mark.parametrize(
    "units", [["a"], [" "], ["="], ["abc"], "acgt", ["-" * 37, "=", "the"]]
)
def test_long_word_is_encoded_in_parallel_chunks(units, monkeypatch):
    step_counts = []
    original_best_paths = Viterbi._best_paths

    def best_paths_spy(viterbi, lattice):
        step_counts.append(lattice.shape[1])
        return original_best_paths(viterbi, lattice)

    monkeypatch.setattr(Viterbi, "_best_paths", best_paths_spy)
    long_word = "".join(random.Random(0).choices(units, k=140_001))[:140_001]
    assert_same_as_library([f"before {long_word} after"])
    assert sum(step_counts) < len(long_word) / 10


def test_misaligned_chunks_are_discarded(monkeypatch):
    def split_at_arbitrary_offset(viterbi, word):
        return (viterbi._split_rows(chunk[None])[0] for chunk in (word[:7], word[7:]))

    monkeypatch.setattr(Viterbi, "_stretches", split_at_arbitrary_offset)
    assert_same_as_library(["a" * 5_000])


def test_unigram_model_selects_highest_scoring_segmentation():
    rng = random.Random(0)
    candidates = [
        "".join(letters) for n in (1, 2, 3) for letters in product("ab▁", repeat=n)
    ]
    scores = {
        p: -rng.randrange(1, 40) / 8
        for p in candidates
        if len(p) == 1 or rng.random() < 0.5
    }
    model = build_unigram_model(scores)
    codec = pieces.PieceCodec(model)
    texts = ["".join(rng.choices("aab ", k=rng.randrange(1, 11))) for _ in range(200)]
    for text, token_ids in zip(texts, codec.encode(pa.array(texts)).to_pylist()):
        segmentations = list(all_segmentations("▁" + text.replace(" ", "▁"), scores))
        assert [model.pieces[i] for i in token_ids] in segmentations
        assert sum(model.scores[token_ids]) == max(
            sum(map(scores.get, seg)) for seg in segmentations
        )

    texts += ["axyzb", "x", "z z"]
    assert codec.encode(pa.array(texts)).to_pylist() == model.processor.encode(texts)


def test_spark_round_trip_handles_edge_cases_and_colliding_columns(spark):
    texts = [
        None,
        "",
        " two  spaces\n",
        "🦜 ᚠ",
        "same",
        "same",
        "a▁b",
        random_text(0, 150_000),
    ]
    docs_df = with_colliding_columns(
        documents(spark, [(None, text) for text in texts]), "token_ids"
    )
    rows = pieces.decode(pieces.encode(docs_df), text_col="decoded").collect()
    assert [row.text for row in rows] == texts
    for row in rows:
        assert row.token_ids == (
            None if row.text is None else BPE.processor.encode(row.text)
        )
        assert row.lossless == (row.decoded == row.text) == (row.text != "a▁b")
    assert_colliding_columns_preserved(rows)
    assert pieces.decode(pieces.encode(docs_df.limit(0))).collect() == []


def test_decode_handles_control_and_invalid_token_ids(spark):
    hello_id = BPE.processor.piece_to_id("▁Hello")
    lead_byte_id = int(BPE.byte_ids[0xC3])
    rows = [([1, hello_id, 2],), ([hello_id, None, -1, 32_000],), ([lead_byte_id],)]
    decoded_df = pieces.decode(frame(spark, rows, "token_ids array<int>"))
    assert_rows_equal(
        decoded_df.select("text"), [("Hello",), ("Hello" + " ⁇ " * 3,), ("�",)]
    )
