"""Encode text to SentencePiece token ids and decode it back, one Arrow slice at a time.

Texts are pre-tokenized into words at boundaries that no piece can span. Each distinct word in a
slice is segmented once by `viterbi`, and its ids are reused for every occurrence. The ids match
those of the SentencePiece library, which is only used here to load the model and normalize text.
"""

from __future__ import annotations

import os
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import make_valid_utf8

from tallyweave.llm.arrays import (
    to_list_array,
    counts_to_offsets,
    concat_ranges,
    sliced_udf,
)
from tallyweave.llm.columns import with_derived_columns
from tallyweave.llm.piece_model import NO_PIECE, PieceModel
from tallyweave.llm.viterbi import Viterbi

# SentencePiece's whitespace marker, and the text that the unknown piece decodes to.
_SPACE_MARK = "▁"
_UNKNOWN_TEXT = " ⁇ "

_SLICE_BYTES = 2**22


def default_model_path() -> str:
    """Return the path of the 32,000-piece model under the `TOKENIZER_DIR` environment variable."""
    return str(Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def encode(
    docs: DataFrame, model_path: str | None = None, text_col: str = "text"
) -> DataFrame:
    """Add `token_ids` and a `lossless` flag that is true if they decode to the original text.

    The model is loaded on the driver and serialized with the tasks. Out-of-vocabulary characters
    use byte fallback if the model supports it, and the unknown piece otherwise. A text is not
    lossless if it has unknown pieces, is changed by normalization, or contains U+2581, which
    decodes as a space. Ties between segmentations go to the one with the longer final piece.

    Null text gives null ids and empty text gives an empty array; both are lossless. Texts are never
    truncated. All rows are preserved, including duplicates, and empty input gives empty output.
    Existing columns with the same names as the output columns are overwritten.
    """
    codec = _load_codec(model_path or default_model_path())

    def encode_and_check(texts: pa.Array) -> pa.Array:
        ids = codec.encode(texts)
        lossless = pc.equal(codec.decode(ids), texts.cast(pa.binary())).fill_null(True)
        return pa.StructArray.from_arrays([ids, lossless], ["token_ids", "lossless"])

    def build_output_columns(encoded: Column) -> dict[str, Column]:
        return {"token_ids": encoded.token_ids, "lossless": encoded.lossless}

    result_schema = "struct<token_ids: array<int>, lossless: boolean>"
    encoded = sliced_udf(encode_and_check, result_schema, _SLICE_BYTES)(
        make_valid_utf8(text_col)
    )
    return with_derived_columns(docs, encoded, build_output_columns)


def decode(
    df: DataFrame,
    model_path: str | None = None,
    ids_col: str = "token_ids",
    text_col: str = "text",
) -> DataFrame:
    """Decode the token ids in `ids_col` into `text_col`, overwriting it if it exists.

    A null array decodes to null and an empty array to an empty string. Control pieces are skipped.
    Null or out-of-range ids decode as the unknown piece, and byte pieces that are not valid UTF-8
    decode as U+FFFD.
    """
    codec = _load_codec(model_path or default_model_path())
    decoded = sliced_udf(codec.decode, "binary")(ids_col)
    return df.withColumn(text_col, make_valid_utf8(decoded.cast("string")))


class PieceCodec:
    """Encodes Arrow strings to lists of token ids, and decodes those lists to UTF-8 bytes."""

    def __init__(self, model: PieceModel) -> None:
        self._model, self._viterbi = model, Viterbi(model)
        self._adds_space = model.processor.normalize("a").startswith(_SPACE_MARK)
        piece_bytes = [
            (
                b""
                if model.processor.is_control(piece_id)
                else piece.replace(_SPACE_MARK, " ").encode()
            )
            for piece_id, piece in enumerate(model.pieces)
        ]
        piece_bytes[model.unknown] = _UNKNOWN_TEXT.encode()
        for byte, piece_id in enumerate(
            () if model.byte_ids is None else model.byte_ids
        ):
            piece_bytes[piece_id] = bytes([byte])
        self._spellings = pa.array(piece_bytes, pa.binary())

    def encode(self, texts: pa.Array) -> pa.Array:
        distinct_words, word_indices, text_offsets = self._words(texts)
        piece_ids, word_offsets = self._split(distinct_words)
        counts = np.diff(word_offsets)[word_indices]
        ids = piece_ids[concat_ranges(word_offsets[word_indices], counts)]
        offsets = counts_to_offsets(counts)[text_offsets]
        if self._model.byte_ids is None:
            ids, offsets = self._merge_unknown_runs(ids, offsets)
        return pa.ListArray.from_arrays(
            pa.array(offsets, pa.int32()), ids, mask=texts.is_null()
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(self._model.unknown).to_numpy()
        ids = np.where(
            (0 <= ids) & (ids < len(self._spellings)), ids, self._model.unknown
        )
        offsets = counts_to_offsets(
            pc.list_value_length(id_lists).fill_null(0).to_numpy()
        )
        texts = pc.binary_join(to_list_array(offsets, self._spellings.take(ids)), b"")
        if self._adds_space:
            trimmed = pc.binary_replace_slice(texts, 0, 1, b"")
            texts = pc.if_else(pc.starts_with(texts, " "), trimmed, texts)
        return pc.if_else(id_lists.is_null(), None, texts)

    def _words(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Pre-tokenize `texts` and dictionary-encode the words.

        Return the distinct words in UTF-32, each word's dictionary index, and the offset of each
        text's first word.
        """
        normalized = [
            self._model.processor.normalize(text or "") for text in texts.to_pylist()
        ]
        data = "".join(normalized).encode("utf-32-le")
        code_points = np.frombuffer(data, np.uint32)
        text_starts = counts_to_offsets(np.fromiter(map(len, normalized), np.int64))
        is_boundary = np.ones(len(code_points) + 1, bool)
        is_boundary[1:-1] = ~self._model.may_span(code_points)
        is_boundary[text_starts] = True
        boundaries = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(4 * boundaries), pa.py_buffer(data)]
        words = pa.Array.from_buffers(
            pa.large_binary(), len(boundaries) - 1, buffers
        ).dictionary_encode()
        return (
            words.dictionary,
            words.indices.to_numpy(),
            boundaries.searchsorted(text_starts),
        )

    def _split(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Segment `words` and return a flat array of piece ids and each word's offset into it."""
        offsets = counts_to_offsets(pc.binary_length(words).to_numpy() // 4)
        code_points = np.frombuffer(words.buffers()[2], np.uint32, offsets[-1])
        ids_by_end = self._viterbi.split(code_points, offsets)
        counts = (ids_by_end != NO_PIECE).astype(np.int64)
        if self._model.byte_ids is None:
            return np.repeat(ids_by_end, counts), counts_to_offsets(counts)[offsets]

        is_unknown = ids_by_end == self._model.unknown
        unknown_code_points = code_points[is_unknown]
        counts[is_unknown] += np.searchsorted(
            [0x80, 0x800, 0x10000], unknown_code_points, "right"
        )
        ids = np.repeat(ids_by_end, counts)
        utf8_bytes = np.frombuffer(
            unknown_code_points.tobytes().decode("utf-32-le").encode(), np.uint8
        )
        ids[ids == self._model.unknown] = self._model.byte_ids[utf8_bytes]
        return ids, counts_to_offsets(counts)[offsets]

    def _merge_unknown_runs(
        self, ids: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Collapse consecutive unknown ids within each text, for models without byte fallback."""
        keep_mask = np.ones(len(ids) + 1, bool)
        keep_mask[1:-1] = (ids[1:] != self._model.unknown) | (
            ids[:-1] != self._model.unknown
        )
        keep_mask[offsets] = True
        return ids[keep_mask[:-1]], counts_to_offsets(keep_mask)[offsets]


@lru_cache(maxsize=4)
def _parse_codec(serialized: bytes) -> PieceCodec:
    return PieceCodec(PieceModel(serialized))


def _load_codec(model_path: str) -> PieceCodec:
    return _parse_codec(Path(model_path).read_bytes())
