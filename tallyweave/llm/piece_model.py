"""Load a SentencePiece vocabulary into arrays that support vectorized hash lookups."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import accumulate, pairwise

import numpy as np
import sentencepiece

from tallyweave.llm.arrays import GOLDEN_RATIO_64

NO_PIECE = -1

# Field numbers and enum values from the model file's protobuf schema.
_PIECES, _TRAINER_SPEC, _PIECE_TYPE, _MODEL_TYPE = 1, 2, 3, 3
_UNIGRAM, _BPE = 1, 2
_NORMAL, _USER_DEFINED, _UNUSED = 1, 4, 5

_DIRECTORY_BITS = 19
_PAIR_BITS = 20


class PieceModel:
    """A unigram or BPE model. Arrays are indexed by piece id and end with a `NO_PIECE` sentinel."""

    def __init__(self, serialized: bytes) -> None:
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=serialized)
        fields = list(_fields(serialized))
        piece_types = [
            dict(_fields(v)).get(_PIECE_TYPE, _NORMAL)
            for n, v in fields
            if n == _PIECES
        ]
        model_type = dict(_fields(dict(fields).get(_TRAINER_SPEC, b""))).get(
            _MODEL_TYPE, _UNIGRAM
        )
        if model_type not in (_UNIGRAM, _BPE) or {_USER_DEFINED, _UNUSED} & set(
            piece_types
        ):
            raise ValueError(
                "only unigram and BPE models without reserved pieces are supported"
            )

        ids = list(range(len(piece_types)))
        self.pieces: list[str] = self.processor.id_to_piece(ids)
        self.is_bpe = model_type == _BPE
        self.unknown: int = self.processor.unk_id()
        byte_ids = self.processor.piece_to_id(
            [f"<0x{byte:02X}>" for byte in range(256)]
        )
        self.byte_ids = (
            None if self.unknown in byte_ids else np.array(byte_ids, np.int32)
        )
        self.scores = np.array([*self.processor.get_score(ids), -np.inf], np.float32)

        vocab = {
            self.pieces[piece_id]: piece_id
            for piece_id in ids
            if piece_types[piece_id] == _NORMAL
        }
        self.longest = max(map(len, vocab))
        # Match SentencePiece's penalty for out-of-vocabulary characters.
        self.scores[self.unknown] = self.scores[list(vocab.values())].min() - 10
        if self.is_bpe:
            vocab = self._trace_merges(vocab)
        self._index(vocab)

    def probe(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return whether each hashed substring is a piece prefix, and its piece id or `NO_PIECE`.

        A directory indexed by the top hash bits gives the start of a linear scan of the sorted keys.
        """
        slots = self._directory[
            (hashes >> (64 - _DIRECTORY_BITS)).view(np.int64)
        ].astype(np.int64)
        pending = np.flatnonzero(self._keys[slots] < hashes)
        while len(pending):
            slots[pending] += 1
            pending = pending[self._keys[slots[pending]] < hashes[pending]]
        is_prefix = self._keys[slots] == hashes
        return is_prefix, np.where(is_prefix, self._key_pieces[slots], NO_PIECE)

    def joined(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the piece id for the concatenation of each pair of pieces, or `NO_PIECE`."""
        return self.probe(
            self._hashes[left] * self._shifts[right] + self._hashes[right]
        )[1]

    def may_span(self, code_points: np.ndarray) -> np.ndarray:
        """Check whether each adjacent code point pair occurs in a piece. Allows false positives."""
        return self._pairs[_pair_slots(code_points[:-1], code_points[1:])]

    def _index(self, vocab: dict[str, int]) -> None:
        # Non-text pieces get a sentinel hash that matches no text, so they are never merged.
        self._hashes = np.full(len(self.scores), 2**63, np.uint64)
        self._shifts = np.full(len(self.scores), GOLDEN_RATIO_64)
        prefixes = {2**64 - 1: NO_PIECE}
        for text, piece_id in vocab.items():
            _, *prefix_hashes, full_hash = accumulate(
                map(ord, text), _extend_hash, initial=0
            )
            for key in prefix_hashes:
                prefixes.setdefault(key, NO_PIECE)
            prefixes[full_hash] = piece_id
            self._hashes[piece_id], self._shifts[piece_id] = full_hash, pow(
                int(GOLDEN_RATIO_64), len(text), 2**64
            )

        keys, piece_ids = zip(*sorted(prefixes.items()))
        self._keys, self._key_pieces = np.array(keys, np.uint64), np.array(
            piece_ids, np.int32
        )
        bucket_bounds = np.arange(2**_DIRECTORY_BITS, dtype=np.uint64) << (
            64 - _DIRECTORY_BITS
        )
        self._directory = self._keys.searchsorted(bucket_bounds).astype(np.int32)
        pairs = {pair for text in vocab for pair in pairwise(map(ord, text))}
        self._pairs = np.zeros(2**_PAIR_BITS, bool)
        self._pairs[_pair_slots(*np.array(list(pairs), np.uint32).reshape(-1, 2).T)] = (
            True
        )

    def _trace_merges(self, vocab: dict[str, int]) -> dict[str, int]:
        """Record each piece's BPE merge sequence and return the pieces reachable by merging.

        At each merge step, `first_parts` and `last_parts` store the piece's leftmost and rightmost
        parts, and `next_merges` stores the score of the next merge.
        """
        shape = (len(self.scores), self.longest)
        self.first_parts = np.full(shape, self.unknown, np.int32)
        self.last_parts = self.first_parts.copy()
        self.next_merges = np.full(shape, -np.inf, np.float32)
        scores = dict(zip(vocab, self.scores[list(vocab.values())].tolist()))
        reachable = {}
        for text, piece_id in vocab.items():
            for step, (parts, score) in enumerate(_iter_bpe_merges(list(text), scores)):
                self.first_parts[piece_id, step] = vocab.get(parts[0], self.unknown)
                self.last_parts[piece_id, step] = vocab.get(parts[-1], self.unknown)
                self.next_merges[piece_id, step] = score
                if len(parts) == 1:
                    reachable[text] = piece_id
        return reachable


def extend_hashes(hashes: np.ndarray, code_points: np.ndarray) -> np.ndarray:
    """Extend each rolling hash by one code point. The empty string hashes to 0."""
    return (hashes + code_points + 1) * GOLDEN_RATIO_64


def _extend_hash(value: int, character: int) -> int:
    return (value + character + 1) * int(GOLDEN_RATIO_64) % 2**64


def _pair_slots(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left * np.uint32(4_099) + right) & np.uint32(2**_PAIR_BITS - 1)


def _iter_bpe_merges(
    parts: list[str], scores: dict[str, float]
) -> Iterator[tuple[Sequence[str], float]]:
    """Yield (parts, merge score) before each merge, then the final parts with a score of -inf."""
    while True:
        merge_scores = [
            scores.get(left + right, -np.inf) for left, right in pairwise(parts)
        ]
        best_score = max(merge_scores, default=-np.inf)
        yield parts, best_score
        if best_score == -np.inf:
            return
        idx = merge_scores.index(best_score)
        parts[idx : idx + 2] = [parts[idx] + parts[idx + 1]]


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield (field number, value) for each field of a serialized protobuf message."""
    offset = 0

    def read_varint() -> int:
        nonlocal offset
        value, shift = 0, 0
        while True:
            byte, offset = message[offset], offset + 1
            value, shift = value | (byte & 0x7F) << shift, shift + 7
            if byte < 0x80:
                return value

    while offset < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            size = read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            yield field_number, message[offset : offset + size]
            offset += size
