"""Vectorised Viterbi segmentation of words into subword pieces.

Words of equal length are batched and decoded one character at a time. At each position, every piece
that ends there is scored as the best prefix score plus its own, and the maximum is stored with a
backpointer.

This is sufficient for a unigram model. A BPE model defines its segmentation by merges instead, but a
sequence of pieces is the BPE segmentation if and only if no adjacent pair would have been merged
across its boundary. Forbidding all other transitions leaves a single path through the same lattice,
which Viterbi finds. The same check validates a segmentation assembled from chunks, so the chunks of
a very long word can be decoded in parallel.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tallyweave.llm.arrays import GOLDEN_RATIO_64, find_run_starts
from tallyweave.llm.piece_model import NO_PIECE, PieceModel, extend_hashes

_CHARACTER_BATCH_SIZE = 2**17
_MEMO_BITS = 21

_LONG_WORD_THRESHOLD = 4_096
_CHUNK_BATCH_SIZE = 512
# Chunk length and lookahead past the chunk, in multiples of the maximum piece length.
_CHUNK_PIECES = 16
_LOOKAHEAD_PIECES = 4


class Viterbi:
    def __init__(self, model: PieceModel) -> None:
        self._model = model
        self._memo: np.ndarray | None = None

    def split(self, characters: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the piece ending at each code point, or `NO_PIECE`. `offsets` delimits the words."""
        starts, lengths = offsets[:-1], np.diff(offsets)
        is_long = (lengths > _LONG_WORD_THRESHOLD) & self._model.is_bpe
        end_pieces = self._split_whole(characters, starts[~is_long], lengths[~is_long])
        for start, end in zip(starts[is_long], offsets[1:][is_long]):
            end_pieces[start:end] = self._split_long(characters[start:end])
        return end_pieces

    def _split_whole(
        self, characters: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        end_pieces = np.full(len(characters), NO_PIECE, np.int32)
        order = np.argsort(lengths)
        for word_indices in np.split(order, find_run_starts(lengths[order]))[1:]:
            length = lengths[word_indices[0]]
            batch_size = max(1, _CHARACTER_BATCH_SIZE // length)
            for offset in range(0, len(word_indices), batch_size):
                char_indices = (
                    np.arange(length)[:, None]
                    + starts[word_indices[offset : offset + batch_size]]
                )
                end_pieces[char_indices] = self._best_paths(
                    self._lattice(characters[char_indices])
                )
        return end_pieces

    def _split_rows(self, rows: np.ndarray) -> np.ndarray:
        """Segment each row of code points as one word and return the piece ending at each position."""
        num_rows, length = rows.shape
        end_pieces = self._split_whole(
            rows.ravel(), length * np.arange(num_rows), np.full(num_rows, length)
        )
        return end_pieces.reshape(rows.shape)

    def _split_long(self, word: np.ndarray) -> np.ndarray:
        """Segment in chunks, falling back to the whole word if BPE would merge across a boundary."""
        end_pieces = np.concatenate(list(self._stretches(word)))
        pieces = end_pieces[end_pieces != NO_PIECE]
        for offset in range(0, len(pieces), _CHARACTER_BATCH_SIZE):
            batch = pieces[offset : offset + _CHARACTER_BATCH_SIZE + 1]
            if not self._stay_apart(batch[:-1], batch[1:]).all():
                return self._split_rows(word[None])[0]
        return end_pieces

    def _stretches(self, word: np.ndarray) -> Iterator[np.ndarray]:
        """Yield a speculative segmentation of a word, one chunk at a time.

        A chunk starts where the previous chunk's last piece ends. That offset is not known in
        advance, so each chunk is segmented from every possible start and the matching result is
        selected afterwards.
        """
        max_piece_length = self._model.longest
        position = 0
        chunk_size = _CHUNK_PIECES * max_piece_length
        width = (_CHUNK_PIECES + _LOOKAHEAD_PIECES) * max_piece_length
        chunk_starts = np.arange(0, len(word) - width - max_piece_length, chunk_size)
        for offset in range(0, len(chunk_starts), _CHUNK_BATCH_SIZE):
            batch_starts = chunk_starts[offset : offset + _CHUNK_BATCH_SIZE]
            windows = sliding_window_view(word, width)[
                batch_starts[:, None] + np.arange(max_piece_length)
            ]
            unique_windows, inverse = np.unique(
                windows.view(f"V{4 * width}"), return_inverse=True
            )
            segmentations = self._split_rows(
                unique_windows.view(np.uint32).reshape(-1, width)
            )
            for chunk_start, window_indices in zip(
                batch_starts, inverse.reshape(-1, max_piece_length)
            ):
                segmentation = segmentations[window_indices[position - chunk_start]]
                ends = np.flatnonzero(segmentation != NO_PIECE) + 1
                length = ends[ends.searchsorted(chunk_start + chunk_size - position)]
                yield segmentation[:length].copy()
                position += length
        yield self._split_rows(word[None, position:])[0]

    def _lattice(self, characters: np.ndarray) -> np.ndarray:
        """Build the lattice, indexed by piece length, end position and word, from one column per word."""
        length, num_words = characters.shape
        flat_chars, layers = characters.ravel(), []
        ends = np.arange(flat_chars.size)
        hashes = np.zeros(flat_chars.size, np.uint64)
        while len(ends):
            hashes = extend_hashes(hashes, flat_chars[ends])
            is_prefix, pieces = self._model.probe(hashes)
            layers.append(np.full(flat_chars.size, NO_PIECE, np.int32))
            layers[-1][ends] = pieces
            active = np.flatnonzero(
                is_prefix[: ends.searchsorted(flat_chars.size - num_words)]
            )
            ends = ends[active] + num_words
            hashes = hashes[active]
        layers[0][layers[0] == NO_PIECE] = self._model.unknown
        return np.stack(layers).reshape(-1, length, num_words)

    def _best_paths(self, lattice: np.ndarray) -> np.ndarray:
        max_piece_length, length, num_words = lattice.shape
        best_scores = np.zeros((length + 1, num_words), np.float32)
        last_pieces = np.full((length + 1, num_words), self._model.unknown, np.int32)
        backpointers = np.zeros((length + 1, num_words), np.int64)
        word_indices = np.arange(num_words)
        for end in range(1, length + 1):
            # Order candidates longest first so that the longest piece wins ties.
            start = max(0, end - max_piece_length)
            pieces = lattice[end - start - 1 :: -1, end - 1].ravel()
            candidates = np.flatnonzero(pieces != NO_PIECE)
            if self._model.is_bpe:
                candidates = candidates[
                    self._stay_apart(
                        last_pieces[start:end].take(candidates), pieces[candidates]
                    )
                ]
            totals = np.full((end - start, num_words), -np.inf, np.float32)
            totals.put(
                candidates,
                best_scores[start:end].take(candidates)
                + self._model.scores[pieces[candidates]],
            )
            best_row = totals.argmax(axis=0)
            flat_idx = best_row * num_words + word_indices
            best_scores[end], last_pieces[end], backpointers[end] = (
                totals.take(flat_idx),
                pieces[flat_idx],
                start + best_row,
            )

        end_pieces = np.full((length, num_words), NO_PIECE, np.int32)
        positions = np.full(num_words, length)
        while len(positions):
            end_pieces[positions - 1, word_indices] = last_pieces[
                positions, word_indices
            ]
            positions = backpointers[positions, word_indices]
            positions, word_indices = (
                positions[positions > 0],
                word_indices[positions > 0],
            )
        return end_pieces

    def _stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether BPE leaves each pair of pieces unmerged, using a fixed-size cache."""
        if self._memo is None:
            self._memo = np.full(2**_MEMO_BITS, -1, np.int64)
        vocab_size = len(self._model.scores)
        pair_keys = left.astype(np.int64) * vocab_size + right
        slots = (pair_keys.view(np.uint64) * GOLDEN_RATIO_64 >> (64 - _MEMO_BITS)).view(
            np.int64
        )
        entries = self._memo[slots]
        if len(misses := np.flatnonzero(entries >> 1 != pair_keys)):
            unique_keys, inverse = np.unique(pair_keys[misses], return_inverse=True)
            is_unmerged = self._replay_merges(*divmod(unique_keys, vocab_size))
            self._memo[slots[misses]] = entries[misses] = (
                2 * unique_keys + is_unmerged
            )[inverse]
        return entries & 1 == 1

    def _replay_merges(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Replay both pieces' merges in priority order; return True where none crosses the boundary."""
        model = self._model
        is_unmerged = np.ones(len(left), bool)
        state = np.stack([np.arange(len(left)), left, right, 0 * left, 0 * right])
        while state.size:
            pair_indices, left, right, left_step, right_step = state
            left_score = model.next_merges[left, left_step]
            right_score = model.next_merges[right, right_step]
            boundary_parts = (
                model.last_parts[left, left_step],
                model.first_parts[right, right_step],
            )
            boundary_score = model.scores[model.joined(*boundary_parts)]
            crosses_boundary = (boundary_score > left_score) & (
                boundary_score >= right_score
            )
            is_unmerged[pair_indices[crosses_boundary]] = False
            left_step += left_score >= right_score
            right_step += left_score < right_score
            state = state[
                :, ~crosses_boundary & (np.maximum(left_score, right_score) > -np.inf)
            ]
        return is_unmerged
